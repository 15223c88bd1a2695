"""Column expressions for money, purchase periods, distances and place names."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Fixed-point type that money is summed in. Amounts carry two decimals, which this holds
# exactly (up to 10^12 units per value), so totals do not depend on summation order.
MONEY_SUM_TYPE = "decimal(18,6)"

EARTH_RADIUS_KM = 6371.0


def exact_sum(col: Column | str, money_type: str | None = MONEY_SUM_TYPE) -> Column:
    """Sum a double column so that the result does not depend on row order.

    A distributed double sum adds partial sums in whatever order tasks finish, so its last
    bits vary with partitioning. Casting each value to a fixed-point decimal makes the
    sum exact; the total is turned back into a double. NULLs are skipped and an all-NULL
    group gives NULL, as with ``sum``. Pass ``money_type=None`` for a plain double sum.
    """
    col = F.col(col) if isinstance(col, str) else col
    if money_type is None:
        return F.sum(col)
    return F.sum(col.cast(money_type)).cast("double")


def year_month(ts: Column | str) -> Column:
    """``yyyy-MM`` text of a wall-clock timestamp; NULL stays NULL."""
    return F.date_format(ts, "yyyy-MM")


def purchase_year(ts: Column | str) -> Column:
    """Calendar year of a wall-clock timestamp, as int; NULL stays NULL."""
    return F.year(ts)


def wall_clock(moment: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal for a zone-less date and time.

    ``F.lit`` of a Python datetime yields a zoned timestamp interpreted in the Python
    process's local zone; comparing wall-clock columns with it would shift with the
    machine's zone. This literal is the same everywhere.
    """
    return F.to_timestamp_ntz(F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")))


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two points given in degrees, on a sphere."""
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlng / 2), 2))
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _fold_one(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value.lower())
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.split())


@F.pandas_udf(StringType())
def fold_spelling(values: pd.Series) -> pd.Series:
    """Normalise a place name: lower case, accents removed, spaces trimmed and collapsed.

    Accents are removed by canonical decomposition, dropping the combining marks. Spark
    has no Unicode normalisation function, so this is a vectorised pandas UDF; callers
    apply it to distinct spellings only, which keeps the Python side small.
    """
    return values.map(_fold_one, na_action="ignore")


def _plain_letters(value: str) -> str:
    if value.isascii():
        return value.lower()
    decomposed = unicodedata.normalize("NFD", value)
    return "".join(ch for ch in decomposed if unicodedata.category(ch)[0] != "M").lower()


@F.pandas_udf(StringType())
def _plain_text(values: pd.Series) -> pd.Series:
    return values.map(_plain_letters, na_action="ignore")


def plain_words(*texts: Column | str) -> Column:
    """The different words of some text columns together: runs of letters, lower case, no accents.

    NULL texts hold no words. Only the accents need Python; Spark itself cuts the words.
    """
    return F.array_distinct(F.regexp_extract_all(_plain_text(F.concat_ws("\n", *texts)),
                                                 F.lit(r"\p{L}+"), F.lit(0)))
