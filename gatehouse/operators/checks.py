"""Declarative data-quality checks evaluated as distributed aggregates.

A check describes an assertion about a table; ``evaluate_checks`` turns a list of checks
into one small DataFrame with a row per check. Row-count, value-set and minimum checks
share one aggregate over a single scan; each uniqueness check needs its own grouping by
value. Only the per-check rows are ever brought to the driver.

Semantics: bounds are inclusive and an omitted bound is open; NULLs are ignored by the
uniqueness, value-set and minimum checks; a uniqueness check counts every row of a value
that occurs more than once; a minimum check on a column without values fails; success is
never NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

CHECK_RESULT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("check_type", StringType()),
    StructField("column_name", StringType()),
    StructField("success", BooleanType()),
    StructField("observed_value", DoubleType()),
    StructField("element_count", LongType()),
    StructField("unexpected_count", LongType()),
    StructField("unexpected_percent", DoubleType()),
])
CHECK_COLUMNS = tuple(f.name for f in CHECK_RESULT_SCHEMA.fields)

SUITE_RESULT_SCHEMA = StructType(
    [StructField("suite", StringType()), StructField("check_index", IntegerType())]
    + CHECK_RESULT_SCHEMA.fields + [StructField("suite_success", BooleanType())])
SUITE_COLUMNS = tuple(f.name for f in SUITE_RESULT_SCHEMA.fields)


def _between(value: Column, low: float | None, high: float | None) -> Column:
    cond = F.lit(True)
    if low is not None:
        cond = cond & (value >= F.lit(low))
    if high is not None:
        cond = cond & (value <= F.lit(high))
    return F.coalesce(value.isNotNull() & cond, F.lit(False))


@dataclass(frozen=True)
class RowCountBetween:
    """The table's row count, repeats included, lies within inclusive bounds."""

    min_value: float | None = None
    max_value: float | None = None
    check_type = "row_count_between"
    column = None


@dataclass(frozen=True)
class ValuesUnique:
    """No non-NULL value of ``column`` occurs on more than one row."""

    column: str
    check_type = "values_unique"


@dataclass(frozen=True)
class DistinctValuesInSet:
    """Every non-NULL value of ``column`` is one of ``values`` (exact match)."""

    column: str
    values: tuple[str, ...]
    check_type = "distinct_values_in_set"


@dataclass(frozen=True)
class MinBetween:
    """The minimum non-NULL value of ``column`` lies within inclusive bounds."""

    column: str
    min_value: float | None = None
    max_value: float | None = None
    check_type = "min_between"


Check = RowCountBetween | ValuesUnique | DistinctValuesInSet | MinBetween


def _result(table: str, check, success: Column, observed: Column | None, elements: Column,
            unexpected: Column | None, nonnull: Column | None) -> Column:
    percent = (F.try_divide(unexpected.cast("double") * F.lit(100.0), nonnull.cast("double"))
               if unexpected is not None else F.lit(None).cast("double"))
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(check.check_type).alias("check_type"),
        F.lit(check.column).cast("string").alias("column_name"),
        success.alias("success"),
        (observed if observed is not None else F.lit(None)).cast("double").alias("observed_value"),
        elements.cast("bigint").alias("element_count"),
        (unexpected if unexpected is not None else F.lit(None)).cast("bigint")
        .alias("unexpected_count"),
        percent.alias("unexpected_percent"))


def _unique_check(df: DataFrame, table: str, check: ValuesUnique, position: int) -> DataFrame:
    col = F.col(check.column)
    per_value = df.groupBy(col.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    present = F.col("v").isNotNull()
    agg = per_value.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("elements"),
        F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).alias("nonnull"),
        F.coalesce(F.sum(F.when(present & (F.col("n") > 1), F.col("n"))), F.lit(0))
        .alias("unexpected"))
    row = _result(table, check, F.col("unexpected") == 0, None, F.col("elements"),
                  F.col("unexpected"), F.col("nonnull"))
    return agg.select(F.lit(position).alias("__position"), row.alias("r"))


def evaluate_checks(df: DataFrame, table: str, checks: Sequence[Check]) -> DataFrame:
    """One row per check (``CHECK_RESULT_SCHEMA`` plus its position in ``checks``).

    Every check is evaluated, whatever the outcome of the others.
    """
    fused = [(i, c) for i, c in enumerate(checks) if not isinstance(c, ValuesUnique)]
    parts: list[DataFrame] = []
    if fused:
        metrics = [F.count(F.lit(1)).alias("__rows")]
        for i, check in fused:
            if isinstance(check, DistinctValuesInSet):
                col = F.col(check.column)
                metrics += [F.count(col).alias(f"__nonnull_{i}"),
                            F.count_if(col.isNotNull() & ~col.isin(list(check.values)))
                            .alias(f"__bad_{i}")]
            elif isinstance(check, MinBetween):
                metrics.append(F.min(F.col(check.column).cast("double")).alias(f"__min_{i}"))
        agg = df.agg(*metrics)
        rows = F.col("__rows")
        structs = []
        for i, check in fused:
            if isinstance(check, RowCountBetween):
                row = _result(table, check, _between(rows, check.min_value, check.max_value),
                              rows, rows, None, None)
            elif isinstance(check, DistinctValuesInSet):
                bad = F.col(f"__bad_{i}")
                row = _result(table, check, bad == 0, None, rows, bad, F.col(f"__nonnull_{i}"))
            else:
                low = F.col(f"__min_{i}")
                row = _result(table, check, _between(low, check.min_value, check.max_value),
                              low, rows, None, None)
            structs.append(F.struct(F.lit(i).alias("__position"), row.alias("r")))
        parts.append(agg.select(F.explode(F.array(*structs)).alias("x")).select("x.*"))
    for i, check in enumerate(checks):
        if isinstance(check, ValuesUnique):
            parts.append(_unique_check(df, table, check, i))
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return combined.select("__position", *[F.col(f"r.{c}").alias(c) for c in CHECK_COLUMNS])


@dataclass(frozen=True)
class Suite:
    """A named, ordered list of checks for one table."""

    name: str
    checks: tuple[Check, ...]


def run_suite(df: DataFrame, table: str, suite: Suite) -> DataFrame:
    """Evaluate every check of ``suite`` on ``df``: one row per check, with the verdict.

    ``check_index`` numbers checks from 1 in suite order; ``suite_success`` is true on
    every row exactly when all checks pass.
    """
    rows = evaluate_checks(df, table, suite.checks)
    everything = Window.partitionBy(F.lit(suite.name))
    return rows.select(
        F.lit(suite.name).alias("suite"),
        (F.col("__position") + 1).cast("int").alias("check_index"),
        *CHECK_COLUMNS,
        F.min(F.col("success").cast("int")).over(everything).cast("boolean")
        .alias("suite_success"))


def check_rows(df: DataFrame, table: str, checks: Sequence[Check]) -> DataFrame:
    """Check results without suite columns, in ``CHECK_RESULT_SCHEMA``."""
    return evaluate_checks(df, table, checks).select(*CHECK_COLUMNS)
