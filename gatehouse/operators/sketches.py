"""Approximate aggregates with stated error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_estimate(value: Column | str, lg_nominal_entries: int = 14) -> Column:
    """Aggregate estimating the number of distinct non-NULL values, from a theta sketch.

    The sketch keeps up to 2^``lg_nominal_entries`` value hashes and is exact up to that many
    values; beyond, its standard error is about 0.8 % at 14. Sketches merge across tasks, so
    one pass over the input is enough.
    """
    return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(value, lg_nominal_entries)),
                      F.lit(0)).cast("bigint")
