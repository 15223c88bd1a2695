"""Table profiles: NULLs, distinct values, repeated rows, dangling keys and key conflicts.

Each profile is one aggregate per table (plus, for dangling keys, a join of pre-aggregated
keys), so the work is a scan of the needed columns and a shuffle of distinct values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, FloatType, LongType, StringType,
                               StructField, StructType)

from gatehouse.operators.relational import union_all
from gatehouse.operators.sketches import distinct_estimate


def _canonical(df: DataFrame, name: str):
    """A column's values as text that is equal exactly when the values are equal."""
    col = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        col = F.when(col == 0, F.lit(0.0)).otherwise(col.cast("double"))  # -0.0 equals 0.0
    return col.cast("string")


def _cells(tables: Mapping[str, DataFrame], value) -> DataFrame:
    """Every cell of every table as one (table_name, column_name, v) record."""
    parts = []
    for table, df in tables.items():
        cells = F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
                     value(df, name).alias("v"))
            for name in df.columns]))
        parts.append(df.select(cells.alias("x")).select("x.*"))
    return union_all(parts)


def _column_list(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name) of every column, from the schemas alone."""
    return spark.createDataFrame([(t, c) for t, df in tables.items() for c in df.columns],
                                 "table_name string, column_name string")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, exact distinct non-NULL values and NULL share of every column.

    All cells of all tables are grouped by (table, column, value) and then by (table,
    column): two shuffles for any number of tables, each pre-aggregated on the map side,
    so a value repeated on a third of the rows becomes one record per task. Values
    compare exactly; doubles compare by value.
    """
    spark = next(iter(tables.values())).sparkSession
    per_value = (_cells(tables, _canonical)
                 .groupBy("table_name", "column_name", "v")
                 .agg(F.count(F.lit(1)).alias("n")))
    per_column = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("n"))).alias("nulls"),
        F.count("v").alias("distinct_count"))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    nulls = F.coalesce(F.col("nulls"), F.lit(0)).cast("bigint")
    return (_column_list(spark, tables).join(per_column, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", rows.alias("row_count"),
                    nulls.alias("null_count"),
                    F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
                    F.try_divide(nulls * F.lit(100.0), rows.cast("double")).alias("null_percent")))


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """``profile_tables`` for a single table."""
    return profile_tables({table: df})


APPROX_PROFILE_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("column_name", StringType()),
    StructField("row_count", LongType()), StructField("approx_distinct", LongType()),
    StructField("likely_unique", BooleanType()),
])


def approx_distinct_profile(spark: SparkSession, tables: Mapping[str, DataFrame],
                            unique_ratio: float = 0.99) -> DataFrame:
    """Estimated distinct non-NULL values of every column, in one sketch pass.

    Every cell of every table becomes a (table, column, 64-bit value hash) record, and one
    sketch is kept per column: a bounded size per column and task whatever the data size, and
    only sketches are shuffled. ``likely_unique`` flags columns whose estimate reaches
    ``unique_ratio`` of their non-NULL rows.
    """
    def hashed(df, name):
        return F.when(F.col(name).isNotNull(), F.xxhash64(F.col(name)))

    found = {(r["table_name"], r["column_name"]): r for r in
             _cells(tables, hashed).groupBy("table_name", "column_name")
             .agg(F.count(F.lit(1)).alias("rows"), F.count("v").alias("nonnull"),
                  distinct_estimate("v").alias("estimate")).collect()}
    out = []
    for table, df in tables.items():
        for c in df.columns:
            row = found.get((table, c))
            rows, nonnull, estimate = (row["rows"], row["nonnull"], row["estimate"]) if row \
                else (0, 0, 0)
            out.append((table, c, rows, estimate,
                        bool(nonnull > 0 and estimate >= unique_ratio * nonnull)))
    return spark.createDataFrame(out, APPROX_PROFILE_SCHEMA)


def duplicate_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows, distinct rows and repeated rows of a table (NULL equals NULL)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows"))


def duplicate_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``duplicate_rows`` for every table, in one job."""
    return union_all([duplicate_rows(df, name) for name, df in tables.items()])


def dangling_keys(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                  link: str) -> DataFrame:
    """Child rows, rows with NULL key and rows whose key is absent from the parent.

    Child keys are counted per distinct value first, so the join sees one row per key
    even when one key (a hot seller) fills a large share of the child table.
    """
    keys = child.groupBy(F.col(child_col).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    known = parent.select(F.col(parent_col).alias("k")).where(F.col("k").isNotNull()).distinct()
    matched = keys.join(known.withColumn("found", F.lit(True)), "k", "left")
    return matched.agg(
        F.lit(link).alias("link"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(F.col("k").isNotNull() & F.col("found").isNull(), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("orphan_rows"))


def key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Keys found on two or more different rows: their row count and number of versions."""
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy(key)
            .agg(F.sum("n").cast("bigint").alias("row_count"),
                 F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") >= 2))
