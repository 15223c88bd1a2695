"""Loads under a declared schema: match by name, convert exactly, enforce required columns.

Spark does not enforce ``nullable=False`` when reading files, and an ANSI cast from a
fractional number to an integer truncates, so both rules are checked explicitly. The
required-column check runs on the rows as written, so the check and the published rows
cannot differ.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, IntegralType, NumericType, StringType, StructField,
                               StructType, TimestampNTZType, _parse_datatype_string)

from gatehouse.sources.layers import create_empty_table, publish


class SchemaMismatchError(ValueError):
    """The source lacks a declared column."""


class RequiredColumnNullError(ValueError):
    """A required column holds NULL; the load is rejected."""


_TYPES = {
    "string": "StringType", "bigint": "LongType", "double": "DoubleType",
    "timestamp_ntz": "TimestampNTZType", "int": "IntegerType", "boolean": "BooleanType",
}


def _data_type(name: str) -> DataType:
    from pyspark.sql import types as T
    return getattr(T, _TYPES[name])() if name in _TYPES else _parse_datatype_string(name)


@dataclass(frozen=True)
class DeclaredColumn:
    """A declared column: name, Spark type name and whether it is required."""

    name: str
    type: str
    required: bool = False

    @property
    def data_type(self) -> DataType:
        return _data_type(self.type)


@dataclass(frozen=True)
class DeclaredSchema:
    """A table's declared columns, in order, each with a type and a mode."""

    name: str
    columns: tuple[DeclaredColumn, ...]

    @property
    def struct(self) -> StructType:
        return StructType([StructField(c.name, c.data_type, not c.required)
                           for c in self.columns])

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(c.name for c in self.columns if c.required)


def _exact_cast(col: Column, source: DataType, target: DataType, name: str) -> Column:
    if source == target:
        return col
    converted = col.try_cast(target)
    inexact = converted.isNull()
    if isinstance(source, NumericType) and isinstance(target, NumericType):
        inexact |= ~converted.try_cast(source).eqNullSafe(col)
        # The largest bigints round up to a double that converts back to the largest one.
        if isinstance(source, IntegralType):
            inexact |= ~converted.cast("decimal(38,0)").eqNullSafe(col.cast("decimal(38,0)"))
    elif isinstance(source, StringType) and isinstance(target, TimestampNTZType):
        inexact |= col.rlike(r"([+-]\d{1,2}(:?\d{2})?|[A-Za-z]+)\s*$") & col.rlike(":")
    return F.when(col.isNotNull() & inexact, F.raise_error(F.concat(
        F.lit(f"value of {name} does not convert exactly: "), col.cast("string"))).cast(target)
    ).otherwise(converted)


def conform(df: DataFrame, declared: DeclaredSchema) -> DataFrame:
    """Select the declared columns by name, converting each to its declared type.

    Extra columns are dropped. A missing column raises ``SchemaMismatchError``; a value
    that does not convert exactly fails the job that reads it.
    """
    source_types = {f.name: f.dataType for f in df.schema.fields}
    missing = [c.name for c in declared.columns if c.name not in source_types]
    if missing:
        raise SchemaMismatchError(f"{declared.name}: missing columns {missing}")
    return df.select(*[
        _exact_cast(F.col(c.name), source_types[c.name], c.data_type, c.name).alias(c.name)
        for c in declared.columns])


def required_null_counts(df: DataFrame, declared: DeclaredSchema, table: str) -> DataFrame:
    """NULL count per required column in one aggregate: table, column, count, rejected."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in declared.required])
    rows = F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(c).cast("bigint").alias("null_count"))
        for c in declared.required]))
    return (counts.select(rows.alias("r")).select("r.*")
            .withColumn("rejected", F.col("null_count") > 0))


def assert_required_present(df: DataFrame, declared: DeclaredSchema) -> None:
    """Raise ``RequiredColumnNullError`` if any required column of ``df`` holds NULL."""
    bad = [r for r in required_null_counts(df, declared, declared.name).collect()
           if r["rejected"]]
    if bad:
        detail = ", ".join(f"{r['column_name']}={r['null_count']}" for r in bad)
        raise RequiredColumnNullError(f"{declared.name}: NULL in required columns ({detail})")


def load_declared(source: DataFrame, declared: DeclaredSchema, target: str,
                  promote_to: str | None = None) -> str:
    """Replace ``target`` with ``source`` conformed to ``declared``, or reject the load.

    The empty typed table is created first if absent. The conformed rows are written as
    a new version and checked for NULLs in required columns; a rejected or failed load
    leaves the target's earlier content in place. With ``promote_to``, the rows are
    stored as a version of that table, so a later ``layers.promote`` needs no copy.
    """
    spark = source.sparkSession
    create_empty_table(spark, target, declared.struct)
    return publish(conform(source, declared), target,
                   validate=lambda written: assert_required_present(written, declared),
                   version_of=promote_to)
