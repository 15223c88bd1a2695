"""Remove lines that many sites repeat: licences, navigation, notices.

A line's spread is the number of distinct sites it appears on. One aggregation merges a small
HyperLogLog sketch per line. Where a sketch is too close to the limit to decide, the line's
sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.storage import stored
from gatehouse.sources.tables import read_table

#: Sites from which on a line is boilerplate.
SPREAD_SITES = 10
#: Registers per sketch as a power of two; the relative error is 1.04 / sqrt(2**k).
SKETCH_BITS = 8


def _line_hash(line: Column) -> Column:
    """Lines are compared without outer white space and upper case; null for an empty line."""
    plain = F.lower(F.trim(F.translate(line, "\t\r", "  ")))
    return F.when(plain != "", F.xxhash64(plain))


def _lines(documents: DataFrame, site: str) -> DataFrame:
    """Every line that is not empty: ``line`` (its hash), ``site`` and ``place``.

    ``place`` orders all occurrences: document id, then a hash of the text and the line number.
    """
    cut = documents.select(F.col("doc_id"), F.col(site).alias("site"),
                           F.xxhash64("text").alias("version"),
                           F.posexplode(F.transform(F.split("text", "\n"), _line_hash)))
    return cut.where("col is not null").select(
        F.col("col").alias("line"), "site",
        F.struct(F.col("doc_id"), F.col("version"), F.col("pos")).alias("place"))


def boilerplate_lines(lines: DataFrame, sites: int = SPREAD_SITES) -> DataFrame:
    """Those of ``lines`` on at least ``sites`` distinct sites: ``line, first_place``.

    ``lines`` has ``line, site, place``; a null site is none.
    """
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.coalesce("site", F.lit("")), F.lit(SKETCH_BITS)))
        .alias("estimate"), F.max(F.col("site").isNull()).alias("has_null"),
        F.min("place").alias("first_place"), F.count("*").alias("n"))
    # A null site was sketched as one more; four standard errors leave no wrong decision.
    estimate = F.col("estimate") - F.coalesce(F.col("has_null"), F.lit(False)).cast("int")
    margin = max(1.0, 4 * 1.04 / 2 ** (SKETCH_BITS / 2) * sites)
    # Stored, so that the sketches are built once and the join below sees how few lines are left.
    spread = stored(spread.where(F.col("n") >= sites).select("line", "first_place", estimate.alias("sites")),
                    "line-spread")
    sure = spread.where(F.col("sites") > sites + margin)
    near = spread.where(F.col("sites").between(sites - margin, sites + margin))
    exact = (lines.join(near.select("line"), "line", "left_semi")
             .groupBy("line").agg(F.count_distinct("site").alias("sites"),
                                  F.min("place").alias("first_place"))
             .where(F.col("sites") >= sites))
    return sure.select("line", "first_place").unionByName(exact.select("line", "first_place"))


def find_boilerplate(documents: DataFrame, sites: int = SPREAD_SITES,
                     site: str = "source") -> DataFrame:
    """Boilerplate in every document: ``document`` (all given columns) and ``removed``.

    ``removed`` holds the numbers, from 0, of the lines to remove. The first occurrence of a line
    in the whole corpus stays, so that no wording is lost altogether. Rows that repeat an id and
    text are treated alike. A null text has no lines.
    """
    lines = stored(_lines(documents, site), "lines")  # cut and hashed only once
    # Stored, so that the join may split a line that stands in very many documents.
    found = (lines.join(stored(boilerplate_lines(lines, sites), "boilerplate"), "line")
             .where("place != first_place")
             .groupBy(F.col("place.doc_id").alias("id"), F.col("place.version").alias("version"))
             .agg(F.collect_set("place.pos").alias("found")))
    given = documents.select(F.struct("*").alias("document"))
    return (given.join(found, F.col("document.doc_id").eqNullSafe(F.col("id"))
                       & (F.xxhash64("document.text") == F.col("version")), "left")
            .select("document", F.sort_array(F.coalesce("found", F.array().cast("array<int>")))
                    .alias("removed")))


def remove_boilerplate(documents: DataFrame, sites: int = SPREAD_SITES,
                       site: str = "source") -> DataFrame:
    """The documents without boilerplate lines, other columns unchanged."""
    columns = documents.columns
    kept = F.filter(F.split("document.text", "\n"),
                    lambda line, at: ~F.array_contains("removed", at))
    text = F.when(F.size("removed") == 0, F.col("document.text")).otherwise(F.array_join(kept, "\n"))
    return find_boilerplate(documents, sites, site).select(
        *[text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in columns])


def run_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of every document and which of them are boilerplate, sites being the sources."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text", "source")
    return find_boilerplate(documents).select(
        "document.doc_id",
        F.coalesce(F.size(F.split("document.text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.size("removed").cast("long").alias("n_removed"), "removed")
