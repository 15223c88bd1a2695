"""Mix sources to target weights by repeating documents.

The whole mix is as large as the corpus, measured in words. Sources share it by weight, and
no source is repeated more than ``max_repeats`` times: what such a source cannot fill goes to
the others, again by weight. A document of a source with repetition rate r is emitted
floor(r) times, plus once more with probability r - floor(r), decided by a seeded hash.
A few long documents can carry a source far off its target by chance, so each source draws
under several seeds and keeps the one that comes nearest.
Every step is a DataFrame expression; sources are pre-aggregated before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.llm.storage import stored
from gatehouse.sources.tables import read_table

#: Weights dealt to the sources in alphabetical order, starting over when they run out.
SOURCE_WEIGHTS = (5, 2, 1)
#: Seeds that each source tries for its draw.
DRAWS = 32


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS,
                   max_repeats: float = 3.0) -> DataFrame:
    """Words that each source should give: ``source, source_size, target, rate``.

    ``sizes`` has one row per source (``source, source_size``), null being a source too.
    Sources are ordered by code point with null last, and take the weights in turn. A source
    is full when its share exceeds ``max_repeats`` times its size. Shares rise with one common
    level, so sources fill up in the order of their limit per unit of weight, and the level is
    found from running sums in that order.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    given = (sizes
             .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                turn.cast("int")))
             .withColumn("most", F.col("source_size") * F.lit(float(max_repeats))))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # The level if this source and all that fill up later stay below their limits.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    levels = given.withColumn("level", level)
    # It rises while full sources are passed and falls after them, so the highest one holds.
    target = F.least(F.col("most"), F.max("level").over(everything) * F.col("weight"))
    return (levels.withColumn("target", target)
            .select("source", "source_size", "target",
                    F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                    .otherwise(0.0).alias("rate")))


def copies_per_document(documents: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS,
                        max_repeats: float = 3.0, seed: int = 0) -> DataFrame:
    """How often the mix holds each document.

    Needs ``doc_id, text, source``. Returns ``document`` (a struct of all given columns, so
    that their names never clash), ``size``, ``source_size``, ``target`` and ``copies``. Null
    and empty texts have size 0, and a source without any word is not taken. The draw depends
    on the seed, the id and the text only, so reruns agree and repeated rows are drawn alike.
    """
    sized = documents.select(F.struct("*").alias("document"), word_count(F.col("text")).alias("size"))
    sizes = sized.groupBy(F.col("document.source").alias("source")).agg(
        F.sum("size").alias("source_size"))
    # Tables of one row per source are stored, so that their size is known and the texts need not be
    # shuffled to meet them.
    targets = stored(source_targets(sizes, weights, max_repeats), "source-targets")

    def drawn(by: Column) -> Column:
        """1 if the document's extra copy is drawn under a seed."""
        key = F.xxhash64("document.doc_id", "document.text")
        share = F.pmod(F.xxhash64(key, by), F.lit(1 << 40)) / F.lit(float(1 << 40))
        return (share < F.col("rate") - F.floor("rate")).cast("long")

    def with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
        return rows.join(sources, F.col("document.source").eqNullSafe(F.col("source")))

    seeds = [F.lit(seed * DRAWS + k).cast("long") for k in range(DRAWS)]
    trials = (with_source(sized, targets)
              .groupBy("source", "source_size", "target", "rate")
              .agg(F.array(*[F.sum(F.col("size") * drawn(k)) for k in seeds]).alias("extra")))
    missed = F.transform("extra", lambda extra, k: F.struct(
        F.abs(F.floor("rate") * F.col("source_size") + extra - F.col("target")), k.alias("k")))
    chosen = stored(trials.withColumn("draw", seed * DRAWS + F.array_min(missed)["k"].cast("long")),
                    "source-draws")
    return with_source(sized, chosen).select(
        "document", "size", "source_size", "target",
        (F.floor("rate") + drawn(F.col("draw"))).cast("long").alias("copies"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS,
                max_repeats: float = 3.0, seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as often as its source's rate asks, columns unchanged."""
    return (copies_per_document(documents, weights, max_repeats, seed)
            .where("copies > 0")
            .select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("document.*"))


def run_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix takes from every document, and its source's size and target."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text", "source")
    return copies_per_document(documents).select(
        "document.doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "document.source", "copies")
