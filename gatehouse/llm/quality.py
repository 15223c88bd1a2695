"""Choose documents that resemble a target set, by importance resampling.

Two generative models of hashed n-grams are counted, one over target texts and one over the
whole corpus. A document's log weight is how much likelier the target model makes it. Adding
Gumbel noise and taking the k largest draws k documents without replacement, in proportion to
their weights; the lower the temperature, the closer the draw keeps to the weights.

Log weights grow with a text's length and mostly lie far apart. At the default temperature the noise
therefore hardly ever changes who is drawn: the result is close to the k best documents. Raise the
temperature to draw a more varied set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.llm.words import Piece, byte_table, mix, pieces
from gatehouse.session import ensure_checkpoint_dir
from gatehouse.sources.tables import read_table

#: Words, and runs of punctuation, which tell mark-up and debris from prose.
TOKENS = byte_table(others="!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", fold=False)
#: Cells that n-grams are hashed into; the models have this size whatever the corpus.
CELLS = 1 << 16
#: Labelled documents that the target model and the number to keep are taken from at most.
LABELLED_DOCUMENTS = 20_000
TEMPERATURE = 0.1


def _cells(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Text and cell of every token and every pair of neighbouring tokens.

    A token equal to the one before counts as a repeat, whatever it says.
    """
    token, text = piece.hash.copy(), piece.text
    again = np.zeros(len(token), bool)
    again[1:] = (piece.hash[1:] == piece.hash[:-1]) & (text[1:] == text[:-1])
    token[again] = 1
    pair = mix(token[:-1] * np.uint64(3) + token[1:])[text[1:] == text[:-1]]
    of_pair = text[1:][text[1:] == text[:-1]]
    return (np.concatenate([text, of_pair]),
            (np.concatenate([token, pair]) & np.uint64(CELLS - 1)).astype(np.int64))


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams per cell in all texts (``all``) and in target texts (``target``) of a partition."""
    counts = np.zeros((2, CELLS), np.int64)
    for batch in batches:
        target, first = batch.column("target").to_numpy(zero_copy_only=False), 0
        for piece in pieces(batch.column("text"), TOKENS):
            text, cell = _cells(piece)
            counts[0] += np.bincount(cell, minlength=CELLS)
            chosen = target[first:first + piece.texts][text]
            counts[1] += np.bincount(cell[chosen], minlength=CELLS)
            first += piece.texts
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]),
                                      pa.array(counts[1][used])], ["cell", "all", "target"])


def _sample(labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` labelled ids (``doc_id, quality``); of contradicting labels the lower."""
    return (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
            .groupBy("doc_id").agg(F.min("quality").alias("quality"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))


def fit(documents: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> np.ndarray:
    """Log ratio of the target model to the corpus model for every cell.

    The corpus model counts all documents. The target model counts those labelled with
    ``quality`` 1, of at most ``most`` labelled ones. Both are smoothed by the other's share, so
    a cell without target texts has a low ratio but not an endless one.
    """
    target = _sample(labels, most).where("quality = 1").select("doc_id", F.lit(True).alias("target"))
    marked = (documents.select("doc_id", "text").join(F.broadcast(target), "doc_id", "left")
              .select("text", F.coalesce("target", F.lit(False)).alias("target")))
    counts = (marked.mapInArrow(_count_cells, "cell long, all long, target long")
              .groupBy("cell").agg(F.sum("all").alias("all"), F.sum("target").alias("target"))
              .toPandas())
    everything, chosen = np.zeros(CELLS), np.zeros(CELLS)
    everything[counts["cell"]], chosen[counts["cell"]] = counts["all"], counts["target"]
    share = (everything + 1) / (everything + 1).sum()
    # Worth a few n-grams of evidence, spread like the corpus.
    chosen = chosen + 4 * share * CELLS * min(1.0, chosen.sum() / max(1.0, everything.sum()))
    return np.log(chosen / max(chosen.sum(), 1e-9) / share) if chosen.sum() else np.zeros(CELLS)


def log_weight_udf(ratios: np.ndarray):
    """Column function: how much likelier a text is as a target text, as a logarithm.

    0 for a text without tokens, which tells neither way.
    """
    table = ratios.astype(np.float32)

    @F.arrow_udf(T.DoubleType())
    def log_weight(texts: pa.Array) -> pa.Array:
        weights = [np.zeros(0)]
        for piece in pieces(texts, TOKENS):
            text, cell = _cells(piece)
            weights.append(np.bincount(text, table[cell], minlength=piece.texts))
        return pa.array(np.concatenate(weights))

    return log_weight


def gumbel(seed: int, *columns: Column) -> Column:
    """Gumbel noise fixed by a seed and the values of some columns."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    return -F.log(-F.log(uniform))


def best_cutoff(weights: np.ndarray, good: np.ndarray) -> float:
    """The log weight that tells labelled texts apart with the fewest mistakes.

    Halfway between the two neighbours; everything passes if no text is labelled bad.
    """
    if good.all():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    mistakes = np.r_[0, np.cumsum(np.where(good, 1, -1))]
    mistakes[1:-1][weights[1:] == weights[:-1]] = len(good)  # no cut between equal weights
    best = int(np.argmin(mistakes))
    around = np.r_[weights[0] - 1, weights, weights[-1] + 1]
    return float((around[best] + around[best + 1]) / 2)


def kth_largest(values: DataFrame, column: str, k: int, cells: int = 10_000) -> float:
    """The k-th largest value of a column, exactly, from a few passes over histograms."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while high > low:
        width = (high - low) / cells
        if width <= 0 or low + width == low:
            break
        cell = F.least(F.floor((F.col(column) - low) / width), F.lit(cells - 1))
        within = values.where(F.col(column).between(low, high))
        counts = (within.groupBy(cell.alias("cell"))
                  .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                  .toPandas().sort_values("cell", ascending=False))
        before = counts["n"].cumsum() - counts["n"]
        chosen = counts[before < k].iloc[-1]
        k -= int(before[chosen.name])
        low, high = float(chosen["low"]), float(chosen["high"])
    return low


class Selection:
    """A fitted draw: scores documents and says which ones it takes."""

    def __init__(self, ratios: np.ndarray, temperature: float, seed: int):
        self.ratios, self.temperature, self.seed = ratios, temperature, seed
        self.threshold = -np.inf

    def key(self, log_weight: Column, *identity: Column) -> Column:
        return log_weight / F.lit(self.temperature) + gumbel(self.seed, *identity)

    def scored(self, documents: DataFrame) -> DataFrame:
        """``document`` (a struct of all given columns), ``log_weight`` and ``key``."""
        return (documents.select(F.struct("*").alias("document"),
                                 log_weight_udf(self.ratios)("text").alias("log_weight"))
                .withColumn("key", self.key(F.col("log_weight"), F.col("document.doc_id"),
                                            F.col("document.text"))))


def resample(documents: DataFrame, labels: DataFrame, keep: int | None = None,
             temperature: float = TEMPERATURE, seed: int = 0,
             most: int = LABELLED_DOCUMENTS) -> tuple[Selection, DataFrame]:
    """Fit the models and draw ``keep`` documents; returns the draw and all scores.

    By default as many are drawn as have a log weight on the good side of the cutoff that best
    separates the labelled documents. The scores (``doc_id, log_weight, key``, one row for each
    given) are stored, so they are computed once. Rows with equal keys are taken or left alike.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    selection = Selection(fit(documents, labels, most), temperature, seed)
    scores = selection.scored(documents).select("document.doc_id", "log_weight", "key").checkpoint()
    if keep is None:
        known: pd.DataFrame = scores.join(F.broadcast(_sample(labels, most)), "doc_id").select(
            "log_weight", "quality").toPandas()
        cutoff = best_cutoff(known["log_weight"].to_numpy(), known["quality"].to_numpy() == 1) \
            if len(known) else -np.inf
        keep = scores.where(F.col("log_weight") >= F.lit(float(cutoff))).count()
    total = scores.count()
    if keep < total:
        selection.threshold = kth_largest(scores, "key", keep) if keep else np.inf
    return selection, scores


def keep_target_like(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents drawn by ``resample``, columns unchanged."""
    selection, _ = resample(documents, labels, **options)
    return (selection.scored(documents).where(F.col("key") >= F.lit(float(selection.threshold)))
            .select("document.*"))


def run_quality_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log weight of all documents and whether the draw keeps them."""
    selection, scores = resample(read_table(spark, source_dir, "documents"),
                                 read_table(spark, source_dir, "labels"))
    return scores.withColumn("kept", F.col("key") >= F.lit(float(selection.threshold)))
