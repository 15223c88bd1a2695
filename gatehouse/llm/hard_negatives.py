"""Hard negatives: vectors of another label that score almost as high as a positive.

For every anchor, its best vectors of the same label are the positives. A negative suits a
positive if its score lies in a window that ends at the positive's score. These windows overlap,
but their upper ends cut the scores into disjoint slots. Each task keeps the best negatives of each
slot, the best of all tasks are merged slot by slot, and going down from a positive's own slot
then answers its window. So the vectors are scored once for all windows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.storage import stored

POSITIVES = 5
NEGATIVES = 5
#: Least share of the positive's score, as a fraction of whole numbers.
LEAST_SHARE = (4, 5)
SHARD_VECTORS = 16_384
ANCHOR_BLOCK = 4_096
_TILE = 2_000_000  # scores held at a time


def whole_vectors(rows: DataFrame, vector: str, scale: int) -> DataFrame:
    """``vec_id, label, vector`` with each component counted in parts of ``scale``, rounded down.

    Rows without id, label or vector, and vectors holding nulls or values that are not finite, are
    left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
                       & (F.size(vector) > 0))
            .select("vec_id", "label", F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
                    .alias("vector")))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    a, b = anchors.astype(np.float64), vectors.astype(np.float64)
    longest = np.linalg.norm(a, axis=1).max(initial=0) * np.linalg.norm(b, axis=1).max(initial=0)
    if longest < 2.0 ** 52:  # floating-point numbers are exact up to here, and much faster
        return np.rint(a @ b.T).astype(np.int64)
    return anchors @ vectors.T


def _best(group: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores of each group, ties to the smaller id."""
    order = np.lexsort((ids, ~scores, group))  # ~x falls as x rises
    sorted_group = group[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_group, sorted_group)
    return order[rank < k]


def _over_tiles(pick: Callable) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Apply ``pick`` to bounded pieces of the scores between anchors and vectors."""
    def found(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        parts = []
        if len(anchors) and len(vectors):
            vector_ids, vector_labels = vectors["vec_id"].to_numpy(), vectors["label"].to_numpy()
            matrix = _matrix(vectors["vector"])
            rows = max(1, _TILE // len(vector_ids))
            for start in range(0, len(anchors), rows):
                tile = anchors.slice(start, rows)
                ids, labels = tile["anchor_id"].to_numpy(), tile["anchor_label"].to_numpy()
                scores = _products(_matrix(tile["anchor"]), matrix)
                at, column, slot = pick(tile, ids, labels, scores, vector_ids, vector_labels)
                parts.append([ids[at], slot, vector_ids[column], scores[at, column]])
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(["anchor_id", "slot", "vec_id", "score"],
                                 [pa.array(c, pa.int64()) for c in columns])))

    return found


def _pick_positives(k: int):
    def pick(tile, ids, labels, scores, vector_ids, vector_labels):
        same = (labels[:, None] == vector_labels) & (ids[:, None] != vector_ids)
        at, column = np.nonzero(same)
        best = _best(at, scores[at, column], vector_ids[column], k)
        return at[best], column[best], np.zeros(len(best), np.int64)

    return pick


def _pick_negatives(k: int, share: tuple[int, int]):
    def pick(tile, ids, labels, scores, vector_ids, vector_labels):
        limits = tile["limits"].to_pylist()  # scores of the positives, falling
        width = max(map(len, limits))
        upper = np.array([own + [own[-1]] * (width - len(own)) for own in limits], np.int64)
        wanted = ((labels[:, None] != vector_labels) & (scores <= upper[:, :1])
                  & (scores * share[1] >= upper[:, -1:] * share[0]))
        at, column = np.nonzero(wanted)
        given = scores[at, column]
        slot = sum((given <= upper[at, k]).astype(np.int64) for k in range(width))
        best = _best(at * (width + 1) + slot, given, vector_ids[column], k)
        # Beyond an anchor's last positive the limits repeat, and so do the slots.
        count = np.fromiter(map(len, limits), np.int64)
        return at[best], column[best], np.minimum(slot, count[at])[best]

    return pick


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, least_share: tuple[int, int] = LEAST_SHARE,
                   shard_vectors: int = SHARD_VECTORS, anchor_block: int = ANCHOR_BLOCK) -> DataFrame:
    """The best negatives of each anchor's positives.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of whole numbers, none of them
    null; ``is_anchor`` picks the anchors. Scores are inner products, and ties go to the smaller id.
    An anchor's positives are its ``positives`` best other vectors of its label; a positive's
    negatives are its ``negatives`` best vectors of other labels that score at most as high, and at
    least ``least_share`` of it. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``, fewer rows where fewer fit. Only vectors of the same length are
    compared. Repeated rows count once; of rows that share an id, the smallest label and vector do.
    """
    single = vectors.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    given = stored(single.select("vec_id", F.col("row.label").cast("long").alias("label"), "row.vector",
                                 F.size("row.vector").alias("length"))
                   .withColumn("is_anchor", is_anchor), "labelled-vectors")
    total, asked = given.agg(F.count("*"), F.count_if("is_anchor")).first()
    shards, blocks = max(1, -(-total // shard_vectors)), max(1, -(-asked // anchor_block))

    def dealt(salt: int, groups: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(groups))

    def every(groups: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))

    anchors = given.where("is_anchor").select(
        "length", dealt(1, blocks).alias("block"), F.col("vec_id").alias("anchor_id"),
        F.col("label").alias("anchor_label"), F.col("vector").alias("anchor"))
    # New names, as both sides of the cogroup come from the same table.
    grid = given.select(F.col("length").alias("to_length"), every(blocks).alias("to_block"),
                        dealt(2, shards).alias("to_shard"), "vec_id", "label", "vector").groupBy(
                            "to_length", "to_block", "to_shard")

    def scored(asking: DataFrame, pick: Callable) -> DataFrame:
        asking = asking.withColumn("shard", every(shards))
        return asking.groupBy("length", "block", "shard").cogroup(grid).applyInArrow(
            _over_tiles(pick), "anchor_id long, slot long, vec_id long, score long")

    def best(found: DataFrame, k: int) -> DataFrame:
        order = Window.partitionBy("anchor_id", "slot").orderBy(F.col("score").desc(), "vec_id")
        return found.withColumn("at", F.row_number().over(order)).where(F.col("at") <= k)

    by_anchor = best(scored(anchors, _pick_positives(positives)), positives).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id"))).alias("found"))
    by_anchor = stored(by_anchor, "positives")
    limits = by_anchor.select("anchor_id", F.transform("found", lambda p: -p["below"]).alias("limits"))
    in_slots = best(scored(anchors.join(limits, "anchor_id"), _pick_negatives(negatives, least_share)),
                    negatives)
    # From the highest slot down, so the first that fit a window are its best.
    merged = in_slots.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("slot", (-F.col("score")).alias("below"), "vec_id")))
        .alias("negatives"))
    pairs = by_anchor.join(merged, "anchor_id").select(
        "anchor_id", "negatives", F.posexplode("found").alias("own", "positive"))
    positive_score = -F.col("positive.below")
    window = F.filter("negatives", lambda n: (n["slot"] > F.col("own"))
                      & (-n["below"] * least_share[1] >= positive_score * least_share[0]))
    return (pairs.select("anchor_id", F.col("positive.vec_id").alias("positive_id"),
                         positive_score.alias("positive_score"),
                         F.posexplode(F.slice(window, 1, negatives)).alias("at", "negative"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"),
                    F.col("negative.vec_id").alias("negative_id"), "positive_score",
                    (-F.col("negative.below")).alias("negative_score")))
