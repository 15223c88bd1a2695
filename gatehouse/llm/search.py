"""Exact search for the vectors of largest inner product.

Vectors are dealt to shards and each shard forms a ball tree: nested balls of nearby vectors.
No vector in a ball of centre c and radius r scores more than q.c + |q| r for a query q, so a
ball is skipped once that bound is below the query's current k-th best score. Balls with higher
bounds come first, and the k-th scores found in one shard carry over to the others.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.llm.storage import stored
from gatehouse.sources.tables import read_table

NEIGHBOURS = 20
SHARD_VECTORS = 16_384
QUERY_BLOCK = 8_192
_LEAF = 128
_NO_ID = np.iinfo(np.int64).max
_NO_SCORE = np.iinfo(np.int64).min


class Ball(NamedTuple):
    centre: np.ndarray
    radius: float
    rows: np.ndarray  # of all vectors inside
    halves: tuple[Ball, Ball] | None


def ball_tree(vectors: np.ndarray, rows: np.ndarray) -> Ball:
    """Halve the vectors along the line between two far ones until few are left."""
    own = vectors[rows]
    centre = own.mean(axis=0)
    away = np.linalg.norm(own - centre, axis=1)
    radius = float(away.max())
    if len(rows) <= _LEAF or radius == 0:
        return Ball(centre, radius, rows, None)
    one = own[away.argmax()]
    other = own[np.linalg.norm(own - one, axis=1).argmax()]
    order = np.argsort(own @ (other - one), kind="stable")
    middle = len(rows) // 2
    return Ball(centre, radius, rows, (ball_tree(vectors, rows[order[:middle]]),
                                       ball_tree(vectors, rows[order[middle:]])))


class Best:
    """The k best scores of each query so far, ties to the smaller id."""

    def __init__(self, least: np.ndarray, k: int):
        self.scores = np.full((len(least), k), _NO_SCORE, np.int64)
        self.ids = np.full((len(least), k), _NO_ID, np.int64)
        self.least = least  # k-th best score known from elsewhere

    def needed(self, queries: np.ndarray) -> np.ndarray:
        """Scores below these cannot be among the best any more."""
        return np.maximum(self.scores[queries, -1], self.least[queries])

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer the same vectors to some queries; ``scores`` has a row for each query."""
        useful = (scores >= self.needed(queries)[:, None]).any(axis=1)
        queries, scores = queries[useful], scores[useful]
        every = np.hstack([self.scores[queries], scores])
        named = np.hstack([self.ids[queries], np.broadcast_to(ids, scores.shape)])
        order = np.lexsort((named, ~every))  # ~x falls as x rises
        order = order[:, :self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(every, order, axis=1)
        self.ids[queries] = np.take_along_axis(named, order, axis=1)


def search(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, vectors: np.ndarray,
           ids: np.ndarray, k: int) -> Best:
    """The k best vectors for each query, leaving out those that bear the query's own id."""
    best = Best(least, k)
    place, centres = queries.astype(np.float64), vectors.astype(np.float64)
    reach = np.linalg.norm(place, axis=1)
    longest = np.linalg.norm(centres, axis=1).max(initial=0.0)
    # Products of floating-point numbers are exact below 2**53, and much faster.
    exact = reach.max(initial=0.0) * longest < 2.0 ** 52
    slack = 1e-9 * (1 + reach * longest)

    def bound(ball: Ball, active: np.ndarray) -> np.ndarray:
        return place[active] @ ball.centre + reach[active] * ball.radius + slack[active]

    waiting = [(ball_tree(centres, np.arange(len(ids))), np.arange(len(query_ids)))]
    while waiting:
        ball, active = waiting.pop()
        active = active[bound(ball, active) >= best.needed(active)]
        if not len(active):
            continue
        if ball.halves:
            halves = sorted(ball.halves, key=lambda half: bound(half, active).sum())
            waiting += [(half, active) for half in halves]  # the higher bound is taken first
            continue
        for rows in np.array_split(ball.rows, -(-len(ball.rows) // _LEAF)):
            scores = (np.rint(place[active] @ centres[rows].T).astype(np.int64) if exact
                      else queries[active] @ vectors[rows].T)
            scores[query_ids[active][:, None] == ids[rows]] = _NO_SCORE
            best.add(active, ids[rows], scores)
    return best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _distinct(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids and vectors without repeated rows."""
    if len(np.unique(ids)) < len(ids):
        rows = np.unique(np.column_stack([ids, vectors]), axis=0)
        ids, vectors = rows[:, 0], rows[:, 1:]
    return ids, vectors


def _search_groups(k: int):
    def found(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        ids, versions = queries["query_id"].to_numpy(), queries["version"].to_numpy()
        if len(ids) and len(vectors):
            # Equal ids are in the same shard.
            vec_ids, matrix = _distinct(vectors["vec_id"].to_numpy(), _matrix(vectors["vector"]))
            best = search(_matrix(queries["query"]), ids, queries["least"].to_numpy(),
                          matrix, vec_ids, k)
            query, rank = np.nonzero(best.scores > _NO_SCORE)
            columns = [ids[query], versions[query], best.ids[query, rank], best.scores[query, rank]]
        else:
            columns = [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(["query_id", "version", "vec_id", "score"], columns)))

    return found


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id", "version").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS,
                 shard_vectors: int = SHARD_VECTORS, query_block: int = QUERY_BLOCK) -> DataFrame:
    """For each query the k vectors of largest inner product: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; ``is_query`` picks the
    queries among them. A query's own id is no result. Rows with a null in either column take no
    part, and only vectors of the same length are compared. Fewer than k rows are returned where
    there are not more. Repeated rows count once, as queries and as results; different vectors
    under one id are searched and ranked each on its own. Each task sees one block of queries and
    one shard, both of bounded size.
    """
    given = stored(vectors.where("vec_id is not null and vector is not null and size(vector) > 0")
                   .select("vec_id", "vector", F.size("vector").alias("length"),
                           is_query.alias("is_query")), "vectors")
    total, asked = given.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = max(1, -(-total // shard_vectors)), max(1, -(-asked // query_block))

    def dealt(salt: int, groups: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(groups)).cast("int")

    queries = given.where("is_query").select(
        "length", F.col("vec_id").alias("query_id"), F.col("vector").alias("query"),
        F.xxhash64("vector").alias("version"), dealt(1, blocks).alias("block")).distinct()
    sharded = given.select("length", "vec_id", "vector", dealt(2, shards).alias("shard"))
    keys = ["length", "block", "shard"]

    def searched(asking: DataFrame, shard_of_block: Column) -> DataFrame:
        """Search the shards that ``shard_of_block`` lists for each block of queries."""
        left = asking.withColumn("shard", F.explode(shard_of_block))
        right = (sharded.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
                 .where(F.array_contains(shard_of_block, F.col("shard")))
                 .select("vec_id", "vector", *[F.col(key).alias(f"in_{key}") for key in keys]))
        return left.groupBy(*keys).cogroup(
            right.groupBy(*[f"in_{key}" for key in keys])).applyInArrow(
            _search_groups(k), "query_id long, version long, vec_id long, score long")

    home = F.pmod("block", F.lit(shards)).cast("int")
    first = searched(queries.withColumn("least", F.lit(_NO_SCORE)), F.array(home))
    if shards > 1:
        first = stored(first, "first-neighbours")
        kth = first.groupBy("query_id", "version").agg(
            F.when(F.count("*") >= k, F.min("score")).otherwise(F.lit(_NO_SCORE)).alias("least"))
        asking = queries.join(kth, ["query_id", "version"], "left").withColumn(
            "least", F.coalesce("least", F.lit(_NO_SCORE)))
        others = F.array_except(F.sequence(F.lit(0), F.lit(shards - 1)), F.array(home))
        first = first.unionByName(searched(asking, others))
    return _ranked(first, k).select("query_id", "rank", "vec_id", "score")


def run_vector_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth one, components being counted in 64ths.

    Vectors that hold a null or a value that is not finite take no part.
    """
    table = read_table(spark, source_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    vectors = table.where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return top_products(vectors, F.col("vec_id") % 20 == 0)
