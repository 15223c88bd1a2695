"""Vector search against scoring every pair."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gatehouse.llm.search import top_products


@pytest.mark.parametrize("sizes", [{}, {"shard_vectors": 150, "query_block": 20}])
def test_search_equals_all_pairs(spark, sizes):
    rng = random.Random(6)
    rows = [(i, [rng.randrange(-9, 9) for _ in range(4)]) for i in range(500)]
    rows += [(1000 + i, [3, 3, 3, 3]) for i in range(200)]  # ties go to the smaller id
    odd = [(None, [1, 1, 1, 1]), (2000, None), (2001, []), (2002, [1, 2])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    got = {}
    for row in top_products(frame, F.col("vec_id") % 10 == 0, k=7, **sizes).orderBy("rank").collect():
        got.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    for query, vector in rows:
        if query % 10 == 0:
            scores = [(-sum(a * b for a, b in zip(vector, other)), i) for i, other in rows if i != query]
            assert got.pop(query) == [(i, -score) for score, i in sorted(scores)[:7]]
    assert not got


@pytest.mark.parametrize("sizes", [{}, {"shard_vectors": 20, "query_block": 5}])
def test_repeated_rows_count_once(spark, sizes):
    rng = random.Random(7)
    rows = [(i, [rng.randrange(-9, 9) for _ in range(4)]) for i in range(60)]
    rows.append((0, [9, -9, 9, -9]))  # a second vector under the same id

    def found(given):
        frame = spark.createDataFrame(given, "vec_id long, vector array<long>")
        return sorted(map(tuple, top_products(frame, F.col("vec_id") % 10 == 0, k=7, **sizes).collect()))

    once = found(rows)
    assert len(once) == 7 * 7
    assert found(rows + rows) == once


def test_nothing_to_search(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert top_products(empty, F.lit(True)).count() == 0
