"""Hard negatives against scoring and sorting every pair."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gatehouse.llm.hard_negatives import hard_negatives, whole_vectors

DDL = "vec_id long, label int, vector array<long>"


def by_all_pairs(rows, every, k):
    want = []
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, other)), i, own == label)
                        for i, own, other in rows if i != anchor)
        for positive, i, _ in [r for r in ranked if r[2]][:k]:
            fitting = [(n, j) for n, j, same in ranked
                       if not same and 4 * -positive <= 5 * -n <= 5 * -positive][:k]
            want += [(anchor, i, rank, j, -positive, -n) for rank, (n, j) in enumerate(fitting, 1)]
    return sorted(want)


@pytest.mark.parametrize("sizes", [{}, {"shard_vectors": 60, "anchor_block": 9}])
def test_equals_all_pairs(spark, sizes):
    rng = random.Random(8)
    rows = [(i, rng.randrange(4), [rng.randrange(-6, 9) for _ in range(3)]) for i in range(300)]
    rows += [(1000 + i, i % 2, [5, 5, 5]) for i in range(150)]  # ties go to the smaller id
    rows += [(2000, 77, [1, 2, 3]), (2010, 78, [0, 0, 0]), (2011, 78, [0, 0, 0])]
    want = by_all_pairs(rows, 10, 5)
    assert len(want) > 300
    frame = spark.createDataFrame(rows + rows[:40], DDL)  # repeated rows count once
    got = hard_negatives(frame, F.col("vec_id") % 10 == 0, **sizes)
    assert sorted(map(tuple, got.collect())) == want


def test_incomplete_rows_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, 0, [0.5, -0.25]), (2, None, [1.0, 1.0]), (3, 0, None), (4, 0, [1.0, None]), (5, 0, [nan, 1.0]),
            (6, 0, [1.0, -inf]), (7, 1, []), (None, 1, [1.0, 1.0]), (8, 1, [0.001, 0.999])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    got = whole_vectors(frame, "embedding", 256).collect()
    assert [tuple(r) for r in got] == [(1, 0, [128, -64]), (8, 1, [0, 255])]


def test_nothing_to_compare(spark):
    alone = spark.createDataFrame([(0, 1, [1, 2])], DDL)
    assert hard_negatives(alone, F.lit(True)).count() == 0
    assert hard_negatives(alone.limit(0), F.lit(True)).count() == 0
