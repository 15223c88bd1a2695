"""Proofs of the dataset manifest against a tree hashed node by node."""

from __future__ import annotations

import collections
import hashlib

import pytest
from pyspark.sql import functions as F

from gatehouse.llm.manifest import dataset_manifest, folded, leaf_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(leaves):
    """The top of the tree, and for every leaf its place and siblings at each level."""
    ways, below, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        parents, over = [], []
        for k in range(0, len(nodes), 8):
            run = nodes[k:k + 8]
            for place in range(len(run)):
                for leaf in below[k + place]:
                    ways[leaf].append((place, run[:place] + run[place + 1:]))
            parents.append(digest(*run))
            over.append([leaf for part in below[k:k + 8] for leaf in part])
        nodes, below = parents, over
    return nodes[0], ways


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_every_proof_equals_a_plain_tree(spark, levels):
    """Small blocks take several rounds of exchange, with subtrees that lack blocks."""
    sizes = {"en": 601, "de": 65, "fr": 8, None: 9, "": 1, "é": 70}
    rows = [(k * 7 % 1009, lang, f"text {k} É" if k % 5 else None) for lang, n in sizes.items()
            for k in range(n)]
    rows += [(None, "en", ""), (7, "en", "same id"), (7, "en", "same id")]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumns(
        {c: F.lit("other") for c in ("tree", "leaf", "position", "size", "block")})
    fields = [F.col(c) for c in ("doc_id", "lang", "text")]
    got = dataset_manifest(frame, leaf_digest(*fields), keep=["text", "size"], levels=levels).withColumn(
        "folded", folded(F.col("leaf"), F.col("proof"))).collect()
    trees = collections.defaultdict(list)
    for doc_id, lang, text in rows:
        trees[lang].append((doc_id is not None, doc_id, digest(field(doc_id), field(lang), field(text))))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: sorted(trees[lang], key=lambda r: (r[0], r[1] or 0, r[2])) for lang in order}
    tops = {lang: climb([leaf for *_, leaf in leaves[lang]]) for lang in order}
    root, last = climb([tops[lang][0] for lang in order])
    want = [(doc_id, leaf, tops[lang][0], root, way + end) for lang, end in zip(order, last)
            for (_, doc_id, leaf), way in zip(leaves[lang], tops[lang][1])]
    found = [(r["doc_id"], r["leaf"], r["subroot"], r["root"],
              [(level["place"], level["siblings"]) for level in r["proof"]]) for r in got]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert {r["folded"] for r in got} == {root} and {r["size"] for r in got} == {"other"}


def test_a_changed_row_leads_to_another_root(spark):
    frame = spark.createDataFrame([(i, "en", f"T{i}") for i in range(20)], "doc_id long, lang string, text string")
    changed = leaf_digest(F.col("doc_id"), F.lower("text"))
    proven = dataset_manifest(frame.withColumn("copy", changed), leaf_digest(F.col("doc_id"), F.col("text")),
                              keep=["copy"])
    assert proven.where(folded(F.col("copy"), F.col("proof")) == F.col("root")).count() == 0


def test_a_single_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, None, "a")], "doc_id long, lang string, text string")
    row = dataset_manifest(one, leaf_digest(F.col("text"))).first()
    assert row["leaf"] == row["subroot"] == row["root"] == digest("1:a") and row["proof"] == []
    assert dataset_manifest(one.limit(0), leaf_digest(F.col("text"))).count() == 0
