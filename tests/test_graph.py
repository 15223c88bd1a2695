"""Connected components against a brute-force union-find on small graphs."""

from __future__ import annotations

import random

import pytest

from gatehouse.operators.graph import connected_components
from gatehouse.plans.graphs import run_product_copurchase_components
from gatehouse.sources.tables import read_table


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graph_with_long_chain(spark, seed):
    rng = random.Random(seed)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(nodes[i], nodes[i + 1]) for i in range(40)]  # a chain of length 40
    edges += [(rng.choice(nodes), rng.choice(nodes)) for _ in range(40)]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "a string, b string"))
    assert {r["node"]: r["component"] for r in got.collect()} == union_find(nodes, edges)


def test_copurchase_components_match_union_find(spark, odd_dir):
    items = read_table(spark, odd_dir, "order_items").select("order_id", "product_id").collect()
    nodes = {r["product_id"] for r in items if r["product_id"] is not None}
    by_order = {}
    for r in items:
        if r["product_id"] is not None:
            by_order.setdefault(r["order_id"], []).append(r["product_id"])
    edges = [(ps[0], p) for ps in by_order.values() for p in ps[1:]]
    expected = union_find(nodes, edges)
    got = run_product_copurchase_components(spark, odd_dir).collect()
    assert {r["product_id"]: r["component_id"] for r in got} == expected
    sizes = {}
    for component in expected.values():
        sizes[component] = sizes.get(component, 0) + 1
    assert all(r["component_size"] == sizes[r["component_id"]] for r in got)
