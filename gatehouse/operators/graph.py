"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star method of Kiveris et al. ("Connected
Components in MapReduce and Beyond", SoCC 2014): every round is a few grouped
aggregates and joins on node ids, and the number of rounds grows with the logarithm of
the component size rather than its diameter. Each node ends linked to the smallest node
of its component. Lineage is cut every round with a reliable checkpoint, so a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.session import ensure_checkpoint_dir


def _oriented(edges: DataFrame, dedupe: bool = True) -> DataFrame:
    """Edges as (hi, lo) with hi > lo, self-loops removed, and repeats unless ``dedupe``."""
    oriented = (edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                .where(F.col("hi") != F.col("lo")))
    return oriented.distinct() if dedupe else oriented


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    linked = both.join(smallest, "u").where(F.col("v") > F.col("u"))
    # Repeats are harmless here: the small-star step groups and de-duplicates.
    return _oriented(linked.select(F.col("v").alias("a"), F.col("m").alias("b")), dedupe=False)


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    spokes = edges.join(smallest, "hi").select(F.col("lo").alias("a"), F.col("m").alias("b"))
    hub = smallest.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    return _oriented(spokes.unionByName(hub))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node links to at most one smaller node, which links nowhere further.

    Every round preserves connectivity, so once the edges form such stars, each star is a
    whole component centred on its smallest node and the rounds can stop.
    """
    marks = (edges.select(F.col("hi").alias("node"), F.lit(1).alias("out"),
                          F.lit(0).alias("target"))
             .unionByName(edges.select(F.col("lo").alias("node"), F.lit(0).alias("out"),
                                       F.lit(1).alias("target"))))
    per_node = marks.groupBy("node").agg(F.sum("out").alias("out"),
                                         F.max("target").alias("target"))
    return per_node.where((F.col("out") > 1)
                          | ((F.col("out") >= 1) & (F.col("target") == 1))).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has one column ``node``; ``edges`` has columns ``a`` and ``b``. Returns
    ``node, component`` for every node, isolated nodes labelled with themselves.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    current = _oriented(edges).checkpoint()
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint()
    labels = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return (nodes.distinct().join(labels, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def star_edges(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """Edges linking each member of a group to the group's smallest member.

    Connects every group's members with one edge per member instead of one per pair, so
    a large group adds edges in proportion to its size. The smallest member comes from a
    per-group aggregate joined back, which adaptive execution can split for a huge group.
    """
    pairs = memberships.select(group, member).where(F.col(member).isNotNull()).distinct()
    first = pairs.groupBy(group).agg(F.min(member).alias("b"))
    return (pairs.join(first, group)
            .where(F.col(member) != F.col("b"))
            .select(F.col(member).alias("a"), "b"))
