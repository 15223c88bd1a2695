"""Merkle manifest of a dataset: prove of any row that it is unchanged.

Rows become leaves, and eight neighbouring nodes at a time are hashed into one until each group
of rows has a single root. A row's proof lists the siblings on its way up, so whoever knows the
root can check the row without the rest of the data.

The tree is built in aligned blocks of leaves that exchange their roots as a butterfly: in each
round, every block swaps the root of its own subtree with one block of each neighbouring subtree
and hashes the common parent itself. After the last round all blocks know the way to the top, and
nothing has to be handed down again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.llm.storage import stored

FANOUT = 8
#: Levels of the tree inside one block, which holds up to ``FANOUT ** BLOCK_LEVELS`` leaves.
BLOCK_LEVELS = 4
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<place: int, siblings: array<string>>>"
_ROW_BITS = (1 << 33) - 1  # of an increasing id: the row's place within its partition


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value with its length in bytes, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text),
                                        F.lit("-")) for text in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by the siblings of its proof."""
    def parent(node: Column, level: Column) -> Column:
        before = F.slice(level["siblings"], F.lit(1), level["place"])
        after = F.slice(level["siblings"], level["place"] + 1, F.lit(FANOUT))
        return F.sha2(F.concat(F.array_join(before, ""), node, F.array_join(after, "")), 256)

    return F.aggregate(proof, leaf, parent)


def numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each leaf's ``position`` in its ``tree`` by ``order``, and the tree's ``size``.

    Rows are sorted in ranges, so that a tree of any size is spread over many tasks, and only the
    number of rows of each range is summed up.
    """
    keys = ["tree", *order, "leaf"]
    ranges = stored(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("range", F.spark_partition_id())
                    .withColumn("place", F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))),
                    "manifest-leaves")
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranges.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    shifts = counts.select(
        "tree", "range", F.sum("n").over(Window.partitionBy("tree")).alias("size"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return (ranges.join(shifts, ["tree", "range"])
            .withColumn("position", F.col("place") + F.col("shift"))
            .drop("range", "place", "shift"))


def _tiers(leaves: list[str], levels: int) -> list[list[str]]:
    """The nodes of a block, level by level: at least ``levels`` of them above the leaves."""
    tiers = [leaves]
    while len(tiers[-1]) > 1 or len(tiers) <= levels:
        below = tiers[-1]
        tiers.append([hashlib.sha256("".join(below[k:k + FANOUT]).encode()).hexdigest()
                      for k in range(0, len(below), FANOUT)])
    return tiers


def _block_tiers(block: pa.Table, levels: int) -> list[list[str]]:
    """The nodes of a block whose leaves are in order; only a lone block may end early."""
    alone = block["size"][0].as_py() <= FANOUT ** levels
    return _tiers(block["leaf"].to_pylist(), 0 if alone else levels)


def _block_root(levels: int):
    def root(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        return pa.table({"tree": block["tree"][:1], "block": block["block"][:1],
                         "size": block["size"][:1], "root": [_block_tiers(block, levels)[-1][0]]})

    return root


def _swapped(blocks: DataFrame, width: int) -> DataFrame:
    """One round: join subtrees of ``width`` blocks, eight at a time, under a common parent.

    Blocks of equal place in neighbouring subtrees meet. The last subtree may lack blocks; those
    it has then answer for the missing ones too.
    """
    subtree, lane = F.floor(F.col("block") / width), F.col("block") % width
    present = F.least(F.lit(width), F.col("blocks") - subtree * width)
    several = F.col("blocks") > width
    sent = (blocks.withColumns({"subtree": subtree, "lane": lane})
            .withColumn("to", F.explode(F.when(several, F.sequence("lane", F.lit(width - 1), present))
                                        .otherwise(F.array("lane"))))
            .withColumn("above", F.when(F.col("to") == F.col("lane"), F.col("above"))))
    meeting = Window.partitionBy("tree", F.floor(F.col("subtree") / FANOUT), "to")
    met = (sent.withColumn("met", F.sort_array(F.collect_list(F.struct("subtree", "root")).over(meeting)))
           .where(F.col("to") == F.col("lane")))
    siblings = F.transform(F.filter("met", lambda node: node["subtree"] != F.col("subtree")),
                           lambda node: node["root"])
    level = F.struct((F.col("subtree") % FANOUT).cast("int").alias("place"), siblings.alias("siblings"))
    parent = F.sha2(F.array_join(F.transform("met", lambda node: node["root"]), ""), 256)
    return met.select("tree", "block", "blocks",
                      F.when(several, parent).otherwise(F.col("root")).alias("root"),
                      F.when(several, F.concat("above", F.array(level))).otherwise(F.col("above"))
                      .alias("above"))


def climbed(leaves: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Every block with its tree's ``root`` and the proof ``above`` the block itself."""
    size = FANOUT ** levels
    blocks = (leaves.select("tree", "block", "size", "position", "leaf").groupBy("tree", "block")
              .applyInArrow(_block_root(levels), "tree string, block long, size long, root string"))
    blocks = stored(blocks, "manifest-blocks").select(
        "tree", "block", F.ceil(F.col("size") / size).alias("blocks"), "root",
        F.array().cast(PROOF).alias("above"))
    most, width = blocks.agg(F.max("blocks")).first()[0] or 0, 1
    while width < most:
        blocks, width = _swapped(blocks, width), width * FANOUT
    return stored(blocks, "manifest-climbed")


def _proofs(tiers: list[list[str]], above: list[dict]) -> pa.Array:
    """The proof of every leaf of a block, leaf by leaf."""
    nodes = [node for tier in tiers for node in tier]
    count, levels = len(tiers[0]), len(tiers) - 1 + len(above)
    own, first = np.arange(count), 0
    member = np.zeros((count, levels, FANOUT), np.int64)
    is_sibling = np.zeros(member.shape, bool)
    place = np.zeros((count, levels), np.int32)
    for k, tier in enumerate(tiers[:-1]):
        run = own[:, None] // FANOUT * FANOUT + np.arange(FANOUT)
        member[:, k], place[:, k] = first + run, own % FANOUT
        is_sibling[:, k] = (run < len(tier)) & (run != own[:, None])
        own, first = own // FANOUT, first + len(tier)
    for k, level in enumerate(above, len(tiers) - 1):
        found = len(level["siblings"])
        member[:, k, :found] = len(nodes) + np.arange(found)
        is_sibling[:, k, :found], place[:, k] = True, level["place"]
        nodes += level["siblings"]
    ends = np.concatenate([[0], is_sibling.sum(axis=2).ravel().cumsum()])
    siblings = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                        pa.array(nodes, pa.string()).take(pa.array(member[is_sibling])))
    steps = pa.StructArray.from_arrays([pa.array(place.ravel()), siblings], ["place", "siblings"])
    return pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * levels, pa.int32()), steps)


def proven(leaves: DataFrame, blocks: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Every leaf with the whole ``proof`` of its way up, through its block and ``above`` it."""
    def attach(block: pa.Table, way: pa.Table) -> pa.Table:
        if not len(block):
            return block.append_column("proof", _proofs([[]], []))
        block = block.sort_by("position")
        return block.append_column("proof", _proofs(_block_tiers(block, levels), way["above"][0].as_py()))

    return leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        attach, T.StructType([*leaves.schema.fields, T.StructField("proof", T._parse_datatype_string(PROOF))]))


def dataset_manifest(rows: DataFrame, leaf: Column, tree: str = "lang", order: str = "doc_id",
                     keep: Sequence[str] = (), levels: int = BLOCK_LEVELS) -> DataFrame:
    """Digest, roots and proof of every row: ``order, leaf, subroot, root, proof`` and ``keep``.

    Rows of equal ``tree`` form one tree, sorted by the column ``order`` with null first; its top is
    ``subroot``. The tops, null first and then byte by byte, form the last tree up to ``root``. A row
    alone in its tree is its top. Repeated rows are leaves of their own, next to each other. An empty
    table has an empty manifest. ``keep`` names further columns to carry along; texts need not be.
    """
    def in_blocks(leaves: DataFrame) -> DataFrame:
        return leaves.withColumn("block", F.floor(F.col("position") / FANOUT ** levels))

    # A mark before every name leaves the empty text, which sorts first, to null.
    named = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = in_blocks(numbered(rows.select(
        named.alias("tree"), F.col(order).alias("key"), leaf.alias("leaf"),
        F.struct(*keep).alias("kept") if keep else F.struct(F.lit(0)).alias("kept")), ["key"]))
    blocks = climbed(leaves, levels)
    tops = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("key"),
                                            F.col("root").alias("leaf"))
    tops = in_blocks(numbered(tops, ["key"]))
    way = proven(tops, climbed(tops, levels), levels).select(
        F.col("key").alias("tree"), F.col("leaf").alias("subroot"), F.col("proof").alias("last"))
    way = stored(way.withColumn("root", folded(F.col("subroot"), F.col("last"))), "manifest-tops")
    blocks = blocks.join(way, "tree").select("tree", "block", F.concat("above", "last").alias("above"))
    roots = way.select("tree", "subroot", "root")
    return proven(leaves, blocks, levels).join(roots, "tree").select(
        F.col("key").alias(order), "leaf", "subroot", "root", "proof", *[f"kept.{c}" for c in keep])
