"""Group documents whose wording is nearly the same.

A document is the bag of its runs of five words, repeats counted, and two documents are near
duplicates if their bags' weighted Jaccard similarity is at least 0.8. BagMinHash signatures,
cut into bands, propose candidates; the bags themselves decide.

Documents with equal bags are one node. The nodes that share a bucket of a band are all compared
if they are few. In a large bucket each is first compared with two leaders: the node that meets
most others, which is the original where a text was copied with changes, and one chosen at random.
Connected nodes become one class. Where a large bucket still holds several classes, every node is
then compared with all those of other classes, block by block, so no candidate is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.llm.storage import stored
from gatehouse.llm.words import PIECE_BYTES, Piece, hash_uniform, mix, pieces
from gatehouse.operators.graph import connected_components
from gatehouse.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair at the similarity limit shares a band with probability 1 - (1 - 0.8**6)**32 = 0.9999.
BANDS, BAND_ROWS = 32, 6
#: Buckets of up to so many nodes are compared in full.
SMALL_BUCKET = 16
#: Nodes and bytes of text in a block of a large bucket; two blocks are compared at a time.
BLOCK_NODES, BLOCK_BYTES = 1024, 1 << 23
_TEXTS_AT_ONCE = 2048
_RUNS_AT_ONCE = 4096


def shingles(piece: Piece, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and number of every distinct run of ``size`` words of each text.

    A text of fewer words is one run as a whole; one without words has none.
    """
    counts = piece.counts()
    first = np.cumsum(counts) - counts
    texts, hashes = [], []
    for n in range(1, size + 1):
        if n < size:
            chosen = np.flatnonzero(counts == n)
            start, text = first[chosen], chosen
        else:
            start = np.flatnonzero(np.arange(len(piece.text)) - first[piece.text]
                                   <= (counts - size)[piece.text])
            text = piece.text[start]
        total = np.full(len(start), n, np.uint64)
        for k in range(n):
            total = mix(total + piece.hash[start + k])
        texts.append(text)
        hashes.append(total)
    text, run = np.concatenate(texts), np.concatenate(hashes)
    order = np.lexsort((run, text))
    text, run = text[order], run[order]
    new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (run[1:] != run[:-1])][:len(text)])
    return text[new], run[new], np.diff(np.r_[new, len(text)])


def bag_min_hash(text: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int,
                 size: int) -> np.ndarray:
    """Signatures of weighted sets: the share of equal cells estimates weighted Jaccard.

    An element's weight axis is cut into the intervals (0, 1], (1, 2], (2, 4] and so on. Over
    each runs a Poisson process in time whose points fall on a random place of the interval and
    a random cell. Points above the element's weight do not count, and each cell keeps the
    earliest point of all elements. A process is followed only while it can still be earliest
    somewhere in its text, so a large bag needs little more than one point per element.
    """
    levels = np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64) + 1
    each = np.repeat(np.arange(len(text)), levels)
    level = np.arange(len(each)) - np.repeat(np.cumsum(levels) - levels, levels)
    text, weight = text[each], weight[each]
    floor = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    span = np.maximum(floor, 1.0)
    state = mix(element[each] + level.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    time, number = np.zeros(len(each)), 0
    earliest = np.full(texts * size, np.inf)
    winner = np.zeros(texts * size, np.uint64)
    points = 1  # taken from each process in a round
    while len(text):
        step = np.arange(number + 1, number + points + 1, dtype=np.uint64)
        drawn = mix(state[:, None] + step * np.uint64(0x9E3779B97F4A7C15))
        at = time[:, None] + np.cumsum(-np.log(hash_uniform(drawn)) / span[:, None], axis=1)
        place = mix(drawn ^ np.uint64(0xA0761D6478BD642F))
        cell = text[:, None] * size + (place % np.uint64(size)).astype(np.int64)
        counts = floor[:, None] + hash_uniform(mix(place)) * span[:, None] <= weight[:, None]
        cell, when, point = cell[counts], at[counts], drawn[counts]
        np.minimum.at(earliest, cell, when)
        won = when == earliest[cell]
        winner[cell[won]] = point[won]
        time, number = at[:, -1], number + points
        latest = earliest.reshape(texts, size).max(axis=1)
        alive = time < latest[text]
        text, weight, floor, span, state, time = (
            a[alive] for a in (text, weight, floor, span, state, time))
        points = min(2 * points, 64)
    return winner.reshape(texts, size)


_SKETCH = T.StructType([T.StructField("bag", T.ArrayType(T.LongType())),
                        T.StructField("bands", T.ArrayType(T.LongType()))])


@F.arrow_udf(_SKETCH)
def _sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A 128-bit hash of a text's bag and its band hashes; both null for a text without words."""
    for texts in batches:
        bags, bands, empty = [np.zeros((0, 2), np.uint64)], [np.zeros((0, BANDS), np.uint64)], []
        for piece in pieces(texts):
            text, run, count = shingles(piece)
            bag = np.zeros((piece.texts, 2), np.uint64)
            for k in range(2):
                np.add.at(bag[:, k], text, mix(run + np.uint64(k + 1)) * count.astype(np.uint64))
            bags.append(bag)
            for a in range(0, piece.texts, _TEXTS_AT_ONCE):
                b = min(a + _TEXTS_AT_ONCE, piece.texts)
                own = slice(*np.searchsorted(text, [a, b]))
                cells = bag_min_hash(text[own] - a, run[own], count[own], b - a, BANDS * BAND_ROWS)
                cells = cells.reshape(b - a, BANDS, BAND_ROWS)
                key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (b - a, BANDS))
                for row in range(BAND_ROWS):
                    key = mix(key + cells[:, :, row])
                bands.append(key)
            empty.append(piece.counts() == 0)
        none = np.concatenate([np.zeros(0, bool), *empty])

        def lists(values: np.ndarray) -> pa.Array:
            flat = pa.array(np.ascontiguousarray(values).view(np.int64).ravel())
            offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            return pc.if_else(pa.array(none), pa.scalar(None, pa.list_(pa.int64())),
                              pa.ListArray.from_arrays(pa.array(offsets), flat))

        yield pa.StructArray.from_arrays([lists(np.concatenate(bags)), lists(np.concatenate(bands))],
                                         _SKETCH.names)


def _bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found, first = [], 0
    for piece in pieces(texts):
        text, run, count = shingles(piece)
        found.append((text + first, run, count))
        first += piece.texts
    return tuple(np.concatenate(part) for part in zip(*found))


def weighted_jaccard(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Similarity of the bags of two texts, for each pair; 0 if both have no words."""
    (a, run_a, n_a), (b, run_b, n_b) = _bags(left), _bags(right)
    text, run, count = np.r_[a, b], np.r_[run_a, run_b], np.r_[n_a, n_b]
    order = np.lexsort((run, text))
    text, run, count = text[order], run[order], count[order]
    both = np.flatnonzero((text[1:] == text[:-1]) & (run[1:] == run[:-1]))
    shared = np.bincount(text[both], np.minimum(count[both], count[both + 1]), minlength=len(left))
    return shared / np.maximum(np.bincount(text, count, minlength=len(left)) - shared, 1)


@F.arrow_udf(T.BooleanType())
def _similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for left, right in batches:
        sizes = np.cumsum(pc.add(pc.binary_length(left), pc.binary_length(right)).to_numpy())
        alike, first = [np.zeros(0, bool)], 0
        while first < len(left):
            limit = (sizes[first - 1] if first else 0) + 2 * PIECE_BYTES
            last = max(first + 1, int(np.searchsorted(sizes, limit)))
            part = slice(first, last)
            alike.append(weighted_jaccard(left[part], right[part]) >= SIMILARITY)
            first = last
        yield pa.array(np.concatenate(alike))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs of nodes ``a, b`` whose texts are similar."""
    def side(name: str) -> DataFrame:
        return texts.select(F.col("row").alias(name), F.col("text").alias(f"text_{name}"))

    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(_similar("text_a", "text_b")).select("a", "b"))


def _leader_pairs(buckets: DataFrame) -> DataFrame:
    """Pairs to compare first: ``a, b`` with a > b."""
    leaders = buckets.groupBy("key").agg(
        F.max(F.struct("meets", "node"))["node"].alias("hub"),
        F.min(F.struct(F.xxhash64("key", "node"), "node"))["node"].alias("other"))
    led = (buckets.where(F.col("n") > SMALL_BUCKET).join(leaders, "key")
           .select("node", F.explode(F.array("hub", "other")).alias("leader"))
           .where("node != leader")
           .select(F.greatest("node", "leader").alias("a"), F.least("node", "leader").alias("b")))
    small = buckets.where(F.col("n") <= SMALL_BUCKET)
    each = (small.select("key", F.col("node").alias("a"))
            .join(small.select("key", F.col("node").alias("b")), "key").where("a > b"))
    return led.unionByName(each.select("a", "b")).distinct()


def similar_between(texts: pa.Array, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether each of the ``left`` texts is similar to each of the ``right`` ones."""
    text, run, count = _bags(texts)
    total = np.bincount(text, count, minlength=len(texts))
    # Every repeat of a run is an element of its own, so that products count what is shared.
    each = np.repeat(np.arange(len(text)), count)
    repeat = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
    _, element, holders = np.unique(mix(run[each] + mix(repeat.astype(np.uint64))),
                                    return_inverse=True, return_counts=True)
    common = np.flatnonzero(holders[element] > 1)
    element = (np.cumsum(holders > 1) - 1)[element[common]]
    order = np.argsort(element, kind="stable")
    element, text = element[order], text[each[common[order]]]
    shared = np.zeros((len(left), len(right)))
    for first in range(0, int(element[-1]) + 1 if len(element) else 0, _RUNS_AT_ONCE):
        own = slice(*np.searchsorted(element, [first, first + _RUNS_AT_ONCE]))
        holds = np.zeros((len(texts), _RUNS_AT_ONCE), np.float32)
        holds[text[own], element[own] - first] = 1
        shared += holds[left] @ holds[right].T
    return shared / np.maximum(total[left][:, None] + total[right] - shared, 1) >= SIMILARITY


def _forest(pairs: np.ndarray) -> list[tuple[int, int]]:
    """As few of the pairs as connect all that they connect together."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := above.setdefault(x, x)) != x:
            above[x] = x = above[up]
        return x

    kept = []
    for a, b in pairs.tolist():
        if (one := top(a)) != (other := top(b)):
            above[one] = other
            kept.append((a, b))
    return kept


def _compare_blocks(nodes: pa.Table) -> pa.Table:
    """Links between the classes of two blocks, or within one block if there is no second."""
    second, component = nodes["second"].to_numpy(), nodes["component"].to_numpy()
    left = np.flatnonzero(~second)
    right = np.flatnonzero(second) if second.any() else left
    alike = similar_between(nodes["text"].combine_chunks(), left, right)
    a, b = np.nonzero(alike & (component[left][:, None] != component[right]))
    pairs = np.sort(np.stack([component[left[a]], component[right[b]]], axis=1), axis=1)
    links = np.array(_forest(np.unique(pairs, axis=0)), np.int64).reshape(-1, 2)
    return pa.table({"a": links[:, 1], "b": links[:, 0]})


def _class_links(large: DataFrame, labels: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a, b`` between all classes with similar nodes in one of the large buckets."""
    labelled = large.select("key", "node").join(labels, "node")
    mixed = (labelled.groupBy("key").agg(F.min("component").alias("low"),
                                         F.max("component").alias("high"))
             .where("low < high").select("key"))
    labelled = stored(labelled.join(mixed, "key"), "near-duplicate-mixed")
    texts = stored(texts.withColumnRenamed("row", "node").join(
        labelled.select("node").distinct(), "node"), "near-duplicate-texts")

    # A class that fills a block has blocks of its own, which need no comparing with each other.
    share = F.lit(1 / BLOCK_NODES) + F.octet_length("text") / BLOCK_BYTES
    sizes = stored(labelled.join(texts.select("node", share.alias("share")), "node")
                   .groupBy("key", "component").agg(F.sum("share").alias("own")),
                   "near-duplicate-sizes")
    rest = sizes.groupBy("key").agg(F.sum(F.when(F.col("own") <= 1, F.col("own"))).alias("rest"))
    alone = F.col("own") > 1
    placed = labelled.join(sizes.join(rest, "key"), ["key", "component"]).select(
        "key", "node", "component", F.struct(
            F.when(alone, F.col("component")).otherwise(-1).alias("owner"),
            F.pmod(F.xxhash64(F.when(alone, F.col("node")).otherwise(F.col("component"))),
                   F.ceil(F.when(alone, F.col("own")).otherwise(F.col("rest")))).alias("number"),
        ).alias("block"))
    placed = stored(placed, "near-duplicate-blocks")
    blocks = placed.select("key", "block").distinct()
    pairs = (blocks.withColumnRenamed("block", "one")
             .join(blocks.withColumnRenamed("block", "other"), "key")
             .where("one <= other and (one.owner != other.owner or one.owner = -1)"))
    sides = pairs.select("key", "one", "other", F.explode(F.array(
        F.struct(F.col("one").alias("block"), F.lit(False).alias("second")),
        F.struct(F.col("other").alias("block"), F.lit(True).alias("second")))).alias("side")
    ).where("one != other or not side.second").select("key", "one", "other", "side.*")
    return (sides.join(placed, ["key", "block"]).join(texts, "node")
            .select("key", "one", "other", "second", "component", "text")
            .groupBy("key", "one", "other").applyInArrow(_compare_blocks, "a long, b long"))


def classes(rows: DataFrame) -> DataFrame:
    """The class of every row: ``row, class``, both row numbers.

    ``rows`` is a stored table with ``row`` (unique), ``document`` and ``sketch``. A class is
    named after its smallest row. Texts without words are in no class but their own.
    """
    bags = rows.where("sketch.bag is not null").select("row", "sketch")
    nodes = bags.groupBy("sketch.bag").agg(F.min("row").alias("node"))
    members = stored(
        bags.join(nodes.select("node"), F.col("row") == F.col("node"))
        .select("node", F.explode("sketch.bands").alias("key")), "near-duplicate-bands")
    shared = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = stored(members.join(shared, "key"), "near-duplicate-buckets")
    buckets = buckets.join(buckets.groupBy("node").agg(F.sum("n").alias("meets")), "node")

    texts = rows.select("row", F.col("document.text").alias("text"))
    links = stored(_verified(_leader_pairs(buckets), texts), "near-duplicate-links")
    within = buckets.select("node").distinct()
    labels = connected_components(within, links)
    more = stored(_class_links(buckets.where(F.col("n") > SMALL_BUCKET), labels, texts),
                  "near-duplicate-links")
    labels = connected_components(within, links.unionByName(more))

    named = (nodes.join(labels, "node", "left")
             .select("bag", F.coalesce("component", "node").alias("class")))
    return (rows.select("row", F.col("sketch.bag").alias("bag")).join(named, "bag", "left")
            .select("row", F.coalesce("class", "row").alias("class")))


def _numbered(documents: DataFrame) -> DataFrame:
    return stored(documents.select(F.struct("*").alias("document"), _sketch("text").alias("sketch"),
                                   F.monotonically_increasing_id().alias("row")),
                  "near-duplicate-documents")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of every class, columns unchanged: the first one in the table's order."""
    rows = _numbered(documents)
    firsts = classes(rows).where(F.col("row") == F.col("class")).select("row")
    return rows.select("row", "document").join(firsts, "row").select("document.*")


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """Class of every document: ``doc_id, class_id, class_size``.

    ``class_id`` is the smallest ``doc_id`` of the class, null only if all its ids are. Null texts
    count as empty. Repeated rows are members of their own each.
    """
    rows = _numbered(documents.select("doc_id", "text"))
    found = stored(classes(rows).join(rows.select("row", "document.doc_id"), "row")
                   .select("doc_id", "class"), "near-duplicate-classes")
    # Stored apart from the join, so that Spark may split a class that holds very many documents.
    named = stored(found.groupBy("class").agg(F.min("doc_id").alias("class_id"),
                                              F.count("*").alias("class_size")),
                   "near-duplicate-names")
    return found.join(named, "class").select("doc_id", "class_id", "class_size")


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicate_classes(read_table(spark, source_dir, "documents"))
