"""Find and remove passages of test sets in a training corpus.

The test items' words form a generalised suffix automaton: a compact graph of every stretch of
words in any item. A document's words stream through it, and at each word the automaton knows
the longest stretch ending there that some item holds. Where that reaches a window of
``window`` words, the words are hit. An item of fewer words is one window as a whole.

Only stretches of words that all occur in the test set are fed to the automaton; everything
else is passed over by array operations on word hashes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.llm.storage import stored
from gatehouse.llm.words import Piece, pieces
from gatehouse.sources.tables import read_table

WINDOW_WORDS = 10
#: Words of test items held by one automaton; a larger test set takes several passes.
AUTOMATON_WORDS = 1_000_000


class SuffixAutomaton:
    """All stretches of some word sequences, and which sequences hold them."""

    def __init__(self, window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[list[int]] = [[]]
        self.short: dict[int, list[tuple[int, int]]] = {}

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.items.append([])
        return len(self.next) - 1

    def _clone(self, state: int, word: int, length: int) -> int:
        """Split off the shorter stretches of the state that ``word`` leads to."""
        target = self.next[state][word]
        copy = self._state(length, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        """The state of the stretch at ``last`` followed by ``word``."""
        length = self.length[last] + 1
        if (target := self.next[last].get(word)) is not None:
            return target if self.length[target] == length else self._clone(last, word, length)
        new = self._state(length, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            longest = self.length[last] + 1
            self.link[new] = target if self.length[target] == longest else self._clone(
                last, word, longest)
        return new

    def add_all(self, sequences: list[list[int]]) -> None:
        """Build the automaton, then note for every stretch which sequences hold it."""
        for words in sequences:
            state = 0
            for word in words:
                state = self._extend(state, word)
        for item, words in enumerate(sequences):
            state = 0
            for word in words:
                state = above = self.next[state][word]
                while above > 0 and (not self.items[above] or self.items[above][-1] != item):
                    self.items[above].append(item)
                    above = self.link[above]
            if 0 < len(words) < self.window:
                self.short.setdefault(state, []).append((len(words), item))

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, list[int]]]:
        """Windows that end at each word: (first word, end, items that hold it)."""
        state = matched = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state = self.next[state][word]
            matched += 1
            if matched >= self.window:
                # What lies before the window plays no part any more, so the walk up to the state
                # that holds just the window is never taken twice.
                while self.length[self.link[state]] >= self.window:
                    state = self.link[state]
                matched = self.window
                yield at - self.window, at, self.items[state]
            above = state if self.short else 0
            while above > 0:
                for length, item in self.short.get(above, ()):
                    if length <= matched:
                        yield at - length, at, [item]
                above = self.link[above]


class Finder:
    """Looks up the windows of some test items in pieces of a corpus."""

    def __init__(self, names: list[str], texts: list[str | None], window: int):
        self.names = names
        hashes = [words for piece in pieces(pa.array(texts, pa.string()))
                  for words in np.split(piece.hash, np.cumsum(piece.counts())[:-1])]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        self.shortest = min([window, *(len(h) for h in hashes if len(h))])
        self.automaton = SuffixAutomaton(window)
        self.automaton.add_all([np.searchsorted(self.vocabulary, h).tolist() for h in hashes])

    def find(self, piece: Piece) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words of a piece are hit, and the names of the items found in each text."""
        hit = np.zeros(len(piece.hash), bool)
        names: dict[int, set[str]] = {}
        if not len(self.vocabulary) or not len(hit):
            return hit, names
        word = np.searchsorted(self.vocabulary, piece.hash)
        word[word == len(self.vocabulary)] = 0
        known = self.vocabulary[word] == piece.hash
        # Cut into stretches of known words within one text.
        cut = np.flatnonzero((np.diff(piece.text) != 0) | (np.diff(known) != 0)) + 1
        starts, ends = np.r_[0, cut], np.r_[cut, len(hit)]
        worth = known[starts] & (ends - starts >= self.shortest)
        for start, end in zip(starts[worth].tolist(), ends[worth].tolist()):
            for first, last, items in self.automaton.hits(word[start:end].tolist()):
                hit[start + first:start + last] = True
                names.setdefault(int(piece.text[start]), set()).update(
                    self.names[i] for i in items)
        return hit, names


@lru_cache(maxsize=2)
def _finder(_key: str, load) -> Finder:
    return load()


class _Items:
    """Test items as they travel to the executors; each worker builds their automaton once."""

    def __init__(self, rows: list, window: int):
        self.key = uuid.uuid4().hex
        self.names, self.texts = [r["item"] for r in rows], [r["text"] for r in rows]
        self.window = window

    def __hash__(self) -> int:
        return hash(self.key)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, _Items) and self.key == other.key

    def __call__(self) -> Finder:
        return Finder(self.names, self.texts, self.window)


class Passages(NamedTuple):
    """What was found in a document so far."""

    n_words: int
    n_hit: int
    items: list[str]
    spans: list[int]  # first byte and end of each passage, one after the other


_PASSAGES = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("words", T.ArrayType(T.LongType())),
    T.StructField("spans", T.ArrayType(T.LongType()))])


def _ranges(marked: np.ndarray) -> np.ndarray:
    """Start and end of every run of true values, one after the other."""
    return np.flatnonzero(np.diff(marked, prepend=False, append=False))


def _passages_udf(items: _Items):
    """Column function finding passages in a text, on top of those found with other items."""

    @F.arrow_udf(_PASSAGES)
    def passages(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        finder = _finder(items.key, items)
        for texts, earlier_words, earlier_items in batches:
            rows, first = [], 0
            for piece in pieces(texts):
                hit, names = finder.find(piece)
                ends = np.cumsum(piece.counts())
                for k, (end, count) in enumerate(zip(ends.tolist(), piece.counts().tolist())):
                    start, own = end - count, names.get(k, set())
                    before = earlier_words[first + k].as_py()
                    if not own and not before:
                        rows.append((count, 0, [], [], []))
                        continue
                    marked = hit[start:end].copy()
                    for a, b in zip(before[::2], before[1::2]):
                        marked[a:b] = True
                    words = _ranges(marked)
                    spans = np.empty_like(words)
                    spans[::2] = piece.start[start + words[::2]]
                    spans[1::2] = piece.end[start + words[1::2] - 1]
                    rows.append((count, int(marked.sum()),
                                 sorted(own | set(earlier_items[first + k].as_py())),
                                 words.tolist(), (spans - piece.text_start[k]).tolist()))
                first += piece.texts
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64()),
                     pa.list_(pa.int64())]
            yield pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)], _PASSAGES.names)

    # Otherwise a filter on the result would search every text a second time.
    return passages.asNondeterministic()


def _blocks(benchmark: DataFrame, window: int, most_words: int) -> Iterator[tuple[_Items, bool]]:
    """The test items in blocks of bounded size, read one at a time, and whether more follow."""
    rows, size = [], 0
    named = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             "text")
    for row in named.toLocalIterator():
        if size >= most_words:
            yield _Items(rows, window), True
            rows, size = [], 0
        rows.append(row)
        size += len(row["text"] or "") // 2 + 1  # at least as many as it has words
    yield _Items(rows, window), False


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                  most_words: int = AUTOMATON_WORDS) -> DataFrame:
    """Every document with the test passages in it: ``document, found``.

    ``document`` is a struct of all given columns (``text`` among them), ``found`` holds
    ``n_words``, ``n_hit``, ``items`` (sorted), ``words`` and ``spans``: start and end of each
    passage in words and in UTF-8 bytes. Null texts have no words. ``benchmark`` has
    ``item_id, text``; items without words are never found, equal items are found together.

    If the test items take several blocks, the passages of each are stored before the next is
    read, so that neither the driver nor a plan ever holds more than one block.
    """
    texts, earlier = documents.select(F.struct("*").alias("document")), []
    words, items = F.array().cast("array<bigint>"), F.array().cast("array<string>")
    for block, more in _blocks(benchmark, window, most_words):
        if not more:
            break
        if not earlier:
            texts = stored(texts.withColumn("row", F.monotonically_increasing_id()),
                           "searched-documents")
        earlier.append(stored(
            texts.select("row", _passages_udf(block)("document.text", words, items).alias("found"))
            .where("found.n_hit > 0").select("row", "found.words", "found.items"), "test-passages"))
        del block
    if earlier:
        known = reduce(DataFrame.unionByName, earlier).groupBy("row").agg(
            *[F.flatten(F.collect_list(c)).alias(c) for c in ("words", "items")])
        texts = texts.join(known, "row", "left")
        words, items = F.coalesce("words", words), F.coalesce("items", items)
    return texts.select("document", _passages_udf(block)("document.text", words, items)
                        .alias("found"))


def _without_spans(text: Column, spans: Column) -> Column:
    """The text without some byte ranges, which start and end between characters."""
    data = text.cast("binary")
    edges = F.concat(F.array(F.lit(0).cast("long")), spans, F.array(F.octet_length(text).cast("long")))

    def kept(k: Column) -> Column:
        start = F.get(edges, 2 * k)
        return F.substring(data, (start + 1).cast("int"),
                           (F.get(edges, 2 * k + 1) - start).cast("int")).cast("string")

    parts = F.transform(F.sequence(F.lit(0), (F.size(spans) / 2).cast("int")), kept)
    return F.when(F.size(spans) > 0, F.array_join(parts, "")).otherwise(text)


def decontaminate(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                  max_coverage: float = 0.5) -> DataFrame:
    """Documents without the test passages, columns unchanged.

    Passages are cut out of the text. Where they make up more than ``max_coverage`` of a
    document's words, the whole document goes. Documents without a passage stay as they are.
    """
    columns = documents.columns
    found = find_passages(documents, benchmark, window)
    kept = found.where(F.col("found.n_hit") <= F.col("found.n_words") * max_coverage)
    cleaned = _without_spans(F.col("document.text"), F.col("found.spans"))
    return kept.select(*[cleaned.alias(c) if c == "text" else F.col("document")[c].alias(c)
                         for c in columns])


def run_decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document lies in passages of test items, and in which items."""
    found = find_passages(read_table(spark, source_dir, "documents").select("doc_id", "text"),
                          read_table(spark, source_dir, "benchmark"))
    return found.select(
        "document.doc_id", "found.n_words", "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"), "found.items", "found.spans")
