"""Count the tokens of texts under a byte-pair vocabulary without producing identifiers.

For vocabularies of the ``tokenizers`` JSON format with word ends: texts are normalised
(NFC, white space, lower case) and cut into words, and a word's symbols are merged pair by
pair. A word of n bytes starts as n symbols and every merge removes one, so its count is n
minus the number of merges.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.words import release_memory
from gatehouse.sources.tables import read_table

#: Context length of the models that the counts are checked against.
TOKEN_LIMIT = 2048
#: Words remembered per Python worker; beyond that the memory starts afresh.
REMEMBERED_WORDS = 400_000

_SPACE = regex.compile(r"[\s]+")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others are numbered from 256.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def count_merged(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left when the adjacent pair of lowest rank is merged again and again.

    Neighbours are kept as a linked list and pairs in a heap. Of equal pairs the leftmost is
    merged first; a pair whose symbols have changed since it was pushed is skipped.
    """
    before = [*range(-1, len(symbols) - 1)]
    after = [*range(1, len(symbols)), -1]
    text: list[str | None] = list(symbols)
    left = len(symbols)
    heap = [(rank, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
            if (rank := ranks.get((a, b))) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, a, b = heapq.heappop(heap)
        j = after[i]
        if text[i] != a or j < 0 or text[j] != b:
            continue
        text[i], text[j] = a + b, None
        left -= 1
        after[i] = k = after[j]
        if k >= 0:
            before[k] = i
            if (rank := ranks.get((a + b, text[k]))) is not None:
                heapq.heappush(heap, (rank, i, a + b, text[k]))
        h = before[i]
        if h >= 0 and (rank := ranks.get((text[h], a + b))) is not None:
            heapq.heappush(heap, (rank, h, text[h], a + b))
    return left


#: Letters of Unicode 16 that Python does not yet make lower-case.
_NEW_CAPITALS = {"\ua7cb": "\u0264", "\ua7dc": "\u019b"}


class TokenCounter(dict):
    """Counts tokens of texts; as a dict, remembers those of each stretch without space."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        parts = json.loads(vocabulary)
        model = parts["model"]
        steps = parts["pre_tokenizer"]["pretokenizers"]
        self.ranks = {tuple(pair if isinstance(pair, list) else pair.split(" ")): rank
                      for rank, pair in enumerate(model["merges"])}
        self.known = model["vocab"].keys()
        self.word_end = model["end_of_word_suffix"] or ""
        self.words = regex.compile(steps[0]["pattern"]["Regex"])
        self.symbols = _byte_symbols()
        special = [t["content"] for t in parts["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def __missing__(self, stretch: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        words = self.words.findall(stretch)
        if words == [stretch]:
            symbols = [self.symbols[b] for b in stretch.encode("utf-8", "replace")]
            symbols[-1] += self.word_end
            count = count_merged([s for s in symbols if s in self.known], self.ranks)
        else:
            count = sum(map(self.__getitem__, words))
        if len(stretch) <= 64:  # longer ones hardly repeat
            self[stretch] = count
        return count

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; each special string in it is one token."""
        if not text:
            return 0
        found = 0
        parts = [text]
        if self.special and "<" in text:
            parts = self.special.split(text)
            found = len(parts) - 1
        for part in parts:
            part = unicodedata.normalize("NFC", part)
            # One by one, a capital sigma is never a final one.
            part = part.replace("Σ", "σ")
            for capital, small in _NEW_CAPITALS.items():
                part = part.replace(capital, small)
            part = part.lower()
            found += sum(map(self.__getitem__, _SPACE.split(part)))
        return found


@lru_cache(maxsize=2)
def _counter(vocabulary: bytes) -> TokenCounter:
    return TokenCounter(vocabulary)


def token_count_udf(vocabulary_path: str):
    """A column function giving the number of tokens of a text under a vocabulary file.

    The file is read here and travels with the function, so executors need no copy of it.
    """
    with open(vocabulary_path, "rb") as file:
        vocabulary = file.read()

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(vocabulary)
        for texts in batches:
            yield pa.array([counter.count(t.as_py()) for t in texts], pa.int64())
            release_memory()

    return token_count


def count_tokens(documents: DataFrame, vocabulary_path: str,
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """Size of every document: ``doc_id, n_bytes, n_tokens, over_limit``.

    A null text counts as empty, with no bytes and no tokens. Repeated rows stay repeated.
    """
    return (documents
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    token_count_udf(vocabulary_path)("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def run_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None,
                     vocabulary: str = "word_bpe_49k.json") -> DataFrame:
    """Token counts of all documents; vocabularies are looked for in ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, source_dir, "documents"), os.path.join(folder, vocabulary))
