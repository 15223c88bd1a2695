"""Cut texts into words and hash them, a whole Arrow batch at a time.

Texts stay UTF-8 bytes and no Python object is made per word, so a pass over a large
corpus costs a few dozen nanoseconds per byte. Texts are worked through in small pieces, to
keep memory low; a longer text is a piece of its own and always kept whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def byte_table(words: str = "", others: str = "", fold: bool = True) -> np.ndarray:
    """Kind and value of each byte: row 0 holds 0 (separator), 1 or 2, row 1 the value hashed.

    ASCII letters, digits and all bytes of non-ASCII characters are of kind 1, as are the
    characters in ``words``; those in ``others`` are of kind 2. ``fold`` lower-cases A-Z.
    """
    table = np.zeros((2, 256), np.uint8)
    table[1] = np.arange(256)
    for byte in [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), *words.encode()]:
        table[0, byte] = 1
    for byte in others.encode():
        table[0, byte] = 2
    if fold:
        table[1, 65:91] += 32
    return table


#: Words are runs of letters, digits and non-ASCII characters, in lower case.
WORDS = byte_table()


class Piece(NamedTuple):
    """Words of some neighbouring texts of a batch."""

    texts: int  # number of texts
    data: np.ndarray  # their bytes, each text followed by a line break
    text_start: np.ndarray  # first byte of each text, and the end of the last
    text: np.ndarray  # which text each word is in, counted from the piece's first
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray  # uint64
    prefixes: list[np.ndarray]  # hashes of each word's first bytes, as asked for

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.bincount(self.text, minlength=self.texts)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, 2**bits of each."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def _hash_run(data: np.ndarray, table: np.ndarray, prefixes: tuple[int, ...]):
    """Start, end and hashes of the words in a run of bytes."""
    kind = table[0][data]
    edges = np.flatnonzero(np.diff(kind, prepend=np.uint8(0), append=np.uint8(0)))
    inside = kind[edges[:-1]] != 0
    start, end = edges[:-1][inside], edges[1:][inside]
    power, inverse = _powers(max(PIECE_BYTES, len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((table[1][data] + np.uint64(1)) * power[:len(data)], out=sums[1:])
    undo, before = inverse[start], sums[start]
    return start, end, mix((sums[end] - before) * undo), [
        mix((sums[np.minimum(start + n, end)] - before) * undo) for n in prefixes]


def _runs(data: np.ndarray, table: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split long data at separators, so that no run is much longer than a piece."""
    start = 0
    while len(data) - start > 2 * PIECE_BYTES:
        stop = start + PIECE_BYTES
        while stop < len(data) and table[0][data[stop]]:
            stop += 1
        yield start, stop
        start = stop
    yield start, len(data)


def release_memory() -> None:
    """Give back what Arrow keeps of batches already worked through.

    Python workers live long and several share an executor's memory.
    """
    pa.default_memory_pool().release_unused()


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of some texts, each followed by a line break, and where each one starts."""
    large = pa.large_string()
    lines = pc.binary_join_element_wise(pc.fill_null(texts.cast(large), ""),
                                        pa.scalar("\n", large), pa.scalar("", large))
    _, offsets, values = lines.buffers()
    at = np.frombuffer(offsets, np.int64)[lines.offset:lines.offset + len(lines) + 1]
    return np.frombuffer(values, np.uint8)[at[0]:at[-1]], at - at[0]


def pieces(texts: pa.Array, table: np.ndarray = WORDS,
           prefixes: tuple[int, ...] = ()) -> Iterator[Piece]:
    """The words of every text, in order. A null text has no words, like an empty one."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) + 1)
    first = 0
    while first < len(texts):
        limit = PIECE_BYTES + (sizes[first - 1] if first else 0)
        last = max(first + 1, int(np.searchsorted(sizes, limit, "right")))
        data, at = _lines(texts[first:last])
        found = [(a, _hash_run(data[a:b], table, prefixes)) for a, b in _runs(data, table)]
        start = np.concatenate([a + run[0] for a, run in found])
        yield Piece(last - first, data, at, np.searchsorted(at, start, "right") - 1, start,
                    np.concatenate([a + run[1] for a, run in found]),
                    np.concatenate([run[2] for _, run in found]),
                    [np.concatenate([run[3][k] for _, run in found])
                     for k in range(len(prefixes))])
        first = last
    release_memory()


def hash_uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from scrambled 64-bit integers."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53
