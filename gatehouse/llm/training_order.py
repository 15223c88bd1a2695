"""Write a corpus as token files in the order in which training reads it.

Texts become token ids, joined by an end-of-text id and cut into sequences of one length. A
keyed permutation gives each sequence its slot in the training order. Shards hold a fixed
number of slots of a fixed size, so a reader finds any slot by arithmetic, reads on from there
in one go, and resumes after a stop by its slot number alone.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.llm.storage import stored
from gatehouse.llm.words import release_memory
from gatehouse.session import new_run_folder
from gatehouse.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 4096
#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The pattern goes back over white space and cannot take runs of any length.
_LONG_SPACE = regex.compile(r"\p{White_Space}{1000,}+")
_DTYPE = np.dtype("<u2")
_LAYOUT = "layout.json"
#: Sequences are stored and moved compressed; only the shards hold plain ids.
_COMPRESSION_LEVEL = 6


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content. The id after its last one ends a text."""
    pairs = [line.split() for line in ranks.splitlines() if line]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
        base64.b64decode(token): int(rank) for token, rank in pairs})


def encode(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a text. Long white space is merged by itself, just as the pattern would cut it.

    The last character of white space belongs to the word that follows.
    """
    parts, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [tokenizer.encode_to_numpy(text[at:run.start()], disallowed_special=()),
                  tokenizer._encode_single_piece(text[run.start():end])]
        at = end
    return np.concatenate([*parts, tokenizer.encode_to_numpy(text[at:], disallowed_special=())])


def _packer(ranks: bytes, length: int):
    """Turns the documents of a partition into sequences of ``length`` tokens."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(ranks)
        end = tokenizer.n_vocab
        if end >= 1 << 16:
            raise ValueError(f"{end + 1} ids do not fit into two bytes")
        codec = pa.Codec("zstd", compression_level=_COMPRESSION_LEVEL)
        part, number = TaskContext.get().partitionId(), 0
        row = np.full(length, end, _DTYPE)
        used, owners, rows = 0, [], []

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              ["part", "number", "n_tokens", "doc_ids", "tokens"])

        for given in batches:
            for doc, text in zip(given.column("doc_id"), given.column("text")):
                text = text.as_py()
                if not text:
                    continue
                ids = np.append(encode(tokenizer, text), end)
                at = 0
                while at < len(ids):
                    taken = min(length - used, len(ids) - at)
                    row[used:used + taken] = ids[at:at + taken]
                    owners.append(doc.as_py())
                    used, at = used + taken, at + taken
                    if used == length:
                        rows.append((part, number, used, owners, codec.compress(row, asbytes=True)))
                        used, owners, number = 0, [], number + 1
                if len(rows) >= 1024:
                    yield batch()
                    rows = []
            release_memory()
        if used:
            row[used:] = end
            rows.append((part, number, used, owners, codec.compress(row, asbytes=True)))
        if rows:
            yield batch()

    return pack


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 .. size - 1.

    Four Feistel rounds permute the smallest square power of two that holds ``size``. A value
    beyond ``size`` is permuted again until it falls inside, which keeps the whole one to one.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & low
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn) % (1 << 63))) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low)
        return (left << np.uint64(half)) | right

    out = once(index.astype(np.uint64))
    while (outside := out >= size).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def _writer(folder: str, length: int):
    """Writes the shards of a partition, whose rows come in slot order, and lists their slots."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        codec, size = pa.Codec("zstd"), length * _DTYPE.itemsize
        attempt = TaskContext.get().taskAttemptId()
        shard, out = None, None

        def finish() -> None:
            if out is None:
                return
            out.close()
            # Another attempt of this task may have finished the same shard.
            if files.get_file_info(shard_path(root, shard)).type == FileType.NotFound:
                files.move(f"{root}/.{shard}-{attempt}", shard_path(root, shard))
            else:
                files.delete_file(f"{root}/.{shard}-{attempt}")

        for batch in batches:
            for own, tokens in zip(batch.column("shard").to_pylist(), batch.column("tokens")):
                if own != shard:
                    finish()
                    shard, out = own, files.open_output_stream(f"{root}/.{own}-{attempt}")
                out.write(codec.decompress(tokens.as_buffer(), size))
            yield batch.drop_columns(["tokens"])
            release_memory()
        finish()

    return write


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def write_training_order(documents: DataFrame, folder: str, ranks_path: str, key: int = 0,
                         length: int = SEQUENCE_TOKENS,
                         shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Write the token shards of ``documents`` to a new ``folder`` and return their index.

    Needs ``doc_id, text``. The index has one row per sequence: ``slot``, ``shard``, ``offset``
    (first byte in the shard), ``n_tokens`` and ``doc_ids`` of the documents in it. Every text is
    followed by the end-of-text id; a partition's last sequence is filled up with it. Null and
    empty texts take no place. A row given several times is written as often.
    """
    spark = documents.sparkSession
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    packed = stored(documents.select("doc_id", "text").mapInArrow(
        _packer(ranks, length),
        "part long, number long, n_tokens long, doc_ids array<long>, tokens binary"), "sequences")
    # One row per partition that packed something.
    parts = sorted(packed.groupBy("part").count().collect())
    starts = np.cumsum([0, *(n for _, n in parts)]).tolist()
    total = starts[-1]
    offsets = spark.createDataFrame([(part, start) for (part, _), start in zip(parts, starts)],
                                    "part long, first long")

    @F.arrow_udf(T.LongType())
    def slot(index: pa.Array) -> pa.Array:
        return pa.array(permute(index.to_numpy(zero_copy_only=False), total, key))

    shards = max(1, -(-total // shard_sequences))
    placed = (packed.join(F.broadcast(offsets), "part")
              .select(slot(F.col("first") + F.col("number")).alias("slot"), "n_tokens", "doc_ids",
                      "tokens")
              .select("slot", F.expr(f"slot div {shard_sequences}").alias("shard"),
                      (F.col("slot") % shard_sequences * length * _DTYPE.itemsize).alias("offset"),
                      "n_tokens", "doc_ids", "tokens"))
    files, root = FileSystem.from_uri(folder)
    files.create_dir(root)
    with files.open_output_stream(f"{root}/{_LAYOUT}") as out:
        out.write(json.dumps({"length": length, "shard_sequences": shard_sequences, "slots": total,
                              "end_of_text": encoding(ranks).n_vocab}).encode())
    return stored(placed.repartitionByRange(shards, "shard").sortWithinPartitions("slot").mapInArrow(
        _writer(folder, length),
        "slot long, shard long, offset long, n_tokens long, doc_ids array<long>"), "sequence-index")


def read_slots(folder: str, first: int = 0, count: int | None = None) -> Iterator[np.ndarray]:
    """The sequences of ``count`` slots from ``first`` on, or of all that follow."""
    files, root = FileSystem.from_uri(folder)
    with files.open_input_file(f"{root}/{_LAYOUT}") as file:
        layout = json.loads(file.read())
    size = layout["length"] * _DTYPE.itemsize
    last = layout["slots"] if count is None else min(first + count, layout["slots"])
    while first < last:
        shard, at = divmod(first, layout["shard_sequences"])
        stop = min(last, (shard + 1) * layout["shard_sequences"])
        with files.open_input_file(shard_path(root, shard)) as file:
            file.seek(at * size)
            for _ in range(first, stop):
                yield np.frombuffer(file.read(size), _DTYPE)
        first = stop


def run_training_order(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None,
                       ranks: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """Token shards of all documents, in a fresh shared folder, and their index."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return write_training_order(read_table(spark, source_dir, "documents"),
                                new_run_folder(spark, "training-order"), os.path.join(folder, ranks))
