"""Prepare a corpus for training: select, deduplicate, decontaminate, mix and tokenize.

Each stage takes the documents that the one before kept, stored as Parquet in between, so that
a stopped run can be taken up at any stage. The last stage writes the token shards and returns
their index.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gatehouse.llm.decontamination import decontaminate
from gatehouse.llm.mixing import mix_sources
from gatehouse.llm.near_duplicates import drop_near_duplicates
from gatehouse.llm.quality import keep_target_like
from gatehouse.llm.storage import stored
from gatehouse.llm.training_order import write_training_order
from gatehouse.session import new_run_folder
from gatehouse.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents unlike those labelled as good."""
    return keep_target_like(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that the sources reach their target weights."""
    return mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards in training order and return their index."""
    return write_training_order(docs, new_run_folder(spark, "training-order"),
                                os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", drop_copies),
    ("decontamination", remove_test_passages),
    ("mixing", mix),
    ("training_order", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the index of the token shards."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace('_', '-')}")
    return docs
