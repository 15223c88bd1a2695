"""Keep intermediate tables where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gatehouse.session import new_run_folder


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a fresh shared folder and read it back.

    Cuts the lineage: what follows sees the same rows however often it runs, and a lost
    executor costs only its own tasks.
    """
    folder = new_run_folder(frame.sparkSession, purpose)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
