"""Structured Streaming jobs: file-drop landing and continuously maintained aggregates.

Every job keeps its progress in a checkpoint folder, so a stopped job restarts where it
left off. Aggregates run in Spark's state store (configure the RocksDB provider for large
key counts) and each micro-batch's updated groups are written to a changelog folder under
the batch id, which makes a replayed batch overwrite its own output instead of adding
to it.
"""
