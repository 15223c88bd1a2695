"""Session helpers: a sensible local session and the shared folder jobs write under."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every session running these jobs should have. Timestamps in the lake are
# wall-clock times with no zone, so the session zone only matters for conversions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are coalesced at run time towards this size, and Parquet scans
    # are split at it: large enough for few tasks, small enough to stay in memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Streaming aggregates keep one state entry per key with no watermark (late rows
    # must still count), so state lives in RocksDB rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Partitions of a stream's state: so many per core, and at least so many in all, as a cluster
# may still be adding executors when a stream first starts.
STATE_PARTITIONS_PER_CORE = 2
LEAST_STATE_PARTITIONS = 32


def local_session(cores: int = 8, shuffle_partitions: int = 8, conf: dict | None = None,
                  app_name: str = "gatehouse") -> SparkSession:
    """Build (or reuse) a local session with the recommended settings.

    On a cluster, create the session with the cluster's own builder and apply
    ``RECOMMENDED_CONF``; nothing here is needed for correctness.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _context(spark: SparkSession):
    """The session's SparkContext, or None for sessions without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:  # remote sessions expose no context
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder that jobs may write scratch and published data under.

    It is the cluster's ``spark.checkpoint.dir`` when set, else the context's checkpoint
    folder. Only a local session may go without and uses the catalog's warehouse folder; a
    cluster's executors might not see that one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: point the context at the shared folder.

    Sessions without a local context take the folder from ``spark.checkpoint.dir``.
    """
    context = _context(spark)
    if context is None:
        return shared_root(spark)
    current = context.getCheckpointDir()
    if current:
        return current
    context.setCheckpointDir(f"{shared_root(spark)}/gatehouse-checkpoints")
    return context.getCheckpointDir()


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/gatehouse-runs/{purpose}-{uuid.uuid4().hex[:12]}"


def new_run_name(purpose: str) -> str:
    """A fresh identifier usable as a catalog schema-name prefix."""
    return f"{purpose}_{uuid.uuid4().hex[:10]}"


@contextmanager
def bounded_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Have streams that start inside split their state by the cluster's cores.

    Each micro-batch saves every partition of the state, even those without new rows. With as
    many partitions as a large batch shuffle needs, that takes longer than the work itself. The
    session's own number stays if it is smaller. A stream that resumes keeps the number it has.
    """
    setting = "spark.sql.shuffle.partitions"
    configured = spark.conf.get(setting)
    context = _context(spark)
    cores = context.defaultParallelism if context is not None else 0
    most = max(LEAST_STATE_PARTITIONS, STATE_PARTITIONS_PER_CORE * cores)
    spark.conf.set(setting, str(min(int(configured), most)))
    try:
        yield
    finally:
        spark.conf.set(setting, configured)
