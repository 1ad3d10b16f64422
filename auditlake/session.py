"""Session settings and the shared work folder.

Every job in this library is a lazy DataFrame plan; these settings only tune
how Spark executes it.  Adaptive execution re-plans joins and partition counts
at run time from real shuffle sizes, which matters far more at cluster scale
than any hand-picked constant.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Settings applied by :func:`build_session`; also a reference for cluster
#: configuration.  Timestamps are wall-clock (``timestamp_ntz``), so the
#: session zone only matters for display; UTC keeps it unambiguous.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


#: Input bytes per shuffle partition in :func:`sized_shuffles`.  A task that sorts and joins several
#: tables at once holds them decompressed, at some 25 times their size as Parquet.
PARTITION_BYTES = 16 << 20


@contextmanager
def sized_shuffles(spark: SparkSession, size: int):
    """Give the shuffles of the block as many partitions as ``size`` bytes of input ask for.

    With a fixed number, the partitions of a large input outgrow a task's memory and its sorts spill.
    Plans must be run inside the block.
    """
    partitions, advisory = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {key: spark.conf.get(key) for key in (partitions, advisory)}
    spark.conf.set(partitions, str(max(int(before[partitions]), -(-size // PARTITION_BYTES))))
    spark.conf.set(advisory, f"{PARTITION_BYTES}b")
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "auditlake", extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write staged tables, streaming checkpoints and lineage cuts below it,
    so it must be visible to every executor (HDFS, S3, a shared mount).  A
    missing setting is an error rather than a silent local fallback.
    """
    root = None
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session (tests, notebooks): a fresh scratch folder
        # on this machine is shared by every task.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/auditlake/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared root."""
    if not spark.sparkContext.getCheckpointDir():
        root = checkpoint_root(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root + "/rdd")
    return spark.sparkContext.getCheckpointDir()


def materialize(df, name: str):
    """Write ``df`` as Parquet below the shared folder and read it back.

    Cuts a long lineage before a result is read many times (model fits,
    repeated scoring); the copy survives executor loss, unlike a cache.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
