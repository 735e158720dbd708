"""Session settings the jobs rely on, and where jobs keep their state."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for.  UTC keeps "now" stamps and any
# zone-aware conversion independent of the machine; AQE re-plans joins and
# coalesces shuffle partitions from runtime sizes and splits skewed
# partitions; the runtime Bloom filter lets a small join side prune the scan
# of a large one.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
}

# For what jobs write.  Change feeds and rewritten months repeat much text, which
# zstd stores in less space than Spark's default.
COMPRESSION = "zstd"

# Order lines that one task of a shuffle gets.  Spark's own number of tasks is
# fixed, so that the memory of each would grow with the tables.
ROWS_PER_TASK = 200_000
# Shuffled bytes up to which Spark may join small parts into one task again.
TASK_BYTES = "8m"
# Stored bytes that one task reads where it sorts what it reads.  Spark's own
# bound lets tasks grow with the tables until they spill.
SCAN_BYTES = "16m"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def tasks_for(rows: int) -> int:
    """Tasks that ``rows`` order lines are dealt out to."""
    return -(-rows // ROWS_PER_TASK)


@contextmanager
def tasks_sized_for(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Shuffles that run inside deal ``rows`` order lines out to tasks of a
    bounded size, and scans read files in parts of a bounded size.  The
    session's settings are put back afterwards."""
    partitions = "spark.sql.shuffle.partitions"
    wanted = {
        partitions: str(max(tasks_for(rows), int(spark.conf.get(partitions)))),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        "spark.sql.files.maxPartitionBytes": SCAN_BYTES,
    }
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Stateful jobs keep their tables, change feeds and streaming checkpoints
    below it, so that a lost executor or a restarted driver finds them again.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; stateful jobs need a shared "
            "folder for their tables and checkpoints"
        )
    return root.rstrip("/")


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` as written to a new folder below the checkpoint folder and read
    back, for results that several later steps use."""
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
