"""Session settings and lineage helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution (runtime broadcast of small
# sides, partition coalescing and skewed-join splitting), 64 MB file splits, UTC
# wall-clock semantics and Arrow transfer for the few pandas stages.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "quarry",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext.getCheckpointDir()
    return None


def stable(df: DataFrame, name: str = "stage", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once and continue from the written copy.

    With a shared checkpoint folder the rows are written there as Parquet and read
    back: later stages neither recompute ``df`` nor depend on its lineage, so losing an
    executor costs only the re-read of its files, and the read is columnar with
    statistics for the optimizer. Without a shared folder the rows are kept in memory
    and on local disk, and lost blocks are recomputed from the (deterministic) lineage.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        path = scratch_path(spark, name)
        df.write.parquet(path, partitionBy=partition_by)
        written = spark.read.schema(df.schema).parquet(path)
        # Partition columns are read back last; put every column back in its place.
        return written.select(*df.columns) if partition_by else written
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared checkpoint (or warehouse) folder."""
    return shared_path(spark, f"{name}-{uuid.uuid4().hex}")


def shared_path(spark: SparkSession, name: str) -> str:
    """The folder ``name`` under the shared checkpoint (or warehouse) folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/{name}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


#: Rows that one task gets when a large table is dealt out by ``dealt``.
ROWS_PER_TASK = 500_000


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to as many tasks as ``rows`` need, so that no task's share grows with the table.

    Where the session's shuffle partitions are enough, ``df`` stays as it is.
    """
    tasks = -(-rows // ROWS_PER_TASK)
    return df.repartition(tasks, *keys) if tasks > shuffle_partitions(df.sparkSession) else df
