"""Parquet and CSV file access."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_parquet(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Read Parquet files; a missing path raises.

    Split size follows ``spark.sql.files.maxPartitionBytes``; selecting ``columns`` here
    (or later) reaches the scan as its read schema.
    """
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.parquet(*paths)
    return df.select(*columns) if columns else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_csv(
    spark: SparkSession,
    pattern: str | Sequence[str],
    schema: StructType,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
    null_marker: str | None = None,
) -> DataFrame:
    """Read every file matching a glob as headed CSV with a declared schema.

    The schema is applied as given (no inference pass over the data). An empty field is
    NULL and a quoted empty field an empty text; ``null_marker`` names another sign for
    NULL that the files use. Texts may hold line breaks and doubled quotes, so a file is
    read by one task from its start; export large tables as many files. A malformed line
    fails the job rather than turning silently into NULLs.
    """
    paths = [pattern] if isinstance(pattern, str) else list(pattern)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("escape", '"')
        # Spark turns empty fields into this text and then the text into NULL; a random one
        # can't stand in the data.
        .option("nullValue", uuid.uuid4().hex if null_marker is None else null_marker)
        .option("timestampFormat", timestamp_format)
        .option("timestampNTZFormat", timestamp_format)
        .csv(paths)
    )


def write_csv(
    df: DataFrame, path: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss", partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` as headed CSV files under ``path``, replacing earlier output there.

    Texts survive exactly: outer spaces, quotes and line breaks stay, NULL is an empty
    field and an empty text a quoted one. ``partition_by`` gives each value of these
    columns a folder of its own. Each task writes its own files with a header line; no
    index column is added.
    """
    (
        df.write.mode("overwrite")
        .partitionBy(*partition_by)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", timestamp_format)
        .option("timestampNTZFormat", timestamp_format)
        .csv(path)
    )
