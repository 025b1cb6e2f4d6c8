"""Incremental ingest of monthly trip files as they land in a folder.

A file-stream source watches the folder; each trigger picks up files not seen
before, tags their rows with service, year and month from the file name, and
appends them to a Parquet table partitioned the same way. Progress is kept in the
checkpoint location, so a restarted query neither skips nor repeats a file. Files
read by the stream must already have the declared column types; files whose schemas
drift are read in batch with ``quarry.sources.monthly.read_monthly_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.monthly import FILE_NAME_PATTERN, file_tags


def monthly_file_stream(spark: SparkSession, root: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of the monthly files' rows, tagged by file month."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*_tripdata_*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    rows = reader.parquet(root)
    path = F.col("_metadata.file_path")
    tags = file_tags(path)
    return rows.select(
        "*",
        F.regexp_extract(path, FILE_NAME_PATTERN, 0).alias("_file"),
        tags["file_service"].alias("_file_service"),
        tags["file_year"].alias("file_year"),
        tags["file_month"].alias("file_month"),
    )


def start_monthly_ingest(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    out_path: str,
    checkpoint_location: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append newly landed monthly files to ``out_path``.

    ``available_now`` processes everything present and stops; otherwise the query keeps
    watching the folder.
    """
    stream = monthly_file_stream(spark, root, schema, max_files_per_trigger)
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_location)
        .partitionBy("_file_service", "file_year", "file_month")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_path)
