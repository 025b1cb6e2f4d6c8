"""Monthly trip files: ``{service}_tripdata_{yyyy}-{mm}.parquet`` under one folder.

Files from different months need not share a schema: a column may be missing from
some files, stored as an integer in one and as a double in another, or spelled in a
different case. Files are grouped by their footer schema, each group is read in one
scan, columns are aligned to one target schema and the groups are unioned. Every row
is tagged with the year and month of the file it came in, parsed from the file name,
so late records keep their file's month.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("quarry.sources.monthly")

# File name of one service's month, and the pattern that reads service, year and
# month back out of a path.
FILE_NAME_FORMAT = "{service}_tripdata_{year:04d}-{month:02d}.parquet"
FILE_NAME_PATTERN = r"([A-Za-z0-9]+)_tripdata_([0-9]{4})-([0-9]{2})\.parquet"

# Columns that describe the file rather than the trip; when a file does not carry
# them they are filled from its name.
SOURCE_FILE_COLUMN = "source_file"
SERVICE_COLUMN = "service"

_NUMERIC_RANK = {
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 3,
    T.LongType: 4,
    T.FloatType: 5,
    T.DoubleType: 6,
}


def monthly_file_name(service: str, year: int, month: int) -> str:
    return FILE_NAME_FORMAT.format(service=service, year=year, month=month)


def expected_months(
    spark: SparkSession,
    services: Sequence[str],
    years: Sequence[int],
    months: Iterable[int] = range(1, 13),
) -> DataFrame:
    """The service x year x month grid the caller expects files for."""
    rows = [(s, int(y), int(m)) for s in services for y in years for m in months]
    schema = "service STRING, file_year INT, file_month INT"
    return spark.createDataFrame(rows, schema)


def file_tags(path: Column) -> dict[str, Column]:
    """Service, year and month parsed from a file path or name."""
    return {
        "file_service": F.regexp_extract(path, FILE_NAME_PATTERN, 1),
        "file_year": F.regexp_extract(path, FILE_NAME_PATTERN, 2).cast("int"),
        "file_month": F.regexp_extract(path, FILE_NAME_PATTERN, 3).cast("int"),
    }


@dataclass
class MonthlyIngest:
    """Result of reading the monthly files: the unified rows plus what was found."""

    table: DataFrame
    present: list[str] = field(default_factory=list)
    absent: list[str] = field(default_factory=list)


def _wider(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    ra, rb = _NUMERIC_RANK.get(type(a)), _NUMERIC_RANK.get(type(b))
    if ra and rb:
        return a if ra >= rb else b
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    return T.StringType()


def unified_schema(schemas: Sequence[T.StructType]) -> T.StructType:
    """Union of the file schemas by case-insensitive name, numeric types widened."""
    order: list[str] = []
    fields: dict[str, T.StructField] = {}
    for schema in schemas:
        for f in schema.fields:
            key = f.name.lower()
            if key not in fields:
                order.append(key)
                fields[key] = T.StructField(f.name, f.dataType, True)
            else:
                fields[key] = T.StructField(fields[key].name, _wider(fields[key].dataType, f.dataType), True)
    return T.StructType([fields[k] for k in order])


def _footer_schema(spark: SparkSession, path: str) -> T.StructType | None:
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def _aligned(df: DataFrame, target: T.StructType) -> DataFrame:
    by_lower = {c.lower(): c for c in df.columns}
    tags = file_tags(F.col("_metadata.file_path"))
    name = F.regexp_extract(F.col("_metadata.file_path"), FILE_NAME_PATTERN, 0)
    cols = []
    for f in target.fields:
        present = by_lower.get(f.name.lower())
        if present is not None:
            cols.append(F.col(f"`{present}`").cast(f.dataType).alias(f.name))
        elif f.name == SOURCE_FILE_COLUMN:
            cols.append(name.alias(f.name))
        elif f.name == SERVICE_COLUMN:
            cols.append(tags["file_service"].alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    names = {f.name.lower() for f in target.fields}
    if SOURCE_FILE_COLUMN not in names:
        cols.append(name.alias(SOURCE_FILE_COLUMN))
    if SERVICE_COLUMN not in names:
        cols.append(tags["file_service"].alias(SERVICE_COLUMN))
    cols += [tags["file_year"].alias("file_year"), tags["file_month"].alias("file_month")]
    return df.select(*cols)


def read_monthly_files(
    spark: SparkSession,
    root: str,
    services: Sequence[str],
    years: Sequence[int],
    months: Iterable[int] = range(1, 13),
    schema: T.StructType | None = None,
) -> MonthlyIngest:
    """Read every expected monthly file that exists into one typed table.

    ``schema`` fixes the output columns and types; by default it is the widened union
    of the file schemas. Absent months are logged and listed in the result, not raised.
    Only file footers are read on the driver; the rows are read by the executors.
    """
    months = list(months)
    names = [monthly_file_name(s, y, m) for s in services for y in years for m in months]
    paths = [f"{root.rstrip('/')}/{n}" for n in names]
    with ThreadPoolExecutor(max_workers=16) as pool:
        schemas = list(pool.map(lambda p: _footer_schema(spark, p), paths))
    present = [p for p, s in zip(paths, schemas) if s is not None]
    absent = [n for n, s in zip(names, schemas) if s is None]
    for n in absent:
        log.warning("monthly file absent: %s", n)
    found = [s for s in schemas if s is not None]
    if schema is None:
        if not found:
            raise FileNotFoundError(f"no monthly files under {root}")
        schema = unified_schema(found)
    groups: dict[str, list[str]] = {}
    for p, s in zip(paths, schemas):
        if s is not None:
            groups.setdefault(s.json(), []).append(p)
    parts = [_aligned(spark.read.parquet(*group), schema) for group in groups.values()]
    if not parts:
        empty = spark.createDataFrame([], schema).select("*", F.lit("").alias("_metadata_file_path"))
        table = empty.where(F.lit(False)).select(
            *schema.fieldNames(),
            *[F.lit(None).cast("string").alias(c) for c in (SOURCE_FILE_COLUMN, SERVICE_COLUMN) if c not in schema.fieldNames()],
            F.lit(None).cast("int").alias("file_year"),
            F.lit(None).cast("int").alias("file_month"),
        )
    else:
        table = parts[0]
        for part in parts[1:]:
            table = table.unionByName(part)
    return MonthlyIngest(table=table, present=present, absent=absent)


def ingest_monthly_files(
    spark: SparkSession,
    root: str,
    out_path: str,
    services: Sequence[str],
    years: Sequence[int],
    months: Iterable[int] = range(1, 13),
    schema: T.StructType | None = None,
) -> MonthlyIngest:
    """Read the monthly files, write the unified table to ``out_path`` and read it back.

    The output is partitioned by service, year and month of the file, so later reads
    of a few months prune the rest. Each input split writes only its own month, so the
    write needs no shuffle.
    """
    ingest = read_monthly_files(spark, root, services, years, months, schema)
    columns = ingest.table.columns
    (
        ingest.table.withColumn("_service", F.col(SERVICE_COLUMN))
        .write.mode("errorifexists")
        .partitionBy("_service", "file_year", "file_month")
        .parquet(out_path)
    )
    written = spark.read.parquet(out_path).select(*columns)
    return MonthlyIngest(table=written, present=ingest.present, absent=ingest.absent)


def month_coverage(
    trips: DataFrame,
    services: Sequence[str],
    years: Sequence[int],
    months: Iterable[int] = range(1, 13),
    file_column: str = SOURCE_FILE_COLUMN,
) -> DataFrame:
    """Rows per expected service and month, and whether its file holds any row.

    Service, year and month come from the file name each row carries, not from its
    pickup time. The counts are a partial aggregate per file; the expected grid is the
    small side of the join.
    """
    tags = file_tags(F.col(file_column))
    counts = (
        trips.select(
            tags["file_service"].alias("service"),
            tags["file_year"].alias("file_year"),
            tags["file_month"].alias("file_month"),
        )
        .groupBy("service", "file_year", "file_month")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    grid = expected_months(trips.sparkSession, services, years, months)
    return grid.join(counts, ["service", "file_year", "file_month"], "left").select(
        "service",
        "file_year",
        "file_month",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        (F.coalesce(F.col("_n"), F.lit(0)) > 0).alias("present"),
    )
