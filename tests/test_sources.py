"""Readers: monthly files with schema drift and missing months, CSV, SQL over a view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.catalog import sql_over_view
from quarry.sources.files import read_csv, write_csv
from quarry.sources.monthly import ingest_monthly_files, read_monthly_files

SCHEMA = T.StructType(
    [
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("dispatching_base_num", T.StringType()),
    ]
)


def _stage(spark, root):
    # Made-up trip rows, one folder per monthly file, with drift between files.
    t = dt.datetime(2019, 1, 3, 10, 0, 0)
    late = dt.datetime(2018, 12, 31, 23, 0, 0)
    spark.createDataFrame([(t, 1.0, 5.5, None), (late, 2.0, 7.0, None)], SCHEMA).write.parquet(
        f"{root}/yellow_tripdata_2019-01.parquet"
    )
    spark.createDataFrame([(t, 3, 1.25)], "pickup_datetime timestamp_ntz, passenger_count bigint, fare_amount double").write.parquet(
        f"{root}/yellow_tripdata_2019-02.parquet"
    )
    spark.createDataFrame([(t, "B" * 300)], "PICKUP_DATETIME timestamp_ntz, Dispatching_Base_Num string").write.parquet(
        f"{root}/fhv_tripdata_2019-01.parquet"
    )


def test_monthly_files(spark, tmp_path):
    root = str(tmp_path / "files")
    _stage(spark, root)
    got = read_monthly_files(spark, root, ["yellow", "fhv"], [2019], months=[1, 2, 3])
    assert sorted(got.absent) == ["fhv_tripdata_2019-02.parquet", "fhv_tripdata_2019-03.parquet", "yellow_tripdata_2019-03.parquet"]
    table = got.table
    types = dict(table.dtypes)
    assert types["passenger_count"] == "double" and types["file_year"] == "int"
    rows = sorted(
        ((r.file_month, r.passenger_count, r.fare_amount, r.dispatching_base_num, r.source_file) for r in table.collect()),
        key=lambda r: (r[0], r[4], r[1] or 0),
    )
    assert rows == [
        (1, None, None, "B" * 300, "fhv_tripdata_2019-01.parquet"),
        (1, 1.0, 5.5, None, "yellow_tripdata_2019-01.parquet"),
        (1, 2.0, 7.0, None, "yellow_tripdata_2019-01.parquet"),
        (2, 3.0, 1.25, None, "yellow_tripdata_2019-02.parquet"),
    ]
    assert {r.service for r in table.collect()} == {"yellow", "fhv"}
    written = ingest_monthly_files(spark, root, str(tmp_path / "out"), ["yellow", "fhv"], [2019], schema=SCHEMA)
    assert written.table.columns == [f.name for f in SCHEMA.fields] + ["source_file", "service", "file_year", "file_month"]
    assert written.table.count() == 4


def test_csv_round_trip(spark, tmp_path):
    # Made-up rows: a long text value, an empty field and a timestamp.
    schema = "k string, n bigint, x double, ts timestamp_ntz"
    rows = [("a" * 300, 1, 1.5, dt.datetime(2020, 5, 1, 12, 30, 1)), (None, None, None, None), ("b,c", 3, -0.25, dt.datetime(2019, 1, 1))]
    df = spark.createDataFrame(rows, schema).repartition(2)
    path = str(tmp_path / "csv")
    write_csv(df, path)
    back = read_csv(spark, f"{path}/*.csv", T._parse_datatype_string(schema))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_sql_over_view(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 3.0), (2, None)], "k bigint, v double")
    out = sql_over_view(df, "things", "SELECT k, SUM(v) AS s FROM things GROUP BY k")
    assert sorted(map(tuple, out.collect())) == [(1, 5.0), (2, None)]
    assert out.where(F.col("k") == 1).count() == 1


def test_csv_keeps_texts_exactly(spark, tmp_path):
    # Made-up texts that are hard to write as CSV.
    texts = [" Y", "Y ", "Y", "", None, ' a "b", c ', "\\N", "a\nb", "a\rb", "a\r\nb", "\n", '"', '""', "\\", 'a\\"b', "#x", "\x00", "NULL", "n,m"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, flag string")
    for _ in range(2):  # the second export replaces the first
        write_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out" / "*.csv"), df.schema)
    assert sorted(tuple(r) for r in back.collect()) == list(enumerate(texts))


def test_csv_with_a_marker_for_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,flag\n1,NA\n2,x\n")
    rows = read_csv(spark, str(tmp_path / "a.csv"), T._parse_datatype_string("n int, flag string"), null_marker="NA").collect()
    assert [tuple(r) for r in rows] == [(1, None), (2, "x")]
