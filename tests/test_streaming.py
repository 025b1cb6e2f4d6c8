"""Incremental monthly ingest: each file is taken once, across restarts."""

from __future__ import annotations

import datetime as dt

from quarry.streaming import start_monthly_ingest

SCHEMA = "pickup_datetime timestamp_ntz, fare_amount double"


def _month(spark, root, name, rows):
    # Made-up trip rows for one monthly file.
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{root}/tmp-{name}")
    import glob
    import shutil

    part = glob.glob(f"{root}/tmp-{name}/*.parquet")[0]
    shutil.copy(part, f"{root}/{name}")


def test_stream_picks_up_new_files_once(spark, tmp_path):
    root = tmp_path / "landing"
    root.mkdir()
    out, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    schema = spark.createDataFrame([], SCHEMA).schema
    t = dt.datetime(2019, 1, 5, 8, 0)
    _month(spark, str(root), "yellow_tripdata_2019-01.parquet", [(t, 1.0), (t, 2.0)])
    start_monthly_ingest(spark, str(root), schema, out, ckpt).awaitTermination()
    assert spark.read.parquet(out).count() == 2
    _month(spark, str(root), "green_tripdata_2019-02.parquet", [(t, 3.0)])
    start_monthly_ingest(spark, str(root), schema, out, ckpt).awaitTermination()
    table = spark.read.parquet(out)
    rows = sorted((r._file_service, r.file_year, r.file_month, r.fare_amount) for r in table.collect())
    assert rows == [("green", 2019, 2, 3.0), ("yellow", 2019, 1, 1.0), ("yellow", 2019, 1, 2.0)]
