"""Trip jobs against plain SQL over the same tables, plus sweep properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.sweep import aggregate_sweep, grouped_sums
from tests.conftest import  table_folder

SCALES = ("sf0.01",)


@pytest.fixture(scope="module", params=SCALES + ("odd",))
def folder(request):
    return table_folder(request.param) if request.param != "odd" else table_folder("odd")


def test_sweep_equals_separate_queries(spark):
    df = spark.createDataFrame(
        [("Y", 1, 2.0, 1.0), ("Y", 1, None, 2.0), (None, 2, 3.0, None), ("N", None, None, None), ("Y", 1, 2.0, 1.0)],
        "k1 string, k2 bigint, m1 double, m2 double",
    )
    from quarry.operators.sweep import SweepQuery

    qs = [SweepQuery(0, ("m1", "m2"), ("k1",)), SweepQuery(1, ("m2", "k2"), ("k2",)), SweepQuery(2, ("m1",), ("k1", "k2"))]
    together = aggregate_sweep(df, qs, ["k1", "k2"])
    for q in qs:
        alone = grouped_sums(df, q.keys, q.measures, names=[f"sum_{i + 1}" for i in range(len(q.measures))])
        mine = together.where(F.col("query_id") == q.query_id).select(*q.keys, *alone.columns[len(q.keys):])
        assert sorted(map(tuple, mine.collect()), key=repr) == sorted(map(tuple, alone.collect()), key=repr)


def test_all_null_group_sums_to_null(spark):
    df = spark.createDataFrame([("a", None), ("a", None)], "k string, m double")
    assert grouped_sums(df, ["k"], ["m"]).collect()[0]["sum_m"] is None
