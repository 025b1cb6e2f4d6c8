"""Matrix jobs against plain SQL, known small answers and statistical bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quarry.operators import matrix as mx
from quarry.plans import matrix
from tests.conftest import assert_same_rows, duck, table_folder

CASES = [
    ("matrix_transpose", matrix.TRANSPOSE_SQL),
    ("matrix_add_transpose", matrix.ADD_TRANSPOSE_SQL),
    ("matrix_add_pair", matrix.ADD_PAIR_SQL),
    ("matrix_total", matrix.TOTAL_SQL),
    ("matrix_mean", matrix.MEAN_SQL),
    ("matrix_symmetric_total", matrix.SYMMETRIC_TOTAL_SQL),
    ("range_sum", matrix.RANGE_SUM_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, statement):
    folder = table_folder(scale)
    assert_same_rows(getattr(matrix, name)(spark, folder), duck(folder), statement, digits=6)


def _cells(spark, rows, matrix_id=0):
    data = [(matrix_id, i, j, float(v)) for i, row in enumerate(rows) for j, v in enumerate(row)]
    return spark.createDataFrame(data, "matrix_id bigint, i bigint, j bigint, v double")


def test_two_by_two(spark):
    m = _cells(spark, [[1, 2], [3, 4]])
    got = {(r.i, r.j): r.v for r in mx.add_transpose(m).collect()}
    assert got == {(0, 0): 2.0, (0, 1): 5.0, (1, 0): 5.0, (1, 1): 8.0}
    assert mx.symmetric_totals(m).collect()[0].total == 20.0
    t = {(r.i, r.j): r.v for r in mx.transpose(m).collect()}
    assert t == {(0, 0): 1.0, (0, 1): 3.0, (1, 0): 2.0, (1, 1): 4.0}


def test_incomplete_matrix_takes_cell_route(spark):
    # A 2 x 3 table: only cells whose mirror exists contribute.
    m = _cells(spark, [[1, 2, 7], [3, 4, 9]])
    assert mx.symmetric_totals(m).collect()[0].total == 2 + 5 + 5 + 8


def test_random_matrix_bounds_and_stability(spark):
    folder = table_folder("sf0.01")
    one = matrix.matrix_random(spark, folder, seed=7)
    cells = matrix.load_cells(spark, folder)
    assert one.count() == cells.count()
    stats = one.groupBy("matrix_id").agg(F.avg("v").alias("m"), F.count("*").alias("n"), F.min("v"), F.max("v"))
    for r in stats.collect():
        assert abs(r.m - 0.5) <= 5 / math.sqrt(12 * r.n)
        assert 0.0 <= r["min(v)"] and r["max(v)"] < 1.0
    again = matrix.matrix_random(spark, folder, seed=7).repartition(3)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, again.collect()))
    other = matrix.matrix_random(spark, folder, seed=8)
    assert sorted(map(tuple, one.collect())) != sorted(map(tuple, other.collect()))
    for x in (0.1, 0.5, 0.9):
        n = one.count()
        share = one.where(F.col("v") < x).count() / n
        assert abs(share - x) <= 5 * math.sqrt(x * (1 - x) / n)


def test_random_symmetric_total_bounds(spark):
    folder = table_folder("sf0.01")
    out = matrix.matrix_random_symmetric_total(spark, folder).collect()
    sides = {r.matrix_id: r.n for r in matrix.load_cells(spark, folder).groupBy("matrix_id").agg(F.countDistinct("i").alias("n")).collect()}
    for r in out:
        n = sides[r.matrix_id]
        assert abs(r.total - n * n) <= 10 * n / math.sqrt(3)
    means = matrix.matrix_random_mean(spark, folder).collect()
    cells = matrix.load_cells(spark, folder).count()
    for r in means:
        assert abs(r.mean_value - 0.5) <= 5 / math.sqrt(12 * cells)
