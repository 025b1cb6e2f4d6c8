"""Jobs over the stored matrices: transpose, sums with the transpose, totals, means,
random matrices in the stored shapes, and the numbered-row smoke job.

The ``*_SQL`` constants state the exact results in plain SQL over a view named
``matrix_cells``; the random jobs have no fixed answer and are checked statistically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import matrix as mx
from quarry.sources.files import read_table

CELLS = "matrix_cells"

# Seed of the random matrix jobs unless the caller gives one.
DEFAULT_SEED = 42


def load_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The stored matrices as cells."""
    return read_table(spark, folder, CELLS)


def matrix_transpose(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored matrix with its axes swapped."""
    return mx.transpose(load_cells(spark, folder))


def matrix_add_transpose(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored matrix plus its transpose, cell by cell."""
    return mx.add_transpose(load_cells(spark, folder))


def matrix_pair_ids(cells: DataFrame) -> tuple[int, int]:
    """The two lowest matrix ids (the same id twice when only one matrix is stored)."""
    ids = [r[0] for r in cells.select(mx.ID).distinct().orderBy(mx.ID).limit(2).collect()]
    if not ids:
        raise ValueError("no matrix stored")
    return ids[0], ids[-1]


def matrix_add_pair(spark: SparkSession, folder: str, a: int | None = None, b: int | None = None) -> DataFrame:
    """Cell-by-cell sum of two stored matrices (by default the two lowest ids)."""
    cells = load_cells(spark, folder)
    if a is None or b is None:
        a, b = matrix_pair_ids(cells)
    return mx.add_pair(cells, a, b)


def matrix_total(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the cells of each stored matrix."""
    return mx.totals(load_cells(spark, folder))


def matrix_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the cells of each stored matrix."""
    return mx.means(load_cells(spark, folder))


def matrix_symmetric_total(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the cells of each stored matrix plus its transpose."""
    return mx.symmetric_totals(load_cells(spark, folder))


def matrix_random(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded random matrix on the cells of each stored matrix."""
    return mx.random_like(load_cells(spark, folder), seed)


def matrix_random_mean(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Mean of a seeded random matrix in the shape of each stored matrix."""
    return mx.means(mx.random_like(load_cells(spark, folder), seed))


def matrix_random_symmetric_total(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sum of a seeded random square matrix plus its transpose, per stored side."""
    return mx.symmetric_totals(mx.random_square_like(load_cells(spark, folder), seed))


def range_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Smoke job: the cell rows numbered from 0 and the numbers summed."""
    return mx.row_count_sum(load_cells(spark, folder))


TRANSPOSE_SQL = "SELECT matrix_id, j AS i, i AS j, v FROM matrix_cells"

ADD_TRANSPOSE_SQL = (
    "SELECT a.matrix_id, a.i, a.j, a.v + b.v AS v FROM matrix_cells a "
    "JOIN matrix_cells b ON a.matrix_id = b.matrix_id AND a.i = b.j AND a.j = b.i"
)

ADD_PAIR_SQL = (
    "WITH ids AS (SELECT min(matrix_id) AS a, CASE WHEN count(DISTINCT matrix_id) > 1 "
    "THEN min(matrix_id) FILTER (WHERE matrix_id > (SELECT min(matrix_id) FROM matrix_cells)) "
    "ELSE min(matrix_id) END AS b FROM matrix_cells) "
    "SELECT x.i, x.j, x.v + y.v AS v FROM matrix_cells x JOIN matrix_cells y ON x.i = y.i AND x.j = y.j, ids "
    "WHERE x.matrix_id = ids.a AND y.matrix_id = ids.b"
)

TOTAL_SQL = "SELECT matrix_id, sum(v) AS total FROM matrix_cells GROUP BY matrix_id"

MEAN_SQL = "SELECT matrix_id, avg(v) AS mean_value FROM matrix_cells GROUP BY matrix_id"

SYMMETRIC_TOTAL_SQL = f"SELECT matrix_id, sum(v) AS total FROM ({ADD_TRANSPOSE_SQL}) GROUP BY matrix_id"

RANGE_SUM_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) * (count(*) - 1) / 2 AS BIGINT) AS total FROM matrix_cells"
)
