"""Dense matrices stored as tables of cells ``(matrix_id, i, j, v)``, zero-based.

A matrix is a table, so its operators are table operators: transpose is a projection,
sums and means are partial aggregates (only per-task sums cross the network), random
matrices are derived per cell from a seeded hash, and adding a matrix to its own
transpose needs one shuffle: each cell is sent to the unordered pair ``{i, j}`` it
shares with its mirror, the pair's two values are combined there, and the pair emits
both cells. A join of the matrix with its transpose would shuffle the cells twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import uniform

ID, I, J, V = "matrix_id", "i", "j", "v"


def random_matrix(spark: SparkSession, rows: int, cols: int, seed: int, matrix_id: int = 0, partitions: int | None = None) -> DataFrame:
    """A ``rows`` x ``cols`` matrix of uniform [0, 1) values that depend only on the seed."""
    ids = spark.range(0, rows * cols, numPartitions=partitions) if partitions else spark.range(0, rows * cols)
    cells = ids.select(
        F.lit(int(matrix_id)).cast("bigint").alias(ID),
        (F.col("id") / F.lit(cols)).cast("bigint").alias(I),
        (F.col("id") % F.lit(cols)).cast("bigint").alias(J),
    )
    return with_random_values(cells, seed)


def with_random_values(cells: DataFrame, seed: int) -> DataFrame:
    """Replace (or add) ``v`` with a seeded uniform draw per (matrix_id, i, j)."""
    return cells.select(ID, I, J, uniform(seed, F.col(ID), F.col(I), F.col(J)).alias(V))


def square_grid(shapes: DataFrame, side_col: str = "n") -> DataFrame:
    """All cells of square matrices given as ``(matrix_id, n)`` rows.

    Row indices are generated first and spread over the shuffle partitions, then each
    row expands into its ``n`` cells, so no single task generates a whole matrix.
    """
    rows = shapes.select(ID, F.col(side_col).alias("_n"), F.explode(F.sequence(F.lit(0), F.col(side_col) - 1)).alias(I))
    rows = rows.repartition(ID, I)
    cells = rows.select(ID, F.col(I).cast("bigint").alias(I), F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias(J))
    return cells.withColumn(J, F.col(J).cast("bigint"))


def transpose(m: DataFrame) -> DataFrame:
    """Swap the row and column axes; no data moves."""
    return m.select(ID, F.col(J).alias(I), F.col(I).alias(J), V)


def add_transpose(m: DataFrame) -> DataFrame:
    """Each cell (i, j) with value(i, j) + value(j, i) of the same matrix.

    A cell whose mirror is absent (a non-square table) gets NULL.
    """
    lo, hi = F.least(F.col(I), F.col(J)), F.greatest(F.col(I), F.col(J))
    pairs = m.groupBy(ID, lo.alias("_a"), hi.alias("_b")).agg(
        F.max(F.when(F.col(I) == lo, F.col(V))).alias("_upper"),
        F.max(F.when(F.col(I) == hi, F.col(V))).alias("_lower"),
    )
    # _upper is the value at (a, b), _lower the value at (b, a); equal on the diagonal.
    total = F.col("_upper") + F.col("_lower")
    mirror = F.when(F.col("_a") == F.col("_b"), F.array(F.struct(F.col("_a").alias(I), F.col("_b").alias(J), F.col("_upper").isNotNull().alias("_has"))))
    both = F.array(
        F.struct(F.col("_a").alias(I), F.col("_b").alias(J), F.col("_upper").isNotNull().alias("_has")),
        F.struct(F.col("_b").alias(I), F.col("_a").alias(J), F.col("_lower").isNotNull().alias("_has")),
    )
    cells = pairs.select(ID, total.alias(V), F.explode(F.coalesce(mirror, both)).alias("_c"))
    return cells.where(F.col("_c._has")).select(ID, F.col("_c.i").alias(I), F.col("_c.j").alias(J), V)


def add_pair(m: DataFrame, a: int, b: int) -> DataFrame:
    """Cell-by-cell sum of matrices ``a`` and ``b`` over the cells both have."""
    pair = m.where(F.col(ID).isin(int(a), int(b)))
    per_cell = pair.groupBy(I, J).agg(
        F.max(F.when(F.col(ID) == int(a), F.col(V))).alias("_va"),
        F.max(F.when(F.col(ID) == int(b), F.col(V))).alias("_vb"),
    )
    return per_cell.where(F.col("_va").isNotNull() & F.col("_vb").isNotNull()).select(
        I, J, (F.col("_va") + F.col("_vb")).alias(V)
    )


def totals(m: DataFrame) -> DataFrame:
    """Sum of all cells per matrix."""
    return m.groupBy(ID).agg(F.sum(V).alias("total"))


def means(m: DataFrame) -> DataFrame:
    """Mean of all cells per matrix."""
    return m.groupBy(ID).agg(F.avg(V).alias("mean_value"))


def symmetric_totals(m: DataFrame) -> DataFrame:
    """Sum over all cells of each matrix plus its transpose.

    For a complete square matrix every cell meets its mirror, so the total is exactly
    twice the cell sum: one partial aggregate, no cell shuffle. Completeness is checked
    per matrix in the same aggregate: with cells stored once each (as matrix tables
    are), ``n * n`` cells with indices in ``0..n-1`` are the whole square. Other
    matrices take the exact cell-by-cell route.
    """
    shape = m.groupBy(ID).agg(
        F.sum(V).alias("_sum"),
        F.count(F.lit(1)).alias("_cells"),
        F.min(I).alias("_min_i"),
        F.min(J).alias("_min_j"),
        F.max(I).alias("_max_i"),
        F.max(J).alias("_max_j"),
    )
    complete = (
        (F.col("_min_i") == 0)
        & (F.col("_min_j") == 0)
        & (F.col("_max_i") == F.col("_max_j"))
        & (F.col("_cells") == (F.col("_max_i") + 1) * (F.col("_max_i") + 1))
    )
    shape = shape.withColumn("_complete", complete)
    fast = shape.where(F.col("_complete")).select(ID, (F.col("_sum") * 2).alias("total"))
    other_ids = shape.where(~F.col("_complete")).select(ID)
    slow = totals(add_transpose(m.join(other_ids, ID, "left_semi")))
    return fast.unionByName(slow)


def random_like(m: DataFrame, seed: int) -> DataFrame:
    """A fresh random matrix on the same cells as each stored matrix."""
    return with_random_values(m.select(ID, I, J), seed)


def random_square_like(m: DataFrame, seed: int) -> DataFrame:
    """A fresh random n x n matrix per stored matrix, n its number of distinct rows."""
    sides = m.groupBy(ID).agg(F.countDistinct(I).cast("int").alias("n"))
    return with_random_values(square_grid(sides, "n"), seed)


def row_count_sum(m: DataFrame) -> DataFrame:
    """The rows of a table numbered from 0 and the numbers summed: ``n_rows``, ``total``.

    The numbers are generated as a distributed range of the table's row count.
    """
    n = m.count()
    spark = m.sparkSession
    return spark.range(0, n).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.coalesce(F.sum("id"), F.lit(0)).cast("bigint").alias("total")
    )
