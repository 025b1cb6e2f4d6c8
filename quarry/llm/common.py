"""Helpers that several corpus operators share."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stable

#: Rows of one group that are numbered in one task; a larger group is cut into cells.
ROWS_PER_CELL = 20_000
LEAST_CELLS = 256


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds``; 0 for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def labelled_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of every label value, the same ones on every run.

    Rows are kept where a hash of their key lies under the share that the label needs. The
    keys are chosen from keys and labels alone and sent to the scan of the rows, so no
    other row's text is shuffled; there are about ``per_label`` of them for each of a few
    labels. Rows without a label or key are left out. The sample is written once.
    """
    narrow = rows.where(F.col(label).isNotNull()).select(key, F.col(label).alias("_label"))
    counts = narrow.groupBy(F.col("_label").alias("_of")).agg((F.lit(float(per_label)) / F.count("*")).alias("_share"))
    chance = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_003)) / 1_000_003
    chosen = narrow.join(F.broadcast(counts), F.col("_label") == F.col("_of")).where(chance < F.col("_share"))
    keys = stable(chosen.select(F.col(key).alias("_key")).distinct(), "sampled-keys")
    kept = rows.where(F.col(label).isNotNull()).join(F.broadcast(keys), F.col(key) == F.col("_key"), "left_semi")
    return stable(kept, "labelled-sample")


def cells_for(n_rows: int) -> int:
    """Into how many cells every group is cut so that a group of all rows still fits."""
    return max(LEAST_CELLS, math.ceil(n_rows / ROWS_PER_CELL))


def cell_totals(rows: DataFrame, group: str, size: str, cell: str) -> DataFrame:
    """Sum of sizes per group and cell, the input of :func:`running_totals`."""
    return rows.groupBy(group, cell).agg(F.sum(size).alias("_total"))


def running_totals(
    rows: DataFrame, totals: DataFrame, group: str, size: str, cell: str, order: list[Column], name: str,
    whole: str | None = None,
) -> DataFrame:
    """Add ``name``: the sizes of the rows before this one in its group; and ``whole``, those of all its rows.

    The order is by cell and then by ``order``. Only the totals of a group's cells are
    added up in one task; its rows are spread over the cells, however many they are.
    """
    before = Window.partitionBy(group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        F.col(group).alias("_group"), F.col(cell).alias("_cell"),
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"),
        *([F.sum("_total").over(Window.partitionBy(group)).alias(whole)] if whole else []),
    )
    joined = rows.join(starts, (F.col(group) == F.col("_group")) & (F.col(cell) == F.col("_cell")))
    inside = Window.partitionBy(group, cell).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    total = F.col("_start") + F.sum(size).over(inside) - F.col(size)
    return joined.withColumn(name, total).drop("_group", "_cell", "_start")
