"""Row numbering and ranks without moving the table, or a large group, into one task.

``row_number()`` sends every row of its partition to a single task. Here the rows are
sorted by ranges: Spark samples the ordering columns and deals the rows out to tasks by
range, so a value that many rows share is split by the next column. Each sorted range is
written once with the places of its rows. The row counts of the ranges, one number for each
shuffle partition, then give the place at which every range begins.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.skew import join_lookup
from quarry.session import stable

#: Spark's increasing ids hold the number of the range above this bit and the place below it.
PLACE_BITS = 33


def number_rows(df: DataFrame, order_by: Sequence[str], index_col: str = "row_index") -> tuple[DataFrame, int]:
    """Number rows 0..N-1 by ascending ``order_by`` (NULLs first); returns (rows, N).

    Any types that can be ordered will do. The ordering columns must together be unique
    per row (end them with a unique id) for the numbering to be reproducible.
    """
    order = [F.asc_nulls_first(c) for c in order_by]
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    written = stable(ranges.withColumn("_at", F.monotonically_increasing_id()), "sorted-rows")
    of_range = F.shiftright("_at", PLACE_BITS).cast("int")
    counts = {r.n_range: r["count"] for r in written.groupBy(of_range.alias("n_range")).count().collect()}
    starts = list(accumulate((counts.get(i, 0) for i in range(max(counts, default=0) + 1)), initial=0))
    place = F.col("_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    index = F.get(F.lit(starts).cast("array<bigint>"), of_range) + place
    return written.select(*df.columns, index.alias(index_col)), starts[-1]


def number_rows_by_key(df: DataFrame, key: str, index_col: str = "row_index") -> tuple[DataFrame, int]:
    """Number rows 0..N-1 in a stable order defined by a unique ``key``; returns (rows, N).

    The order is by a hash of the key, then the key: any fixed order works for sampling.
    """
    numbered, n = number_rows(df.withColumn("_h", F.xxhash64(key)), ["_h", key], index_col)
    return numbered.drop("_h"), n


def with_row_index(df: DataFrame, order_by: Sequence[str] = ("row_id",), index_col: str = "row_index") -> DataFrame:
    """Rows with their zero-based place in ascending ``order_by`` order."""
    return number_rows(df, order_by, index_col)[0]


def rank_in_groups(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[str], rank_col: str = "rank", min_rows: int | None = None
) -> DataFrame:
    """Each row's place from 1 within its group by ascending ``order_by``; no group is gathered in one task.

    The group columns must not be NULL. ``min_rows`` is the size from which a group is split
    when its first place is joined to its rows.
    """
    numbered, _ = number_rows(df, [*groups, *order_by], "_index")
    firsts = numbered.groupBy(*groups).agg(F.min("_index").alias("_first"), F.count("*").alias("_rows"))
    placed = join_lookup(numbered, firsts, list(groups), weight="_rows", min_rows=min_rows)
    return placed.select(*df.columns, (F.col("_index") - F.col("_first") + 1).cast("int").alias(rank_col))
