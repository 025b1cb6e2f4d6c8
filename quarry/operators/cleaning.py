"""Row cleaning: labels, date parts, outlier blanking, missing-cell counts and the
most-complete cut.

None of these removes a row except ``keep_most_complete`` and ``filter_flag``. Fitted
values (quartile fences, the cut) are a handful of numbers computed by aggregates and
applied back as literals, so applying them is a narrow projection or filter.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import missing_cells, relevance
from quarry.operators.numbering import number_rows
from quarry.operators.selection import COLLECT_LIMIT, approx_quantiles, exact_quantiles, order_statistics
from quarry.session import stable

# Columns whose extreme values are blanked: price and the eight competitor price
# differences.
OUTLIER_COLUMNS = (
    "price_usd",
    "comp1_rate_percent_diff",
    "comp2_rate_percent_diff",
    "comp3_rate_percent_diff",
    "comp4_rate_percent_diff",
    "comp5_rate_percent_diff",
    "comp6_rate_percent_diff",
    "comp7_rate_percent_diff",
    "comp8_rate_percent_diff",
)


def with_relevance(df: DataFrame, booking: str = "booking_bool", click: str = "click_bool", out: str = "relevance") -> DataFrame:
    """Add ``relevance``: 2 if booked, 1 if only clicked, otherwise 0."""
    return df.withColumn(out, relevance(booking, click))


def split_datetime(df: DataFrame, column: str = "date_time") -> DataFrame:
    """Replace a timestamp by its calendar ``year``, ``month`` and ``day`` (INT)."""
    ts = F.col(column)
    return df.withColumns(
        {"year": F.year(ts).cast("int"), "month": F.month(ts).cast("int"), "day": F.dayofmonth(ts).cast("int")}
    ).drop(column)


@dataclass(frozen=True)
class Fence:
    column: str
    q1: float | None
    q3: float | None
    lower: float | None
    upper: float | None


def outlier_fences(
    df: DataFrame,
    columns: Sequence[str] = OUTLIER_COLUMNS,
    k: float = 3.0,
    exact: bool = True,
) -> list[Fence]:
    """Quartiles and the fences ``q1 - k*IQR`` and ``q3 + k*IQR`` of each column."""
    if exact:
        qs = exact_quantiles(df, columns, [0.25, 0.75])
    else:
        qs = approx_quantiles(df, columns, [0.25, 0.75])
    fences = []
    for c in columns:
        q1, q3 = qs[c]
        if q1 is None or q3 is None:
            fences.append(Fence(c, None, None, None, None))
        else:
            iqr = q3 - q1
            fences.append(Fence(c, q1, q3, q1 - k * iqr, q3 + k * iqr))
    return fences


def fences_table(spark: SparkSession, fences: Sequence[Fence]) -> DataFrame:
    rows = [(f.column, f.q1, f.q3, f.lower, f.upper) for f in fences]
    return spark.createDataFrame(rows, "column_name STRING, q1 DOUBLE, q3 DOUBLE, lower_fence DOUBLE, upper_fence DOUBLE")


def null_outliers(
    df: DataFrame,
    columns: Sequence[str] = OUTLIER_COLUMNS,
    k: float = 3.0,
    exact: bool = True,
    fences: Sequence[Fence] | None = None,
) -> DataFrame:
    """Blank values outside the inclusive fences; no row is removed."""
    fences = list(fences) if fences is not None else outlier_fences(df, columns, k, exact)
    updates = {}
    for f in fences:
        c = F.col(f"`{f.column}`")
        if f.lower is None:
            updates[f.column] = c
        else:
            updates[f.column] = F.when(c.between(F.lit(f.lower), F.lit(f.upper)), c)
    return df.withColumns(updates)


def with_missing_count(df: DataFrame, out: str = "missing_count", columns: Sequence[str] | None = None) -> DataFrame:
    """Add the number of missing cells of each row, over all its columns by default."""
    return df.withColumn(out, missing_cells(df, columns))


def filter_flag(df: DataFrame, column: str = "random_bool", value: int = 0) -> DataFrame:
    """Keep rows whose 0/1 flag equals ``value``; NULL flags are dropped."""
    return df.where(F.col(column).cast("int") == F.lit(value))


def sort_rows(df: DataFrame, by: str, tiebreak: str = "row_id") -> DataFrame:
    """The whole table in ascending ``by`` order (NULLs last), ties by ``tiebreak``.

    A range-partitioned sort: Spark samples the keys, cuts them into ranges, and each
    task sorts one range.
    """
    return df.orderBy(F.asc_nulls_last(by), F.asc(tiebreak))


def sort_by_missing(
    df: DataFrame, count_col: str = "missing_count", tiebreak: str = "row_id", rank_col: str = "sort_rank"
) -> DataFrame:
    """Rows with their zero-based place by ascending missing count, ties by ``tiebreak``."""
    return number_rows(df, [count_col, tiebreak], rank_col)[0]


def keep_most_complete(
    df: DataFrame,
    fraction: float = 0.75,
    count_col: str = "missing_count",
    tiebreak: str = "row_id",
    collect_limit: int = COLLECT_LIMIT,
) -> DataFrame:
    """Keep the ``floor(N * fraction)`` rows with the lowest ``count_col``.

    Ties at the cut go to the lower ``tiebreak`` (a unique column). The cut is found from
    the row count per missing count and one exact order statistic of ``tiebreak``
    within the tied group, then applied as a plain filter: no sort of the table.

    A missing count depends on every column, so the counts are written once beside the
    ``tiebreak`` and the cut is found from these two columns.
    """
    narrow = stable(df.select(F.col(count_col).alias("_count"), F.col(tiebreak).alias("_tie")), "missing-counts")
    counts = sorted((int(r[0]), int(r[1])) for r in narrow.groupBy("_count").count().collect() if r[0] is not None)
    total = sum(n for _, n in counts)
    keep = int(math.floor(total * fraction))
    if keep <= 0:
        return df.where(F.lit(False))
    below = 0
    for value, n in counts:
        if below + n >= keep:
            tied_needed = keep - below
            if tied_needed == n:
                return df.where(F.col(count_col) <= F.lit(value))
            tied, rank = narrow.where(F.col("_count") == F.lit(value)), tied_needed - 1
            last = order_statistics(tied, "_tie", [rank], count=n, collect_limit=collect_limit)[rank]
            return df.where(
                (F.col(count_col) < F.lit(value))
                | ((F.col(count_col) == F.lit(value)) & (F.col(tiebreak) <= F.lit(last)))
            )
        below += n
    return df
