"""Column expressions shared by the operators. All are built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.FloatType, T.DoubleType)

# 2**53: dividing the top 53 bits of a 64-bit hash by it gives a double in [0, 1).
_TWO_POW_53 = float(1 << 53)


def relevance(booking: str = "booking_bool", click: str = "click_bool") -> Column:
    """2 when booked, 1 when clicked but not booked, else 0; NULL if either flag is NULL."""
    b, c = F.col(booking).cast("int"), F.col(click).cast("int")
    return (b * 2 + c * (F.lit(1) - b)).cast("int")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _missing_sql(name: str, data_type: T.DataType) -> str:
    q = _quoted(name)
    return f"({q} IS NULL OR isnan({q}))" if isinstance(data_type, _FLOATING) else f"({q} IS NULL)"


def is_missing(name: str, data_type: T.DataType) -> Column:
    """NULL, or NaN for floating-point columns."""
    return F.expr(_missing_sql(name, data_type))


def missing_cells(df: DataFrame, columns: Iterable[str] | None = None) -> Column:
    """Number of missing cells of the row over ``columns`` (default: all columns).

    Written as one SQL expression: the same Catalyst expression as chaining column
    methods, built in one call instead of several per column.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    names = list(columns) if columns is not None else list(types)
    if not names:
        return F.lit(0)
    terms = [f"CAST({_missing_sql(name, types[name])} AS INT)" for name in names]
    return F.expr(f"CAST({' + '.join(terms)} AS INT)")


def nan_as_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in floating-point columns so aggregates skip it."""
    exprs = []
    for f in df.schema.fields:
        q = _quoted(f.name)
        if isinstance(f.dataType, _FLOATING):
            exprs.append(f"CASE WHEN NOT isnan({q}) THEN {q} END AS {q}")
        else:
            exprs.append(q)
    return df.selectExpr(*exprs)


def uniform(seed: int, *cols: Column | str) -> Column:
    """A uniform double in [0, 1) that depends only on ``seed`` and the given values.

    Hash-based rather than ``rand()``, so a recomputed partition (after an executor is
    lost) or a different partitioning draws the same values.
    """
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def pick_index(seed: int | Column, draw: Column, n: int) -> Column:
    """A seeded, uniform choice in 0..n-1 per draw number (seed as a literal or column)."""
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed))
    return F.pmod(F.xxhash64(seed_col.cast("bigint"), draw.cast("bigint")), F.lit(int(n)))


def leave_one_out_mean(group_sum: Column, group_count: Column, value: Column) -> Column:
    """Mean of the value over the other rows of the group; NULL for a one-row group."""
    return F.try_divide(group_sum - value, group_count - F.lit(1))
