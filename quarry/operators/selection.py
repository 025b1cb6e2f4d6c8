"""Exact order statistics and quantiles that do not hold a whole column in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one task's memory;
for a global quantile that is the whole column. Here one pass finds, for every wanted rank,
two values of the column that lie close below and above it. A second pass counts the rows
below, at and between them, and the few values in between are brought back and walked. If
too many rows lie between, the search goes on among these alone. All columns and ranks
share the passes, and a value that repeats very often ends its search at once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows between two bounds whose values the search brings to the driver.
COLLECT_LIMIT = 50_000
#: Approximate quantiles are off by one in this many rows at most.
ACCURACY = 5_000


@dataclass(frozen=True)
class _Search:
    """A rank among the values of a column, known to lie between two of them (None: no bound)."""

    column: str
    rank: int
    low: float | None
    high: float | None
    below: int  # rows up to and including ``low``
    rows: int  # rows between the bounds

    def value(self) -> Column:
        """The column's value where it lies between the bounds, else NULL."""
        x = F.col(self.column)
        inside = F.lit(True) if self.low is None else x > F.lit(self.low)
        return F.when(inside if self.high is None else inside & (x < F.lit(self.high)), x)


def _shares(share: float) -> Column:
    """Shares just below and above the given one, further apart than quantiles can be off."""
    return F.array(F.lit(max(0.0, share - 1.5 / ACCURACY)), F.lit(min(1.0, share + 1.5 / ACCURACY)))


def _close_values(values: DataFrame, asked: Sequence[tuple[Column, float]]) -> list[list[float]]:
    """For each column and share of its rows, two values close to that quantile."""
    return list(values.agg(*[
        F.percentile_approx(x, _shares(share), F.lit(ACCURACY)).alias(f"q{i}") for i, (x, share) in enumerate(asked)]).first())


def _resolve(
    values: DataFrame, searches: list[_Search], bounds: list[list[float]], collect_limit: int
) -> dict[tuple[str, int], float]:
    """The values at all wanted ranks, given two close values for each search."""
    found: dict[tuple[str, int], float] = {}
    few: list[_Search] = []
    while searches:
        counts = values.agg(*[
            F.count_if(where).alias(f"n{i}_{k}") for i, (s, (lo, hi)) in enumerate(zip(searches, bounds))
            for k, where in enumerate((s.value() < F.lit(lo), s.value() == F.lit(lo), (s.value() > F.lit(lo)) & (s.value() < F.lit(hi)), s.value() == F.lit(hi)))
        ]).first()
        later = []
        for i, (s, (lo, hi)) in enumerate(zip(searches, bounds)):
            under, at_low, between, at_high = counts[4 * i : 4 * i + 4]
            at_high *= hi != lo
            place = s.rank - s.below
            for first, last, value, rows in (
                (s.low, lo, None, under), (None, None, lo, at_low), (lo, hi, None, between), (None, None, hi, at_high),
                (hi, s.high, None, s.rows - under - at_low - between - at_high),
            ):
                if place < rows:
                    break
                place -= rows
            if value is not None:
                found[s.column, s.rank] = value
                continue
            inner = replace(s, low=first, high=last, below=s.rank - place, rows=rows)
            # Whole numbers that a double can't tell apart are few, however many rows have them.
            close = first is not None and last is not None and float(first) == float(last)
            (few if rows <= collect_limit or close or inner == s else later).append(inner)
        searches = later
        bounds = _close_values(values, [(s.value(), (s.rank - s.below) / s.rows) for s in searches]) if searches else []
    if few:
        tagged = [F.when(s.value().isNotNull(), F.struct(F.lit(i).alias("i"), s.value().alias("x"))) for i, s in enumerate(few)]
        inside = values.select(F.explode(F.array_compact(F.array(*tagged))).alias("at")).groupBy("at.i", "at.x").count()
        held: dict[int, list[tuple[float, int]]] = {}
        for i, x, n in inside.collect():
            held.setdefault(i, []).append((x, n))
        for i, s in enumerate(few):
            place = s.rank - s.below
            for x, n in sorted(held[i], key=lambda v: (math.isnan(v[0]), v[0])):
                if place < n:
                    found[s.column, s.rank] = x
                    break
                place -= n
    return found


def _numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The columns ``x0``, ``x1``, ... : whole numbers as they are, all others as doubles."""
    kinds = ["long" if isinstance(df.schema[c].dataType, T.IntegralType) else "double" for c in columns]
    return df.select(*[F.col(f"`{c}`").cast(kind).alias(f"x{i}") for i, (c, kind) in enumerate(zip(columns, kinds))])


def order_statistics(
    df: DataFrame, column: str, ranks: Sequence[int], *, count: int | None = None, collect_limit: int = COLLECT_LIMIT
) -> dict[int, float]:
    """Values at zero-based ``ranks`` among the non-NULL values of ``column``, ascending; NaN comes last."""
    values = _numbers(df, [column])
    count = values.agg(F.count("x0")).first()[0] if count is None else count
    wanted = sorted({int(r) for r in ranks})
    if any(r < 0 or r >= count for r in wanted):
        raise ValueError(f"ranks {wanted} outside 0..{count - 1}")
    searches = [_Search("x0", r, None, None, 0, count) for r in wanted]
    bounds = _close_values(values, [(F.col("x0"), r / count) for r in wanted]) if wanted else []
    return {r: x for (_, r), x in _resolve(values, searches, bounds, collect_limit).items()}


def _interpolate(lower: float, higher: float, position: float) -> float:
    lo, hi = math.floor(position), math.ceil(position)
    if lo == hi or lower == higher:
        return lower
    return (hi - position) * lower + (position - lo) * higher


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], *, collect_limit: int = COLLECT_LIMIT
) -> dict[str, list[float | None]]:
    """Exact, linearly interpolated quantiles of each column's non-NULL values."""
    values = _numbers(df, columns)
    first = values.agg(
        *[F.count(x).alias(f"n_{x}") for x in values.columns],
        *[F.percentile_approx(x, _shares(p), F.lit(ACCURACY)).alias(f"q_{x}_{i}") for x in values.columns for i, p in enumerate(probs)],
    ).first()
    searches, bounds, positions = [], [], {}
    for k, x in enumerate(values.columns):
        n = first[k]
        positions[x] = [p * (n - 1) for p in probs] if n else []
        for i, at in enumerate(positions[x]):
            for rank in {math.floor(at), math.ceil(at)}:
                searches.append(_Search(x, rank, None, None, 0, n))
                bounds.append(first[len(columns) + k * len(probs) + i])
    found = _resolve(values, searches, bounds, collect_limit)
    return {
        c: [float(_interpolate(found[x, math.floor(at)], found[x, math.ceil(at)], at)) for at in positions[x]] or [None for _ in probs]
        for c, x in zip(columns, values.columns)
    }


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int = 10_000
) -> dict[str, list[float | None]]:
    """Approximate quantiles (actual column values, rank error about 1/accuracy), one pass."""
    row = df.agg(
        *[
            F.percentile_approx(F.col(f"`{c}`").cast("double"), list(probs), accuracy).alias(f"_p{i}")
            for i, c in enumerate(columns)
        ]
    ).first()
    return {c: ([float(v) for v in row[i]] if row[i] is not None else [None for _ in probs]) for i, c in enumerate(columns)}
