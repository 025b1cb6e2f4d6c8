"""Joining a per-key lookup back to rows when a few keys hold most of the rows.

A left join of rows to a lookup with one row per key shuffles the rows by key, so a
key holding a third of all rows lands in one task. The lookup usually knows how many
rows each key has (it was aggregated from them), which identifies the hot keys:
those with more rows than an average shuffle partition. Their rows get a salt spread
over as many values as their number needs, and their lookup row is repeated once per
salt; every other key keeps salt 0. The join is then on (key, salt), so a hot key is spread over as many
tasks as there are salts while the result is unchanged. The hot keys are at most one
per shuffle partition, so the list brought to the driver is bounded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import shuffle_partitions, stable

# A key is hot only when it holds at least this many rows.
MIN_HOT_ROWS = 1_000_000


def _key_match(keys: Sequence[str], hot: list[tuple], prefix: str = "") -> Column:
    if len(keys) == 1:
        return F.col(prefix + keys[0]).isin([h[0] for h in hot])
    wanted = F.array(*[F.struct(*[F.lit(v).alias(f"k{i}") for i, v in enumerate(h)]) for h in hot])
    mine = F.struct(*[F.col(prefix + k).alias(f"k{i}") for i, k in enumerate(keys)])
    return F.array_contains(wanted, mine)


def hot_keys(lookup: DataFrame, keys: Sequence[str], weight: str, min_rows: int | None = None) -> dict[int, list[tuple]]:
    """Keys whose ``weight`` (row count) exceeds an average shuffle partition's share.

    They are listed by the number of salts they need, a power of two, for each salt to
    hold no more than that share. One small aggregate gives the total and the largest
    weight; only when some key qualifies does a second pass list the hot keys.
    """
    min_rows = MIN_HOT_ROWS if min_rows is None else min_rows
    parts = shuffle_partitions(lookup.sparkSession)
    total, largest = lookup.agg(F.sum(weight), F.max(weight)).first()
    threshold = max(min_rows, (total or 0) / parts, 1)
    if not largest or largest < threshold:
        return {}
    hot: dict[int, list[tuple]] = {}
    # No more than ``parts`` keys can each hold that share.
    for *key, n in lookup.where(F.col(weight) >= F.lit(threshold)).select(*keys, F.col(weight).cast("long")).collect():
        hot.setdefault(max(2, 1 << math.ceil(math.log2(n / threshold))), []).append(tuple(key))
    return hot


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str] | str,
    weight: str | None = None,
    null_safe: Sequence[str] = (),
    min_rows: int | None = None,
    materialize: bool = True,
    total: int | None = None,
) -> DataFrame:
    """``rows`` left-joined to ``lookup`` (one row per key), hot keys salted.

    ``weight`` names the lookup column holding each key's row count; without it no key
    is treated as hot. Keys in ``null_safe`` also match NULL to NULL. A weighted lookup
    is written once first (``materialize=False`` when it already is). ``total``, an
    upper bound on the summed weights when the caller knows one, skips the search
    when no key can be hot. Output: the columns of ``rows`` followed by the lookup's
    other columns.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    extra = [c for c in lookup.columns if c not in keys]
    hot: dict[int, list[tuple]] = {}
    floor = MIN_HOT_ROWS if min_rows is None else min_rows
    if total is not None and total < floor:
        weight = None
    if weight:
        # Written once, so finding the hot keys does not compute the lookup twice.
        lookup = stable(lookup, "lookup") if materialize else lookup
        hot = hot_keys(lookup, keys, weight, min_rows)
    renamed = lookup.select(*[F.col(k).alias(f"_lk_{k}") for k in keys], *extra)
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(renamed[f"_lk_{k}"]) if k in null_safe else rows[k] == renamed[f"_lk_{k}"]
        cond = c if cond is None else cond & c
    if hot:
        salts, copies = F.lit(1), F.lit(1)
        for n, held in hot.items():
            salts = F.when(_key_match(keys, held, ""), n).otherwise(salts)
            copies = F.when(_key_match(keys, held, "_lk_"), n).otherwise(copies)
        row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
        salted_rows = rows.withColumn("_salt", F.when(salts > 1, F.pmod(row_hash, salts)).otherwise(0).cast("int"))
        fan = F.sequence(F.lit(0), copies - 1)
        renamed = renamed.withColumn("_lsalt", F.explode(fan))
        cond = cond & (salted_rows["_salt"] == renamed["_lsalt"])
        rows = salted_rows
    out = rows.join(renamed, cond, "left")
    # The join keeps the columns of ``rows`` and then the lookup's; dropping the join
    # helpers leaves them in that order.
    return out.drop(*[f"_lk_{k}" for k in keys], "_salt", "_lsalt")
