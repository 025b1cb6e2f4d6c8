"""A caller's per-group function of one column, repeated on every row of the group.

The function is given in three vectorised parts so that no group has to sit whole in
one task: ``partial`` reduces the rows of each key within one Arrow batch to a small
state (pandas ``groupby`` per batch), ``combine`` merges states of the same key into
one, and ``final`` turns merged states into results. Within each input partition the
states of all its batches are merged as they arrive (a map-side combine, as Spark's
own partial aggregation does), so every partition sends at most one state per key.
States are then shuffled by key and sorted within each partition, and every Arrow
batch of sorted states is finished in one pandas step; a key that runs past the end
of a batch is carried to the next one as a single merged state. Memory is bounded by
the batch size however many rows a key has, and Python sees column batches only,
never single rows or single groups. The results are joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.skew import join_lookup

# Pending state rows in one partition that trigger a merge of the states so far.
MERGE_EVERY = 100_000


@dataclass(frozen=True)
class GroupReducer:
    """``partial``: SeriesGroupBy of values -> DataFrame of state columns indexed by key.
    ``combine``: DataFrameGroupBy of states -> DataFrame of one merged state per key
    (indexed by key); it must not depend on how states are split or ordered.
    ``final``: DataFrame of merged states (one row per key, indexed by key) -> Series
    of results indexed the same way."""

    partial: Callable[[pd.core.groupby.SeriesGroupBy], pd.DataFrame]
    combine: Callable[[pd.core.groupby.DataFrameGroupBy], pd.DataFrame]
    final: Callable[[pd.DataFrame], pd.Series]
    state_schema: str


def _range_partial(values: pd.core.groupby.SeriesGroupBy) -> pd.DataFrame:
    return values.agg(["min", "max"]).rename(columns={"min": "lo", "max": "hi"})


def _range_combine(states: pd.core.groupby.DataFrameGroupBy) -> pd.DataFrame:
    return states.agg(lo=("lo", "min"), hi=("hi", "max"))


def _range_final(merged: pd.DataFrame) -> pd.Series:
    return merged["hi"] - merged["lo"]


# Max minus min of the group's non-NULL values; NULL when it has none.
VALUE_RANGE = GroupReducer(_range_partial, _range_combine, _range_final, "lo DOUBLE, hi DOUBLE")


def _merge(states: list[pd.DataFrame], key: str, reducer: GroupReducer) -> pd.DataFrame:
    """One state row per key from several state frames (``_rows`` summed)."""
    stacked = pd.concat(states, ignore_index=True)
    grouped = stacked.groupby(key, sort=False)
    merged = reducer.combine(grouped)
    merged["_rows"] = grouped["_rows"].sum()
    return merged.reset_index()


def key_states(df: DataFrame, key: str, value: str, reducer: GroupReducer) -> DataFrame:
    """Merged states of each non-NULL key, at most one per key and input partition,
    with the key's row count in that partition as ``_rows``."""
    key_type = df.schema[key].dataType.simpleString()

    def partition_states(batches):
        pending: list[pd.DataFrame] = []
        pending_rows = 0
        for pdf in batches:
            if pdf.empty:
                continue
            grouped = pdf.groupby(key, sort=False)[value]
            states = reducer.partial(grouped)
            states["_rows"] = grouped.size()
            pending.append(states.reset_index())
            pending_rows += len(states)
            if pending_rows >= MERGE_EVERY and len(pending) > 1:
                pending = [_merge(pending, key, reducer)]
                pending_rows = len(pending[0])
        if pending:
            yield _merge(pending, key, reducer)

    return (
        df.where(F.col(key).isNotNull())
        .select(key, F.col(value).cast("double").alias(value))
        .mapInPandas(partition_states, f"{key} {key_type}, {reducer.state_schema}, _rows BIGINT")
    )


def group_values(df: DataFrame, key: str, value: str, reducer: GroupReducer, out: str = "group_value") -> DataFrame:
    """One row per non-NULL key with ``reducer`` applied to the key's values, and the
    key's row count ``_rows``."""
    key_type = df.schema[key].dataType.simpleString()

    def finish(done: pd.DataFrame) -> pd.DataFrame:
        merged = _merge([done], key, reducer).set_index(key)
        return pd.DataFrame({out: reducer.final(merged), "_rows": merged["_rows"]}).reset_index()

    def finish_sorted(batches):
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            # Sorted by key: the rows of the batch's last key are at its end and may
            # continue in the next batch, so they are merged and carried over.
            tail = (pdf[key] == pdf[key].iloc[-1]).to_numpy()
            carry = _merge([pdf[tail]], key, reducer)
            if not tail.all():
                yield finish(pdf[~tail])
        if carry is not None:
            yield finish(carry)

    states = key_states(df, key, value, reducer)
    return (
        states.repartition(key)
        .sortWithinPartitions(key)
        .mapInPandas(finish_sorted, f"{key} {key_type}, {out} DOUBLE, _rows BIGINT")
    )


def group_transform(df: DataFrame, key: str, value: str, reducer: GroupReducer, out: str = "group_value") -> DataFrame:
    """Every row of ``df`` with its group's result in ``out`` (NULL for a NULL key).

    The results carry each key's row count, so the join back salts hot keys.
    """
    results = group_values(df, key, value, reducer, out)
    return join_lookup(df, results, key, weight="_rows").select(*df.columns, out)
