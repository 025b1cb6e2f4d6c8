"""Grouped sums and sweeps of many grouped-sum queries answered in one scan.

A sweep query sums a few measures grouped by a few keys. The generated workload takes
every ``n_measures``-of-``m`` measure combination and every ``n_keys``-of-``k`` key
combination; query ``q`` uses measure combination ``q // K`` and key combination
``q % K`` (``K`` key combinations, both in lexicographic order of list positions).

All queries of a sweep share one plan: one ``GROUPING SETS`` aggregate over the
distinct key sets computes every measure sum once per group (partial sums before the
shuffle), and each aggregate row is then expanded into the queries that use its key
set. NULL keys are groups of their own; ``grouping_id`` tells a NULL key from a key the
query does not use.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Measure and key columns of the trip workload, in the order that numbers its queries.
TRIP_MEASURES = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)
TRIP_KEYS = ("store_and_fwd_flag", "payment_type", "passenger_count", "airport_fee")


@dataclass(frozen=True)
class SweepQuery:
    query_id: int
    measures: tuple[str, ...]
    keys: tuple[str, ...]


def sweep_queries(
    measures: Sequence[str] = TRIP_MEASURES,
    keys: Sequence[str] = TRIP_KEYS,
    n_measures: int = 4,
    n_keys: int = 3,
) -> list[SweepQuery]:
    """Every generated query, numbered as described in the module docstring."""
    measure_sets = list(combinations(measures, n_measures))
    key_sets = list(combinations(keys, n_keys))
    return [
        SweepQuery(q, measure_sets[q // len(key_sets)], key_sets[q % len(key_sets)])
        for q in range(len(measure_sets) * len(key_sets))
    ]


def grouped_sums(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    include_keys: bool = True,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Sum each measure per distinct key tuple; ``sum_{measure}`` unless ``names`` given.

    A sum over a group whose values are all NULL is NULL. A column may be both a key and
    a measure. ``include_keys=False`` returns only the sums, in measure order.
    """
    names = list(names) if names else [f"sum_{m}" for m in measures]
    sums = [F.sum(F.col(m)).cast("double").alias(n) for m, n in zip(measures, names)]
    out = df.groupBy(*keys).agg(*sums)
    return out if include_keys else out.select(*names)


def grouping_id_of(key_set: Sequence[str], all_keys: Sequence[str]) -> int:
    """Spark's ``grouping_id()`` for a grouping set: bit set for every unused key."""
    n = len(all_keys)
    return sum(1 << (n - 1 - i) for i, k in enumerate(all_keys) if k not in key_set)


def aggregate_sweep(df: DataFrame, queries: Sequence[SweepQuery], all_keys: Sequence[str] | None = None) -> DataFrame:
    """Answer many grouped-sum queries together, with one scan and one shuffle.

    Output: ``query_id``, every key column (NULL where the query does not group by it)
    and ``sum_1`` .. ``sum_n`` in the query's measure order.
    """
    if not queries:
        raise ValueError("no queries to answer")
    if all_keys is None:
        all_keys = list(dict.fromkeys(k for q in queries for k in q.keys))
    measures = list(dict.fromkeys(m for q in queries for m in q.measures))
    width = max(len(q.measures) for q in queries)
    key_sets = list(dict.fromkeys(q.keys for q in queries))
    sum_cols = {m: f"_sum{i}" for i, m in enumerate(measures)}
    aggregated = df.groupingSets([list(ks) for ks in key_sets], *all_keys).agg(
        F.grouping_id().alias("_gid"),
        *[F.sum(F.col(m)).cast("double").alias(sum_cols[m]) for m in measures],
    )
    # One row per query: its grouping id and the positions of its measures among the
    # computed sums. Its size is the number of queries, so it is broadcast.
    position = {m: i for i, m in enumerate(measures)}
    specs = df.sparkSession.createDataFrame(
        [
            (grouping_id_of(q.keys, all_keys), q.query_id, *[position[m] for m in q.measures], *[None] * (width - len(q.measures)))
            for q in queries
        ],
        "_gid BIGINT, query_id INT, " + ", ".join(f"_m{i} INT" for i in range(width)),
    )
    sums = F.array(*[F.col(sum_cols[m]) for m in measures])
    per_group = aggregated.select(*all_keys, F.col("_gid").cast("bigint").alias("_gid"), sums.alias("_sums"))
    answered = per_group.join(F.broadcast(specs), "_gid")
    return answered.select(
        "query_id", *all_keys, *[F.get(F.col("_sums"), F.col(f"_m{i}")).alias(f"sum_{i + 1}") for i in range(width)]
    )


def sweep_batch(df: DataFrame, k: int, queries: Sequence[SweepQuery] | None = None) -> DataFrame:
    """The first ``k`` queries of a sweep answered as one batch."""
    queries = list(queries if queries is not None else sweep_queries())
    all_keys = list(dict.fromkeys(key for q in queries for key in q.keys))
    return aggregate_sweep(df, queries[:k], all_keys)


def sweep_query_sums(df: DataFrame, query: SweepQuery) -> DataFrame:
    """One sweep query in its original shape: the sums only, named ``sum_1`` .. ``sum_n``."""
    names = [f"sum_{i + 1}" for i in range(len(query.measures))]
    return grouped_sums(df, query.keys, query.measures, include_keys=False, names=names)
