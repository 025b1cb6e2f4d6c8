"""Operator tests on small tables built here, including NULLs, ties and hot values."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry import session
from quarry.functions.columns import relevance
from quarry.operators.cleaning import keep_most_complete, null_outliers, outlier_fences
from quarry.operators.group_apply import VALUE_RANGE, group_transform, group_values, key_states
from quarry.operators.lookups import (
    booking_counts,
    feature_stats,
    fill_with_mean,
    fill_with_means,
    leave_one_out_priors,
    with_search_range,
)
from quarry.operators.numbering import number_rows, number_rows_by_key, rank_in_groups, with_row_index
from quarry.operators.sampling import BootstrapSampler
from quarry.operators.selection import exact_quantiles, order_statistics
from quarry.operators.stages import apply_stages


def test_relevance_known_answers(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 0), (1, None)], "b bigint, c bigint")
    got = [r[0] for r in df.select(relevance("b", "c")).collect()]
    assert got == [0, 1, 2, 2, None]


def test_fences_and_blanking(spark):
    df = spark.createDataFrame([(float(x),) if x is not None else (None,) for x in [1, 2, 3, 4, 100, None]], "x double")
    (f,) = outlier_fences(df, ["x"])
    assert (f.q1, f.q3, f.lower, f.upper) == (2.0, 4.0, -4.0, 10.0)
    assert [r.x for r in null_outliers(df, ["x"]).collect()] == [1.0, 2.0, 3.0, 4.0, None, None]
    df2 = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 10]], "x double")
    assert [r.x for r in null_outliers(df2, ["x"]).collect()] == [1.0, 2.0, 3.0, 4.0, 10.0]
    df3 = spark.createDataFrame([(float(x),) for x in [5, 5, 5, 5, 6]], "x double")
    assert [r.x for r in null_outliers(df3, ["x"]).collect()] == [5.0, 5.0, 5.0, 5.0, None]
    empty = spark.createDataFrame([(None,), (None,)], "x double")
    assert outlier_fences(empty, ["x"])[0].q1 is None
    assert [r.x for r in null_outliers(empty, ["x"]).collect()] == [None, None]


def test_quartiles_of_one_to_four(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4]], "x double")
    assert exact_quantiles(df, ["x"], [0.25, 0.75]) == {"x": [1.75, 3.25]}
    assert exact_quantiles(df, ["x"], [0.25, 0.75], collect_limit=1) == {"x": [1.75, 3.25]}


@pytest.mark.parametrize("collect_limit", [1, 7, 1000])
def test_distributed_selection_matches_sort(spark, collect_limit):
    # A hot value (17.0) holds a third of the rows; NULLs are skipped.
    values = [float((i * 7919) % 101) for i in range(600)] + [17.0] * 300 + [None] * 20
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    ordered = sorted(v for v in values if v is not None)
    ranks = [0, 1, 299, 300, 450, 899, len(ordered) - 1]
    got = order_statistics(df, "x", ranks, collect_limit=collect_limit)
    assert got == {r: ordered[r] for r in ranks}
    q = exact_quantiles(df, ["x"], [0.25, 0.5, 0.75], collect_limit=collect_limit)
    assert q == exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])


@pytest.mark.parametrize("collect_limit", [1, 1000])
def test_quartiles_with_infinite_values(spark, collect_limit):
    inf = float("inf")
    df = spark.createDataFrame([(x, -inf, None) for x in [-inf, -inf, 1.0, 2.0, 2.0, 3.0, 4.0, inf, inf]], "x double, y double, z double")
    got = exact_quantiles(df, ["x", "y", "z"], [0.0, 0.25, 0.5, 0.75, 1.0], collect_limit=collect_limit)
    assert got == {"x": [-inf, 1.0, 2.0, 4.0, inf], "y": [-inf] * 5, "z": [None] * 5}


@pytest.mark.parametrize("collect_limit", [10, 50_000])
def test_quartiles_of_all_columns_share_passes(spark, monkeypatch, collect_limit):
    df = spark.range(60_000).selectExpr(*[f"pmod(xxhash64(id, {i}), 100003) / 7 as c{i}" for i in range(5)], "id % 3 as few", "id + (1L << 60) as large")
    plain, passes = type(df).agg, []
    monkeypatch.setattr(type(df), "agg", lambda self, *columns: passes.append(columns) or plain(self, *columns))
    got = exact_quantiles(df, df.columns, [0.25, 0.75], collect_limit=collect_limit)
    monkeypatch.undo()
    # Usually one pass for the bounds and one for the counts (and a grouped one for the values between).
    assert len(passes) == 2 if collect_limit > 10 else len(passes) > 2
    expected = df.selectExpr(*[f"percentile({c}, array(0.25, 0.75))" for c in df.columns]).first()
    assert all(got[c] == pytest.approx(e) for c, e in zip(df.columns, expected))


def test_keep_most_complete_known_answer(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate([2, 0, 1, 1, 1])], "row_id bigint, missing_count int")
    assert sorted(r.row_id for r in keep_most_complete(df, 0.75).collect()) == [1, 2, 3]


@pytest.mark.parametrize("collect_limit", [5, 50_000])
def test_keep_most_complete_matches_sort_with_hot_count(spark, collect_limit):
    rows = [(i, 3 if i % 3 else (i % 7)) for i in range(997)]
    df = spark.createDataFrame(rows, "row_id bigint, missing_count int").repartition(4)
    kept = sorted(r.row_id for r in keep_most_complete(df, 0.75, collect_limit=collect_limit).collect())
    want = sorted(r[0] for r in sorted(rows, key=lambda x: (x[1], x[0]))[: math.floor(997 * 0.75)])
    assert kept == want


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_numbering_is_exact_and_partition_free(spark, parts):
    rows = [(i, None if i % 50 == 0 else (5 if i % 2 else i % 13)) for i in range(1000)]
    df = spark.createDataFrame(rows, "id bigint, k int").repartition(parts)
    numbered, n = number_rows(df, ["k", "id"], "idx")
    assert n == 1000
    got = {r.id: r.idx for r in numbered.collect()}
    want_order = sorted(rows, key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[0]))
    assert got == {r[0]: i for i, r in enumerate(want_order)}
    hashed, n2 = number_rows_by_key(df, "id", "idx")
    assert n2 == 1000 and sorted(r.idx for r in hashed.collect()) == list(range(1000))


def test_bootstrap_sample(spark):
    df = spark.createDataFrame([(i, i % 10) for i in range(500)], "row_id bigint, g bigint")
    sampler = BootstrapSampler(df)
    out = sampler.sample(3000, seed=1)
    assert out.columns == ["draw_id", "row_id", "g"]
    stats = out.agg(F.count("*"), F.countDistinct("draw_id"), F.min("draw_id"), F.max("draw_id")).first()
    assert tuple(stats) == (3000, 3000, 0, 2999)
    again = BootstrapSampler(df.repartition(7)).sample(3000, seed=1)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))
    other = sampler.sample(3000, seed=2)
    assert sorted(map(tuple, out.collect())) != sorted(map(tuple, other.collect()))
    # Any fixed set of input rows (here g < 3, a 30% share) is drawn in proportion.
    share = out.where(F.col("g") < 3).count() / 3000
    assert abs(share - 0.3) <= 5 * math.sqrt(0.3 * 0.7 / 3000)
    small = sampler.sample(7, seed=3)
    assert small.count() == 7


def test_search_range_and_group_function(spark):
    df = spark.createDataFrame(
        [(1, 1, 10.0), (2, 1, 25.0), (3, 1, None), (4, 2, 7.0), (5, 3, None), (6, None, 4.0)],
        "row_id bigint, srch_id bigint, d double",
    )
    want = {1: 15.0, 2: 15.0, 3: 15.0, 4: 0.0, 5: None, 6: None}
    got = {r.row_id: r.max_distance_diff for r in with_search_range(df, "srch_id", "d").collect()}
    assert got == want
    got2 = {r.row_id: r.group_value for r in group_transform(df, "srch_id", "d", VALUE_RANGE).collect()}
    assert got2 == want


@pytest.mark.parametrize("keys", [3, 40])
def test_group_states_merge_within_each_partition(spark, keys):
    # Keys over 4 partitions, cut into Arrow batches of 7 rows: without the
    # per-partition merge each key would send a state per batch, and sorted states
    # of one key run across batch ends when they are finished.
    df = spark.range(0, 600, 1, 4).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") == 5, F.lit(None)).otherwise(F.col("id") % keys).alias("k"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise((F.col("id") * 7 % 101).cast("double")).alias("d"),
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        states = key_states(df, "k", "d", VALUE_RANGE).collect()
        got = {r.k: (r.group_value, r._rows) for r in group_values(df, "k", "d", VALUE_RANGE).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(states) <= 4 * keys
    rows = [r for r in df.collect() if r.k is not None]
    want = {}
    for key in {r.k for r in rows}:
        ds = [r.d for r in rows if r.k == key and r.d is not None]
        want[key] = (max(ds) - min(ds), sum(1 for r in rows if r.k == key))
    assert got == want


def test_leave_one_out_and_stats(spark):
    df = spark.createDataFrame(
        [(1, "a", 1, 1.0), (2, "a", 0, 2.0), (3, "a", 1, 3.0), (4, "b", 1, 5.0), (5, None, 1, 1.0), (6, None, 0, 1.0)],
        "row_id bigint, k string, click_bool bigint, f double",
    ).withColumn("booking_bool", F.col("click_bool"))
    got = {r.row_id: r.click_prior for r in leave_one_out_priors(df, "k").collect()}
    assert got == {1: 0.5, 2: 1.0, 3: 0.5, 4: None, 5: None, 6: None}
    stats = {r.k: (r.f_mean, r.f_std) for r in feature_stats(df, "k", ["f"]).collect()}
    assert stats == {"a": (2.0, 1.0), "b": (5.0, None)}


def test_fill_with_means_uses_other_columns_means(spark):
    rows = spark.createDataFrame([(1, None, 0.5), (2, 0.25, None)], "row_id bigint, p double, q double")
    source = spark.createDataFrame([(1, 3), (0, None), (1, 5)], "a bigint, b bigint")
    got = {r.row_id: (r.p, r.q) for r in fill_with_means(rows, {"p": "a", "q": "b"}, source).collect()}
    assert got == {1: (2 / 3, 0.5), 2: (0.25, 4.0)}
    assert fill_with_mean(rows, "p", source, "b").where("row_id = 1").first().p == 4.0


def test_booking_counts_all_null_is_zero(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 1, None), (2, 1, 1)], "prop_id bigint, srch_destination_id bigint, booking_bool bigint")
    got = {(r.prop_id, r.srch_destination_id): r.booking_count for r in booking_counts(df).collect()}
    assert got == {(1, 1): 0, (2, 1): 1}


def test_apply_stages(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    out = apply_stages(
        df,
        lambda d: d.withColumn("c", F.col("a") + F.col("b")),
        (lambda d, name, v: d.withColumn(name, F.lit(v)), "d", 9),
        (lambda d, other, how="inner": d.join(other, "a", how), (df.select("a"),), {"how": "left"}),
    )
    assert out.collect()[0].asDict() == {"a": 1, "b": 2, "c": 3, "d": 9}


def test_hot_keys_are_salted_without_changing_results(spark, monkeypatch):
    from quarry.operators import skew
    from quarry.operators.lookups import peer_counts

    # A third of the rows share one property; one row has no property.
    df = spark.range(3000).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") == 7, F.lit(None)).when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50 + 2).alias("prop_id"),
        (F.col("id") % 2).alias("click_bool"),
        (F.col("id") % 5 == 0).cast("long").alias("booking_bool"),
        F.when(F.col("id") % 4 == 0, F.lit(None)).otherwise((F.col("id") % 97).cast("double")).alias("d"),
    )
    plain_loo = sorted(map(tuple, leave_one_out_priors(df).collect()), key=repr)
    plain_peers = sorted(map(tuple, peer_counts(df).collect()), key=repr)
    plain_range = sorted(map(tuple, with_search_range(df, "prop_id", "d").collect()), key=repr)
    plain_group = sorted(map(tuple, group_transform(df, "prop_id", "d", VALUE_RANGE).collect()), key=repr)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    assert skew.hot_keys(df.groupBy("prop_id").count(), ["prop_id"], "count").popitem()[1] == [(1,)]
    salted = leave_one_out_priors(df)
    assert "_salt" in salted._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, salted.collect()), key=repr) == plain_loo
    assert sorted(map(tuple, peer_counts(df).collect()), key=repr) == plain_peers
    assert sorted(map(tuple, with_search_range(df, "prop_id", "d").collect()), key=repr) == plain_range
    assert sorted(map(tuple, group_transform(df, "prop_id", "d", VALUE_RANGE).collect()), key=repr) == plain_group


def test_salts_grow_with_a_keys_rows(spark):
    from quarry.operators import skew

    lookup = spark.createDataFrame([(1, 400_000), (2, 1_000), (3, 999), (None, 3_000)], "k int, n long")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        assert skew.hot_keys(lookup, ["k"], "n", min_rows=1_000) == {512: [(1,)], 2: [(2,)], 4: [(None,)]}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_bootstrap_does_not_depend_on_shuffle_partitions(spark):
    df = spark.createDataFrame([(i, i * 3) for i in range(400)], "row_id bigint, g bigint")
    first = sorted(map(tuple, BootstrapSampler(df).sample(900, seed=4).collect()))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        second = sorted(map(tuple, BootstrapSampler(df.repartition(5)).sample(900, seed=4).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert first == second


def test_numbering_splits_repeated_leading_values(spark):
    # Thirty leading values, one holding half the rows; the second column is unique.
    rows = [(i, 0 if i % 2 else i % 30) for i in range(6000)]
    df = spark.createDataFrame(rows, "id bigint, k int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered, n = number_rows(df, ["k", "id"], "idx")
        sizes = [r["count"] for r in numbered.groupBy(F.input_file_name()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = {r[0]: i for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert n == 6000 and {r.id: r.idx for r in numbered.collect()} == want
    assert len(sizes) > 4 and max(sizes) < 2000


def test_numbering_by_any_types(spark):
    chance = random.Random(1)
    day = dt.datetime(2013, 1, 1)
    rows = [(i, chance.choice([None, "", "a", "B", "é"]), chance.choice([None, day, day.replace(year=1900)]), chance.choice([None, 2**60, 2**60 + 1]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "id long, name string, at timestamp_ntz, n long").repartition(5)
    numbered = with_row_index(df, ["name", "at", "n", "id"])
    nulls_first = lambda v: (v is not None, v.encode() if isinstance(v, str) else v)
    in_order = sorted(rows, key=lambda r: [nulls_first(v) for v in (r[1], r[2], r[3], r[0])])
    assert [r.id for r in sorted(numbered.collect(), key=lambda r: r.row_index)] == [r[0] for r in in_order]
    assert with_row_index(df.where("id < 0"), ["at", "id"]).count() == 0


def test_ranks_in_groups_of_any_size(spark):
    rows = [(i, 1 if i % 3 else i, -(i % 7)) for i in range(900)]
    df = spark.createDataFrame(rows, "id long, g long, v int")
    ranked = rank_in_groups(df, ["g"], ["v", "id"], min_rows=100)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")))
    assert sorted(ranked.collect()) == sorted(want.collect())


@pytest.mark.parametrize("ids", [
    [2**60 + i for i in range(100)],
    [-(2**60) - 3 * i for i in range(100)],
    [i * 2**k for k in (0, 31, 33, 55) for i in range(-12, 13) if i or not k],
])
@pytest.mark.parametrize("collect_limit", [5, 1_000])
def test_keep_most_complete_with_large_ids(spark, ids, collect_limit):
    df = spark.createDataFrame([(i, 2) for i in ids], "row_id long, missing_count int")
    kept = [r.row_id for r in keep_most_complete(df, 0.75, collect_limit=collect_limit).collect()]
    assert sorted(kept) == sorted(ids)[: len(ids) * 3 // 4]


def test_larger_bootstrap_samples_take_more_tasks(spark, monkeypatch):
    df = spark.range(400).select(F.col("id").alias("row_id"), (F.col("id") * 3).alias("v"))
    sampler = BootstrapSampler(df)
    expected = sorted(map(tuple, sampler.sample_many(600, [4, 5]).collect()))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 40)
    drawn = sampler.sample_many(600, [4, 5]).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(tuple(r)[:-1] for r in drawn) == expected
    assert len({r.task for r in drawn}) > 2 * session.shuffle_partitions(spark)
