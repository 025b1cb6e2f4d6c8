"""The feature job: fused plan equals the step-by-step lookups; shapes and counts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quarry.operators.cleaning import split_datetime
from quarry.operators.lookups import (
    booking_counts,
    feature_stats,
    key_counts,
    label_means,
    label_rates,
    mean_position,
    mean_search_range,
    stat_columns,
    with_search_range,
)
from quarry.operators.sampling import BootstrapSampler
from quarry.plans import hotel
from quarry.plans.hotel_features import (
    feature_replicates,
    fit_on_sample,
    holdout_features,
    train_features,
    transform_holdout,
)
from tests.conftest import table_folder


@pytest.fixture(scope="module")
def tables(spark):
    folder = table_folder("sf0.01")
    return hotel.load_train(spark, folder), hotel.load_test(spark, folder)


def _rounded(rows):
    return sorted(
        (tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=repr
    )


def test_holdout_fused_equals_step_by_step(spark, tables):
    train, test = tables
    model, cleaned = fit_on_sample(train, None, seed=3)
    test_rows = split_datetime(BootstrapSampler(test).sample(2500, 3))
    fused = transform_holdout(model, test_rows)
    assert fused.count() == 2500
    # 39 added columns (year, month and day among them) and draw_id; date_time dropped.
    assert len(fused.columns) - len(test.columns) == 39 + 1 - 1

    mean_click, mean_booking = label_means(cleaned)
    steps = (
        test_rows.join(mean_position(cleaned), "prop_id", "left")
        .join(label_rates(cleaned), "prop_id", "left")
        .join(key_counts(cleaned, "prop_id", "n_rows"), "prop_id", "left")
        .join(booking_counts(cleaned), ["prop_id", "srch_destination_id"], "left")
        .join(mean_search_range(with_search_range(cleaned)), "prop_id", "left")
        .join(feature_stats(cleaned), "prop_id", "left")
        .select(
            *test_rows.columns,
            "mean_train_position",
            F.coalesce("click_prior", F.lit(mean_click)).alias("click_prior"),
            F.coalesce("booking_prior", F.lit(mean_booking)).alias("booking_prior"),
            F.coalesce(F.col("n_rows") - 1, F.lit(0)).cast("bigint").alias("previous_searches"),
            "booking_count",
            "mean_max_distance_diff",
            *stat_columns(),
        )
    )
    assert fused.columns == steps.columns
    assert _rounded(fused.collect()) == _rounded(steps.collect())


def test_train_features_shape(spark, tables):
    train, _ = tables
    n = train.count()
    out = train_features(train, None, seed=0)
    added = set(out.columns) - set(train.columns)
    assert len(added) == 42 + 1  # 42 features plus the draw number
    assert "date_time" not in out.columns
    assert out.count() == math.floor(n * 0.75)
    nulls = out.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in ("click_prior", "booking_prior")]).first()
    assert nulls.click_prior == 0 and nulls.booking_prior == 0


def test_holdout_and_replicates(spark, tables):
    train, test = tables
    one = holdout_features(train, test, 3000, 1000, seed=1)
    assert one.count() == 1000
    reps = feature_replicates(train, test, seeds=[0, 1], n_train=3000, n_test=1000)
    counts = {r.replicate: r["count"] for r in reps.groupBy("replicate").count().collect()}
    assert counts == {0: 1000, 1: 1000}
    rep1 = reps.where("replicate = 1").drop("replicate")
    assert _rounded(rep1.collect()) == _rounded(one.collect())


def test_train_pair_join_equals_two_joins(spark, tables):
    from dataclasses import replace

    from quarry.plans.hotel_features import transform_train

    train, _ = tables
    model, cleaned = fit_on_sample(train, 4000, seed=5)
    one_join = transform_train(model, cleaned)
    two_joins = transform_train(replace(model, pair_profile=None), cleaned)
    assert one_join.columns == two_joins.columns
    assert one_join.count() == cleaned.count()
    assert _rounded(one_join.collect()) == _rounded(two_joins.collect())


def test_salted_feature_joins_change_nothing(spark, tables, monkeypatch):
    from quarry.operators import skew

    train, test = tables
    plain = _rounded(holdout_features(train, test, 3000, 800, seed=2).collect())
    plain_train = _rounded(train_features(train, 3000, seed=2).collect())
    # With 200 partitions, every property over 1/200 of the rows counts as hot.
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    found = []
    real_hot_keys = skew.hot_keys

    def recording_hot_keys(*args, **kwargs):
        hot = real_hot_keys(*args, **kwargs)
        found.append(hot)
        return hot

    monkeypatch.setattr(skew, "hot_keys", recording_hot_keys)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        salted = holdout_features(train, test, 3000, 800, seed=2)
        assert "_salt" in salted._jdf.queryExecution().executedPlan().toString()
        assert _rounded(salted.collect()) == plain
        found.clear()
        salted_train = train_features(train, 3000, seed=2)
        # The salted search-spread join runs inside the write of the cleaned rows, so
        # it is not in the final plan: check that hot keys were found and salted.
        assert any(found)
        assert _rounded(salted_train.collect()) == plain_train
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
