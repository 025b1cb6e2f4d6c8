"""Ranking within searches: quality, and what scores may not know."""

from __future__ import annotations

import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quarry.plans import hotel
from quarry.plans.hotel_ranking import hotel_rank_searches, rank_searches
from tests.conftest import table_folder

LABELS = ("position", "click_bool", "booking_bool", "gross_bookings_usd")


def scores(ranking):
    return {(r.split, r.row_id): r.score for r in ranking.rows.collect()}


@pytest.fixture(scope="module")
def tables(spark):
    """The real columns with made-up clicks: users take the property with the best location."""
    folder = table_folder("sf0.001")
    train, test = hotel.load_train(spark, folder), hotel.load_test(spark, folder)
    clicked = (F.coalesce("prop_location_score2", F.lit(0.0)) > 0.2).cast("bigint")
    return train.withColumns({"click_bool": clicked, "booking_bool": F.lit(0).cast("bigint")}), test


def test_scores_follow_what_users_click(tables):
    train, test = tables
    ranking = rank_searches(train, test)
    found = scores(ranking)
    searches = {}
    for r in train.select("row_id", "srch_id", "click_bool").collect():
        searches.setdefault(r.srch_id, []).append((r.click_bool, found["train", r.row_id]))
    pairs = [(a, b) if a[0] > b[0] else (b, a) for rows in searches.values() for a, b in combinations(rows, 2) if a[0] != b[0]]
    assert sum(a[1] > b[1] for a, b in pairs) > 0.8 * len(pairs)
    assert max(ranking.shares, key=ranking.shares.get) == "location_score2" and math.isclose(sum(ranking.shares.values()), 1)


def test_scores_know_nothing_of_their_own_search(tables):
    train, test = tables
    one = train.groupBy("srch_id").count().orderBy(F.desc("count"), "srch_id").first().srch_id
    other_labels = {c: F.when(F.col("srch_id") == one, 1 - F.coalesce(c, F.lit(0))).otherwise(F.col(c)) for c in LABELS}
    before, after = scores(rank_searches(train, test)), scores(rank_searches(train.withColumns(other_labels).repartition(7), test))
    own = {("train", r.row_id) for r in train.where(F.col("srch_id") == one).collect()}
    assert all(before[k] == after[k] for k in own)
    assert any(before[k] != after[k] for k in before.keys() - own)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_row_has_a_score_and_a_rank(spark, scale, tmp_path):
    folder = table_folder(scale)
    rows = hotel_rank_searches(spark, folder, str(tmp_path / "report")).collect()
    searches = {}
    for r in rows:
        searches.setdefault((r.split, r.srch_id), []).append(r)
    assert len(rows) == hotel.load_train(spark, folder).count() + hotel.load_test(spark, folder).count()
    for found in searches.values():
        assert all(math.isfinite(r.score) for r in found)
        in_order = sorted(found, key=lambda r: (-r.score, r.row_id))
        assert [r.search_rank for r in in_order] == list(range(1, len(found) + 1))
    assert spark.read.parquet(str(tmp_path / "report")).count() == 11


def test_no_searches(tables):
    train, test = tables
    assert rank_searches(train.limit(0), test.limit(0)).rows.count() == 0
    assert {r.score for r in rank_searches(train.limit(0), test).rows.collect()} == {0.0}
