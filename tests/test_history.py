"""Histories of keys at points in time."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.history import with_history
from quarry.plans import hotel, hotel_sql
from tests.conftest import assert_same_rows, duck, table_folder

DAY = dt.datetime(2013, 1, 1)
ROWS = "id long, prop long, at timestamp_ntz, click int, price double"


def history(rows, events, **settings):
    totals = {"shown": F.lit(1), "clicked": F.col("click")}
    return with_history(rows, events, "prop", "at", totals, {"last": "at", "last_price": "price"}, tie="id", **settings)


def plain(row, events):
    i, prop, at, *_ = row
    if prop is None or at is None:
        return (i, None, None, None, None)
    before = sorted((e[2], e[0], e[4]) for e in events if e[1] == prop and e[2] is not None and e[2] < at)
    clicks = sum(e[3] for e in events if e[1] == prop and e[2] is not None and e[2] < at)
    last = before[-1] if before else (None, None, None)
    return (i, len(before), clicks, last[0], last[2])


def test_only_earlier_events_count(spark):
    day = lambda n: DAY + dt.timedelta(days=n)
    events = spark.createDataFrame([(1, 7, day(1), 1, 80.0), (2, 7, day(3), 0, 90.0), (3, 7, None, 1, 1.0), (4, None, day(0), 1, 1.0)], ROWS)
    asked = spark.createDataFrame([(10, 7, day(3), 0, 0.0), (11, 7, day(1), 0, 0.0), (12, 8, day(9), 0, 0.0), (13, None, day(9), 0, 0.0), (14, 7, None, 0, 0.0)], ROWS)
    found = {r.id: (r.shown, r.clicked, r.last, r.last_price) for r in history(asked, events).collect()}
    assert found == {10: (1, 1, day(1), 80.0), 11: (0, 0, None, None), 12: (0, 0, None, None), 13: (None,) * 4, 14: (None,) * 4}


def test_hot_key_is_split_by_time(spark):
    chance = random.Random(3)
    times = [DAY + dt.timedelta(seconds=chance.randrange(300), microseconds=chance.choice([0, 5])) for _ in range(600)]
    events = [(i, chance.choice([1, 1, 1, 2, 3]), t, i % 2, float(i)) for i, t in enumerate(times)]
    # Half of the rows ask about the same key and time.
    asked = [(1000 + i, 1, times[0] if i % 2 else times[i], 0, 0.0) for i in range(400)]
    found = history(spark.createDataFrame(asked, ROWS), spark.createDataFrame(events, ROWS), stretches=16, min_rows=50)
    assert sorted((r.id, r.shown, r.clicked, r.last, r.last_price) for r in found.collect()) == [plain(r, events) for r in asked]
    plan = found._jdf.queryExecution().toString()
    assert "_salt" in plan and "_stretch" not in found.columns


def test_later_events_change_nothing(spark):
    events = [(i, i % 3, DAY + dt.timedelta(hours=i), 1, float(i)) for i in range(60)]
    table = spark.createDataFrame(events, ROWS)
    early = table.where("id < 30")
    assert sorted(history(early, early).collect()) == sorted(history(early, table).collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hotel_history(spark, scale):
    folder = table_folder(scale)
    assert_same_rows(hotel.hotel_history_at_search(spark, folder), duck(folder), hotel_sql.HISTORY_AT_SEARCH_SQL)


def test_no_events(spark):
    none = spark.createDataFrame([], ROWS)
    assert history(none, none).count() == 0
    assert history(spark.createDataFrame([(1, 1, DAY, 0, 0.0)], ROWS), none).first().shown == 0
