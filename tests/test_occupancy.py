"""Daily peaks of trips under way, against SQL and against every moment tried in turn."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from quarry.operators.occupancy import daily_peaks

SPELLS = "service string, up timestamp_ntz, down timestamp_ntz, day string"


def peaks(spark, rows):
    table = spark.createDataFrame([(*r, "extra column") for r in rows], SPELLS)
    return {(r.service, r.day): (r.peak, r.peak_at) for r in daily_peaks(table, "service", "up", "down").collect()}


def test_trips_over_midnight(spark):
    first, second = datetime(2020, 1, 1), datetime(2020, 1, 2)
    minutes = lambda n: second + timedelta(minutes=n)
    found = peaks(spark, [("a", minutes(-10), minutes(20)), ("a", minutes(10), minutes(30)), ("a", minutes(20), minutes(40))])
    assert found == {("a", first.date()): (1, minutes(-10)), ("a", second.date()): (2, minutes(10))}


def test_equals_every_moment_tried(spark):
    chance, begin = random.Random(5), datetime(2020, 2, 28)
    rows = []
    for _ in range(300):
        up = begin + timedelta(hours=chance.randrange(120))
        rows.append((chance.choice(["a", "A", None]), up, up + timedelta(hours=chance.choice([-1, 0, 1, 2, 5, 30, 200]))))
    rows += [("a", None, begin), ("a", begin, None), ("only faulty", begin, begin)]
    expected = {}
    for service in ("a", "A", None):
        runs = [(up, down) for s, up, down in rows if s == service and up and down and down > up]
        for day in {up.date() for up, _ in runs}:
            hours = [datetime(day.year, day.month, day.day, h) for h in range(24)]
            n, at = max(((sum(up <= h < down for up, down in runs), h) for h in hours), key=lambda x: (x[0], -x[1].hour))
            expected[service, day] = n, at
    assert peaks(spark, rows) == expected
    assert peaks(spark, []) == {}
