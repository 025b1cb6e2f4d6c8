import math
import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import hard_negatives
from quarry.llm.hard_negatives import Anchors, hilbert_keys, mine

ROWS = "vec_id long, embedding array<double>, label int, rank string, part int"


def plain_negatives(rows, is_anchor):
    """The same by comparing every anchor with all rows."""
    size = max((len(x) for _, x, label in rows if x), default=0)
    sound = [(i, [math.floor(256 * v) for v in x], label) for i, x, label in rows
             if label is not None and x and len(x) == size and all(v is not None and math.isfinite(v) for v in x)]
    out = []
    for a, ax, al in sound:
        if is_anchor(a):
            scored = sorted((-sum(p * q for p, q in zip(ax, x)), i, label) for i, x, label in sound)
            for s, p, _ in [r for r in scored if r[2] == al and r[1] != a][:5]:
                hard = [r for r in scored if r[2] != al and 30 * -s <= 100 * -r[0] <= 90 * -s][:10]
                out += [(a, p, k, i, -s, -t) for k, (t, i, _) in enumerate(hard, 1)]
    return sorted(out)


def vectors(seed, n, size=6):
    chance = random.Random(seed)
    rows = [(i, [chance.gauss(0, 0.5) for _ in range(size)], chance.randrange(4)) for i in range(n)]
    for i in range(n // 3):  # a large group of copies
        rows[3 * i] = (3 * i, rows[0][1], rows[3 * i][2])
    return rows + [(n, None, 1), (n + 1, [], 1), (n + 2, [math.nan] * size, 1), (n + 3, [None] * size, 2), (n + 5, [0.0] * size, 2),
                   (n + 4, rows[1][1], None), (n + 6, [math.inf] + [0.0] * (size - 1), 0), (n + 7, [1.0], 0)]


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for size, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * size), -1).reshape(-1, size)
        keys = hilbert_keys(cells, bits)
        path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
        assert len(set(keys)) == len(keys) and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_bounds_hold_for_all_rows_of_a_block():
    chance = np.random.default_rng(2)
    x, a = chance.integers(-9, 9, (50, 7)).astype(float), chance.integers(-9, 9, (20, 7)).astype(float)
    least, greatest = Anchors(np.arange(20), np.zeros(20), a).bounds(x.min(0), x.max(0))
    assert (least <= (a @ x.T).min(1)).all() and (greatest >= (a @ x.T).max(1)).all()


def test_negatives_match_comparison_with_all_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 20)
    rows = vectors(1, 400)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], ROWS)
    found = sorted(map(tuple, mine(table, F.col("vec_id") % 10 == 0).collect()))
    assert found == plain_negatives(rows, lambda i: i % 10 == 0) and len(found) > 1000


def test_tables_without_anchors_or_pairs(spark):
    for rows in ([], [(1, [1.0], 1, "x", 1)], [(0, [1.0], 1, "x", 1)], [(0, None, 1, "x", 1)]):
        assert mine(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0).count() == 0
