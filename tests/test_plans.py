"""Plan shapes: one scan per sweep, two joins for held-out rows, Python only where a
caller's per-group function needs it, and pruned, filtered scans."""

from __future__ import annotations

import re

from quarry.operators import matrix as mx
from quarry.operators.lookups import booking_counts
from quarry.operators.cleaning import split_datetime
from quarry.operators.sampling import BootstrapSampler
from quarry.plans import hotel, matrix
from quarry.plans.hotel_features import fit_on_sample, transform_holdout
from tests.conftest import table_folder

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_holdout_rows_take_two_joins(spark):
    folder = table_folder("sf0.01")
    model, _ = fit_on_sample(hotel.load_train(spark, folder), 2000, seed=0)
    sampler = BootstrapSampler(hotel.load_test(spark, folder))
    rows = split_datetime(sampler.sample(500, 0))
    plain = _plan(rows)
    enriched = _plan(transform_holdout(model, rows))
    joins = lambda p: len(re.findall(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin)", p))
    assert joins(enriched) - joins(plain) == 2  # the property profile and the pair booking counts


def test_filters_and_columns_reach_the_scan(spark):
    folder = table_folder("sf0.01")
    plan = _plan(booking_counts(hotel.load_train(spark, folder)))
    assert "PushedFilters: [IsNotNull(prop_id), IsNotNull(srch_destination_id)]" in plan
    assert "ReadSchema: struct<prop_id:bigint,srch_destination_id:bigint,booking_bool:bigint>" in plan
    plan = _plan(matrix.matrix_add_pair(spark, folder, 0, 0))
    assert "EqualTo(matrix_id,0)" in plan


def test_matrix_totals_shuffle_only_partial_sums(spark):
    cells = mx.random_matrix(spark, 300, 300, seed=3)
    plan = _plan(mx.symmetric_totals(cells))
    assert "partial_sum" in plan
    assert "sortmergejoin" not in plan.lower()
