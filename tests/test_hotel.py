"""Hotel-search jobs against plain SQL over the same tables."""

from __future__ import annotations

import pytest

from quarry.plans import hotel
from quarry.plans import hotel_sql as sql
from tests.conftest import assert_same_rows, duck, table_folder

CASES = [
    ("hotel_relevance", sql.RELEVANCE_SQL),
    ("hotel_split_datetime", sql.SPLIT_DATETIME_SQL),
    ("hotel_outlier_fences", sql.OUTLIER_FENCES_SQL),
    ("hotel_null_outliers", sql.NULL_OUTLIERS_SQL),
    ("hotel_missing_count", sql.MISSING_COUNT_SQL),
    ("hotel_sort_by_missing", sql.SORT_BY_MISSING_SQL),
    ("hotel_keep_most_complete", sql.KEEP_MOST_COMPLETE_SQL),
    ("hotel_row_index", sql.ROW_INDEX_SQL),
    ("hotel_clean_train", sql.CLEAN_TRAIN_SQL),
    ("hotel_filter_not_random", sql.FILTER_NOT_RANDOM_SQL),
    ("hotel_search_distance_range", sql.SEARCH_DISTANCE_RANGE_SQL),
    ("hotel_group_function_range", sql.GROUP_FUNCTION_RANGE_SQL),
    ("hotel_mean_distance_range", sql.MEAN_DISTANCE_RANGE_SQL),
    ("hotel_join_mean_distance_range", sql.JOIN_MEAN_DISTANCE_RANGE_SQL),
    ("hotel_prop_stats", sql.PROP_STATS_SQL),
    ("hotel_join_prop_stats", sql.JOIN_PROP_STATS_SQL),
    ("hotel_prop_profile", sql.PROP_PROFILE_SQL),
    ("hotel_mean_position", sql.MEAN_POSITION_SQL),
    ("hotel_join_mean_position", sql.JOIN_MEAN_POSITION_SQL),
    ("hotel_leave_one_out_priors", sql.LEAVE_ONE_OUT_PRIORS_SQL),
    ("hotel_global_label_means", sql.GLOBAL_LABEL_MEANS_SQL),
    ("hotel_filled_priors", sql.FILLED_PRIORS_SQL),
    ("hotel_prop_rates", sql.PROP_RATES_SQL),
    ("hotel_target_encode_test", sql.TARGET_ENCODE_TEST_SQL),
    ("hotel_prop_counts", sql.PROP_COUNTS_SQL),
    ("hotel_previous_searches_train", sql.PREVIOUS_SEARCHES_TRAIN_SQL),
    ("hotel_previous_searches_test", sql.PREVIOUS_SEARCHES_TEST_SQL),
    ("hotel_booking_counts", sql.BOOKING_COUNTS_SQL),
    ("hotel_join_booking_counts", sql.JOIN_BOOKING_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, statement):
    folder = table_folder(scale)
    assert_same_rows(getattr(hotel, name)(spark, folder), duck(folder), statement)


def test_approximate_fences_within_rank_error(spark):
    folder = table_folder("sf0.01")
    train = hotel.load_train(spark, folder)
    fences = {r.column_name: r for r in hotel.hotel_outlier_fences_approx(spark, folder).collect()}
    for column, row in fences.items():
        values = sorted(r[0] for r in train.select(column).where(f"{column} IS NOT NULL").collect())
        m = len(values)
        for q, p in ((row.q1, 0.25), (row.q3, 0.75)):
            assert q in values
            lo, hi = values.index(q), m - 1 - values[::-1].index(q)
            # Some occurrence of the returned value sits within 0.01*m of the target rank.
            assert lo - 0.01 * m <= p * m <= hi + 1 + 0.01 * m
        iqr = row.q3 - row.q1
        assert row.lower_fence == row.q1 - 3 * iqr and row.upper_fence == row.q3 + 3 * iqr
