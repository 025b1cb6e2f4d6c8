"""The hotel-search jobs' results stated in plain SQL, for checking in another engine.

Views: ``hotel_search_train`` and ``hotel_search_test`` with the delivered columns.
Window functions and scalar subqueries are fine here: these texts state *what* each
job returns over small tables, not how the jobs run.
"""

from __future__ import annotations

from quarry.operators.cleaning import OUTLIER_COLUMNS
from quarry.operators.lookups import STAT_FEATURES

# Delivered columns of a training row, in file order.
TRAIN_COLUMNS = (
    ["row_id", "srch_id", "date_time", "site_id", "visitor_location_country_id", "visitor_hist_starrating",
     "visitor_hist_adr_usd", "prop_country_id", "prop_id", "prop_starrating", "prop_review_score",
     "prop_brand_bool", "prop_location_score1", "prop_location_score2", "prop_log_historical_price",
     "position", "price_usd", "promotion_flag", "srch_destination_id", "srch_length_of_stay",
     "srch_booking_window", "srch_adults_count", "srch_children_count", "srch_room_count",
     "srch_saturday_night_bool", "srch_query_affinity_score", "orig_destination_distance", "random_bool"]
    + [f"comp{k}_{s}" for k in range(1, 9) for s in ("rate", "inv", "rate_percent_diff")]
    + ["click_bool", "gross_bookings_usd", "booking_bool"]
)

_T = "hotel_search_train"
_S = "hotel_search_test"


def _nulls(cols) -> str:
    return " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in cols)


def _fences_cte(source: str) -> str:
    parts = ", ".join(
        f"quantile_cont({c}, 0.25) AS q1_{i}, quantile_cont({c}, 0.75) AS q3_{i}" for i, c in enumerate(OUTLIER_COLUMNS)
    )
    return f"fences AS (SELECT {parts} FROM {source})"


def _blanked(c: str, i: int) -> str:
    return (
        f"CASE WHEN {c} BETWEEN q1_{i} - 3 * (q3_{i} - q1_{i}) AND q3_{i} + 3 * (q3_{i} - q1_{i}) "
        f"THEN {c} END AS {c}"
    )


RELEVANCE_SQL = (
    f"SELECT row_id, CAST(2 * booking_bool + click_bool * (1 - booking_bool) AS INTEGER) AS relevance FROM {_T}"
)

SPLIT_DATETIME_SQL = (
    "SELECT row_id, CAST(year(date_time) AS INTEGER) AS year, CAST(month(date_time) AS INTEGER) AS month, "
    f"CAST(day(date_time) AS INTEGER) AS day FROM {_T}"
)

OUTLIER_FENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, q1, q3, q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence "
    f"FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM {_T})"
    for c in OUTLIER_COLUMNS
)

NULL_OUTLIERS_SQL = (
    f"WITH {_fences_cte(_T)} SELECT row_id, "
    + ", ".join(_blanked(c, i) for i, c in enumerate(OUTLIER_COLUMNS))
    + f" FROM {_T}, fences"
)

MISSING_COUNT_SQL = f"SELECT row_id, CAST({_nulls(TRAIN_COLUMNS)} AS INTEGER) AS missing_count FROM {_T}"

SORT_BY_MISSING_SQL = (
    f"SELECT row_id, missing_count, CAST(row_number() OVER (ORDER BY missing_count, row_id) - 1 AS BIGINT) AS sort_rank "
    f"FROM ({MISSING_COUNT_SQL})"
)

KEEP_MOST_COMPLETE_SQL = (
    f"SELECT row_id, missing_count FROM ({SORT_BY_MISSING_SQL}) "
    f"WHERE sort_rank < (SELECT floor(0.75 * count(*)) FROM {_T})"
)

ROW_INDEX_SQL = f"SELECT row_id, CAST(row_number() OVER (ORDER BY row_id) - 1 AS BIGINT) AS row_index FROM {_T}"

_CLEAN_OUT = [c for c in TRAIN_COLUMNS if c != "date_time"] + ["relevance", "year", "month", "day"]
_clean_select = []
for _c in TRAIN_COLUMNS:
    if _c == "date_time":
        continue
    if _c in OUTLIER_COLUMNS:
        _clean_select.append(_blanked(_c, OUTLIER_COLUMNS.index(_c)))
    else:
        _clean_select.append(_c)
_clean_select += [
    "CAST(2 * booking_bool + click_bool * (1 - booking_bool) AS INTEGER) AS relevance",
    "CAST(year(date_time) AS INTEGER) AS year",
    "CAST(month(date_time) AS INTEGER) AS month",
    "CAST(day(date_time) AS INTEGER) AS day",
]
CLEAN_TRAIN_SQL = (
    f"WITH {_fences_cte(_T)}, "
    f"blanked AS (SELECT {', '.join(_clean_select)} FROM {_T}, fences), "
    f"counted AS (SELECT *, CAST({_nulls(_CLEAN_OUT)} AS INTEGER) AS missing_count FROM blanked), "
    "ranked AS (SELECT *, row_number() OVER (ORDER BY missing_count, row_id) - 1 AS _rank FROM counted) "
    f"SELECT {', '.join(_CLEAN_OUT)}, missing_count FROM ranked "
    f"WHERE _rank < (SELECT floor(0.75 * count(*)) FROM {_T})"
)

FILTER_NOT_RANDOM_SQL = f"SELECT row_id FROM {_T} WHERE random_bool = 0"

_RANGE = (
    "max(orig_destination_distance) OVER (PARTITION BY srch_id) "
    "- min(orig_destination_distance) OVER (PARTITION BY srch_id)"
)
SEARCH_DISTANCE_RANGE_SQL = f"SELECT row_id, {_RANGE} AS max_distance_diff FROM {_T}"
GROUP_FUNCTION_RANGE_SQL = f"SELECT row_id, {_RANGE} AS group_value FROM {_T}"

MEAN_DISTANCE_RANGE_SQL = (
    f"SELECT prop_id, avg(r) AS mean_max_distance_diff FROM (SELECT prop_id, {_RANGE} AS r FROM {_T}) "
    "WHERE prop_id IS NOT NULL GROUP BY prop_id"
)
JOIN_MEAN_DISTANCE_RANGE_SQL = (
    f"SELECT t.row_id, m.mean_max_distance_diff FROM {_S} t LEFT JOIN ({MEAN_DISTANCE_RANGE_SQL}) m "
    "ON t.prop_id = m.prop_id"
)

_STATS = ", ".join(f"avg({f}) AS {f}_mean, stddev_samp({f}) AS {f}_std" for f in STAT_FEATURES)
_STAT_NAMES = ", ".join(f"s.{f}_mean, s.{f}_std" for f in STAT_FEATURES)
PROP_STATS_SQL = f"SELECT prop_id, {_STATS} FROM {_T} WHERE prop_id IS NOT NULL GROUP BY prop_id"
JOIN_PROP_STATS_SQL = f"SELECT t.row_id, {_STAT_NAMES} FROM {_S} t LEFT JOIN ({PROP_STATS_SQL}) s ON t.prop_id = s.prop_id"

PROP_PROFILE_SQL = (
    "SELECT prop_id, avg(CASE WHEN random_bool = 0 THEN position END) AS mean_train_position, "
    "avg(click_bool) AS click_prior, avg(booking_bool) AS booking_prior, CAST(count(*) AS BIGINT) AS n_rows, "
    f"avg(r) AS mean_max_distance_diff, {_STATS} "
    f"FROM (SELECT *, {_RANGE} AS r FROM {_T}) WHERE prop_id IS NOT NULL GROUP BY prop_id"
)

MEAN_POSITION_SQL = (
    f"SELECT prop_id, avg(position) AS mean_train_position FROM {_T} "
    "WHERE random_bool = 0 AND prop_id IS NOT NULL GROUP BY prop_id"
)
JOIN_MEAN_POSITION_SQL = (
    f"SELECT t.row_id, t.prop_id, m.mean_train_position FROM {_S} t LEFT JOIN ({MEAN_POSITION_SQL}) m "
    "ON t.prop_id = m.prop_id"
)


def _loo(label: str) -> str:
    w = "OVER (PARTITION BY prop_id)"
    return (
        f"CASE WHEN prop_id IS NOT NULL AND count({label}) {w} > 1 "
        f"THEN (sum({label}) {w} - {label}) / (count({label}) {w} - 1) END"
    )


LEAVE_ONE_OUT_PRIORS_SQL = (
    f"SELECT row_id, {_loo('click_bool')} AS click_prior, {_loo('booking_bool')} AS booking_prior FROM {_T}"
)

GLOBAL_LABEL_MEANS_SQL = f"SELECT avg(click_bool) AS mean_click, avg(booking_bool) AS mean_booking FROM {_T}"

FILLED_PRIORS_SQL = (
    f"SELECT row_id, coalesce({_loo('click_bool')}, (SELECT avg(click_bool) FROM {_T})) AS click_prior, "
    f"coalesce({_loo('booking_bool')}, (SELECT avg(booking_bool) FROM {_T})) AS booking_prior FROM {_T}"
)

PROP_RATES_SQL = (
    f"SELECT prop_id, avg(click_bool) AS click_prior, avg(booking_bool) AS booking_prior FROM {_T} "
    "WHERE prop_id IS NOT NULL GROUP BY prop_id"
)
TARGET_ENCODE_TEST_SQL = (
    f"SELECT t.row_id, t.prop_id, coalesce(r.click_prior, (SELECT avg(click_bool) FROM {_T})) AS click_prior, "
    f"coalesce(r.booking_prior, (SELECT avg(booking_bool) FROM {_T})) AS booking_prior "
    f"FROM {_S} t LEFT JOIN ({PROP_RATES_SQL}) r ON t.prop_id = r.prop_id"
)

PROP_COUNTS_SQL = f"SELECT prop_id, CAST(count(*) AS BIGINT) AS n_rows FROM {_T} WHERE prop_id IS NOT NULL GROUP BY prop_id"
PREVIOUS_SEARCHES_TRAIN_SQL = (
    "SELECT row_id, CAST(CASE WHEN prop_id IS NOT NULL THEN count(*) OVER (PARTITION BY prop_id) - 1 END AS BIGINT) "
    f"AS previous_searches FROM {_T}"
)
PREVIOUS_SEARCHES_TEST_SQL = (
    f"SELECT t.row_id, CAST(coalesce(c.n_rows - 1, 0) AS BIGINT) AS previous_searches FROM {_S} t "
    f"LEFT JOIN ({PROP_COUNTS_SQL}) c ON t.prop_id = c.prop_id"
)

BOOKING_COUNTS_SQL = (
    "SELECT prop_id, srch_destination_id, CAST(coalesce(sum(booking_bool), 0) AS BIGINT) AS booking_count "
    f"FROM {_T} WHERE prop_id IS NOT NULL AND srch_destination_id IS NOT NULL GROUP BY prop_id, srch_destination_id"
)
JOIN_BOOKING_COUNTS_SQL = (
    f"SELECT t.row_id, b.booking_count FROM {_S} t LEFT JOIN ({BOOKING_COUNTS_SQL}) b "
    "ON t.prop_id = b.prop_id AND t.srch_destination_id = b.srch_destination_id"
)

HISTORY_AT_SEARCH_SQL = """
WITH r AS (
  SELECT 'train' AS split, row_id, prop_id, date_time FROM hotel_search_train
  UNION ALL SELECT 'test', row_id, prop_id, date_time FROM hotel_search_test
), found AS (
  SELECT r.split, r.row_id, r.prop_id IS NOT NULL AND r.date_time IS NOT NULL AS known, COUNT(h.row_id) AS shown,
         SUM(h.click_bool) AS clicked, SUM(h.booking_bool) AS booked,
         MAX({'t': h.date_time, 'r': h.row_id, 'p': h.price_usd}) FILTER (h.row_id IS NOT NULL) AS last
  FROM r LEFT JOIN hotel_search_train h ON h.prop_id = r.prop_id AND h.date_time < r.date_time
  GROUP BY ALL
)
SELECT split, row_id, CASE WHEN known THEN shown END AS times_shown,
       CAST(CASE WHEN known THEN COALESCE(clicked, 0) END AS BIGINT) AS times_clicked,
       CAST(CASE WHEN known THEN COALESCE(booked, 0) END AS BIGINT) AS times_booked,
       last.t AS last_shown, last.p AS last_price_usd
FROM found
"""
