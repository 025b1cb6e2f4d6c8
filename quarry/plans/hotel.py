"""Jobs over the hotel-search tables: one per step of the feature job, and the job.

Each job takes the session and the folder holding the tables and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over views
named ``hotel_search_train`` and ``hotel_search_test``; the tests run them in an
independent engine and compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import nan_as_null
from quarry.operators.cleaning import (
    OUTLIER_COLUMNS,
    fences_table,
    filter_flag,
    keep_most_complete,
    null_outliers,
    outlier_fences,
    sort_by_missing,
    split_datetime,
    with_missing_count,
    with_relevance,
)
from quarry.operators.group_apply import VALUE_RANGE, group_transform
from quarry.operators.history import with_history
from quarry.operators.lookups import (
    LABELS,
    PRIORS,
    ROWS,
    STAT_FEATURES,
    attach,
    booking_counts,
    count_encode,
    fill_with_means,
    feature_stats,
    key_counts,
    label_rates,
    leave_one_out_priors,
    mean_position,
    mean_search_range,
    peer_counts,
    property_profile,
    stat_columns,
    target_encode,
    with_search_range,
)
from quarry.operators.numbering import number_rows
from quarry.operators.sampling import bootstrap_sample
from quarry.operators.stages import apply_stages
from quarry.plans.hotel_features import (
    clean_train,
    feature_replicates,
    holdout_features,
    train_features,
)
from quarry.sources.files import read_table

TRAIN = "hotel_search_train"
TEST = "hotel_search_test"

# Size of a bootstrap draw in the original workload.
DEFAULT_SAMPLE_SIZE = 6_000_000


def load_train(spark: SparkSession, folder: str) -> DataFrame:
    """Training searches with NaN read as NULL."""
    return nan_as_null(read_table(spark, folder, TRAIN))


def load_test(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out searches with NaN read as NULL."""
    return nan_as_null(read_table(spark, folder, TEST))


# --- sampling and ordering ---------------------------------------------------


def hotel_bootstrap_sample(spark: SparkSession, folder: str, n: int = DEFAULT_SAMPLE_SIZE, seed: int = 0) -> DataFrame:
    """Exactly ``n`` training rows drawn with replacement, numbered ``draw_id``."""
    return bootstrap_sample(load_train(spark, folder), n, seed)


def hotel_row_index(spark: SparkSession, folder: str, order_by: Sequence[str] = ("row_id",)) -> DataFrame:
    """Zero-based place of each training row in ``order_by`` order (ties by row_id)."""
    order = list(order_by) + ([] if "row_id" in order_by else ["row_id"])
    numbered, _ = number_rows(load_train(spark, folder).select(*dict.fromkeys(order)), order, "row_index")
    return numbered.select("row_id", "row_index")


# --- cleaning ------------------------------------------------------------------


def hotel_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """Per training row: 2 if booked, 1 if only clicked, else 0 (the ranking target)."""
    return with_relevance(load_train(spark, folder).select("row_id", "booking_bool", "click_bool")).select(
        "row_id", "relevance"
    )


def hotel_split_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """Per training row: calendar year, month and day of the search time."""
    return split_datetime(load_train(spark, folder).select("row_id", "date_time")).select("row_id", "year", "month", "day")


def hotel_outlier_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles and 3-IQR fences of the price and competitor columns."""
    return fences_table(spark, outlier_fences(load_train(spark, folder), OUTLIER_COLUMNS, 3.0, exact=True))


def hotel_outlier_fences_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles (rank error about 1e-4) and fences, in one pass."""
    return fences_table(spark, outlier_fences(load_train(spark, folder), OUTLIER_COLUMNS, 3.0, exact=False))


def hotel_null_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Per training row: price and competitor differences with values outside 3-IQR fences blanked."""
    df = load_train(spark, folder).select("row_id", *OUTLIER_COLUMNS)
    return null_outliers(df, OUTLIER_COLUMNS, 3.0)


def hotel_missing_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per training row: how many of its cells are missing."""
    return with_missing_count(load_train(spark, folder)).select("row_id", "missing_count")


def hotel_sort_by_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Per training row: its missing count and its place when sorted by it (ties by row_id)."""
    counted = with_missing_count(load_train(spark, folder)).select("row_id", "missing_count")
    return sort_by_missing(counted, "missing_count", "row_id", "sort_rank")


def hotel_keep_most_complete(spark: SparkSession, folder: str, fraction: float = 0.75) -> DataFrame:
    """The three quarters of training rows with the fewest missing cells."""
    counted = with_missing_count(load_train(spark, folder)).select("row_id", "missing_count")
    return keep_most_complete(counted, fraction, "missing_count", "row_id")


def hotel_clean_train(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows labelled, date-split, outlier-blanked, counted and cut to the most complete 75%."""
    return clean_train(load_train(spark, folder), id_col="row_id")


def hotel_filter_not_random(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows whose results were not shown in random order."""
    return filter_flag(load_train(spark, folder), "random_bool", 0).select("row_id")


# --- per-search and per-property statistics ------------------------------------


def hotel_search_distance_range(spark: SparkSession, folder: str) -> DataFrame:
    """Per training row: spread (max - min) of distances within its search."""
    df = load_train(spark, folder).select("row_id", "srch_id", "orig_destination_distance")
    return with_search_range(df).select("row_id", "max_distance_diff")


def hotel_group_function_range(spark: SparkSession, folder: str) -> DataFrame:
    """The distance spread per search through the generic per-group function."""
    df = load_train(spark, folder).select("row_id", "srch_id", "orig_destination_distance")
    return group_transform(df, "srch_id", "orig_destination_distance", VALUE_RANGE, "group_value").select(
        "row_id", "group_value"
    )


def _mean_distance_range(spark: SparkSession, folder: str) -> DataFrame:
    """Per property: mean over its rows of their search distance spread."""
    df = load_train(spark, folder).select("prop_id", "srch_id", "orig_destination_distance")
    return mean_search_range(with_search_range(df), "prop_id")


def hotel_mean_distance_range(spark: SparkSession, folder: str) -> DataFrame:
    """Per property: mean over its training rows of their search distance spread."""
    return _mean_distance_range(spark, folder)


def hotel_join_mean_distance_range(spark: SparkSession, folder: str) -> DataFrame:
    """Per held-out row: its property's mean training distance spread."""
    test = load_test(spark, folder).select("row_id", "prop_id")
    df = load_train(spark, folder).select("prop_id", "srch_id", "orig_destination_distance")
    lookup = mean_search_range(with_search_range(df), "prop_id", with_rows=True)
    return attach(test, lookup, "prop_id", weight=ROWS).select("row_id", "mean_max_distance_diff")


def hotel_prop_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per property: mean and sample deviation of fifteen search and property features."""
    return feature_stats(load_train(spark, folder), "prop_id", STAT_FEATURES)


def hotel_join_prop_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per held-out row: its property's training feature means and deviations."""
    stats = feature_stats(load_train(spark, folder), "prop_id", STAT_FEATURES, with_rows=True)
    test = load_test(spark, folder).select("row_id", "prop_id")
    return attach(test, stats, "prop_id", weight=ROWS).select("row_id", *stat_columns(STAT_FEATURES))


def hotel_prop_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per property: every training statistic of the feature job in one table."""
    return property_profile(with_search_range(load_train(spark, folder)), "prop_id", STAT_FEATURES)


def hotel_mean_position(spark: SparkSession, folder: str) -> DataFrame:
    """Per property: mean display position in searches not shown in random order."""
    return mean_position(load_train(spark, folder))


def hotel_join_mean_position(spark: SparkSession, folder: str) -> DataFrame:
    """Per held-out row: its property's mean training position."""
    test = load_test(spark, folder).select("row_id", "prop_id")
    lookup = mean_position(load_train(spark, folder), with_rows=True)
    return attach(test, lookup, "prop_id", weight=ROWS).select("row_id", "prop_id", "mean_train_position")


def hotel_leave_one_out_priors(spark: SparkSession, folder: str) -> DataFrame:
    """Per training row: click and booking rates of the other rows of its property."""
    df = load_train(spark, folder).select("row_id", "prop_id", *LABELS)
    return leave_one_out_priors(df).select("row_id", *PRIORS)


def hotel_global_label_means(spark: SparkSession, folder: str) -> DataFrame:
    """Overall click and booking rates of the training rows."""
    return load_train(spark, folder).agg(
        F.avg("click_bool").alias("mean_click"), F.avg("booking_bool").alias("mean_booking")
    )


def hotel_filled_priors(spark: SparkSession, folder: str) -> DataFrame:
    """Leave-one-out priors with gaps filled by the overall rates."""
    df = load_train(spark, folder).select("row_id", "prop_id", *LABELS)
    priors = fill_with_means(leave_one_out_priors(df), dict(zip(PRIORS, LABELS)), df)
    return priors.select("row_id", *PRIORS)


def hotel_prop_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per property: unsmoothed click and booking rates."""
    return label_rates(load_train(spark, folder))


def hotel_target_encode_test(spark: SparkSession, folder: str) -> DataFrame:
    """Per held-out row: its property's training rates, else the overall rates."""
    train = load_train(spark, folder).select("prop_id", *LABELS)
    test = load_test(spark, folder).select("row_id", "prop_id")
    return target_encode(test, train, "prop_id", LABELS, PRIORS)


def hotel_prop_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per property: number of training rows."""
    return key_counts(load_train(spark, folder), "prop_id", "n_rows")


def hotel_previous_searches_train(spark: SparkSession, folder: str) -> DataFrame:
    """Per training row: how many other training rows show the same property."""
    return peer_counts(load_train(spark, folder).select("row_id", "prop_id")).select("row_id", "previous_searches")


def hotel_previous_searches_test(spark: SparkSession, folder: str) -> DataFrame:
    """Per held-out row: training rows of its property minus one (0 if unseen)."""
    test = load_test(spark, folder).select("row_id", "prop_id")
    return count_encode(test, load_train(spark, folder), "prop_id").select("row_id", "previous_searches")


def hotel_booking_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per property and destination: number of training bookings."""
    return booking_counts(load_train(spark, folder))


def hotel_join_booking_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per held-out row: training bookings of its property and destination (NULL if unseen)."""
    counts = booking_counts(load_train(spark, folder), with_rows=True)
    test = load_test(spark, folder).select("row_id", "prop_id", "srch_destination_id")
    return attach(test, counts, ["prop_id", "srch_destination_id"], weight=ROWS).select("row_id", "booking_count")


def hotel_history_at_search(spark: SparkSession, folder: str) -> DataFrame:
    """Per row of both tables: what the training searches had shown of its property before its own time."""
    columns = ["row_id", "prop_id", "date_time"]
    train = load_train(spark, folder).select(*columns, *LABELS, "price_usd")
    rows = train.select(F.lit("train").alias("split"), *columns).unionByName(
        load_test(spark, folder).select(F.lit("test").alias("split"), *columns))
    totals = {"times_shown": F.lit(1), "times_clicked": F.col("click_bool"), "times_booked": F.col("booking_bool")}
    latest = {"last_shown": "date_time", "last_price_usd": "price_usd"}
    return with_history(rows, train, "prop_id", "date_time", totals, latest, tie="row_id").select("split", "row_id", *totals, *latest)


# --- the feature job -----------------------------------------------------------


def hotel_train_features(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Training rows sampled (as many draws as rows), cleaned and enriched."""
    return train_features(load_train(spark, folder), None, seed)


def hotel_holdout_features(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Held-out rows sampled and enriched from statistics of the cleaned training sample."""
    return holdout_features(load_train(spark, folder), load_test(spark, folder), None, None, seed)


def hotel_feature_replicates(spark: SparkSession, folder: str) -> DataFrame:
    """The held-out job for bootstrap seeds 0 to 4, tagged by replicate."""
    return feature_replicates(load_train(spark, folder), load_test(spark, folder), range(5))


def hotel_apply_stages(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning steps given as a chain of stages, each with its own arguments."""
    return apply_stages(
        load_train(spark, folder),
        with_relevance,
        (split_datetime, "date_time"),
        (null_outliers, (OUTLIER_COLUMNS,), {"k": 3.0}),
        with_missing_count,
        (keep_most_complete, (), {"fraction": 0.75, "tiebreak": "row_id"}),
    )
