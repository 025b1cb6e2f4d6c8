"""The hotel-search feature job: clean sampled training rows, fit per-property
statistics on them, and enrich training and held-out rows with those statistics.

Order matters: every statistic is taken after sampling, outlier blanking and the
most-complete cut. The cleaned training table is materialised once (it feeds four
aggregates and the training output); the five per-property statistics that share the
property key are fused into one aggregate, and the held-out rows need only two joins:
one to the property profile and one to the property-and-destination booking counts.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import leave_one_out_mean
from quarry.operators.cleaning import (
    OUTLIER_COLUMNS,
    keep_most_complete,
    null_outliers,
    split_datetime,
    with_missing_count,
    with_relevance,
)
from quarry.operators.lookups import (
    LABELS,
    PRIORS,
    STAT_FEATURES,
    label_means,
    property_profile,
    stat_columns,
    with_search_range,
)
from quarry.operators.sampling import BootstrapSampler
from quarry.operators.skew import join_lookup
from quarry.session import stable

KEY = "prop_id"
PAIR = ("prop_id", "srch_destination_id")
# Distance spread of each row's search, fitted on and attached to training rows.
RANGE = "max_distance_diff"


def clean_train(
    train: DataFrame,
    id_col: str = "row_id",
    fraction: float = 0.75,
    k: float = 3.0,
    exact: bool = True,
) -> DataFrame:
    """Relevance label, date parts, outlier blanking, missing count, most-complete cut."""
    df = with_relevance(train)
    df = split_datetime(df, "date_time")
    df = null_outliers(df, OUTLIER_COLUMNS, k, exact)
    df = with_missing_count(df)
    return keep_most_complete(df, fraction, "missing_count", id_col)


@dataclass
class PropertyModel:
    """Statistics fitted on cleaned training rows."""

    profile: DataFrame
    bookings: DataFrame
    mean_click: float | None
    mean_booking: float | None
    pair_profile: DataFrame | None = None
    row_bound: int | None = None


def fit(train_clean: DataFrame, row_bound: int | None = None) -> PropertyModel:
    """Fit the property profile, the pair booking counts and the overall label means.

    The two lookups are written once: each feeds a join and the search for hot keys.
    ``row_bound`` is an upper bound on the training rows when the caller knows one.
    Rows that already carry their search spread (``max_distance_diff``) are used as
    they are; otherwise the spread is computed here.
    """
    ranged = train_clean if RANGE in train_clean.columns else with_search_range(train_clean, row_bound=row_bound)
    profile = stable(property_profile(ranged, KEY, STAT_FEATURES, keep_sums=True), "profile")
    mean_click, mean_booking = label_means(train_clean, LABELS)
    # Booking counts of every (property, destination) pair of the training rows,
    # including a NULL destination, which gets no count. Joined to the profile this
    # gives one lookup row per training pair, so the training rows need one join.
    dest = F.col(PAIR[1])
    pairs = stable(
        train_clean.where(F.col(KEY).isNotNull())
        .groupBy(*PAIR)
        .agg(
            F.when(dest.isNotNull(), F.coalesce(F.sum("booking_bool"), F.lit(0))).cast("bigint").alias("booking_count"),
            F.count(F.lit(1)).alias("_rows"),
        ),
        "pairs",
    )
    pair_profile = pairs.join(profile, KEY)
    bookings = pairs.where(dest.isNotNull())
    return PropertyModel(profile, bookings, mean_click, mean_booking, pair_profile, row_bound)


def _enrich(rows: DataFrame, model: PropertyModel) -> DataFrame:
    bound = model.row_bound
    with_profile = join_lookup(rows, model.profile, [KEY], weight="n_rows", materialize=False, total=bound)
    return join_lookup(with_profile, model.bookings, list(PAIR), weight="_rows", materialize=False, total=bound)


def transform_holdout(model: PropertyModel, rows: DataFrame) -> DataFrame:
    """Held-out rows (date already split) with the 36 fitted columns."""
    joined = _enrich(rows, model)
    return joined.select(
        *rows.columns,
        "mean_train_position",
        F.coalesce(F.col("click_prior"), F.lit(model.mean_click)).alias("click_prior"),
        F.coalesce(F.col("booking_prior"), F.lit(model.mean_booking)).alias("booking_prior"),
        F.coalesce(F.col("n_rows") - F.lit(1), F.lit(0)).cast("bigint").alias("previous_searches"),
        "booking_count",
        "mean_max_distance_diff",
        *stat_columns(STAT_FEATURES),
    )


def transform_train(model: PropertyModel, train_clean: DataFrame) -> DataFrame:
    """Cleaned training rows with leave-one-out priors and the fitted columns.

    The rows are the ones the model was fitted on, so every row with a property finds
    its (property, destination) pair: one join to the pair-level lookup brings both
    the property profile and the booking count.
    """
    rows = train_clean if RANGE in train_clean.columns else with_search_range(train_clean, row_bound=model.row_bound)
    if model.pair_profile is None:
        joined = _enrich(rows, model)
    else:
        joined = join_lookup(
            rows, model.pair_profile, list(PAIR), weight="_rows", null_safe=[PAIR[1]], materialize=False, total=model.row_bound
        )
    priors = [
        F.coalesce(
            leave_one_out_mean(F.col(f"_{label}_sum"), F.col(f"_{label}_n"), F.col(label)), F.lit(mean)
        ).alias(name)
        for label, name, mean in zip(LABELS, PRIORS, (model.mean_click, model.mean_booking))
    ]
    return joined.select(
        *[c for c in train_clean.columns if c != RANGE],
        "mean_train_position",
        *priors,
        (F.col("n_rows") - F.lit(1)).cast("bigint").alias("previous_searches"),
        "booking_count",
        "max_distance_diff",
        "mean_max_distance_diff",
        *stat_columns(STAT_FEATURES),
    )


def _sampler(df: DataFrame | BootstrapSampler, key: str) -> BootstrapSampler:
    return df if isinstance(df, BootstrapSampler) else BootstrapSampler(df, key)


def fit_sample(sample: DataFrame, size: int) -> tuple[PropertyModel, DataFrame]:
    """Clean a drawn training sample of ``size`` rows and fit; returns the model and
    the cleaned rows.

    The cleaned rows are written once, before each row's search spread is joined to them:
    the spread needs them twice, and cleaning them is the costlier part.
    """
    written = stable(clean_train(sample, id_col="draw_id"), "train-clean")
    return fit(written, row_bound=size), written


def fit_on_sample(
    train: DataFrame | BootstrapSampler, n: int | None = None, seed: int = 0, key: str = "row_id"
) -> tuple[PropertyModel, DataFrame]:
    """Draw the training sample (materialised once), clean it and fit the model."""
    sampler = _sampler(train, key)
    size = sampler.n_rows if n is None else n
    return fit_sample(stable(sampler.sample(size, seed), "train-sample"), size)


def train_features(train: DataFrame | BootstrapSampler, n: int | None = None, seed: int = 0, key: str = "row_id") -> DataFrame:
    """Sampled, cleaned and enriched training rows: 42 added columns."""
    return transform_train(*fit_on_sample(train, n, seed, key))


def holdout_features(
    train: DataFrame | BootstrapSampler,
    test: DataFrame | BootstrapSampler,
    n_train: int | None = None,
    n_test: int | None = None,
    seed: int = 0,
    key: str = "row_id",
) -> DataFrame:
    """Both splits sampled under one seed; every sampled held-out row gets 39 columns."""
    model, _ = fit_on_sample(train, n_train, seed, key)
    test_sampler = _sampler(test, key)
    test_sample = test_sampler.sample(test_sampler.n_rows if n_test is None else n_test, seed)
    return transform_holdout(model, split_datetime(test_sample, "date_time"))


def feature_replicates(
    train: DataFrame,
    test: DataFrame,
    seeds: Iterable[int] = range(5),
    n_train: int | None = None,
    n_test: int | None = None,
    key: str = "row_id",
) -> DataFrame:
    """The held-out job once per seed, tagged ``replicate`` and combined by name.

    Each split is numbered once and drawn for every seed in one join; the draws are
    written once, partitioned by replicate, and each replicate reads only its own
    partition. Replicates are then cleaned and fitted concurrently (independent Spark
    jobs the scheduler runs side by side); their results form one union plan.
    """
    seeds = [int(s) for s in seeds]
    train_sampler = BootstrapSampler(train, key)
    test_sampler = BootstrapSampler(test, key)
    size_train = train_sampler.n_rows if n_train is None else n_train
    size_test = test_sampler.n_rows if n_test is None else n_test
    train_draws = stable(train_sampler.sample_many(size_train, seeds), "train-samples", ["replicate"])
    test_draws = stable(test_sampler.sample_many(size_test, seeds), "test-samples", ["replicate"])

    def one(seed: int) -> DataFrame:
        mine = F.col("replicate") == F.lit(seed)
        model, _ = fit_sample(train_draws.where(mine).drop("replicate"), size_train)
        rows = split_datetime(test_draws.where(mine), "date_time")
        return transform_holdout(model, rows)

    with ThreadPoolExecutor(max_workers=max(1, len(seeds))) as pool:
        parts = list(pool.map(one, seeds))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
