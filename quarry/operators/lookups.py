"""Per-key statistics fitted on training rows and attached to other rows.

Every lookup is one aggregate with partial sums before its shuffle, so a key that
holds a large share of rows costs no more than any other. Attaching a lookup is a
left equi-join: the row count never changes. Spark turns the join into a broadcast at
run time when the lookup turns out small (adaptive execution measures it), and splits
a skewed key of the large side otherwise. Lookups drop NULL keys; rows with a NULL
key get NULL (or the stated default).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import leave_one_out_mean
from quarry.operators.skew import join_lookup

# Search and property features summarised per property, in output order.
STAT_FEATURES = (
    "visitor_hist_starrating",
    "visitor_hist_adr_usd",
    "prop_starrating",
    "prop_review_score",
    "prop_location_score1",
    "prop_location_score2",
    "prop_log_historical_price",
    "price_usd",
    "orig_destination_distance",
    "srch_query_affinity_score",
    "srch_length_of_stay",
    "srch_booking_window",
    "srch_adults_count",
    "srch_children_count",
    "srch_room_count",
)

LABELS = ("click_bool", "booking_bool")
# Per-key row count carried by a lookup so that its join can find hot keys.
ROWS = "_rows"
PRIORS = ("click_prior", "booking_prior")


def _keyed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def search_range(df: DataFrame, search: str = "srch_id", value: str = "orig_destination_distance", out: str = "max_distance_diff") -> DataFrame:
    """Max minus min of ``value`` per search over its non-NULL values (NULL if none)."""
    v = F.col(value)
    return df.groupBy(search).agg((F.max(v) - F.min(v)).alias(out))


def with_search_range(
    df: DataFrame,
    search: str = "srch_id",
    value: str = "orig_destination_distance",
    out: str = "max_distance_diff",
    row_bound: int | None = None,
) -> DataFrame:
    """Each row with the range of ``value`` over its search (hot searches salted).

    ``row_bound`` is an upper bound on the rows of ``df`` when the caller knows one.
    """
    v = F.col(value)
    ranges = df.groupBy(search).agg((F.max(v) - F.min(v)).alias(out), F.count(F.lit(1)).alias("_rows"))
    return join_lookup(df, ranges, search, weight="_rows", total=row_bound).select(*df.columns, out)


def _rows(with_rows: bool) -> list[Column]:
    """The per-key row count ``_rows`` that lets a join find hot keys, when asked for."""
    return [F.count(F.lit(1)).alias(ROWS)] if with_rows else []


def mean_position(
    df: DataFrame, key: str = "prop_id", position: str = "position", flag: str = "random_bool", with_rows: bool = False
) -> DataFrame:
    """Mean ``position`` per key over rows whose ``flag`` is 0."""
    rows = _keyed(df, [key]).where(F.col(flag).cast("int") == 0)
    return rows.groupBy(key).agg(F.avg(position).alias("mean_train_position"), *_rows(with_rows))


def label_rates(
    df: DataFrame, key: str = "prop_id", labels: Sequence[str] = LABELS, names: Sequence[str] = PRIORS, with_rows: bool = False
) -> DataFrame:
    """Mean of each 0/1 label per key, unsmoothed."""
    return _keyed(df, [key]).groupBy(key).agg(*[F.avg(l).alias(n) for l, n in zip(labels, names)], *_rows(with_rows))


def label_means(df: DataFrame, labels: Sequence[str] = LABELS) -> list[float | None]:
    """Overall mean of each label (one small aggregate brought to the driver)."""
    row = df.agg(*[F.avg(l) for l in labels]).first()
    return [None if v is None else float(v) for v in row]


def key_counts(df: DataFrame, key: str = "prop_id", out: str = "n_rows") -> DataFrame:
    """Rows per non-NULL key."""
    return _keyed(df, [key]).groupBy(key).agg(F.count(F.lit(1)).alias(out))


def booking_counts(
    df: DataFrame, keys: Sequence[str] = ("prop_id", "srch_destination_id"), label: str = "booking_bool", with_rows: bool = False
) -> DataFrame:
    """Bookings per key pair; 0 when the pair's labels are all 0 or NULL."""
    return _keyed(df, keys).groupBy(*keys).agg(
        F.coalesce(F.sum(label), F.lit(0)).cast("bigint").alias("booking_count"), *_rows(with_rows)
    )


def mean_search_range(
    df_with_range: DataFrame, key: str = "prop_id", range_col: str = "max_distance_diff", with_rows: bool = False
) -> DataFrame:
    """Mean per key of each row's search range (over rows, not distinct searches)."""
    return _keyed(df_with_range, [key]).groupBy(key).agg(F.avg(range_col).alias(f"mean_{range_col}"), *_rows(with_rows))


def stat_columns(features: Sequence[str] = STAT_FEATURES) -> list[str]:
    return [name for f in features for name in (f"{f}_mean", f"{f}_std")]


def _stat_aggs(features: Sequence[str]) -> list[Column]:
    out = []
    for f in features:
        out.append(F.avg(f).alias(f"{f}_mean"))
        out.append(F.stddev_samp(f).alias(f"{f}_std"))
    return out


def feature_stats(df: DataFrame, key: str = "prop_id", features: Sequence[str] = STAT_FEATURES, with_rows: bool = False) -> DataFrame:
    """Mean and sample standard deviation of each feature per key."""
    return _keyed(df, [key]).groupBy(key).agg(*_stat_aggs(features), *_rows(with_rows))


PROFILE_COLUMNS = ("mean_train_position", "click_prior", "booking_prior", "n_rows", "mean_max_distance_diff")


def property_profile(
    df_with_range: DataFrame,
    key: str = "prop_id",
    features: Sequence[str] = STAT_FEATURES,
    keep_sums: bool = False,
) -> DataFrame:
    """Every per-property statistic in one aggregate.

    Mean position over non-random rows, click and booking rates, row count, mean search
    range and the feature means and deviations. ``keep_sums`` adds the label sums and
    counts needed for leave-one-out priors.
    """
    flag_zero = F.col("random_bool").cast("int") == 0
    aggs = [
        F.avg(F.when(flag_zero, F.col("position"))).alias("mean_train_position"),
        F.avg("click_bool").alias("click_prior"),
        F.avg("booking_bool").alias("booking_prior"),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("max_distance_diff").alias("mean_max_distance_diff"),
        *_stat_aggs(features),
    ]
    if keep_sums:
        for label in LABELS:
            aggs += [F.sum(label).alias(f"_{label}_sum"), F.count(label).alias(f"_{label}_n")]
    return _keyed(df_with_range, [key]).groupBy(key).agg(*aggs)


def leave_one_out_priors(df: DataFrame, key: str = "prop_id", labels: Sequence[str] = LABELS, names: Sequence[str] = PRIORS) -> DataFrame:
    """Each row with the mean of each label over the *other* rows of its key.

    Computed as a per-key sum and count joined back, rather than a window, so a hot key
    is split by the partial aggregate and the skew-aware join instead of landing whole
    in one task. NULL for a one-row key and for a NULL key.
    """
    counts = F.count(F.lit(1)).alias("_rows")
    sums = _keyed(df, [key]).groupBy(key).agg(
        counts, *[x for l in labels for x in (F.sum(l).alias(f"_{l}_sum"), F.count(l).alias(f"_{l}_n"))]
    )
    joined = join_lookup(df, sums, key, weight="_rows")
    priors = [leave_one_out_mean(F.col(f"_{l}_sum"), F.col(f"_{l}_n"), F.col(l)).alias(n) for l, n in zip(labels, names)]
    return joined.select(*df.columns, *priors)


def peer_counts(df: DataFrame, key: str = "prop_id", out: str = "previous_searches") -> DataFrame:
    """Each row with the number of other rows sharing its key (NULL for a NULL key)."""
    counts = key_counts(df, key, "_n")
    return join_lookup(df, counts, key, weight="_n").select(*df.columns, (F.col("_n") - F.lit(1)).alias(out))


def attach(df: DataFrame, lookup: DataFrame, keys: Sequence[str] | str, weight: str | None = None) -> DataFrame:
    """Left equi-join of a per-key lookup; unmatched rows and NULL keys get NULL.

    ``weight`` names the lookup's per-key row count: keys with very many rows are then
    salted (see ``quarry.operators.skew``) and the count column is dropped.
    """
    joined = join_lookup(df, lookup, keys, weight=weight)
    return joined.drop(weight) if weight else joined


def fill_with_mean(df: DataFrame, target: str, source_df: DataFrame, source: str) -> DataFrame:
    """Fill NULLs of ``target`` with the overall mean of ``source`` in ``source_df``."""
    return fill_with_means(df, {target: source}, source_df)


def fill_with_means(df: DataFrame, targets: dict[str, str], source_df: DataFrame) -> DataFrame:
    """Fill NULLs of each target column with the overall mean of its source column in
    ``source_df``; all means come from one aggregate."""
    means = label_means(source_df, list(targets.values()))
    return df.withColumns({t: F.coalesce(F.col(t), F.lit(m)) for t, m in zip(targets, means)})


def target_encode(
    rows: DataFrame,
    train: DataFrame,
    key: str = "prop_id",
    labels: Sequence[str] = LABELS,
    names: Sequence[str] = PRIORS,
) -> DataFrame:
    """Rows with the training mean of each label for their key, defaulting to the overall
    training mean for unseen or NULL keys."""
    means = label_means(train, labels)
    joined = attach(rows, label_rates(train, key, labels, names, with_rows=True), key, weight=ROWS)
    return joined.withColumns({n: F.coalesce(F.col(n), F.lit(m)) for n, m in zip(names, means)})


def count_encode(rows: DataFrame, train: DataFrame, key: str = "prop_id", out: str = "previous_searches") -> DataFrame:
    """Rows with the training row count of their key minus one; 0 when unseen or NULL."""
    joined = join_lookup(rows, key_counts(train, key, "_n"), key, weight="_n")
    return joined.withColumn(out, F.coalesce(F.col("_n") - F.lit(1), F.lit(0)).cast("bigint")).drop("_n")
