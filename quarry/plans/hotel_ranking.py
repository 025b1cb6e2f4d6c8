"""Rank the properties within every search by what users click and book.

A linear score is learned from comparisons within searches: least squares on the difference
of each row to the mean of its search is the same as least squares on all pairs of rows of
a search, and takes one pass over the rows. Features that are the same for a whole search
fall out.

Searches are dealt into ``FOLDS`` parts. The rows of a part are scored by a model that has
seen no label of that part, so no score knows what the users of its own search did; held-out
searches are scored by a model of all training searches. This holds for the popularity of
properties too, which counts as a feature: it leaves out the part of the scored row, and
while a model is trained also the part of the row at hand.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import relevance
from quarry.operators.numbering import rank_in_groups
from quarry.operators.skew import join_lookup
from quarry.plans.hotel import load_test, load_train
from quarry.session import shared_path, stable

log = logging.getLogger("quarry.plans.hotel_ranking")

FOLDS = 4
#: The model of all training searches, for held-out ones.
ALL = FOLDS
SEARCH = ["split", "srch_id"]
#: A property's popularity counts as if it had been shown this often more with the usual result.
PRIOR_ROWS = 20
#: Ridge penalty, for features that hardly vary.
PENALTY = 1e-3

#: What may speak for a property. Prices and their ratios are compared by their logarithms.
FEATURES = {
    "price": "ln(1 + greatest(price_usd, 0))",
    "price_to_usual": "case when prop_log_historical_price > 0 then ln(1 + greatest(price_usd, 0)) - prop_log_historical_price end",
    "stars": "prop_starrating",
    "review_score": "prop_review_score",
    "brand": "prop_brand_bool",
    "location_score1": "prop_location_score1",
    "location_score2": "prop_location_score2",
    "promotion": "promotion_flag",
    "cheaper_than_others": " + ".join(f"coalesce(comp{k}_rate, 0)" for k in range(1, 9)),
    "sold_out_elsewhere": " + ".join(f"coalesce(comp{k}_inv, 0)" for k in range(1, 9)),
}
POPULARITY = "popularity"


@dataclass
class Ranking:
    """Scores and ranks of all rows, and each feature's part in the scores."""

    rows: DataFrame
    shares: dict[str, float]


def _popularity(rows: DataFrame) -> dict[int, Column]:
    """For every model, the mean relevance of a row's property in the parts that may be known."""
    folds = [F.col("fold") == f for f in range(FOLDS)]
    counted = [(F.sum(F.when(f, F.col("relevance"))), F.count(F.when(f, F.col("relevance")))) for f in folds]
    whole = rows.agg(*[c for pair in counted for c in pair]).first()
    popularity = {}
    for model in range(FOLDS + 1):
        known = [f for f in range(FOLDS) if f != model]
        n = sum(whole[2 * f + 1] for f in known)
        usual = sum(whole[2 * f] or 0 for f in known) / n if n else 0.0
        total, shown = F.lit(PRIOR_ROWS * usual), F.lit(PRIOR_ROWS)
        for f in known:
            total += F.when(F.col("fold") != f, F.col("_sums")[f]).otherwise(0)
            shown += F.when(F.col("fold") != f, F.col("_counts")[f]).otherwise(0)
        popularity[model] = total / shown
    return popularity


def _compared(train: DataFrame, test: DataFrame) -> DataFrame:
    """All rows with their features as differences to the mean of their search."""
    common = ["row_id", "srch_id", "prop_id", *[F.expr(e).cast("double").alias(name) for name, e in FEATURES.items()]]
    fold = F.pmod(F.xxhash64("srch_id"), F.lit(FOLDS)).cast("int")
    rows = train.select(F.lit("train").alias("split"), *common, fold.alias("fold"), relevance("booking_bool", "click_bool").cast("double").alias("relevance"))
    rows = rows.unionByName(test.select(F.lit("test").alias("split"), *common, F.lit(ALL).alias("fold"), F.lit(None).cast("double").alias("relevance")))

    by_fold = [F.when(F.col("fold") == f, F.col("relevance")) for f in range(FOLDS)]
    properties = rows.where(F.col("prop_id").isNotNull()).groupBy("prop_id").agg(
        F.array(*[F.coalesce(F.sum(r), F.lit(0.0)) for r in by_fold]).alias("_sums"),
        F.array(*[F.count(r) for r in by_fold]).alias("_counts"), F.count("*").alias("_rows"))
    joined = join_lookup(rows, properties, "prop_id", weight="_rows").drop("_rows")
    zeros = F.array_repeat(F.lit(0), FOLDS)
    joined = joined.withColumns({"_sums": F.coalesce("_sums", zeros.cast("array<double>")), "_counts": F.coalesce("_counts", zeros.cast("array<bigint>"))})
    known = stable(joined.withColumns({f"{POPULARITY}{m}": c for m, c in _popularity(rows).items()}).drop("_sums", "_counts"), "ranking-features")

    compared = [*FEATURES, *[f"{POPULARITY}{m}" for m in range(FOLDS + 1)], "relevance"]
    means = known.groupBy(*SEARCH).agg(*[F.avg(c).alias(f"_mean_{c}") for c in compared], F.count("*").alias("_rows"))
    centred = join_lookup(known, means, SEARCH, weight="_rows")
    # What is missing counts as the mean of the search.
    differences = {c: F.coalesce(F.col(c) - F.col(f"_mean_{c}"), F.lit(0.0)) for c in compared}
    return stable(centred.withColumns(differences).select(*SEARCH, "row_id", "fold", *compared), "ranking-differences")


def rank_searches(train: DataFrame, test: DataFrame) -> Ranking:
    """Learn from the training searches and rank the rows of both tables within their searches.

    Weights are rounded, so the order in which Spark adds up partial sums can't show.
    """
    rows = _compared(train, test)
    scores, shares = F.lit(None).cast("double"), {}
    for model in range(FOLDS + 1):
        names = [*FEATURES, f"{POPULARITY}{model}"]
        seen = rows.where((F.col("split") == "train") & (F.col("fold") != model))
        weights = [0.0] * len(names)
        if seen.agg(F.count_if(F.col("relevance") != 0)).first()[0]:
            learner = LinearRegression(labelCol="relevance", fitIntercept=False, regParam=PENALTY, solver="normal")
            fitted = learner.fit(VectorAssembler(inputCols=names, outputCol="features").transform(seen))
            weights = [float(f"{w:.9g}") for w in fitted.coefficients]
        score = sum((F.col(c) * w for c, w in zip(names, weights)), F.lit(0.0))
        scores = F.when(F.col("fold") == model, F.round(score, 12)).otherwise(scores)
        if model == ALL:
            spread = seen.agg(*[F.coalesce(F.stddev(c), F.lit(0.0)) for c in names]).first()
            parts = [abs(w) * s for w, s in zip(weights, spread)]
            shares = {c: p / (sum(parts) or 1) for c, p in zip([*FEATURES, POPULARITY], parts)}
    scored = rows.select("split", "row_id", "srch_id", scores.alias("score"))
    ranked = rank_in_groups(scored.withColumn("_falling", -F.col("score")), SEARCH, ["_falling", "row_id"], "search_rank")
    return Ranking(ranked.drop("_falling"), shares)


def hotel_rank_searches(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Every row of both tables with its score and its rank within its search.

    Each feature's share in the scores is logged and written to ``report``, by default the
    folder ``search-ranking-features`` under the shared folder.
    """
    ranking = rank_searches(load_train(spark, folder), load_test(spark, folder))
    for name, share in sorted(ranking.shares.items(), key=lambda s: -s[1]):
        log.info("%s: %.1f%% of the ranking", name, 100 * share)
    table = spark.createDataFrame(list(ranking.shares.items()), "feature string, share double")
    table.coalesce(1).write.mode("overwrite").parquet(report or shared_path(spark, "search-ranking-features"))
    return ranking.rows
