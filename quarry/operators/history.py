"""What was known of a key at a point in time: totals and latest values of earlier events.

Events and the moments that are asked about are first aggregated to one row per key and
time. These are cut into stretches of time that hold about equally many rows of the whole
table, so no key has more than that in a stretch, however hot it is. Running totals are
taken inside each key's stretch, and what came before the stretch is added from the totals
of the key's earlier stretches, which are few.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.skew import join_lookup
from quarry.session import shuffle_partitions, stable


def _seconds(time: str) -> Column:
    """A number that never falls as the time rises, whatever the session's time zone."""
    days = F.datediff(F.col(time).cast("date"), F.lit("1970-01-01").cast("date"))
    return (days * 86_400 + F.hour(time) * 3_600 + F.minute(time) * 60 + F.second(time)).cast("double")


def with_history(
    rows: DataFrame, events: DataFrame, key: str, time: str, totals: Mapping[str, Column],
    latest: Mapping[str, str], tie: str, stretches: int | None = None, min_rows: int | None = None,
) -> DataFrame:
    """``rows`` with totals and latest values of all events of the same key at a strictly earlier time.

    ``totals`` maps output names to what is summed over the events, ``latest`` maps output
    names to columns of the last event, ties going to the highest ``tie``. Without earlier
    events totals are 0 and latest values NULL; without a key or time all are NULL. Events
    without a key or time are in no history. ``min_rows`` is the size from which a key and
    time that many rows share is split when the result is joined to ``rows``.
    """
    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    last = F.struct(F.col(time).alias("at"), F.col(tie).alias("tie"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(latest.values())])
    happened = events.where(known).select(key, time, *[t.cast("long").alias(f"_t{i}") for i, t in enumerate(totals.values())], last.alias("_last"))
    asked = rows.where(known).select(key, time, F.lit(1).alias("_asked"))
    moments = stable(
        happened.unionByName(asked, allowMissingColumns=True).groupBy(key, time).agg(
            *[F.coalesce(F.sum(f"_t{i}"), F.lit(0)).alias(f"_t{i}") for i in range(len(totals))],
            F.max("_last").alias("_last"), F.count("_asked").alias("_asked")).withColumn("_seconds", _seconds(time)),
        "moments")

    n = stretches or 4 * shuffle_partitions(rows.sparkSession)
    borders = moments.approxQuantile("_seconds", [i / n for i in range(1, n)], 1 / (4 * n))
    cut = Bucketizer(splits=[float("-inf"), *sorted({0.0, *borders}), float("inf")], inputCol="_seconds", outputCol="_stretch")
    placed = cut.transform(moments)

    sums = [f"_t{i}" for i in range(len(totals))]
    before = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(key, "_stretch").agg(*[F.sum(c).alias(c) for c in sums], F.max("_last").alias("_last")).select(
        F.col(key).alias("_key"), F.col("_stretch").alias("_of"),
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before{c}") for c in sums], F.max("_last").over(before).alias("_before_last"))
    inside = Window.partitionBy(key, "_stretch").orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    running = placed.withColumns(
        {f"_now{c}": F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in sums} | {"_now_last": F.max("_last").over(inside)})
    joined = running.where(F.col("_asked") > 0).join(starts, (F.col(key) == F.col("_key")) & (F.col("_stretch") == F.col("_of")))
    latest_event = F.coalesce("_now_last", "_before_last")
    lookup = joined.select(
        key, time, "_asked",
        *[(F.col(f"_before{c}") + F.col(f"_now{c}")).alias(name) for c, name in zip(sums, totals)],
        *[latest_event[f"c{i}"].alias(name) for i, name in enumerate(latest)])
    return join_lookup(rows, lookup, [key, time], weight="_asked", min_rows=min_rows).drop("_asked")
