"""How many spells of time run at once: the daily peak of each group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stable


def daily_peaks(spells: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """One row per ``group`` and day on which a spell starts: ``day``, ``peak`` and ``peak_at``.

    A spell runs from ``start`` up to, but not including, ``end``; those without both, or
    with an end that isn't later, don't count. ``peak`` is the largest number that run at one
    moment of the day, spells of earlier days included, and ``peak_at`` the first such moment.

    Starts and ends are summed to one change per moment before any ordering. Moments are put
    in order within a day only; what runs when a day begins comes from the changes of the
    days before, one row each. So a group of all rows is spread over its days.
    """
    changes = F.array(
        F.struct(F.col(start).alias("at"), F.lit(1).alias("change"), F.lit(0).alias("starts")),
        F.struct(F.col(end).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("starts")),
        # Midnight is a moment of the day even if nothing changes then.
        F.struct(F.date_trunc("day", start).cast(spells.schema[start].dataType).alias("at"), F.lit(0).alias("change"), F.lit(1).alias("starts")),
    )
    moments = stable(
        spells.where(F.col(end) > F.col(start)).select(F.col(group).alias("_group"), F.explode(changes).alias("c"))
        .groupBy("_group", F.col("c.at").alias("at")).agg(F.sum("c.change").alias("change"), F.max("c.starts").alias("starts"))
        .withColumn("day", F.to_date("at")), "moments")
    days = moments.groupBy(F.col("_group").alias("_of"), F.col("day").alias("_day")).agg(
        F.sum("change").alias("change"), F.max("starts").alias("starts"))
    before = Window.partitionBy("_of").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    begun = days.select("_of", "_day", "starts", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("begun")).where("starts = 1")
    so_far = Window.partitionBy("_group", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    peaks = moments.select("_group", "day", "at", F.sum("change").over(so_far).alias("more")).groupBy("_group", "day").agg(
        F.max("more").alias("more"), F.min_by("at", F.struct(-F.col("more"), "at")).alias("peak_at"))
    return peaks.join(begun, F.col("_group").eqNullSafe(F.col("_of")) & (F.col("day") == F.col("_day"))).select(
        F.col("_group").alias(group), "day", (F.col("begun") + F.col("more")).alias("peak"), "peak_at")
