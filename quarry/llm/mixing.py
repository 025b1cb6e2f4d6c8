"""Interleave the documents of several sources so that every stretch of the result
holds each source in its target share.

The documents of a source are cut into blocks of equal size. Pfair scheduling gives
block ``j`` (from 0) of a source with share ``w`` the release time ``floor(j / w)`` and
the deadline ``ceil((j + 1) / w)``; the released block with the earliest deadline takes
the next slot. All deadlines are then met, so after any number of slots a source is less
than one block away from its target.

With shares in whole parts the schedule repeats after as many slots as there are parts.
One period is planned ahead, and a document finds its slot from its block number alone.
When a source runs out, a new period is planned for those that are left, in proportion
to their shares: every document gets a slot.

Sources too small for a share in whole parts stand together in the schedule, however many
they are. Each still has its own weight: a document's turn comes when its source, growing
with its weight, reaches it, and the small sources' documents are read in order of their
turns. As these sources run out, their common share falls.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import cell_totals, cells_for, running_totals
from quarry.session import stable

#: Characters of a block.
BLOCK_SIZE = 100_000
#: Parts that the shares of all sources are given in.
PARTS = 1_000
#: Sources scheduled by themselves, at most: those with at least this fraction of the mixture.
MAX_SOURCES = 100

RUN_SCHEMA = "run_group int, first_block long, blocks long, start long, period int, places array<int>"


def period_order(shares: list[int]) -> list[int]:
    """Which source takes each slot of one period, by earliest deadline first."""
    total = sum(shares)
    waiting = [(0, i, 0) for i in range(len(shares))]
    ready: list[tuple[int, int, int]] = []
    order = []
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            _, i, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * total // shares[i]), i, block))
        _, i, block = heapq.heappop(ready)
        order.append(i)
        heapq.heappush(waiting, ((block + 1) * total // shares[i], i, block + 1))
    return order


def plan_runs(blocks: list[int], shares: list[int], later: Sequence[tuple[int, int]] = ()) -> list[tuple]:
    """Rows of ``RUN_SCHEMA``: where the blocks of each source go until one runs out.

    ``later`` holds more blocks of the last source, and the share it has during them.
    """
    left, shares, later = list(blocks), list(shares), list(later)
    done, start, runs = [0] * len(blocks), 0, []
    while True:
        while later and not left[-1]:
            left[-1], shares[-1] = later.pop(0)
        if not (active := [i for i, n in enumerate(left) if n]):
            return runs
        order = period_order([shares[i] for i in active])
        places: dict[int, list[int]] = {i: [] for i in active}
        for slot, k in enumerate(order):
            places[active[k]].append(slot)
        last = {i: divmod(left[i] - 1, len(p)) for i, p in places.items()}
        length = min(full * len(order) + places[i][part] + 1 for i, (full, part) in last.items())
        for i, p in places.items():
            full, part = divmod(length, len(order))
            if taken := full * len(p) + bisect_left(p, part):
                runs.append((i, done[i], taken, start, len(order), p))
                done[i] += taken
                left[i] -= taken
        start += length


def smoothed_shares(
    docs: DataFrame, power: float = 0.5, parts: int = PARTS, text: str = "text", source: str = "source"
) -> dict[str | None, int]:
    """Shares in proportion to each source's characters to the given power.

    A power of 1 keeps the sources as they are and 0 makes them equal. Sources are named if
    they have a ``MAX_SOURCES``-th of the whole; None stands for all others together, and
    for documents without a source.
    """
    weights = stable(
        docs.groupBy(F.col(source).cast("string").alias("name"))
        .agg(F.pow(F.sum(F.length(F.coalesce(F.col(text), F.lit(""))) + 1), F.lit(power)).alias("weight")),
        "source-weights")
    total = weights.agg(F.sum("weight")).first()[0] or 0.0
    named = weights.where(F.col("name").isNotNull() & (F.col("weight") * MAX_SOURCES >= total)).collect()
    shares: dict[str | None, int] = {r.name: max(1, round(parts * r.weight / total)) for r in named}
    rest = total - sum(r.weight for r in named)
    return shares | ({None: max(1, round(parts * rest / total))} if rest > 1e-9 * total else {})


def rest_stages(sources: DataFrame, power: float) -> list[tuple[float, float, float]]:
    """How many sources together grow until the last has run out.

    ``sources`` has the ``whole`` size of each. Every stage is a time, the characters read
    by then, and the characters read per unit of time since the stage before.
    """
    weight, life = F.pow("whole", F.lit(power)), F.pow("whole", F.lit(1 - power))
    # Sources that last about equally long end in one stage, so there are few, whatever the number of sources.
    ends = (
        sources.groupBy(F.floor(4 * F.log2(life)).alias("step"))
        .agg(F.max(life).alias("time"), F.sum(weight).alias("weight"), F.sum("whole").alias("size"))
        .orderBy("step").collect()
    )
    stages, time, read, ended = [], 0.0, 0.0, 0
    for i, r in enumerate(ends):
        ended += r["size"]
        now = ended + r.time * sum(x.weight for x in ends[i + 1 :])
        stages.append((r.time, now, (now - read) / (r.time - time)))
        time, read = r.time, now
    return stages


def by_turns(
    rows: DataFrame, totals: DataFrame, stages: list[tuple[float, float, float]], power: float, cells: int
) -> DataFrame:
    """Set ``turn``, by which the documents of many sources are read, and ``cell``, which rises with it."""
    # A document's turn is anywhere in its own stretch, or all sources would begin at once.
    inside = F.pmod(F.xxhash64(F.lit("turn"), "key"), F.lit(1_000_003)) / 1_000_003
    timed = running_totals(rows, totals, "of", "size", "cell", [F.col("key")], "ahead", "whole").withColumn(
        "turn", (F.col("ahead") + inside * F.col("size")) / F.pow("whole", F.lit(power)))
    begins = [0.0, *(time for time, _, _ in stages)]
    read = " + ".join(
        f"{rate!r}D * greatest(0D, least(turn, {time!r}D) - {begin!r}D)" for begin, (time, _, rate) in zip(begins, stages))
    cell = F.least(F.floor(F.expr(read) * (cells / stages[-1][1])), F.lit(cells - 1))
    return timed.withColumn("cell", cell.cast("long")).select(*rows.columns)


def mix_sources(
    docs: DataFrame,
    shares: Mapping[str | None, int],
    rest_share: int = 1,
    block_size: int = BLOCK_SIZE,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    power: float = 0.5,
) -> DataFrame:
    """Give every document its place in the mixture.

    ``shares`` maps a source to its parts. All other sources, and the documents without one,
    share the parts of None, or else ``rest_share``, in proportion to their characters to the
    given power. Returns ``row`` (the document with all its columns), ``source``, ``size``
    (characters, 1 at least), ``block``, ``slot`` and ``before`` (characters that stand before
    the document in its source, or in all sources that aren't named). The mixture is
    read in order of ``slot`` and ``before``. Null or empty texts count as one character,
    repeated rows take a place each, and no documents give no rows.
    """
    rest_share, names = shares.get(None, rest_share), sorted(name for name in shares if name is not None)
    if len(names) > MAX_SOURCES or any(n < 1 for n in [*shares.values(), rest_share]):
        raise ValueError(f"up to {MAX_SOURCES} sources with one part or more each are allowed")
    spark, rest = docs.sparkSession, len(names)
    known = spark.createDataFrame([(name, i) for i, name in enumerate(names)], "name string, number int")
    cells = cells_for(docs.count())
    rows = (
        docs.select(
            F.struct("*").alias("row"),
            F.col(source).cast("string").alias("source"),
            F.greatest(F.length(F.coalesce(F.col(text), F.lit(""))), F.lit(1)).cast("long").alias("size"),
            F.xxhash64(F.lit("mix"), F.col(doc_id), F.col(text)).alias("key"),
        )
        .join(F.broadcast(known), F.col("source") == F.col("name"), "left")
        .select("row", "size", "key", "source", F.coalesce("number", F.lit(rest)).alias("group"),
                F.pmod("key", F.lit(cells)).alias("cell"), F.lit(0.0).alias("turn"),
                # Equal for documents without a source, and different from every name.
                F.when(F.col("number").isNull(), F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).alias("of"))
    )
    totals = stable(rows.groupBy("group", "of", "cell").agg(F.sum("size").alias("_total")), "mix-totals")
    blocks, later = [0] * (rest + 1), []
    for r in totals.groupBy("group").agg(F.sum("_total").alias("n")).collect():
        blocks[r.group] = -(-r.n // block_size)
    if blocks[rest]:
        others = totals.where(F.col("group") == rest)
        stages = rest_stages(others.groupBy("of").agg(F.sum("_total").alias("whole")), power)
        turns = by_turns(rows.where(F.col("group") == rest), others.drop("group"), stages, power, cells)
        rows = rows.where(F.col("group") < rest).union(turns)
        totals = totals.where(F.col("group") < rest).drop("of").union(
            stable(cell_totals(turns, "group", "size", "cell"), "rest-totals"))
        planned, end, blocks[rest] = 0, blocks[rest], 0
        for _, read, rate in stages:
            until, share = min(end, math.ceil(read / block_size)), max(1, round(rest_share * rate / stages[0][2]))
            # Every change of shares begins a new period, so equal ones are joined.
            so_far = later.pop()[0] if later and later[-1][1] == share else 0
            later.append((so_far + until - planned, share))
            planned = until
    runs = spark.createDataFrame(plan_runs(blocks, [*(shares[n] for n in names), rest_share], later), RUN_SCHEMA)
    placed = running_totals(rows, totals, "group", "size", "cell", [F.col("turn"), F.col("key")], "before").withColumn(
        "block", F.expr(f"before div {block_size}"))
    here = (F.col("group") == F.col("run_group")) & (F.col("block") >= F.col("first_block")) & (
        F.col("block") < F.col("first_block") + F.col("blocks"))
    nth, each = F.col("block") - F.col("first_block"), F.size("places")
    slot = F.col("start") + F.floor(nth / each) * F.col("period") + F.get("places", (nth % each).cast("int"))
    # The runs are at most one per source and phase, whatever the number of documents.
    return placed.join(F.broadcast(runs), here).select("row", "source", "size", "block", slot.alias("slot"), "before")


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The documents with their own columns, written in the order of the mixture."""
    return mixed.repartitionByRange("slot", "before").sortWithinPartitions("slot", "before").select("row.*")
