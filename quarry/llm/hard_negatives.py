"""Mine hard negatives for embeddings: rows of other labels that score almost like a positive.

Candidates stand in blocks along a Hilbert curve through the space of their vectors, so a
block holds vectors that lie close together. With each block goes a zone map: the least and
greatest value of every dimension. Interval arithmetic turns it into bounds for the scores
of all its rows with an anchor. An anchor's positives set windows of scores, and only blocks
whose bounds reach into a window are read and scored; inside a task, blocks that can't
improve on what was found before are passed over too.

Scores are inner products of whole numbers: each component times ``SCALE``, rounded down.
Rows with a null label or vector, with null or non-finite components, or with another
number of components than the longest vector take no part. Equal scores are ordered by id.
Repeated rows count as often as they stand, but no row is a positive of its own id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stable

SCALE = 256
#: Rows of a block, at most; scores are ordered by score times this number, plus place.
BLOCK_ROWS = 2048
#: Anchors that are sent to all tasks together, about; more go in several rounds over the blocks.
ANCHORS_AT_ONCE = 50_000
#: Anchors that are scored together.
ANCHORS_A_STEP = 512
#: Cells along each dimension that the curve tells apart, as a power of two.
CURVE_BITS = 3
LARGEST_SCORE = 1 << 51
NONE = -(1 << 62)


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Places along the Hilbert curve of points with whole coordinates under ``2**bits``.

    Skilling's method: undo the turns of the curve from the coarsest level down, then
    read the bits of all coordinates, level by level, as a Gray code.
    """
    x = cells.astype(np.int64).T.copy()
    levels = [1 << b for b in range(bits - 1, 0, -1)]
    for level in levels:
        for i in range(len(x)):
            upper = (x[i] & level) != 0
            swapped = np.where(upper, 0, (x[0] ^ x[i]) & (level - 1))
            x[0] ^= np.where(upper, level - 1, swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros(x.shape[1], np.int64)
    for level in levels:
        turned ^= np.where(x[-1] & level, level - 1, 0)
    x ^= turned
    planes = np.concatenate([(x >> b) & 1 for b in range(bits - 1, -1, -1)])
    return [row.tobytes() for row in np.packbits(planes.T.astype(np.uint8), axis=1)]


def _whole(rows: DataFrame, vec_id: str, vector: str, label: str, anchor: Column) -> DataFrame:
    """Rows that take part, with whole components."""
    x = F.col(vector)
    read = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                       F.coalesce(anchor, F.lit(False)).alias("anchor"), x.alias("x"))
    sound = read.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("x") > 0) & F.forall(
        "x", lambda v: F.coalesce(F.abs(v.cast("double")) < math.inf, F.lit(False))))
    return sound.withColumn("x", F.transform("x", lambda v: F.floor(v.cast("double") * SCALE).cast("long")))


def write_blocks(rows: DataFrame) -> tuple[DataFrame, int]:
    """The candidates in blocks along the curve, with their zone maps, and the number of components."""
    size, most = rows.agg(F.max(F.size("x")), F.max(F.greatest(F.array_max("x"), -F.array_min("x")))).first()
    size, most = size or 1, max(1, most or 1)
    if size * most * most >= LARGEST_SCORE:
        raise ValueError(f"components up to {most / SCALE:g} are too large for exact scores")

    @F.pandas_udf("binary")
    def place(vectors: pd.Series) -> pd.Series:
        if vectors.empty:
            return pd.Series([], dtype=object)
        x = np.stack(vectors.to_numpy())
        return pd.Series(hilbert_keys(((x + most) << CURVE_BITS) // (2 * most + 1), CURVE_BITS))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for first in range(0, len(b), BLOCK_ROWS):
                # In order of their ids, so that the first of equal scores is the right one.
                part = b[first : first + BLOCK_ROWS].sort_values("id", kind="stable")
                x = np.stack(part["x"].to_numpy())
                yield pd.DataFrame({
                    "part": part["part"].iloc[:1].to_numpy(), "low": [x.min(0)], "high": [x.max(0)],
                    "ids": [part["id"].to_numpy(np.int64).tobytes()], "labels": [part["label"].to_numpy(np.int64).tobytes()],
                    "vectors": [x.astype(np.int32).tobytes()]})

    placed = rows.where(F.size("x") == size).withColumn("place", place("x"))
    ordered = placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    packed = ordered.select("id", "label", "x", F.spark_partition_id().alias("part")).mapInPandas(
        pack, "part int, low array<long>, high array<long>, ids binary, labels binary, vectors binary")
    return stable(packed, "candidate-blocks", partition_by=["part"]), size


@dataclass
class Anchors:
    """Some anchors with, after the first search, their positives' ids and scores (``NONE`` where there are fewer)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positives: np.ndarray | None = None
    scores: np.ndarray | None = None
    lowest: np.ndarray | None = None
    highest: np.ndarray | None = None

    def bounds(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest scores that vectors within a zone map can have with each anchor."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        return up @ low + down @ high, up @ high + down @ low

    def reached(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each anchor and window, whether a block with this zone map can have rows inside."""
        least, greatest = self.bounds(low, high)
        return (greatest[:, None] >= self.lowest) & (least[:, None] <= self.highest)


def _best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` greatest allowed scores of every row, and their ids; ``NONE`` fills up."""
    ranked = np.where(allowed, scores * BLOCK_ROWS + np.arange(len(ids))[::-1], NONE)
    if len(ids) > n:
        at = np.argpartition(ranked, len(ids) - n, axis=1)[:, len(ids) - n :]
    else:
        at = np.broadcast_to(np.arange(len(ids)), ranked.shape)
    found = np.take_along_axis(ranked, at, 1) != NONE
    return np.where(found, np.take_along_axis(scores, at, 1), NONE), np.where(found, ids[at], NONE)


class Found:
    """The best rows found so far for each of some searches."""

    def __init__(self, searches: int, n: int):
        self.n, self.scores, self.ids = n, np.full((searches, n), NONE), np.full((searches, n), NONE)

    def add(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.hstack((self.scores[at], scores)), np.hstack((self.ids[at], ids))
        order = np.lexsort((ids, -scores), axis=-1)[:, : self.n]
        self.scores[at], self.ids[at] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _blocks(batches: Iterator[pd.DataFrame], size: int) -> Iterator[tuple]:
    for batch in batches:
        for low, high, ids, labels, vectors in zip(*(batch[c] for c in ("low", "high", "ids", "labels", "vectors"))):
            yield (low.astype(float), high.astype(float), np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64),
                   np.frombuffer(vectors, np.int32).reshape(-1, size).astype(float))


def _scored(anchors: Anchors, wanted: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the wanted anchors, some at a time, and their scores with a block's rows."""
    places = np.flatnonzero(wanted)
    for first in range(0, len(places), ANCHORS_A_STEP):
        at = places[first : first + ANCHORS_A_STEP]
        yield at, (anchors.vectors[at] @ vectors.T).astype(np.int64)  # exact: under 2**53


def _search_positives(anchors: Anchors, blocks: Iterator[tuple], n: int) -> Iterator[pd.DataFrame]:
    found = Found(len(anchors.ids), n)
    for low, high, ids, labels, vectors in blocks:
        wanted = np.isin(anchors.labels, labels) & (anchors.bounds(low, high)[1] >= found.scores[:, -1])
        for at, scores in _scored(anchors, wanted, vectors):
            fits = (anchors.labels[at, None] == labels) & (anchors.ids[at, None] != ids)
            found.add(at, *_best(scores, fits, ids, n))
    at, k = np.nonzero(found.ids != NONE)
    yield pd.DataFrame({"anchor_id": anchors.ids[at], "id": found.ids[at, k], "score": found.scores[at, k]})


def _search_negatives(anchors: Anchors, blocks: Iterator[tuple], n: int) -> Iterator[pd.DataFrame]:
    n_windows = anchors.scores.shape[1]
    found = [Found(len(anchors.ids), n) for _ in range(n_windows)]
    for low, high, ids, labels, vectors in blocks:
        greatest = anchors.bounds(low, high)[1]
        reached = anchors.reached(low, high) & np.stack([greatest >= f.scores[:, -1] for f in found], axis=1)
        for at, scores in _scored(anchors, reached.any(axis=1), vectors):
            other = anchors.labels[at, None] != labels
            for k in range(n_windows):
                inside = (scores >= anchors.lowest[at, k, None]) & (scores <= anchors.highest[at, k, None])
                found[k].add(at, *_best(scores, other & inside, ids, n))
    for k, f in enumerate(found):
        at, i = np.nonzero(f.ids != NONE)
        yield pd.DataFrame({
            "anchor_id": anchors.ids[at], "positive_id": anchors.positives[at, k], "positive_score": anchors.scores[at, k],
            "id": f.ids[at, i], "score": f.scores[at, i]})


def _first(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The first ``n`` of what the tasks found for every search, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine(
    rows: DataFrame, anchor: Column, n_positives: int = 5, n_negatives: int = 10, percent: tuple[int, int] = (30, 90),
    vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """The hardest negatives of every anchor and each of its positives.

    ``anchor`` says which rows are anchors. Positives are the ``n_positives`` rows of the
    same label with the highest scores. Negatives have another label and a score within
    ``percent`` of the positive's; the first ``n_negatives`` are returned with their ``rank``.

    About ``ANCHORS_AT_ONCE`` anchors at a time are sent to all tasks, which read the
    blocks where they lie: vectors are shuffled once, to be put in order.
    """
    whole = _whole(rows, vec_id, vector, label, anchor)
    blocks, size = write_blocks(whole)
    chosen = stable(whole.where(F.col("anchor") & (F.size("x") == size)).dropDuplicates(["id"]), "anchors")
    rounds = math.ceil(chosen.count() / ANCHORS_AT_ONCE)
    context, out = rows.sparkSession.sparkContext, None

    def search(read: DataFrame, anchors: Anchors, find: Callable, n: int, schema: str) -> DataFrame:
        shared = context.broadcast(anchors)
        return read.select("low", "high", "ids", "labels", "vectors").mapInPandas(
            lambda batches: find(shared.value, _blocks(batches, size), n), schema)

    for k in range(rounds):
        part = chosen.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == k).select("id", "label", "x").toPandas()
        if part.empty:
            continue
        anchors = Anchors(part["id"].to_numpy(np.int64), part["label"].to_numpy(np.int64), np.stack(part["x"].to_numpy()).astype(float))
        near = search(blocks, anchors, _search_positives, n_positives, "anchor_id long, id long, score long")
        positives = _first(near, ["anchor_id"], n_positives).toPandas()
        # Of the same order as the anchors: their positives, and the windows these set.
        at = pd.Index(anchors.ids).get_indexer(positives["anchor_id"])
        anchors.positives, anchors.scores = (np.full((len(part), n_positives), NONE) for _ in range(2))
        anchors.positives[at, positives["rank"] - 1], anchors.scores[at, positives["rank"] - 1] = positives["id"], positives["score"]
        there, low, high = anchors.positives != NONE, *(np.where(anchors.scores > NONE, anchors.scores, 0) * p for p in percent)
        anchors.lowest, anchors.highest = np.where(there, -(-low // 100), 1), np.where(there, high // 100, 0)
        needed = search_parts(blocks, context.broadcast(anchors))
        found = search(blocks.where(F.col("part").isin(needed)), anchors, _search_negatives, n_negatives,
                       "anchor_id long, positive_id long, positive_score long, id long, score long")
        best = stable(_first(found, ["anchor_id", "positive_id"], n_negatives), "negatives")
        out = best if out is None else out.unionByName(best)
    if out is None:
        out = rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, positive_score long, id long, score long, rank int")
    return out.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def search_parts(blocks: DataFrame, anchors) -> list[int]:
    """The parts of the written blocks that windows of the (broadcast) anchors reach into, by their zone maps alone."""

    def reached(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            hit = [bool(anchors.value.reached(low.astype(float), high.astype(float)).any()) for low, high in zip(b["low"], b["high"])]
            yield b[["part"]][hit]

    return [r.part for r in blocks.select("part", "low", "high").mapInPandas(reached, "part int").distinct().collect()]
