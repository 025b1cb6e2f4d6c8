"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stable

#: Links that one task joins into trees at a time.
LINKS_AT_ONCE = 200_000


def as_trees(links: pd.DataFrame) -> pd.DataFrame:
    """The same components with one link per node: each node and the smallest one it reaches."""
    root: dict = {}

    def find(x):
        while (up := root.setdefault(x, x)) != x:
            root[x] = root[up]
            x = up
        return x

    for a, b in zip(links["a"].tolist(), links["b"].tolist()):
        a, b = find(a), find(b)
        if a != b:
            root[max(a, b)] = min(a, b)
    found = [(x, top) for x in root if (top := find(x)) != x]
    return pd.DataFrame(found, columns=["a", "b"]).astype(links.dtypes.to_dict())


def _trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= LINKS_AT_ONCE:
            yield as_trees(pd.concat(held))
            held = []
    if held:
        yield as_trees(pd.concat(held))


def _to_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of each node to its smallest one."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not upward:
        both = both.where("b < a")
    least = stable(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("low")), "least")
    joined = both.join(least, F.col("a") == F.col("node"))
    if upward:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every linked node
    that isn't the smallest itself.

    ``links`` has columns ``a`` and ``b`` of one type; nulls link nothing. Every task
    first turns its links into trees. Then neighbours are linked to the smallest node
    around, by turns upwards and downwards, until all trees are stars.
    """
    links = links.select("a", "b").where("a <> b")
    now = stable(links.mapInPandas(_trees, links.schema), "links")
    while True:
        up = stable(_to_smallest(now, upward=True), "links")
        after = stable(_to_smallest(up, upward=False), "links")
        # Stars: no node is both linked to a smaller one and linked to by a larger one.
        middle = after.select("a").join(after.select("b"), F.col("a") == F.col("b"), "left_semi")
        split = after.groupBy("a").count().where("count > 1")
        if middle.isEmpty() and split.isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("component"))
        now = after
