"""Group embedding vectors that point almost the same way.

Equal vectors are one node. The nodes are dealt into shards, and each shard gets a
navigable small-world graph. Every node then searches every shard, block by block. Found
pairs are checked in double precision, and linked nodes are joined to components.

Near copies are rare, so a few queries may show nothing of how well a shard is searched.
Each shard is therefore tried with slightly changed copies of its own vectors, and its beam is
widened until they find their originals. Each block also checks its own searches: some of its
queries are compared with the whole shard, and if pairs are missing, the block searches again
with a wider beam.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import as_trees, connected_components
from quarry.llm.small_world import Graph
from quarry.session import stable

#: Nodes of a shard and queries of a block, at most; there are ``LEAST_SHARDS`` at least.
SHARD_ROWS, LEAST_SHARDS = 50_000, 8
BEAM = 24
#: Queries of each block that are audited, and the share of their pairs that must be found.
AUDITED, RECALL = 100, 0.99
#: Changed copies that a shard is tried with; the same share must find their originals.
PROBES = 2_000


def unit(raw: np.ndarray) -> np.ndarray:
    raw = raw.astype(np.float64)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def changed_copies(vectors: np.ndarray, cosine: float, seed: int = 3) -> np.ndarray:
    """A unit vector in a random direction from each of some unit vectors, at the given cosine."""
    aside = np.random.default_rng(seed).normal(size=vectors.shape)
    aside -= np.einsum("kd,kd->k", aside, vectors)[:, None] * vectors
    aside /= np.maximum(1e-9, np.linalg.norm(aside, axis=1, keepdims=True))
    return cosine * vectors + np.sqrt(max(0.0, 1 - cosine**2)) * aside


def sufficient_beam(graph: Graph, least: float) -> int:
    """The beam with which changed copies of the graph's vectors, just near enough, find their originals."""
    beam, picked = BEAM, np.unique(np.linspace(0, len(graph.vectors) - 1, PROBES).astype(int))
    probes = changed_copies(graph.vectors[picked].astype(float), min(1.0, least + 0.01 * (1 - least)))
    while beam < len(graph.vectors):
        row, column = graph.within(probes, least, beam)
        if np.count_nonzero(picked[row] == column) >= RECALL * len(picked):
            break
        beam *= 2
    return beam


def build_shard(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """The graph of one shard's nodes and the beam it needs, with their ids, copies and own vectors."""
    rows = rows.sort_values("order")
    raw = np.array(rows["vector"].tolist(), np.float32)
    graph = Graph.build(unit(raw))
    return pd.DataFrame({
        "dims": [rows["dims"].iloc[0]], "shard": [rows["shard"].iloc[0]], "graph": [graph.to_bytes()],
        "beam": [sufficient_beam(graph, least)],
        "reps": [rows["rep"].to_numpy()], "copies": [rows["copies"].to_numpy()], "raw": [raw.tobytes()],
    })


def audited_pairs(graph: Graph, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs found, with the beam widened until the audit finds few enough missing."""
    picked = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))
    wanted = queries[picked].astype(np.float32) @ graph.vectors.T >= least
    while True:
        row, column = graph.within(queries, least, beam)
        found = np.zeros(len(queries), int)
        np.add.at(found, row, 1)
        if beam >= len(graph.vectors) or found[picked].sum() >= RECALL * wanted.sum():
            return row, column
        beam *= 4


def near_vectors(
    vectors: DataFrame, least: float = 0.9, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """Link vectors with a cosine of ``least`` or more.

    Returns a row per row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable) and ``kept`` (it is its own component).
    Vectors that are null, empty or zero, or hold a null, NaN or infinite value, link with
    nothing, as do rows without an id and vectors of different lengths.
    """
    read = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<float>").alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0), F.lit(False))
    same = F.concat_ws(" ", F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"), F.size("vector"))
    rows = stable(read.withColumn("same", F.when(usable, same)), "vectors")
    nodes = stable(
        rows.where("same is not null").groupBy("same").agg(
            F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
        .withColumn("dims", F.size("vector")), "vector-nodes")
    n = nodes.count()
    blocks = -(-n // SHARD_ROWS) or 1
    shards = max(LEAST_SHARDS, blocks)
    id_type = nodes.schema["rep"].dataType.simpleString()

    order = F.xxhash64(F.lit("order"), "rep")
    graphs = stable(
        nodes.select("rep", "copies", "vector", "dims", order.alias("order"), F.pmod(order, F.lit(shards)).alias("shard"))
        .groupBy("dims", "shard").applyInPandas(
            lambda rows: build_shard(rows, least - 1e-5),
            f"dims int, shard long, graph binary, beam long, reps array<{id_type}>, copies array<long>, raw binary"), "graphs")

    def search(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"a": queries["rep"].iloc[:0], "b": queries["rep"].iloc[:0], "n": np.zeros(0, np.int64)})]
        if len(queries) and len(index):
            shard = index.iloc[0]
            reps, copies = np.asarray(shard["reps"]), np.asarray(shard["copies"])
            own, raw = queries["rep"].to_numpy(), np.array(queries["vector"].tolist(), np.float32)
            others = np.frombuffer(shard["raw"], np.float32).reshape(len(reps), -1)
            asked = unit(raw)
            row, column = audited_pairs(Graph.from_bytes(shard["graph"]), asked, least - 1e-5, int(shard["beam"]))
            sure = np.zeros(len(row), bool)
            for at in range(0, len(row), 100_000):
                part = slice(at, at + 100_000)
                sure[part] = np.einsum("kd,kd->k", asked[row[part]], unit(others[column[part]])) >= least - 1e-12
            sure &= own[row] != reps[column]
            row, column = row[sure], column[sure]
            links = np.bincount(row, copies[column], len(own)).astype(np.int64)
            some = np.flatnonzero(links)
            out.append(pd.DataFrame({"a": own[some], "b": own[some], "n": links[some]}))
            trees = as_trees(pd.DataFrame({"a": own[row], "b": reps[column]}))
            out.append(trees.assign(n=np.int64(0)))
        return pd.concat(out)

    key = ("dims", "block", "shard")
    asking = nodes.select("rep", "vector", "dims", F.pmod(order, F.lit(blocks * 7)).alias("of")).select(
        "rep", "vector", "dims", F.expr("of div 7").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))
    asked = graphs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    # A row with equal ends counts links; the others join components.
    found = stable(
        asking.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(search, f"a {id_type}, b {id_type}, n long"),
        "vector-links")
    counts = found.groupBy(F.col("a").alias("linked")).agg(F.sum("n").alias("links"))
    groups = connected_components(found.select("a", "b"))
    known = stable(
        nodes.drop("vector").join(counts, F.col("rep") == F.col("linked"), "left")
        .join(groups, F.col("rep") == F.col("node"), "left")
        .where("copies > 1 or links > 0 or component is not null")
        .select(F.col("same").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("component", "rep").alias("top")), "vector-groups")
    return rows.drop("vector").join(known, F.col("same") == F.col("of"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("top", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("top", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
