"""Find near copies among documents by the overlap of their word shingles.

Every set of shingles gets a MinHash signature by circulant permutation: one permutation
spreads the shingles over a ring, and a second one, shifted by ``k`` places, gives
coordinate ``k``. Documents that agree in one band of coordinates are candidates, and
links are confirmed on the full sets.

Equal sets are one node. Within a bucket each member is first compared with the smallest
one. Most members of a large group are joined by that, so that only members of different
groups remain to be compared with each other; no pair within a group is looked at again.
More coordinates, of one bit each, rule out most of those pairs before their sets are
compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.shingles import chunks, mixed, shingle_sets
from quarry.session import stable

RING = 1 << 20
#: A pair with a similarity of 0.8 is missed by all bands with a chance of 0.0002, one
#: with 0.85 with a chance of 0.00001.
BANDS, BAND_ROWS = 20, 5
#: One-bit coordinates. A pair is ruled out if it differs in 4.5 standard deviations more
#: of them than a pair at the threshold would on average: a chance of 0.000004.
BITS, DEVIATIONS = 2048, 4.5
#: So many ids are sent to all tasks; with more, the documents go to the ids instead.
SENT_IDS = 2_000_000


def ring_values(coordinates: int, kind: type = np.uint32, shift: int = 0) -> np.ndarray:
    """Row ``i`` has the values that a shingle at place ``i`` gives all coordinates."""
    order = (np.random.default_rng(20).permutation(RING) >> shift).astype(kind)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate((order, order[: coordinates - 1])), coordinates)


def signatures(sets: np.ndarray, counts: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """The least value per coordinate of each set; sets are given one after another."""
    out = np.full((len(counts), ring.shape[1]), np.iinfo(ring.dtype).max, ring.dtype)
    places = (sets >> np.uint64(44)).astype(np.int64)
    ends = np.cumsum(counts)
    for i in np.flatnonzero(counts):
        for at in range(ends[i] - counts[i], ends[i], 2_000):
            np.minimum(out[i], ring[places[at : min(at + 2_000, ends[i])]].min(axis=0), out=out[i])
    return out


def band_keys(sets: np.ndarray, counts: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """A hash of each band of the sets' signatures."""
    salt = np.random.default_rng(21).integers(1, 1 << 63, BAND_ROWS).astype(np.uint64) | np.uint64(1)
    bands = signatures(sets, counts, ring).reshape(len(counts), BANDS, BAND_ROWS).astype(np.uint64)
    return mixed((bands * salt).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)


def sketches(docs: DataFrame, width: int, doc_id: str, text: str) -> DataFrame:
    """Per document: number of shingles, identity of the set, and a hash of each band."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ring = ring_values(BANDS * BAND_ROWS)
        for batch in batches:
            for first, part in chunks(batch["text"]):
                sets, counts = shingle_sets(part, width)
                of = np.repeat(np.arange(len(part)), counts)
                sums = np.zeros((2, len(part)), np.uint64)
                np.add.at(sums[0], of, mixed(sets + np.uint64(1)))
                np.add.at(sums[1], of, mixed(sets + np.uint64(2)))
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[first : first + len(part)].to_numpy(),
                    "n_shingles": counts.astype(np.int64),
                    "set_id": [a.tobytes() for a in np.ascontiguousarray(sums.T)],
                    "bands": list(band_keys(sets, counts, ring)),
                })

    read = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = read.schema["doc_id"].dataType.simpleString()
    return read.mapInPandas(sketch, f"doc_id {kind}, n_shingles long, set_id binary, bands array<long>")


def full_sets(docs: DataFrame, wanted: DataFrame, width: int, doc_id: str, text: str) -> DataFrame:
    """The ``shingles``, ``bands`` and one-bit coordinates (``bits``) of the documents ``wanted``."""
    ids = stable(wanted, "wanted")
    read = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    read = read.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, "doc_id", "left_semi")

    def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ring, bit_ring = ring_values(BANDS * BAND_ROWS), ring_values(BITS, np.uint16, 4)
        for batch in batches:
            for first, part in chunks(batch["text"]):
                sets, counts = shingle_sets(part, width)
                bits = np.packbits((signatures(sets, counts, bit_ring) & 1).astype(bool), axis=1).view(np.int64)
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[first : first + len(part)].to_numpy(),
                    "shingles": np.split(sets.astype(np.int64), np.cumsum(counts)[:-1]),
                    "bands": list(band_keys(sets, counts, ring)), "bits": list(bits),
                })

    kind = read.schema["doc_id"].dataType.simpleString()
    return stable(read.mapInPandas(full, f"doc_id {kind}, shingles array<long>, bands array<long>, bits array<long>"), "sets")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets overlap enough."""
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
    common = F.size(F.array_intersect("left", "right"))
    return both.where(100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b")


def candidates_between(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of a bucket that belong to different groups so far, each pair once.

    Members outside the largest group of their bucket are compared with all the others.
    """
    known = stable(
        members.join(groups, F.col("rep") == F.col("node"), "left")
        .select("bucket", "band", "rep", F.coalesce("component", "rep").alias("in_group")), "members")
    sizes = known.groupBy("bucket", "in_group").agg(F.count("*").alias("n"))
    largest = stable(
        sizes.groupBy("bucket").agg(F.max_by("in_group", F.struct("n", "in_group")).alias("main"), F.count("*").alias("groups"))
        .where("groups > 1").drop("groups"), "largest")
    details = sets.select(F.col("doc_id").alias("rep"), F.size("shingles").alias("size"), "bands", "bits")
    split = stable(known.join(largest, "bucket").join(details, "rep"), "split")
    one = split.where("in_group <> main").select(
        "bucket", "band", *(F.col(c).alias(f"{c}_1") for c in ("rep", "size", "bands", "bits", "in_group")))
    other = split.withColumn("is_main", F.col("in_group") == F.col("main")).drop("band", "main")
    near = 100 * F.least("size", "size_1") >= percent * F.greatest("size", "size_1")
    share = (1 - percent / 100) / 2
    most = int(BITS * share + DEVIATIONS * (BITS * share * (1 - share)) ** 0.5)
    differing = reduce(add, (F.bit_count(F.get("bits", F.lit(i)).bitwiseXOR(F.get("bits_1", F.lit(i)))) for i in range(BITS // 64)))
    first = F.array_position(F.zip_with("bands", "bands_1", lambda x, y: x == y), True) == F.col("band") + 1
    return one.join(other, "bucket").where(
        (F.col("in_group") != F.col("in_group_1")) & (F.col("is_main") | (F.col("rep") < F.col("rep_1")))
        & near & (differing <= most) & first
    ).select(F.least("rep", "rep_1").alias("a"), F.greatest("rep", "rep_1").alias("b")).distinct()


def near_texts(
    docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    Words are split at ASCII white space after A-Z is lower-cased. A text of fewer than
    ``width`` words is one shingle; a null, empty or blank text has none and is linked
    with nothing. Rows with the same id are one document. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id of the group) and ``kept``, one row
    per row of ``docs``; a row without an id is kept.
    """
    rows = stable(sketches(docs, width, doc_id, text), "sketches")
    nodes = stable(
        rows.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(
            F.min("doc_id").alias("rep"), F.count("*").alias("copies")), "nodes")
    firsts = rows.join(nodes, (rows.set_id == nodes.set_id) & (rows.doc_id == nodes.rep), "left_semi")
    entries = firsts.select(F.col("doc_id").alias("rep"), F.posexplode("bands").alias("band", "bucket"))
    shared = stable(
        entries.groupBy("bucket").agg(F.min("rep").alias("centre"), F.max("rep").alias("last"))
        .where("centre < last").drop("last"), "buckets")
    members = stable(entries.join(shared, "bucket"), "members")

    stars = members.where("rep <> centre").select(F.col("centre").alias("a"), F.col("rep").alias("b")).distinct()
    sets = full_sets(docs, members.select(F.col("rep").alias("doc_id")).distinct(), width, doc_id, text)
    groups = connected_components(confirmed(stars, sets, percent))
    rest = confirmed(candidates_between(members, groups, sets, percent), sets, percent)
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(rest))

    # Only sets with copies or links say anything that a document doesn't know itself.
    tops = stable(
        nodes.join(groups, F.col("rep") == F.col("node"), "left").where("copies > 1 or component is not null")
        .select(F.col("set_id").alias("of_set"), F.coalesce("component", "rep").alias("top")), "tops")
    found = rows.select("doc_id", "n_shingles", "set_id").join(
        tops, (F.col("set_id") == F.col("of_set")) & F.col("doc_id").isNotNull(), "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("top", "doc_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def one_of_each(docs: DataFrame, groups: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that :func:`near_texts` keeps, one for each id.

    Rows without an id stay. Only the ids to be dropped are matched with the documents,
    and only rows with repeated ids are compared with each other.
    """
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id").alias(doc_id)).distinct()
    repeated = stable(
        groups.where("kept and doc_id is not null").groupBy(F.col("doc_id").alias(doc_id)).count().where("count > 1")
        .select(doc_id), "repeated")
    rest = docs.join(dropped, doc_id, "left_anti")
    if repeated.isEmpty():
        return rest.select(docs.columns)
    once = rest.join(repeated, doc_id, "left_semi").dropDuplicates([doc_id])
    return rest.join(repeated, doc_id, "left_anti").unionByName(once).select(docs.columns)
