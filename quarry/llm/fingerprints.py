"""Winnowing fingerprints: a small set of k-gram hashes that shows shared passages.

Every ``k`` code points have a hash. Of each window of ``w`` neighbouring hashes the
smallest is kept, the rightmost one if several are equal, with its position. Two texts
that share a passage of ``k + w - 1`` code points therefore share a mark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.shingles import ODD, ODD_INVERSE, mixed, powers

GRAM, WINDOW = 10, 30
#: Documents of one stretch of neighbours, and the most stretches.
STRETCH_ROWS, MOST_STRETCHES = 500, 10_000
LOW_BITS = np.uint64(0xFFFFFFFF)
BEFORE_ALL = -(1 << 63)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (32 bits) and positions of a text's marks, from left to right.

    A text shorter than ``gram`` is one mark; an empty one has none.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(points)
    if not n:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    gram = min(gram, n)
    sums = np.concatenate(([np.uint64(0)], np.cumsum((points + np.uint64(1)) * powers(ODD, n)[:-1])))
    hashes = mixed((sums[gram:] - sums[:-gram]) * powers(ODD_INVERSE, n)[: n - gram + 1])
    # A hash above the distance from the end: of equal hashes the rightmost is smallest.
    least = (hashes & ~LOW_BITS) | (LOW_BITS - np.arange(len(hashes), dtype=np.uint64))
    window, size = min(window, len(least)), 1
    while 2 * size <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < window:
        least = np.minimum(least[: size - window], least[window - size :])
    kept = least[np.concatenate(([True], least[1:] != least[:-1]))]
    return (kept >> np.uint64(32)).astype(np.uint32), (LOW_BITS - (kept & LOW_BITS)).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared hashes, as a share of both texts' distinct hashes; 1 for two empty texts."""
    a, b = np.unique(a), np.unique(b)
    both = len(a) + len(b)
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / both if both else 1.0


def with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows in stretches of descending ids, each stretch followed by the row after it.

    Columns: ``stretch``, ``after`` (true for the row that belongs to the next stretch),
    ``doc_id`` and ``text``. The first row follows the last one. Rows of one id are
    ordered by text, and rows without an id come last.
    """
    rows = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(BEFORE_ALL)).alias("key"), F.col(doc_id).alias("doc_id"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    n = min(MOST_STRETCHES, rows.count() // STRETCH_ROWS + 1)
    cuts = rows.agg(F.percentile_approx("key", [k / n for k in range(1, n + 1)], 20 * n).alias("c")).first().c or []
    cuts = np.unique(np.array(cuts[:-1], np.int64))

    @F.pandas_udf("int")
    def stretch(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(), "left").astype(np.int32))

    # The highest id of every stretch stands after the stretch above it as well.
    tops = {r.s: r.top for r in rows.groupBy(stretch("key").alias("s")).agg(F.max("key").alias("top")).collect()}
    numbers = sorted(tops)
    above = {a: b for a, b in zip(numbers, numbers[1:] + numbers[:1])}
    highest = np.array([tops[a] for a in numbers], np.int64)

    @F.pandas_udf("array<int>")
    def places(keys: pd.Series) -> pd.Series:
        own, keys = np.searchsorted(cuts, keys.to_numpy(), "left"), keys.to_numpy()
        return pd.Series([[s, above[s]] if top else [s] for s, top in zip(own.tolist(), np.isin(keys, highest))])

    spread = rows.select("*", F.posexplode(places("key")).alias("copy", "stretch"))
    return (
        spread.repartition("stretch")
        .sortWithinPartitions("stretch", "copy", F.desc("key"), "text")
        .select("stretch", (F.col("copy") == 1).alias("after"), "doc_id", "text")
    )


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document, and the same text with its last third overwritten.

    The last third of the code points (rounded down) is replaced by the first ones of the
    next document in descending order of ids. Returns one row per document: ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint`` (eight hex
    digits per mark), ``near_edited`` and ``near_next`` (likeness to the edited text and
    to the next document) and ``positions`` of the document's marks. A null text counts
    as empty; a single document is its own next one.
    """
    rows = with_next(docs, doc_id, text)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            out = []
            for after, key, body in zip(batch["after"], batch["doc_id"], batch["text"]):
                marks = winnow(body)
                if held:
                    last_key, last, (hashes, positions) = held
                    third = len(last) // 3
                    edited = last[: len(last) - third] + body[:third]
                    other = winnow(edited)[0]
                    out.append((
                        last_key, len(last), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                        hashes.astype(">u4").tobytes().hex(), other.astype(">u4").tobytes().hex(),
                        likeness(hashes, other), likeness(hashes, marks[0]), positions,
                    ))
                held = None if after else (key, body, marks)
            yield pd.DataFrame(out, columns=[
                "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
                "positions"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(compare, f"""doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string,
        edited_fingerprint string, near_edited double, near_next double, positions array<long>""")
