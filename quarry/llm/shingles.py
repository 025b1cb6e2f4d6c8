"""Word shingles of texts as numpy arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

#: Bytes of text that are hashed together.
CHUNK_BYTES = 1 << 20
ODD = 0x9E3779B97F4A7C15
ODD_INVERSE = pow(ODD, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits look random (two multiply-shift steps)."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def chunks(texts: Sequence[str | None], lower: bool = True) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as UTF-8, some at a time, with the first one's place. ``lower`` changes A-Z."""
    part, size, first = [], 0, 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        part.append(data.lower() if lower else data)
        size += len(part[-1])
        if size >= CHUNK_BYTES:
            yield first, part
            part, size, first = [], 0, i + 1
    if part:
        yield first, part


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(size, np.uint64(base)))))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n``, modulo 2**64."""
    return _powers(base, max(CHUNK_BYTES + (1 << 18), 1 << n.bit_length()))[: n + 1]


def word_hashes(part: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word (split at ASCII white space), and the number of words per text."""
    data = np.frombuffer(b" ".join([*part, b""]), np.uint8)
    gap = _SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gap, [True])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    # The hash of a word is a polynomial in its bytes: a difference of running sums, moved
    # back by the power that belongs to its start.
    sums = np.concatenate(([np.uint64(0)], np.cumsum((data + np.uint64(1)) * powers(ODD, len(data))[:-1])))
    back = powers(ODD_INVERSE, len(data))[starts]
    hashes = mixed((sums[ends] - sums[starts]) * back + (ends - starts).astype(np.uint64))
    borders = np.cumsum([len(t) + 1 for t in part])
    return hashes, np.diff(np.searchsorted(starts, borders), prepend=0)


def shingle_sets(part: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` words, sorted within each text, and their numbers.

    A text with fewer words is one shingle; one without words has none.
    """
    words, counts = word_hashes(part)
    ends = np.cumsum(counts)
    n = len(words)
    rolled = np.zeros(n, np.uint64)
    left = np.repeat(ends, counts) - np.arange(n)  # words from here to the text's end
    for k in range(width):
        use = left > k
        nxt = np.zeros(n, np.uint64)
        nxt[: n - k] = words[k:]
        rolled = np.where(use, mixed(rolled + nxt + np.uint64(k + 1)), rolled)
    keep = (left >= width) | ((np.repeat(counts, counts) < width) & (left == np.repeat(counts, counts)))
    of = np.repeat(np.arange(len(part)), counts)[keep]
    rolled = rolled[keep]
    order = np.lexsort((rolled, of))
    rolled, of = rolled[order], of[order]
    first = np.ones(len(of), bool)
    first[1:] = (rolled[1:] != rolled[:-1]) | (of[1:] != of[:-1])
    return rolled[first], np.bincount(of[first], minlength=len(part))
