"""A hierarchical navigable small-world graph over unit vectors, in numpy.

Every vector is on the lowest level, and each level above holds a random sixteenth of the
one below. A search starts on top, follows links towards the query and goes down with the
best vectors found. Many searches run together, step by step, as array operations.
"""

from __future__ import annotations

import io

import numpy as np

LINKS = 12
SHARE_ABOVE = 16
FIRST = 64
#: Searches that run together.
TOGETHER = 2_000


class Graph:
    """Unit ``vectors`` and, per level, the links between them (-1 for none)."""

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray], sizes: list[int]):
        self.vectors, self.levels, self.sizes = vectors, levels, sizes

    @classmethod
    def build(cls, vectors: np.ndarray, beam: int = 32) -> Graph:
        """Add vectors in their order, in batches that search what is there already.

        The first vectors are on the most levels, so their order should be random.
        """
        vectors = np.ascontiguousarray(vectors, np.float32)
        sizes = [len(vectors)]
        while sizes[-1] > FIRST * SHARE_ABOVE:
            sizes.append(sizes[-1] // SHARE_ABOVE)
        graph = cls(vectors, [np.full((n, 2 * LINKS), -1, np.int32) for n in sizes], sizes)
        done = min(FIRST, len(vectors))
        for level in range(len(sizes)):
            graph._connect(np.arange(done), np.tile(np.arange(done), (done, 1)), level)
        while done < len(vectors):
            batch = np.arange(done, min(len(vectors), done + min(done, 4 * TOGETHER)))
            near = graph._descend(vectors[batch], beam, done)
            for level, n in enumerate(sizes):
                if batch[0] < n:
                    some = batch < n
                    found = near[level][some]
                    # Vectors of one batch see each other too, if they meet the same ones.
                    graph._connect(batch[some], found, level)
            done = batch[-1] + 1
        return graph

    def _connect(self, new: np.ndarray, near: np.ndarray, level: int) -> None:
        """Link each new vector to some of ``near`` that lie in different directions, and back."""
        groups = {}
        first = near[:, 0]
        order = np.argsort(first, kind="stable")
        for part in np.split(new[order], np.flatnonzero(np.diff(first[order])) + 1):
            for i, v in enumerate(part):
                groups[v] = part[max(0, i - 4) : i]
        mates = np.full((len(new), 4), -1)
        for row, v in enumerate(new):
            mates[row, : len(groups[v])] = groups[v]
        chosen = self._spread(new, np.concatenate((near, mates), axis=1), LINKS)
        links = self.levels[level]
        links[new, :LINKS] = chosen
        to, of = chosen.ravel(), np.repeat(new, LINKS)
        to, of = to[to >= 0], of[to >= 0]
        order = np.argsort(to, kind="stable")
        to, of = to[order], of[order]
        targets, starts, counts = np.unique(to, return_index=True, return_counts=True)
        for at in range(0, len(targets), TOGETHER):
            some, begin, n = (x[at : at + TOGETHER] for x in (targets, starts, counts))
            width = min(int(n.max()), 4 * LINKS)
            back = np.full((len(some), width), -1)
            for k in range(width):
                has = n > k
                # Of very many new links to one vector, some from the whole range are looked at.
                back[has, k] = of[begin[has] + k * np.maximum(1, n[has] // width)]
            links[some] = self._spread(some, np.concatenate((links[some], back), axis=1), 2 * LINKS)

    def _spread(self, of: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
        """Of the ``near`` vectors, the closest that aren't closer to one already taken.

        Places left over go to the closest of the others.
        """
        near = np.where(near == of[:, None], -1, near)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        likeness = np.einsum("qkd,qd->qk", self.vectors[near], self.vectors[of])
        likeness[near < 0] = -2
        order = np.argsort(-likeness, axis=1)[:, : 3 * LINKS]
        near, likeness = np.take_along_axis(near, order, 1), np.take_along_axis(likeness, order, 1)
        found = self.vectors[near]
        between = np.einsum("qkd,qjd->qkj", found, found)
        taken = np.zeros(near.shape, bool)
        for k in range(near.shape[1]):
            hidden = (taken[:, :k] & (between[:, k, :k] > likeness[:, k, None])).any(axis=1)
            taken[:, k] = ~hidden & (near[:, k] >= 0) & (taken.sum(axis=1) < most)
        order = np.argsort(~taken * 1 + (near < 0) * 2, axis=1, kind="stable")[:, :most]
        out = np.take_along_axis(near, order, 1)
        return np.pad(out, ((0, 0), (0, most - out.shape[1])), constant_values=-1)

    def _descend(self, queries: np.ndarray, beam: int, within: int) -> list[np.ndarray]:
        """For each level, the vectors found near the queries among the first ``within``."""
        parts = []
        for at in range(0, len(queries), TOGETHER):
            some = queries[at : at + TOGETHER]
            start = np.zeros((len(some), 1), np.int64)
            found: list[np.ndarray] = [start] * len(self.sizes)
            for level in reversed(range(len(self.sizes))):
                found[level], _ = self._walk(some, start, level, beam, min(within, self.sizes[level]))
                start = np.where(found[level][:, :4] < 0, 0, found[level][:, :4])
            parts.append(found)
        return [np.concatenate([p[level] for p in parts]) for level in range(len(self.sizes))]

    def _walk(self, queries, start, level, beam, within) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search on a level with a beam of the given width."""
        n, links = len(queries), self.levels[level]
        seen = np.zeros((n, within + 1), bool)
        seen[:, within] = True  # stands for no link
        ids = np.full((n, beam), -1)
        likeness = np.full((n, beam), -2, np.float32)
        opened = np.ones((n, beam), bool)
        fresh, active = start, np.arange(n)
        while len(active):
            # Look at what is new, without repetitions in a row.
            fresh = np.sort(np.where((fresh < 0) | (fresh >= within), within, fresh), axis=1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = within
            fresh = np.where(seen[active[:, None], fresh], within, fresh)
            seen[active[:, None], fresh] = True
            row, column = np.nonzero(fresh < within)
            near = np.full(fresh.shape, -2, np.float32)
            near[row, column] = np.einsum("kd,kd->k", self.vectors[fresh[row, column]], queries[active[row]])
            all_ids = np.concatenate((ids[active], np.where(fresh < within, fresh, -1)), axis=1)
            all_near = np.concatenate((likeness[active], near), axis=1)
            all_opened = np.concatenate((opened[active], fresh >= within), axis=1)
            order = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
            ids[active], likeness[active] = np.take_along_axis(all_ids, order, 1), np.take_along_axis(all_near, order, 1)
            now_opened = np.take_along_axis(all_opened, order, 1)
            # Open the two best that are still closed.
            closed = np.argsort(now_opened, axis=1, kind="stable")[:, :2]
            usable = ~np.take_along_axis(now_opened, closed, 1)
            np.put_along_axis(now_opened, closed, True, 1)
            opened[active] = now_opened
            more = usable.any(axis=1)
            chosen = np.take_along_axis(ids[active], closed, 1)
            fresh = np.where(usable[:, :, None], links[chosen], -1).reshape(len(active), -1)[more]
            active = active[more]
        return ids, likeness

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and vector with a dot product of ``least`` or more.

        Where all of a beam is that close there may be more, so the beam is doubled.
        """
        queries, pairs = np.ascontiguousarray(queries, np.float32), []
        waiting = np.arange(len(queries))
        while len(waiting):
            beam, wider = min(beam, len(self.vectors)), []
            together = max(1, min(TOGETHER, 20_000_000 // max(beam * 8, len(self.vectors))))
            for at in range(0, len(waiting), together):
                some = waiting[at : at + together]
                start = np.zeros((len(some), 1), np.int64)
                for level in reversed(range(1, len(self.sizes))):
                    found, _ = self._walk(queries[some], start, level, 8, self.sizes[level])
                    start = np.where(found[:, :4] < 0, 0, found[:, :4])
                ids, likeness = self._walk(queries[some], start, 0, beam, len(self.vectors))
                full = (likeness[:, -1] >= least) & (beam < len(self.vectors))
                wider.append(some[full])
                row, column = np.nonzero((likeness >= least) & ~full[:, None])
                pairs.append((some[row], ids[row, column]))
            waiting, beam = np.concatenate(wider), 2 * beam
        return tuple(np.concatenate(x) if pairs else np.zeros(0, int) for x in zip(*pairs)) if pairs else (
            np.zeros(0, int), np.zeros(0, int))

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, self.vectors, *self.levels)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Graph:
        with np.load(io.BytesIO(data)) as saved:
            vectors, *levels = (saved[name] for name in saved.files)
        return cls(vectors, levels, [len(x) for x in levels])
