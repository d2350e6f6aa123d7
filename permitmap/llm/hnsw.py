"""Hierarchical navigable small-world graphs in numpy, searched many queries at a time.

Vectors have length 1, so a dot product is their cosine. They are taken in random
order, and each level of the hierarchy is a prefix of that order, sixteen times as
long as the one above. The top level is small enough to compare with directly; on
every other one a beam search starts from the best vector of the level above.
"""

from __future__ import annotations

import numpy as np

LEVEL_FACTOR = 16
TOP = 256
LINKS = 12
BUILD_BEAM = 40
BATCH = 512
# Candidates expanded per query and step.
WIDTH = 4


def diverse(sims: np.ndarray, ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """``most`` neighbours per row: first those closer to the row's vector than to any
    neighbour chosen before, then the best of the others; -1 fills what is left."""
    if ids.shape[1] < most:
        lacking = ((0, 0), (0, most - ids.shape[1]))
        sims, ids = np.pad(sims, lacking, constant_values=-np.inf), np.pad(ids, lacking, constant_values=-1)
    order = np.argsort(-sims, 1, kind="stable")
    sims, ids = np.take_along_axis(sims, order, 1), np.take_along_axis(ids, order, 1)
    found = vectors[np.maximum(ids, 0)]
    mutual = found @ found.transpose(0, 2, 1)
    chosen = np.zeros(ids.shape, bool)
    for k in range(ids.shape[1]):
        blocked = (chosen[:, :k] & (mutual[:, k, :k] > sims[:, k, None])).any(1)
        chosen[:, k] = (ids[:, k] >= 0) & np.isfinite(sims[:, k]) & ~blocked & (chosen.sum(1) < most)
    first = np.argsort(~chosen, 1, kind="stable")[:, :most]
    return np.where(np.isfinite(np.take_along_axis(sims, first, 1)), np.take_along_axis(ids, first, 1), -1)


class Level:
    """One graph over the first ``size`` vectors."""

    def __init__(self, vectors: np.ndarray, size: int):
        self.vectors, self.size = vectors, size
        self.links = np.full((size, 2 * LINKS), -1, np.int32)

    def search(self, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """``(sims, ids)`` of the ``beam`` best vectors found per query, unordered."""
        rows = np.arange(len(queries))[:, None]
        ids = np.full((len(queries), beam), -1, np.int64)
        sims = np.full(ids.shape, -np.inf, np.float32)
        closed = np.zeros(ids.shape, bool)
        ids[:, 0], sims[:, 0] = entries, np.einsum("qd,qd->q", queries, self.vectors[entries])
        seen = np.zeros((len(queries), self.size + 1), bool)
        seen[rows[:, 0], entries] = True
        width = min(WIDTH, beam)
        while True:
            waiting = np.where(closed, -np.inf, sims)
            best = np.argpartition(-waiting, width - 1, 1)[:, :width] if width < beam else np.broadcast_to(np.arange(beam), ids.shape)
            live = np.take_along_axis(waiting, best, 1) > -np.inf
            if not live.any():
                return sims, ids
            active = live.any(1)
            np.put_along_axis(closed, best, True, 1)
            near = np.where(live[:, :, None], self.links[np.maximum(np.take_along_axis(ids, best, 1), 0)], -1).reshape(len(queries), -1)[active]
            near = np.sort(near, 1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[rows[active], near]] = -1
            seen[rows[active], near] = True
            found = np.einsum("qnd,qd->qn", self.vectors[np.maximum(near, 0)], queries[active])
            found[near < 0] = -np.inf
            all_sims, all_ids = np.hstack([sims[active], found]), np.hstack([ids[active], near])
            all_closed = np.hstack([closed[active], near < 0])
            top = np.argpartition(-all_sims, beam - 1, 1)[:, :beam]
            sims[active], ids[active], closed[active] = (np.take_along_axis(x, top, 1) for x in (all_sims, all_ids, all_closed))

    def insert(self, start: int, end: int, entries: np.ndarray | None) -> None:
        """Link vectors ``start`` to ``end`` with each other and with earlier ones."""
        new = self.vectors[start:end]
        mates = new @ new.T
        np.fill_diagonal(mates, -np.inf)
        near = min(BUILD_BEAM, len(new) - 1)
        top = np.argpartition(-mates, near - 1, 1)[:, :near] if near > 0 else np.empty((len(new), 0), int)
        sims, ids = np.take_along_axis(mates, top, 1), top + start
        if start:
            found, places = self.search(new, entries, BUILD_BEAM)
            sims, ids = np.hstack([found, sims]), np.hstack([places, ids])
        self.links[start:end, :LINKS] = chosen = diverse(sims, ids, self.vectors, LINKS)
        source, slot = np.nonzero(chosen >= 0)
        target, source = chosen[source, slot], source + start
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        names, first, counts = np.unique(target, return_index=True, return_counts=True)
        counts = np.minimum(counts, BUILD_BEAM)
        incoming = np.full((len(names), counts.max(initial=0)), -1)
        for k in range(incoming.shape[1]):
            has = counts > k
            incoming[has, k] = source[first[has] + k]
        both = np.hstack([self.links[names], incoming])
        both[:, 2 * LINKS:][(both[:, 2 * LINKS:, None] == both[:, None, :2 * LINKS]).any(2)] = -1
        for at in range(0, len(names), BATCH):
            part, who = both[at:at + BATCH], names[at:at + BATCH]
            sims = np.einsum("qnd,qd->qn", self.vectors[np.maximum(part, 0)], self.vectors[who])
            sims[part < 0] = -np.inf
            self.links[who] = diverse(sims, part, self.vectors, 2 * LINKS)


class Index:
    """A hierarchy of graphs over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, seed: int = 1):
        self.order = np.random.default_rng(seed).permutation(len(vectors))
        self.vectors = np.ascontiguousarray(vectors[self.order], np.float32)
        self.levels: list[Level] = []
        sizes = [len(vectors)]
        while sizes[0] > TOP:
            sizes.insert(0, max(TOP, sizes[0] // LEVEL_FACTOR))
        self.top = min(TOP, len(vectors))
        for size in sizes[1:]:
            level, at = Level(self.vectors, size), 0
            while at < size:
                end = min(size, at + min(BATCH, max(LINKS, at)))
                level.insert(at, end, self._enter(self.vectors[at:end], at) if at else None)
                at = end
            self.levels.append(level)

    def _enter(self, queries: np.ndarray, limit: int) -> np.ndarray:
        """The best vector per query, of the first ``limit``, that the finished levels know."""
        top = min(self.top, limit)
        best = (queries @ self.vectors[:top].T).argmax(1)
        for level in self.levels if self.levels and limit >= self.levels[-1].size else []:
            sims, ids = level.search(queries, best, WIDTH)
            best = ids[np.arange(len(ids)), sims.argmax(1)]
        return best

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """``(sims, rows)`` found per query, -1 where there are fewer than ``beam``."""
        if not self.levels:
            sims = queries @ self.vectors.T
            return sims, np.broadcast_to(self.order, sims.shape)
        *upper, last = self.levels
        best = (queries @ self.vectors[:self.top].T).argmax(1)
        for level in upper:
            sims, ids = level.search(queries, best, WIDTH)
            best = ids[np.arange(len(ids)), sims.argmax(1)]
        sims, ids = last.search(queries, best, min(beam, last.size))
        return sims, np.where(ids >= 0, self.order[ids], -1)

    def audited_beam(self, cosine: float, recall: float = 0.99, sample: int = 256, start: int = 8, seed: int = 2,
                     widest: int = 256) -> int:
        """The narrowest beam (doubling from ``start``) that passes an audit: vectors of the
        index, turned away until their cosine is just ``cosine``, must find their origin. If
        none up to ``widest`` does, the next one is returned without an audit."""
        random = np.random.default_rng(seed)
        picked = random.choice(len(self.vectors), min(sample, len(self.vectors)), replace=False)
        origin = self.vectors[picked]
        away = random.standard_normal(origin.shape).astype(np.float32)
        away -= np.einsum("qd,qd->q", away, origin)[:, None] * origin
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
        queries = cosine * origin + np.float32(np.sqrt(1 - cosine * cosine)) * away
        beam = start
        while beam < len(self.vectors) and beam <= widest:
            sims, rows = self.search(queries, beam)
            # Another vector may be as near to the query as its origin, with copies around.
            found = (rows == self.order[picked][:, None]).any(1) | (sims.min(1) >= cosine)
            if found.mean() >= recall:
                break
            beam *= 2
        return beam
