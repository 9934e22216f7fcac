"""A hierarchical navigable small-world graph over unit vectors, in numpy.

Searches and insertions run for many vectors at once, step by step together.
"""

from __future__ import annotations

import numpy as np

LINKS = 32  # links of a node in each layer
BATCH = 256
NONE = -1


def _merge(ids: np.ndarray, sims: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` most similar entries of each row, best first."""
    order = np.argsort(-sims, axis=1, kind="stable")[:, :keep]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)


class SmallWorld:
    """Layers hold nested samples of the vectors, the last one all of them.

    ``beam`` is the number of candidates that a search keeps."""

    def __init__(self, x: np.ndarray, beam: int = 32):
        self.x = x.astype(np.float32)
        self.beam = beam
        rest, sizes = len(x), []
        while rest > 64:
            sizes.append(rest)
            rest //= LINKS // 2
        self.order = np.random.default_rng(0).permutation(len(x))
        self.top = self.order[:rest]
        self.layers: list[np.ndarray] = []
        for size in reversed(sizes):
            self._add_layer(self.order[:size])

    def _add_layer(self, nodes: np.ndarray) -> None:
        links = np.full((len(self.x), LINKS), NONE, np.int32)
        done = 0
        while done < len(nodes):
            new = nodes[done : done + min(BATCH, max(64, done))]
            q = self.x[new]
            # Vectors of one batch do not find each other in the graph yet.
            among = q @ q.T
            np.fill_diagonal(among, -np.inf)
            ids, sims = _merge(np.broadcast_to(new, among.shape), among, self.beam)
            if done:
                starts = self._descend(q, nodes[:done])
                found, near = self._walk(links, q, starts, self.beam)
                ids, sims = _merge(np.hstack([ids, found]), np.hstack([sims, near]), self.beam)
            links[new] = self._choose(ids, sims)
            self._link_back(links, new)
            done += len(new)
        self.layers.append(links)

    def _descend(self, q: np.ndarray, allowed: np.ndarray) -> np.ndarray:
        """Where to enter the next layer: the best vectors of the layers above."""
        top = self.top[np.isin(self.top, allowed)] if len(allowed) < len(self.top) else self.top
        ids, _ = _merge(np.broadcast_to(top, (len(q), len(top))), q @ self.x[top].T, 4)
        for links in self.layers:
            ids, _ = self._walk(links, q, ids, 8)
        return ids

    def _walk(self, links: np.ndarray, q: np.ndarray, starts: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Beam search in one layer from ``starts`` (one row per query)."""
        rows = np.arange(len(q))
        seen = np.zeros((len(q), len(self.x) + 1), bool)
        seen[:, NONE] = True
        ids = np.full((len(q), beam), NONE)
        sims = np.full((len(q), beam), -np.inf, np.float32)
        width = min(beam, starts.shape[1])
        ids[:, :width] = starts[:, :width]
        known = ids != NONE
        sims[known] = np.einsum("ij,ij->i", q[np.nonzero(known)[0]], self.x[ids[known]])
        ids, sims = _merge(ids, sims, beam)
        np.put_along_axis(seen, ids, True, 1)
        open_ = ids != NONE
        while True:
            active = np.flatnonzero(open_.any(axis=1))
            if not len(active):
                return ids, sims
            pick = open_[active].argmax(axis=1)
            open_[active, pick] = False
            near = links[ids[active, pick]]
            fresh = ~seen[active[:, None], near]
            seen[active[:, None], near] = True
            score = np.einsum("ij,ikj->ik", q[active], self.x[near])
            score[~fresh] = -np.inf
            all_sims = np.hstack([sims[active], score])
            order = np.argsort(-all_sims, axis=1, kind="stable")[:, :beam]
            sims[active] = np.take_along_axis(all_sims, order, 1)
            ids[active] = np.take_along_axis(np.hstack([ids[active], np.where(fresh, near, NONE)]), order, 1)
            open_[active] = np.take_along_axis(np.hstack([open_[active], fresh]), order, 1)

    def _choose(self, ids: np.ndarray, sims: np.ndarray) -> np.ndarray:
        """Links of a node: candidates that are closer to it than to any chosen one
        come first, so that close groups stay connected to the others."""
        x = self.x[ids]
        between = np.einsum("ikj,ilj->ikl", x, x)
        chosen = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            chosen[:, k] = ~((between[:, k] > sims[:, k, None]) & chosen).any(axis=1)
        found = np.isfinite(sims)
        rank = np.argsort(np.where(found, ~chosen, 2), axis=1, kind="stable")[:, :LINKS]
        links = np.take_along_axis(np.where(found, ids, NONE), rank, 1)
        return np.pad(links, ((0, 0), (0, LINKS - links.shape[1])), constant_values=NONE)

    def _link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        """Let the chosen neighbours link to the new nodes as well."""
        to = links[new]
        source = np.repeat(new, LINKS)[to.ravel() != NONE]
        target = to.ravel()[to.ravel() != NONE]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        for start in range(0, int(counts.max(initial=0)), LINKS):
            part = (place >= start) & (place < start + LINKS)
            touched, row = np.unique(target[part], return_inverse=True)
            added = np.full((len(touched), LINKS), NONE)
            added[row, place[part] - start] = source[part]
            held = links[touched]
            added[(added[:, :, None] == held[:, None, :]).any(axis=2)] = NONE
            ids = np.hstack([held, added])
            sims = np.einsum("ij,ikj->ik", self.x[touched], self.x[ids])
            sims[ids == NONE] = -np.inf
            ids, sims = _merge(ids, sims, LINKS * 3 // 2)
            full = np.isfinite(sims[:, LINKS])
            links[touched] = ids[:, :LINKS]
            links[touched[full]] = self._choose(ids[full], sims[full])

    def search(self, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, similarities) of the vectors found for each row of ``q``."""
        q = q.astype(np.float32)
        beam = min(self.beam, len(self.x))
        if not self.layers or beam == len(self.x):
            return _merge(np.broadcast_to(np.arange(len(self.x)), (len(q), len(self.x))), q @ self.x.T, beam)
        ids, _ = _merge(np.broadcast_to(self.top, (len(q), len(self.top))), q @ self.x[self.top].T, 4)
        for links in self.layers[:-1]:
            ids, _ = self._walk(links, q, ids, 8)
        return self._walk(self.layers[-1], q, ids, beam)

    def audit(self, recall: float, least: float, sample: int = 512) -> float:
        """Widen the beam until searches for sampled vectors reach one at least
        ``least`` similar, as they themselves are, this often."""
        rows = self.order[-sample:]
        while True:
            found = float((self.search(self.x[rows])[1][:, 0] >= least).mean())
            if found >= recall or self.beam >= len(self.x):
                return found
            self.beam *= 2

    def around(self, q: np.ndarray, found: np.ndarray, least: float) -> np.ndarray:
        """All vectors at least ``least`` similar to ``q`` that links lead to from
        ``found`` through vectors about as similar."""
        if not self.layers:
            return found
        seen = np.zeros(len(self.x) + 1, bool)
        seen[NONE] = True
        seen[found] = True
        hits, edge = [found], found
        while len(edge):
            near = np.unique(self.layers[-1][edge])
            near = near[~seen[near]]
            seen[near] = True
            edge = near[self.x[near] @ q >= least]
            hits.append(edge)
        return np.concatenate(hits)
