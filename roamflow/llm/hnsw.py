"""Hierarchical navigable small-world graph over unit vectors, searched for many queries at once.

Every step of a search looks at the neighbours of the best open candidates of all queries
together, so the work is a few large numpy operations instead of a walk for each query.
"""

from __future__ import annotations

import numpy as np

# Candidates that a query opens in one step.
OPENED = 4
# Queries that step together; bounds the memory for marks of visited nodes.
TOGETHER = 1024


class Graph:
    """Nearness is the inner product.  ``layers[0]`` holds all nodes, higher layers ever fewer.

    A layer is an array (node, neighbour) with -1 where a node has fewer neighbours.
    """

    def __init__(self, vectors: np.ndarray, degree: int = 16, beam: int = 48, seed: int = 5):
        self.vectors = np.ascontiguousarray(vectors, dtype=np.float32)
        count = len(vectors)
        rng = np.random.default_rng(seed)
        heights = np.floor(-np.log(1 - rng.random(count)) / np.log(degree)).astype(int)
        order = np.argsort(-heights, kind="stable")
        self.top = order[:1]
        self.layers: list[np.ndarray] = []
        for height in range(int(heights.max()), -1, -1) if count else ():
            self.layers.insert(0, np.full((count, degree * (2 if height == 0 else 1)), -1, dtype=np.int32))
            members = order[heights[order] >= height]
            higher = int((heights > height).sum())
            done = 1
            while done < len(members):  # each batch may double the layer
                new = members[done:min(2 * done, done + TOGETHER, higher if done < higher else len(members))]
                # Nodes of the layer above are not in this one yet, so they can't lead to it.
                entries = self._descend(self.vectors[new], 1 if done >= higher else len(self.layers))
                found, near = self._walk(0, self.vectors[new], entries, beam)
                self._connect(new, found, near)
                done += len(new)

    @classmethod
    def load(cls, vectors: np.ndarray, top: np.ndarray, layers: list[np.ndarray]) -> Graph:
        graph = cls.__new__(cls)
        graph.vectors, graph.top, graph.layers = np.ascontiguousarray(vectors, dtype=np.float32), top, layers
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes found for each query, nearest first; -1 where there are fewer."""
        queries = np.ascontiguousarray(queries, dtype=np.float32)
        parts = [self._walk(0, q, self._descend(q, 1), beam) for q in np.split(queries, range(TOGETHER, len(queries), TOGETHER))]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _descend(self, queries: np.ndarray, lowest: int) -> np.ndarray:
        entries = np.broadcast_to(self.top, (len(queries), 1))
        for layer in range(len(self.layers) - 1, lowest - 1, -1):
            entries = self._walk(layer, queries, entries, OPENED)[0][:, :1]
        return entries

    def _walk(self, layer: int, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search in one layer with the best ``beam`` candidates of each query kept."""
        neighbours = self.layers[layer]
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), dtype=bool)
        seen[:, -1] = True  # stands for no neighbour
        nodes = np.full((len(queries), beam), -1, dtype=np.int32)
        near = np.full((len(queries), beam), -np.inf, dtype=np.float32)
        closed = np.ones((len(queries), beam), dtype=bool)
        nodes[:, :1], closed[:, 0] = entries, False
        near[:, 0] = np.einsum("qd,qd->q", queries, self.vectors[entries[:, 0]])
        seen[rows, entries] = True
        while True:
            best = np.argsort(np.where(closed, np.inf, -near), axis=1)[:, :OPENED]
            opened = np.where(closed[rows, best], -1, nodes[rows, best])
            active = np.flatnonzero(opened[:, 0] >= 0)
            if not len(active):
                break
            closed[rows, best] = True
            at, opened = active[:, None], opened[active]
            more = np.where(opened[:, :, None] >= 0, neighbours[opened], -1).reshape(len(active), -1)
            more = np.sort(more, axis=1)
            more[:, 1:][more[:, 1:] == more[:, :-1]] = -1
            more[seen[at, more]] = -1
            seen[at, more] = True
            closeness = np.where(more >= 0, np.einsum("qd,qnd->qn", queries[active], self.vectors[more]), -np.inf)
            all_nodes = np.concatenate([nodes[active], more], axis=1)
            all_near = np.concatenate([near[active], closeness], axis=1)
            all_closed = np.concatenate([closed[active], more < 0], axis=1)
            keep = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            line = np.arange(len(active))[:, None]
            nodes[active], near[active], closed[active] = all_nodes[line, keep], all_near[line, keep], all_closed[line, keep]
        order = np.argsort(-near, axis=1, kind="stable")
        return nodes[rows, order], near[rows, order]

    def _choose(self, found: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
        """Up to ``degree`` neighbours each from candidates, nearest first.

        One that is nearer to a chosen neighbour than to the node itself only fills free places.
        """
        around = self.vectors[found]
        between = np.einsum("ncd,nkd->nck", around, around)
        chosen = np.zeros(found.shape, dtype=bool)
        for i in range(found.shape[1]):
            hidden = (chosen[:, :i] & (between[:, i, :i] > near[:, i, None])).any(axis=1)
            chosen[:, i] = ~hidden & (found[:, i] >= 0)
        order = np.argsort(np.where(found < 0, 2, ~chosen), axis=1, kind="stable")[:, :degree]
        best = np.take_along_axis(found, order, axis=1)
        return np.pad(best, ((0, 0), (0, degree - best.shape[1])), constant_values=-1)

    def _connect(self, new: np.ndarray, found: np.ndarray, near: np.ndarray) -> None:
        """Link new nodes of the lowest layer to chosen candidates and back."""
        layer = self.layers[0]
        degree = layer.shape[1]
        layer[new] = self._choose(found, near, degree)
        node, other = np.repeat(new, degree), layer[new].ravel()
        node, other = node[other >= 0], other[other >= 0]
        closeness = np.einsum("nd,nd->n", self.vectors[node], self.vectors[other])
        order = np.lexsort([-closeness, other])
        node, other = node[order], other[order]
        targets, first, which = np.unique(other, return_index=True, return_inverse=True)
        place = np.arange(len(other)) - first[which]
        offered = np.full((len(targets), degree), -1, dtype=np.int32)
        offered[which[place < degree], place[place < degree]] = node[place < degree]
        both = np.concatenate([layer[targets], offered], axis=1)
        closeness = np.where(both >= 0, np.einsum("nd,ncd->nc", self.vectors[targets], self.vectors[both]), -np.inf)
        order = np.argsort(-closeness, axis=1, kind="stable")
        layer[targets] = self._choose(np.take_along_axis(both, order, axis=1), np.take_along_axis(closeness, order, axis=1), degree)
