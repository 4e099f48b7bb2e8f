"""Hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) for inner-product search on one shard.

Nodes are numbered from the highest level down, so each layer is a prefix of the nodes and node 0 is the entry point.
Each layer is a flat array with a fixed number of neighbour slots per node. Searches run in batches so that NumPy can
vectorize each step.
"""

import math
from dataclasses import dataclass

import numpy as np

from tripmart.llm.arrays import concat_ranges, run_starts

EMPTY_SLOT = -1

_INSERT_BATCH_SIZE = 256


@dataclass(frozen=True)
class Graph:
    """HNSW graph with node ``vectors`` and per-layer adjacency arrays in ``layers``, base layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build a graph from randomly ordered vectors, with ``degree`` links per node (doubled in the base layer)."""
        levels = range(int(math.log(len(vectors), degree)) + 1)
        shapes = [
            (max(len(vectors) // degree**level, 1), degree if level else 2 * degree)
            for level in levels
        ]
        graph = cls(
            _scale_to_float32(vectors),
            [np.full(shape, EMPTY_SLOT, np.int32) for shape in shapes],
        )
        num_inserted = 1
        while num_inserted < len(vectors):
            batch = np.arange(
                num_inserted,
                min(num_inserted + min(num_inserted, _INSERT_BATCH_SIZE), len(vectors)),
            )
            graph._insert(batch, beam)
            num_inserted += len(batch)
        return graph

    @classmethod
    def from_flat(
        cls,
        vectors: np.ndarray,
        neighbours: np.ndarray,
        slot_counts: np.ndarray,
        degree: int,
    ) -> "Graph":
        """Reconstruct a graph from the output of ``flat``."""
        starts = np.cumsum(slot_counts) - slot_counts
        layers = []
        offset = 0
        while size := np.count_nonzero(slot_counts > offset):
            width = degree if layers else 2 * degree
            layers.append(neighbours[starts[:size, None] + offset + np.arange(width)])
            offset += width
        return cls(_scale_to_float32(vectors), layers)

    def flat(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all neighbour slots, ordered by node and then by level, and the slot count of each node."""
        node_ids = np.concatenate(
            [np.repeat(np.arange(len(layer)), layer.shape[1]) for layer in self.layers]
        )
        slots = np.concatenate([layer.ravel() for layer in self.layers])
        return slots[np.argsort(node_ids, kind="stable")], np.bincount(node_ids)

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest neighbours per query, unordered and padded with ``EMPTY_SLOT``."""
        queries = _scale_to_float32(
            queries / np.abs(queries).max(axis=1, keepdims=True)
        )
        nodes = np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            nodes = self._search_layer(queries, nodes, level, beam if level == 0 else 1)
        return nodes

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.where(
            nodes == EMPTY_SLOT,
            -np.inf,
            (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0],
        )

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam: int
    ) -> np.ndarray:
        """Run beam search, expanding each query's best unexpanded node until its top ``beam`` are all expanded."""
        layer = self.layers[level]
        active = np.arange(len(queries))
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, beam - entry_points.shape[1])),
            constant_values=EMPTY_SLOT,
        )
        scores = self._similarities(queries, nodes)
        unexpanded = scores.copy()
        # The extra last column is a sentinel indexed by EMPTY_SLOT (-1).
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[active[:, None], nodes] = visited[:, EMPTY_SLOT] = True
        while len(active):
            best = unexpanded[active].argmax(axis=1)
            unexpanded[active, best] = -np.inf
            neighbours = layer[nodes[active, best]]
            neighbours[visited[active[:, None], neighbours]] = EMPTY_SLOT
            visited[active[:, None], neighbours] = True
            neighbour_scores = self._similarities(queries[active], neighbours)
            merged = np.hstack((scores[active], neighbour_scores))
            top_k = (
                np.argpartition(merged, -beam, axis=1)[:, -beam:]
                + np.arange(len(active))[:, None] * merged.shape[1]
            )
            scores[active] = merged.take(top_k)
            nodes[active] = np.hstack((nodes[active], neighbours)).take(top_k)
            unexpanded[active] = frontier_scores = np.hstack(
                (unexpanded[active], neighbour_scores)
            ).take(top_k)
            active = active[frontier_scores.max(axis=1) > -np.inf]
        return nodes

    def _insert(self, batch: np.ndarray, beam: int) -> None:
        """Link new nodes bidirectionally. Nodes in the same batch aren't reachable yet, so compare them pairwise."""
        entry_points = np.zeros((len(batch), 1), np.int32)
        for level, layer in reversed(list(enumerate(self.layers))):
            nodes = batch[batch < len(layer)]
            entry_points = self._search_layer(
                self.vectors[batch], entry_points, level, beam if len(nodes) else 1
            )
            if len(nodes):
                peer_scores = self.vectors[nodes] @ self.vectors[nodes].T
                np.fill_diagonal(peer_scores, -np.inf)
                peers = nodes[
                    np.argsort(-peer_scores, axis=1)[
                        :, : min(layer.shape[1] // 2, len(nodes) - 1)
                    ]
                ]
                layer[nodes] = self._select(
                    nodes,
                    np.hstack((entry_points[: len(nodes)], peers)),
                    layer.shape[1],
                )
                self._link_back(layer, nodes)

    def _link_back(self, layer: np.ndarray, sources: np.ndarray) -> None:
        """Add reverse links from the first half of each new node's neighbours, then prune their adjacency lists."""
        neighbours = layer[sources, : layer.shape[1] // 2]
        is_linked = (layer[neighbours] == sources[:, None, None]).any(axis=2)
        rows, columns = np.nonzero((neighbours != EMPTY_SLOT) & ~is_linked)
        order = np.argsort(neighbours[rows, columns], kind="stable")
        targets = neighbours[rows, columns][order]
        candidates = sources[rows][order]
        while len(targets):
            starts = run_starts(targets)
            counts = np.minimum(
                np.diff(starts, append=len(targets)), layer.shape[1] // 2
            )
            batch_indices = concat_ranges(starts, counts)
            new_links = np.full((len(starts), counts.max()), EMPTY_SLOT)
            new_links[np.arange(counts.max()) < counts[:, None]] = candidates[
                batch_indices
            ]
            nodes = targets[starts]
            layer[nodes] = self._select(
                nodes, np.hstack((layer[nodes], new_links)), layer.shape[1]
            )
            targets = np.delete(targets, batch_indices)
            candidates = np.delete(candidates, batch_indices)

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int
    ) -> np.ndarray:
        """Select diverse neighbours, preferring candidates no closer to a selected neighbour than to the node."""
        candidates = np.pad(
            candidates,
            ((0, 0), (0, max(degree - candidates.shape[1], 0))),
            constant_values=EMPTY_SLOT,
        )
        scores = self._similarities(self.vectors[nodes], candidates)
        order = np.argsort(-scores, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        vectors = self.vectors.take(candidates, axis=0)
        is_closer_to_node = (
            vectors @ np.ascontiguousarray(vectors.transpose(0, 2, 1))
            <= scores[:, None, :]
        )
        is_diverse = candidates != EMPTY_SLOT
        for rank in range(candidates.shape[1] - 1):
            is_diverse[:, rank + 1 :] &= (
                is_closer_to_node[:, rank, rank + 1 :] | ~is_diverse[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(~is_diverse, axis=1, kind="stable")[:, :degree], 1
        )


def _scale_to_float32(vectors: np.ndarray) -> np.ndarray:
    """Scale all vectors by one factor to prevent overflow in inner products. Nearest-neighbour order is unchanged."""
    return (vectors / np.abs(vectors).max()).astype(np.float32)
