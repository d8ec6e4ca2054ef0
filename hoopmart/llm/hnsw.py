"""A hierarchical navigable small-world (HNSW) graph over the unit vectors of one shard.

Based on Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using
Hierarchical Navigable Small World Graphs" (2018). Searches and insertions run in batches that
advance in lockstep, so they can be vectorized with NumPy.
"""

from dataclasses import dataclass

import numpy as np

from hoopmart.llm.arrays import find_equal_runs, concat_ranges

DEGREE = 32
NO_NODE = -1

_LEVEL_RATIO = 16
_BUILD_BEAM = 48
_BATCH_SIZE = 256
# A beam entry packs distance bits, node id and an expanded flag into an int that sorts by distance.
_EXPANDED_FLAG = 1
_EMPTY_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Hnsw:
    """An HNSW index, where `layers[level][node]` is a node's adjacency list.

    The `vectors` must be in random order: each layer holds the first sixteenth of the nodes of
    the layer below, and node 0 is the entry point.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Hnsw":
        """Build the index, inserting vectors in batches that are small relative to the graph."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * _LEVEL_RATIO:
            layer_sizes.append(layer_sizes[-1] // _LEVEL_RATIO)
        graph = cls(
            vectors,
            [np.full((size, DEGREE), NO_NODE, np.int32) for size in layer_sizes],
        )
        n_inserted = 1
        for top_level, size in reversed(list(enumerate(layer_sizes))):
            while n_inserted < size:
                stop = min(
                    size, n_inserted + _BATCH_SIZE, n_inserted + n_inserted // 4 + 1
                )
                graph._insert(np.arange(n_inserted, stop), top_level)
                n_inserted = stop
        return graph

    def within(
        self, queries: np.ndarray, min_cosine: float, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of beam search results that reach `min_cosine`."""
        matches = [np.empty((2, 0), int)]
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            nodes = np.zeros((len(batch), 1), int)
            for level in reversed(range(len(self.layers))):
                nodes, cosines = self._search(
                    level, batch, nodes[:, 0], 1 if level else beam_width
                )
            rows, columns = np.nonzero(cosines >= min_cosine)
            matches.append(np.stack([start + rows, nodes[rows, columns]]))
        return tuple(np.concatenate(matches, axis=1))

    def cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each query's cosine similarity to the nodes in its row, or -inf for `NO_NODE`."""
        cosines = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, np.float32(-np.inf), cosines)

    def _search(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam search one layer until all candidates are expanded. Results are nearest first."""
        adjacency, rows = self.layers[level], np.arange(len(queries))
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[:, NO_NODE + 1] = True

        def visit_and_encode(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            distances = (
                (2 - self.cosines(queries[rows], nodes)).view(np.int32).astype(int)
            )
            flat_indices = rows[:, None] * visited.shape[1] + nodes + 1
            is_visited = visited.take(flat_indices)
            visited.put(flat_indices, True)
            return np.where(is_visited, _EMPTY_ENTRY, distances << 32 | nodes << 1)

        beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        beams[:, :1] = visit_and_encode(rows, entry_points[:, None])
        while len(rows := rows[(beams[rows] & _EXPANDED_FLAG == 0).any(axis=1)]):
            nearest = (beams[rows] & _EXPANDED_FLAG).argmin(axis=1)
            beams[rows, nearest] |= _EXPANDED_FLAG
            candidates = visit_and_encode(
                rows, adjacency[_decode_node_ids(beams[rows, nearest])]
            )
            beams[rows] = np.sort(np.hstack([beams[rows], candidates]), axis=1)[
                :, :beam_width
            ]
        nodes = np.where(beams == _EMPTY_ENTRY, NO_NODE, _decode_node_ids(beams))
        distances = (beams >> 32).astype(np.int32).view(np.float32)
        return nodes, np.where(beams == _EMPTY_ENTRY, -np.inf, 2 - distances)

    def _insert(self, new_nodes: np.ndarray, top_level: int) -> None:
        nodes = np.zeros((len(new_nodes), 1), int)
        for level in reversed(range(len(self.layers))):
            beam_width = _BUILD_BEAM if level <= top_level else 1
            nodes, cosines = self._search(
                level, self.vectors[new_nodes], nodes[:, 0], beam_width
            )
            if level <= top_level:
                neighbours = self._diverse(nodes, cosines, DEGREE // 2)
                self.layers[level][new_nodes, : neighbours.shape[1]] = neighbours
                self._link_back(self.layers[level], new_nodes, neighbours)

    def _diverse(
        self, nodes: np.ndarray, cosines: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select up to `max_neighbours` nodes, skipping any closer to a selected node than the query.

        `nodes` must be sorted nearest first. This preserves edges leaving a near-duplicate cluster.
        """
        vectors = self.vectors.take(nodes, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        is_selected = nodes != NO_NODE
        for i in range(nodes.shape[1] - 1):
            is_selected[:, i + 1 :] &= ~(
                dominates[:, i, i + 1 :] & is_selected[:, i, None]
            )
        selected_indices = np.argsort(~is_selected, axis=1, kind="stable")[
            :, :max_neighbours
        ]
        return np.take_along_axis(
            np.where(is_selected, nodes, NO_NODE), selected_indices, axis=1
        )

    def _link_back(
        self, adjacency: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges to the new nodes, and prune adjacency lists that exceed `DEGREE`."""
        rows, columns = np.nonzero(neighbours != NO_NODE)
        order = np.argsort(neighbours[rows, columns], kind="stable")
        targets = neighbours[rows, columns][order]
        sources = new_nodes[rows[order]]
        starts, counts = find_equal_runs(targets)
        targets = targets[starts]
        counts = counts.clip(max=DEGREE)
        adj_lists = np.pad(
            adjacency[targets], ((0, 0), (0, counts.max())), constant_values=NO_NODE
        )
        free_slots = concat_ranges((adj_lists != NO_NODE).sum(axis=1), counts)
        adj_lists[np.repeat(np.arange(len(targets)), counts), free_slots] = sources[
            concat_ranges(starts, counts)
        ]
        overflow_rows = np.flatnonzero(adj_lists[:, DEGREE] != NO_NODE)
        for start in range(0, len(overflow_rows), _BATCH_SIZE):
            batch = overflow_rows[start : start + _BATCH_SIZE]
            cosines = self.cosines(self.vectors[targets[batch]], adj_lists[batch])
            nearest = np.argsort(-cosines, axis=1)
            ranked = (
                np.take_along_axis(array, nearest, axis=1)
                for array in (adj_lists[batch], cosines)
            )
            adj_lists[batch, :DEGREE] = self._diverse(*ranked, DEGREE)
        adjacency[targets] = adj_lists[:, :DEGREE]


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1
