"""Vectorized BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

The children of a node are keyed by their Hamming distance to it. By the triangle inequality, a
query at distance d from a node can have matches within a radius r only under the children keyed
d - r to d + r, so the search prunes all other subtrees.

Each tree is stored as two level-order arrays, so it fits in a DataFrame row: the fingerprints, and
a bitmask per node in which bit k - 1 is set if the node has a child at distance k.
"""

from collections.abc import Iterator

import numpy as np

from carelake.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    chunk_by_size,
)

_KEY_MASKS_BY_DISTANCE = np.array(
    [2**distance - 1 for distance in range(65)], np.uint64
)
_MAX_VISITS_PER_BATCH = 2**20


class Forest:
    """Non-empty BK-trees of the given sizes, concatenated into flat arrays."""

    def __init__(self, nodes: np.ndarray, edges: np.ndarray, sizes: np.ndarray):
        self.nodes = nodes
        self.edges = edges
        self.sizes = sizes

    @classmethod
    def plant(cls, fingerprints: np.ndarray, sizes: np.ndarray) -> "Forest":
        """Build one tree per sequence of distinct fingerprints, level by level across all trees."""
        tree_ids = parent_indices(sizes)
        edges = np.zeros(len(fingerprints), np.uint64)
        levels = [sizes_to_offsets(sizes)[:-1]]
        pending = np.delete(np.arange(len(fingerprints)), levels[0])
        parents = tree_ids[pending]
        while len(pending):
            level = levels[-1]
            distances = np.bitwise_count(
                fingerprints[pending] ^ fingerprints[level[parents]]
            )
            new_edges, first_indices, parents = np.unique(
                parents * 64 + distances - 1, return_index=True, return_inverse=True
            )
            edge_bits = np.uint64(1) << (new_edges % 64).astype(np.uint64)
            np.bitwise_or.at(edges, level[new_edges // 64], edge_bits)
            levels.append(pending[first_indices])
            pending = np.delete(pending, first_indices)
            parents = np.delete(parents, first_indices)
        order = np.concatenate(levels)
        order = order[np.argsort(tree_ids[order], kind="stable")]
        return cls(fingerprints[order], edges[order], sizes)

    def visits(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Search each query's tree, yielding (query index, node index, distance) arrays.

        Every visited node is yielded, which is a superset of the nodes within `radius`.
        """
        roots = sizes_to_offsets(self.sizes)[:-1]
        first_child = (
            sizes_to_offsets(np.bitwise_count(self.edges))[:-1]
            + parent_indices(self.sizes)
            + 1
        )
        for batch in chunk_by_size(self.sizes[tree_ids], _MAX_VISITS_PER_BATCH):
            query_ids = np.arange(batch.start, batch.stop)
            node_ids = roots[tree_ids[batch]]
            while len(query_ids):
                distances = np.bitwise_count(
                    queries[query_ids] ^ self.nodes[node_ids]
                ).astype(np.int64)
                yield query_ids, node_ids, distances
                num_below_range = self._children_up_to(node_ids, distances - radius - 1)
                num_in_range = (
                    self._children_up_to(node_ids, distances + radius) - num_below_range
                )
                query_ids = np.repeat(query_ids, num_in_range)
                node_ids = concat_ranges(
                    first_child[node_ids] + num_below_range, num_in_range
                )

    def _children_up_to(
        self, node_ids: np.ndarray, max_distances: np.ndarray
    ) -> np.ndarray:
        masks = _KEY_MASKS_BY_DISTANCE.take(max_distances, mode="clip")
        return np.bitwise_count(self.edges[node_ids] & masks).astype(np.int64)
