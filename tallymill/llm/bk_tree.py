"""An array-backed Burkhard-Keller tree (BK-tree) of 64-bit fingerprints, searched breadth-first."""

from typing import NamedTuple

import numpy as np

from tallymill.llm.texts import index_ranges, lengths_to_offsets

_BITS = 64
_QUERY_BATCH_SIZE = 512


class BkTree(NamedTuple):
    """A BK-tree stored in breadth-first order, with children sorted by distance to their parent.

    Bit d - 1 of a node's `edges` bitmask is set if it has a child at Hamming distance d.
    """

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> "BkTree":
        """Build a tree from the distinct values in a non-empty array of unsigned fingerprints."""
        # Shuffle because adjacent sorted values are similar and would produce a deep tree.
        pending = np.random.default_rng(0).permutation(np.unique(fingerprints))
        values = pending.copy()
        edges = np.zeros(len(pending), np.uint64)
        pending, parents, n_nodes = pending[1:], np.zeros(len(pending) - 1, np.int64), 1
        while len(pending):
            edge_keys = (
                parents * _BITS + np.bitwise_count(pending ^ values[parents]) - 1
            )
            new_edges, first_idx, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            values[n_nodes : n_nodes + len(new_edges)] = pending[first_idx]
            np.bitwise_or.at(
                edges, new_edges // _BITS, 1 << (new_edges % _BITS).astype(np.uint64)
            )
            pending = np.delete(pending, first_idx)
            parents = np.delete(n_nodes + inverse, first_idx)
            n_nodes += len(new_edges)
        return cls(values, edges)

    @classmethod
    def from_bytes(cls, data: bytes) -> "BkTree":
        return cls(*np.frombuffer(data, "<u8").reshape(2, -1))

    def to_bytes(self) -> bytes:
        return np.stack(self).astype("<u8").tobytes()

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of all pairs within Hamming distance `radius`.

        By the triangle inequality, only edges d - `radius` through d + `radius` need to be
        traversed from a node at distance d.
        """
        first_child = 1 + lengths_to_offsets(np.bitwise_count(self.edges))
        distances = range(_BITS + 1)
        below_min_masks = np.array(
            [(1 << max(d - radius - 1, 0)) - 1 for d in distances], np.uint64
        )
        up_to_max_masks = np.array(
            [(1 << min(d + radius, _BITS)) - 1 for d in distances], np.uint64
        )
        in_range_masks = up_to_max_masks & ~below_min_masks

        matches = [np.empty((2, 0), np.int64)]
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_idx = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries)))
            nodes = np.zeros_like(query_idx)
            while len(nodes):
                distance = np.bitwise_count(queries[query_idx] ^ self.values[nodes])
                hits = np.flatnonzero(distance <= radius)
                matches.append(np.stack([query_idx[hits], nodes[hits]]))
                edges = self.edges[nodes]
                n_skipped = np.bitwise_count(edges & below_min_masks[distance])
                n_to_visit = np.bitwise_count(edges & in_range_masks[distance])
                nodes = index_ranges(first_child[nodes] + n_skipped, n_to_visit)
                query_idx = np.repeat(query_idx, n_to_visit)
        return tuple(np.concatenate(matches, axis=1))
