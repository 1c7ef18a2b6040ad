"""A hierarchical index for Hamming distance search over fingerprints in Gray code order (Tang et al., 2015)."""

from collections.abc import Iterator

import numpy as np

_FANOUT = 4
_PAIR_BATCH_SIZE = 1 << 16


class GrayIndex:
    """A tree over contiguous ranges of fingerprints, which share many bits when adjacent in Gray code order.

    Each node stores the bits common to its range as a mask and a pattern, excluding bits already covered by an
    ancestor. The partial distances along a path therefore sum to the query's exact Hamming distance at the leaf.
    """

    def __init__(self, fingerprints: np.ndarray):
        """Build the index from unsigned 64-bit ``fingerprints``, which must be sorted by Gray rank."""
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        set_in_all = set_in_any = fingerprints
        while len(set_in_all) > _FANOUT:
            starts = np.arange(0, len(set_in_all), _FANOUT)
            patterns = set_in_all
            masks = ~(set_in_all ^ set_in_any)
            set_in_all = np.bitwise_and.reduceat(set_in_all, starts)
            set_in_any = np.bitwise_or.reduceat(set_in_any, starts)
            parent_varying_bits = np.repeat(set_in_all ^ set_in_any, _FANOUT)[
                : len(masks)
            ]
            self._levels.insert(0, (masks & parent_varying_bits, patterns))
        self._levels.insert(0, (~(set_in_all ^ set_in_any), set_in_all))

    def search(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (query, indexed fingerprint) pairs within Hamming distance ``max_distance``, in batches."""
        stack = [
            (
                0,
                queries,
                np.zeros(len(queries), np.int64),
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            depth, *paths = stack.pop()
            if len(paths[0]) > _PAIR_BATCH_SIZE:
                stack.append((depth, *(column[_PAIR_BATCH_SIZE:] for column in paths)))
            query, parent, distance = (
                np.repeat(column[:_PAIR_BATCH_SIZE], _FANOUT) for column in paths
            )
            masks, patterns = self._levels[depth]
            node = parent * _FANOUT + np.tile(
                np.arange(_FANOUT), len(parent) // _FANOUT
            )
            distance += np.bitwise_count(
                (query ^ patterns.take(node, mode="clip"))
                & masks.take(node, mode="clip")
            )
            matches = np.flatnonzero((distance <= max_distance) & (node < len(masks)))
            if depth + 1 == len(self._levels):
                yield query[matches], patterns[node[matches]]
            elif len(matches):
                stack.append(
                    (depth + 1, query[matches], node[matches], distance[matches])
                )
