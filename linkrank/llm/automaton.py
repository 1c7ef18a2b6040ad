"""A single-pass multi-pattern matcher (Aho and Corasick, 1975), stored in flat arrays at 16 bytes per state.

States are numbered in breadth-first order, starting with the root at 0. Each state is stored as its incoming edge, an
integer that encodes the parent state and the symbol. This keeps the edges sorted, so a transition is a binary search.
"""

import numpy as np

from linkrank.llm.batches import expand_runs

_SYMBOLS_PER_LANE = 96


class Automaton:
    """An Aho-Corasick automaton whose patterns are the slices of ``symbols`` given by ``starts`` and ``lengths``.

    Symbol 0 is reserved and must not appear in any pattern.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._n_symbols = np.int64(symbols.max(initial=0)) + 1
        self._longest = int(lengths.max(initial=1))
        self._edges = np.array([-1], np.int64)
        self._level_starts = []
        self._failures = np.zeros(1, np.int32)
        self._matches = np.zeros(1, np.int32)
        states = np.zeros(len(starts), np.int64)
        for depth in range(self._longest):
            active = np.flatnonzero(lengths > depth)
            level_start = len(self._edges)
            edge_keys = (
                states[active] * self._n_symbols + symbols[starts[active] + depth]
            )
            edges, edge_indices = np.unique(edge_keys, return_inverse=True)
            parents, labels = np.divmod(edges, self._n_symbols)
            failures = self._step(self._failures[parents], labels)
            matches = self._matches[failures]
            terminal_indices = edge_indices[lengths[active] == depth + 1]
            states[active], matches[terminal_indices] = (
                level_start + edge_indices,
                level_start + terminal_indices,
            )
            self._level_starts.append(level_start)
            self._edges = np.append(self._edges, edges)
            self._failures = np.append(self._failures, failures)
            self._matches = np.append(self._matches, matches)
        self._patterns = states.argsort()
        self._final_states = states[self._patterns]

    def scan(self, symbols: np.ndarray) -> np.ndarray:
        """Return the final state of the longest pattern ending at each position, or 0 where there is no match.

        A state never depends on more symbols than the maximum pattern length, so the input is split into overlapping
        lanes that are scanned together with vectorized operations.
        """
        overlap = self._longest - 1
        padded = np.pad(symbols, (overlap, -len(symbols) % _SYMBOLS_PER_LANE))
        lane_starts = np.arange(0, len(symbols), _SYMBOLS_PER_LANE)
        states = np.zeros(len(lane_starts), np.int32)
        matches = np.zeros(len(padded), np.int32)
        for offset in range(overlap + _SYMBOLS_PER_LANE):
            states = self._step(states, padded[lane_starts + offset])
            if offset >= overlap:
                matches[lane_starts + offset - overlap] = self._matches[states]
        return matches[: len(symbols)]

    def lengths(self, states: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._level_starts, states, "right")

    def patterns(self, states: np.ndarray) -> np.ndarray:
        """Return the indices of all patterns matched by ``states`` from ``scan``, including shorter suffix matches."""
        pattern_indices = [np.empty(0, np.int64)]
        while len(states := np.unique(states[states > 0])):
            run_starts = self._final_states.searchsorted(states)
            run_indices, offsets = expand_runs(
                self._final_states.searchsorted(states, "right") - run_starts
            )
            pattern_indices.append(self._patterns[run_starts[run_indices] + offsets])
            states = self._matches[self._failures[states]]
        return np.concatenate(pattern_indices)

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each state and symbol, following failure links while no edge matches."""
        next_states = np.zeros(len(states), np.int32)
        pending = np.flatnonzero(symbols)
        states = states[pending]
        while len(pending):
            edge_keys = states * self._n_symbols + symbols[pending]
            candidates = self._edges.searchsorted(edge_keys, "right") - 1
            has_edge = self._edges[candidates] == edge_keys
            next_states[pending[has_edge]] = candidates[has_edge]
            needs_fallback = ~has_edge & (states > 0)
            pending = pending[needs_fallback]
            states = self._failures[states[needs_fallback]]
        return next_states
