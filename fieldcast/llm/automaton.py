"""An Aho-Corasick automaton over integer symbols, such as word ids, using 16 bytes per state.

The current state depends on at most as many trailing symbols as the longest pattern has. Long
inputs are therefore split into lanes, each preceded by a warm-up overlap of that length, and all
lanes are advanced together in vectorised steps.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from fieldcast.llm.arrays import lengths_to_offsets

ROOT = 0
# Sentinel for symbols that do not occur in any pattern.
UNKNOWN_SYMBOL = -1
SYMBOL_BITS = 32
LANE_SYMBOLS = 64


@dataclass(frozen=True)
class Automaton:
    """A trie with states numbered breadth-first; ``level_starts`` holds each level's offset.

    ``edges`` packs each state's parent and symbol into one key. The keys are sorted, so a
    transition is a binary search. ``failures`` links a state to its longest proper suffix in the
    trie, and ``outputs`` to its longest suffix that is a pattern, or to the root if there is none.
    """

    edges: np.ndarray
    failures: np.ndarray
    outputs: np.ndarray
    level_starts: np.ndarray

    @classmethod
    def build(
        cls, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple["Automaton", np.ndarray]:
        """Return the automaton for non-empty slices of ``symbols`` and each one's final state."""
        levels = [np.array([UNKNOWN_SYMBOL], np.int64)]
        final_states = np.full(len(starts), ROOT, np.int32)
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            edge_keys = _pack_edge_keys(
                final_states[active], symbols[starts[active] + depth]
            )
            level, inverse = np.unique(edge_keys, return_inverse=True)
            final_states[active] = sum(map(len, levels)) + inverse
            levels.append(level)
        level_starts = lengths_to_offsets([len(level) for level in levels])
        failures, outputs = (
            np.full(level_starts[-1], ROOT, np.int32) for _ in range(2)
        )
        outputs[final_states] = final_states
        automaton = cls(np.concatenate(levels), failures, outputs, level_starts)
        automaton._link_suffixes()
        return automaton, final_states

    def matches(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, exclusive end and final state of every match, sorted by end."""
        hits = [np.empty((2, 0), np.int64)]
        ends = np.arange(len(symbols)) + 1
        final_states = self.outputs[self._states(symbols)]
        while (is_match := final_states != ROOT).any():
            ends = ends[is_match]
            final_states = final_states[is_match]
            hits.append(np.stack((ends, final_states)))
            final_states = self.outputs[self.failures[final_states]]
        hits = np.hstack(hits)
        ends, final_states = hits[:, np.argsort(hits[0], stable=True)]
        lengths = np.searchsorted(self.level_starts, final_states, "right") - 1
        return ends - lengths, ends, final_states

    def _link_suffixes(self) -> None:
        """Derive each level's suffix links from shallower levels. Depth 1 fails to the root."""
        for start, end in pairwise(self.level_starts[2:]):
            parents, symbols = np.divmod(self.edges[start:end], 2**SYMBOL_BITS)
            suffixes = self._step(self.failures[parents], symbols)
            outputs = self.outputs[start:end]
            self.failures[start:end] = suffixes
            self.outputs[start:end] = np.where(
                outputs != ROOT, outputs, self.outputs[suffixes]
            )

    def _states(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each symbol."""
        overlap = len(self.level_starts) - 2
        padded = np.pad(
            symbols, (overlap, LANE_SYMBOLS), constant_values=UNKNOWN_SYMBOL
        )
        lane_starts = np.arange(0, len(symbols), LANE_SYMBOLS)
        history = [np.full(len(lane_starts), ROOT, np.int32)]
        for offset in range(overlap + LANE_SYMBOLS):
            history.append(self._step(history[-1], padded[lane_starts + offset]))
        return np.stack(history[-LANE_SYMBOLS:], axis=1).ravel()[: len(symbols)]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by its symbol, following failure links as needed."""
        next_states = np.full(len(states), ROOT, np.int32)
        pending = np.flatnonzero(symbols != UNKNOWN_SYMBOL)
        states = states[pending]
        while len(pending):
            edge_keys = _pack_edge_keys(states, symbols[pending])
            candidates = np.searchsorted(self.edges, edge_keys, "right") - 1
            has_edge = self.edges[candidates] == edge_keys
            next_states[pending[has_edge]] = candidates[has_edge]
            needs_fallback = ~has_edge & (states != ROOT)
            pending = pending[needs_fallback]
            states = self.failures[states[needs_fallback]]
        return next_states


def _pack_edge_keys(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << SYMBOL_BITS | symbols
