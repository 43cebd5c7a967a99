"""A word-level Aho-Corasick automaton stored in flat arrays."""

import numpy as np

from playledger.llm.arrays import Ragged
from playledger.llm.hashing import HashIndex

# Texts are split into lanes of this many words so that the scan can be vectorized across lanes.
LANE_WORDS = 64


class WordAutomaton:
    """Finds all occurrences of a set of short ``patterns``, each a sequence of word hashes.

    State 0 is the root. ``final_states`` holds the accepting state of each pattern.
    """

    def __init__(self, patterns: Ragged) -> None:
        vocabulary, words = np.unique(patterns.values, return_inverse=True)
        self._vocabulary = HashIndex(vocabulary)
        self.final_states = np.zeros(len(patterns), np.int64)

        # Each edge is a packed (state, word) pair. Edges are numbered in breadth-first order.
        levels, state_count = [], 1
        for depth in range(patterns.lengths.max(initial=0)):
            active = np.flatnonzero(patterns.lengths > depth)
            edges = (
                self.final_states[active] << 32 | words[patterns.bounds[active] + depth]
            )
            edges, targets = np.unique(edges, return_inverse=True)
            self.final_states[active] = state_count + targets
            levels.append((slice(state_count, state_count + len(edges)), edges))
            state_count += len(edges)
        self._edges = HashIndex(np.concatenate([[-1], *(edges for _, edges in levels)]))

        self._depths, self._failures, self._outputs = np.zeros(
            (3, state_count), np.int32
        )
        self._outputs[self.final_states] = self.final_states
        for depth, (states, edges) in enumerate(levels, 1):
            self._depths[states] = depth
            if depth > 1:
                self._failures[states] = self._step(
                    self._failures[edges >> 32], edges & 0xFFFFFFFF
                )
            direct = self._outputs[states]
            inherited = self._outputs[self._failures[states]]
            self._outputs[states] = np.where(direct > 0, direct, inherited)

    def find(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's start and stop positions in ``texts.values`` and its final state."""
        states = self._outputs[self._scan(texts)]
        stops = np.arange(1, len(states) + 1)
        matches = [np.zeros((3, 0), np.int64)]
        while (match_indices := np.flatnonzero(states)).size:
            states = states[match_indices]
            stops = stops[match_indices]
            matches.append(np.stack((stops - self._depths[states], stops, states)))
            states = self._outputs[self._failures[states]]
        return tuple(np.concatenate(matches, axis=1))

    def _scan(self, texts: Ragged) -> np.ndarray:
        """Return the automaton state after each word.

        A state depends on at most the last n words, where n is the longest pattern's length.
        Starting each lane n words early therefore gives the correct state at its first word.
        """
        word_count = len(texts.values)
        overlap = int(self._depths[-1])
        words = np.pad(
            self._vocabulary.find(texts.values),
            (overlap, LANE_WORDS),
            constant_values=-1,
        )
        same_text = np.ones(len(words), bool)
        same_text[texts.bounds + overlap] = False
        lanes = np.arange(0, word_count, LANE_WORDS)
        states = [np.zeros(len(lanes), np.int32)]
        for offset in range(overlap + LANE_WORDS):
            states.append(
                self._step(
                    states[-1] * same_text[lanes + offset], words[lanes + offset]
                )
            )
        return np.column_stack(states[-LANE_WORDS:]).ravel()[:word_count]

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by a word, following failure links as needed. Unknown words are -1."""
        next_states = np.zeros(len(states), np.int32)
        active = np.flatnonzero(words >= 0)
        states = states[active]
        while active.size:
            targets = self._edges.find(states.astype(np.int64) << 32 | words[active])
            next_states[active] = np.maximum(targets, 0)
            failed = np.flatnonzero((targets < 0) & (states > 0))
            active = active[failed]
            states = self._failures[states[failed]]
        return next_states
