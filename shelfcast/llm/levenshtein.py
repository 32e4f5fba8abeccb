"""Fuzzy-match words against a lexicon by intersecting Levenshtein automata with its trie.

Each state is a set of trie nodes with the minimum edit distance to each. States are built lazily
and their transitions are cached in a table. Once the cache is warm, matching takes one array lookup
per character, vectorized over all words in a batch.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.words import offsets

MAX_TABLE_CELLS = 2**23
NO_TERM = -1

_START, _UNKNOWN = 0, -1
_WORDS_PER_BATCH = 20_000


class Pattern(NamedTuple):
    """A word matched within an edit distance of ``edits``, or a stem matched as a prefix."""

    text: str
    edits: int = 0
    is_stem: bool = False


class LexiconAutomaton:
    """Matches words by priority: exact match, longest stem, then nearest pattern (first on ties)."""

    def __init__(self, patterns: Sequence[Pattern]):
        self.patterns = patterns
        code_points = sorted(
            {ord(char) for pattern in patterns for char in pattern.text}
        )
        # Symbol 0 represents any character outside the lexicon's alphabet.
        self.letters = np.zeros(max(code_points, default=0) + 2, np.intp)
        self.letters[code_points] = np.arange(1, len(code_points) + 1)
        self.children: list[dict[int, int]] = [{}]
        self.allowance = [0]
        self.words: dict[int, list[int]] = {}
        self.stems: dict[int, int] = {}
        for pattern_id, pattern in enumerate(patterns):
            self._insert(pattern_id, pattern)
        self._forget_states()

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's pattern index (or ``NO_TERM``) and edit distance to that pattern."""
        matches = np.empty((len(words), 2), np.int64)
        for start in range(0, len(words), _WORDS_PER_BATCH):
            if self.table.size > MAX_TABLE_CELLS:
                self._forget_states()
            states = self._run(words.slice(start, _WORDS_PER_BATCH))
            matches[start : start + len(states)] = self.outcomes[states, :2]
        return matches[:, 0], matches[:, 1]

    def _insert(self, pattern_id: int, pattern: Pattern) -> None:
        path = [0]
        for symbol in self.letters[list(map(ord, pattern.text))].tolist():
            path.append(self.children[path[-1]].setdefault(symbol, len(self.children)))
            if path[-1] == len(self.children):
                self.children.append({})
                self.allowance.append(0)
        for node in path:
            self.allowance[node] = max(self.allowance[node], pattern.edits)
        if pattern.is_stem:
            self.stems.setdefault(path[-1], pattern_id)
        else:
            self.words.setdefault(path[-1], []).append(pattern_id)

    def _forget_states(self) -> None:
        self.states: list[tuple] = []
        self.numbers: dict[tuple, int] = {}
        self.table = np.full((64, self.letters.max() + 1), _UNKNOWN, np.int32)
        # Per state: the pattern and distance at end of word, and whether more input can alter them.
        self.outcomes = np.zeros((64, 3), np.int32)
        self._state([(0, 0)], NO_TERM)

    def _run(self, words: pa.Array) -> np.ndarray:
        encoded = "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le")
        symbols = self.letters.take(np.frombuffer(encoded, "<u4"), mode="clip")
        bounds = offsets(pc.utf8_length(words).to_numpy())
        cursor = bounds[:-1].copy()
        states = np.full(len(words), _START)
        active = np.flatnonzero(cursor < bounds[1:])
        while len(active):
            current = states[active]
            symbol = symbols[cursor[active]]
            uncached = self.table[current, symbol] == _UNKNOWN
            for transition in set(
                zip(current[uncached].tolist(), symbol[uncached].tolist())
            ):
                next_state = self._step(*transition)
                self.table[transition] = next_state
            states[active] = self.table[current, symbol]
            cursor[active] += 1
            unresolved = self.outcomes[states[active], 2] > 0
            active = active[unresolved & (cursor[active] < bounds[active + 1])]
        return states

    def _step(self, state: int, symbol: int) -> int:
        nodes, distances, stem = self.states[state]
        frontier = []
        for node, edits in zip(nodes, distances):
            children = self.children[node]
            if symbol in children:
                frontier.append((children[symbol], edits))
            if edits < self.allowance[node]:
                frontier.append((node, edits + 1))
                frontier += [(child, edits + 1) for child in children.values()]
        return self._state(frontier, stem)

    def _state(self, frontier: list[tuple[int, int]], stem: int) -> int:
        """Get or create the state id for ``frontier`` plus the nodes reachable by deletions."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self.allowance[node] + 1):
                min_edits[node] = edits
                if not edits:
                    stem = self.stems.get(node, stem)
                if edits < self.allowance[node]:
                    frontier += [
                        (child, edits + 1) for child in self.children[node].values()
                    ]
        nodes = tuple(sorted(min_edits))
        key = (nodes, bytes(map(min_edits.get, nodes)), stem)
        state_id = self.numbers.setdefault(key, len(self.states))
        if state_id == len(self.states):
            if state_id == len(self.table):
                self.table = np.vstack([self.table, np.full_like(self.table, _UNKNOWN)])
                self.outcomes = np.vstack([self.outcomes, self.outcomes])
            self.states.append(key)
            self.outcomes[state_id] = *self._outcome(min_edits, stem), bool(nodes)
        return state_id

    def _outcome(self, min_edits: dict[int, int], stem: int) -> tuple[int, int]:
        candidates = (
            (edits, word)
            for node, edits in min_edits.items()
            for word in self.words.get(node, ())
        )
        matches = [
            (edits, word)
            for edits, word in candidates
            if edits <= self.patterns[word].edits
        ]
        edits, word = min(matches, default=(0, stem))
        return (stem, 0) if edits and stem != NO_TERM else (word, edits)
