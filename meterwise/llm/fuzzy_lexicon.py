"""Fuzzy lexicon lookup by edit distance."""

from collections.abc import Iterable
from dataclasses import dataclass, field

_MAX_TRANSITIONS = 200_000


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance, which is lower for short terms to limit false positives."""
    return min(len(term) // 4, 2)


@dataclass(eq=False, slots=True)
class _TrieNode:
    """A term prefix; ``budget`` is the largest edit distance allowed by any term that has it."""

    children: dict = field(default_factory=dict)
    budget: int = 0
    term: str | None = None


@dataclass(eq=False, slots=True)
class _AutomatonState:
    """The trie nodes reachable with the input so far, each with its minimum edit distance."""

    edits: dict
    match: tuple[int, str] | None
    moves: dict = field(default_factory=dict)


class FuzzyLexicon:
    """A fuzzy matcher built as the product of a Levenshtein automaton and a trie of terms.

    Each state maps trie nodes to edit distances. The automaton is determinised lazily during
    lookups, so a lookup costs one transition per character regardless of lexicon size, and most
    words are rejected after a few characters.
    """

    def __init__(self, terms: Iterable[str]):
        self.terms = sorted(set(terms))
        self._root = _TrieNode()
        for term in self.terms:
            node, max_edits = self._root, allowed_edits(term)
            node.budget = max(node.budget, max_edits)
            for char in term:
                node = node.children.setdefault(char, _TrieNode())
                node.budget = max(node.budget, max_edits)
            node.term = term
        self._forget_states()

    def __reduce__(self):
        return type(self), (self.terms,)

    def match(self, word: str) -> tuple[int, str] | None:
        """Return ``(distance, term)`` for the closest term within its edit limit, or ``None``."""
        if self._n_moves > _MAX_TRANSITIONS:
            self._forget_states()
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if not state.edits:
                return None
        return state.match

    def _forget_states(self) -> None:
        self._states, self._n_moves = {}, 0
        self._start = self._state_of([(self._root, 0)])

    def _move(self, state: _AutomatonState, char: str) -> _AutomatonState:
        """Compute and cache the transition on ``char`` as an insertion, match or substitution."""
        frontier = []
        for node, edits in state.edits.items():
            frontier.append((node, edits + 1))
            frontier += [
                (child, edits + (label != char))
                for label, child in node.children.items()
            ]
        state.moves[char] = self._state_of(frontier)
        self._n_moves += 1
        return state.moves[char]

    def _state_of(self, frontier: list[tuple[_TrieNode, int]]) -> _AutomatonState:
        """Get or create the state for ``frontier`` and the nodes reachable from it by deletions."""
        min_edits = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                frontier += [(child, edits + 1) for child in node.children.values()]
        key = frozenset(min_edits.items())
        if key not in self._states:
            candidates = [
                (edits, node.term) for node, edits in min_edits.items() if node.term
            ]
            matches = [
                (edits, term)
                for edits, term in candidates
                if edits <= allowed_edits(term)
            ]
            self._states[key] = _AutomatonState(min_edits, min(matches, default=None))
        return self._states[key]
