"""A generalised suffix automaton: the minimal automaton for all substrings of several sequences.

Based on Blumer et al., *The Smallest Automaton Recognizing the Subwords of a Text* (1985).
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Substring index in which each state represents substrings with the same end positions.

    Attributes:
        depths: The length of each state's longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[Hashable]]) -> None:
        self.depths: list[int] = [0]
        self._links: list[int | None] = [None]
        self._moves: list[dict[Hashable, int]] = [{}]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def matching_statistics(
        self, tokens: Sequence[Hashable]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` for the longest match ending at each indexed token."""
        transitions = self._moves
        alphabet = self._moves[ROOT]
        state, length, end = ROOT, 0, 0
        for position in [
            position for position, token in enumerate(tokens) if token in alphabet
        ]:
            token = tokens[position]
            if position != end:
                state, length = ROOT, 0
            while token not in transitions[state]:
                state = self._links[state]
                length = self.depths[state]
            state = transitions[state][token]
            length = length + 1
            end = position + 1
            yield end, length, state

    def suffix_states(self, state: int, min_length: int) -> Iterator[int]:
        """Yield ``state`` and its suffix-link ancestors down to ``min_length`` (must be > 0)."""
        while self.depths[state] >= min_length:
            yield state
            state = self._links[state]

    def _extend(self, last: int, token: Hashable) -> int:
        if token in self._moves[last]:
            return self._solid_target(last, token)
        new_state = self._add_state(self.depths[last] + 1, ROOT, {})
        state = last
        while state is not None and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state is not None:
            self._links[new_state] = self._solid_target(state, token)
        return new_state

    def _solid_target(self, state: int, token: Hashable) -> int:
        """Return the target of ``token`` exactly one deeper than ``state``, cloning if needed."""
        target = self._moves[state][token]
        depth = self.depths[state] + 1
        if self.depths[target] == depth:
            return target
        clone = self._add_state(depth, self._links[target], dict(self._moves[target]))
        self._links[target] = clone
        while state is not None and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, depth: int, link: int, transitions: dict[Hashable, int]
    ) -> int:
        self.depths.append(depth)
        self._links.append(link)
        self._moves.append(transitions)
        return len(self.depths) - 1
