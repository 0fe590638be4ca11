"""A generalised suffix automaton for matching windows (n-grams) of token sequences in a stream."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every substring of the given sequences, with at most two states per token."""

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

    def matches(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        transitions = self.moves
        suffix_links = self.links
        lengths = self.lengths
        state = length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def _extend(self, last_state: int, token: int) -> int:
        if token in self.moves[last_state]:
            return self._successor(last_state, token)
        new_state = self._add_state(self.lengths[last_state] + 1, 0, {})
        state = last_state
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._successor(state, token)
        return new_state

    def _successor(self, state: int, token: int) -> int:
        """Return the state whose longest string is that of ``state`` followed by ``token``.

        Clones the transition's target if no such state exists yet.
        """
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        transitions = dict(self.moves[target])
        clone = self._add_state(
            self.lengths[state] + 1, self.links[target], transitions
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.lengths.append(length)
        self.links.append(suffix_link)
        self.moves.append(transitions)
        return len(self.moves) - 1


class WindowFinder:
    """Finds the token windows of items, each given as ``(name, tokens, window_size)``."""

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[int], int]]):
        self.automaton = automaton = SuffixAutomaton(tokens for _, tokens, _ in items)
        self.shortest = min((window_size for _, _, window_size in items), default=1)

        names_by_window = defaultdict(set)
        for name, tokens, window_size in items:
            state = 0
            for end, token in enumerate(tokens, 1):
                state = automaton.moves[state][token]
                while automaton.lengths[automaton.links[state]] >= window_size:
                    state = automaton.links[state]
                if end >= window_size:
                    names_by_window[state, window_size].add(name)
        self.names = list(names_by_window.values())

        # Each state lists the windows that are suffixes of its strings, at most one per length.
        self._windows = [()] * len(automaton.links)
        for window_idx, (state, window_size) in enumerate(names_by_window):
            self._windows[state] += ((window_size, window_idx),)
        for state in sorted(
            range(1, len(automaton.links)), key=automaton.lengths.__getitem__
        ):
            self._windows[state] += self._windows[automaton.links[state]]

    def occurrences(self, tokens: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, stop, window_idx, match_length)`` for each window found in ``tokens``.

        ``window_idx`` indexes ``names``, and ``match_length`` is the length of the longest match
        ending at ``stop``.
        """
        for stop, (state, match_length) in enumerate(self.automaton.matches(tokens), 1):
            if match_length >= self.shortest:
                for window_size, window_idx in self._windows[state]:
                    if window_size <= match_length:
                        yield stop - window_size, stop, window_idx, match_length
