"""A generalised suffix automaton over tokenised benchmark items."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence

from quoteloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ROOT = 0


class SuffixAutomaton:
    """Matches any contiguous token sequence of any item, using at most two states per token.

    Each item is ``(item_id, tokens, window_size)``, where the window size is the minimum match
    length to report.
    """

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[int], int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for _, tokens, _ in items:
            state = _ROOT
            for token in tokens:
                state = self._extend(state, token)

        self._windows: dict[int, dict[int, set]] = {}
        for item_id, tokens, window_size in items:
            self._mark(item_id, tokens, window_size)
        # Map each state to the nearest state with a window on its suffix link path, itself included.
        self._marked = [_ROOT] * len(self._moves)
        for state in sorted(range(1, len(self._moves)), key=self._longest.__getitem__):
            marked_ancestor = self._marked[self._link[state]]
            self._marked[state] = state if state in self._windows else marked_ancestor

    def longest_matches(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        state = length = 0
        for token in tokens:
            while state != _ROOT and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(token, _ROOT)
            length = 0 if state == _ROOT else length + 1
            yield state, length

    def search(self, tokens: Iterable[int]) -> tuple[list[list[int]], set]:
        """Return disjoint ``[start, end)`` spans covered by matching windows, and the item IDs."""
        spans, matches = [], set()
        for end, (state, length) in enumerate(self.longest_matches(tokens), 1):
            start = end
            while (state := self._marked[state]) != _ROOT:
                for window_size in self._windows[state]:
                    if window_size <= length:
                        matches.add((state, window_size))
                        start = min(start, end - window_size)
                state = self._link[state]
            if start < end:
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, end])
        return spans, set().union(
            *(self._windows[state][window_size] for state, window_size in matches)
        )

    def _extend(self, last: int, token: int) -> int:
        """Append a token to the prefix at state ``last`` and return the extended prefix's state."""
        if token in self._moves[last]:
            return self._exact_target(last, token)
        new_state = self._add_state({}, _ROOT, self._longest[last] + 1)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._exact_target(last, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Return the transition's target state, cloning it if it also represents longer sequences."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        transitions = dict(self._moves[target])
        clone = self._add_state(
            transitions, self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _mark(self, item_id: Hashable, tokens: Sequence[int], window_size: int) -> None:
        """Record the item ID on the state for each of the item's sliding windows."""
        state = _ROOT
        for count, token in enumerate(tokens, 1):
            state = self._moves[state][token]
            while self._longest[self._link[state]] >= window_size:
                state = self._link[state]
            if count >= window_size:
                self._windows.setdefault(state, {}).setdefault(window_size, set()).add(
                    item_id
                )
