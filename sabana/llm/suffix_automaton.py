"""A suffix automaton over sequences of numbers."""

from __future__ import annotations


class SuffixAutomaton:
    """Holds every run of consecutive items of the sequences added to it."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _copy(self, state: int, length: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, start: int, item: int) -> int:
        """The state for the longest run through ``start`` that ends in ``item``."""
        state = self.next[start][item]
        if self.length[state] == self.length[start] + 1:
            return state
        part = self._copy(state, self.length[start] + 1)
        self.link[state] = part
        while start >= 0 and self.next[start].get(item) == state:
            self.next[start][item] = part
            start = self.link[start]
        return part

    def add(self, sequence: list[int]) -> None:
        last = 0
        for item in sequence:
            if item in self.next[last]:
                last = self._split(last, item)
                continue
            state = len(self.link)
            self.next.append({})
            self.link.append(0)
            self.length.append(self.length[last] + 1)
            at = last
            while at >= 0 and item not in self.next[at]:
                self.next[at][item] = state
                at = self.link[at]
            if at >= 0:
                self.link[state] = self._split(at, item)
            last = state

    def matches(self, sequence: list[int]) -> list[int]:
        """Matching statistics: the longest known run that ends at each item."""
        state, length, out = 0, 0, []
        for item in sequence:
            while state and item not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if item in self.next[state]:
                state, length = self.next[state][item], length + 1
            out.append(length)
        return out
