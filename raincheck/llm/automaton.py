"""Build a suffix automaton over a set of passages and compute matching statistics against it."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Suffix automaton storing each state's transitions, suffix link and longest string length."""

    edges: list[dict[Hashable, int]]
    link: list[int]
    depth: list[int]

    @classmethod
    def of(cls, passages: Iterable[Iterable[Hashable]]) -> SuffixAutomaton:
        """Build an automaton that accepts exactly the substrings of the passages.

        Passages must not contain None, which is used as the separator.
        """
        edges, link, depth, last = [{}], [-1], [0], 0
        for symbol in (symbol for passage in passages for symbol in (*passage, None)):
            state, last = last, len(edges)
            edges.append({})
            link.append(0)
            depth.append(depth[state] + 1)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last
                state = link[state]
            if state < 0:
                continue
            target = edges[state][symbol]
            if depth[target] == depth[state] + 1:
                link[last] = target
                continue
            clone = len(edges)
            edges.append(edges[target].copy())
            link.append(link[target])
            depth.append(depth[state] + 1)
            link[target] = link[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = link[state]
        return cls(edges, link, depth)

    def matching_statistics(self, symbols: Iterable[Hashable]) -> Iterator[int]:
        """Yield the length of the longest passage substring ending at each input position."""
        edges, link, depth = self
        state = length = 0
        for symbol in symbols:
            while state and symbol not in edges[state]:
                state = link[state]
                length = depth[state]
            state = edges[state].get(symbol, 0)
            length = length + 1 if state else 0
            yield length
