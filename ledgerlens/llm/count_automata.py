"""Minimal acyclic automata that hold how often word sequences occur."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

Key = tuple[int, ...]


class CountAutomaton:
    """Built from keys in ascending order, each with a count; counts of equal keys add up.

    A state is the sum of all counts below it and its arcs, as a flat row of symbols and
    targets. States that agree in both are one state, so shared endings are kept once. A
    state is closed, and looked up among the known ones, as soon as a key leaves it.
    """

    def __init__(self, keys: Iterable[tuple[Key, int]] = ()):
        self.states: list[tuple[int, Key]] = []
        known: dict[tuple[int, Key], int] = {}
        last: Key = ()
        symbols, totals, arcs = [0], [0], [[]]

        def close(depth: int) -> None:
            while len(symbols) > depth:
                state = (totals.pop(), tuple(arcs.pop()))
                at = known.setdefault(state, len(self.states))
                if at == len(self.states):
                    self.states.append(state)
                symbol = symbols.pop()
                if symbols:
                    totals[-1] += state[0]
                    arcs[-1] += (symbol, at)

        for key, count in keys:
            same = 0
            for a, b in zip(key, last):
                if a != b:
                    break
                same += 1
            close(same + 1)
            for symbol in key[same:]:
                symbols.append(symbol)
                totals.append(0)
                arcs.append([])
            totals[-1] += count
            last = key
        close(0)

    def prefixes(self, least: int = 1) -> Iterator[tuple[Key, int, int]]:
        """All prefixes of keys that `least` or more of the counts share, in order, with these counts' sum and the key's own count."""
        below = [((), len(self.states) - 1)]
        while below:
            prefix, at = below.pop()
            total, arcs = self.states[at]
            yield prefix, total, total - sum(self.states[to][0] for to in arcs[1::2])
            # The last one pushed comes first.
            below += [((*prefix, arcs[i]), arcs[i + 1]) for i in range(len(arcs) - 2, -1, -2) if self.states[arcs[i + 1]][0] >= least]

    def keys(self) -> Iterator[tuple[Key, int]]:
        """The keys in order, with their own counts."""
        return ((key, own) for key, _, own in self.prefixes() if own)


def union(automata: Iterable[CountAutomaton]) -> CountAutomaton:
    """One automaton with the keys of all; counts of keys that several have are summed."""
    return CountAutomaton(heapq.merge(*(a.keys() for a in automata)))
