"""Counts of phrases as weighted acyclic automata over words.

Phrases that begin alike share states, and so do phrases that end alike. A state knows how many
phrases run through it, so the place of a phrase in sorted order, where its weight stands, is
added up on the way to it.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

Phrase = tuple[str, ...]


class CountAutomaton(NamedTuple):
    """``states`` holds (1 if a phrase ends here, arcs as [word, target]); targets come before the
    states that lead to them, so the start state is the last one. ``weights`` follow sorted order."""
    states: list
    weights: list
    sizes: list[int]

    @staticmethod
    def of(states: list, weights: list) -> CountAutomaton:
        sizes: list[int] = []
        for ends, arcs in states:
            sizes.append(ends + sum(sizes[target] for _, target in arcs))
        return CountAutomaton(states, weights, sizes)

    def dump(self) -> bytes:
        return json.dumps([self.states, self.weights], separators=(",", ":")).encode()

    @staticmethod
    def load(data: bytes) -> CountAutomaton:
        return CountAutomaton.of(*json.loads(data))

    def items(self, state: int = -1, at: int = 0) -> Iterator[tuple[Phrase, object]]:
        """The phrases from a state on with their weights, in sorted order."""
        ends, arcs = self.states[state]
        if ends:
            yield (), self.weights[at]
        at += ends
        for word, target in arcs:
            for rest, weight in self.items(target, at):
                yield (word, *rest), weight
            at += self.sizes[target]


def build(phrases: Iterable[tuple[Phrase, object]]) -> CountAutomaton:
    """The smallest automaton of sorted phrases, built phrase by phrase: once a phrase leaves a
    branch, the branch is complete and merged with an equal one if there is any."""
    known: dict[tuple, int] = {}
    states: list = []
    weights: list = []
    path: list[list] = [[0, []]]
    last: Phrase = ()

    def complete(depth: int) -> None:
        while len(path) > depth + 1:
            ends, arcs = path.pop()
            state = ends, tuple(arcs)
            if state not in known:
                known[state] = len(states)
                states.append(state)
            path[-1][1].append((last[len(path) - 1], known[state]))

    for phrase, weight in phrases:
        shared = 0
        while shared < min(len(last), len(phrase)) and last[shared] == phrase[shared]:
            shared += 1
        complete(shared)
        path += [[0, []] for _ in phrase[shared:]]
        path[-1][0] = 1
        last = phrase
        weights.append(weight)
    complete(0)
    states.append((path[0][0], tuple(path[0][1])))
    return CountAutomaton.of(states, weights)


def union(automata: list[CountAutomaton], least: int = 0) -> CountAutomaton:
    """All phrases with the sums of their counts, without those below ``least``."""
    merged = groupby(heapq.merge(*(a.items() for a in automata), key=itemgetter(0)), itemgetter(0))
    sums = ((phrase, sum(map(itemgetter(1), same))) for phrase, same in merged)
    return build((phrase, n) for phrase, n in sums if n >= least)


def compose(asked: CountAutomaton, counts: CountAutomaton) -> Iterator[tuple[Phrase, Phrase, object, int]]:
    """Look up many phrases at once. ``asked`` holds sequences (*part, "", *rest) with any weights.
    Both automata are walked together, so a shared beginning is looked up once. Yields part, rest,
    the asked weight and the count of each part that ``counts`` knows."""
    def walk(state: int, at: int, own: int, own_at: int, part: Phrase) -> Iterator[tuple[Phrase, Phrase, object, int]]:
        ends, arcs = asked.states[state]
        own_ends, own_arcs = counts.states[own]
        at += ends
        below, after = {}, own_at + own_ends
        for word, target in own_arcs:
            below[word] = target, after
            after += counts.sizes[target]
        for word, target in arcs:
            if word == "" and own_ends:
                for rest, weight in asked.items(target, at):
                    yield part, rest, weight, counts.weights[own_at]
            elif word in below:
                yield from walk(target, at, *below[word], (*part, word))
            at += asked.sizes[target]

    return walk(-1, 0, -1, 0, ())
