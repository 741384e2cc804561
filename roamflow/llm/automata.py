"""Probabilistic automata inferred from example strings by merging prefix-tree states.

The examples first form a prefix tree whose states count how often strings pass or end there.
Then states are merged, breadth first, where their frequencies are statistically compatible: the
Hoeffding bound must allow every pair of ending and branching frequencies below them to be equal.
What remains is a deterministic automaton that gives every string a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

# Letters of one kind are one symbol, which is what a format is about; signs stay themselves.
# Hexadecimal digits are of one kind, so that states deep in the tree still count many strings.
SYMBOLS = {ord(c): kind for kind, letters in {
    "9": "0123456789abcdef", "z": "ghijklmnopqrstuvwxyz", "A": "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}.items() for c in letters}

# Chance of refusing to merge two states that do agree.
SIGNIFICANCE = 0.01
# Probability of a symbol never seen in a state, or of ending there.
UNSEEN = 1e-3


class State:
    __slots__ = ("ends", "next", "passes")

    def __init__(self) -> None:
        self.passes, self.ends = 0, 0
        self.next: dict[str, list] = {}  # symbol: [state, count]


def _prefix_tree(strings: Iterable[str]) -> State:
    root = State()
    for string, times in sorted(Counter(s.translate(SYMBOLS) for s in strings).items()):
        state = root
        for symbol in string:
            state.passes += times
            edge = state.next.setdefault(symbol, [State(), 0])
            edge[1] += times
            state = edge[0]
        state.passes += times
        state.ends += times
    return root


def _differ(part: int, whole: int, other_part: int, other_whole: int) -> bool:
    if not whole or not other_whole:
        return False
    bound = math.sqrt(0.5 * math.log(2 / SIGNIFICANCE)) * (whole ** -0.5 + other_whole ** -0.5)
    return abs(part / whole - other_part / other_whole) > bound


def _compatible(kept: State, other: State) -> bool:
    pairs = [(kept, other)]
    while pairs:
        a, b = pairs.pop()
        if _differ(a.ends, a.passes, b.ends, b.passes):
            return False
        for symbol in a.next.keys() | b.next.keys():
            mine, its = a.next.get(symbol), b.next.get(symbol)
            if _differ(mine[1] if mine else 0, a.passes, its[1] if its else 0, b.passes):
                return False
            if mine and its:
                pairs.append((mine[0], its[0]))
    return True


def _fold(kept: State, other: State) -> None:
    """Add the tree below ``other`` to the automaton at ``kept``."""
    pairs = [(kept, other)]
    while pairs:
        a, b = pairs.pop()
        a.passes += b.passes
        a.ends += b.ends
        for symbol, (state, count) in b.next.items():
            if symbol in a.next:
                a.next[symbol][1] += count
                pairs.append((a.next[symbol][0], state))
            else:
                a.next[symbol] = [state, count]


class Automaton:
    """The format of the ``strings`` it was inferred from."""

    def __init__(self, strings: Iterable[str]):
        self.start = _prefix_tree(strings)
        settled, waiting = [self.start], [(self.start, s) for s in sorted(self.start.next)]
        while waiting:
            parent, symbol = waiting.pop(0)
            state = parent.next[symbol][0]
            if any(state is s for s in settled):
                continue
            for kept in settled:
                if _compatible(kept, state):
                    parent.next[symbol][0] = kept
                    _fold(kept, state)
                    waiting += [(kept, s) for s in sorted(kept.next) if not any(kept.next[s][0] is t for t in settled)]
                    break
            else:
                settled.append(state)
                waiting += [(state, s) for s in sorted(state.next)]
        self.size = len(settled)

    def score(self, string: str) -> float:
        """Mean natural logarithm of the probability per symbol, the end included."""
        state, total = self.start, 0.0
        for symbol in string.translate(SYMBOLS):
            edge = state.next.get(symbol) if state else None
            total += math.log(max(edge[1] / state.passes, UNSEEN) if edge else UNSEEN)
            state = edge[0] if edge else None
        total += math.log(max(state.ends / state.passes, UNSEEN) if state and state.passes else UNSEEN)
        return total / (len(string) + 1)
