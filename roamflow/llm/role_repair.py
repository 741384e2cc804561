"""Cheapest edits that turn a conversation's messages into an ordered exchange.

After repair a conversation is empty, or it alternates between user and assistant, begins with
the user, ends with the assistant, and may have one system message in front.  What has been
written so far matters only through the role of the last message, so there are four states.  A
message moves between them at a price, which makes it a small matrix over minimum and plus.

Equal messages in a row share one matrix.  A run of them is crossed by the matrix's binary powers,
which are kept, and its edits are unrolled by halves once the costs on both sides are known.
"""

from __future__ import annotations

from functools import cache, lru_cache
from itertools import groupby

# A message as the costs see it: its role's initial, and what is wrong with it.
Symbol = tuple[str, str]
Costs = tuple[int, ...]

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
# Faults that leave no choice but to delete.
HOPELESS = ("blank", "duplicate")

# States: nothing yet, after a system, a user and an assistant message.
START, STATES = 0, 4
# The state that a new user or assistant message leads to; no state allows both.
NEXT = (2, 2, 3, 2)
ROLE = ("", "s", "u", "a")
# What it costs to complete an exchange when no message is left.
FINISH: Costs = (0, 2 * INSERT, INSERT, 0)
FAR = 1 << 40


def _kept(state: int, initial: str) -> int | None:
    """The state after a message that keeps its role, if it may stand here."""
    if state == START and initial == "s":
        return 1
    return NEXT[state] if initial == ROLE[NEXT[state]] else None


@cache
def power(symbol: Symbol, exponent: int) -> tuple[Costs, ...]:
    """Least costs between all states over ``2**exponent`` such messages, inserted ones included."""
    if exponent:
        half = power(symbol, exponent - 1)
        return multiply(half, half)
    initial, fault = symbol
    costs = [[FAR] * STATES for _ in range(STATES)]
    for state, row in enumerate(costs):
        row[state] = DELETE
        if fault not in HOPELESS:
            extra, kept = TRUNCATED if fault else 0, _kept(state, initial)
            row[NEXT[state]] = min(row[NEXT[state]], REROLE + extra)
            if kept is not None:
                row[kept] = KEEP + extra
    for _ in range(STATES):
        for state, row in enumerate(costs):
            row[:] = map(min, row, [INSERT + cost for cost in costs[NEXT[state]]])
    return tuple(map(tuple, costs))


def multiply(left: tuple[Costs, ...], right: tuple[Costs, ...]) -> tuple[Costs, ...]:
    return tuple(tuple(min(map(int.__add__, row, column)) for column in zip(*right, strict=True)) for row in left)


def before(matrix: tuple[Costs, ...], after: Costs) -> Costs:
    """Costs to finish from each state before messages, from those behind them."""
    return tuple(min(map(int.__add__, row, after)) for row in matrix)


def before_run(symbol: Symbol, count: int, after: Costs) -> Costs:
    for exponent in range(count.bit_length()):
        if count >> exponent & 1:
            after = before(power(symbol, exponent), after)
    return after


def _edit(symbol: Symbol, state: int, after: Costs) -> tuple[str, str, int]:
    """Edits up to and including one message, the roles they give, and the state behind them.

    Of equally cheap edits the one whose initial comes first in the alphabet is taken.
    """
    initial, fault = symbol
    costs, edits, roles = before(power(symbol, 0), after), "", ""
    while True:
        if DELETE + after[state] == costs[state]:
            return edits + "D", roles + "-", state
        if INSERT + costs[NEXT[state]] == costs[state]:
            state = NEXT[state]
            edits, roles = edits + "I", roles + ROLE[state]
            continue
        kept = _kept(state, initial)
        if kept is not None and KEEP + (TRUNCATED if fault else 0) + after[kept] == costs[state]:
            return edits + "K", roles + "k", kept
        return edits + "R", roles + ROLE[NEXT[state]], NEXT[state]


def _unroll(symbol: Symbol, count: int, state: int, after: Costs) -> tuple[str, str, int]:
    # Only differences between the costs matter, and few of them occur.
    least = min(after)
    return _unroll_from(symbol, count, state, tuple(cost - least for cost in after))


@lru_cache(maxsize=1 << 14)
def _unroll_from(symbol: Symbol, count: int, state: int, after: Costs) -> tuple[str, str, int]:
    if count == 1:
        return _edit(symbol, state, after)
    half = count // 2
    edits, roles, state = _unroll(symbol, count - half, state, before_run(symbol, half, after))
    more, others, state = _unroll(symbol, half, state, after)
    return edits + more, roles + others, state


def runs(symbols: list[Symbol]) -> list[tuple[Symbol, int]]:
    return [(symbol, len(list(equal))) for symbol, equal in groupby(symbols)]


def crossing(symbols: list[Symbol]) -> tuple[Costs, ...]:
    """Least costs between all states over all messages."""
    matrix = tuple(tuple(0 if i == j else FAR for j in range(STATES)) for i in range(STATES))
    for symbol, count in runs(symbols):
        for exponent in range(count.bit_length()):
            if count >> exponent & 1:
                matrix = multiply(matrix, power(symbol, exponent))
    return matrix


def cheapest_edits(symbols: list[Symbol], state: int = START, after: Costs | None = None) -> tuple[str, str, int]:
    """Initials of the edits, the roles they give, and the state that is reached.

    Edits are (K)eep, (R)erole, (D)elete and (I)nsert; of equally cheap lists the first in the
    alphabet is taken.  A role is ``u`` or ``a`` where it is new, ``k`` where it is kept and
    ``-`` where the message goes.  ``after`` gives the costs to finish behind the messages;
    without it they are the last ones, and what is missing is inserted.
    """
    collapsed = runs(symbols)
    costs = [FINISH if after is None else after]
    for symbol, count in reversed(collapsed):
        costs.append(before_run(symbol, count, costs[-1]))
    edits, roles = [], []
    for (symbol, count), behind in zip(collapsed, reversed(costs[:-1]), strict=True):
        some, given, state = _unroll(symbol, count, state, behind)
        edits.append(some)
        roles.append(given)
    while after is None and FINISH[state]:
        state = NEXT[state]
        edits.append("I")
        roles.append(ROLE[state])
    return "".join(edits), "".join(roles), state
