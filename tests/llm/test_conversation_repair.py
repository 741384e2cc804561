"""Repair of conversation structure against a search through all edits, on made-up messages."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from roamflow.llm.conversation_repair import repair_conversations, repair_report
from roamflow.llm.role_repair import FINISH, START, before, cheapest_edits, crossing

FAULTS = ["", "", "truncated", "blank", "duplicate"]


def _search(symbols):
    """Cost and initials of the best edits, by trying all."""
    best = (3 * len(symbols), "D" * len(symbols))

    def go(at, edits, roles, cost):
        nonlocal best
        if cost > best[0] or not re.fullmatch("s?(ua)*u?", roles):
            return
        if at == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, edits))
        if at < len(symbols):
            role, fault = symbols[at]
            extra = fault == "truncated"
            go(at + 1, edits + "D", roles, cost + 3)
            if fault not in ("blank", "duplicate"):
                go(at + 1, edits + "K", roles + (role or "?"), cost + extra)
                for new in "ua":
                    go(at + 1, edits + "R", roles + new, cost + 2 + extra)
        for new in "ua":
            go(at, edits + "I", roles + new, cost + 2)

    go(0, "", "", 0)
    return best


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(1)
    for _ in range(400):
        symbols = []
        while len(symbols) < rng.randint(0, 6):
            symbols += [(rng.choice(["s", "u", "a", "x", ""]), rng.choice(FAULTS))] * rng.choice([1, 1, 2, 3])
        assert cheapest_edits(symbols)[0] == _search(symbols)[1]


def test_a_conversation_can_be_repaired_in_parts():
    rng = random.Random(2)
    for _ in range(300):
        symbols = [(rng.choice("suax"), rng.choice(FAULTS)) for _ in range(rng.randint(2, 30))]
        cut = rng.randint(1, len(symbols) - 1)
        edits, roles, state = cheapest_edits(symbols[:cut], START, before(crossing(symbols[cut:]), FINISH))
        more, others, _ = cheapest_edits(symbols[cut:], state)
        assert (edits + more, roles + others) == cheapest_edits(symbols)[:2]


def test_long_runs_are_crossed_at_once():
    assert cheapest_edits([("u", "")] * 100_000)[0] == "KR" * 50_000


def _messages():
    rng = random.Random(3)
    rows = []
    for conv in range(30):
        for turn in range(rng.choice([1, 3, 9])):
            rows.append((conv, rng.choice([turn, turn, None]), rng.choice(["system", "user", "assistant", "user", None]), rng.choice(["Yes.", "No!", "And then", " ", None, f"{turn}?"])))
    rows += [(50, turn, "user" if turn % 2 else "assistant", f"{turn}.") for turn in range(200)]
    return rows + rows[:20] + [(None, 1, "user", "lost.")]


@pytest.mark.parametrize("part", [100_000, 7])
def test_repaired_conversations_are_in_order(spark, part):
    rows = _messages()
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({name: F.lit("clash") for name in ("part", "edit", "copies", "first")})
    found = repair_conversations(conversations, part).orderBy("conv_id", "place").collect()
    by_conversation: dict[int, list] = {}
    for row in found:
        by_conversation.setdefault(row["conv_id"], []).append(row)
    own: dict[int, list] = {}
    for conv, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        own.setdefault(conv, []).append((turn, role or "", text or ""))
    assert by_conversation.keys() == own.keys()
    for conv, messages in own.items():
        symbols = []
        for i, (_, role, text) in enumerate(messages):
            copy = any(message[1:] == (role, text) for message in messages[:i])
            symbols.append((role[:1], "blank" if not text.strip() else "duplicate" if copy else "" if text[-1] in ".!?" else "truncated"))
        edits = by_conversation[conv]
        assert "".join(r["edit"] for r in edits) == cheapest_edits(symbols)[0]
        assert [r["fault"] or "" for r in edits if r["edit"] != "I"] == [fault for _, fault in symbols]
        assert [r["text"] for r in edits if r["edit"] != "I"] == [text for _, _, text in messages]
        assert re.fullmatch("(s?(ua)+)?", "".join(r["role"][:1] for r in edits if r["edit"] != "D"))
        clashes = [a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(messages, messages[1:], strict=False)]
        assert [r["clash"] for r in edits if r["edit"] != "I"] == [False, *clashes]


def test_report_has_every_conversation(spark):
    rows = [(1, 0, "user", "Hello."), (1, 4, "user", "Hello."), (1, 5, "assistant", "Hi"), (2, None, None, None)]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report = repair_report(repair_conversations(conversations.where("conv_id = 1")), conversations).orderBy("conv_id").collect()
    assert list(report[0])[:-1] == [1, 3, 0, 1, 1, 1, 4, "KDK"]
    assert list(report[1])[:-1] == [2, 0, 0, 0, 0, 0, 0, ""]
    assert repair_report(repair_conversations(conversations.limit(0)), conversations.limit(0)).count() == 0
