"""Repairing the structure of conversations with the cheapest edits.

Messages are put in order over all conversations together and cut into parts of bounded size, so
a conversation of any length may reach over many parts.  Few conversations reach over a border:
one for each border.  For those, the parts first report their costs between all states, which say
what it costs to finish behind each part, and then where they lead, which says how the next part
begins.  After that every part is repaired on its own.  ``role_repair`` holds the costs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamflow.llm.role_repair import FINISH, START, STATES, Costs, Symbol, before, cheapest_edits, crossing
from roamflow.llm.scratch import cut_lineage

# Messages that one task repairs.
PART_MESSAGES = 100_000
SPACES = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
ALLOWED_PAIRS = ("su", "ua", "au")

# How a part of a conversation begins: state, initial of the message before it, and the costs to
# finish behind the part.
Opening = tuple[int, str | None, Costs | None]


def ordered_messages(conversations: DataFrame, part_messages: int = PART_MESSAGES) -> DataFrame:
    """``part, conv_id, turn, role, text, copies, fault``, sorted within parts and cut from lineage.

    Equal messages of one turn are counted in ``copies``; all but the first are duplicates.
    """
    text = F.coalesce("text", F.lit(""))
    rows = (conversations.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
            .groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")))
    first = F.struct(F.col("turn").isNotNull(), "turn")
    known = rows.groupBy("conv_id", "role", F.sha2("text", 256).alias("digest")).agg(F.min(first).alias("first"), F.count("*").alias("turns")).where("turns > 1")
    known = known.select(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), "digest", "first")
    rows = rows.join(known, (F.col("conv_id") == F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.sha2("text", 256) == F.col("digest")), "left")
    ending = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = (F.when(ending == "", "blank").when(F.col("first") != first, "duplicate")
             .when(~ending.isin(".", "!", "?"), "truncated").otherwise(""))
    rows = rows.select("conv_id", "turn", "role", "text", "copies", fault.alias("fault"))
    order = ["conv_id", "turn", "role", "text"]
    parts = max(1, -(-conversations.count() // part_messages))
    return cut_lineage(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()))


def _messages(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """All rows of a part, each as often as it has copies, with the later ones as duplicates."""
    batches = list(batches)
    if not sum(batch.num_rows for batch in batches):
        return None
    table = pa.Table.from_batches(batches)
    own = np.repeat(np.arange(len(table)), table["copies"].to_numpy())
    again = np.concatenate([[False], own[1:] == own[:-1]])
    table = table.take(pa.array(own))
    fault = pc.if_else(pc.and_(pa.array(again), pc.not_equal(table["fault"], "blank")), "duplicate", table["fault"])
    return table.set_column(table.schema.get_field_index("fault"), "fault", fault)


def _conversations(table: pa.Table) -> Iterator[tuple[object, int, int, list[Symbol]]]:
    """Id, first and last row, and symbols of each conversation in a sorted part."""
    ids = table["conv_id"].combine_chunks()
    begins = np.flatnonzero(np.concatenate([[True], pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False)]))
    symbols = list(zip((role[:1] for role in table["role"].to_pylist()), table["fault"].to_pylist(), strict=True))
    for begin, end in zip(begins.tolist(), [*begins[1:].tolist(), len(table)], strict=True):
        yield ids[begin].as_py(), begin, end, symbols[begin:end]


def _report(rows: DataFrame, numbers: Callable[[object, int, list[Symbol]], list[int]]) -> dict[object, dict[int, tuple[list[int], str]]]:
    """Numbers that each part has for its conversations, and the initial of the last role there."""
    id_type = rows.schema["conv_id"].dataType.simpleString()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _messages(batches)
        if table is not None:
            part = table["part"][0].as_py()
            found = [(conv, part, numbers(conv, part, symbols), symbols[-1][0]) for conv, _, _, symbols in _conversations(table)]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found, strict=True), (table["conv_id"].type, pa.int32(), pa.list_(pa.int64()), pa.string()), strict=True)],
                                             ["conv_id", "part", "numbers", "last"])

    result: dict[object, dict[int, tuple[list[int], str]]] = {}
    for conv, part, found, last in rows.mapInArrow(report, f"conv_id {id_type}, part int, numbers array<long>, last string").collect():
        result.setdefault(conv, {})[part] = found, last
    return result


def part_openings(messages: DataFrame) -> dict[tuple[object, int], Opening]:
    """How each part of the conversations that reach over a border begins.

    There is at most one such conversation for each border between parts.
    """
    ends = messages.groupBy("part").agg(F.min("conv_id").alias("low"), F.max("conv_id").alias("high")).orderBy("part").collect()
    over = {left["high"] for left, right in zip(ends, ends[1:], strict=False) if left["high"] == right["low"]}
    if not over:
        return {}
    rows = messages.where(F.col("conv_id").isin(list(over)))
    behind: dict[tuple[object, int], Costs | None] = {}
    for conv, parts in _report(rows, lambda conv, part, symbols: [cost for row in crossing(symbols) for cost in row]).items():
        costs: Costs = FINISH
        for part in sorted(parts, reverse=True):
            behind[conv, part] = None if part == max(parts) else costs
            flat = parts[part][0]
            costs = before(tuple(tuple(flat[i:i + STATES]) for i in range(0, len(flat), STATES)), costs)
    leads = _report(rows, lambda conv, part, symbols: [cheapest_edits(symbols, state, behind[conv, part])[2] for state in range(STATES)])
    openings: dict[tuple[object, int], Opening] = {}
    for conv, parts in leads.items():
        state, last = START, None
        for part in sorted(parts):
            openings[conv, part] = state, last, behind[conv, part]
            state, last = parts[part][0][state], parts[part][1]
    return openings


def repair_conversations(conversations: DataFrame, part_messages: int = PART_MESSAGES) -> DataFrame:
    """Every message with what becomes of it, and the messages that are put in.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Returns
    ``conv_id``, ``place`` (ascending within a conversation), ``turn``, ``fault``, ``clash`` (the
    role can't follow the one before), ``edit``, ``role`` and ``text``.  Edits are K (kept), R
    (given another role), D (deleted) and I (put in, with empty text and no turn).  The role is
    the new one, unless the message goes.

    A message's fault is ``blank``, ``duplicate`` (role and text occur before) or ``truncated``
    (no closing mark at the end), else null.  Messages are in order of turn, then role, then text,
    and those without a turn come first.  Null role and text are empty, repeated rows are
    duplicates, and rows without ``conv_id`` belong to no conversation.
    """
    messages = ordered_messages(conversations, part_messages)
    openings = part_openings(messages)
    id_type = messages.schema["conv_id"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _messages(batches)
        if table is None:
            return
        part = table["part"][0].as_py()
        edits, roles, own, clash = [], [], [], np.zeros(len(table), dtype=bool)
        for conv, begin, end, symbols in _conversations(table):
            state, last, behind = openings.get((conv, part), (START, None, None))
            some, given, _ = cheapest_edits(symbols, state, behind)
            edits.append(some)
            roles.append(given)
            own.append(np.full(len(some), begin))
            initials = [last, *(initial for initial, _ in symbols)]
            clash[begin:end] = [before is not None and before + after not in ALLOWED_PAIRS for before, after in zip(initials, initials[1:], strict=False)]
        edit = np.frombuffer("".join(edits).encode(), dtype="S1")
        new = edit == b"I"
        row = np.cumsum(~new) - 1
        conv = table["conv_id"].take(pa.array(np.concatenate(own)))
        added, row = pa.array(new), pa.array(np.maximum(row, 0))
        role = pc.coalesce(pa.array([ROLES.get(initial) for initial in "".join(roles)], pa.string()), table["role"].take(row))
        fault = pc.if_else(pc.equal(table["fault"], ""), None, table["fault"])
        place = (part << 32) + np.arange(len(edit))
        columns = [conv, place, pc.if_else(added, None, table["turn"].take(row)), pc.if_else(added, None, fault.take(row)),
                   pc.if_else(added, False, pa.array(clash).take(row)), pa.array(edit.astype(str)), role, pc.if_else(added, "", table["text"].take(row))]
        yield from pa.table(columns, ["conv_id", "place", "turn", "fault", "clash", "edit", "role", "text"]).combine_chunks().to_batches(max_chunksize=10_000)

    return messages.mapInArrow(repair, f"conv_id {id_type}, place long, turn long, fault string, clash boolean, edit string, role string, text string")


def repair_report(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation with its faults, the price of its repair and a digest of the result.

    ``edits`` comes from :func:`repair_conversations`.  Every ``conv_id`` of ``conversations`` gets a
    row, also if none of its messages were left to repair.  The digest is the SHA-256 of the
    repaired ``role:text`` lines; for it a conversation's lines are gathered in one row.
    """
    price = (F.when(F.col("edit") == "D", 3).when(F.col("edit") == "K", 0).otherwise(2)
             + F.when((F.col("edit") != "D") & (F.coalesce("fault", F.lit("")) == "truncated"), 1).otherwise(0))
    line = F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), "text"))
    rows = F.array_sort(F.collect_list(F.struct("place", "edit", line.alias("line"))))
    turns = edits.where("turn IS NOT NULL").groupBy("conv_id", "turn").count().groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps"))
    found = (edits.groupBy("conv_id").agg(*[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
                                          F.count_if("clash").alias("illegal"), F.sum(price).alias("cost"), rows.alias("rows"))
             .join(turns, "conv_id", "left"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    text = F.coalesce(F.array_join("rows.line", "\n"), F.lit(""))
    return (conversations.select("conv_id").distinct().join(found, "conv_id", "left")
            .select("conv_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts],
                    F.coalesce(F.array_join("rows.edit", ""), F.lit("")).alias("audit"), F.sha2(text, 256).alias("repaired_sha256")))
