"""Removal of word sequences that an earlier document already holds.

Two texts that share a run of ``WINDOW_WORDS`` words share a whole block of half that length
wherever one of them is cut into such blocks.  So:

1. every text is cut into non-overlapping blocks, the anchors, and every text probes them with
   its rolling windows of the same length;
2. around each hit, the runs are extended as far as they repeat exactly: the full windows that
   hold a hit are compared with those of all other documents, and consecutive ones merge;
3. the words of a run that a document with a smaller id holds are removed.

The texts are dealt into parts of a few megabytes.  A part sends each different hash once, however
many of its documents hold it, and gets back one answer for it.  A passage that every document
holds so costs a few bytes for each part instead of for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamflow.llm.words import IS_SPACE, Words, text_chunks, window_hashes, window_starts

WINDOW_WORDS = 50
# Text bytes in a part, and those whose hashes one task compares.
PART_BYTES = 8_000_000
TASK_BYTES = 12_000_000
# Rows without an id count as the latest document.
LATEST = np.iinfo(np.int64).max


def _packed(part: int, tasks: int, ordered: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row for each task that compares some of the ``ordered`` hashes, with their columns as bytes."""
    keys = ((ordered >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32)).astype(np.int64)
    found, first = np.unique(keys, return_index=True)
    return pa.table({"task": found, "part": np.full(len(found), part), **_cut([*first.tolist(), len(keys)], columns)})


def _cut(bounds: list[int], columns: dict[str, np.ndarray]) -> dict[str, pa.Array]:
    return {name: pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
            for name, values in columns.items()}


def _joined(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), dtype=dtype)


def _answers(table: pa.Table, hashes: str, size: int, chosen: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """For each row of ``table``, columns of those of its ``hashes`` (of ``size`` bytes) that are ``chosen``."""
    ends = np.cumsum([len(h) // size for h in table[hashes].to_pylist()])
    return pa.table({"part": table["part"], **_cut([0, *np.searchsorted(chosen, ends).tolist()], columns)})


def _found(values: np.ndarray, known: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Which ``values`` are in the sorted ``known``, and where; both are numbers of ``bits`` bits."""
    if not len(known):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    shift = known.dtype.type(bits - 20)
    filled = np.zeros(1 << 20, dtype=bool)
    filled[known >> shift] = True
    maybe = np.flatnonzero(filled[values >> shift])
    places = np.minimum(np.searchsorted(known, values[maybe]), len(known) - 1)
    same = known[places] == values[maybe]
    return maybe[same], places[same]


def _group_starts(ordered: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])


def _by_hash(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each different hash, the smallest document that holds it, and whether others hold it too."""
    order = np.argsort(hashes)
    hashes, docs = hashes[order], docs[order]
    first = _group_starts(hashes)
    if not len(first):
        return hashes, docs, np.zeros(0, dtype=bool)
    low = np.minimum.reduceat(docs, first)
    return hashes[first], low, np.maximum.reduceat(docs, first) > low


def _read(table: pa.Table) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Words, np.ndarray]]:
    """Slices of a part's rows with their ids, words and word hashes."""
    for rows in text_chunks(table.to_batches(), "text"):
        words = Words.read(rows.column("text"))
        yield rows, rows.column("doc_id").fill_null(LATEST).to_numpy(zero_copy_only=False), words, words.hashes()


def _short(hashes: np.ndarray) -> np.ndarray:
    """The 30 bits of a hash that tell anchors apart; a false hit only costs a comparison later."""
    return hashes.astype(np.uint32) >> np.uint32(2)


def anchor_hits(texts: DataFrame, block: int, tasks: int) -> DataFrame:
    """``part, hits``: packed short hashes of the anchors of the part that occur more than once."""
    anchor, repeated = np.uint64(1), np.uint64(2)

    def probe(table: pa.Table) -> pa.Table:
        found = []
        for _, _, words, hashes in _read(table):
            starts, owner = window_starts(words.bounds, block)
            if len(starts):
                marked = window_hashes(hashes, block)[starts] & ~(anchor | repeated)
                marked[(starts - words.bounds[owner]) % block == 0] |= anchor
                found.append(marked)
        # Of equal hashes the anchors come last.
        marked = np.sort(_all(found, np.uint64))
        first = _group_starts(marked & ~anchor)
        last = np.append(first[1:], len(marked))[:len(first)] - 1
        marked = marked[last] | np.where(last > first, repeated, np.uint64(0))
        return _packed(table["part"][0].as_py(), tasks, marked, marks=marked.astype(np.uint32))

    def match(table: pa.Table) -> pa.Table:
        marks = _joined(table, "marks", np.uint32)
        ordered = np.sort(marks)
        first = _group_starts(ordered >> np.uint32(2))
        seen = np.bitwise_or.reduceat(ordered, first)
        hit = (seen & 1 > 0) & ((seen & 2 > 0) | (np.diff(np.append(first, len(ordered))) > 1))
        chosen, _ = _found(marks >> np.uint32(2), ordered[first[hit]] >> np.uint32(2), 30)
        return _answers(table, "marks", 4, chosen, hits=marks[chosen] >> np.uint32(2))

    return (texts.groupBy("part").applyInArrow(probe, "task long, part long, marks binary")
            .groupBy("task").applyInArrow(match, "part long, hits binary").where(F.octet_length("hits") > 0))


def earliest_holders(texts: DataFrame, hits: DataFrame, window: int, block: int, tasks: int) -> DataFrame:
    """``part, windows, docs``: packed hashes of repeated windows and the smallest ids that hold them."""
    def extend(table: pa.Table, hits: pa.Table) -> pa.Table:
        anchors = np.unique(_joined(hits, "hits", np.uint32))
        found, docs = [], []
        for _, ids, words, hashes in _read(table) if len(anchors) else ():
            starts, owner = window_starts(words.bounds, window)
            if len(starts):
                blocks = _short(window_hashes(hashes, block))
                before = np.zeros(len(blocks) + 1, dtype=np.int64)
                before[_found(blocks, anchors, 30)[0] + 1] = 1
                before = np.cumsum(before)
                near = before[starts + window - block + 1] > before[starts]
                found.append(window_hashes(hashes, window)[starts[near]])
                docs.append(ids[owner[near]])
        hashes, low, several = _by_hash(_all(found, np.uint64), _all(docs, np.int64))
        return _packed(table["part"][0].as_py() if len(table) else 0, tasks, hashes, hashes=hashes, docs=low, several=several)

    def compare(table: pa.Table) -> pa.Table:
        hashes, docs = _joined(table, "hashes", np.uint64), _joined(table, "docs", np.int64)
        known, low, _ = _by_hash(hashes, docs)
        earliest = low[np.searchsorted(known, hashes)]
        chosen = np.flatnonzero((earliest < docs) | _joined(table, "several", np.bool_))
        return _answers(table, "hashes", 8, chosen, windows=hashes[chosen], docs=earliest[chosen])

    return (texts.groupBy("part").cogroup(hits.groupBy("part")).applyInArrow(extend, "task long, part long, hashes binary, docs binary, several binary")
            .groupBy("task").applyInArrow(compare, "part long, windows binary, docs binary").where(F.octet_length("windows") > 0))


def _all(arrays: list[np.ndarray], dtype: type) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.zeros(0, dtype=dtype)


def kept_text(words: Words, removed: np.ndarray) -> list[bytes]:
    """The words of each text that are not ``removed``, joined by single spaces."""
    size = len(words.data)
    ends = np.repeat(words.bounds[1:], words.counts)
    last = np.arange(len(words.starts)) == ends - 1
    change = np.zeros(size + 1, dtype=np.int8)
    change[words.starts[~removed]] = 1
    # One white space byte stays behind each word but the last of a text.
    change[(words.ends + ~last)[~removed]] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    kept = np.where(IS_SPACE[words.data], np.uint8(0x20), words.data)[inside].tobytes()
    places = np.concatenate([[0], np.cumsum(inside)])
    edges = np.append(words.starts, size)[words.bounds]
    return [kept[a:b].rstrip(b" ") for a, b in zip(places[edges[:-1]].tolist(), places[edges[1:]].tolist(), strict=True)]


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` of every row, with the kept words joined by spaces.

    A word goes if it lies in a run of ``window`` words that also starts in a document with a
    smaller ``doc_id``; runs are judged on the texts as given.  Repeats within one document
    stay.  Null text has no words.  ``doc_id`` is an integer; rows that repeat one count as parts
    of one document, and those without one as the latest document.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks, parts, block = max(1, -(-size // TASK_BYTES)), max(1, -(-size // PART_BYTES)), window // 2
    texts = texts.select(F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"), "doc_id", "text")
    holders = earliest_holders(texts, anchor_hits(texts, block, tasks), window, block, tasks)

    def cut(table: pa.Table, holders: pa.Table) -> pa.Table:
        known, earliest = _joined(holders, "windows", np.uint64), _joined(holders, "docs", np.int64)
        order = np.argsort(known)
        known, earliest = known[order], earliest[order]
        done = []
        for rows, ids, words, hashes in _read(table):
            depth = np.zeros(len(words.starts) + 1, dtype=np.int64)
            starts, owner = window_starts(words.bounds, window)
            if len(starts):
                at, places = _found(window_hashes(hashes, window)[starts], known, 64)
                starts = starts[at[earliest[places] < ids[owner[at]]]]
                depth[starts] += 1
                depth[starts + window] -= 1
            removed = np.cumsum(depth[:-1]) > 0
            counts = np.concatenate([[0], np.cumsum(removed)])[words.bounds]
            done.append(pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(kept_text(words, removed), pa.binary()), pa.array(words.counts), pa.array(np.diff(counts))], schema))
        return pa.Table.from_batches(done, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.binary()), ("n_words", pa.int64()), ("n_removed", pa.int64())])
    return (texts.groupBy("part").cogroup(holders.groupBy("part")).applyInArrow(cut, "doc_id long, text binary, n_words long, n_removed long")
            .withColumn("text", F.col("text").cast("string")))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    kept = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
