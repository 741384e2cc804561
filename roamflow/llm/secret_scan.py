"""Scan for credentials: fixed patterns, and formats inferred from what the patterns find.

The patterns label credentials in a bounded sample of documents.  From each kind an automaton
learns the format (``roamflow.llm.automata``), and another one learns ordinary long tokens.
Every long token of every text is then scored by format likelihood.  A token that fits a
credential format, and fits it better than it fits ordinary tokens, is reported although no
pattern names it.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamflow.llm.automata import Automaton
from roamflow.llm.scratch import cut_lineage
from roamflow.llm.words import text_chunks

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGNED_LETTERS = 6
# The longest match fails where it is too short, so asking for the length at once is the same.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

# Bounds of the training sample, whatever the size of the corpus.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_STRINGS = 1_500
# Share of a kind's own examples that score too low to count as its format.
MISSED = 0.02

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns as (kind, start, end), by start and then by kind."""
    spans = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= ASSIGNED_LETTERS]
    spans += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def free_tokens(text: str, taken: list[Span]) -> Iterator[re.Match]:
    """Long tokens that overlap none of the spans."""
    # Both are in order of their start, so they are walked together.
    at, reached = 0, 0
    for match in TOKEN.finditer(text):
        while at < len(taken) and taken[at][1] < match.end():
            reached = max(reached, taken[at][2])
            at += 1
        if reached <= match.start():
            yield match


def labelled_strings(text: str) -> Iterator[tuple[str, str]]:
    """(kind, string) of the credentials in a text, and its other long tokens as ``plain``."""
    spans = pattern_spans(text)
    for kind, start, end in spans:
        string = text[start:end]
        yield kind, ASSIGN.match(string)[2] if kind == "assign" else string
    for match in free_tokens(text, spans):
        yield "plain", match[0]


@dataclass
class FormatModel:
    """Automata of the credential kinds with their least scores, and that of ordinary tokens."""

    formats: dict[str, tuple[Automaton, float]] = field(default_factory=dict)
    plain: Automaton | None = None
    known: dict[str, bool] = field(default_factory=dict)

    @classmethod
    def fit(cls, strings: dict[str, list[str]]) -> FormatModel:
        model = cls(plain=Automaton(strings["plain"]) if strings.get("plain") else None)
        for kind in KINDS[:3]:
            # Short values say little about a format, and no token as short is scored.
            own = [s for s in strings.get(kind, []) if TOKEN.fullmatch(s)]
            if own:
                automaton = Automaton(own)
                scores = sorted(map(automaton.score, own))
                model.formats[kind] = automaton, scores[int(MISSED * len(scores))]
        return model

    def is_credential(self, token: str) -> bool:
        if token not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            plain = self.plain.score(token) if self.plain else -math.inf
            self.known[token] = any((s := a.score(token)) >= least and s > plain for a, least in self.formats.values())
        return self.known[token]

    def spans(self, text: str, base: list[Span]) -> list[Span]:
        """``base`` and the tokens that fit a format, in order."""
        found = [("format", m.start(), m.end()) for m in free_tokens(text, base) if self.is_credential(m[0])]
        return sorted(base + found, key=lambda s: (s[1], KINDS.index(s[0]))) if found else base


def fit_formats(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> FormatModel:
    """Learn the formats from at most about ``sample`` documents, chosen by a hash of ``doc_id``."""
    share = min(1.0, sample / max(1, documents.count()))
    chosen = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("text")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pair for text in batch.column(0).to_pylist() if text for pair in labelled_strings(text)]
            yield pa.RecordBatch.from_pylist([{"kind": k, "string": s} for k, s in found], pa.schema([("kind", pa.string()), ("string", pa.string())]))

    strings = defaultdict(list)
    distinct = cut_lineage(chosen.mapInArrow(label, "kind string, string string").distinct())
    for kind in (*KINDS[:3], "plain"):
        rows = distinct.where(F.col("kind") == kind).orderBy(F.xxhash64("string"), "string").limit(SAMPLE_STRINGS)
        strings[kind] = [r["string"] for r in rows.collect()]
    return FormatModel.fit(strings)


def scan_secrets(documents: DataFrame, model: FormatModel) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end), to ``documents``.

    Positions count code points and the end is exclusive.  Null and empty texts have no secrets.
    All columns of ``documents`` stay; one named ``secrets`` is replaced.
    """
    kept = documents.drop("secrets")
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            found = [model.spans(text, pattern_spans(text)) if text else [] for text in batch.column("text").to_pylist()]
            column = pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in own] for own in found], spans)
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "secrets"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(scan, f"{columns}, secrets array<struct<kind: string, start: long, end: long>>")


def blot_out(text: str, spans: list[Span]) -> str:
    """``text`` with ``[secret]`` in place of each span; overlapping spans become one."""
    kept, done = [], 0
    for _, start, end in spans:
        if start >= done:
            kept += [text[done:start], "[secret]"]
        done = max(done, end)
    return "".join([*kept, text[done:]])


def redact_secrets(documents: DataFrame) -> DataFrame:
    """Replace each secret in the texts by ``[secret]`` and keep every document and column.

    ``n_chars``, if there, is counted anew.
    """
    model = fit_formats(documents)
    place = documents.columns.index("text")

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            texts = [blot_out(text, model.spans(text, pattern_spans(text))) if text else text for text in batch.column(place).to_pylist()]
            yield batch.set_column(place, "text", pa.array(texts, pa.string()))

    redacted = documents.mapInArrow(redact, documents.schema)
    if "n_chars" in documents.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return redacted


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scanned = scan_secrets(documents, fit_formats(documents))
    base = F.filter("secrets", lambda s: s["kind"] != "format")

    def places(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scanned.select("doc_id", *map(count, KINDS[:3]), F.sha2(places(base).cast("binary"), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))
