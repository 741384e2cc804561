"""Packing of tokenized documents into training sequences by best-fit decreasing.

Documents are tokenized where they are read, and only their lengths travel.  The lengths are
dealt at random to shards of bounded size.  Each shard sorts its pieces by falling length and
puts each into the open sequence with the least room that still takes it.  A segment tree over
the possible remaining capacities finds that sequence in logarithmic time.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamflow.llm.scratch import cut_lineage
from roamflow.llm.tokens import WordTokenizer
from roamflow.llm.words import text_chunks

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
# Text bytes tokenized together; a larger chunk repeats more of its words.
CHUNK_BYTES = 4 << 20
# Pieces that one task packs.  A shard ends with one poorly filled sequence or so.
SHARD_PIECES = 50_000

PIECE_FIELDS = "piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def tokenized_pieces(documents: DataFrame, vocabulary: str, limit: int = SEQUENCE_TOKENS, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keys, piece, start, length, ids_crc32`` of every document's tokens.

    A document is the ids of its text and then one end mark; null text counts as empty.  Only
    documents of more than ``limit`` tokens are cut, into pieces of ``limit`` and a last rest.
    """
    key_types = ", ".join(f"{key} {documents.schema[key].dataType.simpleString()}" for key in keys)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(vocabulary)
        for batch in text_chunks(batches, "text", CHUNK_BYTES):
            ids, bounds = tokenizer.encode(batch.column("text"), END_OF_DOCUMENT)
            counts = -(-np.diff(bounds) // limit)
            owner = np.repeat(np.arange(len(counts)), counts)
            piece = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
            start = piece * limit
            length = np.minimum(np.diff(bounds)[owner] - start, limit)
            first = bounds[owner] + start
            crc = np.fromiter(map(zlib.crc32, map(ids.__getitem__, map(slice, first.tolist(), (first + length).tolist()))), dtype=np.int64, count=len(owner))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(key).take(pa.array(owner)) for key in keys), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))],
                [*keys, "piece", "start", "length", "ids_crc32"])

    return documents.select(*keys, "text").mapInArrow(tokenize, f"{key_types}, {PIECE_FIELDS}")


class OpenSequences:
    """Open sequences by remaining capacity, with a segment tree over the capacities.

    A leaf counts the open sequences with exactly that capacity and a node those below it.
    """

    def __init__(self, limit: int):
        self.leaves = 1 << limit.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(limit + 1)]

    def add(self, capacity: int, sequence: int) -> None:
        self.open[capacity].append(sequence)
        self._change(capacity, 1)

    def _change(self, capacity: int, by: int) -> None:
        node = self.leaves + capacity
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the (capacity, sequence) that fits ``length`` most tightly."""
        node = self.leaves + length
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._change(capacity, -1)
        return capacity, self.open[capacity].pop()


def best_fit_decreasing(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    sequences, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    bins, used = OpenSequences(limit), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = bins.take(length)
        if found is None:
            found, used = (limit, used), used + 1
        capacity, sequence = found
        sequences[i], offsets[i] = sequence, limit - capacity
        if capacity > length:
            bins.add(capacity - length, sequence)
    return sequences, offsets


def pack_pieces(pieces: DataFrame, limit: int = SEQUENCE_TOKENS, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` of 1 to ``limit``.  Equal rows are
    packed as separate pieces.  An empty input gives an empty result.
    """
    pieces = cut_lineage(pieces)
    shards = max(1, -(-pieces.count() // shard_pieces))

    def pack(table: pa.Table) -> pa.Table:
        sequences, offsets = best_fit_decreasing(table["length"].to_numpy(), limit)
        base = int(table["shard"][0].as_py()) << 40
        return table.drop(["shard"]).append_column("sequence_id", pa.array(sequences + base)).append_column("offset", pa.array(offsets))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
            .groupBy("shard").applyInArrow(pack, f"{columns}, sequence_id long, offset long"))


def pack_documents(documents: DataFrame, vocabulary: str, limit: int = SEQUENCE_TOKENS, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Tokenize and pack whole documents; one row per piece with its place in a sequence.

    The columns named in ``keys`` tell which document a piece is from.
    """
    return pack_pieces(tokenized_pieces(documents, vocabulary, limit, keys), limit)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed, with the word vocabulary in the folder TOKENIZER_DIR names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), vocabulary)
