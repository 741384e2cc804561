"""Packing of tokenized documents into sequences that all hold the corpus's mixture of sources.

Every source is a queue of tokens.  Deficit round-robin fills one sequence after another: each
source earns its share of the room, the source that is owed most takes the next turn, and what it
takes beyond or short of its due is carried to the next sequence.

The queues are cut into shards that are packed apart.  A shard gets of every queue the range of
tokens between its own share and the next shard's, so what rounding leaves over in one shard is
made good by the next.  Only lengths are shuffled for this.  The tokens themselves are written
once and joined to their places at the end.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamflow.llm.scratch import cut_lineage
from roamflow.llm.tokens import SpacedTokenizer
from roamflow.llm.words import text_chunks
from roamflow.session import scratch_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Tokens that a source takes at least when it has a turn, so that rare sources aren't crumbled.
TURN_TOKENS = 128
# Tokens that one task packs.
SHARD_TOKENS = 1 << 22
# Documents whose places in the queues one task sums up.
BUCKET_DOCUMENTS = 1000
# Text bytes tokenized together; a larger chunk repeats more of its words.
CHUNK_BYTES = 4 << 20


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> SpacedTokenizer:
    return SpacedTokenizer(path)


def token_ids(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, source, doc_tokens, ids``: each text's token ids and then one end mark.

    ``ids`` holds little-endian numbers of two bytes each, or four for a vocabulary of more than
    65,536 ids.  Null text counts as empty.
    """
    id_type, source_type = (documents.schema[c].dataType.simpleString() for c in ("doc_id", "source"))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(vocabulary)
        width = id_width(tokenizer)
        for batch in text_chunks(batches, "text", CHUNK_BYTES):
            ids, bounds = tokenizer.encode(batch.column("text"), END_OF_DOCUMENT)
            data = pa.py_buffer(ids.astype(f"<u{width}"))
            packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds * width), data])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), pa.array(np.diff(bounds)), packed.cast(pa.binary())],
                                             ["doc_id", "source", "doc_tokens", "ids"])

    return documents.select("doc_id", "source", "text").mapInArrow(tokenize, f"doc_id {id_type}, source {source_type}, doc_tokens long, ids binary")


def id_width(tokenizer: SpacedTokenizer) -> int:
    return 2 if tokenizer.tokenizer.get_vocab_size() <= 1 << 16 else 4


def deal_turns(tokens: np.ndarray, limit: int, turn: int) -> np.ndarray:
    """Turns as rows of source, tokens taken, sequence and offset in it.

    ``tokens`` are the lengths of the sources' queues, all of which are used up.  What does not
    fill a whole sequence at the end goes to shorter ones whose lengths are powers of two.
    """
    total = int(tokens.sum())
    rest = total % limit
    rooms = [limit] * (total // limit) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]
    left, owed, shares = tokens.tolist(), np.where(tokens > 0, 0.0, -np.inf), tokens / max(total, 1)
    turns = []
    for sequence, room in enumerate(rooms):
        owed += shares * room
        filled = 0
        while filled < room:
            source = int(owed.argmax())
            taken = min(left[source], room - filled, max(turn, int(owed[source])))
            turns.append((source, taken, sequence, filled))
            filled += taken
            left[source] -= taken
            owed[source] = owed[source] - taken if left[source] else -np.inf
    return np.array(turns, dtype=np.int64).reshape(-1, 4)


def place_slices(queue: np.ndarray, lengths: np.ndarray, limit: int, turn: int) -> tuple[np.ndarray, ...]:
    """Cut document slices where turns end: slice, start in it, length, sequence and offset.

    ``queue`` numbers the source of each slice; slices are sorted by it and by their place.
    """
    turns = deal_turns(np.bincount(queue, weights=lengths).astype(np.int64), limit, turn)
    turns = turns[np.argsort(turns[:, 0], kind="stable")]
    # Slices and turns both cover all queues laid end to end.
    slices = np.cumsum(lengths) - lengths
    begins = np.cumsum(turns[:, 1]) - turns[:, 1]
    starts = np.union1d(slices, begins)
    ends = np.append(starts[1:], lengths.sum())
    own, its = np.searchsorted(slices, starts, "right") - 1, np.searchsorted(begins, starts, "right") - 1
    return own, starts - slices[own], ends - starts, turns[its, 2], turns[its, 3] + starts - begins[its]


def queue_slices(lengths: DataFrame, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """``shard, source, place, row, start, length``: every document's tokens dealt to shards.

    ``lengths`` has ``row``, ``source`` and ``doc_tokens``.  Documents queue in random order.
    """
    total, documents = lengths.agg(F.coalesce(F.sum("doc_tokens"), F.lit(0)), F.count("*")).first()
    shards = max(1, -(-total // shard_tokens))
    bucketed = lengths.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(max(1, -(-documents // BUCKET_DOCUMENTS)))))
    queues = Window.partitionBy("source")
    sizes = (bucketed.groupBy("source", "bucket").agg(F.sum("doc_tokens").alias("size"))
             .select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), F.sum("size").over(queues).alias("queue"),
                     (F.sum("size").over(queues.orderBy("bucket")) - F.col("size")).alias("before")))
    # The buckets are even, and a bucket's sources stay together in its task.
    inside = F.sum("doc_tokens").over(Window.partitionBy("bucket", "source").orderBy("row")) - F.col("doc_tokens")
    placed = (bucketed.repartition("bucket").withColumn("inside", inside)
              .join(sizes, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
              .withColumn("place", F.col("before") + F.col("inside")))
    # Shard k has the places from floor(queue * k / shards) on.  Decimals hold the large products.
    wide, count = "CAST({} AS DECIMAL(19, 0))", f"CAST({shards} AS DECIMAL(19, 0))"
    shard_of = f"CAST(({wide} * {count} - 1) div {wide.format('queue')} AS BIGINT)"
    first, last = shard_of.format("(place + 1)"), shard_of.format("(place + doc_tokens)")
    begin = f"CAST({wide.format('queue')} * {wide} div {count} AS BIGINT)"
    return (placed.withColumn("shard", F.explode(F.expr(f"sequence({first}, {last})")))
            .withColumn("from", F.greatest("place", F.expr(begin.format("shard"))))
            .withColumn("to", F.least(F.col("place") + F.col("doc_tokens"), F.expr(begin.format("(shard + 1)"))))
            .select("shard", "source", F.col("from").alias("place"), "row", (F.col("from") - F.col("place")).alias("start"), (F.col("to") - F.col("from")).alias("length")))


def pack_by_mixture(documents: DataFrame, vocabulary: str, limit: int = SEQUENCE_TOKENS, turn: int = TURN_TOKENS,
                    shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pack all documents; one row per piece with its token ids and its place in a sequence.

    Takes ``doc_id``, ``source`` and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``start`` (tokens of the document before the piece), ``length``, ``ids`` (little-endian
    numbers of four bytes each), ``doc_tokens``, ``sequence_id``, ``offset`` and ``source``.

    The target of each sequence is the sources' shares of all tokens, since every token is packed
    once.  No sequence is padded: at a shard's end some have a power of two below ``limit``.
    Null text gives the end mark alone, and a null source is a source of its own.  Equal rows are
    separate documents.  An empty table gives no rows.
    """
    spark, folder = documents.sparkSession, scratch_path(documents.sparkSession, "token-ids")
    token_ids(documents, vocabulary).withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.parquet(folder)

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("source", "ascending"), ("place", "ascending")])
        codes = table["source"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        own, start, length, sequence, offset = place_slices(codes, table["length"].to_numpy(), limit, turn)
        shard = int(table["shard"][0].as_py())
        return pa.table({"row": table["row"].take(pa.array(own)), "start": table["start"].to_numpy()[own] + start, "length": length,
                         "sequence_id": (shard << 32) + sequence, "offset": offset})

    pieces = (queue_slices(tokens.select("row", "source", "doc_tokens"), shard_tokens)
              .groupBy("shard").applyInArrow(pack, "row long, start long, length long, sequence_id long, offset long"))
    pieces = pieces.groupBy("row").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces"))
    id_type, source_type = (documents.schema[c].dataType.simpleString() for c in ("doc_id", "source"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = id_width(_tokenizer(vocabulary))
        for batch in batches:
            lists = batch.column("pieces")
            own, flat = lists.value_parent_indices(), lists.flatten()
            start, length = (flat.field(c).to_numpy() for c in ("start", "length"))
            ids = batch.column("ids")
            before = np.frombuffer(ids.buffers()[1], dtype=np.int32)[ids.offset:ids.offset + len(ids)].astype(np.int64) // width
            data = np.frombuffer(ids.buffers()[2], dtype=f"<u{width}")
            ends = np.cumsum(length)
            at = np.repeat(before[own.to_numpy()] + start - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)
            bounds = np.concatenate([[0], ends]).astype(np.int64) * 4
            cut_ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(flat), [None, pa.py_buffer(bounds), pa.py_buffer(data[at].astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(own), flat.field("start"), flat.field("length"), cut_ids.cast(pa.binary()), batch.column("doc_tokens").take(own),
                 flat.field("sequence_id"), flat.field("offset"), batch.column("source").take(own)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "source"])

    return (tokens.join(pieces, "row").select("doc_id", "source", "doc_tokens", "ids", "pieces")
            .mapInArrow(cut, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, source {source_type}"))


def documents_by_mixture(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed, with the byte-level vocabulary in the folder TOKENIZER_DIR names.

    Each piece has the CRC-32 of its ids in place of the ids.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_by_mixture(spark.read.parquet(f"{root}/documents.parquet"), vocabulary)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")
