"""Choosing the documents that look most like a target corpus, by importance resampling.

Texts are reduced to lower-case words joined by single spaces.  Every run of a few words is a
feature, hashed into a fixed number of buckets by its CRC-32.  A document's weight says how much
more common its buckets are in the target than in the whole collection, and noise that depends on
its id alone turns the highest scores into a random draw in proportion to the weights.

A text is scanned once.  The running CRC is kept at every word, and the CRC of any run of words
follows from the two at its ends, so runs of many lengths cost no further reading.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamflow.llm.crc import extend, part_crcs
from roamflow.llm.scratch import cut_lineage
from roamflow.llm.words import text_bytes, text_chunks, window_starts

BUCKETS = 10_000
# Shortest and longest runs of words that are features.
RUN_WORDS = (1, 1)
LEAST_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024

# ASCII letters in lower case and digits are kept, all other ASCII separates words, and bytes of
# longer characters are parts of words.
_NORMALISED = bytes(byte + 32 if 0x41 <= byte <= 0x5A else byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256))


def hashed_runs(texts: pa.Array, runs: tuple[int, int] = RUN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of words, the text that holds it, and the number of words of each text."""
    data, offsets = text_bytes(texts)
    text = data.tobytes().translate(_NORMALISED)
    split = [text[start:end].split() for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
    counts = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
    words, total = (word for own in split for word in own), int(counts.sum())
    lengths = np.fromiter((len(word) for own in split for word in own), dtype=np.int64, count=total)
    # One scan over all words, with a space before each.
    through = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), dtype=np.uint32, count=total + 1)
    before = extend(through[:-1], 0x20)
    ends = np.cumsum(lengths + 1)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    found, owners = [], []
    for size in range(runs[0], runs[1] + 1):
        first, owner = window_starts(bounds, size)
        last = first + size - 1
        found.append(part_crcs(before[first], through[last + 1], ends[last] - ends[first] + lengths[first]))
        owners.append(owner)
    return np.concatenate(found), np.concatenate(owners), counts


def bucket_counts(texts: DataFrame, runs: tuple[int, int] = RUN_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """Number of features of all texts (column ``text``) in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, dtype=np.int64)
        for batch in text_chunks(batches, "text"):
            totals += np.bincount(hashed_runs(batch.column("text"), runs)[0] % buckets, minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "features"])

    counts = np.zeros(buckets, dtype=np.int64)
    found = texts.select("text").mapInArrow(count, "bucket long, features long").groupBy("bucket").agg(F.sum("features").alias("features"))
    for bucket, features in found.collect():
        counts[bucket] = features
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and the source."""
    sizes = (int(source.sum()) + len(source)) / (int(target.sum()) + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) / (s + 1) * sizes)) for s, t in zip(source.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def importance_scores(documents: DataFrame, target: DataFrame, runs: tuple[int, int] = RUN_WORDS, buckets: int = BUCKETS,
                      seed: int = SEED) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document.

    ``weight`` is the mean gain of a document's features, rounded down, and 0 without any.
    ``score`` adds standard Gumbel noise in thousandths, drawn from the seed and ``doc_id``.
    """
    gains = bucket_gains(bucket_counts(documents, runs, buckets), bucket_counts(target, runs, buckets))
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            hashes, owners, words = hashed_runs(batch.column("text"), runs)
            features = np.bincount(owners, minlength=len(words))
            # Sums of whole numbers stay exact in doubles.
            sums = np.bincount(owners, weights=gains[hashes % buckets], minlength=len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (words, features, sums // np.maximum(features, 1)))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    weighed = documents.select("doc_id", "text").mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))


def resample(documents: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
             runs: tuple[int, int] = RUN_WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Score all documents and rank those drawn: ``doc_id, n_words, n_features, weight, score, rank``.

    ``documents`` needs ``doc_id`` and ``text`` and ``target`` needs ``text``; other columns are
    ignored.  Of the documents with ``least_words`` words or more, ``percent`` in 100 are drawn,
    rounded down: the highest scores, ties to the smaller ``doc_id``.  ``rank`` is null for all
    others.  Null text has no words.  A document without ``doc_id`` has no score and is never
    drawn, because its draw could not be repeated.  Equal rows are ranked one after another.
    """
    scored = cut_lineage(importance_scores(documents, target, runs, buckets, seed))
    may = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    # Scores are whole numbers of a few ten thousand different values, however many documents.
    levels = scored.where(may).groupBy("score").agg(F.count("*").alias("level"))
    above = levels.select(F.col("score").alias("_score"), (F.sum("level").over(Window.orderBy(F.desc("score"))) - F.col("level")).alias("above"),
                          F.floor(F.sum("level").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    joined = scored.join(above, may & (F.col("score") == F.col("_score")), "left")
    reached = joined.where("above < drawn")
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id")) + F.col("above")
    ranked = reached.withColumn("rank", F.when(place <= F.col("drawn"), place))
    rest = joined.where("above IS NULL OR above >= drawn").withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).drop("_score", "above", "drawn")


def drawn_documents(documents: DataFrame, target: DataFrame, **options: int) -> DataFrame:
    """The documents that :func:`resample` draws, with all their columns."""
    drawn = resample(documents, target, **options).where("rank IS NOT NULL").select(F.col("doc_id").alias("_drawn")).distinct()
    return documents.join(drawn, F.col("doc_id") == F.col("_drawn"), "left_semi")


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """All documents, ranked where they are drawn for their likeness to the benchmark texts."""
    found = resample(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
