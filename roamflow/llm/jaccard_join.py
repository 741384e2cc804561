"""Join of texts whose word n-gram sets have a high Jaccard similarity.

MinHash signatures are cut into bands.  Texts that agree in a band are candidates.  Candidates
are gathered into groups, and within a group every pair is verified on the full n-gram sets.

* Texts with equal n-gram sets are one class.  Only one member of it is compared, with the
  number of members as its weight.
* A large group is cut into blocks, and each pair of blocks is a task of its own.  A task
  returns one row per text (how many texts it links to, and the smallest linked id), not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamflow.llm.components import connected_components, local_roots
from roamflow.llm.scratch import cut_lineage
from roamflow.llm.words import Words, mix, text_chunks, window_hashes, window_starts

NGRAM_WORDS = 5
SIMILARITY = 0.8
# Share of the pairs at exactly the least similarity that some band must bring together.
TARGET_RECALL = 0.999
MOST_HASHES = 160
# Most texts and n-grams in a block of a large group, on average, and n-grams in a task that takes
# several small groups.  Comparing takes about 100 bytes per n-gram.
BLOCK_TEXTS, BLOCK_NGRAMS = 512, 500_000
TASK_NGRAMS = 1_000_000


def choose_bands(similarity: float = SIMILARITY, recall: float = TARGET_RECALL, most: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows) with the most rows, and so the fewest false candidates, that reach ``recall``."""
    chosen = None
    for rows in range(1, most + 1):
        share = similarity ** rows
        bands = 1 if share >= recall else int(np.ceil(np.log1p(-recall) / np.log1p(-share)))
        if bands * rows <= most:
            chosen = bands, rows
    if chosen is None:
        raise ValueError("no banding reaches this recall with so few hashes")
    return chosen


def ngram_sets(texts: pa.Array, size: int = NGRAM_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of all texts, and the bounds of each text's set.

    A text of fewer than ``size`` words is a single n-gram; a text without words has none.
    """
    words = Words.read(texts)
    hashes = words.hashes()
    starts, owner = window_starts(words.bounds, size)
    values = window_hashes(hashes, size)[starts] if len(starts) else hashes[:0]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        whole = [np.bitwise_xor.reduce(mix(hashes[words.bounds[i]:words.bounds[i + 1]] + np.arange(words.counts[i], dtype=np.uint64))) for i in short]
        owner, values = np.append(owner, short), np.append(values, np.array(whole, dtype=np.uint64))
    order = np.lexsort([values, owner])
    owner, values = owner[order], values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def band_hashes(values: np.ndarray, bounds: np.ndarray, bands: int, rows: int, seed: int = 11) -> np.ndarray:
    """MinHash band hashes of non-empty sets, as (set, band)."""
    rng = np.random.default_rng(seed)
    factors = rng.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    low = (values >> np.uint64(32)).astype(np.uint32)
    joined = np.zeros((len(bounds) - 1, bands), dtype=np.uint64)
    for i, (factor, shift) in enumerate(zip(factors, shifts, strict=True)):
        least = np.minimum.reduceat(low * factor + shift, bounds[:-1])
        band = joined[:, i // rows]
        band[:] = mix(band + least + np.uint64(i))
    return joined


def text_signatures(documents: DataFrame, bands: int, rows: int) -> DataFrame:
    """``doc_id, ngrams, set_id, bands`` of every row; no ``set_id`` where a text has no words."""
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, ngrams long, set_id string, bands array<long>"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            values, bounds = ngram_sets(batch.column("text"))
            counts = np.diff(bounds)
            filled = np.flatnonzero(counts)
            names, hashes = np.full(len(counts), None, dtype=object), np.full(len(counts), None, dtype=object)
            if len(filled):
                inner = np.append(bounds[filled], bounds[-1])
                sums = np.add.reduceat(mix(values), inner[:-1]), np.add.reduceat(mix(values + np.uint64(1)), inner[:-1])
                names[filled] = [f"{a:016x}{b:016x}" for a, b in zip(*(s.tolist() for s in sums), strict=True)]
                hashes[filled] = list(band_hashes(values, inner, bands, rows).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(names, pa.string()), pa.array(hashes, pa.list_(pa.int64()))],
                ["doc_id", "ngrams", "set_id", "bands"])

    return documents.select("doc_id", "text").mapInArrow(sign, schema)


def _links_between(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sets are similar, from their exact intersections."""
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    column, owner = place[column[keep]], owner[keep]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    step = 4096
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for start in range(0, int(shared.sum()), step):
        part = slice(*np.searchsorted(column, [start, start + step]))
        has = np.zeros((len(sets), step), dtype=np.float32)
        has[owner[part], column[part] - start] = 1
        common += has @ has.T
    linked = common / (sizes[:, None] + sizes - common) >= similarity
    np.fill_diagonal(linked, False)
    return linked


def _verified(similarity: float):
    def verify(table: pa.Table) -> pa.Table:
        """Links within the groups of one task, or between two blocks of a large group."""
        ids, weights = table["doc_id"].to_numpy(), table["copies"].to_numpy()
        groups, blocks = table["group"].to_numpy(), table["block"].to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in table["ngrams"].to_pylist()]
        # One of the two blocks may be empty.
        two_blocks = table["task"][0].as_py() != -1 and table["left"][0] != table["right"][0]
        found = []
        order = np.lexsort([ids, groups])
        # A row that repeats a document brings the same text again.
        order = order[np.append(True, (np.diff(ids[order]) != 0) | (np.diff(groups[order]) != 0))]
        for rows in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
            linked = _links_between([sets[i] for i in rows], similarity)
            if two_blocks:
                own = blocks[rows]
                linked &= own[:, None] != own  # links within a block are another task's
            some = np.flatnonzero(linked.any(axis=1))
            linked = linked[np.ix_(some, some)]
            rows = rows[some]
            found.append((ids[rows], local_roots(linked, ids[rows], ids[rows])[0], linked @ weights[rows]))
        columns = (np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True))
        return pa.table(dict(zip(("doc_id", "root", "links"), columns, strict=True)))
    return verify


def similar_texts(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every row of ``documents``.

    ``n_links`` counts the other documents whose n-gram set has at least ``similarity`` with this one,
    copies included.  ``class_id`` is the smallest ``doc_id`` that can be reached over such
    links, itself included.  A null text or one without words links to nothing, not even to its
    like.  ``doc_id`` is an integer; rows that repeat one, with the same text, stand for one document.
    """
    bands, rows = choose_bands(similarity)
    signed = cut_lineage(text_signatures(documents, bands, rows))
    single = signed.where("set_id IS NOT NULL").dropDuplicates(["set_id", "doc_id"])
    classes = cut_lineage(single.groupBy("set_id").agg(
        F.min("doc_id").alias("member"), F.count("*").alias("copies"), F.first("ngrams").alias("ngrams"), F.first("bands").alias("bands")))

    buckets = classes.select("member", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("member").alias("low"), F.max("member").alias("high")).where("low < high")
    groups = connected_components(buckets.join(shared, "band").select(F.col("member").alias("a"), F.col("low").alias("b")))
    members = cut_lineage(groups.join(classes.drop("bands", "set_id"), F.col("node") == F.col("member"))
                          .select(F.col("member").alias("doc_id"), F.col("component").alias("group"), "copies", "ngrams"))
    links = _verify_groups(documents, members, similarity)

    linked = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    joined = connected_components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    found = (classes.select("set_id", "member", "copies")
             .join(linked.withColumnRenamed("doc_id", "member"), "member", "left")
             .join(joined.withColumnRenamed("node", "member"), "member", "left")
             .select("set_id", F.coalesce("component", "member").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (signed.select("doc_id", "set_id").join(found, "set_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def _verify_groups(documents: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """``doc_id, root, links`` of every verified member, one row for each task that links it."""
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("ngrams") / BLOCK_NGRAMS))
    sizes = members.groupBy("group").agg(blocks.alias("blocks"))
    tasks = max(1, -(-(members.agg(F.sum("ngrams")).first()[0] or 0) // TASK_NGRAMS))
    placed = (members.drop("ngrams").join(sizes, "group")
              .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            values, bounds = ngram_sets(batch.column("text"))
            sets = pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
            place = batch.schema.get_field_index("text")
            yield pa.RecordBatch.from_arrays([*batch.columns[:place], sets], [*batch.schema.names[:place], "ngrams"])

    texts = (documents.select("doc_id", "text").join(placed, "doc_id")
             .select("doc_id", "group", "copies", "blocks", "block", "text")
             .mapInArrow(read, "doc_id long, group long, copies long, blocks long, block long, ngrams binary"))
    # Every block meets every other one; groups of one block share tasks.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    alone = F.col("blocks") == 1
    task = [F.when(alone, -1).otherwise(F.col("group")).alias("task"),
            F.when(alone, F.pmod(F.xxhash64("group"), F.lit(tasks))).otherwise(F.least("block", "other")).alias("left"),
            F.greatest("block", "other").alias("right")]
    return cut_lineage(texts.select("doc_id", "group", "copies", "block", "ngrams", "blocks", other)
                       .select("doc_id", "group", "copies", "block", "ngrams", *task)
                       .groupBy("task", "left", "right").applyInArrow(_verified(similarity), "doc_id long, root long, links long"))


def keep_one_of_similar(documents: DataFrame) -> DataFrame:
    """The documents without those that a linked document with a smaller ``doc_id`` stands for."""
    dropped = similar_texts(documents).where("doc_id <> class_id").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Classes of near-duplicate documents, with each document's number of links."""
    return similar_texts(spark.read.parquet(f"{root}/documents.parquet"))
