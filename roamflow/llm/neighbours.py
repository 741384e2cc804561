"""Approximate nearest neighbours by balanced posting lists.

A bounded sample is split into clusters of equal size, whose centroids form a small-world graph
that every task holds in memory.  Each vector goes to the posting list of its nearest centroid,
and near a boundary to further ones.  A query reads the lists whose centroids are hardly farther
than its nearest one.  How much farther they may be is read off an audit of the sample, in which
the true neighbours are known.

The measure is the inner product.  One more component brings all vectors to the same length, and
the largest inner product then is the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamflow.llm.hnsw import Graph
from roamflow.llm.scratch import cut_lineage
from roamflow.llm.vectors import is_usable, matrix, unit

NEIGHBOURS = 20
# Bound of the sample that the clusters are made from; every vector is indexed all the same.
SAMPLE_VECTORS = 20_000
LIST_VECTORS = 2048
MOST_LISTS = 16_384
# A vector is also put into lists whose centroids are at most this much farther than the nearest.
BOUNDARY, MOST_REPLICAS = 1.05, 4
# Share of the sample's true neighbours that the chosen lists must hold, and queries audited.
AUDIT_RECALL, AUDITED = 0.97, 500
# Vectors and queries that meet in one task.
BLOCK = 8192


def same_length(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors in one more dimension that keep the order of inner products."""
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(axis=1, keepdims=True)))
    return np.hstack([scaled, rest])


def query_direction(vectors: np.ndarray) -> np.ndarray:
    return np.hstack([unit(vectors), np.zeros((len(vectors), 1))])


def balanced_centroids(sample: np.ndarray, count: int, seed: int = 3) -> np.ndarray:
    """Centroids of ``count`` clusters, made by halving the largest cluster again and again.

    Two means give the direction of a cut; the median along it makes both halves equal.
    """
    rng = np.random.default_rng(seed)
    clusters = [np.arange(len(sample))]
    while len(clusters) < count:
        largest = max(range(len(clusters)), key=lambda i: len(clusters[i]))
        rows = clusters.pop(largest)
        if len(rows) < 2:
            clusters.append(rows)
            break
        points = sample[rows]
        a, b = points[rng.choice(len(rows), 2, replace=False)]
        for _ in range(8):
            near_a = points @ (a - b) > 0
            if near_a.all() or not near_a.any():
                break
            a, b = points[near_a].mean(axis=0), points[~near_a].mean(axis=0)
        order = np.argsort(points @ (a - b), kind="stable")
        clusters += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    means = np.stack([sample[rows].mean(axis=0) for rows in clusters])
    return unit(np.where(np.abs(means).max(axis=1, keepdims=True) > 0, means, sample[:1]))


def _distance(nearness: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * nearness))


@dataclass
class PostingLists:
    """Centroids in their graph, and how far from the nearest one a query looks."""

    graph: Graph
    longest: float
    ratio: float = 1.0
    probes: int = 1

    @classmethod
    def fit(cls, sample: np.ndarray, longest: float, lists: int, neighbours: int) -> PostingLists:
        points = same_length(sample, longest)
        index = cls(Graph(balanced_centroids(points, lists)), longest)
        # Audit: how much farther than the nearest is the nearest list that holds a neighbour?
        rows = np.linspace(0, len(sample) - 1, min(AUDITED, len(sample))).astype(int)
        nearness = sample[rows] @ sample.T
        nearness[np.arange(len(rows)), rows] = -np.inf
        true = np.argsort(-nearness, axis=1, kind="stable")[:, :min(neighbours, len(sample) - 1)]
        held = index.lists_of(sample)
        away = _distance(query_direction(sample[rows]) @ index.graph.vectors.T.astype(np.float64))
        away /= np.maximum(away.min(axis=1, keepdims=True), 1e-9)
        needed = np.where(held[true] >= 0, away[np.arange(len(rows))[:, None, None], held[true]], np.inf).min(axis=2)
        if needed.size:
            index.ratio = float(np.quantile(needed, AUDIT_RECALL)) + 1e-6
            index.probes = int((away <= index.ratio).sum(axis=1).max())
        return index

    def _nearest(self, points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        count = min(count, len(self.graph.vectors))
        nodes, near = self.graph.search(points, min(max(2 * count, 32), len(self.graph.vectors)))
        return nodes[:, :count], _distance(near[:, :count])

    def lists_of(self, vectors: np.ndarray) -> np.ndarray:
        """Lists that hold each vector, nearest first, filled up with -1.

        Of the centroids near a boundary, those that lie closer to a chosen one than to the vector
        are left out: their lists are searched together anyway.
        """
        nodes, away = self._nearest(same_length(vectors, self.longest), MOST_REPLICAS)
        chosen = (nodes >= 0) & (away <= BOUNDARY * away[:, :1])
        places = self.graph.vectors[nodes]
        for i in range(1, nodes.shape[1]):
            between = _distance(np.einsum("nd,nkd->nk", places[:, i], places[:, :i]))
            chosen[:, i] &= ~(chosen[:, :i] & (between < away[:, i, None])).any(axis=1)
        return np.where(chosen, nodes, -1)

    def lists_for(self, queries: np.ndarray) -> np.ndarray:
        """Lists that each query reads, filled up with -1."""
        nodes, away = self._nearest(query_direction(queries), self.probes)
        return np.where(away <= self.ratio * np.maximum(away[:, :1], 1e-9), nodes, -1)


def _dealt(rows: DataFrame, index: PostingLists, queries: bool) -> DataFrame:
    """Rows of ``vec_id, embedding``, repeated for each ``list`` they go to."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                vectors = matrix(part.column("embedding"))
                lists = index.lists_for(vectors) if queries else index.lists_of(vectors)
                row, place = np.nonzero(lists >= 0)
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(lists[row, place].astype(np.int64))], ["vec_id", "embedding", "list"])

    return rows.mapInArrow(deal, "vec_id long, embedding array<double>, list long")


def _nearest_in_block(neighbours: int):
    def search(queries: pa.Table, postings: pa.Table) -> pa.Table:
        """Each query's nearest vectors of one block of a posting list."""
        schema = pa.schema([("query_id", pa.int64()), ("found", pa.list_(pa.struct([("away", pa.float64()), ("vec_id", pa.int64())])))])
        if not len(queries) or not len(postings):
            return schema.empty_table()
        postings = postings.sort_by("vec_id")
        ids, query_ids = postings["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        vectors, wanted = matrix(postings["embedding"]), matrix(queries["embedding"])
        found = []
        for start in range(0, len(wanted), 256):
            some = wanted[start:start + 256]
            nearness = some @ vectors.T
            nearness[query_ids[start:start + 256, None] == ids] = -np.inf
            count = min(neighbours, len(ids))
            least = -np.partition(-nearness, count - 1, axis=1)[:, count - 1, None]
            row, column = np.nonzero((nearness >= least) & np.isfinite(nearness))
            # Summed pair by pair, so that a vector has the same score in every list.
            away = -(some[row] * vectors[column]).sum(axis=1)
            order = np.lexsort([ids[column], away, row])
            row, column, away = row[order], column[order], away[order]
            bounds = np.searchsorted(row, np.arange(len(some) + 1))
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                b = min(b, a + neighbours)
                found.append([{"away": x, "vec_id": i} for x, i in zip(away[a:b].tolist(), ids[column[a:b]].tolist(), strict=True)])
        return pa.table([query_ids, found], schema=schema)
    return search


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest rows of ``embeddings`` found for each query.

    Both have ``vec_id`` (a unique integer) and ``embedding``.  ``score`` is the inner product in
    double precision; equal scores go by the smaller ``vec_id``.  A row is no neighbour of itself.
    Unusable vectors take no part.  Vectors meet only those with as many components; each length
    has an index of its own.
    """
    def clean(rows: DataFrame) -> DataFrame:
        return rows.where(is_usable()).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))

    usable, wanted, size = clean(embeddings), clean(queries), F.size("embedding")
    lengths = [row["size"] for row in wanted.select(size.alias("size")).distinct().orderBy("size").collect()]
    found = [_nearest_of_one_length(usable.where(size == length), wanted.where(size == length), neighbours) for length in lengths]
    nothing = usable.limit(0).select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    return reduce(DataFrame.union, found) if found else nothing


def _nearest_of_one_length(usable: DataFrame, wanted: DataFrame, neighbours: int) -> DataFrame:
    """The search among vectors that all have the same number of components."""
    # Of equal vectors only the smallest ids can be among the nearest, with one spare for the query.
    alike = Window.partitionBy("embedding").orderBy("vec_id")
    indexed = cut_lineage(usable.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= neighbours + 1).drop("copy"))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    count, longest = indexed.agg(F.count("*"), F.max(length)).first()
    if not count:
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    share = F.lit(SAMPLE_VECTORS / max(count, 1) * (1 << 20))
    sample = indexed.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share).orderBy("vec_id").select("embedding").toArrow()
    if not len(sample):
        sample = indexed.limit(1).select("embedding").toArrow()
    lists = min(MOST_LISTS, max(1, -(-count // LIST_VECTORS)), len(sample))
    index = PostingLists.fit(matrix(sample["embedding"]), longest, lists, neighbours)

    postings = cut_lineage(_dealt(indexed, index, queries=False))
    probes = cut_lineage(_dealt(wanted, index, queries=True))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias(name))

    # Long lists, and lists with many queries, are cut into blocks that meet in tasks of their own.
    sizes = cut_lineage(blocks(postings, "blocks").join(blocks(probes, "groups"), "list"))

    def met(rows: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        return (rows.join(sizes, "list").withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own_count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_count) - 1)))
                .select("list", "block", "group", "vec_id", "embedding"))

    found = (met(probes, "group", "groups", "block", "blocks").groupBy("list", "block", "group")
             .cogroup(met(postings, "block", "blocks", "group", "groups").groupBy("list", "block", "group"))
             .applyInArrow(_nearest_in_block(neighbours), "query_id long, found array<struct<away: double, vec_id: long>>"))
    best = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))), 1, neighbours)
    return (found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("place", "one"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "one.vec_id", (-F.col("one.away")).alias("score")))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    embeddings = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"))
