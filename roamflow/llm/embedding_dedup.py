"""Near-duplicate embeddings by small-world graphs.

The vectors of a label are dealt to shards of bounded size, and each shard gets a hierarchical
navigable small-world graph.  Every vector queries the graph of every shard of its label.  The
search beam is widened until an audit against all pairs of a sample passes.  The audit counts
vectors, not links: one passes if all its links and its nearest vectors were found, so it says
something about vectors without links too.  If no beam passes, all are compared with the whole
shard.  A vector whose beam holds nothing but links may have more of them: its beam widens, and at
the widest it is compared with the whole shard and leaves the audit to others.  Found pairs are verified in double precision.  Equal vectors are
searched once and count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamflow.llm.components import connected_components, local_roots
from roamflow.llm.hnsw import TOGETHER, Graph
from roamflow.llm.scratch import cut_lineage
from roamflow.llm.vectors import is_usable, matrix, unit

COSINE = 0.93
# Vectors in one graph, and numbers in them.  Every vector searches all graphs of its label, so
# larger graphs mean fewer searches.
SHARD_VECTORS, SHARD_NUMBERS = 1 << 14, 1 << 23
# Queries whose links are held as a matrix with all nodes of a graph; others are packed into bits.
BLOCK_QUERIES = 2048
FIRST_BEAM, WIDEST_BEAM = 32, 256
# Vectors of a search that the audit compares with the whole shard, and the share that must pass.
AUDITED, AUDIT_RECALL = 128, 0.99
# Nearest vectors that the search must find.  Within a shard the first is the vector itself.
NEAREST = 2
# Single precision may put a pair this far below the threshold.
ROUNDING = 1e-4


def _build(table: pa.Table) -> pa.Table:
    """One row for a shard: its vectors and their graph, packed."""
    vectors = matrix(table["embedding"])
    graph = Graph(unit(vectors))
    keys = {name: table[name][:1] for name in ("label", "size", "shard", "shards")}
    return pa.table({**keys, "ids": [table["member"].to_numpy().tobytes()], "copies": [table["copies"].to_numpy().tobytes()],
                     "vectors": [vectors.tobytes()], "top": [graph.top.astype(np.int64).tobytes()],
                     "layers": [[layer.tobytes() for layer in graph.layers]]})


def _search(graph: Graph, queries: np.ndarray, beam: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Boolean matrix (query, node) of the pairs found, and how near the last of the nearest is.

    The latter is infinite for queries that were compared with the whole shard.
    """
    linked = np.zeros((len(queries), len(graph.vectors)), dtype=bool)
    reached = np.full(len(queries), np.inf, dtype=np.float32)
    open_rows, width = np.arange(len(queries)), min(beam, len(graph.vectors))
    while len(open_rows):
        if width > WIDEST_BEAM or width >= len(graph.vectors):
            linked[open_rows] = queries[open_rows] @ graph.vectors.T >= least
            reached[open_rows] = np.inf
            break
        nodes, near = graph.search(queries[open_rows], width)
        row, place = np.nonzero((near >= least) & (nodes >= 0))
        linked[open_rows[row], nodes[row, place]] = True
        reached[open_rows] = near[:, NEAREST - 1]
        open_rows, width = open_rows[near[:, -1] >= least], 4 * width
    return linked, reached


def find_links(graph: Graph, queries: np.ndarray, cosine: float) -> np.ndarray:
    """Boolean matrix (query, node) of the pairs found, before verification."""
    least = cosine - ROUNDING
    queries = queries.astype(np.float32)
    linked, reached = _search(graph, queries, FIRST_BEAM, least)
    # Members of large groups have been compared with the whole shard and need no audit.
    searched = np.flatnonzero(reached < np.inf)
    sample = searched[np.linspace(0, len(searched) - 1, min(AUDITED, len(searched))).astype(int)]
    near = queries[sample] @ graph.vectors.T

    def passes(found: np.ndarray, reached: np.ndarray) -> bool:
        whole = (found | (near < least)).all(axis=1) & (reached >= np.partition(near, -NEAREST, axis=1)[:, -NEAREST] - ROUNDING)
        return whole.sum() >= AUDIT_RECALL * len(whole)

    if len(sample) and not passes(linked[sample], reached[sample]):
        beam = 2 * FIRST_BEAM
        while beam <= WIDEST_BEAM and not passes(*_search(graph, queries[sample], beam, least)):
            beam *= 2
        linked[searched] |= _search(graph, queries[searched], beam, least)[0]
    return linked


def _graph(row: dict, units: np.ndarray) -> Graph:
    """The graph that ``_build`` packed."""
    layers = [np.frombuffer(layer, dtype=np.int32).reshape(len(units), -1) for layer in row["layers"]]
    return Graph.load(units, np.frombuffer(row["top"], dtype=np.int64), layers)


def _blocks(count: int) -> Iterator[slice]:
    """Rows that are handled together.  A block begins at a whole byte of packed bits."""
    return (slice(start, min(start + BLOCK_QUERIES, count)) for start in range(0, count, BLOCK_QUERIES))


def _packed_links(graph: Graph, queries: np.ndarray, cosine: float) -> np.ndarray:
    """:func:`find_links` with eight nodes to a byte."""
    return np.concatenate([np.packbits(find_links(graph, queries[block], cosine), axis=1) for block in _blocks(len(queries))])


def _query(cosine: float):
    def query(table: pa.Table) -> pa.Table:
        """Links between the vectors of two shards, or within one.

        Returns rows of ``member``, ``root`` (a smaller member that links lead to) and ``links``;
        those of a member add up.
        """
        rows = sorted(table.to_pylist(), key=lambda r: r["shard"])
        ids = [np.frombuffer(r["ids"], dtype=np.int64) for r in (rows[0], rows[-1])]
        copies = [np.frombuffer(r["copies"], dtype=np.int64) for r in (rows[0], rows[-1])]
        units = [unit(np.frombuffer(r["vectors"], dtype=np.float64).reshape(-1, r["size"])) for r in (rows[0], rows[-1])]
        there = _packed_links(_graph(rows[0], units[0]), units[1], cosine)
        back = _packed_links(_graph(rows[1], units[1]), units[0], cosine) if len(rows) > 1 else there
        found = []
        for block in _blocks(len(ids[1])):
            linked = np.unpackbits(there[block], axis=1, count=len(ids[0])).view(bool)
            linked |= np.unpackbits(back[:, block.start // 8:-(-block.stop // 8)], axis=1, count=len(linked)).view(bool).T
            if len(rows) == 1:
                linked[np.arange(len(linked)), np.arange(block.start, block.stop)] = False
            some, others = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
            linked = linked[np.ix_(some, others)]
            some += block.start
            for part in range(0, len(some), TOGETHER):
                linked[part:part + TOGETHER] &= units[1][some[part:part + TOGETHER]] @ units[0][others].T >= cosine
            roots, other_roots = local_roots(linked, ids[1][some], ids[0][others])
            found.append((ids[1][some], roots, linked @ copies[0][others]))
            # Within one shard the others have their links counted in their own block.
            found.append((ids[0][others], other_roots, copies[1][some] @ linked * (len(rows) > 1)))
        columns = (np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True))
        result = pa.table(dict(zip(("member", "root", "links"), columns, strict=True)))
        return result.filter(pa.array((result["links"].to_numpy() > 0) | (result["member"].to_numpy() != result["root"].to_numpy())))
    return query


def similar_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings``.

    Rows with the same non-null ``label`` are linked from ``cosine`` on.  ``n_links`` counts the
    other rows linked directly.  ``component_id`` is the smallest ``vec_id`` that links lead to,
    itself included, and ``kept`` marks it.  Unusable vectors, and vectors of different lengths,
    have no links.  ``vec_id`` is an integer; rows that repeat one with equal vectors link.
    """
    usable = embeddings.where(is_usable() & F.col("label").isNotNull())
    # Adding zero makes -0.0 and 0.0 equal.
    key = F.transform(F.col("embedding"), lambda x: x.cast("double") + F.lit(0.0))
    rows = usable.select("vec_id", "label", key.alias("embedding"))
    distinct = cut_lineage(rows.groupBy("label", "embedding").agg(F.min("vec_id").cast("long").alias("member"), F.count("*").alias("copies")))
    sizes = distinct.groupBy("label", F.size("embedding").alias("size")).agg(F.count("*").alias("count"))
    sizes = sizes.select("label", "size", F.ceil(F.col("count") / F.least(F.lit(SHARD_VECTORS), F.lit(SHARD_NUMBERS) / F.col("size"))).alias("shards"))
    label = embeddings.schema["label"].dataType.simpleString()
    keys = f"label {label}, size int, shard long, shards long"
    graphs = cut_lineage(
        distinct.withColumn("size", F.size("embedding")).join(sizes, ["label", "size"])
        .withColumn("shard", F.pmod(F.xxhash64("member"), F.col("shards")))
        .groupBy("label", "size", "shard")
        .applyInArrow(_build, f"{keys}, ids binary, copies binary, vectors binary, top binary, layers array<binary>"))
    links = cut_lineage(
        graphs.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        .withColumn("left", F.least("shard", "other")).withColumn("right", F.greatest("shard", "other"))
        .groupBy("label", "size", "left", "right").applyInArrow(_query(cosine), "member long, root long, links long"))
    joined = connected_components(links.select(F.col("member").alias("a"), F.col("root").alias("b")))
    found = (distinct.join(links.groupBy("member").agg(F.sum("links").alias("links")), "member", "left")
             .join(joined.withColumnRenamed("node", "member"), "member", "left")
             .select("label", "embedding", F.coalesce("component", "member").alias("component"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")))
    known = rows.join(found, ["label", "embedding"]).select("vec_id", "component", "links")
    rest = embeddings.where(~(is_usable() & F.col("label").isNotNull())).select("vec_id", F.col("vec_id").cast("long"), F.lit(0).cast("long"))
    return known.union(rest).select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"),
                                    (F.col("vec_id") == F.col("component")).alias("kept"))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
