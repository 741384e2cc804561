"""Vector searches against brute force, and chat formatting, on small made-up rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from roamflow.llm import embedding_dedup
from roamflow.llm.chat import rotate_perspectives
from roamflow.llm.embedding_dedup import find_links, similar_vectors
from roamflow.llm.hnsw import Graph
from roamflow.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def _vectors():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 16))
    points = (centres[rng.integers(0, 60, 700)] + 0.15 * rng.normal(size=(700, 16))).astype(np.float32)
    points[600:620] = points[5]
    return points, rng.integers(0, 3, 700)


POINTS, LABELS = _vectors()


@pytest.fixture(scope="module")
def embeddings(spark):
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [float("nan")] * 16, 1), (904, [None] * 16, 1), (905, POINTS[5].tolist(), None)]
    return spark.createDataFrame([(i, p.tolist(), int(k)) for i, (p, k) in enumerate(zip(POINTS, LABELS, strict=True))] + odd, SCHEMA)


@pytest.mark.parametrize(("shard", "block"), [(embedding_dedup.SHARD_VECTORS, embedding_dedup.BLOCK_QUERIES), (100, 16)])
def test_similar_vectors_equal_brute_force(embeddings, monkeypatch, shard, block):
    monkeypatch.setattr(embedding_dedup, "SHARD_VECTORS", shard)
    monkeypatch.setattr(embedding_dedup, "BLOCK_QUERIES", block)
    points = POINTS.astype(np.float64)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    linked = (points @ points.T >= 0.93) & (LABELS[:, None] == LABELS)
    np.fill_diagonal(linked, False)
    lowest = np.arange(len(points))
    for _ in range(50):
        lowest = np.minimum(lowest, np.where(linked, lowest, len(points)).min(axis=1))
    found = {r["vec_id"]: r for r in similar_vectors(embeddings).collect()}
    assert len(found) == len(points) + 6
    counts = np.array([found[i]["n_links"] for i in range(len(points))])
    assert (counts <= linked.sum(axis=1)).all() and counts.sum() >= 0.99 * linked.sum()
    assert np.mean([found[i]["component_id"] == lowest[i] for i in range(len(points))]) >= 0.99
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(900, 906))
    assert similar_vectors(embeddings.limit(0)).count() == 0


@pytest.mark.parametrize("group", [0, 1000])
def test_links_are_found_where_the_graph_misses_them(group):
    rng = np.random.default_rng(4)

    def unit(vectors):
        return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)

    centre, nodes, queries = rng.normal(size=32), rng.normal(size=(300, 32)), rng.normal(size=(300, 32))
    # Without a group there is one link, of a query that no sample holds.
    linked = slice(0, 300) if group else slice(1, 2)
    queries[linked] = nodes[linked] + 0.02 * rng.normal(size=nodes[linked].shape)
    nodes, queries = (unit(np.vstack([centre + 0.02 * rng.normal(size=(group, 32)), v])) for v in (nodes, queries))
    # A damaged graph: no way leads out of the group, or from the last node.
    layers = [np.where(layer >= group, -1, layer) for layer in Graph(nodes).layers]
    damaged = Graph.load(nodes, np.array([0 if group else 299]), layers)
    assert (find_links(damaged, queries, 0.93) == (queries @ nodes.T >= 0.93)).all()


def test_both_graphs_of_two_shards_are_searched(monkeypatch):
    points = POINTS[:50].astype(np.float64)
    ids = np.arange(50)

    def shard(number, chosen):
        table = pa.table({"label": [1] * len(chosen), "size": [16] * len(chosen), "shard": [number] * len(chosen), "shards": [2] * len(chosen),
                          "member": ids[chosen], "copies": np.ones(len(chosen), dtype=np.int64), "embedding": points[chosen].tolist()})
        return embedding_dedup._build(table)

    def blind_in_the_first(graph, queries, cosine):
        found = find_links(graph, queries, cosine)
        return found & (len(graph.vectors) == 30)

    monkeypatch.setattr(embedding_dedup, "find_links", blind_in_the_first)
    both = pa.concat_tables([shard(0, ids[:20]), shard(1, ids[20:])])
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = units[:20] @ units[20:].T >= 0.93
    assert links.any()
    assert sum(embedding_dedup._query(0.93)(both)["links"].to_pylist()) == 2 * links.sum()


def test_neighbours_reach_the_recall(embeddings):
    points = np.vstack([POINTS, POINTS[5]]).astype(np.float64)
    ids = np.append(np.arange(700), 905)
    found = {}
    for r in nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0")).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert sorted(found) == list(range(0, 700, 20))
    hits = 0
    for query, own in found.items():
        scores = points @ points[query]
        order = [i for i in np.lexsort([ids, -scores]) if ids[i] != query][:20]
        assert sorted(own) == list(range(1, 21))
        assert all(score == pytest.approx(scores[np.flatnonzero(ids == i)[0]]) for i, score in own.values())
        hits += len({i for i, _ in own.values()} & set(ids[order]))
    assert hits >= 0.9 * 20 * len(found)
    assert nearest_neighbours(embeddings.limit(0), embeddings).count() == 0


def test_vectors_of_every_length_find_their_like(spark):
    rows = [(i, [float(i), 1.0]) for i in range(5)] + [(10 + i, [1.0, 0.0, float(i)]) for i in range(3)] + [(20, [1.0])]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(embeddings, embeddings.where("vec_id IN (1, 10, 20)"), 2).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 4, 5.0), (1, 2, 3, 4.0), (10, 1, 11, 1.0), (10, 2, 12, 1.0)]


def test_every_participant_is_the_assistant_once(spark):
    # Made-up chat turns.
    rows = [(1, 0, "system", "rules"), (1, 1, "ann", "hi <|end|>"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 70, "ann", "later"),
            (2, 0, "system", "alone"), (None, 0, "ann", "nowhere"), (3, None, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r["conv_id"], r["speaker"], r["part"]): r for r in rotate_perspectives(turns).collect()}
    assert set(found) == {(1, "ann", 0), (1, "ann", 1), (1, "bob", 0), (1, "bob", 1), (3, "unknown", 0)}
    assert "".join(found[1, "ann", 0]["segments"]) == (
        "<|start|>system\nrules<|end|>\n<|start|>assistant\nhi < |end|><|end|>\n<|start|>user name=bob\n<|end|>\n")
    assert found[1, "ann", 0]["mask"] == [False, False, False, True, False, False]
    assert found[1, "bob", 0]["mask"] == [False, False, False, False, False, True]
    assert rotate_perspectives(turns.limit(0)).count() == 0
