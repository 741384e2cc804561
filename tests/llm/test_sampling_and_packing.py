"""Importance resampling and mixture-controlled packing, against plain versions on made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roamflow.llm import importance, mixture_packing
from roamflow.llm.tokens import SpacedTokenizer

SCHEMA = "doc_id long, text string, source string"
VOCABULARY = "byte_bpe_50k.json"


def _rows():
    rng = random.Random(7)
    words = [f"W{i}é" if i % 3 else f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.choice([5, 30, 200]))) for _ in range(120)]
    texts += [None, "", " \n", "Don't   stop\n\n now ", "a b  c", "x<|endoftext|>y", texts[2], "long, " * 9000, "日本 語"]
    return [(i, text, rng.choice(["hot", "hot", "rare", "b", None])) for i, text in enumerate(texts)]


ROWS = _rows()


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumns({name: F.lit("clash") for name in ("score", "rank", "row", "ids", "shard", "length")})


def _words(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def _features(text, runs):
    words = _words(text)
    return [crc32(" ".join(words[i:i + n]).encode()) for n in range(runs[0], runs[1] + 1) for i in range(len(words) - n + 1)]


def test_run_hashes_equal_those_of_the_joined_words():
    texts = ["The cat, sat\non É-mat 12", "", "x", None, "a b c", "y" * 70_000 + " z"]
    hashes, owners, counts = importance.hashed_runs(pa.array(texts), (1, 4))
    for i, text in enumerate(texts):
        assert sorted(hashes[owners == i].tolist()) == sorted(_features(text, (1, 4)))
        assert counts[i] == len(_words(text))


@pytest.mark.parametrize("runs", [(1, 1), (1, 2)])
def test_drawn_documents_equal_a_plain_version(spark, documents, runs):
    target = spark.createDataFrame([(ROWS[1][1],), (None,), ("w3 w6 w9",)], "text string")
    texts = {i: _features(text, runs) for i, text, _ in ROWS}
    ours = Counter(x % 500 for own in texts.values() for x in own)
    theirs = Counter(x % 500 for r in target.collect() for x in _features(r["text"], runs))
    ratio = (sum(ours.values()) + 500) / (sum(theirs.values()) + 500)
    gains = [math.floor(1000 * math.log((theirs[k] + 1) / (ours[k] + 1) * ratio)) for k in range(500)]
    want = {}
    for i, own in texts.items():
        noise = int(hashlib.sha256(f"9:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[x % 500] for x in own) // len(own) if own else 0
        want[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2 ** 32))), None]
    able = sorted((i for i, text, _ in ROWS if len(_words(text)) >= 20), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(able[:30 * len(able) // 100]):
        want[i][3] = rank + 1
    options = {"percent": 30, "runs": runs, "buckets": 500, "seed": 9}
    found = importance.resample(documents, target, **options).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in found} == want
    drawn = importance.drawn_documents(documents, target, **options)
    assert drawn.columns == documents.columns
    assert {r["doc_id"] for r in drawn.collect()} == {i for i, row in want.items() if row[3]}


def test_resampling_of_odd_tables(spark, documents):
    target = spark.createDataFrame([("w1",)], "text string")
    assert importance.resample(documents.limit(0), target).count() == 0
    nameless = spark.createDataFrame([(None, "w " * 30), (1, "w " * 30), (1, "w " * 30)], "doc_id long, text string")
    ranks = [(r["doc_id"], r["rank"]) for r in importance.resample(nameless, target.limit(0), percent=100).collect()]
    assert sorted(ranks, key=str) == [(1, 1), (1, 2), (None, None)]


def test_spaced_tokenizer_equals_the_library():
    tokenizer = SpacedTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    for _ in range(2):  # the second time from the cache
        ids, bounds = tokenizer.encode(pa.array([text for _, text, _ in ROWS]), 1)
        for (_, text, _), a, b in zip(ROWS, bounds[:-1], bounds[1:], strict=True):
            assert ids[a:b].tolist() == [*tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_sequences_hold_the_mixture_and_every_token_once(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    tokenizer = SpacedTokenizer(path)
    doubled = documents.union(documents.where("doc_id = 3"))
    rows = mixture_packing.pack_by_mixture(doubled, path, 256, 16, shard_tokens=20_000).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], r["length"], r["ids"], r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"], r["source"]))
    for i, text, _ in ROWS:
        ids = np.array([*tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        tokens = Counter(k for start, length, _, _ in pieces[i] for k in range(start, start + length))
        assert tokens == dict.fromkeys(range(len(ids)), 2 if i == 3 else 1)
        assert all(own == ids[start:start + length].tobytes() and total == len(ids) for start, length, own, total in pieces[i])
    total = Counter()
    for _, length, source in (place for places in sequences.values() for place in places):
        total[source] += length
    carried, filled = Counter(), 0
    for _, places in sorted(sequences.items()):
        places.sort()
        assert [o for o, _, _ in places] == [sum(n for _, n, _ in places[:k]) for k in range(len(places))]
        size = sum(n for _, n, _ in places)
        assert size == 256 or size < 256 and size.bit_count() == 1
        filled += size
        for _, length, source in places:
            carried[source] += length
        assert all(abs(carried[s] - filled * total[s] / sum(total.values())) <= 64 for s in total)
    assert len(sequences) <= filled / 256 + 8 * -(-filled // 20_000)
    assert mixture_packing.pack_by_mixture(documents.limit(0), path).count() == 0
