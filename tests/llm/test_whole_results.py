"""Whole results of the corpus operators, and the pipeline from documents to packed pieces."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roamflow.llm import jaccard_join, quality, secret_scan
from roamflow.llm.chat import rotate_perspectives

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _texts():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(500)]
    texts = [". ".join(" ".join(rng.choices(words, k=12)) for _ in range(rng.choice([2, 9, 30]))) for _ in range(60)]
    return [*texts, texts[0], texts[1] + " more", None, "", "%%% ### " * 9]


def test_pipeline_pieces_are_those_of_the_mixed_texts(spark, scratch):
    rows = [(i, text, "en", "abc"[i % 3], len(text or "")) for i, text in enumerate(_texts())]
    clashes = {name: F.lit("clash") for name in ("passages", "number", "document", "places", "links", "block")}
    spark.createDataFrame(rows, SCHEMA).withColumns(clashes).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 0 if i == 64 else 1) for i in range(0, 65, 2)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = documents = spark.read.parquet(f"{scratch}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns[:len(documents.columns)] == documents.columns
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = defaultdict(dict)
    for r in docs.collect():
        assert r["piece"] not in pieces[r["doc_id"], r["passage"]]
        pieces[r["doc_id"], r["passage"]][r["piece"]] = r["length"], r["ids_crc32"]
    texts = before.collect()
    assert len(texts) == len(pieces) > 40
    for r in texts:
        ids = np.array([*tokenizer.encode(r["text"], add_special_tokens=False).ids, 1], dtype="<u4")
        own = pieces[r["doc_id"], r["passage"]]
        assert own == {i: (len(part), crc32(part.tobytes())) for i, part in enumerate(np.split(ids, range(4096, len(ids), 4096)))}
    assert corpus_pipeline.run(spark, scratch).count() == docs.count()


def test_formats_are_learned_from_assignments(spark):
    rng = random.Random(9)

    def made_up_key():  # not a real credential
        return "Kx" + "".join(rng.choices("GHJKLMNP", k=6)) + "-" + "".join(rng.choices("0123456789", k=12))

    texts = [f"set token={made_up_key()} here, see https://example.org/some/long/path/to-a-page" for _ in range(30)]
    texts += [f"bare {made_up_key()} key", "an extraordinarilylongword and snake_case_identifier_names", "KxGHJ-12 2022-06-01T10:00:00"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = secret_scan.fit_formats(documents)
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in secret_scan.scan_secrets(documents, model).collect()}
    assert [found[i] for i in (30, 31, 32)] == [[("format", 5, 26)], [], []]
    assert all([kind for kind, _, _ in found[i]] == ["assign"] for i in range(30))


def test_secret_columns_equal_a_plain_version(spark, scratch):
    # Made-up strings that look like credentials.
    texts = [None, "", 'é "Api-Key": "abc"; API_KEY = "a.b/c=d"', "secret:token:abcdef password=12345 passwd='123456'", "AKIA" + "Z9" * 9 + "a " + "0af" * 9, "AKIAAKIA" + "1" * 15]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rules = {"assign": r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    least = {"assign": 6, "access": 20, "hex": 24}
    for row in secret_scan.document_secrets(spark, scratch).collect():
        spans = []
        for place, (kind, rule) in enumerate(rules.items()):
            for match in re.finditer(rule, texts[row["doc_id"]] or "", re.IGNORECASE | re.ASCII if kind == "assign" else 0):
                if len(match[2] if kind == "assign" else match[0]) >= least[kind]:
                    spans.append((match.start(), place, f"{kind}:{match.start()}:{match.end()}"))
        joined = ",".join(text for _, _, text in sorted(spans))
        assert row["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in rules] == [sum(text.startswith(kind) for _, _, text in spans) for kind in rules]
        assert set(joined.split(",")) <= set(row["spans"].split(","))


def test_site_quality_is_that_of_the_other_documents(spark, monkeypatch):
    monkeypatch.setattr(quality, "_strength", lambda groups, mean: 2.0)
    rows = [(i, "word " * (i + 1) + "%" * (i % 4), ["x", "y", None][i % 3], "ab"[i % 2], 0) for i in range(17)] + [(17, "alone", "z", "new", 0)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(17)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in quality.score_quality(spark.createDataFrame(rows, SCHEMA), labels, F.col("source"), F.col("lang")).collect()}
    overall = sum(r["evidence"] for r in found.values()) / len(rows)
    for i, _, lang, source, _ in rows:
        host = [found[j]["evidence"] for j, _, _, other, _ in rows if j != i and other == source]
        path = [found[j]["evidence"] for j, _, own, other, _ in rows if j != i and (own, other) == (lang, source)]
        site = (sum(path) + 2 * (sum(host) + 2 * overall) / (len(host) + 2)) / (len(path) + 2)
        assert found[i]["site_quality"] == pytest.approx(site)
        odds = [p / (1 - p) for p in (found[i]["evidence"], overall, site)]
        assert found[i]["quality"] == pytest.approx(1 / (1 + odds[1] / odds[0] / odds[2]))
    assert found[17]["quality"] == pytest.approx(found[17]["evidence"])


def test_speakers_stay_apart_and_rows_stay_bounded(spark):
    # Made-up chat turns; most have no turn number.
    rows = [(1, None, ["ann lee", "ann_lee", "system"][i % 3], f"m{i:04}") for i in range(900)] + [(1, 3, "ann lee", "last")]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = rotate_perspectives(conversations, piece_messages=50).orderBy("speaker", "part", "piece").collect()
    assert {r["speaker"] for r in found} == {"ann%20lee", "ann_lee"}
    assert max(len(r["segments"]) for r in found) <= 100
    for speaker, count in (("ann%20lee", 301), ("ann_lee", 300)):
        said = [text for r in found if r["speaker"] == speaker for text, mine in zip(r["segments"], r["mask"], strict=True) if mine]
        assert len(said) == count and said == sorted(said, key=lambda text: (text.startswith("last"), text))


def test_a_repeated_row_is_one_document(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words)), (1, " ".join(words)), (2, " ".join([*words, "x"])), (3, " ".join(words)), (4, "other words than these")]
    found = jaccard_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2), (1, 1, 2), (2, 1, 2), (3, 1, 2), (4, 4, 0)]
