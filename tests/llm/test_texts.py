"""Operators on texts, against brute force on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roamflow.llm import jaccard_join, language_id, packing, quality, secret_scan, substring_dedup
from roamflow.llm.automata import Automaton
from roamflow.llm.mixing import Mixture, mix_documents
from roamflow.llm.tokens import WordTokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _rows():
    """Made-up texts: copies, near copies, shared passages, and odd ones."""
    rng = random.Random(1)
    words = [f"w{i}é" for i in range(900)]
    base = [rng.choices(words, k=rng.choice([3, 40, 130, 300])) for _ in range(40)]
    passage = rng.choices(words, k=70)
    texts = [" ".join(b) for b in base]
    texts += [" ".join(b) for b in base[:8]]
    texts += [" ".join([*b[:9], "changed", *b[10:]]) for b in base[:16]]
    texts += [" \n".join(base[i][:20] + passage + base[i][20:]) for i in range(12)]
    texts += [None, "", " \t\n", "one", "one", "A\x00b ü x", texts[3], "long " * 6000]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i, texts[at], "en", [None, "a", "b", "B"][i % 4], len(texts[at] or "")) for i, at in enumerate(order)]


ROWS = _rows()


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumn("group", F.lit("clash")).withColumn("task", F.lit(1))


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("block_ngrams", [jaccard_join.BLOCK_NGRAMS, 200])
def test_similar_texts_equal_brute_force(documents, nothing, monkeypatch, block_ngrams):
    monkeypatch.setattr(jaccard_join, "BLOCK_NGRAMS", block_ngrams)  # few n-grams: groups fall into blocks
    words = {i: WORD.findall(text or "") for i, text, *_ in ROWS}
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in words.items()}
    links = {i: {j for j, b in sets.items() if i != j and a and b and len(a & b) / len(a | b) >= 0.8} for i, a in sets.items()}
    lowest = {i: i for i in sets}
    for _ in sets:
        lowest = {i: min([lowest[i], *(lowest[j] for j in links[i])]) for i in sets}
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in jaccard_join.similar_texts(documents).collect()}
    assert found == {i: (lowest[i], len(links[i])) for i in sets}
    assert jaccard_join.similar_texts(nothing).count() == 0


def test_bands_reach_the_recall():
    bands, rows = jaccard_join.choose_bands(0.8, 0.999, 160)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999 and bands * rows <= 160


@pytest.mark.parametrize("part_bytes", [substring_dedup.PART_BYTES, 3000])
def test_removed_repeats_equal_brute_force(documents, nothing, monkeypatch, part_bytes):
    monkeypatch.setattr(substring_dedup, "PART_BYTES", part_bytes)
    monkeypatch.setattr(substring_dedup, "TASK_BYTES", part_bytes)
    words = {i: WORD.findall(text or "") for i, text, *_ in ROWS}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    want = {}
    for i, own in words.items():
        gone = {p for k in range(len(own) - 49) if first[tuple(own[k:k + 50])] < i for p in range(k, k + 50)}
        want[i] = (len(own), len(gone), " ".join(w for p, w in enumerate(own) if p not in gone))
    found = substring_dedup.remove_repeats(documents).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in found} == want
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_a_passage_in_every_document_costs_each_part_one_entry(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    sent = []
    for copies in (30, 600):
        rows = [(i, f"own{i} {passage}") for i in range(copies)] + [(None, passage)]
        texts = spark.createDataFrame(rows, "doc_id long, text string").withColumn("part", F.coalesce(F.col("doc_id") % 3, F.lit(0)))
        hits = substring_dedup.anchor_hits(texts, 25, 1)
        sent.append(hits.agg(F.sum(F.octet_length("hits"))).first()[0])
        found = {r["doc_id"]: r["n_removed"] for r in substring_dedup.remove_repeats(texts.drop("part")).collect()}
        assert found == {None: 60, 0: 0} | {i: 60 for i in range(1, copies)}
    assert sent[0] == sent[1] > 0


def test_word_tokenizer_equals_the_library():
    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [None, "", "It's  we'll 123abc!! %%%", "ΑΣ Σ İ ǅ ﬁ é ́x", "a\x1cb \x00 \x7f", "<|endoftext|>x 日本 🎉🎉", "½ Ⅷ ...,", "the cat the cat"]
    for _ in range(2):  # the second time from the cache
        ids, bounds = tokenizer.encode(pa.array(texts, pa.string()), 1)
        for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
            assert ids[a:b].tolist() == [*tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_packing_is_gapless_and_tight(documents, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = WordTokenizer(path)
    rows = packing.pack_documents(documents, path, 512).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text, *_ in ROWS:
        ids = np.array([*tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        own = sorted(pieces[i], key=lambda r: r["piece"])
        assert [r["start"] for r in own] == list(range(0, len(ids), 512))
        assert [r["ids_crc32"] for r in own] == [zlib.crc32(ids[k:k + 512].tobytes()) for k in range(0, len(ids), 512)]
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 512
    assert packing.pack_documents(nothing, path).count() == 0


def test_best_fit_takes_the_tightest_open_sequence():
    lengths = np.random.default_rng(6).integers(1, 101, 3000)
    sequences, _ = packing.best_fit_decreasing(lengths, 100)
    room: list[int] = []
    for length in -np.sort(-lengths):
        fits = [(left, i) for i, left in enumerate(room) if left >= length]
        if fits:
            room[min(fits)[1]] -= length
        else:
            room.append(100 - length)
    used = np.bincount(sequences, weights=lengths)
    assert used.max() <= 100 and len(used) == len(room)
    assert sorted(100 - used) == sorted(room)


def test_mixture_meets_its_targets(documents, nothing):
    rows = Mixture(documents, block_words=8).taken().collect()
    source = {i: s for i, _, _, s, _ in ROWS}
    assert sorted(r["doc_id"] for r in rows) == sorted(source)
    taken, sizes, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r["taken"] <= 2 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        sizes[source[r["doc_id"]]] += r["size"]
        targets[source[r["doc_id"]]] = r["target"]
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for name, target in targets.items():
        assert target <= 2 * sizes[name] + 1e-6 and abs(taken[name] - target) <= 16
    assert sorted(rows) == sorted(Mixture(documents, block_words=8).taken().collect())
    assert Mixture(nothing).taken().count() == 0
    mixed = mix_documents(documents)
    assert mixed.columns == [*documents.columns, "passage"]
    assert mixed.count() > 0


def test_mixed_texts_have_no_gaps(documents):
    texts, words = {i: text for i, text, *_ in ROWS}, defaultdict(int)
    for r in mix_documents(documents).collect():
        assert r["text"] in texts[r["doc_id"]] and r["n_chars"] == len(r["text"])
        words[r["doc_id"]] += len(WORD.findall(r["text"]))
    assert words == {r["doc_id"]: r["taken"] for r in Mixture(documents).taken().collect() if r["taken"]}


def test_secrets_and_their_formats(spark, nothing):
    rng = random.Random(2)

    def made_up_key():  # not a real credential
        return "".join(rng.choices("0123456789abcdef", k=40))

    texts = [f'é the api_key = "{made_up_key()}" ends' for _ in range(60)]
    texts += [None, "", "token=short", "secret=token:abcdefgh", "AKIA" + "A1" * 8, "plain words only", f"bare {made_up_key().upper()[:20]}", "paſsword=abcdefgh"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = secret_scan.fit_formats(documents)
    rows = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in secret_scan.scan_secrets(documents, model).collect()}
    assert rows[0] == [("assign", 6, 57), ("hex", 17, 57)]
    assert [rows[60 + k] for k in range(4)] == [[], [], [], []]
    assert rows[64] == [("access", 0, 20)] and rows[65] == [] and rows[67] == []
    cleaned = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(documents).collect()}
    assert cleaned[0] == 'é the [secret]" ends' and cleaned[60] is None and cleaned[65] == "plain words only"
    assert secret_scan.scan_secrets(nothing, secret_scan.fit_formats(nothing)).count() == 0


def test_automaton_prefers_its_own_format():
    rng = random.Random(3)
    digits = Automaton("".join(rng.choices("0123456789", k=12)) for _ in range(200))
    assert digits.score("123456789012") > digits.score("abcdefghijkl")
    assert digits.size < 200


def test_languages_of_held_out_texts(spark):
    # Made-up languages: each has its own letters.
    rng = random.Random(4)
    letters = {"aa": "abcdeft", "bb": "mnopéüt"}

    def text(lang):
        return " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30))

    rows = [(i, text(lang), lang) for i in range(600) for lang in [("aa", "bb")[i % 2]]]
    training = spark.createDataFrame(rows[:500], "doc_id long, text string, lang string")
    odd = [(700, None, None), (701, "12 !!", "aa"), (702, "", "bb")]
    tested = spark.createDataFrame(rows[500:] + odd, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language_id.identify_languages(tested, language_id.fit_language_model(training)).collect()}
    assert sum(found[i]["lang_pred"] == lang for i, _, lang in rows[500:]) >= 98
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i, _, _ in odd)
    assert language_id.fit_language_model(training.limit(0)) is None


def test_quality_of_held_out_texts(spark, nothing):
    rng = random.Random(5)

    def text(good):
        words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(40)]
        return " ".join(words if good else [f"{w}%%%" for w in words])

    rows = [(i, text(i % 3 > 0), "en", ["a", "b", None][i % 5 % 3], 1) for i in range(300)]
    documents = spark.createDataFrame([*rows, (300, None, None, None, 0)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300, 2)], "doc_id long, quality int")
    found = {r["doc_id"]: r["keep"] for r in quality.score_quality(documents, labels, F.col("source"), F.col("lang")).collect()}
    assert len(found) == 301
    assert all(found[i] == (i % 3 > 0) for i in range(300))
    assert quality.score_quality(nothing, labels, F.col("source"), F.col("lang")).count() == 0
