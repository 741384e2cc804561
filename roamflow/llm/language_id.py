"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes in windows of ``WINDOW`` bytes, once in each direction, and gives
every position a probability per language.  A document's probabilities are the mean over all
positions of its whole text.  Training is plain backpropagation through time in numpy on a
bounded sample of labelled windows; prediction runs inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamflow.llm.words import text_bytes, text_chunks

WINDOW = 64
HIDDEN = 8
UNKNOWN = "und"
# Bound of the training sample, whatever the size of the corpus: windows over all languages.
TRAIN_WINDOWS = 24_000

# A and a are one symbol, as are all other ASCII letters of either case.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
# Fills up a text's last window.  This byte never occurs in UTF-8.
PADDING = 0xFF


class Direction:
    """One gated recurrent layer; ``table`` holds the input weights of each byte.

    Arrays are (feature, window), so that every numpy step runs over long contiguous rows.
    """

    def __init__(self, rng: np.random.Generator, languages: int):
        shapes = {"table": (256, 3 * HIDDEN), "gates": (2 * HIDDEN, HIDDEN), "new": (HIDDEN, HIDDEN), "out": (languages, HIDDEN)}
        self.weights = {name: rng.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}

    def states(self, symbols: np.ndarray, keep: list | None = None) -> Iterator[np.ndarray]:
        """State after each step over ``symbols``, which are (step, window)."""
        w = self.weights
        state = np.zeros((HIDDEN, symbols.shape[1]), dtype=np.float32)
        for row in symbols:
            x = np.ascontiguousarray(w["table"].take(row, axis=0).T)
            gates = w["gates"] @ state
            gates += x[:2 * HIDDEN]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            update, reset = gates[:HIDDEN], gates[HIDDEN:]
            new = w["new"] @ (reset * state)
            new += x[2 * HIDDEN:]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((state, update, reset, new))
            state = new + update * (state - new)
            yield state

    def gradients(self, symbols: np.ndarray, kept: list, states: np.ndarray, errors: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time; ``errors`` are the gradients of the logits."""
        w = self.weights
        grads = {name: np.zeros_like(value) for name, value in w.items()}
        inputs = np.empty((*symbols.shape, 3 * HIDDEN), dtype=np.float32)
        flow = np.zeros_like(states[0])
        for t in range(len(symbols) - 1, -1, -1):
            before, update, reset, new = kept[t]
            grads["out"] += errors[t] @ states[t].T
            flow = flow + w["out"].T @ errors[t]
            d_new = flow * (1 - update) * (1 - new * new)
            d_mixed = w["new"].T @ d_new
            # The derivative of 0.5 + 0.5 tanh(a) is 2 s (1 - s).
            d_gates = np.concatenate([2 * flow * (before - new) * update * (1 - update),
                                      2 * d_mixed * before * reset * (1 - reset)])
            grads["new"] += d_new @ (reset * before).T
            grads["gates"] += d_gates @ before.T
            inputs[t, :, :2 * HIDDEN], inputs[t, :, 2 * HIDDEN:] = d_gates.T, d_new.T
            flow = flow * update + d_mixed * reset + w["gates"].T @ d_gates
        order = np.argsort(symbols, axis=None, kind="stable")
        seen, first = np.unique(symbols.ravel()[order], return_index=True)
        grads["table"][seen] = np.add.reduceat(inputs.reshape(-1, 3 * HIDDEN)[order], first)
        return grads


@dataclass
class LanguageModel:
    """Learned languages and the two directions of the network."""

    languages: list[str]
    forward: Direction
    backward: Direction

    def position_probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Language probabilities of every position, as (step, language, window)."""
        scores = np.stack([self.forward.weights["out"] @ state for state in self.forward.states(symbols)])
        for t, state in enumerate(self.backward.states(symbols[::-1]), 1):
            scores[-t] += self.backward.weights["out"] @ state
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def document_probabilities(self, texts: pa.Array, windows: int = 2048) -> np.ndarray:
        """Mean probabilities over all positions of each text; zero for an empty one."""
        data, offsets = text_bytes(texts)
        sizes = np.diff(offsets)
        counts = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(sizes)), counts)
        starts = offsets[owner] + WINDOW * (np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner])
        totals = np.zeros((len(sizes), len(self.languages)))
        for i in range(0, len(owner), windows):
            own, at = owner[i:i + windows], starts[i:i + windows] + np.arange(WINDOW)[:, None]
            real = at < offsets[own + 1]
            symbols = np.where(real, FOLD[data[np.minimum(at, len(data) - 1)]], PADDING)
            pooled = (self.position_probabilities(symbols) * real[:, None]).sum(axis=0).T
            first = np.flatnonzero(np.diff(own, prepend=-1))
            totals[own[first]] += np.add.reduceat(pooled, first)
        return totals / np.maximum(sizes, 1)[:, None]


def train(texts: list[bytes], labels: list[str], steps: int = 300, batch: int = 256, seed: int = 7) -> LanguageModel:
    """Fit the network to byte windows with Adam; every language weighs the same."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    model = LanguageModel(languages, Direction(rng, len(languages)), Direction(rng, len(languages)))
    symbols = np.full((len(texts), WINDOW), PADDING, dtype=np.uint8)
    for i, text in enumerate(texts):
        cut = np.frombuffer(text[:WINDOW], dtype=np.uint8)
        symbols[i, :len(cut)] = FOLD[cut]
    wanted = np.searchsorted(languages, labels)
    chance = 1 / np.bincount(wanted)[wanted]
    chance /= chance.sum()
    moments: dict[tuple[int, str], list[np.ndarray]] = {}
    for step in range(1, steps + 1):
        rows = rng.choice(len(texts), size=batch, p=chance)
        x = symbols[rows].T
        runs = []
        for direction, order in ((model.forward, slice(None)), (model.backward, slice(None, None, -1))):
            kept: list = []
            runs.append((direction, order, kept, np.stack(list(direction.states(x[order], kept)))))
        errors = model.position_probabilities(x)
        errors[:, wanted[rows], np.arange(batch)] -= 1
        real = x != PADDING
        errors *= real[:, None] / np.float32(real.sum())
        rate = 0.03 * min(1, step / 20) * (1 - 0.9 * step / steps)
        for side, (direction, order, kept, states) in enumerate(runs):
            grads = direction.gradients(x[order], kept, states, errors[order])
            for name, grad in grads.items():
                first, second = moments.setdefault((side, name), [np.zeros_like(grad), np.zeros_like(grad)])
                first += 0.1 * (grad - first)
                second += 0.01 * (grad * grad - second)
                scaled = first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
                direction.weights[name] -= (rate * scaled).astype(np.float32)
    return model


def training_windows(labelled: DataFrame, windows: int = TRAIN_WINDOWS) -> DataFrame:
    """A bounded random sample of text windows, spread evenly over the languages.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``.  Each chosen document gives one window
    at a pseudorandom place.  The choice depends only on ``doc_id``, so reruns agree.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in labelled.where("lang IS NOT NULL").groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, count in sizes.items():
        share = F.when(F.col("lang") == lang, windows / len(sizes) / count).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) / (1 << 20)
    start = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.length("text") - WINDOW, F.lit(1)))
    return (usable.where(draw < share)
            .select("lang", F.encode(F.substring("text", start.cast("int") + 1, F.lit(WINDOW)), "UTF-8").alias("bytes")))


def fit_language_model(labelled: DataFrame, windows: int = TRAIN_WINDOWS) -> LanguageModel | None:
    """Train on a bounded sample of ``labelled``; None if it holds no usable text."""
    rows = sorted((r["lang"], bytes(r["bytes"])) for r in training_windows(labelled, windows).collect())
    return train([b for _, b in rows], [lang for lang, _ in rows]) if rows else None


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``documents``.

    A text that is null or has no letter gets ``und`` and score 0, as does every text when there
    is no model.  Repeated rows are each answered.  Other columns are ignored.
    """
    rows = documents.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            ids, texts = batch.columns
            names, scores = np.full(len(ids), UNKNOWN, dtype=object), np.zeros(len(ids))
            if model is not None:
                pooled = model.document_probabilities(texts)
                known = texts.is_valid().to_numpy(zero_copy_only=False)
                names[known] = np.array(model.languages, dtype=object)[pooled[known].argmax(axis=1)]
                scores[known] = np.minimum(pooled[known].max(axis=1), 1)
            yield pa.RecordBatch.from_arrays([ids, pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return rows.mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the fifth of the documents that training never sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_language_model(documents.where(~held_out()))
    return identify_languages(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
