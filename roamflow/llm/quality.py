"""Document quality by hierarchical empirical Bayes.

A logistic classifier on the look of a text gives evidence for each document.  Documents of one
host, and of one path on it, tend to be alike, so that evidence is combined with the quality of
the path.  Path means are shrunk toward their host's mean and host means toward the corpus mean;
the less a site has to show, the more.  The strength of the shrinkage is itself estimated from
how much sites differ beyond chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamflow.llm.scratch import cut_lineage
from roamflow.llm.words import Words, text_chunks

FEATURES = ("upper", "digit", "sign", "rare_sign", "word_length", "repeated", "size")
# Bound of the classifier's training sample, whatever the size of the corpus.
SAMPLE_LABELS = 20_000
# A document is kept from this posterior probability of good quality on.
LEAST_QUALITY = 0.5
# Limits of the estimated shrinkage, counted in documents.
STRENGTHS = 2.0, 1e6

_BYTES = np.arange(256)
_CLASSES = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, np.frombuffer(b"!?.,;:'\"()-", dtype=np.uint8)),
    np.isin(_BYTES, np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~", dtype=np.uint8)),
])


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text: shares of its word bytes, and mild functions of counts."""
    words = Words.read(texts)
    counts = words.counts
    starts, filled = words.bounds[:-1], counts > 0
    totals = np.zeros((len(texts), len(FEATURES)))
    if filled.any():
        lengths = words.ends - words.starts
        letters = np.add.reduceat(lengths, starts[filled])
        for i, members in enumerate(_CLASSES):
            sums = np.concatenate([[0], np.cumsum(members[words.data])])
            totals[filled, i] = np.add.reduceat(sums[words.ends] - sums[words.starts], starts[filled]) / letters
        totals[filled, 4] = np.log(letters / counts[filled])
        owner = np.repeat(np.arange(len(texts)), counts)
        hashes = words.hashes()
        order = np.lexsort([hashes, owner])
        again = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
        totals[:, 5] = np.bincount(owner[order][1:][again], minlength=len(texts)) / np.maximum(counts, 1)
    totals[:, 6] = np.log1p(counts) / 10
    return totals


def document_features(documents: DataFrame, host: Column, path: Column) -> DataFrame:
    """``doc_id, host, path, features`` of every document; null text has the features of an empty one."""
    rows = documents.select("doc_id", host.cast("string").alias("host"), path.cast("string").alias("path"), "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            features = pa.array(list(text_features(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], features], ["doc_id", "host", "path", "features"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(measure, f"doc_id {id_type}, host string, path string, features array<double>")


@dataclass
class LogisticModel:
    """Weights of the features and the constant."""

    weights: list[float]
    constant: float

    @classmethod
    def fit(cls, features: np.ndarray, good: np.ndarray, penalty: float = 1.0) -> LogisticModel:
        """Newton's method on the penalised likelihood; half a made-up document on each side."""
        centre, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
        x = np.column_stack([(features - centre) / scale, np.ones(len(features))])
        ridge = penalty * np.eye(x.shape[1])
        ridge[-1, -1] = 1e-3
        w = np.zeros(x.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (good - p) - ridge @ w)
            w += step * min(1, 5 / np.abs(step).max()) if np.abs(step).max() else 0
            if np.abs(step).max() < 1e-6:
                break
        weights = w[:-1] / scale
        return cls(weights.tolist(), float(w[-1] - weights @ centre))

    def log_odds(self) -> Column:
        terms = (F.col("features")[i] * w for i, w in enumerate(self.weights))
        return sum(terms, F.lit(self.constant))


def fit_classifier(features: DataFrame, labels: DataFrame, sample: int = SAMPLE_LABELS) -> LogisticModel:
    """Fit on at most about ``sample`` labelled documents, chosen by a hash of ``doc_id``.

    Without labels every document counts as good.
    """
    usable = labels.where("quality IS NOT NULL").select("doc_id", "quality")
    share = min(1.0, sample / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = features.join(chosen, "doc_id").orderBy("doc_id").select("features", "quality").collect()
    if not rows:
        return LogisticModel([0.0] * len(FEATURES), 5.0)
    return LogisticModel.fit(np.array([r["features"] for r in rows]), np.array([float(r["quality"]) for r in rows]))


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(probability: Column) -> Column:
    inside = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), probability))
    return F.log(inside / (1 - inside))


def _strength(groups: DataFrame, mean: str) -> float:
    """Documents that the prior counts for, from the spread of the groups' own means.

    A beta prior of strength m gives true means a variance of p (1 - p) / (m + 1).  What the
    observed means spread beyond the sampling noise within groups is taken for that variance.
    """
    own = F.col("good") / F.col("documents")
    row = groups.where("documents > 1").agg(
        F.sum(F.col("documents") * (own - F.col(mean)) ** 2).alias("spread"),
        F.sum(own * (1 - own)).alias("noise"), F.sum("documents").alias("documents"),
        (F.sum(F.col("documents") * F.col(mean) * (1 - F.col(mean)))).alias("chance")).first()
    if not row["documents"]:
        return STRENGTHS[0]
    between = max((row["spread"] - row["noise"]) / row["documents"], 1e-9)
    return float(np.clip(row["chance"] / row["documents"] / between - 1, *STRENGTHS))


def score_quality(documents: DataFrame, labels: DataFrame, host: Column, path: Column) -> DataFrame:
    """``doc_id, evidence, site_quality, quality, keep`` for every row of ``documents``.

    ``evidence`` is what the text alone says, ``site_quality`` the shrunken mean of the path's other documents,
    ``quality`` the posterior of both.  Null hosts and paths are sites of their own.  Repeated
    rows are each scored.  ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).
    """
    features = cut_lineage(document_features(documents, host, path))
    evidence = fit_classifier(features, labels).log_odds()
    scored = features.select("doc_id", F.struct("host", "path").alias("site"), evidence.alias("log_odds"))
    paths = cut_lineage(scored.groupBy("site").agg(F.count("*").alias("documents"), F.sum(_probability(F.col("log_odds"))).alias("good")))
    total = paths.agg(F.sum("good") / F.sum("documents")).first()[0]
    overall = F.lit(0.5 if total is None else float(total))
    hosts = paths.groupBy(F.struct("site.host").alias("host")).agg(F.sum("documents").alias("documents"), F.sum("good").alias("good"))

    def shrunken(good: Column | str, count: Column | str, mean: Column, strength: float) -> Column:
        good, count = (F.col(c) if isinstance(c, str) else c for c in (good, count))
        return (good + strength * mean) / (count + strength)

    host_strength = _strength(hosts.withColumn("overall", overall), "overall")
    hosts = hosts.select("host", F.col("documents").alias("host_documents"), F.col("good").alias("host_good"),
                         shrunken("good", "documents", overall, host_strength).alias("host_quality"))
    paths = cut_lineage(paths.withColumn("host", F.struct("site.host")).join(hosts, "host").drop("host"))
    path_strength = _strength(paths, "host_quality")
    # What a document itself says must not count again as the record of its site.
    own = _probability(F.col("log_odds"))
    host_quality = shrunken(F.col("host_good") - own, F.col("host_documents") - 1, overall, host_strength)
    site_quality = shrunken(F.col("good") - own, F.col("documents") - 1, host_quality, path_strength)
    # The classifier already counts the corpus mean once; the site's mean takes its place.
    quality = _probability(F.col("log_odds") - _log_odds(overall) + _log_odds(site_quality))
    return (scored.join(paths, "site")
            .select("doc_id", _probability(F.col("log_odds")).alias("evidence"), site_quality.alias("site_quality"), quality.alias("quality"),
                    (quality >= LEAST_QUALITY).alias("keep")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, with its source as host and its language as path."""
    return score_quality(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"), F.col("source"), F.col("lang"))


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose quality reaches ``LEAST_QUALITY``, unchanged."""
    scored = score_quality(documents, labels, F.col("source"), F.col("lang"))
    return documents.join(scored.where("NOT keep").select("doc_id"), "doc_id", "left_anti").select(documents.columns)
