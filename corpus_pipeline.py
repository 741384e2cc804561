"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, sf_dir)``, where ``docs`` is what
the step before kept, and returns a DataFrame with the columns of ``documents``; the last one
returns the packed pieces.  The mixing repeats documents and adds ``passage`` to tell the copies apart.  ``run`` writes every step's result as Parquet and reads it back, so a
lost executor never repeats an earlier step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roamflow.llm.jaccard_join import keep_one_of_similar
from roamflow.llm.mixing import PASSAGE, mix_documents
from roamflow.llm.packing import pack_documents
from roamflow.llm.quality import keep_good_documents
from roamflow.llm.secret_scan import redact_secrets
from roamflow.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_similar(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blot out credentials; every document stays."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out sources until they have their target weights."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keys=("doc_id", PASSAGE))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scan", redact),
    ("source mixing", mix_sources),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
