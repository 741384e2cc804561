"""Per-source replacement in the upserted table."""

from __future__ import annotations

import os

from roamflow.plans.upsert import replace_sources

SCHEMA = "v long, source string"


def _table(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("v", "source").collect())


def test_reload_replaces_only_the_loaded_sources(spark, scratch):
    path = os.path.join(scratch, "table")
    first = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (4, "C")], SCHEMA)
    replace_sources(spark, first, path, ["A", "B", "C"])
    assert _table(spark, path) == [(1, "A"), (2, "A"), (3, "B"), (4, "C")]

    # Redelivery of A with new rows; B is in the delivery but now yields none;
    # C is not delivered and must stay.
    second = spark.createDataFrame([(5, "A"), (6, "D")], SCHEMA)
    emptied = replace_sources(spark, second, path, ["A", "B"])
    assert emptied == ["B"]
    assert _table(spark, path) == [(4, "C"), (5, "A")]

    # Loading the same delivery twice equals loading it once.
    replace_sources(spark, second, path, ["A", "B"])
    assert _table(spark, path) == [(4, "C"), (5, "A")]


def test_repeated_rows_are_kept(spark, scratch):
    path = os.path.join(scratch, "table")
    rows = spark.createDataFrame([(1, "A"), (1, "A")], SCHEMA)
    replace_sources(spark, rows, path, ["A"])
    assert _table(spark, path) == [(1, "A"), (1, "A")]
