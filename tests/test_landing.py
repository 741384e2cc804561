"""Reading delivered CSV files by header name, file order and header audit of real files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from roamflow.plans.landing import land_extracts


def _write(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def _files(scratch: str) -> str:
    folder = os.path.join(scratch, "extracts")
    os.makedirs(folder)
    # Made-up extract lines: three layouts, a quoted comma, a padded count,
    # an empty field and decomposed accents.
    _write(folder, "June2022.csv",
           "Grid_ID,Datetime,C2,C4,C7,D1\n"
           "0683,2022-06-01 10:00:00,3,1,2,\"Spain;Italy\"\n"
           "12,2022-06-01 10:05:00, 3,,1,\"A,B\"\n")
    _write(folder, "July2022.csv",
           "Datetime,Grid_ID,C1,C2,C3,C4,C7,D1,extract_day,extract_month,extract_year\n"
           "2022-07-01 09:00:00,7,1,5,2,4,3,France,01,07,2022\n"
           "2022-07-01 09:10:00,8,1,6,2,4,3,Café,01,07,2022\n"
           "2022-07-01 09:20:00,9,1,7,2,4,3,,01,07,2022\n")
    _write(folder, "empty.csv", "")
    return folder


def test_land_extracts_writes_partitioned_parquet(spark, scratch):
    folder = _files(scratch)
    out = os.path.join(scratch, "landed")
    landed = land_extracts(spark, f"{folder}/*.csv", out)
    assert landed.count() == 5
    parts = sorted(n for n in os.listdir(out) if not n.startswith(("_", ".")))
    assert parts == ["source_file=July2022", "source_file=June2022"]
    assert landed.where(F.col("source_file") == "July2022").agg(F.max("line_no")).first()[0] == 3


def test_quarantine_sets_aside_unreadable_lines(spark, scratch):
    from roamflow.plans.observations import write_quarantine
    from roamflow.sources.tables import RAW_SCHEMA
    # Made-up lines: one clean, one with a junk count, one with a missing token.
    raw = spark.createDataFrame(
        [(1, "June2022", "7", "2022-06-01 10:00:00", None, "3", None, "1", "1", "Spain", None, None, None),
         (2, "June2022", "7", "2022-06-01 10:00:00", None, "abc", None, "1", "1", "Spain", None, None, None),
         (3, "June2022", "NA", "2022-06-01 10:00:00", None, "n/a", None, "1", "1", None, None, None, None)],
        RAW_SCHEMA)
    path = os.path.join(scratch, "quarantine")
    good = write_quarantine(raw, path)
    assert sorted(r["row_no"] for r in good.collect()) == [1, 3]
    assert [(r["row_no"], r["bad_columns"]) for r in spark.read.parquet(path).collect()] == [(2, ["C2"])]
