"""Delivered files with unusual names and headers, and times in any session zone."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from roamflow.sources.tables import RAW_SCHEMA
from roamflow.streaming.audited import LoadFolders, land_batch, landed_rows

HEADER = "Grid_ID,Datetime,C2,C4,C7,D1"
LINE = '7,2022-07-01 10:00:00,3,1,1,"ES;FR"'


def test_replaying_a_batch_that_releases_parked_lines_lands_them_once(spark, scratch):
    folders = LoadFolders(scratch)
    columns = ("row_no bigint, source_file string, Grid_ID string, Datetime string, C1 string, C2 string, C3 string, "
               "C4 string, C7 string, D1 string, extract_day string, extract_month string, extract_year string")

    def lines(*numbers):
        return spark.createDataFrame([(n, "July2022", *[None] * 11) for n in numbers], columns)

    land_batch(spark, lines(1, 2), 0, folders)
    audit = "file string, status string, columns array<string>, missing array<string>, error string"
    spark.createDataFrame([("July2022.csv", "ok", [], [], None)], audit).write.parquet(folders.audit)
    for batch in (1, 1, 2):
        land_batch(spark, lines(), batch, folders)
    assert sorted(r["row_no"] for r in landed_rows(spark, folders.landed).collect()) == [1, 2]


def test_a_batch_without_lines_of_failing_files_writes_no_quarantine(spark, scratch):
    folders = LoadFolders(scratch)
    audit = "file string, status string, columns array<string>, missing array<string>, error string"
    spark.createDataFrame([("July2022.csv", "ok", [], [], None)], audit).write.parquet(folders.audit)
    land_batch(spark, spark.createDataFrame([(1, "July2022", *[None] * 11)], RAW_SCHEMA), 0, folders)
    assert [r["row_no"] for r in landed_rows(spark, folders.landed).collect()] == [1]
    assert not os.path.exists(folders.quarantine) and not os.path.exists(folders.waiting)
