"""Running a job from the command line and reading its output back."""

from __future__ import annotations

import json
import os

from roamflow import jobs
from roamflow.__main__ import available_jobs, main


def _csv(spark, path):
    return spark.read.option("header", "true").option("escape", '"').csv(path)


def test_every_table_job_is_offered():
    assert {"enriched_flow", "hourly_cell_flow", "build_calendar", "audit_extract_headers"} <= \
        set(available_jobs())


def test_calendar_to_csv(spark, sf001, scratch):
    out = os.path.join(scratch, "calendar")
    main(["build_calendar", sf001, out])
    back = _csv(spark, out)
    assert back.count() == 395
    assert back.columns == ["date", "is_weekend", "is_public_holiday"]


def test_audit_with_list_columns_to_csv(spark, sf001, scratch):
    out = os.path.join(scratch, "audit")
    main(["audit_extract_headers", sf001, out])
    rows = {r["file"]: r for r in _csv(spark, out).collect()}
    assert json.loads(rows["March2023_resend.csv"]["missing"]) == ["C2", "D1"]


def test_hourly_flow_by_source(spark, sf001, scratch):
    out = os.path.join(scratch, "hourly")
    main(["hourly_cell_flow", sf001, out, "--by-source"])
    assert "source=July2022" in os.listdir(out)
    assert _csv(spark, out).count() == jobs.hourly_cell_flow(spark, sf001).count()


def test_daytime_flow_with_profile(spark, sf001, scratch, capsys):
    out = os.path.join(scratch, "daytime")
    main(["daytime_flow", sf001, out, "--profile"])
    printed = capsys.readouterr().out
    rows = _csv(spark, out).count()
    assert f"rows: {rows}" in printed
    assert "Date_Time: timestamp_ntz" in printed


def test_delivered_csv_files(spark, scratch):
    # Made-up files: one extract passes the audit and one lacks a column.
    files = {"extracts/June2022.csv": "Grid_ID,Datetime,C2,C4,C7,D1\n7,2022-06-01 10:00:00,8,4,4,Itália\n",
             "extracts/July2022.csv": "Grid_ID,Datetime\n7,2022-07-01 10:00:00\n",
             "grid.csv": "grelha_id,wkt,nome,freguesia\n7,,Sé,Porto\n",
             "weather.csv": "datetime,name,temp,precip\n2022-06-01,Porto,21.5,0\n"}
    os.makedirs(f"{scratch}/in/extracts")
    for name, text in files.items():
        with open(f"{scratch}/in/{name}", "w", encoding="latin-1") as file:
            file.write(text)
    main(["delivered_files", f"{scratch}/in", f"{scratch}/out"])
    row = _csv(spark, f"{scratch}/out/flow").collect()
    assert [(r["Grid_Name"], r["Top_10_Countries"], r["Temperature"], r["Average_Unique_Roaming"]) for r in row] == [("Sé", "Itália", "21.5", "2.0")]
    assert [r["status"] for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()] == ["missing_columns"]
