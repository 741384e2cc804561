"""Relations between the jobs, and the shape of their physical plans."""

from __future__ import annotations

import contextlib
import io
from collections import Counter

from pyspark.sql import functions as F

from roamflow import jobs
from roamflow.operators.filters import filter_positive
from roamflow.operators.sampling import first_per_cell_hour
from roamflow.plans import flows
from roamflow.sources import tables


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_enriched_flow_is_all_hours_flow_without_metrics(spark, sf001):
    all_hours = jobs.all_hours_flow(spark, sf001).select(*flows.FLOW_COLUMNS)
    assert _rows(all_hours) == _rows(jobs.enriched_flow(spark, sf001))


def test_unique_dimension_keys_keep_the_row_count(spark, odd):
    readings = jobs.clean_observations(spark, odd)
    grid = tables.grid_cells(spark, odd).dropDuplicates(["grelha_id"])
    weather = tables.weather_daily(spark, odd).withColumn("_d", F.substring("datetime", 1, 10)) \
        .dropDuplicates(["_d"]).drop("_d")
    positive = filter_positive(readings).count()
    assert flows.enriched_flow(readings, grid, weather).count() == positive
    # With the repeated keys of the dirty tables, rows multiply instead.
    assert jobs.enriched_flow(spark, odd).count() > positive


def test_hourly_sample_does_not_depend_on_partitioning(spark, sf001):
    readings = jobs.clean_observations(spark, sf001)
    one = first_per_cell_hour(readings.repartition(1))
    many = first_per_cell_hour(readings.repartition(17, "Date_Time"))
    assert _rows(one) == _rows(many)
    assert _rows(first_per_cell_hour(one)) == _rows(one)


def test_sampling_runs_before_the_roaming_filter(spark):
    # Made-up readings: the first of the hour has no roaming terminals.
    df = spark.createDataFrame(
        [(1, "June2022", 5, "2022-06-01 10:00:00", 0.0), (2, "June2022", 5, "2022-06-01 10:30:00", 4.0)],
        "row_no long, source_file string, Grid_ID long, Date_Time string, Roaming_Terminals double",
    ).withColumn("Date_Time", F.col("Date_Time").cast("timestamp_ntz"))
    assert filter_positive(first_per_cell_hour(df)).count() == 0


def _hash_exchanges(plan: str) -> list[str]:
    """Each hash exchange with the plan lines below it up to the next exchange."""
    lines = plan.splitlines()
    return ["\n".join(lines[i:i + 3]) for i, line in enumerate(lines)
            if "Exchange hashpartitioning" in line]


def test_flows_stay_in_the_jvm_and_do_not_shuffle_readings(spark, sf001):
    for job in (jobs.enriched_flow, jobs.all_hours_flow, jobs.daytime_flow,
                jobs.calendar_flagged_flow, jobs.flow_json_export):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__
        assert "SortMergeJoin" not in plan, job.__name__
        # Allowed: the holiday list's grouping, which is a dimension side.
        for exchange in _hash_exchanges(plan):
            assert "holiday_date" in exchange, (job.__name__, exchange)


def test_hourly_flow_shuffles_readings_once(spark, sf001):
    plan = _plan(jobs.hourly_cell_flow(spark, sf001))
    assert "EvalPython" not in plan
    assert plan.count("hashpartitioning(source_file") == 1


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(jobs.select_month_extracts(spark, sf001).select("Datetime"))
    assert "PushedFilters: [In(source_file" in plan
    schema = plan.split("ReadSchema: ")[1].split(">")[0]
    assert "Datetime:string" in schema
    for unused in ("Grid_ID", "C2", "C4", "C7", "D1", "extract_day"):
        assert unused not in schema


def _raw(spark, rows):
    from roamflow.sources.tables import RAW_SCHEMA
    full = [(i + 1, src, cell, ts, None, c2, None, "1", "1", "Spain", None, None, None)
            for i, (src, cell, ts, c2) in enumerate(rows)]
    return spark.createDataFrame(full, RAW_SCHEMA)


def _dims(spark):
    grid = spark.createDataFrame([(7, "POINT(0 0)", "Baixa", "Santa Maria Maior")],
                                 "grelha_id long, wkt string, nome string, freguesia string")
    weather = spark.createDataFrame([("2022-06-01", "Lisboa", 20.0, 0.0)],
                                    "datetime string, name string, temp double, precip double")
    return grid, weather


def test_daytime_flow_converts_to_utc_and_keeps_daytime_hours(spark):
    grid, weather = _dims(spark)
    # Made-up lines: an offset time that becomes 08:30 UTC (dropped), one that
    # becomes 09:30 UTC (kept), and a bad count outside the hours (ignored).
    raw = _raw(spark, [("June2022", "7", "2022-06-01T09:30:00+01:00", "4"),
                       ("June2022", "7", "2022-06-01T10:30:00+01:00", "4"),
                       ("July2022", "7", "2022-07-01 03:00:00", "junk"),
                       ("August2022", "7", "NA", "5")])
    rows = flows.daytime_flow(raw, grid, weather).collect()
    assert [(r["Date_Time"].hour, r["Average_Unique_Roaming"], r["Temperature"]) for r in rows] == \
        [(9, 1.0, 20.0)]


def test_daytime_flow_fails_on_unreadable_time_or_missing_month(spark):
    import pytest
    grid, weather = _dims(spark)
    bad_time = _raw(spark, [("June2022", "7", "01/06/2022 10:00", "4"),
                            ("July2022", "7", "2022-07-01 10:00:00", "4"),
                            ("August2022", "7", "2022-08-01 10:00:00", "4")])
    with pytest.raises(Exception, match="unreadable Datetime"):
        flows.daytime_flow(bad_time, grid, weather).collect()
    no_august = _raw(spark, [("June2022", "7", "2022-06-01 10:00:00", "4"),
                             ("July2022", "7", "2022-07-01 10:00:00", "4")])
    with pytest.raises(FileNotFoundError, match="August2022"):
        flows.daytime_flow(no_august, grid, weather)


def test_jobs_as_sql_views(spark, sf001):
    from roamflow.plans.views import register_views
    names = register_views(spark, sf001, ["enriched_flow", "build_calendar"])
    assert "terminal_counts" in names and "enriched_flow" in names
    by_town = spark.sql("SELECT Town, count(*) AS n FROM enriched_flow GROUP BY Town")
    assert sum(r["n"] for r in by_town.collect()) == jobs.enriched_flow(spark, sf001).count()
    weekend = spark.sql("SELECT count(*) FROM build_calendar WHERE is_weekend").first()[0]
    assert weekend == 112
