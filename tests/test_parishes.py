"""Parish reports and time repair on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from roamflow.plans import parishes
from roamflow.plans.observations import repair_times
from roamflow.sources.tables import RAW_SCHEMA

READING = ("row_no long, source_file string, Grid_ID long, Date_Time timestamp_ntz, Roaming_Terminals double, "
           "Remaining_Roaming_Terminals double, Enter_Roaming_Terminals double, Top_10_Countries string")
NOON = dt.datetime(2022, 7, 2, 12)


def _grid(spark):
    rows = [(1, "w", "a", "Sé"), (1, "w", "b", "Sé"), (1, "w", "c", "Foz"), (2, "w", "d", None)]
    return spark.createDataFrame(rows, "grelha_id long, wkt string, nome string, freguesia string")


def test_countries_count_once_in_any_spelling(spark):
    rows = [(1, "s", 1, NOON, 1.0, 1.0, 1.0, "Perú; PERU\u0301;"), (2, "s", 2, None, 1.0, 1.0, 1.0, "Peru;Italy"),
            (3, "s", 1, NOON, 0.0, 1.0, 1.0, "Italy")]
    result = parishes.parish_visitor_countries(spark.createDataFrame(rows, READING), _grid(spark))
    assert sorted(map(tuple, result.collect()), key=str) == sorted(
        [("Sé", "perú", 1), ("Foz", "perú", 1), (None, "peru", 1), (None, "italy", 1)], key=str)


@pytest.mark.parametrize("year", [2022, 2021])
def test_daily_flow_counts_once_per_parish_and_needs_the_years_holidays(spark, year):
    rows = [(1, "s", 1, NOON.replace(year=year, day=3), 2.0, 1.0, None, None)]
    weather = spark.createDataFrame([("2022-07-03", "x", 20.0, None), ("2022-07-03T00:00:00", "x", 22.0, None)],
                                    "datetime string, name string, temp double, precip double")
    holidays = spark.createDataFrame([(dt.date(2022, 12, 25),)], "holiday_date date")
    result = parishes.parish_daily_flow(spark.createDataFrame(rows, READING), _grid(spark), weather, holidays)
    if year == 2021:
        with pytest.raises(Exception, match="no public-holiday list for year 2021"):
            result.collect()
    else:
        day = dt.date(2022, 7, 3)
        assert sorted(map(tuple, result.collect())) == [(town, day, 1, 2.0, None, 21.0, None, True, False) for town in ("Foz", "Sé")]


def test_times_are_repaired_strictly_and_whatever_the_session_zone(spark, scratch):
    times = ["26/03/2023 01:30", " 03/04/2023 10:00 ", "31/02/2023 10:00", "3/4/2023 10:00", "03/04/2023 10:00:00", "2023-04-03 10:00:00"]
    columns = [field.split()[0] for field in RAW_SCHEMA.split(",")]
    rows = [tuple({"row_no": i, "source_file": "s", "Grid_ID": "1", "Datetime": t, "C2": "1"}.get(c) for c in columns) for i, t in enumerate(times)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Lisbon")
    try:
        found = repair_times(spark.createDataFrame(rows, RAW_SCHEMA), "dd/MM/yyyy HH:mm", f"{scratch}/rest")
        assert {r["row_no"]: r["Date_Time"] for r in found.collect()} == {0: dt.datetime(2023, 3, 26, 1, 30), 1: dt.datetime(2023, 4, 3, 10)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {r["row_no"] for r in spark.read.parquet(f"{scratch}/rest").collect()} == {2, 3, 4}
