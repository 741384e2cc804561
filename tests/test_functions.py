"""Column functions on hand-made values, including the awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from roamflow.functions.parsing import (
    parse_clock_time,
    parse_decimal,
    parse_integer,
    parse_utc_time,
    strict_decimal,
    strict_utc_time,
)
from roamflow.functions.calendar import date_text, is_weekend


def _values(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_parse_integer(spark):
    got = _values(spark, parse_integer, ["0683", " 12 ", "", "NA", "x", None, "-1", "12.0", "1e3"])
    assert got == [683, 12, None, None, None, None, -1, None, None]


def test_parse_decimal_rejects_spark_only_literals(spark):
    got = _values(spark, parse_decimal,
                  ["3", " 3", "12.0", "NaN", "nan", "n/d", "abc", "", None, "1d", "0x1p3", "-1", "Infinity"])
    assert got == [3.0, 3.0, 12.0, None, None, None, None, None, None, None, None, -1.0, None]


def test_parse_clock_time_keeps_clock_and_drops_offset(spark):
    got = _values(spark, parse_clock_time, [
        "2022-07-01 10:05:00", "2022-07-01T10:05:00+01:00", "2022-12-01T10:05:00+00:00",
        "2022-07-01 10:05:00.000", "01/07/2022 10:05", "not-a-date", "", None,
        "2022-02-30 10:00:00", "2022-07-01 23:59:59"])
    assert got == [dt.datetime(2022, 7, 1, 10, 5), dt.datetime(2022, 7, 1, 10, 5),
                   dt.datetime(2022, 12, 1, 10, 5), dt.datetime(2022, 7, 1, 10, 5),
                   None, None, None, None, None, dt.datetime(2022, 7, 1, 23, 59, 59)]


def test_parse_utc_time_applies_the_offset(spark):
    got = _values(spark, parse_utc_time, ["2022-07-01T00:30:00+01:00", "2022-07-01 00:30:00",
                                          "2022-07-01T00:30:00-02:30"])
    assert got == [dt.datetime(2022, 6, 30, 23, 30), dt.datetime(2022, 7, 1, 0, 30),
                   dt.datetime(2022, 7, 1, 3, 0)]


def test_strict_parsers_fail_on_junk_but_not_on_missing_tokens(spark):
    assert _values(spark, lambda c: strict_decimal(c, "C2"), ["3", "NA", None, ""]) == \
        [3.0, None, None, None]
    with pytest.raises(Exception, match="unreadable C2: abc"):
        _values(spark, lambda c: strict_decimal(c, "C2"), ["3", "abc"])
    with pytest.raises(Exception, match="unreadable Datetime"):
        _values(spark, strict_utc_time, ["01/07/2022 10:05"])


def test_is_weekend(spark):
    days = [dt.date(2022, 6, 4), dt.date(2022, 6, 5), dt.date(2022, 6, 6), None]
    assert _values(spark, is_weekend, days, "date") == [True, True, False, None]


def test_date_text(spark):
    days = [dt.date(2022, 6, 4), None]
    assert _values(spark, date_text, days, "date") == ["2022-06-04", None]
    assert _values(spark, lambda c: date_text(c, "yyyy"), days, "date") == ["2022", None]


def test_parse_clock_time_with_an_explicit_pattern(spark):
    got = _values(spark, lambda c: parse_clock_time(c, "dd/MM/yyyy HH:mm"),
                  ["01/07/2022 10:05", "2022-07-01 10:05:00", None])
    assert got == [dt.datetime(2022, 7, 1, 10, 5), None, None]


def test_country_texts_are_split_once_for_both_metrics(spark):
    from roamflow.plans.flows import with_metrics
    row = (3.0, 2.0, 1.0, "Spain;Italy;Spain", "2022-07-01T10:00:00")
    readings = spark.createDataFrame([row], "Roaming_Terminals double, Remaining_Roaming_Terminals double, "
                                            "Enter_Roaming_Terminals double, Top_10_Countries string, time string")
    metrics = with_metrics(readings.withColumn("Date_Time", F.col("time").cast("timestamp_ntz")).repartition(1))
    assert metrics._jdf.queryExecution().optimizedPlan().toString().count("array_distinct(") == 1
    assert metrics.select("unique_countries", "average_countries").first() == (2, 0.5)


def test_text_as_long_as_a_clock_time_is_read_only_in_its_form(spark):
    texts = ["2022-07-01 10:20:30", "2022-07-01T10:20:30", "2022-07-01X10:20:30", "2022-07-01 10:20+01", "2022-02-30 10:20:30"]
    times = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_clock_time("t").cast("string")).collect()
    assert [r[0] for r in times] == ["2022-07-01 10:20:30"] * 2 + [None] * 3
