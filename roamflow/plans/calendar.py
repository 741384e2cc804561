"""The study's date dimension: one row per day with weekend and holiday flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamflow.operators.calendar_flags import with_calendar_flags

# Study period covered by the readings.
STUDY_START = dt.date(2022, 6, 1)
STUDY_END = dt.date(2023, 6, 30)
# Days per generated partition of the date spine.
DAYS_PER_PARTITION = 100_000


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def date_spine(spark: SparkSession, start, end) -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included.

    Generated on the executors from ``spark.range``; empty when ``end`` is
    before ``start``.
    """
    start, end = _as_date(start), _as_date(end)
    days = max((end - start).days + 1, 0)
    parts = max(1, -(-days // DAYS_PER_PARTITION))
    return spark.range(0, days, numPartitions=parts).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def build_calendar(spark: SparkSession, holidays: DataFrame, start=STUDY_START,
                   end=STUDY_END) -> DataFrame:
    """``date, is_weekend, is_public_holiday`` for every day of the period.

    A holiday of any scope counts.  A day in a year without a holiday list
    fails the job.
    """
    return with_calendar_flags(date_spine(spark, start, end), F.col("date"), holidays).select(
        "date", "is_weekend", "is_public_holiday")


# Reference SQL (DuckDB dialect) for the study-period calendar.
BUILD_CALENDAR_SQL = """
SELECT CAST(d AS DATE) AS date,
       dayofweek(d) IN (0, 6) AS is_weekend,
       CAST(d AS DATE) IN (SELECT holiday_date FROM holiday_dates) AS is_public_holiday
FROM range(DATE '2022-06-01', DATE '2023-07-01', INTERVAL 1 DAY) AS t(d)
"""
