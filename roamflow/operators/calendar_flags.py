"""Weekend and public-holiday flags attached to any date column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamflow.functions.calendar import date_text, is_weekend


def holiday_years(holidays: DataFrame, date_col: str = "holiday_date") -> DataFrame:
    """One row per year that has a holiday list, with that year's dates.

    Bounded by the number of years times the holidays per year, so it is
    always a small broadcast side.
    """
    return (holidays.where(F.col(date_col).isNotNull())
            .groupBy(F.year(date_col).alias("_holiday_year"))
            .agg(F.array_sort(F.collect_set(date_col)).alias("_holiday_dates")))


def with_calendar_flags(df: DataFrame, date_expr: Column, holidays: DataFrame,
                        weekend_col: str = "is_weekend",
                        holiday_col: str = "is_public_holiday") -> DataFrame:
    """Append ``is_weekend`` and ``is_public_holiday`` for ``date_expr``.

    A NULL date gives NULL flags.  A date in a year with no holiday list
    fails the job, since its holiday flag would be unknown.
    """
    years = holiday_years(holidays)
    with_day = df.withColumn("_flag_day", date_expr)
    joined = with_day.join(years, F.year("_flag_day") == years["_holiday_year"], "left")
    day = F.col("_flag_day")
    holiday = (F.when(day.isNull(), F.lit(None).cast("boolean"))
               .when(F.col("_holiday_year").isNull(),
                     F.raise_error(F.concat(F.lit("no public-holiday list for year "),
                                            date_text(day, "yyyy"))).cast("boolean"))
               .otherwise(F.array_contains(F.col("_holiday_dates"), day)))
    return (joined.withColumn(weekend_col, is_weekend(day))
            .withColumn(holiday_col, holiday)
            .drop("_flag_day", "_holiday_year", "_holiday_dates"))
