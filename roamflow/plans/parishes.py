"""Reports on the study area: parishes by day, their visitors' countries, and typical days.

A reading belongs to every different parish name that the grid gives its cell, and to a null
parish where there is none.  So repeated grid rows never count a reading twice.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roamflow.operators.calendar_flags import with_calendar_flags
from roamflow.operators.filters import filter_cells, filter_positive
from roamflow.operators.joins import prepare_grid, prepare_weather
from roamflow.operators.sampling import first_per_cell_hour
from roamflow.plans.observations import CLEAN_OBSERVATIONS_SQL


def with_towns(df: DataFrame, grid: DataFrame) -> DataFrame:
    """Append ``Town``: one row for each different parish of the row's ``Grid_ID``."""
    towns = prepare_grid(grid, geometry=False).where("Town IS NOT NULL").select("_grid_key", "Town").distinct()
    return df.join(towns, df["Grid_ID"] == towns["_grid_key"], "left").drop("_grid_key")


def parish_daily_flow(readings: DataFrame, grid: DataFrame, weather: DataFrame,
                      holidays: DataFrame) -> DataFrame:
    """Roaming readings per parish and day, with the day's mean weather and its flags.

    Readings without a time are left out.  A day in a year without a holiday list fails the job.
    """
    timed = filter_positive(readings).where("Date_Time IS NOT NULL")
    days = (with_towns(timed, grid).groupBy("Town", F.to_date("Date_Time").alias("date"))
            .agg(F.count("*").alias("readings"), F.avg("Roaming_Terminals").alias("average_roaming"),
                 F.avg("Enter_Roaming_Terminals").alias("average_entries")))
    daily = (prepare_weather(weather).groupBy("_weather_day")
             .agg(F.avg("Temperature").alias("Temperature"), F.avg("Precipitation").alias("Precipitation")))
    joined = days.join(daily, days["date"] == daily["_weather_day"], "left").drop("_weather_day")
    return with_calendar_flags(joined, F.col("date"), holidays)


@F.pandas_udf(T.ArrayType(T.StringType()))
def country_names(lists: pd.Series) -> pd.Series:
    """The different countries of a ``;``-separated list, in lower case with composed accents."""
    def names(text: str | None) -> list[str]:
        pieces = (unicodedata.normalize("NFC", piece.strip(" ").lower()) for piece in (text or "").split(";"))
        return sorted({piece for piece in pieces if piece})
    return lists.map(names, na_action=None)


def parish_visitor_countries(readings: DataFrame, grid: DataFrame) -> DataFrame:
    """In how many roaming readings of a parish each country is among the top ones.

    Equal lists of a cell are counted together first, so that names are only read once for all.
    """
    lists = (filter_positive(readings).where("Top_10_Countries IS NOT NULL")
             .groupBy("Grid_ID", "Top_10_Countries").agg(F.count("*").alias("readings")))
    named = lists.select("Grid_ID", "readings", F.explode(country_names("Top_10_Countries")).alias("country"))
    cells = named.groupBy("Grid_ID", "country").agg(F.sum("readings").alias("readings"))
    return with_towns(cells, grid).groupBy("Town", "country").agg(F.sum("readings").alias("readings"))


def study_cell_day_profile(readings: DataFrame, cells: DataFrame, holidays: DataFrame) -> DataFrame:
    """Mean visitors of each study cell by hour of day, for free and for working days.

    Saturdays, Sundays and holidays are free.  The hourly samples are those of the hourly flow.
    """
    samples = filter_positive(first_per_cell_hour(filter_cells(readings, cells))).where("Date_Time IS NOT NULL")
    flagged = with_calendar_flags(samples, F.to_date("Date_Time"), holidays)
    profile = (flagged.groupBy("Grid_ID", (F.col("is_weekend") | F.col("is_public_holiday")).alias("is_free_day"),
                               F.hour("Date_Time").alias("hour"))
               .agg(F.count("*").alias("samples"), F.avg("Roaming_Terminals").alias("average_roaming"),
                    F.avg("Enter_Roaming_Terminals").alias("average_entries")))
    zones = cells.groupBy("Grid_ID").agg(F.min("zone").alias("zone"))
    return profile.join(zones, "Grid_ID").select("Grid_ID", "zone", "is_free_day", "hour", "samples",
                                                 "average_roaming", "average_entries")


# Reference SQL (DuckDB dialect, tables as views under their names).
_TOWNS_SQL = "towns AS (SELECT DISTINCT grelha_id, freguesia AS Town FROM grid_cells WHERE freguesia IS NOT NULL)"

PARISH_DAILY_FLOW_SQL = f"""
WITH obs AS ({CLEAN_OBSERVATIONS_SQL}), {_TOWNS_SQL},
  days AS (
    SELECT Town, CAST(Date_Time AS DATE) AS date, count(*) AS readings,
           avg(Roaming_Terminals) AS average_roaming, avg(Enter_Roaming_Terminals) AS average_entries
    FROM obs LEFT JOIN towns ON Grid_ID = grelha_id
    WHERE Roaming_Terminals > 0 AND Date_Time IS NOT NULL GROUP BY ALL),
  w AS (SELECT CAST(substr(datetime, 1, 10) AS DATE) AS day, avg(temp) AS Temperature, avg(precip) AS Precipitation
        FROM weather_daily GROUP BY ALL)
SELECT days.*, Temperature, Precipitation, dayofweek(date) IN (0, 6) AS is_weekend,
       date IN (SELECT holiday_date FROM holiday_dates) AS is_public_holiday
FROM days LEFT JOIN w ON date = day
"""

PARISH_VISITOR_COUNTRIES_SQL = f"""
WITH obs AS ({CLEAN_OBSERVATIONS_SQL}), {_TOWNS_SQL},
  named AS (
    SELECT Grid_ID, unnest(list_distinct(list_transform(string_split(Top_10_Countries, ';'),
                                                        lambda x: nfc_normalize(lower(trim(x)))))) AS country
    FROM obs WHERE Roaming_Terminals > 0)
SELECT Town, country, count(*) AS readings
FROM named LEFT JOIN towns ON Grid_ID = grelha_id WHERE country <> '' GROUP BY ALL
"""

STUDY_CELL_DAY_PROFILE_SQL = f"""
WITH obs AS ({CLEAN_OBSERVATIONS_SQL}),
  zones AS (SELECT DISTINCT Grid_ID, zone FROM study_cells),
  ranked AS (
    SELECT obs.*, zone, row_number() OVER (
      PARTITION BY source_file, Grid_ID, date_trunc('hour', Date_Time) ORDER BY row_no) AS place
    FROM obs JOIN zones USING (Grid_ID))
SELECT Grid_ID, zone,
       dayofweek(CAST(Date_Time AS DATE)) IN (0, 6)
         OR CAST(Date_Time AS DATE) IN (SELECT holiday_date FROM holiday_dates) AS is_free_day,
       CAST(hour(Date_Time) AS INTEGER) AS hour, count(*) AS samples,
       avg(Roaming_Terminals) AS average_roaming, avg(Enter_Roaming_Terminals) AS average_entries
FROM ranked WHERE place = 1 AND Roaming_Terminals > 0 AND Date_Time IS NOT NULL GROUP BY ALL
"""
