"""Enrichment joins.

Both enrichments are left outer equi-joins: an unmatched reading keeps NULL
attributes, NULL keys never match, and a dimension key that occurs twice
yields two output rows.  Dimensions are deliberately *not* deduplicated;
``plans.dimensions.dimension_key_report`` lists the keys that fan out.  Spark
broadcasts a dimension or shuffles for it by its own size threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roamflow.functions.parsing import day_of_text

def _as_long(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        from roamflow.functions.parsing import parse_integer
        return parse_integer(c)
    return c.try_cast("long")


def prepare_grid(grid: DataFrame, geometry: bool = True) -> DataFrame:
    """Grid attributes under their output names, keyed by a BIGINT cell id.

    Accepts the grid as a typed table or as text (a CSV read): the id is
    normalised to BIGINT either way.
    """
    key = _as_long(F.col("grelha_id"), grid.schema["grelha_id"].dataType)
    cols = [key.alias("_grid_key"), F.col("nome").alias("Grid_Name"),
            F.col("freguesia").alias("Town")]
    if geometry:
        cols.append(F.col("wkt").alias("Geo_Location"))
    return grid.select(*cols)


def prepare_weather(weather: DataFrame) -> DataFrame:
    """Daily temperature and precipitation keyed by calendar date.

    The day is the first ten characters of ``datetime`` read as a date, so
    ``2022-07-01`` and ``2022-07-01T00:00:00`` are the same day.
    """
    return weather.select(day_of_text("datetime").alias("_weather_day"),
                          F.col("temp").try_cast("double").alias("Temperature"),
                          F.col("precip").try_cast("double").alias("Precipitation"))


def with_grid(df: DataFrame, grid: DataFrame, key: str = "Grid_ID",
              geometry: bool = True) -> DataFrame:
    """Left join grid attributes on ``key = grelha_id`` (fan-out kept)."""
    side = prepare_grid(grid, geometry)
    return df.join(side, df[key] == side["_grid_key"], "left").drop("_grid_key")


def with_weather(df: DataFrame, weather: DataFrame, ts: str = "Date_Time") -> DataFrame:
    """Left join the day's weather on the calendar date of ``ts``.

    Not an as-of join: a day with no weather row gives NULLs.
    """
    side = prepare_weather(weather)
    return (df.join(side, F.to_date(df[ts]) == side["_weather_day"], "left")
            .drop("_weather_day"))
