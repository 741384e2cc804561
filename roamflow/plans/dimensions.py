"""Dimension key checks: keys that would multiply enriched readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamflow.functions.parsing import day_of_text


def repeated_keys(df: DataFrame, key, dimension: str) -> DataFrame:
    """``dimension, key_value, occurrences`` for keys found on two or more rows."""
    return (df.groupBy(key.alias("key_value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") >= 2)
            .select(F.lit(dimension).alias("dimension"), "key_value", "occurrences"))


def dimension_key_report(grid: DataFrame, weather: DataFrame) -> DataFrame:
    """Grid ids and weather days that occur more than once (copies included).

    Each of them fans readings out in the left joins of the flows.
    """
    grid_keys = repeated_keys(grid, F.col("grelha_id").cast("string"), "grid_cells")
    day_keys = repeated_keys(weather, F.date_format(day_of_text("datetime"), "yyyy-MM-dd"),
                             "weather_daily")
    return grid_keys.unionByName(day_keys)


# Reference SQL (DuckDB dialect) for the repeated-key report.
DIMENSION_KEY_REPORT_SQL = """
SELECT 'grid_cells' AS dimension, CAST(grelha_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM grid_cells GROUP BY grelha_id HAVING count(*) >= 2
UNION ALL
SELECT 'weather_daily', strftime(TRY_CAST(substr(datetime, 1, 10) AS DATE), '%Y-%m-%d'), count(*)
FROM weather_daily GROUP BY TRY_CAST(substr(datetime, 1, 10) AS DATE) HAVING count(*) >= 2
"""
