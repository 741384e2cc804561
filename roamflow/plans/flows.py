"""The enriched flow jobs.

All of them start from typed readings (``clean_observations``) or, for the
daytime flow, from strictly parsed raw lines, and enrich them with the grid
and the daily weather through broadcast left joins.  Apart from the hourly
sample, none of them shuffles the readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamflow.functions.metrics import band_rate, distinct_token_count
from roamflow.functions.parsing import null_missing_tokens, strict_decimal, strict_integer, strict_utc_time
from roamflow.operators.calendar_flags import with_calendar_flags
from roamflow.operators.filters import filter_cells, filter_positive, within_hours
from roamflow.operators.joins import with_grid, with_weather
from roamflow.operators.sampling import first_per_cell_hour
from roamflow.plans.observations import CLEAN_OBSERVATIONS_SQL
from roamflow.sources.months import select_month_extracts

# Columns of an enriched reading, in output order.
FLOW_COLUMNS = ("Grid_ID", "Date_Time", "Roaming_Terminals", "Remaining_Roaming_Terminals",
                "Enter_Roaming_Terminals", "Top_10_Countries", "Grid_Name", "Town",
                "Geo_Location", "Temperature", "Precipitation")
# Derived per-reading metrics appended by the metric flows.
METRIC_COLUMNS = ("Average_Unique_Roaming", "Average_Remaining_Roaming",
                  "Average_Entries_Roaming", "unique_countries", "average_countries")
# Columns of an hourly study sample (no geometry), plus its source file.
HOURLY_COLUMNS = tuple(c for c in FLOW_COLUMNS if c != "Geo_Location") + ("source",)

# Months and year of the daytime study.
DAYTIME_MONTHS = ("June", "July", "August")
DAYTIME_START_YEAR = 2022
# Daytime hours kept by the daytime flow: start <= hour < end.
DAYTIME_HOURS = (9, 24)


def enrich(readings: DataFrame, grid: DataFrame, weather: DataFrame,
           geometry: bool = True) -> DataFrame:
    """Left join grid attributes and the day's weather onto readings."""
    return with_weather(with_grid(readings, grid, geometry=geometry), weather)


def with_metrics(df: DataFrame, ts: str = "Date_Time") -> DataFrame:
    """Append the band rates of the three counts and the country metrics."""
    # Selected first, so that the texts are split once for both country columns.
    counted = df.select("*", distinct_token_count("Top_10_Countries").alias("unique_countries"))
    return counted.select(
        *[F.col(f"`{c}`") for c in df.columns],
        band_rate("Roaming_Terminals", ts).alias("Average_Unique_Roaming"),
        band_rate("Remaining_Roaming_Terminals", ts).alias("Average_Remaining_Roaming"),
        band_rate("Enter_Roaming_Terminals", ts).alias("Average_Entries_Roaming"),
        "unique_countries",
        band_rate("unique_countries", ts).alias("average_countries"),
    )


def enriched_flow(readings: DataFrame, grid: DataFrame, weather: DataFrame) -> DataFrame:
    """Readings with roaming terminals, with place, parish, geometry and weather."""
    positive = filter_positive(readings)
    return enrich(positive, grid, weather).select(*FLOW_COLUMNS)


def all_hours_flow(readings: DataFrame, grid: DataFrame, weather: DataFrame) -> DataFrame:
    """``enriched_flow`` plus band rates and visitor-country counts."""
    return with_metrics(enriched_flow(readings, grid, weather)).select(*FLOW_COLUMNS, *METRIC_COLUMNS)


def strict_daytime_readings(raw: DataFrame, hours: tuple[int, int] = DAYTIME_HOURS) -> DataFrame:
    """Strictly parsed UTC readings within ``hours`` that have roaming terminals.

    Every ``Datetime`` of the input must be readable or a missing token; the
    other values must be readable only in rows that reach the output.  The
    count test is guarded by the hour test, so a bad count outside the hours
    never fails the job, whatever order Catalyst evaluates the filter in.
    """
    timed = raw.select("*", strict_utc_time("Datetime").alias("Date_Time"))
    in_hours = within_hours("Date_Time", *hours)
    roaming = F.when(in_hours, strict_decimal("C2", "C2"))
    kept = (timed.select("*", roaming.alias("Roaming_Terminals"))
            .where(in_hours & (F.col("Roaming_Terminals") > 0)))
    return kept.select(
        strict_integer("Grid_ID", "Grid_ID").alias("Grid_ID"),
        "Date_Time", "Roaming_Terminals",
        strict_decimal("C4", "C4").alias("Remaining_Roaming_Terminals"),
        strict_decimal("C7", "C7").alias("Enter_Roaming_Terminals"),
        null_missing_tokens("D1").alias("Top_10_Countries"),
    )


def daytime_flow(raw: DataFrame, grid: DataFrame, weather: DataFrame,
                 months: Sequence[str] = DAYTIME_MONTHS,
                 start_year: int = DAYTIME_START_YEAR) -> DataFrame:
    """Strict, UTC, daytime readings of the chosen months, enriched, with metrics.

    A missing month fails before any reading is processed.
    """
    chosen = select_month_extracts(raw, months, start_year)
    readings = strict_daytime_readings(chosen)
    return with_metrics(enrich(readings, grid, weather)).select(*FLOW_COLUMNS, *METRIC_COLUMNS)


def run_delivered_flow(spark: SparkSession, extracts: str, grid: str, weather: str, out_root: str,
                       encoding: str = "ISO-8859-1", multi_line: bool = False) -> DataFrame:
    """The all-hours flow from delivered CSV files alone, written as CSV to ``<out_root>/flow``.

    The audit, the files set aside and the typed readings are written beside it.  Fails when no
    extract passes the audit.  Returns the result as read back.
    """
    from roamflow.plans.audit import run_audited_load
    from roamflow.sinks.writers import write_csv
    from roamflow.sources.files import read_grid, read_result, read_weather
    readings = run_audited_load(spark, extracts, out_root, encoding, multi_line)
    flow = all_hours_flow(readings, read_grid(spark, grid, encoding), read_weather(spark, weather, encoding))
    write_csv(flow, f"{out_root}/flow")
    return read_result(spark, f"{out_root}/flow", flow.schema)


def first_reading_per_cell_hour(readings: DataFrame) -> DataFrame:
    """The first reading in file order per file, cell and clock hour."""
    return first_per_cell_hour(readings)


def hourly_cell_flow(readings: DataFrame, grid: DataFrame, weather: DataFrame,
                     cells: DataFrame) -> DataFrame:
    """One sampled reading per study cell and hour within each file, enriched.

    The cell filter runs before sampling (the cell is a group key, so this
    is safe and shrinks the shuffle); the roaming filter runs after it, so a
    group whose first reading has no roaming terminals yields nothing.
    """
    studied = filter_cells(readings, cells)
    return enriched_samples(first_per_cell_hour(studied), grid, weather)


def enriched_samples(samples: DataFrame, grid: DataFrame, weather: DataFrame) -> DataFrame:
    """Hourly samples with roaming terminals, with place, parish and weather."""
    return (enrich(filter_positive(samples), grid, weather, geometry=False)
            .withColumnRenamed("source_file", "source")
            .select(*HOURLY_COLUMNS))


def calendar_flagged(flow: DataFrame, holidays: DataFrame, ts: str = "Date_Time") -> DataFrame:
    """Append weekend and public-holiday flags of each row's calendar date."""
    return with_calendar_flags(flow, F.to_date(F.col(ts)), holidays)


# Reference SQL (DuckDB dialect, tables as views under their names) for the
# flows, built on the typed-readings statement.

_DIMENSIONS_SQL = """
  g AS (SELECT grelha_id, nome, freguesia, wkt FROM grid_cells),
  w AS (SELECT TRY_CAST(substr(datetime, 1, 10) AS DATE) AS day, temp, precip FROM weather_daily)
"""

ENRICHED_FLOW_SQL = f"""
WITH obs AS ({CLEAN_OBSERVATIONS_SQL}),
  pos AS (SELECT * FROM obs WHERE Roaming_Terminals > 0),
{_DIMENSIONS_SQL}
SELECT p.Grid_ID, p.Date_Time, p.Roaming_Terminals, p.Remaining_Roaming_Terminals,
       p.Enter_Roaming_Terminals, p.Top_10_Countries, g.nome AS Grid_Name, g.freguesia AS Town,
       g.wkt AS Geo_Location, w.temp AS Temperature, w.precip AS Precipitation
FROM pos p
LEFT JOIN g ON p.Grid_ID = g.grelha_id
LEFT JOIN w ON CAST(p.Date_Time AS DATE) = w.day
"""

SOURCE_TAGGED_FLOW_SQL = f"""
WITH obs AS ({CLEAN_OBSERVATIONS_SQL}),
  pos AS (SELECT * FROM obs WHERE Roaming_Terminals > 0),
{_DIMENSIONS_SQL}
SELECT p.Grid_ID, p.Date_Time, p.Roaming_Terminals, p.Remaining_Roaming_Terminals,
       p.Enter_Roaming_Terminals, p.Top_10_Countries, g.nome AS Grid_Name, g.freguesia AS Town,
       g.wkt AS Geo_Location, w.temp AS Temperature, w.precip AS Precipitation,
       p.source_file AS source
FROM pos p
LEFT JOIN g ON p.Grid_ID = g.grelha_id
LEFT JOIN w ON CAST(p.Date_Time AS DATE) = w.day
"""

_METRICS_SQL = """
  Roaming_Terminals / {d} AS Average_Unique_Roaming,
  Remaining_Roaming_Terminals / {d} AS Average_Remaining_Roaming,
  Enter_Roaming_Terminals / {d} AS Average_Entries_Roaming,
  CAST({n} AS BIGINT) AS unique_countries,
  {n} / {d} AS average_countries
""".format(
    d="(CASE WHEN hour(Date_Time) BETWEEN 9 AND 12 THEN 4.0 "
      "WHEN hour(Date_Time) BETWEEN 13 AND 17 THEN 5.0 ELSE 6.0 END)",
    n="(CASE WHEN Top_10_Countries IS NULL OR Top_10_Countries = '' THEN 0 "
      "ELSE len(list_distinct(string_split(Top_10_Countries, ';'))) END)")

ALL_HOURS_FLOW_SQL = f"""
SELECT *, {_METRICS_SQL} FROM ({ENRICHED_FLOW_SQL}) e
"""

DAYTIME_FLOW_SQL = f"""
WITH raw AS (SELECT * FROM terminal_counts
             WHERE source_file IN ('June2022', 'July2022', 'August2022')),
  parsed AS (
    SELECT *, regexp_extract(Datetime,
      '^\\s*([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})[ T]([0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?)(([+-])([0-9]{{2}}):([0-9]{{2}}))?\\s*$',
      4) AS off
    FROM raw),
  obs AS (
    SELECT TRY_CAST(NULLIF(regexp_extract(Grid_ID, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT) AS Grid_ID,
      CASE WHEN regexp_matches(Datetime,
             '^\\s*([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})[ T]([0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?)(([+-])([0-9]{{2}}):([0-9]{{2}}))?\\s*$')
           THEN TRY_CAST(regexp_replace(Datetime,
             '^\\s*([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})[ T]([0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?)(([+-])([0-9]{{2}}):([0-9]{{2}}))?\\s*$',
             '\\1 \\2') AS TIMESTAMP)
             - to_minutes(CAST(CASE WHEN off = '' THEN 0
                 ELSE (CASE WHEN substr(off, 1, 1) = '-' THEN -1 ELSE 1 END)
                      * (CAST(substr(off, 2, 2) AS INTEGER) * 60 + CAST(substr(off, 5, 2) AS INTEGER)) END AS BIGINT))
      END AS Date_Time,
      TRY_CAST(NULLIF(regexp_extract(C2, '^\\s*([+-]?[0-9]+(\\.[0-9]+)?)\\s*$', 1), '') AS DOUBLE) AS Roaming_Terminals,
      TRY_CAST(NULLIF(regexp_extract(C4, '^\\s*([+-]?[0-9]+(\\.[0-9]+)?)\\s*$', 1), '') AS DOUBLE) AS Remaining_Roaming_Terminals,
      TRY_CAST(NULLIF(regexp_extract(C7, '^\\s*([+-]?[0-9]+(\\.[0-9]+)?)\\s*$', 1), '') AS DOUBLE) AS Enter_Roaming_Terminals,
      CASE WHEN D1 IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>') THEN NULL
           ELSE D1 END AS Top_10_Countries
    FROM parsed),
  pos AS (SELECT * FROM obs WHERE hour(Date_Time) >= 9 AND Roaming_Terminals > 0),
{_DIMENSIONS_SQL},
  e AS (
    SELECT p.Grid_ID, p.Date_Time, p.Roaming_Terminals, p.Remaining_Roaming_Terminals,
           p.Enter_Roaming_Terminals, p.Top_10_Countries, g.nome AS Grid_Name, g.freguesia AS Town,
           g.wkt AS Geo_Location, w.temp AS Temperature, w.precip AS Precipitation
    FROM pos p
    LEFT JOIN g ON p.Grid_ID = g.grelha_id
    LEFT JOIN w ON CAST(p.Date_Time AS DATE) = w.day)
SELECT *, {_METRICS_SQL} FROM e
"""

FIRST_READING_PER_CELL_HOUR_SQL = f"""
WITH obs AS ({CLEAN_OBSERVATIONS_SQL}),
  ranked AS (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, Grid_ID, date_trunc('hour', Date_Time) ORDER BY row_no) AS rn
    FROM obs)
SELECT row_no, source_file, Grid_ID, Date_Time, Roaming_Terminals, Remaining_Roaming_Terminals,
       Enter_Roaming_Terminals, Top_10_Countries
FROM ranked WHERE rn = 1
"""

HOURLY_CELL_FLOW_SQL = f"""
WITH obs AS ({CLEAN_OBSERVATIONS_SQL}),
  studied AS (SELECT * FROM obs WHERE Grid_ID IN (SELECT Grid_ID FROM study_cells)),
  ranked AS (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, Grid_ID, date_trunc('hour', Date_Time) ORDER BY row_no) AS rn
    FROM studied),
  sampled AS (SELECT * FROM ranked WHERE rn = 1 AND Roaming_Terminals > 0),
{_DIMENSIONS_SQL}
SELECT s.Grid_ID, s.Date_Time, s.Roaming_Terminals, s.Remaining_Roaming_Terminals,
       s.Enter_Roaming_Terminals, s.Top_10_Countries, g.nome AS Grid_Name, g.freguesia AS Town,
       w.temp AS Temperature, w.precip AS Precipitation, s.source_file AS source
FROM sampled s
LEFT JOIN g ON s.Grid_ID = g.grelha_id
LEFT JOIN w ON CAST(s.Date_Time AS DATE) = w.day
"""

HOURLY_FLOW_WITHOUT_EMPTY_TEXT_SQL = f"""
SELECT * REPLACE (nullif(Grid_Name, '') AS Grid_Name, nullif(Town, '') AS Town) FROM ({HOURLY_CELL_FLOW_SQL}) h
"""

_FLAGS_SQL = """
  CASE WHEN Date_Time IS NULL THEN NULL
       ELSE dayofweek(CAST(Date_Time AS DATE)) IN (0, 6) END AS is_weekend,
  CASE WHEN Date_Time IS NULL THEN NULL
       ELSE CAST(Date_Time AS DATE) IN (SELECT holiday_date FROM holiday_dates) END AS is_public_holiday
"""

CALENDAR_FLAGGED_FLOW_SQL = f"SELECT *, {_FLAGS_SQL} FROM ({ENRICHED_FLOW_SQL}) e"

CALENDAR_FLAGGED_HOURLY_FLOW_SQL = f"SELECT *, {_FLAGS_SQL} FROM ({HOURLY_CELL_FLOW_SQL}) h"
