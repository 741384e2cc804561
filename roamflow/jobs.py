"""Ready-made jobs over the project's tables.

Each function takes a session and the folder holding the tables
(``<root>/<table>.parquet``) and returns the job's result as a lazy
DataFrame.  Writing is left to the caller (see ``roamflow.sinks``) or done by
the ``run_*`` functions in the plan modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamflow.plans import attractions, audit, calendar, dimensions, export, flows, history, hot_spots, observations, parishes, profile, series
from roamflow.sources import months, tables


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return observations.clean_observations(tables.terminal_counts(spark, root))


def clean_observations(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings, leniently parsed, one per raw extract line."""
    return _readings(spark, root)


def bad_value_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Extract lines with present but unreadable values, and which ones."""
    return observations.bad_value_lines(tables.terminal_counts(spark, root))


def enriched_flow(spark: SparkSession, root: str) -> DataFrame:
    """Roaming readings of all files with place, parish, geometry and weather."""
    return flows.enriched_flow(_readings(spark, root), tables.grid_cells(spark, root),
                               tables.weather_daily(spark, root))


def all_hours_flow(spark: SparkSession, root: str) -> DataFrame:
    """``enriched_flow`` with per-band rates and visitor-country counts."""
    return flows.all_hours_flow(_readings(spark, root), tables.grid_cells(spark, root),
                                tables.weather_daily(spark, root))


def daytime_flow(spark: SparkSession, root: str) -> DataFrame:
    """Strict UTC daytime readings of June to August 2022, enriched, with metrics."""
    return flows.daytime_flow(tables.terminal_counts(spark, root), tables.grid_cells(spark, root),
                              tables.weather_daily(spark, root))


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Row count and per-column type and non-null count of the daytime flow."""
    return profile.profile_columns(daytime_flow(spark, root))


def first_reading_per_cell_hour(spark: SparkSession, root: str) -> DataFrame:
    """First reading in file order per file, cell and clock hour; no filters."""
    return flows.first_reading_per_cell_hour(_readings(spark, root))


def hourly_cell_flow(spark: SparkSession, root: str) -> DataFrame:
    """One enriched sample per study cell, hour and source file."""
    return flows.hourly_cell_flow(_readings(spark, root), tables.grid_cells(spark, root),
                                  tables.weather_daily(spark, root), tables.study_cells(spark, root))


def build_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension of the study period with weekend and holiday flags."""
    return calendar.build_calendar(spark, tables.holiday_dates(spark, root))


def calendar_flagged_flow(spark: SparkSession, root: str) -> DataFrame:
    """``enriched_flow`` with weekend and holiday flags of each reading's date."""
    return flows.calendar_flagged(enriched_flow(spark, root), tables.holiday_dates(spark, root))


def calendar_flagged_hourly_flow(spark: SparkSession, root: str) -> DataFrame:
    """``hourly_cell_flow`` with weekend and holiday flags of each sample's date."""
    return flows.calendar_flagged(hourly_cell_flow(spark, root), tables.holiday_dates(spark, root))


def audit_extract_headers(spark: SparkSession, root: str) -> DataFrame:
    """Header status of every delivered extract file."""
    return audit.audit_headers(tables.extract_files(spark, root))


def audit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of delivered files per header status."""
    return audit.audit_summary(audit_extract_headers(spark, root))


def audit_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Overall pass or fail of the header audit."""
    return audit.audit_verdict(audit_extract_headers(spark, root))


def audited_monthly_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings of the sources whose file passes the header audit."""
    return audit.audited_readings(audit_extract_headers(spark, root), _readings(spark, root))


def dimension_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Grid ids and weather days present more than once."""
    return dimensions.dimension_key_report(tables.grid_cells(spark, root),
                                           tables.weather_daily(spark, root))


def rows_to_json(spark: SparkSession, root: str) -> DataFrame:
    """The grid as JSON objects keyed by column name, values as text."""
    return export.rows_as_json(tables.grid_cells(spark, root))


def flow_json_export(spark: SparkSession, root: str) -> DataFrame:
    """``enriched_flow`` rows as JSON objects, values as text."""
    return export.rows_as_json(enriched_flow(spark, root))


def select_month_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of the December 2022 to February 2023 extracts."""
    return months.select_month_extracts(tables.terminal_counts(spark, root),
                                        ["December", "January", "February"], 2022)


def configured_table_merge(spark: SparkSession, root: str) -> DataFrame:
    """Extract lines merged with the daily weather on their calendar day.

    The merge column and the columns kept on each side come from an INI
    configuration (``plans.merge.EXTRACT_WEATHER_CONFIG``).
    """
    from roamflow.plans import merge
    config = merge.parse_merge_config(merge.EXTRACT_WEATHER_CONFIG)
    main = merge.readings_with_day(tables.terminal_counts(spark, root))
    secondary = merge.weather_with_day(tables.weather_daily(spark, root))
    return merge.configured_merge(main, secondary, config.merge_column,
                                  config.main_table_columns, config.secondary_table_columns)


def monthly_source_upsert(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Load every extract source into a per-source enriched table, then read it.

    All sources are loaded in one delivery, then the first source is loaded
    again, as a redelivery would be; the table ends equal to the enriched
    flow tagged with each row's source.
    ``table_path`` defaults to a fresh folder below the session's shared
    checkpoint folder.
    """
    from roamflow.plans import upsert
    from roamflow.session import scratch_path
    path = table_path or scratch_path(spark, "source-upsert")
    raw = tables.terminal_counts(spark, root)
    sources = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    grid, weather = tables.grid_cells(spark, root), tables.weather_daily(spark, root)
    for delivery in (sources, sources[:1]):
        rows = upsert.source_tagged_flow(observations.clean_observations(raw), grid, weather,
                                         delivery)
        upsert.replace_sources(spark, rows, path, delivery)
    return upsert.read_table(spark, path, rows.schema)


def parish_daily_flow(spark: SparkSession, root: str) -> DataFrame:
    """Roaming readings per parish and day, with weather and day flags."""
    return parishes.parish_daily_flow(_readings(spark, root), tables.grid_cells(spark, root),
                                      tables.weather_daily(spark, root), tables.holiday_dates(spark, root))


def parish_visitor_countries(spark: SparkSession, root: str) -> DataFrame:
    """Number of readings that name a country, per parish."""
    return parishes.parish_visitor_countries(_readings(spark, root), tables.grid_cells(spark, root))


def study_cell_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean visitors of each study cell by hour, free and working days apart."""
    return parishes.study_cell_day_profile(_readings(spark, root), tables.study_cells(spark, root),
                                           tables.holiday_dates(spark, root))


def quarantined_time_repair(spark: SparkSession, root: str, fmt: str = "dd/MM/yyyy HH:mm",
                            quarantine_path: str | None = None) -> DataFrame:
    """Readings recovered from quarantine by reading their time as ``fmt``.

    What stays in quarantine goes to ``quarantine_path``, by default a fresh folder below the
    session's shared checkpoint folder.
    """
    from roamflow.session import scratch_path
    path = quarantine_path or scratch_path(spark, "quarantine")
    return observations.repair_times(tables.terminal_counts(spark, root), fmt, path)


def hourly_flow_by_source_csv(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the hourly flow as one CSV output per source, then read all of them back.

    ``out_path`` defaults to a fresh folder below the session's shared checkpoint folder.
    """
    from roamflow.session import scratch_path
    from roamflow.sinks.writers import write_by_source
    from roamflow.sources.files import read_result
    path = out_path or scratch_path(spark, "hourly-flow")
    sources = [r[0] for r in tables.terminal_counts(spark, root).select("source_file").distinct().collect()]
    flow = hourly_cell_flow(spark, root)
    write_by_source(flow, path, sources)
    return read_result(spark, path, flow.schema)


def attraction_monthly_report(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the monthly report on the study's zones as CSV, then read it back.

    ``out_path`` defaults to a fresh folder below the session's shared checkpoint folder.
    """
    from roamflow.session import scratch_path
    from roamflow.sinks.writers import write_csv
    from roamflow.sources.files import read_result
    path = out_path or scratch_path(spark, "attraction-report")
    report = attractions.attraction_monthly_report(_readings(spark, root), tables.study_cells(spark, root),
                                                   tables.weather_daily(spark, root), tables.holiday_dates(spark, root))
    write_csv(report, path)
    return read_result(spark, path, report.schema)


def reading_history(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """One history of all extracts by month, without redelivered lines, which are set aside.

    ``out_path`` defaults to a fresh folder below the session's shared checkpoint folder.
    """
    from roamflow.session import scratch_path
    return history.write_history(tables.terminal_counts(spark, root), out_path or scratch_path(spark, "reading-history"))


def visitor_hot_spots(spark: SparkSession, root: str) -> DataFrame:
    """The busiest cells, in groups of neighbours."""
    return hot_spots.visitor_hot_spots(_readings(spark, root), tables.grid_cells(spark, root))


def crowding_spells(spark: SparkSession, root: str) -> DataFrame:
    """When and for how long each cell had far more visitors than usual at that hour."""
    return series.crowding_spells(_readings(spark, root))


def parish_weather_effect(spark: SparkSession, root: str) -> DataFrame:
    """How temperature, rain and free days change each parish's visitors."""
    return attractions.parish_weather_effect(_readings(spark, root), tables.grid_cells(spark, root),
                                             tables.weather_daily(spark, root), tables.holiday_dates(spark, root))


def filled_hourly_series(spark: SparkSession, root: str) -> DataFrame:
    """Each study cell's visitors for every hour, missing ones filled from the last sample."""
    return series.filled_hourly_series(_readings(spark, root), tables.study_cells(spark, root))


def cells_moving_together(spark: SparkSession, root: str) -> DataFrame:
    """For each cell, the five others whose visitors rise and fall with its own."""
    return series.cells_moving_together(_readings(spark, root))


def countries_seen_together(spark: SparkSession, root: str) -> DataFrame:
    """Groups of countries that visitors come from at the same place and time."""
    return attractions.countries_seen_together(_readings(spark, root))
