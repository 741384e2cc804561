"""The tables and the jobs as temporary views, for SQL users.

    register_views(spark, root)
    spark.sql("SELECT Town, count(*) FROM enriched_flow GROUP BY Town")

Views are lazy: a job's plan runs only when a query reads its view, and
Catalyst optimises the SQL on top of it together with the job's own plan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from roamflow.sources import tables

TABLES = ("terminal_counts", "grid_cells", "weather_daily", "holiday_dates", "study_cells",
          "extract_files")
# Jobs offered as views by default: the flows and reports without side effects.
VIEW_JOBS = ("clean_observations", "bad_value_quarantine", "enriched_flow", "all_hours_flow",
             "first_reading_per_cell_hour", "hourly_cell_flow", "build_calendar",
             "calendar_flagged_flow", "calendar_flagged_hourly_flow", "audit_extract_headers",
             "audit_summary", "audit_verdict", "dimension_key_report")


def register_views(spark: SparkSession, root: str, jobs_to_register: Iterable[str] = VIEW_JOBS) -> list[str]:
    """Create a temporary view per table and per named job; return the view names."""
    from roamflow import jobs
    names = []
    for name in TABLES:
        tables.read_table(spark, root, name).createOrReplaceTempView(name)
        names.append(name)
    for name in jobs_to_register:
        getattr(jobs, name)(spark, root).createOrReplaceTempView(name)
        names.append(name)
    return names
