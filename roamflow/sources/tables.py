"""Readers for the project's Parquet tables.

Each table lives at ``<root>/<name>.parquet``.  Readers return lazy
DataFrames; Catalyst prunes the columns a job does not use and pushes its
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw extract columns, as delivered: every value column is text.
RAW_VALUE_COLUMNS = ("Grid_ID", "Datetime", "C1", "C2", "C3", "C4", "C7", "D1",
                     "extract_day", "extract_month", "extract_year")
RAW_COLUMNS = ("row_no", "source_file") + RAW_VALUE_COLUMNS
RAW_SCHEMA = ", ".join(f"{c} {'bigint' if c == 'row_no' else 'string'}" for c in RAW_COLUMNS)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def terminal_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw extract lines: ``row_no`` (file order), ``source_file`` and text values."""
    return read_table(spark, root, "terminal_counts")


def grid_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "grid_cells")


def weather_daily(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_daily")


def holiday_dates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "holiday_dates")


def study_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "study_cells")


def extract_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "extract_files")
