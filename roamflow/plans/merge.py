"""Configured two-table merge: a main extract table joined to a secondary
table on a column named in an INI configuration.

The configuration has one section, ``[CSV_Config]``, with the keys
``main_table_path``, ``main_table_columns``, ``secondary_table_path``,
``secondary_table_columns``, ``merge_column`` and ``output_table_path``.
Column lists are comma-separated; a name that the table lacks is an error.
"""

from __future__ import annotations

import configparser
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamflow.functions.parsing import day_of_text, parse_clock_time

CONFIG_SECTION = "CSV_Config"


@dataclass
class MergeConfig:
    merge_column: str
    main_table_columns: list[str] = field(default_factory=list)
    secondary_table_columns: list[str] = field(default_factory=list)
    main_table_path: str | None = None
    secondary_table_path: str | None = None
    output_table_path: str | None = None


def _names(text: str | None) -> list[str]:
    return [n.strip() for n in (text or "").split(",") if n.strip()]


def parse_merge_config(text: str) -> MergeConfig:
    """Read the ``[CSV_Config]`` section of an INI text."""
    parser = configparser.ConfigParser()
    parser.read_string(text)
    section = parser[CONFIG_SECTION]
    return MergeConfig(
        merge_column=section.get("merge_column", "").strip(),
        main_table_columns=_names(section.get("main_table_columns")),
        secondary_table_columns=_names(section.get("secondary_table_columns")),
        main_table_path=section.get("main_table_path"),
        secondary_table_path=section.get("secondary_table_path"),
        output_table_path=section.get("output_table_path"),
    )


def _present(df: DataFrame, names: Sequence[str]) -> list[str]:
    """``names`` in ``df``'s spelling; upper and lower case are the same."""
    by_lower = {c.lower(): c for c in df.columns}
    unknown = [n for n in names if n.lower() not in by_lower]
    if unknown:
        raise ValueError(f"the table has no column {', '.join(unknown)}")
    return [by_lower[n.lower()] for n in names]


def configured_merge(main: DataFrame, secondary: DataFrame, merge_column: str,
                     main_columns: Sequence[str] = (), secondary_columns: Sequence[str] = ()) -> DataFrame:
    """Left join ``secondary`` onto ``main`` on ``merge_column``.

    Every main row is kept; a secondary key found twice yields two rows and
    NULL keys never match.  Secondary columns whose names clash with main
    columns get a ``secondary_`` prefix.
    """
    if merge_column not in main.columns or merge_column not in secondary.columns:
        raise ValueError(f"merge column {merge_column!r} must exist in both tables")
    keep_main = _present(main, main_columns) or [c for c in main.columns if c != merge_column]
    keep_main = [c for c in keep_main if c != merge_column]
    keep_sec = _present(secondary, secondary_columns) or [c for c in secondary.columns
                                                          if c != merge_column]
    keep_sec = [c for c in keep_sec if c != merge_column]
    taken = {c.lower() for c in [*keep_main, merge_column]}
    side = secondary.select(
        F.col(merge_column).alias("_merge_key"),
        *[F.col(c).alias(c if c.lower() not in taken else f"secondary_{c}") for c in keep_sec])
    left = main.select(merge_column, *keep_main)
    return left.join(side, left[merge_column] == side["_merge_key"], "left").drop("_merge_key")


def readings_with_day(raw: DataFrame) -> DataFrame:
    """Raw extract lines plus ``date``, the calendar day of their clock time."""
    return raw.withColumn("date", F.to_date(parse_clock_time("Datetime")))


def weather_with_day(weather: DataFrame) -> DataFrame:
    """Daily weather rows plus ``date`` from the first ten characters of ``datetime``."""
    return weather.withColumn("date", day_of_text("datetime"))


# Merge of the raw extract lines with the daily weather on their calendar day:
# the main extract columns and the secondary weather columns the project's
# configuration names.
EXTRACT_WEATHER_CONFIG = """
[CSV_Config]
main_table_columns = row_no,source_file,Grid_ID,Datetime,C1,C2,C3,C4,C7,D1,extract_day,extract_month,extract_year
secondary_table_columns = name,datetime,tempmax,tempmin,temp,feelslike
merge_column = date
"""


def run_configured_merge(spark: SparkSession, config: MergeConfig, reader_options=None) -> DataFrame:
    """Read both CSV tables named by ``config`` as text, merge, and write CSV."""
    from roamflow.sinks.writers import write_csv
    opts = {"header": "true", "encoding": "ISO-8859-1", "escape": '"', **(reader_options or {})}
    main = spark.read.options(**opts).csv(config.main_table_path)
    secondary = spark.read.options(**opts).csv(config.secondary_table_path)
    merged = configured_merge(main, secondary, config.merge_column,
                              config.main_table_columns, config.secondary_table_columns)
    if config.output_table_path:
        write_csv(merged, config.output_table_path)
    return merged
