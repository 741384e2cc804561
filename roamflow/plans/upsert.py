"""Keeping a per-source output table current as monthly extracts are (re)loaded.

The table is Parquet partitioned by ``source``.  Loading a set of sources
replaces exactly those sources' partitions:

* sources that yield rows are written in one job with dynamic partition
  overwrite, which stages every task's files and swaps the partitions in at
  commit, leaving all other partitions untouched;
* sources that now yield no rows have their partition overwritten with an
  empty write, so stale rows cannot survive a redelivery.

Both steps are idempotent: loading a source twice equals loading it once,
and a rerun after a stop converges to the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roamflow.operators.filters import filter_positive
from roamflow.plans import flows
from roamflow.sinks.writers import overwrite_sources

SOURCE_COLUMN = "source"


def source_tagged_flow(readings: DataFrame, grid: DataFrame, weather: DataFrame,
                       sources: Sequence[str] | None = None) -> DataFrame:
    """``enriched_flow`` rows with their ``source``, for the given sources only.

    The source filter runs on the raw lines, so it reaches the Parquet scan.
    """
    if sources is not None:
        readings = readings.where(F.col("source_file").isin(list(sources)))
    enriched = flows.enrich(filter_positive(readings), grid, weather)
    return enriched.select(*flows.FLOW_COLUMNS, F.col("source_file").alias(SOURCE_COLUMN))


def replace_sources(spark: SparkSession, rows: DataFrame, table_path: str,
                    sources: Sequence[str]) -> list[str]:
    """Make ``table_path`` hold ``rows`` for each of ``sources``; return the emptied ones.

    ``rows`` carries a ``source`` column; its rows of other sources are ignored.
    """
    return overwrite_sources(rows.where(F.col(SOURCE_COLUMN).isin(sorted(set(sources)))), table_path, SOURCE_COLUMN, sources,
                             lambda writer, path: writer.parquet(path))


def read_table(spark: SparkSession, table_path: str, schema: str | T.StructType) -> DataFrame:
    """The upserted table, columns in flow order with ``source`` last.

    ``schema`` also types the source, so that a name like ``007`` stays text.
    """
    return spark.read.schema(schema).parquet(table_path).select(*flows.FLOW_COLUMNS, SOURCE_COLUMN)
