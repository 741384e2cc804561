"""Landing delivered CSV extracts into one columnar table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roamflow.sinks.writers import write_table
from roamflow.sources.extracts import read_numbered_extracts
from roamflow.sources.tables import RAW_VALUE_COLUMNS

LANDED_COLUMNS = ("line_no", "source_file") + RAW_VALUE_COLUMNS


def land_extracts(spark: SparkSession, paths: str | Sequence[str], out_path: str,
                  encoding: str = "UTF-8", multi_line: bool = False) -> DataFrame:
    """Read the extracts under ``paths`` by header name and write them to
    ``out_path`` as Parquet partitioned by ``source_file``.

    Returns the landed table as read back from ``out_path``, so later jobs
    start from the columnar copy rather than from the text files.
    """
    lines = read_numbered_extracts(spark, paths, encoding=encoding, multi_line=multi_line)
    write_table(lines, out_path, partition_by="source_file", gather=False)
    return spark.read.schema(lines.schema).parquet(out_path).select(*LANDED_COLUMNS)
