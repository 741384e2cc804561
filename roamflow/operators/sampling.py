"""Hourly sampling: the first reading in file order per cell and clock hour.

Expressed as a grouped ``min`` over a struct led by the order column, which
Spark evaluates partially on the map side.  A hot cell therefore sends at
most one row per group and input partition through the shuffle, however many
readings it has.  The same aggregate runs unchanged in Structured Streaming,
where a late line with a lower order value replaces the earlier survivor.

Rows without text are kept in a hash table instead, column by column: Spark
sorts all rows by group before it can aggregate structs or text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Types whose values a hash aggregation can replace in place.
FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def first_per_group(df: DataFrame, keys: list[Column], order_col: str = "row_no",
                    key_columns: tuple[str, ...] = ()) -> DataFrame:
    """For each group of ``keys``, the whole row with the lowest ``order_col``.

    ``order_col`` must be unique within a group for the result to be
    deterministic.  The survivor keeps all of its original values.
    ``key_columns`` names the columns of ``df`` that are keys as they stand.
    """
    values = [f.name for f in df.schema if f.name not in key_columns]
    if all(isinstance(df.schema[c].dataType, FIXED_WIDTH) for c in values):
        firsts = [F.min_by(F.col(f"`{c}`"), F.col(order_col)).alias(f"_first_{c}") for c in values]
        return df.groupBy(*keys).agg(*firsts).select(
            *[F.col(f"`_first_{c}`").alias(c) if c in values else F.col(c) for c in df.columns])
    others = [c for c in df.columns if c != order_col]
    first = F.min(F.struct(F.col(order_col), *[F.col(f"`{c}`") for c in others]))
    return df.groupBy(*keys).agg(first.alias("_first")).select(
        *[F.col(f"_first.`{c}`").alias(c) for c in df.columns])


def hour_keys(source: str = "source_file", cell: str = "Grid_ID",
              ts: str = "Date_Time") -> list[Column]:
    """Group keys for one file, cell and clock hour.

    The hour is (date, hour of day) of the TIMESTAMP_NTZ value, which does not
    depend on the session time zone.  All NULL times of a cell in a file fall
    in one group, and a NULL cell is a group value of its own.
    """
    t = F.col(ts)
    return [F.col(source), F.col(cell), F.to_date(t).alias("_day"), F.hour(t).alias("_hour")]


def first_per_cell_hour(df: DataFrame, source: str = "source_file", cell: str = "Grid_ID",
                        ts: str = "Date_Time", order_col: str = "row_no") -> DataFrame:
    """The first reading (lowest ``order_col``) per file, cell and clock hour."""
    return first_per_group(df, hour_keys(source, cell, ts), order_col, (source, cell))
