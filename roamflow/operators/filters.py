"""Row filters of the flows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_positive(df: DataFrame, col: str = "Roaming_Terminals") -> DataFrame:
    """Keep readings with roaming terminals: zero, negative and NULL drop."""
    return df.where(F.col(col) > 0)


def within_hours(ts: str = "Date_Time", start: int = 9, end: int = 24) -> Column:
    """Whether ``start <= hour < end``; false for a NULL time."""
    return F.coalesce((F.hour(ts) >= start) & (F.hour(ts) < end), F.lit(False))


def filter_cells(df: DataFrame, cells: DataFrame, key: str = "Grid_ID",
                 cells_key: str = "Grid_ID") -> DataFrame:
    """Keep readings of the listed cells (a cell listed twice counts once).

    A left semi join never multiplies rows, so duplicates in ``cells`` are
    harmless; the list is still deduplicated to keep the joined side small.
    """
    ids = cells.select(F.col(cells_key).try_cast("long").alias("_cell")).distinct()
    return df.join(ids, df[key] == ids["_cell"], "left_semi")
