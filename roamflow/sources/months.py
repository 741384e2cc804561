"""Choosing monthly extracts by month name and starting year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_file_names(months: Sequence[str], start_year: int) -> list[str]:
    """``<Month><Year>`` stems for ``months``.

    The first month takes ``start_year``; every later ``January`` advances the
    year by one, and the year stays advanced.
    """
    names, year = [], int(start_year)
    for i, month in enumerate(months):
        if i > 0 and month == "January":
            year += 1
        names.append(f"{month}{year}")
    return names


def require_sources(df: DataFrame, names: Sequence[str], col: str = "source_file") -> None:
    """Fail unless every name in ``names`` has at least one row in ``df``.

    Reads one column with the names pushed into the scan, and brings back at
    most ``len(names)`` values.
    """
    found = {r[0] for r in df.where(F.col(col).isin(*names)).select(col).distinct().collect()}
    missing = [n for n in names if n not in found]
    if missing:
        raise FileNotFoundError(f"no extract for {', '.join(missing)}")


def select_month_extracts(raw: DataFrame, months: Sequence[str], start_year: int,
                          col: str = "source_file") -> DataFrame:
    """Rows of the named month extracts, unchanged; a missing month fails."""
    names = month_file_names(months, start_year)
    require_sources(raw, names, col)
    return raw.where(F.col(col).isin(*names))


# Reference SQL (DuckDB dialect): raw lines of December 2022 to February 2023.
DECEMBER_TO_FEBRUARY_EXTRACTS_SQL = """
SELECT * FROM terminal_counts
WHERE source_file IN ('December2022', 'January2023', 'February2023')
"""
