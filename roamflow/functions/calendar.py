"""Calendar flags for dates: weekend and public holiday."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday; NULL for a NULL date."""
    d = F.col(d) if isinstance(d, str) else d
    # dayofweek numbers Sunday 1 .. Saturday 7.
    return F.dayofweek(d).isin(1, 7)


def date_text(d: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    """A date written by ``pattern``; NULL for a NULL date."""
    return F.date_format(d, pattern)


def floor_hour(ts: Column | str) -> Column:
    """The start of the clock hour, whatever the session's time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0))
