"""Column -> Column helpers used by the jobs."""

from roamflow.functions.calendar import date_text, is_weekend
from roamflow.functions.parsing import (
    MISSING_TOKENS,
    day_of_text,
    is_bad,
    is_missing,
    null_missing_tokens,
    parse_clock_time,
    parse_decimal,
    parse_integer,
    parse_utc_time,
    strict_decimal,
    strict_integer,
    strict_utc_time,
)

__all__ = [
    "MISSING_TOKENS", "day_of_text",
    "is_bad", "is_missing", "is_weekend",
    "date_text", "null_missing_tokens", "parse_clock_time",
    "parse_decimal", "parse_integer", "parse_utc_time", "strict_decimal",
    "strict_integer", "strict_utc_time",
]
