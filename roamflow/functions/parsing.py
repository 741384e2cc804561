"""Column expressions that turn raw extract text into typed values.

Two modes exist.  *Lenient* parsing turns anything unreadable into NULL and
keeps the row; *strict* parsing treats a small set of tokens as missing and
fails the job on any other unreadable value.  Both stay JVM-side
(regular expressions, ``try_cast``), so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that spreadsheet and dataframe exports write for a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>")

# A base-10 integer, leading zeros allowed, surrounding white space ignored.
INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
# A decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$"
# YYYY-MM-DD HH:MM:SS, optional T, optional fraction, optional +HH:MM / -HH:MM.
CLOCK_PATTERN = (r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]"
                 r"([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)"
                 r"(([+-])([0-9]{2}):([0-9]{2}))?\s*$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, trim: bool = True) -> Column:
    """True for NULL and for the missing-value tokens (after trimming)."""
    c = _col(c)
    text = F.trim(c) if trim else c
    return c.isNull() | text.isin(*MISSING_TOKENS)


def null_missing_tokens(c: Column | str) -> Column:
    """The value unchanged, except that a missing-value token becomes NULL."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def _matched(c: Column, pattern: str, group: int) -> Column:
    # An unmatched extraction is "", turned into NULL here: a failing cast of
    # "" costs an exception per row, which dominates the parse otherwise.
    return F.nullif(F.regexp_extract(c, pattern, group), F.lit(""))


def parse_integer(c: Column | str) -> Column:
    """Lenient: base-10 integer text to BIGINT, anything else to NULL."""
    return _matched(_col(c), INTEGER_PATTERN, 1).try_cast("long")


def parse_decimal(c: Column | str) -> Column:
    """Lenient: decimal text to DOUBLE; NaN, junk, empty and NULL to NULL."""
    return _matched(_col(c), DECIMAL_PATTERN, 1).try_cast("double")


def _canonical_clock(c: Column) -> Column:
    """``YYYY-MM-DD[ T]HH:MM:SS[.f]`` without spaces around or offset for text in a clock-time form, else NULL."""
    # Text of 19 characters has nothing to remove, and casts alike with a space or a T.
    bare = F.when(F.length(c) == 19, c).otherwise(F.regexp_replace(c, CLOCK_PATTERN, "$1 $2"))
    return F.when(c.rlike(CLOCK_PATTERN), bare)


def parse_clock_time(c: Column | str, fmt: str | None = None) -> Column:
    """Lenient: the clock time written in the text, as TIMESTAMP_NTZ.

    Without ``fmt`` the text must be ISO 8601 (``YYYY-MM-DD[ T]HH:MM:SS``,
    optional fraction and offset); any UTC offset is dropped without
    conversion.  With ``fmt`` (a Spark datetime pattern such as
    ``dd/MM/yyyy HH:mm``) the text is read with that pattern.  An impossible
    date or any other text gives NULL.
    """
    if fmt is not None:
        # The first parse only tells whether the text is readable: it would move clock times
        # that the session zone skips.
        text, pattern = F.trim(_col(c)), F.lit(fmt)
        time = F.when(F.try_to_timestamp(text, pattern).isNotNull(), F.to_timestamp_ntz(text, pattern))
        return F.when(F.year(time).between(0, 9999), time)
    return _canonical_clock(_col(c)).try_cast("timestamp_ntz")


def offset_minutes(c: Column | str) -> Column:
    """Minutes east of UTC written in the text (0 when there is no offset)."""
    offset = _matched(_col(c), CLOCK_PATTERN, 4)
    sign = F.when(F.substring(offset, 1, 1) == "-", -1).otherwise(1)
    # The pattern guarantees two digits in each place, so a plain cast is safe.
    hours = F.substring(offset, 2, 2).cast("int")
    minutes = F.substring(offset, 5, 2).cast("int")
    return F.coalesce(sign * (hours * 60 + minutes), F.lit(0))


def parse_utc_time(c: Column | str) -> Column:
    """Lenient: the text's instant as UTC clock time (offset applied).

    Computed on TIMESTAMP_NTZ values, so the session time zone plays no part.
    """
    c = _col(c)
    return F.timestamp_add("MINUTE", -offset_minutes(c), parse_clock_time(c))


def _strict(c: Column, parsed: Column, label: str, dtype: str) -> Column:
    # The parsed value is evaluated once: coalesce only looks at the fallback
    # (NULL for a missing token, otherwise a failure) when parsing gave NULL.
    failure = F.raise_error(F.concat(F.lit(f"unreadable {label}: "), F.coalesce(c, F.lit("NULL"))))
    fallback = F.when(is_missing(c), F.lit(None).cast(dtype)).otherwise(failure.cast(dtype))
    return F.coalesce(parsed, fallback)


def strict_utc_time(c: Column | str, label: str = "Datetime", fmt: str | None = None) -> Column:
    """Strict: missing tokens give NULL, readable text its UTC clock time,
    anything else fails the job.  With ``fmt`` the text is UTC in that pattern."""
    c = _col(c)
    return _strict(c, parse_utc_time(c) if fmt is None else parse_clock_time(c, fmt), label, "timestamp_ntz")


def strict_integer(c: Column | str, label: str) -> Column:
    c = _col(c)
    return _strict(c, parse_integer(c), label, "long")


def strict_decimal(c: Column | str, label: str) -> Column:
    c = _col(c)
    return _strict(c, parse_decimal(c), label, "double")


def is_bad(c: Column | str, parsed: Column) -> Column:
    """Present (not a missing token) but unreadable."""
    return ~is_missing(c) & parsed.isNull()


def day_of_text(c: Column | str) -> Column:
    """Date from the first ten characters of a day column (``YYYY-MM-DD...``)."""
    return F.substring(_col(c), 1, 10).try_cast("date")
