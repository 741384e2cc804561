"""Typed readings from raw extract lines, and the lines that do not parse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamflow.functions.parsing import (
    is_bad,
    null_missing_tokens,
    parse_clock_time,
    parse_decimal,
    parse_integer,
)

# Output columns of a typed reading, in order.
READING_COLUMNS = ("row_no", "source_file", "Grid_ID", "Date_Time", "Roaming_Terminals",
                   "Remaining_Roaming_Terminals", "Enter_Roaming_Terminals", "Top_10_Countries")

# Raw count columns and their output names.
COUNT_COLUMNS = (("C2", "Roaming_Terminals"), ("C4", "Remaining_Roaming_Terminals"),
                 ("C7", "Enter_Roaming_Terminals"))


def clean_observations(raw: DataFrame, *kept: str) -> DataFrame:
    """Lenient typing: one output row per raw line, unreadable values NULL.

    Columns named in ``kept`` are carried along behind the readings' own.

    * ``Grid_ID``: base-10 integer text (leading zeros, surrounding spaces).
    * ``Date_Time``: the clock time of ``YYYY-MM-DD[ T]HH:MM:SS[.f][+HH:MM]``,
      any offset dropped without conversion.
    * counts: decimal text to DOUBLE; NaN and junk become NULL.
    * ``Top_10_Countries``: ``D1`` with missing-value tokens turned to NULL.
    """
    return raw.select(
        F.col("row_no"), F.col("source_file"),
        parse_integer("Grid_ID").alias("Grid_ID"),
        parse_clock_time("Datetime").alias("Date_Time"),
        *[parse_decimal(src).alias(dst) for src, dst in COUNT_COLUMNS],
        null_missing_tokens("D1").alias("Top_10_Countries"),
        *kept,
    )


# Columns checked by the quarantine, in report order, with their parsers.
QUARANTINE_CHECKS = (("Grid_ID", parse_integer), ("Datetime", parse_clock_time),
                     ("C2", parse_decimal), ("C4", parse_decimal), ("C7", parse_decimal))


def bad_value_lines(raw: DataFrame) -> DataFrame:
    """Lines with a value that is present but unreadable under strict parsing.

    ``bad_columns`` lists the offending columns in the order Grid_ID,
    Datetime, C2, C4, C7.  Missing-value tokens are never bad.
    """
    flags = [F.when(is_bad(name, parse(name)), F.lit(name)) for name, parse in QUARANTINE_CHECKS]
    return (raw.select("row_no", "source_file", F.array_compact(F.array(*flags)).alias("bad_columns"))
            .where(F.size("bad_columns") > 0))


def _with_bad_columns(raw: DataFrame) -> DataFrame:
    flags = [F.when(is_bad(name, parse(name)), F.lit(name)) for name, parse in QUARANTINE_CHECKS]
    return raw.withColumn("bad_columns", F.array_compact(F.array(*flags)))


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good lines unchanged, quarantined lines with their bad columns)."""
    tagged = _with_bad_columns(raw)
    good = tagged.where(F.size("bad_columns") == 0).drop("bad_columns")
    bad = tagged.where(F.size("bad_columns") > 0).select("row_no", "source_file", "bad_columns")
    return good, bad


def write_quarantine(raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the lines with unreadable values to ``quarantine_path``; return the others.

    The returned lines are unchanged, so strict loads can run on them.
    """
    from roamflow.sinks.writers import write_table
    good, bad = split_quarantine(raw)
    write_table(bad, quarantine_path)
    return good


def repair_times(raw: DataFrame, fmt: str, quarantine_path: str) -> DataFrame:
    """Typed readings of the quarantined lines whose only fault is a time written as ``fmt``.

    ``fmt`` is a Spark datetime pattern, which the text must follow exactly.  The lines that stay
    unreadable are written to ``quarantine_path`` with their bad columns.
    """
    from roamflow.sinks.writers import write_table
    bad = _with_bad_columns(raw).where(F.size("bad_columns") > 0)
    time = F.when(F.col("bad_columns") == F.array(F.lit("Datetime")), parse_clock_time("Datetime", fmt))
    tried = bad.withColumn("_time", time)
    write_table(tried.where("_time IS NULL").select("row_no", "source_file", "bad_columns"), quarantine_path)
    repaired = tried.where("_time IS NOT NULL")
    return clean_observations(repaired.withColumn("Datetime", F.col("_time").cast("string")))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# the typed readings independently of the DataFrame code above.
CLEAN_OBSERVATIONS_SQL = r"""
SELECT row_no, source_file,
  TRY_CAST(NULLIF(regexp_extract(Grid_ID, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS Grid_ID,
  CASE WHEN regexp_matches(Datetime,
         '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)(([+-])([0-9]{2}):([0-9]{2}))?\s*$')
       THEN TRY_CAST(regexp_replace(Datetime,
         '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)(([+-])([0-9]{2}):([0-9]{2}))?\s*$',
         '\1 \2') AS TIMESTAMP) END AS Date_Time,
  TRY_CAST(NULLIF(regexp_extract(C2, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS Roaming_Terminals,
  TRY_CAST(NULLIF(regexp_extract(C4, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS Remaining_Roaming_Terminals,
  TRY_CAST(NULLIF(regexp_extract(C7, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS Enter_Roaming_Terminals,
  CASE WHEN D1 IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>') THEN NULL
       ELSE D1 END AS Top_10_Countries
FROM terminal_counts
"""

BAD_VALUE_QUARANTINE_SQL = r"""
WITH flags AS (
  SELECT row_no, source_file, [
    CASE WHEN NOT (Grid_ID IS NULL OR trim(Grid_ID) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>'))
          AND TRY_CAST(NULLIF(regexp_extract(Grid_ID, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL
         THEN 'Grid_ID' END,
    CASE WHEN NOT (Datetime IS NULL OR trim(Datetime) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>'))
          AND (NOT regexp_matches(Datetime,
                 '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)(([+-])([0-9]{2}):([0-9]{2}))?\s*$')
               OR TRY_CAST(regexp_replace(Datetime,
                 '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)(([+-])([0-9]{2}):([0-9]{2}))?\s*$',
                 '\1 \2') AS TIMESTAMP) IS NULL)
         THEN 'Datetime' END,
    CASE WHEN NOT (C2 IS NULL OR trim(C2) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>'))
          AND NOT regexp_matches(C2, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$') THEN 'C2' END,
    CASE WHEN NOT (C4 IS NULL OR trim(C4) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>'))
          AND NOT regexp_matches(C4, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$') THEN 'C4' END,
    CASE WHEN NOT (C7 IS NULL OR trim(C7) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>'))
          AND NOT regexp_matches(C7, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$') THEN 'C7' END
  ] AS flags
  FROM terminal_counts
)
SELECT row_no, source_file, list_filter(flags, lambda x: x IS NOT NULL) AS bad_columns
FROM flags
WHERE len(list_filter(flags, lambda x: x IS NOT NULL)) > 0
"""

# The typed readings of quarantined lines whose time is written DD/MM/YYYY HH:MM.
DAY_FIRST_TIMES_SQL = f"""
WITH repaired AS (
  SELECT row_no, try_strptime(trim(Datetime), '%d/%m/%Y %H:%M') AS time
  FROM terminal_counts JOIN ({BAD_VALUE_QUARANTINE_SQL}) bad USING (row_no)
  WHERE bad_columns = ['Datetime']
    AND regexp_full_match(trim(Datetime), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}'))
SELECT o.* REPLACE (time AS Date_Time) FROM ({CLEAN_OBSERVATIONS_SQL}) o JOIN repaired USING (row_no)
WHERE time IS NOT NULL
"""
