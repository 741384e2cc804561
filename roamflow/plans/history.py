"""One history of readings from all extracts, without the lines that a later file delivers again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamflow.plans.observations import CLEAN_OBSERVATIONS_SQL, clean_observations
from roamflow.session import scratch_path
from roamflow.sinks.writers import write_table

# Columns in which a repeated line agrees with the first one.
CONTENT_COLUMNS = ("Grid_ID", "Datetime", "C2", "C4", "C7", "D1")


def shared_lines(raw: DataFrame) -> DataFrame:
    """``row_no, source_file, _content`` of the lines whose content several files may hold.

    Only a short hash of each line is shuffled to find them, so that lines of a single file, which
    are nearly all, cost little.  Both steps are written to the shared folder, which tells Spark how
    small they are.
    """
    spark = raw.sparkSession
    values = [F.coalesce(c, F.lit("")).alias(c) for c in CONTENT_COLUMNS]
    lines = raw.withColumn("_hash", F.xxhash64(*values))
    file = F.xxhash64("source_file")
    hashes = scratch_path(spark, "shared-hashes")
    (lines.groupBy("_hash").agg(F.min(file).alias("_low"), F.max(file).alias("_high"))
     .where("_low < _high").select("_hash").write.parquet(hashes))
    shared = scratch_path(spark, "shared-lines")
    (lines.join(spark.read.schema("_hash long").parquet(hashes), "_hash", "left_semi")
     .select("row_no", "source_file", F.unhex(F.sha2(F.to_json(F.struct(*values)), 256)).alias("_content")).write.parquet(shared))
    return spark.read.schema("row_no long, source_file string, _content binary").parquet(shared)


def redelivered_lines(raw: DataFrame) -> DataFrame:
    """``row_no, source_file`` of the lines that an earlier file holds, and the ``original`` there.

    Files come in the order of their lowest ``row_no``.  A file's line number k of some content
    repeats an earlier file's if one of those holds that content k times or more, so repeats within
    a file stay.  ``original`` is the ``row_no`` of an equal line in an earlier file.
    """
    lines = shared_lines(raw)
    # One row for each file.
    files = F.broadcast(raw.groupBy("source_file").agg(F.min("row_no").alias("_begins")))
    counts = lines.groupBy("_content", "source_file").agg(F.count("*").alias("_lines"), F.min("row_no").alias("_first")).join(files, "source_file")
    earlier = Window.partitionBy("_content").orderBy("_begins").rowsBetween(Window.unboundedPreceding, -1)
    known = (counts.select("_content", "source_file", F.max("_lines").over(earlier).alias("_known"), F.min("_first").over(earlier).alias("original"))
             .where("_known IS NOT NULL"))
    number = F.row_number().over(Window.partitionBy("_content", "source_file").orderBy("row_no"))
    return (lines.join(known, ["_content", "source_file"]).withColumn("_number", number)
            .where("_number <= _known").select("row_no", "source_file", "original"))


def write_history(raw: DataFrame, out_root: str) -> DataFrame:
    """Write the typed readings by the month they belong to, and the redelivered lines apart.

    ``history`` below ``out_root`` is partitioned by ``month``, the first day of the reading's
    month whichever file brought it.  ``redelivered`` has the lines left out, each with the
    ``row_no`` of the line that it repeats.  Returns the history as read back.
    """
    spark = raw.sparkSession
    write_table(redelivered_lines(raw), f"{out_root}/redelivered")
    left_out = spark.read.schema("row_no long").parquet(f"{out_root}/redelivered")
    readings = clean_observations(raw).join(left_out, "row_no", "left_anti")
    history = readings.withColumn("month", F.to_date(F.trunc("Date_Time", "month")))
    write_table(history, f"{out_root}/history", partition_by="month")
    return spark.read.schema(history.schema).parquet(f"{out_root}/history").select(*history.columns)


# Reference SQL (DuckDB dialect, tables as views under their names).
READING_HISTORY_SQL = f"""
WITH f AS (SELECT source_file, row_number() OVER (ORDER BY min(row_no)) AS place FROM terminal_counts GROUP BY source_file),
  t AS (SELECT row_no, place, concat_ws(chr(1), {", ".join(f"coalesce({c}, '')" for c in CONTENT_COLUMNS)}) AS content
        FROM terminal_counts JOIN f USING (source_file)),
  n AS (SELECT *, row_number() OVER (PARTITION BY content, place ORDER BY row_no) AS k FROM t)
SELECT o.*, CAST(date_trunc('month', Date_Time) AS DATE) AS month
FROM ({CLEAN_OBSERVATIONS_SQL}) o JOIN n USING (row_no)
WHERE NOT EXISTS (SELECT 1 FROM n e WHERE e.content = n.content AND e.k = n.k AND e.place < n.place)
"""
