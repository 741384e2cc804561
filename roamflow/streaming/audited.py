"""Watching the extract folder: audit arriving files, land the lines of passing ones.

Two queries cooperate through tables under one folder:

* the file query audits every newly delivered file's header as it arrives,
  appends its audit row to ``audit``, and lands the lines that waited for it;
* the line query takes each micro-batch of arriving lines and, against the
  audit rows committed so far, lands the typed readings of passing files in
  ``landed``, sets the raw lines of failing files aside in ``quarantine``,
  and parks lines whose file has no audit row yet in ``waiting``.

A batch's lines of one source are landed or parked together, in the partition
of that batch and source.  Landing parked lines fills the same partition of
``landed``, so it is only done where that is missing and can be repeated after a
stop.  Both queries look for such lines after they have written their own rows,
so none stays behind if a file and its lines arrive at the same moment.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from roamflow.plans.audit import PASSING_STATUSES, audit_headers, source_of_file
from roamflow.plans.observations import READING_COLUMNS, clean_observations
from roamflow.sources.tables import RAW_COLUMNS, RAW_SCHEMA
from roamflow.streaming.runner import start_batches, write_batch

AUDIT_SCHEMA = ("file string, status string, columns array<string>, missing array<string>, "
                "error string")


@dataclass(frozen=True)
class LoadFolders:
    """Where the audited load keeps its tables and checkpoints."""
    root: str

    @property
    def audit(self) -> str:
        return f"{self.root}/audit"

    @property
    def landed(self) -> str:
        return f"{self.root}/landed"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def waiting(self) -> str:
        return f"{self.root}/waiting"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def start_file_audit(files: DataFrame, folders: LoadFolders, available_now: bool = False,
                     interval: str | None = None) -> StreamingQuery:
    """Audit each arriving file row (``file_name``, ``header``) and land the lines that waited for it."""
    spark = files.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(audit_headers(batch), folders.audit, batch_id)
        land_waiting(spark, folders)

    return start_batches(files, handle, folders.checkpoint("audit"), available_now=available_now, interval=interval)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def source_status(spark: SparkSession, audit_path: str) -> DataFrame:
    """One row per audited source stem: ``_source`` and ``_passes``.

    A stem passes when one of its audit rows passes.  The table has one row
    per delivered file.
    """
    audit = _read_or_empty(spark, audit_path, AUDIT_SCHEMA)
    status = (audit.select(source_of_file("file").alias("_source"),
                           F.col("status").isin(*PASSING_STATUSES).alias("_pass"))
              .where(F.col("_source").isNotNull())
              .groupBy("_source").agg(F.max("_pass").alias("_passes")))
    return status


def land_batch(spark: SparkSession, batch: DataFrame, batch_id: int, folders: LoadFolders) -> None:
    """Sort one batch of raw lines into landed, quarantined and waiting lines."""
    # One row for each audited file.
    status = F.broadcast(source_status(spark, folders.audit))
    lines = batch.select(*RAW_COLUMNS)
    tagged = lines.join(status, lines["source_file"] == status["_source"], "left")
    # Most batches only have lines of passing files, and are then read in full just once.
    kinds = {row["_passes"] for row in tagged.select("_passes").distinct().collect()}
    if True in kinds:
        write_batch(clean_observations(tagged.where("_passes")), folders.landed, batch_id, "source_file")
    if False in kinds:
        write_batch(tagged.where("NOT _passes").select(*RAW_COLUMNS), folders.quarantine, batch_id)
    if None in kinds:
        write_batch(tagged.where("_passes IS NULL").select(*RAW_COLUMNS), folders.waiting, batch_id, "source_file")
    land_waiting(spark, folders)


def land_waiting(spark: SparkSession, folders: LoadFolders) -> None:
    """Land the parked lines whose file passes by now."""
    waiting = _read_or_empty(spark, folders.waiting, f"{RAW_SCHEMA}, batch bigint")
    parts = ["batch", "source_file"]
    if waiting.isEmpty():
        return
    landed = landed_rows(spark, folders.landed).select(*parts).distinct()
    passing = source_status(spark, folders.audit).where("_passes")
    # One row for each batch and source that still waits.
    ready = (waiting.select(*parts).distinct().join(landed, parts, "left_anti")
             .join(passing, F.col("source_file") == F.col("_source"), "left_semi").collect())
    if ready:
        chosen = spark.createDataFrame(ready, "batch bigint, source_file string")
        (clean_observations(waiting.join(chosen, parts, "left_semi"), "batch")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(folders.landed))


def start_line_landing(lines: DataFrame, folders: LoadFolders, available_now: bool = False,
                       interval: str | None = None) -> StreamingQuery:
    """Run ``land_batch`` on every micro-batch of arriving raw lines."""
    spark = lines.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_batch(spark, batch, batch_id, folders)

    return start_batches(lines, handle, folders.checkpoint("lines"), available_now=available_now,
                         interval=interval)


def landed_rows(spark: SparkSession, landed_path: str) -> DataFrame:
    """Every landed reading with the batch that landed it."""
    schema = ("row_no bigint, source_file string, Grid_ID bigint, Date_Time timestamp_ntz, "
              "Roaming_Terminals double, Remaining_Roaming_Terminals double, "
              "Enter_Roaming_Terminals double, Top_10_Countries string, batch bigint")
    return _read_or_empty(spark, landed_path, schema)


def landed_readings(spark: SparkSession, landed_path: str) -> DataFrame:
    """The landed typed readings."""
    return landed_rows(spark, landed_path).select(*READING_COLUMNS)
