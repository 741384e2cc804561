"""Watching a delivery folder of CSV extracts.

A file stream over the folder lists each newly delivered file once (Spark's
file source remembers what it has seen in the checkpoint).  Only paths and
sizes are selected, so no file content is read by the listing.  For each
micro-batch of new files the handler

1. reads each file's first line (in parallel, see ``sources.headers``),
2. audits the header and appends the audit rows to ``audit``,
3. records failing files in ``quarantine``, and
4. lands the lines of passing files, columns bound by header name, as typed
   readings in ``landed`` (``row_no`` rises with the line's place in its file).

Every table is written one ``batch`` partition per micro-batch id, so a
batch replayed after a stop replaces its own first attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roamflow.plans.audit import PASSING_STATUSES, audit_headers, quarantined_files
from roamflow.plans.observations import clean_observations
from roamflow.sources.extracts import read_extracts
from roamflow.sources.headers import headers_of_listing
from roamflow.streaming.audited import LoadFolders
from roamflow.streaming.runner import start_batches, write_batch

# Schema of Spark's binary-file source; only path and length are selected.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def new_files(spark: SparkSession, folder: str, pattern: str = "*.csv",
              files_per_batch: int | None = None) -> DataFrame:
    """Stream of ``path`` for every file that appears under ``folder``."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", pattern))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder).select("path", "length")


def handle_delivery(spark: SparkSession, files: DataFrame, batch_id: int, folders: LoadFolders,
                    encoding: str = "UTF-8") -> None:
    """Audit one batch of new files and land the lines of the passing ones."""
    headers = headers_of_listing(spark, files.select("path"), encoding.lower()).persist()
    try:
        # Audited by full path, so equal names in different sub-folders stay apart.
        audit = audit_headers(headers, file_col="path", error_col="error")
        write_batch(audit, folders.audit, batch_id)
        write_batch(quarantined_files(audit), folders.quarantine, batch_id)
        passing = headers.join(audit.where(F.col("status").isin(*PASSING_STATUSES))
                               .select(F.col("file").alias("path")), "path", "left_semi")
        paths = [r["path"] for r in passing.select("path").collect()]
        if paths:
            lines = read_extracts(spark, paths, encoding=encoding, headers=passing)
            readings = clean_observations(lines.withColumnRenamed("line_order", "row_no"))
            write_batch(readings, folders.landed, batch_id)
    finally:
        headers.unpersist()


def watch_extract_folder(spark: SparkSession, folder: str, folders: LoadFolders,
                         files_per_batch: int | None = None, encoding: str = "UTF-8",
                         available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Start the folder watch; its progress lives in ``folders``' checkpoint."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        handle_delivery(spark, batch, batch_id, folders, encoding)

    return start_batches(new_files(spark, folder, files_per_batch=files_per_batch), handle,
                         folders.checkpoint("folder"), available_now=available_now,
                         interval=interval)
