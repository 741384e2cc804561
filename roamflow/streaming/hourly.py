"""The hourly study sample, kept current as lines arrive out of order.

A group (source file, cell, clock hour) is decided by its lowest ``row_no``.
The stream keeps, per group, the line with the lowest ``row_no`` seen so far
(a streaming ``min`` over a struct led by ``row_no``, held in the state
store), and in update mode emits a group whenever its survivor changes.
Each batch of changed survivors is appended to a change log, one partition
per batch id, so a replayed batch overwrites only itself.

A group's survivor can only move to a lower ``row_no``, so the current
sample is the lowest-``row_no`` entry per group of the log; the roaming
filter and the enrichment are applied to that final survivor when the log is
read (``current_hourly_flow``).  State holds one row per group, the size of
the result itself; no watermark is set because a line may arrive for any
hour at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roamflow.operators.filters import filter_cells
from roamflow.operators.sampling import first_per_cell_hour
from roamflow.plans import flows
from roamflow.plans.observations import READING_COLUMNS, clean_observations
from roamflow.streaming.runner import start_batches, write_batch


def survivor_changes(lines: DataFrame, cells: DataFrame) -> DataFrame:
    """Streaming first reading per file, study cell and hour (update mode)."""
    studied = filter_cells(clean_observations(lines), cells)
    return first_per_cell_hour(studied)


def start_hourly_sample(lines: DataFrame, cells: DataFrame, log_path: str, checkpoint: str,
                        available_now: bool = False, interval: str | None = None,
                        name: str | None = None) -> StreamingQuery:
    """Run ``survivor_changes`` and append each batch of changes to ``log_path``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, log_path, batch_id)

    return start_batches(survivor_changes(lines, cells), handle, checkpoint, output_mode="update",
                         name=name, available_now=available_now, interval=interval)


def _survivors(spark: SparkSession, log_path: str, snapshot_path: str | None,
               upto: int | None = None) -> DataFrame:
    log = spark.read.parquet(log_path)
    if upto is not None:
        log = log.where(F.col("batch") <= F.lit(upto))
    if snapshot_path is None:
        return first_per_cell_hour(log.select(*READING_COLUMNS))
    snapshot = spark.read.parquet(snapshot_path)
    covered = snapshot.agg(F.max("upto")).first()[0]
    newer = log.where(F.col("batch") > F.lit(covered if covered is not None else -1))
    both = snapshot.select(*READING_COLUMNS).unionByName(newer.select(*READING_COLUMNS))
    return first_per_cell_hour(both)


def current_samples(spark: SparkSession, log_path: str, snapshot_path: str | None = None) -> DataFrame:
    """The current survivor of every group in the change log.

    With ``snapshot_path`` (written by :func:`snapshot_samples`), only the
    log batches newer than the snapshot are read next to it.  A group's
    survivor only ever moves to a lower ``row_no``, so taking the lowest
    entry over snapshot and newer batches gives the same survivor.
    """
    return _survivors(spark, log_path, snapshot_path)


def snapshot_samples(spark: SparkSession, log_path: str, snapshot_path: str,
                     previous_snapshot: str | None = None) -> None:
    """Write the survivors up to the last committed log batch to a new folder.

    Later reads start from the snapshot instead of the whole log, so their
    cost stays near the size of the result however long the stream runs.
    The stream may keep writing while the snapshot is taken.
    """
    upto = spark.read.parquet(log_path).agg(F.max("batch")).first()[0]
    samples = _survivors(spark, log_path, previous_snapshot, upto)
    (samples.withColumn("upto", F.lit(upto).cast("long"))
     .write.mode("errorifexists").parquet(snapshot_path))


def current_hourly_flow(spark: SparkSession, log_path: str, grid: DataFrame,
                        weather: DataFrame, snapshot_path: str | None = None) -> DataFrame:
    """``hourly_cell_flow`` of the lines that have arrived so far."""
    return flows.enriched_samples(current_samples(spark, log_path, snapshot_path), grid, weather)
