"""Starting streaming queries with durable progress.

Every query writes its checkpoint below a folder the caller names, which on
a cluster must be shared storage (see ``session.scratch_root``).  File sinks
and the ``foreachBatch`` writers of this package are idempotent per batch
id, so a query stopped at any point and started again on the same
checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_append(stream: DataFrame, out_path: str, checkpoint: str, name: str | None = None,
                 available_now: bool = False, interval: str | None = None,
                 partition_by: str | None = None) -> StreamingQuery:
    """Append every row of ``stream`` to a Parquet table at ``out_path``.

    The file sink commits each batch's files in a log under ``out_path``, and
    readers of ``out_path`` see committed batches only.
    """
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()


def start_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", name: str | None = None,
                  available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Hand each micro-batch and its id to ``handle`` (``foreachBatch``)."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()


def write_batch(batch: DataFrame, path: str, batch_id: int, *below: str) -> None:
    """Write one micro-batch into its own partition of ``path``, divided further by ``below``.

    Only the partition of ``batch_id`` is replaced, so a batch that is run
    again after a failure overwrites its own earlier attempt and nothing else.
    """
    from pyspark.sql import functions as F
    (batch.withColumn("batch", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch", *below).parquet(path))


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an ``available_now`` query to finish its input; re-raise its error."""
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_seconds}s")
    error = query.exception()
    if error is not None:
        raise error
