"""Session construction and the shared folder for checkpoints and staging."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  The timestamps the jobs handle are all
# TIMESTAMP_NTZ, so the session zone does not change results; UTC is set so
# that any LTZ conversion a user adds behaves the same on every machine.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (the hourly sample keeps one row per group) lives in
    # RocksDB on local disk instead of the executor heap, so it can grow
    # past memory; checkpoints still go to the shared folder.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "roamflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect.

    ``master`` is only set when given, so the same call works under
    spark-submit on a cluster and in local tests.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, staged tables and lineage cuts all live below it,
    so they survive the loss of any executor.  The setting is required: a
    machine-local temporary folder would not be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below :func:`scratch_root` for one run of one job."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
