"""Cutting lineage in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roamflow.session import scratch_root


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Write ``frame`` once to the shared checkpoint folder and go on from there.

    Later steps then survive lost executors without repeating the work before this point.
    """
    scratch_root(frame.sparkSession)
    return frame.checkpoint()
