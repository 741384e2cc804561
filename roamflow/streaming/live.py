"""Hourly visitor totals per parish, published as each hour closes and corrected afterwards.

Every micro-batch adds its own sums per parish and hour to ``sums``.  An hour closes when a reading
arrives from more than a set delay after its end.  The batch that closes an hour publishes its
totals, and so does each later batch that brings readings for a closed hour.  Totals only ever gain
readings, so of an hour's published rows the one with the most readings is current.

Batches write only their own partitions, so one that is repeated after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roamflow.functions.calendar import floor_hour
from roamflow.operators.filters import filter_positive
from roamflow.plans.observations import CLEAN_OBSERVATIONS_SQL, clean_observations
from roamflow.plans.parishes import with_towns
from roamflow.streaming.runner import start_batches, write_batch

DELAY_HOURS = 2
TOTALS_SCHEMA = "Town string, hour timestamp_ntz, readings bigint, total_roaming double, total_entries double"
SUMS_SCHEMA = f"{TOTALS_SCHEMA}, latest timestamp_ntz, batch bigint"
# Partition of the totals that are published when no more readings are to come.
FINAL = -1


def _sums(readings: DataFrame, grid: DataFrame) -> DataFrame:
    """Sums per parish and hour, with the time of the latest reading."""
    timed = filter_positive(readings).where("Date_Time IS NOT NULL")
    return with_towns(timed, grid).groupBy("Town", floor_hour("Date_Time").alias("hour")).agg(
        F.count("*").alias("readings"), F.sum("Roaming_Terminals").alias("total_roaming"),
        F.sum("Enter_Roaming_Terminals").alias("total_entries"), F.max("Date_Time").alias("latest"))


def _totals(sums: DataFrame) -> DataFrame:
    return sums.groupBy("Town", "hour").agg(*[F.sum(name).alias(name) for name in ("readings", "total_roaming", "total_entries")])


def add_batch(spark: SparkSession, lines: DataFrame, grid: DataFrame, batch_id: int, folder: str, delay_hours: int = DELAY_HOURS) -> None:
    """Add one batch of raw lines and publish the hours that it closes or corrects."""
    write_batch(_sums(clean_observations(lines), grid), f"{folder}/sums", batch_id)
    sums = spark.read.schema(SUMS_SCHEMA).parquet(f"{folder}/sums").where(F.col("batch") <= batch_id)
    before, now = sums.agg(F.max(F.when(F.col("batch") < batch_id, F.col("latest"))), F.max("latest")).first()

    def closed_by(latest: object) -> Column:
        ends = F.col("hour") + F.make_dt_interval(hours=F.lit(1 + delay_hours))
        return F.coalesce(ends < F.lit(latest).cast("timestamp_ntz"), F.lit(False))

    touched = sums.where(F.col("batch") == batch_id).select("hour").distinct()
    changed = sums.where(closed_by(now) & ~closed_by(before)).unionByName(
        sums.where(closed_by(before)).join(touched, "hour", "left_semi").select(*sums.columns))
    write_batch(_totals(changed), f"{folder}/published", batch_id)


def start_parish_hours(lines: DataFrame, grid: DataFrame, folder: str, delay_hours: int = DELAY_HOURS,
                       available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Keep the totals below ``folder`` current as raw lines arrive."""
    spark = lines.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        add_batch(spark, batch, grid, batch_id, folder, delay_hours)

    return start_batches(lines, handle, f"{folder}/_checkpoint", available_now=available_now, interval=interval)


def close_all_hours(spark: SparkSession, folder: str) -> None:
    """Publish all hours, once everything has arrived."""
    write_batch(_totals(spark.read.schema(SUMS_SCHEMA).parquet(f"{folder}/sums")), f"{folder}/published", FINAL)


def published_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The current totals of all published hours."""
    rows = spark.read.schema(f"{TOTALS_SCHEMA}, batch bigint").parquet(f"{folder}/published")
    current = F.max_by(F.struct("readings", "total_roaming", "total_entries"), "readings").alias("current")
    return rows.groupBy("Town", "hour").agg(current).select("Town", "hour", "current.*")


# Reference SQL (DuckDB dialect, tables as views under their names): the totals after the last reading.
PARISH_HOURS_SQL = f"""
SELECT Town, date_trunc('hour', Date_Time) AS hour, count(*) AS readings, sum(Roaming_Terminals) AS total_roaming,
       sum(Enter_Roaming_Terminals) AS total_entries
FROM ({CLEAN_OBSERVATIONS_SQL}) o
LEFT JOIN (SELECT DISTINCT grelha_id, freguesia AS Town FROM grid_cells WHERE freguesia IS NOT NULL) t ON Grid_ID = grelha_id
WHERE Roaming_Terminals > 0 AND Date_Time IS NOT NULL GROUP BY ALL
"""
