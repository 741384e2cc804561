"""Hourly series of cells: unusual crowds, series without gaps, and cells that move together.

A cell has at most one value in a clock hour, so its series is as long as the time observed,
however many readings it has.  Only these series are shuffled by cell.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamflow.functions.calendar import floor_hour
from roamflow.operators.filters import filter_cells, filter_positive
from roamflow.operators.sampling import first_per_cell_hour, first_per_group
from roamflow.plans.flows import FIRST_READING_PER_CELL_HOUR_SQL

# An hour is crowded from this many times the usual value on.
CROWDED = 2
# Common hours that two cells need for a comparison, and partners reported for each cell.
COMMON_HOURS, PARTNERS = 24, 5
# Correlations that agree in so many decimals are equal.
TIE_DIGITS = 12
# Cells whose series one task compares with as many others.
BLOCK_CELLS = 256


def hourly_values(readings: DataFrame) -> DataFrame:
    """The counts of the reading that stands for each cell and clock hour, with its ``hour``.

    It is the first one of the hour in its file, if that has roaming terminals.  Of several files'
    readings the one with the lowest ``row_no`` counts.
    """
    counts = readings.select("row_no", "source_file", "Grid_ID", "Date_Time", "Roaming_Terminals", "Enter_Roaming_Terminals")
    samples = filter_positive(first_per_cell_hour(counts)).where("Grid_ID IS NOT NULL AND Date_Time IS NOT NULL")
    timed = samples.drop("source_file").withColumn("hour", floor_hour("Date_Time"))
    return first_per_group(timed, [F.col("Grid_ID"), F.col("hour")])


def crowding_spells(readings: DataFrame, crowded: float = CROWDED) -> DataFrame:
    """Runs of consecutive hours in which a cell has ``crowded`` times its usual visitors or more.

    Usual is the median of the cell's values at the same hour of day; of two middle ones, the lower.
    """
    values = hourly_values(readings).select("Grid_ID", "hour", F.col("Roaming_Terminals").alias("value"), F.hour("hour").alias("of_day"))
    usual = values.groupBy("Grid_ID", "of_day").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY value)").alias("usual"))
    busy = values.join(usual, ["Grid_ID", "of_day"]).where(F.col("value") >= crowded * F.col("usual"))
    # Consecutive hours share the difference between their number and their place in the series.
    number = F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ '1970-01-01 00:00:00', hour)")
    spell = number - F.row_number().over(Window.partitionBy("Grid_ID").orderBy("hour"))
    return (busy.withColumn("spell", spell).groupBy("Grid_ID", "spell")
            .agg(F.min("hour").alias("start_hour"), F.count("*").alias("hours"), F.max("value").alias("peak_roaming"),
                 F.max(F.col("value") / F.col("usual")).alias("peak_ratio")).drop("spell"))


def filled_hourly_series(readings: DataFrame, cells: DataFrame) -> DataFrame:
    """One row for each hour between a study cell's first and last sample.

    Hours without a sample repeat the latest one; ``age_hours`` says how old it is.  Each sample is
    simply spread over the hours until the next.
    """
    samples = hourly_values(filter_cells(readings, cells))
    following = F.lead("hour").over(Window.partitionBy("Grid_ID").orderBy("hour"))
    covered = F.coalesce(F.timestamp_diff("HOUR", F.col("hour"), following), F.lit(1))
    spread = samples.withColumn("covered", covered).withColumn("age_hours", F.explode(F.sequence(F.lit(0).cast("long"), F.col("covered") - 1)))
    hour = F.col("hour") + F.make_dt_interval(hours=F.col("age_hours").cast("int"))
    return spread.select("Grid_ID", hour.alias("hour"), "Roaming_Terminals", "Enter_Roaming_Terminals", "age_hours")


def correlations(left: np.ndarray, right: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation and number of common hours of each pair of rows; NaN marks no value.

    Pairs with fewer than ``least`` common hours, or with a series that doesn't vary in them, have
    a correlation of NaN.
    """
    here, there = ~np.isnan(left), ~np.isnan(right)
    x, y, here, there = np.where(here, left, 0), np.where(there, right, 0), here.astype(float), there.astype(float)
    common, sum_x, sum_y = here @ there.T, x @ there.T, here @ y.T
    spread_x = common * ((x * x) @ there.T) - sum_x ** 2
    spread_y = common * (here @ (y * y).T) - sum_y ** 2
    # A series that doesn't vary has equal extremes; sums of fractions may differ in the last digits.
    flat = (spread_x <= 1e-12 * sum_x ** 2) | (spread_y <= 1e-12 * sum_y ** 2)
    with np.errstate(divide="ignore", invalid="ignore"):
        result = (common * (x @ y.T) - sum_x * sum_y) / (np.sqrt(spread_x) * np.sqrt(spread_y))
    return np.where(flat | (common < least), np.nan, np.clip(result, -1, 1)), common.astype(np.int64)


def cells_moving_together(readings: DataFrame, partners: int = PARTNERS, common_hours: int = COMMON_HOURS) -> DataFrame:
    """The ``partners`` cells whose hourly values correlate most with each cell's.

    Cells are dealt to blocks, and each pair of blocks is one matrix product over the hours.
    """
    values = hourly_values(readings)
    hours = F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ '1970-01-01 00:00:00', hour)")
    series = values.groupBy("Grid_ID").agg(F.collect_list(F.struct(hours.alias("hour"), F.col("Roaming_Terminals").alias("value"))).alias("series"))
    # Every cell with a series is among these, and they are found without sampling the hours first.
    cells = filter_positive(readings).select("Grid_ID").distinct().count()
    blocks = max(1, -(-cells // BLOCK_CELLS))
    block = F.pmod(F.xxhash64("Grid_ID"), F.lit(blocks))
    paired = (series.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
              .select("Grid_ID", "series", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))

    def compare(table: pa.Table) -> pa.Table:
        cells, own = table["Grid_ID"].to_numpy(), table["block"].to_numpy()
        lists = table["series"].combine_chunks()
        flat = lists.flatten()
        hour, row = flat.field("hour").to_numpy(), lists.value_parent_indices().to_numpy()
        # Only hours with a value take a column: one wrong date would otherwise add decades of them.
        seen, column = np.unique(hour, return_inverse=True)
        matrix = np.full((len(cells), len(seen)), np.nan)
        matrix[row, column] = flat.field("value").to_numpy()
        low, high = own == table["low"][0].as_py(), own == table["high"][0].as_py()
        found, common = correlations(matrix[low], matrix[high], common_hours)
        found[cells[low][:, None] == cells[high]] = np.nan
        rows = [_best(cells[low], cells[high], found, common, partners)]
        if table["low"][0].as_py() != table["high"][0].as_py():
            rows.append(_best(cells[high], cells[low], found.T, common.T, partners))
        return pa.concat_tables(rows)

    near = paired.groupBy("low", "high").applyInArrow(compare, "Grid_ID long, partner_id long, common_hours long, correlation double")
    place = F.row_number().over(Window.partitionBy("Grid_ID").orderBy(F.desc(F.round("correlation", TIE_DIGITS)), "partner_id"))
    return near.withColumn("rank", place).where(F.col("rank") <= partners).select("Grid_ID", "partner_id", "rank", "common_hours", "correlation")


def _best(cells: np.ndarray, others: np.ndarray, found: np.ndarray, common: np.ndarray, partners: int) -> pa.Table:
    """The best partners of each cell within one pair of blocks; ties go to the lower id."""
    order = np.argsort(others)
    best = order[np.argsort(np.where(np.isnan(found), np.inf, -np.round(found, TIE_DIGITS))[:, order], axis=1, kind="stable")[:, :partners]]
    line = np.arange(len(cells))[:, None]
    kept = ~np.isnan(found[line, best])
    return pa.table({"Grid_ID": np.broadcast_to(cells[:, None], best.shape)[kept], "partner_id": others[best][kept],
                     "common_hours": common[line, best][kept], "correlation": found[line, best][kept]})


# Reference SQL (DuckDB dialect, tables as views under their names).
_HOURLY_VALUES_SQL = f"""
  SELECT *, date_trunc('hour', Date_Time) AS hour FROM ({FIRST_READING_PER_CELL_HOUR_SQL}) f
  WHERE Grid_ID IS NOT NULL AND Date_Time IS NOT NULL AND Roaming_Terminals > 0
  QUALIFY row_number() OVER (PARTITION BY Grid_ID, date_trunc('hour', Date_Time) ORDER BY row_no) = 1
"""

CROWDING_SPELLS_SQL = f"""
WITH v AS ({_HOURLY_VALUES_SQL}),
  u AS (SELECT Grid_ID, hour(hour) AS of_day, quantile_disc(Roaming_Terminals, 0.5) AS usual FROM v GROUP BY ALL),
  c AS (SELECT v.Grid_ID, hour, Roaming_Terminals AS value, usual,
               hour - to_hours(row_number() OVER (PARTITION BY v.Grid_ID ORDER BY hour)) AS spell
        FROM v JOIN u ON v.Grid_ID = u.Grid_ID AND hour(hour) = of_day WHERE Roaming_Terminals >= 2 * usual)
SELECT Grid_ID, min(hour) AS start_hour, count(*) AS hours, max(value) AS peak_roaming, max(value / usual) AS peak_ratio
FROM c GROUP BY Grid_ID, spell
"""

FILLED_HOURLY_SERIES_SQL = f"""
WITH v AS (SELECT * FROM ({_HOURLY_VALUES_SQL}) h WHERE Grid_ID IN (SELECT Grid_ID FROM study_cells)),
  s AS (SELECT Grid_ID, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM v GROUP BY Grid_ID)
SELECT s.Grid_ID, s.hour, v.Roaming_Terminals, v.Enter_Roaming_Terminals, date_diff('hour', v.hour, s.hour) AS age_hours
FROM s ASOF JOIN v ON s.Grid_ID = v.Grid_ID AND s.hour >= v.hour
"""

CELLS_MOVING_TOGETHER_SQL = f"""
WITH v AS ({_HOURLY_VALUES_SQL}),
  pairs AS (
    SELECT a.Grid_ID, b.Grid_ID AS partner_id, count(*) AS common_hours, corr(a.Roaming_Terminals, b.Roaming_Terminals) AS correlation
    FROM v a JOIN v b ON a.hour = b.hour AND a.Grid_ID <> b.Grid_ID GROUP BY ALL
    HAVING count(*) >= 24 AND min(a.Roaming_Terminals) < max(a.Roaming_Terminals) AND min(b.Roaming_Terminals) < max(b.Roaming_Terminals))
SELECT Grid_ID, partner_id, CAST(row_number() OVER (PARTITION BY Grid_ID ORDER BY round(correlation, 12) DESC, partner_id) AS INTEGER) AS rank,
       common_hours, correlation
FROM pairs QUALIFY rank <= 5
"""
