"""Reports for planning: attraction zones by month, the weather's effect, and countries that go together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamflow.operators.calendar_flags import with_calendar_flags
from roamflow.operators.filters import filter_positive
from roamflow.operators.joins import prepare_weather
from roamflow.operators.union import union_all
from roamflow.plans.observations import CLEAN_OBSERVATIONS_SQL
from roamflow.plans.parishes import country_names, parish_daily_flow
from roamflow.session import scratch_path

# Share of the readings, in percent, that has to name countries together.
TOGETHER_PERCENT = 5


def attraction_monthly_report(readings: DataFrame, cells: DataFrame, weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row for each study zone and month: visitors, their trend, and when and from where they come.

    Averages are over readings with roaming terminals.  Free days are weekends and holidays, and
    wet days those with rain; a day of unknown rain is neither wet nor dry.
    """
    zones = cells.groupBy("Grid_ID").agg(F.min("zone").alias("zone")).withColumnRenamed("Grid_ID", "_cell")
    timed = filter_positive(readings).where("Date_Time IS NOT NULL")
    rows = timed.join(zones, F.col("Grid_ID") == F.col("_cell")).select(
        "zone", F.to_date("Date_Time").alias("date"), F.to_date(F.trunc("Date_Time", "month")).alias("month"), "Roaming_Terminals", "Top_10_Countries")
    # Readings are summed by day before anything else is joined.
    days = rows.groupBy("zone", "month", "date").agg(F.count("*").alias("readings"), F.sum("Roaming_Terminals").alias("roaming"))
    rain = prepare_weather(weather).groupBy("_weather_day").agg(F.avg("Precipitation").alias("rain"))
    flagged = with_calendar_flags(days, F.col("date"), holidays).join(rain, F.col("date") == F.col("_weather_day"), "left")
    free = F.col("is_weekend") | F.col("is_public_holiday")

    def mean(chosen: F.Column) -> F.Column:
        return F.try_divide(F.sum(F.when(chosen, F.col("roaming"))), F.sum(F.when(chosen, F.col("readings"))))

    months = flagged.groupBy("zone", "month").agg(
        F.sum("readings").alias("readings"), mean(F.lit(True)).alias("average_roaming"), mean(free).alias("free_day_average"),
        mean(~free).alias("working_day_average"), mean(F.col("rain") > 0).alias("wet_average"), mean(F.col("rain") <= 0).alias("dry_average"))
    series = Window.partitionBy("zone").orderBy("month")
    follows = F.lag("month").over(series) == F.add_months("month", -1)
    trend = F.when(follows, F.col("average_roaming") / F.lag("average_roaming").over(series))
    named = (rows.where("Top_10_Countries IS NOT NULL").groupBy("zone", "month", "Top_10_Countries").agg(F.count("*").alias("readings"))
             .select("zone", "month", "readings", F.explode(country_names("Top_10_Countries")).alias("country"))
             .groupBy("zone", "month", "country").agg(F.sum("readings").alias("readings")))
    top = named.groupBy("zone", "month").agg(F.min(F.struct(-F.col("readings"), "country")).alias("top"))
    return (months.withColumn("previous_month_ratio", trend).join(top, ["zone", "month"], "left")
            .select("zone", "month", "readings", "average_roaming", "previous_month_ratio", "free_day_average", "working_day_average",
                    "wet_average", "dry_average", F.col("top.country").alias("top_country")))


def parish_weather_effect(readings: DataFrame, grid: DataFrame, weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """How a parish's daily mean of visitors changes with temperature, rain and free days.

    Least squares over the days with known weather, each weighing the same.  The effects are null
    where the days don't determine them.  A parish has one row for each day, so its days fit a task.
    """
    days = parish_daily_flow(readings, grid, weather, holidays).where("Temperature IS NOT NULL AND Precipitation IS NOT NULL")
    free = (F.col("is_weekend") | F.col("is_public_holiday")).cast("double")

    def fit(table: pa.Table) -> pa.Table:
        causes = np.column_stack([table[name].to_numpy() for name in ("Temperature", "Precipitation", "free")])
        found = least_squares(causes, table["visitors"].to_numpy())
        return pa.table([table["Town"][:1], [len(table)], *([value] for value in found)],
                        schema=pa.schema([("Town", pa.string()), ("days", pa.int64()), *((name, pa.float64()) for name in effects)]))

    effects = ("per_degree", "per_mm", "free_day_effect", "r_squared")
    return (days.select("Town", "Temperature", "Precipitation", free.alias("free"), F.col("average_roaming").alias("visitors"))
            .groupBy("Town").applyInArrow(fit, f"Town string, days long, {', '.join(f'{name} double' for name in effects)}"))


def least_squares(causes: np.ndarray, values: np.ndarray) -> list[float | None]:
    """Effect of each cause beside a constant, and the share of the variance explained."""
    centred, change = causes - causes.mean(axis=0), values - values.mean()
    scale = np.abs(centred).max(axis=0)
    if len(values) <= causes.shape[1] or not scale.all() or np.linalg.matrix_rank(centred / scale, tol=1e-9 * len(values) ** 0.5) < causes.shape[1]:
        return [None] * (causes.shape[1] + 1)
    effects = np.linalg.lstsq(centred / scale, change, rcond=None)[0] / scale
    varies = values.min() < values.max()
    return [*effects.tolist(), 1 - float(((change - centred @ effects) ** 2).sum() / (change ** 2).sum()) if varies else None]


def countries_seen_together(readings: DataFrame, percent: int = TOGETHER_PERCENT) -> DataFrame:
    """Sets of two or more countries that at least ``percent`` in 100 readings name together.

    Only readings that name a country count.  Equal lists are counted once for all, and never
    spread over their readings again.  Sets grow by one country at a time, and only those that are
    frequent grow further, so combinations that no reading holds are never tried.
    """
    spark = readings.sparkSession

    def kept(rows: DataFrame) -> DataFrame:
        path = scratch_path(spark, "country-sets")
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    lists = filter_positive(readings).where("Top_10_Countries IS NOT NULL").groupBy("Top_10_Countries").agg(F.count("*").alias("n"))
    named = kept(lists.select(country_names("Top_10_Countries").alias("items"), "n").where(F.size("items") > 0))
    total = named.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = F.col("readings") * 100 >= percent * total
    single = named.select(F.explode("items").alias("country"), "n").groupBy("country").agg(F.sum("n").alias("readings")).where(frequent)
    # Few countries can be named by such a share of the readings.
    often = [row["country"] for row in single.collect()]
    # ``rest`` has the countries of a list that come after those of the set.
    grown = (named.groupBy(F.filter("items", lambda country: country.isin(often)).alias("rest")).agg(F.sum("n").alias("n"))
             .select(F.array().cast("array<string>").alias("set"), "rest", "n"))
    found = []
    while True:
        longer = (grown.select("set", "rest", "n", F.posexplode("rest").alias("place", "country"))
                  .groupBy(F.concat("set", F.array("country")).alias("set"), F.expr("slice(rest, place + 2, size(rest))").alias("rest"))
                  .agg(F.sum("n").alias("n")))
        longer = kept(longer)
        sets = kept(longer.groupBy("set").agg(F.sum("n").alias("readings")).where(frequent))
        if sets.isEmpty():
            break
        found.append(sets)
        grown = longer.where(F.size("rest") > 0).join(sets, "set", "left_semi")
    rows = union_all(found) if found else sets
    return (rows.where(F.size("set") > 1)
            .select(F.array_join("set", ";").alias("countries"), "readings", (F.col("readings") / total).alias("share")))


# Reference SQL (DuckDB dialect, tables as views under their names).
_COUNTRIES_SQL = """list_filter(list_distinct(list_transform(string_split(Top_10_Countries, ';'), lambda x: nfc_normalize(lower(trim(x))))), lambda x: x <> '')"""

ATTRACTION_MONTHLY_REPORT_SQL = f"""
WITH z AS (SELECT DISTINCT Grid_ID, zone FROM study_cells),
  w AS (SELECT CAST(substr(datetime, 1, 10) AS DATE) AS day, avg(precip) AS rain FROM weather_daily GROUP BY ALL),
  r AS (SELECT zone, CAST(date_trunc('month', Date_Time) AS DATE) AS month, Roaming_Terminals AS v, rain, Top_10_Countries,
          dayofweek(CAST(Date_Time AS DATE)) IN (0, 6) OR CAST(Date_Time AS DATE) IN (SELECT holiday_date FROM holiday_dates) AS free
        FROM ({CLEAN_OBSERVATIONS_SQL}) o JOIN z USING (Grid_ID) LEFT JOIN w ON CAST(Date_Time AS DATE) = day
        WHERE Roaming_Terminals > 0 AND Date_Time IS NOT NULL),
  m AS (SELECT zone, month, count(*) AS readings, avg(v) AS average_roaming, avg(v) FILTER (free) AS free_day_average,
          avg(v) FILTER (NOT free) AS working_day_average, avg(v) FILTER (rain > 0) AS wet_average, avg(v) FILTER (rain <= 0) AS dry_average
        FROM r GROUP BY ALL),
  c AS (SELECT zone, month, country, count(*) AS n FROM (SELECT zone, month, unnest({_COUNTRIES_SQL}) AS country FROM r) x GROUP BY zone, month, country
        QUALIFY row_number() OVER (PARTITION BY zone, month ORDER BY n DESC, country) = 1)
SELECT m.zone, m.month, m.readings, m.average_roaming, m.average_roaming / p.average_roaming AS previous_month_ratio, m.free_day_average,
       m.working_day_average, m.wet_average, m.dry_average, country AS top_country
FROM m LEFT JOIN m p ON p.zone = m.zone AND p.month = m.month - INTERVAL 1 MONTH
LEFT JOIN c ON c.zone = m.zone AND c.month = m.month
"""
