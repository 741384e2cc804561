"""Areas of the city that draw the most visitors: groups of busy neighbouring cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamflow.operators.filters import filter_positive
from roamflow.plans.observations import CLEAN_OBSERVATIONS_SQL
from roamflow.session import scratch_root

# Share of the cells that is busy, in percent, and how far neighbours' centres may lie apart.
BUSY_PERCENT, NEIGHBOUR_DISTANCE = 10, 350.0

_NUMBER = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"


def cell_centres(grid: DataFrame) -> DataFrame:
    """``Grid_ID, x, y``: the middle of the upright rectangle around all polygons of a cell.

    Texts that aren't polygons are ignored.
    """
    pairs = F.regexp_extract_all("wkt", F.lit(rf"({_NUMBER}\s+{_NUMBER})"), F.lit(1))
    corners = (grid.where(F.col("wkt").rlike(rf"(?i)^\s*(MULTI)?POLYGON\s*Z?\s*\(+\s*{_NUMBER}\s+{_NUMBER}"))
               .select(F.col("grelha_id").try_cast("long").alias("Grid_ID"), F.explode(pairs).alias("pair")))
    x, y = (F.split(F.col("pair"), r"\s+")[i].cast("double") for i in (0, 1))
    return corners.groupBy("Grid_ID").agg(((F.min(x) + F.max(x)) / 2).alias("x"), ((F.min(y) + F.max(y)) / 2).alias("y"))


def neighbours(cells: DataFrame, distance: float) -> DataFrame:
    """``a, b``: pairs of different cells whose centres are at most ``distance`` apart, both ways round.

    Each cell meets only those in its own and the eight squares around it.
    """
    column, row = (F.floor(F.col(c) / distance) for c in ("x", "y"))
    near = F.array(*[F.struct((column + i).alias("column"), (row + j).alias("row")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    left = cells.select(F.col("Grid_ID").alias("a"), F.col("x").alias("ax"), F.col("y").alias("ay"), F.explode(near).alias("square"))
    right = cells.select(F.col("Grid_ID").alias("b"), F.col("x").alias("bx"), F.col("y").alias("by"), F.struct(column.alias("column"), row.alias("row")).alias("square"))
    apart = (F.col("ax") - F.col("bx")) ** 2 + (F.col("ay") - F.col("by")) ** 2
    return left.join(right, "square").where((F.col("a") != F.col("b")) & (apart <= distance ** 2)).select("a", "b")


def lowest_reachable(cells: DataFrame, links: DataFrame) -> DataFrame:
    """``Grid_ID, hot_spot``: the lowest id that links lead to from each cell.

    Every round takes the lowest id around a cell, and then that cell's own one, so distances double.
    """
    scratch_root(cells.sparkSession)
    links = links.checkpoint()
    found = cells.select("Grid_ID", F.col("Grid_ID").alias("hot_spot")).checkpoint()
    while True:
        around = links.join(found, F.col("b") == F.col("Grid_ID")).groupBy("a").agg(F.min("hot_spot").alias("low"))
        lower = found.join(around, F.col("Grid_ID") == F.col("a"), "left").select("Grid_ID", F.col("hot_spot").alias("old"), F.least("hot_spot", "low").alias("via"))
        ends = found.select(F.col("Grid_ID").alias("end"), F.col("hot_spot").alias("further"))
        moved = lower.join(ends, F.col("via") == F.col("end")).select("Grid_ID", "old", F.least("via", "further").alias("hot_spot")).checkpoint()
        if moved.where("old <> hot_spot").isEmpty():
            return moved.drop("old")
        found = moved.drop("old")


def visitor_hot_spots(readings: DataFrame, grid: DataFrame, percent: int = BUSY_PERCENT, distance: float = NEIGHBOUR_DISTANCE) -> DataFrame:
    """The busiest ``percent`` in 100 cells, and the group of busy neighbours that each belongs to."""
    visited = filter_positive(readings).groupBy("Grid_ID").agg(F.sum("Roaming_Terminals").alias("visitors")).join(cell_centres(grid), "Grid_ID")
    everywhere = Window.partitionBy()
    # One row for each cell of the city's grid.
    busy = (visited.withColumns({"place": F.row_number().over(Window.orderBy(F.desc("visitors"), "Grid_ID")), "all": F.count("*").over(everywhere)})
            .where(F.col("place") <= F.ceil(F.col("all") * percent / 100)).select("Grid_ID", "visitors", "x", "y").checkpoint())
    spots = busy.join(lowest_reachable(busy, neighbours(busy, distance)), "Grid_ID")
    group = Window.partitionBy("hot_spot")
    return spots.select("Grid_ID", "visitors", "hot_spot", F.count("*").over(group).alias("cells"), F.sum("visitors").over(group).alias("hot_spot_visitors"))


# Reference SQL (DuckDB dialect, tables as views under their names).
VISITOR_HOT_SPOTS_SQL = rf"""
WITH RECURSIVE p AS (
    SELECT grelha_id, string_split_regex(trim(unnest(string_split(regexp_replace(wkt, '[A-Za-z()]+', '', 'g'), ','))), '\s+') AS xy
    FROM grid_cells WHERE wkt ILIKE '%POLYGON%'),
  g AS (SELECT grelha_id AS Grid_ID, (min(CAST(xy[1] AS DOUBLE)) + max(CAST(xy[1] AS DOUBLE))) / 2 AS x,
               (min(CAST(xy[2] AS DOUBLE)) + max(CAST(xy[2] AS DOUBLE))) / 2 AS y FROM p GROUP BY ALL),
  v AS (SELECT Grid_ID, sum(Roaming_Terminals) AS visitors, any_value(x) AS x, any_value(y) AS y
        FROM ({CLEAN_OBSERVATIONS_SQL}) o JOIN g USING (Grid_ID) WHERE Roaming_Terminals > 0 GROUP BY ALL),
  b AS (SELECT * FROM v QUALIFY row_number() OVER (ORDER BY visitors DESC, Grid_ID) <= ceil((SELECT count(*) FROM v) / 10.0)),
  n AS (SELECT a.Grid_ID AS a, c.Grid_ID AS b FROM b a JOIN b c ON (a.x - c.x) ** 2 + (a.y - c.y) ** 2 <= 350 ** 2),
  r AS (SELECT a, b FROM n UNION SELECT r.a, n.b FROM r JOIN n ON r.b = n.a),
  s AS (SELECT a AS Grid_ID, min(b) AS hot_spot FROM r GROUP BY a)
SELECT Grid_ID, visitors, hot_spot, count(*) OVER (PARTITION BY hot_spot) AS cells, sum(visitors) OVER (PARTITION BY hot_spot) AS hot_spot_visitors
FROM b JOIN s USING (Grid_ID)
"""
