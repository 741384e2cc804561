"""Column profile of a result: row count, and each column's type and non-nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame) -> DataFrame:
    """``column, type, non_null, rows``: one row per column of ``df``.

    A single aggregate pass counts every column at once; the counts are then
    turned into rows with ``inline``.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_n{i}") for i, f in enumerate(fields)])
    entries = F.array(*[F.struct(F.lit(f.name).alias("column"),
                                 F.lit(f.dataType.simpleString()).alias("type"),
                                 F.col(f"_n{i}").cast("long").alias("non_null"))
                        for i, f in enumerate(fields)])
    return counts.select(F.inline(entries), F.col("_rows").cast("long").alias("rows"))


def write_with_profile(df: DataFrame, path: str, write=None) -> list:
    """Write ``df`` (CSV with header unless ``write`` is given) and return its profile rows.

    The result is persisted for the two actions, so the flow runs once; the
    profile itself is one row per column.
    """
    from pyspark import StorageLevel

    from roamflow.sinks.writers import write_csv
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (write or write_csv)(kept, path)
        return profile_columns(kept).collect()
    finally:
        kept.unpersist()


def _daytime_profile_sql() -> str:
    from roamflow.plans.flows import DAYTIME_FLOW_SQL
    types = [("Grid_ID", "bigint"), ("Date_Time", "timestamp_ntz"), ("Roaming_Terminals", "double"),
             ("Remaining_Roaming_Terminals", "double"), ("Enter_Roaming_Terminals", "double"),
             ("Top_10_Countries", "string"), ("Grid_Name", "string"), ("Town", "string"),
             ("Geo_Location", "string"), ("Temperature", "double"), ("Precipitation", "double"),
             ("Average_Unique_Roaming", "double"), ("Average_Remaining_Roaming", "double"),
             ("Average_Entries_Roaming", "double"), ("unique_countries", "bigint"),
             ("average_countries", "double")]
    parts = [f"SELECT '{c}' AS \"column\", '{t}' AS type, count({c}) AS non_null, count(*) AS rows FROM d"
             for c, t in types]
    return f"WITH d AS ({DAYTIME_FLOW_SQL})\n" + "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB dialect): column profile of the daytime flow.
DAYTIME_PROFILE_SQL = _daytime_profile_sql()
