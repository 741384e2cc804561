"""Enriched readings as extract lines arrive.

Every output row of the enriched and all-hours flows depends on one line
only: typing, the roaming filter and the two left joins to static
dimensions are all per row.  The stream therefore needs no state and no
watermark; each micro-batch is typed, filtered, joined to the broadcast grid
and weather, and appended.  Lines may arrive in any grouping and order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from roamflow.plans import flows
from roamflow.plans.observations import clean_observations


def enriched_flow_stream(lines: DataFrame, grid: DataFrame, weather: DataFrame) -> DataFrame:
    """Streaming ``enriched_flow`` of raw extract lines (a streaming DataFrame)."""
    return flows.enriched_flow(clean_observations(lines), grid, weather)


def all_hours_flow_stream(lines: DataFrame, grid: DataFrame, weather: DataFrame) -> DataFrame:
    """Streaming ``all_hours_flow``: enriched readings with band rates and country counts."""
    return flows.all_hours_flow(clean_observations(lines), grid, weather)
