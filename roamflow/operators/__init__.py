"""DataFrame -> DataFrame steps shared by the jobs."""

from roamflow.operators.calendar_flags import holiday_years, with_calendar_flags
from roamflow.operators.filters import filter_cells, filter_positive, within_hours
from roamflow.operators.joins import (
    prepare_grid,
    prepare_weather,
    with_grid,
    with_weather,
)
from roamflow.operators.sampling import first_per_cell_hour, first_per_group, hour_keys

__all__ = [
    "filter_cells", "within_hours",
    "filter_positive", "first_per_cell_hour", "first_per_group", "holiday_years",
    "hour_keys", "prepare_grid", "prepare_weather",
    "with_calendar_flags", "with_grid", "with_weather",
]
