"""roamflow: footfall preparation on Spark.

Turns monthly extracts of roaming-terminal counts per map grid cell into
typed, enriched and calendar-flagged tables.  Every job is a composition of
DataFrame operations, so Catalyst prunes columns, pushes filters to the scan
and broadcasts the small dimension tables.

Layout:

* ``functions``  -- Column -> Column helpers (parsing, band rates, calendar flags)
* ``operators``  -- DataFrame -> DataFrame steps (filters, joins, hourly sampling)
* ``sources``    -- table, CSV-extract and header readers
* ``sinks``      -- CSV, JSON Lines and per-source writers
* ``plans``      -- the jobs themselves (flows, audits, calendar, exports)
* ``streaming``  -- continuous versions of the flows
"""

from roamflow.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
