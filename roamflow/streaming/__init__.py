"""Continuous versions of the flows (Structured Streaming).

* ``flows``   -- enriched readings as extract lines arrive (append output)
* ``hourly``  -- the hourly study sample, kept current as out-of-order lines arrive
* ``audited`` -- header audit of arriving file rows and landing of the lines of passing files
* ``folder``  -- the same, watching a delivery folder of CSV files directly
* ``runner``  -- starting a query with a checkpoint and running it to the end of its input
"""
