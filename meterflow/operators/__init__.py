"""Transformations: ``DataFrame -> DataFrame``.

Operators work on three schemas:

* minute series: ``reading_id, meter_id, ts, power_kw``;
* daily series: ``meter_id, day, energy_kwh``;
* weather: ``station_id, day, tavg, tmin, tmax, prcp, wspd``.

Daily row counts per meter or station are bounded by the date range, so daily operators use plain window functions.
Minute series are unbounded, so minute operators never process a whole meter in a single task.
"""
