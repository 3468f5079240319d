"""hydrotel: turbine telemetry analytics on Spark.

Multichannel 10 Hz recordings from hydro turbine units are ingested into a
sample table keyed by (unit, day), checked for completeness, turned into
hydraulic force and related signals, rainflow-counted for fatigue, and
summarised into a daily start/stop ledger.  Every operator is a plain
DataFrame -> DataFrame or Column -> Column function, so they compose with
``DataFrame.transform`` and run unchanged on a laptop or a large cluster.
"""

__version__ = "0.1.0"
