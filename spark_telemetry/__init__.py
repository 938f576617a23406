"""Monitoring time series from raw metric observations, on Spark.

Tables or streams of metric updates (gauges, counters, histograms, meters and
timers from any number of processes) become per-series snapshots, flattened
seven-field points, JSON request bodies and delivery records.  See README.md.
"""

from spark_telemetry.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
