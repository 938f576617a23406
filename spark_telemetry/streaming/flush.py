"""On-demand report: land what is pending, then report from all landed rows.

A flush never resets anything: counters, counts and rates are recomputed from
the whole clean table, so flushing twice, or at T1 and later T2, gives each
time the cumulative report at that time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spark_telemetry.operators.points import report_points
from spark_telemetry.streaming.landing import read_landed_clean, stream_load_observations


def flush_report(stream: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str,
                 report_time, **report_options) -> DataFrame:
    """Append pending observations from ``stream`` (checkpointed, so rows
    landed by earlier runs are not landed again), then return the full report
    at ``report_time`` over every landed clean row."""
    query = stream_load_observations(stream, clean_path, quarantine_path, checkpoint,
                                     available_now=True)
    query.awaitTermination()
    clean = read_landed_clean(stream.sparkSession, clean_path)
    return report_points(clean, report_time, **report_options)
