"""Declared schemas of the tables this library reads and writes.

Raw files are always read with these schemas so a drifting writer cannot change
column types under a running job.
"""

from pyspark.sql import types as T

OBSERVATIONS = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("amount", T.LongType()),
    T.StructField("gauge_json", T.StringType()),
    T.StructField("received_ts", T.TimestampType()),
])

PROCESSES = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("app_key", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("executor_id", T.StringType()),
    T.StructField("started_ts", T.TimestampType()),
    T.StructField("stopped_ts", T.TimestampType()),
])

SINK_SETTINGS = T.StructType([
    T.StructField("setting_id", T.LongType()),
    T.StructField("app_key", T.StringType()),
    T.StructField("option", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("updated_ts", T.TimestampType()),
])

PUSHED_BODIES = T.StructType([
    T.StructField("body_id", T.LongType()),
    T.StructField("sender", T.StringType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SENT_REPORTS = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("receiver", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("sent_ts", T.TimestampType()),
    T.StructField("done_ts", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("response", T.StringType()),
    T.StructField("error", T.StringType()),
])

TABLES = {
    "deliveries": SENT_REPORTS,
    "observations": OBSERVATIONS,
    "observations_archive": OBSERVATIONS,
    "processes": PROCESSES,
    "sink_settings": SINK_SETTINGS,
    "pushed_bodies": PUSHED_BODIES,
}

# The five metric kinds a registry can hold, spelled exactly as stored.
KINDS = ("gauge", "counter", "histogram", "meter", "timer")

SERIES = ("source", "name", "kind")

POINT_COLUMNS = ("source", "endpoint", "metric", "timestamp", "step", "value",
                 "value_json", "counterType", "tags")

POINTS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("value_json", T.StringType()),
    T.StructField("counterType", T.StringType()),
    T.StructField("tags", T.StringType()),
])

STATISTICS = ("count", "mean_rate", "m1", "m5", "m15", "max", "min", "mean", "stddev",
              "median", "p75", "p95", "p98", "p99", "p999")

SNAPSHOT_COLUMNS = ("source", "name", "kind", "report_ts", "gauge_json") + STATISTICS

PAYLOADS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("n_points", T.LongType()),
    T.StructField("body", T.StringType()),
])

# Bodies waiting to be sent, each with its receiver.
OUTBOX = T.StructType([*PAYLOADS.fields, T.StructField("url", T.StringType())])

DELIVERIES = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("n_points", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("response", T.StringType()),
    T.StructField("error", T.StringType()),
])
