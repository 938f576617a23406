"""Data-quality and inventory reports over landed observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spark_telemetry.functions.times import micros_lit
from spark_telemetry.operators.common import join_small
from spark_telemetry.schemas import SERIES
from spark_telemetry.sources.observations import quarantined_rows

LATE_AFTER_MICROS = 10 * 60 * 1_000_000


def _late():
    return (F.unix_micros("received_ts") - F.unix_micros("ts")) > F.lit(LATE_AFTER_MICROS)


def duplicate_observations(raw: DataFrame) -> DataFrame:
    """Updates delivered more than once, valid or not, with their copy count."""
    return (raw.groupBy("obs_id").agg(F.count(F.lit(1)).alias("copies"), F.first("source").alias("source"))
            .where(F.col("copies") >= 2).select("obs_id", "source", "copies"))


def quarantine_summary(raw: DataFrame) -> DataFrame:
    """Rejected rows per source and first failing check."""
    return (quarantined_rows(raw).groupBy("source", "reason")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def late_observations(clean: DataFrame) -> DataFrame:
    """Per source: rows, rows arriving over 10 minutes late, and the largest lag."""
    lag = (F.unix_micros("received_ts") - F.unix_micros("ts")) / F.lit(1e6)
    return clean.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(_late(), F.lit(1))).alias("n_late"),
        F.max(lag).alias("max_lag_seconds"))


def series_inventory(clean: DataFrame) -> DataFrame:
    """Every series with its span, updates, registrations and late arrivals."""
    null_value = F.when(F.col("kind") == "gauge", F.col("gauge_json").isNull())\
                  .otherwise(F.col("amount").isNull())
    return clean.groupBy(*SERIES).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_updates"),
        F.count(F.when(null_value, F.lit(1))).alias("n_null_amount"),
        F.count(F.when(_late(), F.lit(1))).alias("n_late"))


def busiest_series(clean: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` series by updates with their share of all clean rows.

    The ranking runs over the per-series inventory (one row per series); the
    global order uses Spark's top-k, which keeps only ``top`` rows per task.
    The total is a single counted number."""
    inv = series_inventory(clean).select(*SERIES, "n_updates")
    total = clean.count()
    order = [F.col("n_updates").desc(), *[F.col(c).asc() for c in SERIES]]
    ranked = inv.orderBy(*order).limit(top)
    return ranked.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                         *SERIES, "n_updates",
                         (F.col("n_updates") / F.lit(float(max(total, 1)))).alias("share"))


def kind_conflicts(clean: DataFrame) -> DataFrame:
    """Names a process reported under two or more kinds."""
    per_kind = clean.groupBy("source", "name", "kind").agg(F.count(F.lit(1)).alias("_n"))
    return (per_kind.groupBy("source", "name")
            .agg(F.sort_array(F.collect_list("kind")).alias("kinds"), F.sum("_n").alias("n_updates"))
            .where(F.size("kinds") >= 2))


def silent_series(clean: DataFrame, processes: DataFrame, report_time,
                  quiet_seconds: int = 900) -> DataFrame:
    """Series of running processes with no update in the last ``quiet_seconds``."""
    t = micros_lit(report_time)
    last = (clean.where(F.col("ts") < t).groupBy(*SERIES).agg(F.max("ts").alias("last_ts"))
            .where(F.col("last_ts") < t - F.expr(f"INTERVAL {quiet_seconds} SECONDS")))
    running = processes.where((F.col("started_ts") < t)
                              & (F.col("stopped_ts").isNull() | (F.col("stopped_ts") >= t)))\
                       .select("source")
    return (join_small(last, running, on="source", how="left_semi")
            .select(*SERIES, "last_ts",
                    F.floor((F.unix_micros(t) - F.unix_micros("last_ts")) / F.lit(1_000_000))
                    .cast("long").alias("silent_seconds")))


def missing_sources(clean: DataFrame, processes: DataFrame, report_time,
                    quiet_seconds: int = 900) -> DataFrame:
    """Running processes that sent nothing in the last ``quiet_seconds``."""
    t = micros_lit(report_time)
    since = t - F.expr(f"INTERVAL {quiet_seconds} SECONDS")
    per_source = clean.where(F.col("ts") < t).groupBy("source").agg(
        F.max("ts").alias("last_ts"),
        F.max((F.col("ts") >= since).cast("int")).alias("_recent"))
    running = processes.where((F.col("started_ts") < since)
                              & (F.col("stopped_ts").isNull() | (F.col("stopped_ts") >= t)))
    return (running.join(per_source, on="source", how="left")
            .where(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
            .select("source", "app_key", "role", "last_ts"))
