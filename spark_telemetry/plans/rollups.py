"""Cross-series views for dashboards, alerts and sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spark_telemetry.functions.names import shared_metric
from spark_telemetry.functions.times import DEFAULT_REPORT_TIME
from spark_telemetry.operators.common import join_small, materialize, with_next, with_running_sums
from spark_telemetry.operators.identity import source_identity, with_stripped
from spark_telemetry.operators.stats import counter_totals, moving_rates, timer_summary
from spark_telemetry.functions.json_values import is_empty_array, json_number

# Points a snapshot of each kind contributes to a report.
POINTS_PER_KIND = {"gauge": 1, "counter": 1, "histogram": 11, "meter": 5, "timer": 15}


def report_size(snapshots: DataFrame) -> DataFrame:
    """Series and points per source in one report, by kind."""
    kept_gauge = (F.col("kind") == "gauge") & ~is_empty_array("gauge_json")
    counts = {k: F.count(F.when((F.col("kind") == k) if k != "gauge" else kept_gauge, F.lit(1)))
              for k in POINTS_PER_KIND}
    agg = snapshots.groupBy("source").agg(*[c.alias(k + "s") for k, c in counts.items()])
    n_points = sum(F.col(k + "s") * F.lit(n) for k, n in POINTS_PER_KIND.items())
    return agg.select("source", "gauges", "counters", "histograms", "meters", "timers",
                      n_points.cast("long").alias("n_points"))


def name_collisions(points: DataFrame) -> DataFrame:
    """(endpoint, metric) pairs published identically by several sources."""
    return (points.groupBy("endpoint", "metric")
            .agg(F.count_distinct("source").alias("n_sources"), F.count(F.lit(1)).alias("n_points"))
            .where(F.col("n_sources") >= 2))


def app_counter_rollup(clean: DataFrame, processes: DataFrame,
                       report_time=DEFAULT_REPORT_TIME) -> DataFrame:
    """Counter totals summed over all processes of an application by stripped name."""
    totals = counter_totals(clean, report_time)
    apps = processes.where(F.col("app_key").isNotNull()).select("source", "app_key")
    named = with_stripped(join_small(totals, apps, on="source"), source_identity(clean))
    return named.groupBy("app_key", "stripped").agg(
        F.sum("count").cast("long").alias("total"), F.count_distinct("source").alias("n_sources"))


def identity_mismatch(clean: DataFrame, processes: DataFrame) -> DataFrame:
    """Processes whose name-derived identity disagrees with the cluster manager."""
    ids = source_identity(clean)
    procs = processes.where(F.col("app_key").isNotNull()).select("source", "app_key", "executor_id")
    joined = join_small(ids.withColumnRenamed("executor_id", "derived_executor_id")
                        .withColumnRenamed("app_id", "derived_app_id"), procs, on="source")
    differs = (~F.col("derived_app_id").eqNullSafe(F.col("app_key"))
               | ~F.col("derived_executor_id").eqNullSafe(F.col("executor_id")))
    return joined.where(differs).select("source", "app_key", "executor_id",
                                        "derived_app_id", "derived_executor_id")


def top_meter_sources(clean: DataFrame, report_time, top: int = 10) -> DataFrame:
    """Sources with the highest summed one-minute meter rate."""
    rates = moving_rates(clean.where(F.col("kind") == "meter"), report_time)
    per_source = rates.groupBy("source").agg(F.sum("m1").alias("m1_total"))
    order = [F.col("m1_total").desc(), F.col("source").asc()]
    return per_source.orderBy(*order).limit(top).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "source", "m1_total")


def slow_timers(clean: DataFrame, report_time=DEFAULT_REPORT_TIME, threshold_seconds: float = 0.1) -> DataFrame:
    """Timers whose 99th percentile duration exceeds the threshold."""
    return (timer_summary(clean, report_time).where(F.col("p99") > F.lit(threshold_seconds))
            .select("source", "name", "count", "p99", "max"))


def approx_distinct_series(clean: DataFrame, processes: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct names per application with mergeable HLL sketches.

    Sketches are built per task and merged by the aggregate, so the shuffle
    carries one small sketch per application and task, never the names.  With
    2^14 buckets the relative standard error is about 0.8%; small cardinalities
    are counted exactly by the sketch's list mode."""
    apps = processes.where(F.col("app_key").isNotNull()).select("source", "app_key")
    joined = join_small(clean.select("source", "name"), apps, on="source")
    return joined.groupBy("app_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("name", lg_config_k)).cast("long").alias("n_names_approx"),
        F.count_distinct("source").alias("n_sources"))


def hourly_counter_deltas(clean: DataFrame) -> DataFrame:
    """Net change of each counter per UTC hour."""
    hour = F.timestamp_micros(F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
    return (clean.where(F.col("kind") == "counter")
            .groupBy("source", "name", hour.alias("hour"))
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("delta"),
                 F.count(F.lit(1)).alias("n_updates")))


def app_peak_usage(valid: DataFrame, processes: DataFrame) -> DataFrame:
    """The most that an application's processes held of every gauge at one moment.

    A gauge holds its value until its next update or the end of its process.  Every start
    and end of a value is a change of the application's total, so the totals are running
    sums over the changes in time order.  A value that isn't a number counts for nothing
    but ends the one before.  Repeated rows of an update change nothing."""
    def hour(ts):
        return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000))

    apps = processes.where("app_key is not null").select("source", "app_key", "executor_id", "stopped_ts")
    latest = F.max_by("gauge_json", F.struct("seq", "obs_id")).alias("gauge_json")
    updates = valid.where("kind = 'gauge'").groupBy("source", "name", "ts").agg(latest).withColumn("hour", hour("ts"))
    values = (join_small(with_next(updates, ["source", "name"], "hour", "ts", "next_ts"), apps, on="source")
              .select("source", "app_key", shared_metric("name", "app_key", "executor_id").alias("metric"),
                      json_number("gauge_json").alias("value"), "ts", F.least("next_ts", "stopped_ts").alias("until")))
    held = materialize(values.where("value is not null and (until is null or ts < until)"))

    usage = ["app_key", "metric"]
    start, end = (F.struct(F.col(ts).alias("ts"), (F.col("value") * sign).alias("change"), F.lit(sign).alias("opened"))
                  for ts, sign in (("ts", 1), ("until", -1)))
    changes = (held.select(*usage, F.inline(F.array(start, end))).where("ts is not null")
               .groupBy(*usage, "ts").agg(F.sum("change").alias("change"), F.sum("opened").alias("opened")))
    totals = with_running_sums(changes.withColumn("hour", hour("ts")), usage, "hour", "ts", {"change": "total", "opened": "open"})
    peaks = totals.where("open > 0").groupBy(*usage).agg(F.max("total").alias("peak"), F.max_by("ts", "total").alias("peak_ts"))
    singles = held.groupBy(*usage).agg(F.count_distinct("source").alias("n_sources"), F.max("value").alias("max_single"))
    return singles.join(peaks, usage).select(*usage, "n_sources", "max_single", "peak", "peak_ts")
