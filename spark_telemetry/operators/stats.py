"""Per-series statistics at a report time.

A report at time T reads, for every series (source, name, kind), the clean
observations with ts < T:

* gauge: the value of the last update by (ts, seq, obs_id), even when null;
* counter: the sum of signed deltas;
* histogram: the count of samples and the distribution of the latest samples;
* meter: the count of marks, the mean rate and the 1, 5 and 15 minute rates;
* timer: a meter of one mark per sample plus the distribution of durations.

Plan shape: rows are first combined per (series, 5 s bucket) with partial
aggregation, then per series; the distribution comes from a separate pass that
keeps only the latest samples of each series (see ``latest_n``).  No group is
ever collected whole, and the only arrays built hold at most ``last_n``
values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_telemetry.functions.distribution import (DISTRIBUTION_FIELDS, distribution_columns,
                                                    sample_aggregates)
from spark_telemetry.functions.rates import (BUCKET_MICROS, RATE_WINDOWS, bucket_of,
                                             bucket_weight, first_bucket_term)
from spark_telemetry.functions.times import DEFAULT_REPORT_TIME, micros_lit, to_micros
from spark_telemetry.operators.common import latest_n
from spark_telemetry.schemas import SERIES, SNAPSHOT_COLUMNS

DEFAULT_LAST_N = 1028
ORDER = ("ts", "seq", "obs_id")


def before(clean: DataFrame, report_time) -> DataFrame:
    """Clean rows visible to a report at ``report_time`` (ts < T)."""
    return clean.where(F.col("ts") < micros_lit(report_time))


def marks() -> Column:
    """Marks a row adds to a rate: a meter's amount, one per timer sample."""
    return (F.when(F.col("kind") == "meter", F.coalesce(F.col("amount"), F.lit(0)))
            .when(F.col("kind") == "timer", F.col("amount").isNotNull().cast("long"))
            .otherwise(F.lit(0)))


def bucket_partials(rows: DataFrame) -> DataFrame:
    """Rows combined per series and 5 s bucket; every per-series statistic but
    the distribution can be finished from these partials."""
    order = F.struct(*[F.col(c) for c in ORDER])
    return (rows.withColumn("_bucket", bucket_of("ts"))
            .groupBy(*SERIES, "_bucket")
            .agg(F.sum(marks()).alias("_marks"),
                 F.count("amount").alias("_n_amount"),
                 F.sum("amount").alias("_sum_amount"),
                 F.max_by("gauge_json", order).alias("_gauge"),
                 F.max(order).alias("_last")))


def series_totals(partials: DataFrame, report_time) -> DataFrame:
    """Counts, latest gauge and rates per series from :func:`bucket_partials`."""
    t_us = to_micros(report_time)
    r = F.lit(t_us // BUCKET_MICROS)
    aggs = [F.min("_bucket").alias("_start"),
            F.min_by("_marks", "_bucket").alias("_first_marks"),
            F.sum("_n_amount").alias("_n_amount"),
            F.sum("_sum_amount").alias("_sum_amount"),
            F.max_by("_gauge", "_last").alias("gauge_json"),
            F.max("_last").alias("_last")]
    for name, minutes in RATE_WINDOWS:
        aggs.append(F.sum(F.col("_marks") * bucket_weight(F.col("_bucket"), r, minutes)).alias("_w_" + name))
    totals = partials.groupBy(*SERIES).agg(*aggs)
    kind = F.col("kind")
    count = (F.when(kind.isin("counter", "meter"), F.coalesce(F.col("_sum_amount"), F.lit(0)))
             .when(kind.isin("histogram", "timer"), F.col("_n_amount")))
    elapsed = (F.lit(t_us) - F.col("_start") * F.lit(BUCKET_MICROS)) / F.lit(1e6)
    rated = kind.isin("meter", "timer")
    out = [*SERIES,
           F.when(kind == "gauge", F.col("gauge_json")).alias("gauge_json"),
           count.cast("long").alias("count"),
           F.when(rated, F.when(count == 0, F.lit(0.0)).otherwise(count / elapsed)).alias("mean_rate")]
    for name, minutes in RATE_WINDOWS:
        rate = F.col("_w_" + name) + first_bucket_term(F.col("_start"), F.col("_first_marks"), r, minutes)
        out.append(F.when(rated, rate).alias(name))
    out += [F.col("_last.ts").alias("last_ts"), F.col("_start").alias("start_bucket")]
    return totals.select(*out)


def sample_distribution(rows: DataFrame, last_n: int | None = DEFAULT_LAST_N,
                        scale_timers: float = 1.0) -> DataFrame:
    """Distribution of the latest ``last_n`` non-null amounts of every histogram
    and timer series; timer values are divided by ``scale_timers``."""
    samples = rows.where(F.col("kind").isin("histogram", "timer") & F.col("amount").isNotNull())
    samples = samples.select(*SERIES, *ORDER, "amount")
    if last_n is not None:
        samples = latest_n(samples, SERIES, ORDER, last_n)
    agg = samples.groupBy(*SERIES).agg(*sample_aggregates("amount"))
    plain = agg.select(*SERIES, *distribution_columns())
    if scale_timers == 1.0:
        return plain
    timer = F.col("kind") == "timer"
    return plain.select(*SERIES, *[
        F.when(timer, F.col(c) / F.lit(float(scale_timers))).otherwise(F.col(c)).alias(c)
        for c in DISTRIBUTION_FIELDS])


def series_snapshots(clean: DataFrame, report_time=DEFAULT_REPORT_TIME,
                     last_n: int | None = DEFAULT_LAST_N, kinds=None,
                     timer_scale: float = 1e9) -> DataFrame:
    """One snapshot row per series at ``report_time`` (the snapshots table).

    Fields that do not apply to a kind are null; timer distributions are in
    seconds by default (``timer_scale`` nanoseconds per unit).
    """
    rows = before(clean, report_time)
    if kinds is not None:
        rows = rows.where(F.col("kind").isin(*kinds))
    totals = series_totals(bucket_partials(rows), report_time)
    dist = sample_distribution(rows, last_n, timer_scale)
    snap = totals.join(dist, on=list(SERIES), how="left")
    sampled = F.col("kind").isin("histogram", "timer")
    filled = {c: F.when(sampled, F.coalesce(F.col(c), F.lit(0.0))).alias(c) for c in DISTRIBUTION_FIELDS}
    return snap.select(*SERIES, micros_lit(report_time).alias("report_ts"),
                       *[filled.get(c, F.col(c)) for c in SNAPSHOT_COLUMNS if c not in SERIES + ("report_ts",)])


def gauge_latest(clean: DataFrame, report_time=DEFAULT_REPORT_TIME) -> DataFrame:
    """Each gauge's latest value at the report time, including a final null."""
    order = F.struct(*[F.col(c) for c in ORDER])
    return (before(clean, report_time).where(F.col("kind") == "gauge")
            .groupBy("source", "name")
            .agg(F.max_by("gauge_json", order).alias("gauge_json"), F.max("ts").alias("last_ts")))


def counter_totals(clean: DataFrame, report_time=DEFAULT_REPORT_TIME) -> DataFrame:
    """Each counter's lifetime sum of signed deltas (0 for registration only)."""
    return (before(clean, report_time).where(F.col("kind") == "counter")
            .groupBy("source", "name")
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("count")))


def histogram_summary(clean: DataFrame, report_time=DEFAULT_REPORT_TIME,
                      last_n: int | None = DEFAULT_LAST_N) -> DataFrame:
    """Lifetime count and distribution of the latest samples of each histogram."""
    rows = before(clean, report_time).where(F.col("kind") == "histogram")
    counts = rows.groupBy("source", "name").agg(F.count("amount").alias("count"))
    dist = sample_distribution(rows, last_n).drop("kind")
    return (counts.join(dist, on=["source", "name"], how="left")
            .select("source", "name", "count",
                    *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in DISTRIBUTION_FIELDS]))


def meter_summary(clean: DataFrame, report_time=DEFAULT_REPORT_TIME) -> DataFrame:
    """Each meter's lifetime mark count and mean rate per second."""
    rows = before(clean, report_time).where(F.col("kind") == "meter")
    return (series_totals(bucket_partials(rows), report_time)
            .select("source", "name", "count", "mean_rate"))


def moving_rates(clean: DataFrame, report_time=DEFAULT_REPORT_TIME) -> DataFrame:
    """One, five and fifteen minute rates per meter and timer, per second."""
    rows = before(clean, report_time).where(F.col("kind").isin("meter", "timer"))
    return (series_totals(bucket_partials(rows), report_time)
            .select(*SERIES, "m1", "m5", "m15"))


def timer_summary(clean: DataFrame, report_time=DEFAULT_REPORT_TIME,
                  last_n: int | None = DEFAULT_LAST_N, timer_scale: float = 1e9) -> DataFrame:
    """Each timer's count, rates and duration distribution (seconds by default)."""
    snap = series_snapshots(clean, report_time, last_n, kinds=("timer",), timer_scale=timer_scale)
    return snap.select("source", "name", "count", "mean_rate", "m1", "m5", "m15",
                       *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in DISTRIBUTION_FIELDS])


def convert_rates(snapshots: DataFrame, rate_unit: str = "SECONDS") -> DataFrame:
    """Meter and timer rates expressed per ``rate_unit`` instead of per second."""
    from spark_telemetry.functions.times import SECONDS_PER_RATE_UNIT, unit_name
    unit = unit_name(rate_unit, SECONDS_PER_RATE_UNIT)
    factor = F.lit(float(SECONDS_PER_RATE_UNIT[unit]))
    return (snapshots.where(F.col("kind").isin("meter", "timer"))
            .select(*SERIES, F.lit(unit).alias("rate_unit"), "count",
                    *[(F.col(c) * factor).alias(c) for c in ("mean_rate", "m1", "m5", "m15")]))


def convert_durations(timer_nanos: DataFrame, duration_unit: str = "SECONDS") -> DataFrame:
    """Timer distributions (given in nanoseconds) expressed in ``duration_unit``."""
    from spark_telemetry.functions.times import NANOS_PER_UNIT, unit_name
    unit = unit_name(duration_unit, NANOS_PER_UNIT)
    factor = F.lit(float(NANOS_PER_UNIT[unit]))
    return timer_nanos.select("source", "name", F.lit(unit).alias("duration_unit"),
                              *[(F.col(c) / factor).alias(c) for c in DISTRIBUTION_FIELDS])
