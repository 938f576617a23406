"""Whole-history distributions per series.

Exact quantiles over every sample of a series cannot be taken from a bounded
reservoir, and a series may hold a large share of all rows, so no series is
sorted or collected in one task:

1. samples are reduced to (series, amount, count) with map-side combining;
2. these are range-partitioned by (series, amount), which splits a hot series
   over many tasks by value, and sorted within each partition;
3. each partition computes running counts per series in order (a pandas scan
   over its sorted batches) and Spark totals them per (partition, series);
4. a small window over those totals gives every partition's rank offset, so
   each value knows its global rank interval;
5. only the values covering the ranks the quantile formula needs are kept.

The approximate variant uses Spark's mergeable quantile sketch
(``percentile_approx``), which combines per-task sketches.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from spark_telemetry.functions.distribution import QUANTILES, quantile_rank_pair
from spark_telemetry.functions.portable import by_value
from spark_telemetry.functions.times import DEFAULT_REPORT_TIME
from spark_telemetry.operators.common import join_small, materialize
from spark_telemetry.operators.stats import before
from spark_telemetry.schemas import SERIES

KEYS = list(SERIES)

_LOCAL_SCHEMA = T.StructType([
    T.StructField("_pid", T.IntegerType()), T.StructField("source", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("amount", T.LongType()), T.StructField("_cnt", T.LongType()),
    T.StructField("_local_cum", T.LongType()),
])


def _running_counts(batches):
    """Running count per series over one sorted partition, across batches."""
    last_key, carried = None, 0
    for pdf in batches:
        if pdf.empty:
            continue
        keys = list(zip(pdf["source"], pdf["name"], pdf["kind"]))
        cnt = pdf["_cnt"].to_numpy(dtype=np.int64)
        out = np.empty(len(cnt), dtype=np.int64)
        for i, key in enumerate(keys):
            if key != last_key:
                last_key, carried = key, 0
            carried += int(cnt[i])
            out[i] = carried
        pdf = pdf.assign(_local_cum=out)
        yield pdf[[f.name for f in _LOCAL_SCHEMA.fields]]


_running_counts = by_value(_running_counts)


def samples_before(clean: DataFrame, report_time, kinds=("histogram", "timer")) -> DataFrame:
    return (before(clean, report_time)
            .where(F.col("kind").isin(*kinds) & F.col("amount").isNotNull())
            .select(*KEYS, "amount"))


def _with_empty_series(result: DataFrame, clean: DataFrame, report_time, fill: dict,
                       kinds=("histogram", "timer")) -> DataFrame:
    """Add series that only registered (no non-null amount) with n = 0 and the
    given fill values, as the reservoir summaries report an empty sample."""
    series = before(clean, report_time).where(F.col("kind").isin(*kinds)).select(*KEYS).distinct()
    out = series.join(result, on=KEYS, how="left")
    return out.select(*KEYS, *[F.coalesce(F.col(c), F.lit(fill[c]).cast(result.schema[c].dataType)).alias(c)
                               for c in result.columns if c not in KEYS])


def exact_quantiles(samples: DataFrame, partitions: int | None = None) -> DataFrame:
    """n, max, min, mean, stddev and the six quantiles (definition 6) of every
    series over all its samples, computed without sorting any series in one
    task."""
    spark = samples.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    moments = samples.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.max("amount").cast("double").alias("max"),
        F.min("amount").cast("double").alias("min"), F.avg("amount").alias("mean"),
        F.coalesce(F.stddev_samp("amount"), F.lit(0.0)).alias("stddev"))
    values = samples.groupBy(*KEYS, "amount").agg(F.count(F.lit(1)).alias("_cnt"))
    ordered = (values.repartitionByRange(parts, *KEYS, "amount")
               .sortWithinPartitions(*KEYS, "amount")
               .withColumn("_pid", F.spark_partition_id()))
    local = materialize(ordered.select("_pid", *KEYS, "amount", "_cnt")
                        .mapInPandas(_running_counts, _LOCAL_SCHEMA))
    totals = local.groupBy("_pid", *KEYS).agg(F.max("_local_cum").alias("_total"))
    w = Window.partitionBy(*KEYS).orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
    offsets = totals.withColumn("_offset", F.sum("_total").over(w) - F.col("_total"))
    # Ranks each series needs: the two neighbours of every quantile.
    targets = moments.select(*KEYS, "n")
    rank_cols = []
    for name, q in QUANTILES:
        lo, hi, _ = quantile_rank_pair(F.col("n"), q)
        rank_cols += [lo, hi]
    targets = targets.select(*KEYS, F.array_distinct(F.array(*[c.cast("long") for c in rank_cols]))
                             .alias("_ranks"))
    offsets = offsets.join(targets, on=KEYS).select("_pid", *KEYS, "_offset", "_ranks")
    located = join_small(local, offsets, on=["_pid", *KEYS])
    cum = F.col("_offset") + F.col("_local_cum")
    hits = located.select(*KEYS, "amount", F.explode(F.filter(
        "_ranks", lambda r: (r > cum - F.col("_cnt")) & (r <= cum))).alias("_rank"))
    picked = hits.groupBy(*KEYS).agg(F.map_from_entries(F.collect_list(
        F.struct("_rank", F.col("amount").cast("double")))).alias("_at"))
    out = moments.join(picked, on=KEYS, how="left")
    cols = []
    for name, q in QUANTILES:
        lo, hi, wgt = quantile_rank_pair(F.col("n"), q)
        xlo = F.element_at("_at", lo.cast("long"))
        xhi = F.element_at("_at", hi.cast("long"))
        cols.append((xlo + wgt * (xhi - xlo)).alias(name))
    return out.select(*KEYS, "n", "max", "min", "mean", "stddev", *cols)


def histogram_full_quantiles(clean: DataFrame, report_time=DEFAULT_REPORT_TIME) -> DataFrame:
    """Exact distribution of every histogram and timer over its whole history
    (timers in nanoseconds); a series without samples reports zeros."""
    result = exact_quantiles(samples_before(clean, report_time))
    zeros = {c: 0 for c in result.columns}
    return _with_empty_series(result, clean, report_time, zeros)


APPROX_QUANTILES = (("median", 0.5), ("p75", 0.75), ("p95", 0.95), ("p99", 0.99), ("p999", 0.999))


def approx_quantiles(clean: DataFrame, report_time=DEFAULT_REPORT_TIME, accuracy: int = 10_000) -> DataFrame:
    """Whole-history quantiles with rank error at most n / accuracy, from
    mergeable sketches; n, min and max are exact."""
    s = samples_before(clean, report_time)
    qs = [q for _, q in APPROX_QUANTILES]
    agg = s.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.min("amount").alias("min"), F.max("amount").alias("max"),
        F.percentile_approx("amount", qs, accuracy).alias("_q"))
    result = agg.select(*KEYS, "n", "min", "max",
                        *[F.col("_q")[i].cast("long").alias(name) for i, (name, _) in enumerate(APPROX_QUANTILES)])
    return _with_empty_series(result, clean, report_time, {c: 0 for c in result.columns})
