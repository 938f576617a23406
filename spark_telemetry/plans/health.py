"""Health of receivers, executors and operations: slow or failing deliveries, straggling machines, slower timers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spark_telemetry.functions.distribution import quantile_rank_pair
from spark_telemetry.functions.names import removal_text, shared_metric, strip_name
from spark_telemetry.functions.times import DEFAULT_REPORT_TIME
from spark_telemetry.operators.common import join_small, materialize, with_running_sums

LATENCY_QUANTILES = (("median_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99))


def _narrow_range(value: str) -> Column:
    """Number of the range that a value falls in: ranges are 0.4 % wide and rise with the value."""
    return F.floor(F.signum(value) * F.log1p(F.abs(F.col(value).cast("double"))) * 256)


def delivery_latency(deliveries: DataFrame) -> DataFrame:
    """Attempts, failures and response times (milliseconds) of every receiver.

    A send fails unless its status is 200.  Only sends with a status and an end have
    a response time.  Quantiles are exact: equal times are counted first, then ranked
    within narrow ranges of times, so that no task ranks a busy receiver alone."""
    ok = F.col("status").eqNullSafe(200)
    took = F.when(F.col("status").isNotNull(), F.unix_micros("done_ts") - F.unix_micros("sent_ts"))
    sends = deliveries.select("receiver", "sent_ts", "delivery_id", ok.alias("ok"), took.alias("took"))
    moment = F.struct("sent_ts", "delivery_id")
    totals = sends.groupBy("receiver").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(~F.col("ok")).alias("failures"), F.count("took").alias("n"),
        (F.avg("took") / 1000).alias("mean_ms"), (F.max("took") / 1000).alias("max_ms"),
        F.max(F.when(F.col("ok"), moment)).alias("last_ok"))
    since = (join_small(sends, totals.select("receiver", "last_ok"), on="receiver")
             .where(F.col("last_ok").isNull() | (moment > F.col("last_ok")))
             .groupBy("receiver").agg(F.count(F.lit(1)).alias("failures_since_ok")))
    counted = sends.where("took is not null").groupBy("receiver", "took").agg(F.count(F.lit(1)).alias("copies"))
    times = with_running_sums(counted.withColumn("range", _narrow_range("took")), ["receiver"], "range", "took", {"copies": "rank"})
    picked = []
    for name, q in LATENCY_QUANTILES:
        low, high, weight = quantile_rank_pair(F.col("n"), q)
        below, above = (F.min(F.when(F.col("rank") >= r, F.col("took"))) for r in (low, high))
        picked.append(((below + F.max(weight) * (above - below)) / 1000).alias(name))
    quantiles = join_small(times, totals.select("receiver", "n"), on="receiver").groupBy("receiver").agg(*picked)
    return (totals.join(quantiles, "receiver", "left").join(since, "receiver", "left")
            .select("receiver", "attempts", "failures", "mean_ms", *[name for name, _ in LATENCY_QUANTILES], "max_ms",
                    F.col("last_ok.sent_ts").alias("last_ok_ts"), F.coalesce("failures_since_ok", F.lit(0)).alias("failures_since_ok")))


def straggler_executors(clean: DataFrame, processes: DataFrame, report_time=DEFAULT_REPORT_TIME) -> DataFrame:
    """Every executor's mean timer against the median of its application's other executors.

    Names lose a leading application and executor id, so executors share metrics.
    The median without the executor itself comes from ranks: only values in the middle count."""
    sums = (clean.where((F.col("kind") == "timer") & (F.col("ts") < F.lit(report_time).cast("timestamp")) & F.col("amount").isNotNull())
            .groupBy("source", "name").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("double")).alias("total")))
    executors = (processes.where("role = 'executor' and app_key is not null and executor_id is not null")
                 .select("source", "app_key", "executor_id"))
    metric = shared_metric("name", "app_key", "executor_id")
    means = (join_small(sums, executors, on="source").groupBy("app_key", metric.alias("metric"), "source", "executor_id")
             .agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n") / 1e9).alias("mean_seconds")))
    peers = Window.partitionBy("app_key", "metric")
    ranked = means.withColumns({"rank": F.row_number().over(peers.orderBy("mean_seconds", "source")), "all": F.count(F.lit(1)).over(peers)})

    def other(place):
        """Value at ``place`` among the others: one further on from the executor's own rank."""
        def at(p):
            return F.max(F.when(F.col("rank") == p, F.col("mean_seconds"))).over(peers)
        return F.when(place < F.col("rank"), at(place)).otherwise(at(place + 1))

    low, high = F.floor(F.col("all") / 2), F.floor((F.col("all") - 1) / 2) + 1
    peer = F.when(F.col("all") > 1, (other(low) + other(high)) / 2)
    return (ranked.withColumn("peer_seconds", peer)
            .select("app_key", "metric", "source", "executor_id", "n", "mean_seconds", "peer_seconds",
                    F.when(F.col("peer_seconds") != 0, F.try_divide("mean_seconds", "peer_seconds")).alias("slowdown")))


def timer_regressions(before: DataFrame, after: DataFrame, processes: DataFrame, identity: DataFrame) -> DataFrame:
    """Every timer metric's durations in one period against those in another, over all processes.

    ``slower`` is the chance that a duration from ``after`` exceeds one from ``before``, equal
    ones counting half (the Mann-Whitney statistic as a share): 0.5 means no change.  Names
    lose the ids of known processes, otherwise those that ``identity`` derives from names.

    All values count, but no metric is sorted in one task: equal durations are counted
    first, and running counts are taken within narrow ranges of durations."""
    ids = identity.select("source", removal_text("app_id", "executor_id").alias("derived"))
    known = processes.select("source", "app_key", F.col("executor_id").alias("known_id"), F.lit(True).alias("known"))
    metric = F.when(F.col("known"), shared_metric("name", "app_key", "known_id")).otherwise(strip_name("name", "derived"))
    sides = [rows.where("kind = 'timer' and amount is not null").select("source", "name", "amount", F.lit(i).alias("new"))
             for i, rows in enumerate((before, after))]
    counts = materialize(
        join_small(sides[0].unionByName(sides[1]), ids.join(known, "source", "left"), on="source", how="left")
        .groupBy(metric.alias("metric"), "amount").agg(F.count_if(F.col("new") == 0).alias("old"), F.count_if(F.col("new") == 1).alias("new"))
        .withColumn("range", _narrow_range("amount")))
    ranked = with_running_sums(counts, ["metric"], "range", "amount", {"old": "rank_before", "new": "rank_after"})
    sizes = counts.groupBy("metric").agg(F.sum("old").alias("n_before"), F.sum("new").alias("n_after"))

    def quantile(side, q):
        low, high, weight = quantile_rank_pair(F.col(f"n_{side}"), q)
        below, above = (F.min(F.when(F.col(f"rank_{side}") >= r, F.col("amount"))) for r in (low, high))
        return (below + F.max(weight) * (above - below)) / 1e9

    smaller = F.col("rank_before") - F.col("old") / 2
    slower = F.try_divide(F.sum(F.col("new") * smaller), F.col("n_before").cast("double") * F.col("n_after"))
    return join_small(ranked, sizes, on="metric").groupBy("metric", "n_before", "n_after").agg(
        *[quantile(side, q).alias(f"{name}_{side}") for name, q in (("median", 0.5), ("p95", 0.95)) for side in ("before", "after")],
        slower.alias("slower"))
