"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spark_telemetry.session import work_path


def materialize(df: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder and cut the lineage, so a
    lost executor does not force recomputing the inputs and later actions see
    exactly the same rows."""
    return df.checkpoint(eager=True)


def landed(df: DataFrame) -> DataFrame:
    """Write the rows as parquet under the shared checkpoint folder and read them back.

    Later passes read only the columns they need.  Their size is known before a query
    is planned, so a small lookup table is broadcast and the other side isn't shuffled."""
    path = work_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *keys) -> DataFrame:
    """Deal the rows out by ``keys`` over all shuffle partitions, for steps that make many
    rows of each: adaptive execution would join partitions by the size of what goes in."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a lookup table that is usually small (one row per process or per
    series) without forcing a broadcast.

    Adaptive execution measures the lookup side once it is computed and turns
    the join into a broadcast only when the measured size is under
    ``spark.sql.adaptive.autoBroadcastJoinThreshold``; beyond it the join stays
    a shuffle join whose skewed partitions are split.  No size is guessed."""
    return big.join(small, on=on, how=how)


def latest_n(df: DataFrame, keys, order, n: int, grain_micros: int = 60_000_000,
             ts: str = "ts") -> DataFrame:
    """The last ``n`` rows of every group by ``order`` (ascending order; the
    last rows are the greatest).

    A hot group may hold a large share of all rows, so the rows are not sent to
    one task whole.  First, per group and time grain (a minute by default) the
    rows are counted with a map-side combined aggregate.  From these small
    counts the earliest grain that can still hold one of the last ``n`` rows is
    found, and only rows from that grain on are ranked.  Each group then ranks
    at most ``n`` rows plus one grain's worth.
    """
    keys = list(keys)
    grain = F.floor(F.unix_micros(F.col(ts)) / F.lit(grain_micros)).cast("long")
    counts = df.groupBy(*keys, grain.alias("_grain")).agg(F.count(F.lit(1)).alias("_cnt"))
    newest_first = Window.partitionBy(*keys).orderBy(F.col("_grain").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cutoff = (counts.withColumn("_newer", F.sum("_cnt").over(newest_first) - F.col("_cnt"))
              .where(F.col("_newer") < n)
              .groupBy(*keys).agg(F.min("_grain").alias("_from_grain")))
    recent = (join_small(df.withColumn("_grain", grain), cutoff, on=keys)
              .where(F.col("_grain") >= F.col("_from_grain"))
              .drop("_grain", "_from_grain"))
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return recent.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def with_next(df: DataFrame, keys, block: str, order: str, name: str) -> DataFrame:
    """Add ``name``: the next greater ``order`` within the row's group, null for the last row.

    ``block`` is a column that never falls as ``order`` rises.  Rows are lined up within
    their block only and a block's last row looks up the first of the next block, so a
    group that holds a large share of all rows is spread over many tasks.  Keys aren't
    null and no ``order`` repeats within a group."""
    firsts = df.groupBy(*keys, block).agg(F.min(order).alias("_first"))
    later = firsts.select(*keys, block, F.lead("_first").over(Window.partitionBy(*keys).orderBy(block)).alias("_later"))
    following = F.lead(order).over(Window.partitionBy(*keys, block).orderBy(order))
    return (join_small(df, later, on=[*keys, block])
            .withColumn(name, F.coalesce(following, F.col("_later"))).drop("_later"))


def with_running_sums(df: DataFrame, keys, block: str, order: str, sums: dict) -> DataFrame:
    """Add, for every column in ``sums``, its sum over the group's rows up to and with this one
    by ``order``, under the name that ``sums`` gives.

    Blocks are those of :func:`with_next`: each block's sum is taken first, and rows add up
    within their block only, on top of what the earlier blocks hold."""
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    held = df.groupBy(*keys, block).agg(*[F.sum(c).alias(f"_{c}") for c in sums])
    carried = held.select(*keys, block, *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in sums])
    upto = Window.partitionBy(*keys, block).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (join_small(df, carried, on=[*keys, block])
            .withColumns({name: F.col(f"_{c}") + F.sum(c).over(upto) for c, name in sums.items()})
            .drop(*[f"_{c}" for c in sums]))
