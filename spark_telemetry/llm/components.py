"""Connected components of a link table too large for one machine.

Alternates two star operations (Kiveris et al., "Connected Components in
MapReduce and Beyond"): every node hands its larger, then its smaller,
neighbours to the smallest node it knows.  Both are a map-side combined minimum
and a join, so a hub with very many links is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_telemetry.operators.common import materialize


def _point_to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """One star step over links (a, b) with a > b."""
    both = links.select("a", "b")
    if larger:
        both = both.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m"))
    smallest = smallest.select("a", F.least("a", "m").alias("m"))
    joined = both.join(smallest, "a")
    if larger:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
            F.struct(F.col("a"), F.col("m").alias("b")))).alias("link")).select("link.*")
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two columns of node numbers in any order; self-links, repeats
    and nulls are ignored.  Returns (node, root) for every node that is not
    itself the root of its component.  Each pass is written to the checkpoint
    folder, so a lost executor repeats one pass at most.
    """
    one, two = links.columns[:2]
    current = materialize(
        links.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b"))
        .where(F.col(one).isNotNull() & F.col(two).isNotNull() & (F.col(one) != F.col(two))).distinct())
    state = None
    while True:
        reached = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if reached == state or not reached[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = reached
        current = materialize(_point_to_smallest(_point_to_smallest(current, larger=True), larger=False))
