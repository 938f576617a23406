"""Process identity and name stripping.

A Spark process registers its metrics as ``<app_id>.<executor_id>.<metric>``.
The sink takes the identity from the first registered name in sort order and
removes ``<app_id>.<executor_id>.`` from every name it publishes, so that all
executors of an application publish alike names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_telemetry.functions.names import IDENTITY_PATTERN, identity_part, removal_text, strip_name
from spark_telemetry.operators.common import join_small


def source_identity(clean: DataFrame, pattern: str = IDENTITY_PATTERN) -> DataFrame:
    """One row per source: its smallest name (binary order) over all clean rows
    and the application and executor ids that name yields, or nulls."""
    first = clean.groupBy("source").agg(F.min("name").alias("first_name"))
    return first.select("source", "first_name",
                        identity_part("first_name", 1, pattern).alias("app_id"),
                        identity_part("first_name", 2, pattern).alias("executor_id"))


def with_stripped(series: DataFrame, identity: DataFrame) -> DataFrame:
    """Add ``remove`` and ``stripped`` to rows carrying ``source`` and ``name``.

    The identity table has one row per process, far fewer than series or
    observations; it is broadcast when its size allows."""
    ids = identity.select("source", removal_text("app_id", "executor_id").alias("remove"))
    joined = join_small(series, ids, on="source", how="left")
    return joined.withColumn("stripped", strip_name("name", "remove"))


def strip_names(clean: DataFrame) -> DataFrame:
    """One row per series with the text removed from its name and the result."""
    series = clean.select("source", "name", "kind").distinct()
    return with_stripped(series, source_identity(clean)).select(
        "source", "name", "kind", "remove", "stripped")
