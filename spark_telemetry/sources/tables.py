"""Reading the landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_telemetry.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` (one of observations, processes, sink_settings,
    pushed_bodies, deliveries) stored as parquet under folder ``base``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))
