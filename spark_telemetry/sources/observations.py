"""Landing raw observations: validation, de-duplication and quarantine.

A collector may deliver an update more than once; copies share ``obs_id`` and
are identical, so one row per ``obs_id`` is kept.  A row is clean when source,
name, ts and seq are present, the name has a non-space character, and kind is
exactly one of the five kinds.  Every other row goes to the quarantine with the
first failing check as its reason.

De-duplication hashes whole rows (each carries its unique ``obs_id``), which
spreads evenly whatever the skew of sources or series; every later aggregation
then combines partially on the map side before shuffling by series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_telemetry.functions.times import micros_lit, to_micros, utc_date
from spark_telemetry.schemas import KINDS, OBSERVATIONS
from spark_telemetry.sources.tables import read_table

OBSERVATION_COLUMNS = [f.name for f in OBSERVATIONS.fields]

# Quarantine reasons, in the order the checks are applied.
REASONS = ("null_source", "null_name", "blank_name", "bad_kind", "null_ts", "null_seq")


def rejection_reason() -> Column:
    """The first failing check of a row, or null for a clean row."""
    return (F.when(F.col("source").isNull(), F.lit("null_source"))
            .when(F.col("name").isNull(), F.lit("null_name"))
            .when(~F.col("name").rlike("[^ ]"), F.lit("blank_name"))
            .when(F.col("kind").isNull() | ~F.col("kind").isin(*KINDS), F.lit("bad_kind"))
            .when(F.col("ts").isNull(), F.lit("null_ts"))
            .when(F.col("seq").isNull(), F.lit("null_seq")))


def is_clean() -> Column:
    """True for a valid row and false otherwise (never null, so every row lands
    in exactly one of the clean table and the quarantine)."""
    return F.coalesce(
        F.col("source").isNotNull() & F.col("name").isNotNull()
        & F.col("name").rlike("[^ ]") & F.col("kind").isin(*KINDS)
        & F.col("ts").isNotNull() & F.col("seq").isNotNull(),
        F.lit(False))


def deduplicate(raw: DataFrame) -> DataFrame:
    """One row per obs_id.

    Copies of an update are identical rows, so a full-row ``distinct`` keeps
    exactly one per ``obs_id``.  Unlike a keyed drop of duplicates it compiles
    to a hash aggregate (no sort of all rows) and, since every column is a
    grouping key, later filters on ts or kind are pushed below it into the
    parquet scan."""
    return raw.distinct()


# Columns every clean-row projection keeps: the update's id and what validity reads.
KEY_COLUMNS = ("obs_id", "source", "name", "kind", "ts", "seq")


def clean_rows(raw: DataFrame, columns=None) -> DataFrame:
    """Valid observations, one per obs_id.

    The validity filter runs before the de-duplication shuffle so rejected rows
    never cross the network; copies of an update are identical, so a copy is
    clean exactly when the original is.  With ``columns``, only those columns
    (plus ``obs_id`` and the validity columns) are read and de-duplicated,
    which is equivalent because copies agree on every column.
    """
    valid = raw.where(is_clean())
    if columns is not None:
        keep = list(KEY_COLUMNS) + [c for c in columns if c not in KEY_COLUMNS]
        valid = valid.select(*keep)
    return deduplicate(valid)


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Rejected observations, one per obs_id, with the first failing check."""
    return deduplicate(raw.where(~is_clean())).withColumn("reason", rejection_reason())


def read_clean(spark: SparkSession, base: str, columns=None) -> DataFrame:
    """Clean observations from the raw table under ``base``; ``columns`` limits
    what is read to those columns plus the key and validity columns."""
    return clean_rows(read_table(spark, base, "observations"), columns)


def land_observations(raw: DataFrame, clean_path: str, quarantine_path: str) -> dict:
    """Write the clean table partitioned by UTC date of ``ts`` and the quarantine.

    Both writes replace the target folders with a result computed from the whole
    input, so rerunning on the same input changes nothing.
    """
    clean = clean_rows(raw).withColumn("date", utc_date("ts"))
    (clean.write.mode("overwrite").partitionBy("date").parquet(clean_path))
    quarantined_rows(raw).write.mode("overwrite").parquet(quarantine_path)
    return {"clean": clean_path, "quarantine": quarantine_path}


def land_clean(raw: DataFrame, clean_path: str) -> DataFrame:
    """Write the clean rows (partitioned by UTC date of ``ts``) and read them
    back.  Reports that pass over the rows several times read this copy: the
    de-duplication shuffle runs once, and every pass still gets its filters
    and columns pushed into the parquet scan and its dates pruned."""
    clean_rows(raw).withColumn("date", utc_date("ts")).write.mode("overwrite")\
        .partitionBy("date").parquet(clean_path)
    return read_landed(raw.sparkSession, clean_path)


def read_landed(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean table written by :func:`land_observations`."""
    return spark.read.parquet(clean_path)


def scan_metrics(observations: DataFrame, start, end, kinds=KINDS,
                 columns=("obs_id", "source", "name", "kind", "ts", "seq", "amount")) -> DataFrame:
    """Clean observations of the chosen kinds with start <= ts < end.

    On a landed table partitioned by ``date`` the range also prunes whole date
    folders; the kind and ts predicates are pushed into the parquet scan.
    """
    lo, hi = to_micros(start), to_micros(end)
    df = observations.where(F.col("kind").isin(*kinds) & (F.col("ts") >= micros_lit(lo))
                            & (F.col("ts") < micros_lit(hi)))
    if "date" in observations.columns:
        first_day = dt.date(1970, 1, 1) + dt.timedelta(days=lo // 86_400_000_000)
        last_day = dt.date(1970, 1, 1) + dt.timedelta(days=hi // 86_400_000_000)
        df = df.where((F.col("date") >= F.lit(first_day)) & (F.col("date") <= F.lit(last_day)))
    return df.select(*columns)
