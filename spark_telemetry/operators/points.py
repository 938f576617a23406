"""From snapshots to points.

Every snapshot becomes one or more seven-field points: a gauge gives
``<name>.value`` (unless its latest value is an empty JSON array), a counter
``<name>.count``, a histogram 11 fields, a meter 5 and a timer 15.  Names are
stripped and prefixed, the endpoint is the first segment of the qualified value
name, every point of a report shares one whole-second timestamp and step, and
only gauge and counter points carry the constant tags unless ``tag_all``.
Identical points from different series are all kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_telemetry.functions.distribution import DISTRIBUTION_FIELDS
from spark_telemetry.functions.json_values import is_empty_array_sql, json_number_sql, json_text_sql
from spark_telemetry.functions.names import endpoint_of, qualify, strip_name
from spark_telemetry.functions.times import DEFAULT_REPORT_TIME, to_micros
from spark_telemetry.operators.identity import source_identity, with_stripped
from spark_telemetry.operators.stats import DEFAULT_LAST_N, series_snapshots
from spark_telemetry.schemas import POINT_COLUMNS

RATE_FIELDS = ("mean_rate", "m1", "m5", "m15")

# Statistic fields published for each kind, in publishing order.
FIELDS_BY_KIND = {
    "gauge": ("value",),
    "counter": ("count",),
    "histogram": ("count",) + DISTRIBUTION_FIELDS,
    "meter": ("count",) + RATE_FIELDS,
    "timer": ("count",) + RATE_FIELDS + DISTRIBUTION_FIELDS,
}


def _by_kind(of) -> str:
    return f"CASE kind {' '.join(f'WHEN {k!r} THEN array({of(k)})' for k in FIELDS_BY_KIND)} END"


def _values_sql() -> str:
    """SQL text: a snapshot's published values in publishing order, null for a gauge that is an empty array."""
    gauge = f"CASE WHEN NOT {is_empty_array_sql('gauge_json')} THEN array({json_number_sql('gauge_json')}) END"
    numbers = _by_kind(lambda k: ", ".join(f"CAST(`{f}` AS DOUBLE)" for f in FIELDS_BY_KIND[k] if f != "value"))
    return f"CASE WHEN kind = 'gauge' THEN {gauge} ELSE {numbers} END"


def flatten(snapshots: DataFrame) -> DataFrame:
    """One row per published statistic: the snapshot's other columns plus
    ``field``, ``value`` and ``value_json``.  Gauges whose latest value is an
    empty JSON array give no row.  No shuffle: a generator over each row, which makes
    numbers only, so that the code for it stays small; texts follow row by row."""
    keep = [c for c in snapshots.columns if c not in ("gauge_json", "count", "value")
            and c not in RATE_FIELDS + DISTRIBUTION_FIELDS]
    rows = snapshots.select(*keep, "gauge_json", "count", F.posexplode(F.expr(_values_sql())).alias("_at", "value"))
    names = _by_kind(lambda k: ", ".join(map(repr, FIELDS_BY_KIND[k])))
    text = (f"CASE WHEN kind = 'gauge' THEN {json_text_sql('gauge_json')} WHEN _at = 0 THEN CAST(`count` AS STRING) "
            "ELSE CAST(value AS STRING) END")
    return rows.select(*keep, F.expr(f"({names})[_at]").alias("field"), "value", F.expr(text).alias("value_json"))


def name_points(flat: DataFrame, report_time=None, tag_all: bool = False, keep=()) -> DataFrame:
    """Name, stamp and tag flattened statistics; columns in ``keep`` stay beside the points.

    ``flat`` carries per row ``source, kind, stripped, field, value, value_json``
    and the naming columns ``prefix``, ``tags`` and ``step``.  Without a
    ``report_time`` each row is stamped with its own ``report_ts``.
    """
    if report_time is None:
        seconds = F.floor(F.unix_micros("report_ts") / F.lit(1_000_000))
    else:
        seconds = F.lit(to_micros(report_time) // 1_000_000)
    tagged = F.lit(True) if tag_all else F.col("kind").isin("gauge", "counter")
    return flat.select(
        "source",
        endpoint_of(qualify("prefix", "stripped", F.lit("value"))).alias("endpoint"),
        qualify("prefix", "stripped", "field").alias("metric"),
        seconds.cast("long").alias("timestamp"),
        F.col("step").cast("int").alias("step"),
        "value", "value_json",
        F.lit("GAUGE").alias("counterType"),
        F.when(tagged, F.coalesce(F.col("tags"), F.lit(""))).otherwise(F.lit("")).alias("tags"), *keep)


def convert_units(snapshots: DataFrame, rate_unit: str = "SECONDS",
                  duration_unit: str = "SECONDS") -> DataFrame:
    """Snapshots with rates per ``rate_unit`` and timer durations (given in
    seconds) in ``duration_unit``; counts are untouched."""
    from spark_telemetry.functions.times import NANOS_PER_UNIT, SECONDS_PER_RATE_UNIT, unit_name
    rate_factor = float(SECONDS_PER_RATE_UNIT[unit_name(rate_unit, SECONDS_PER_RATE_UNIT)])
    seconds_per_duration = NANOS_PER_UNIT[unit_name(duration_unit, NANOS_PER_UNIT)] / 1e9
    changes = {}
    if rate_factor != 1.0:
        changes.update({c: F.col(c) * F.lit(rate_factor) for c in RATE_FIELDS})
    if seconds_per_duration != 1.0:
        timer = F.col("kind") == "timer"
        changes.update({c: F.when(timer, F.col(c) / F.lit(seconds_per_duration)).otherwise(F.col(c))
                        for c in DISTRIBUTION_FIELDS})
    return snapshots.withColumns(changes) if changes else snapshots


def report_points(clean: DataFrame, report_time=DEFAULT_REPORT_TIME, *, prefix: str = "",
                  tags: str = "", step: int = 60, tag_all: bool = False, where: Column | None = None,
                  last_n: int | None = DEFAULT_LAST_N, identity: DataFrame | None = None,
                  naming: DataFrame | None = None, remove: str | None = None,
                  rate_unit: str = "SECONDS", duration_unit: str = "SECONDS") -> DataFrame:
    """All points of every series at ``report_time`` (the full report).

    ``where`` is a caller's predicate on the registered ``name`` and ``kind``,
    applied before aggregation; the identity used for stripping still comes from
    all names of a source, unless ``remove`` gives the text to strip from every
    name.  ``naming`` optionally gives per-source ``prefix``, ``tags`` and
    ``step`` (sources missing from it produce no points).  Rates are per
    ``rate_unit`` and timer durations in ``duration_unit``.
    """
    rows = clean if where is None else clean.where(where)
    snaps = convert_units(series_snapshots(rows, report_time, last_n), rate_unit, duration_unit)
    # names are settled per series, before each becomes up to 15 points
    if remove is not None:
        snaps = snaps.withColumn("remove", F.lit(remove)).withColumn("stripped", strip_name("name", "remove"))
    else:
        identity = identity if identity is not None else source_identity(clean)
        snaps = with_stripped(snaps, identity)
    if naming is None:
        snaps = snaps.select("*", F.lit(prefix).alias("prefix"), F.lit(tags).alias("tags"),
                             F.lit(step).alias("step"))
    else:
        snaps = snaps.join(naming.select("source", "prefix", "tags", "step"), on="source")
    return name_points(flatten(snaps), report_time, tag_all).select(*POINT_COLUMNS)


def make_points(df: DataFrame, *, metric, value=None, value_json=None, endpoint=None,
                timestamp=None, step=None, counter_type=None, tags=None,
                keep=("source",)) -> DataFrame:
    """Project any table into points, filling the point defaults: null endpoint,
    value and timestamp, step 0, counterType GAUGE, empty tags.  Arguments are
    column names or Columns."""
    def c(x, default):
        if x is None:
            return default
        return F.col(x) if isinstance(x, str) else x
    value_c = c(value, F.lit(None))
    vj = c(value_json, value_c.cast("string"))
    return df.select(
        *keep,
        c(endpoint, F.lit(None)).cast("string").alias("endpoint"),
        c(metric, F.lit(None)).cast("string").alias("metric"),
        c(timestamp, F.lit(None)).cast("long").alias("timestamp"),
        c(step, F.lit(0)).cast("int").alias("step"),
        value_c.cast("double").alias("value"),
        vj.cast("string").alias("value_json"),
        c(counter_type, F.lit("GAUGE")).cast("string").alias("counterType"),
        c(tags, F.lit("")).cast("string").alias("tags"))
