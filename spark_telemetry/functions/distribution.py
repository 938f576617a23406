"""Distribution statistics of a bounded sample.

Quantiles use definition 6 of Hyndman and Fan (1996), the one a uniform
reservoir snapshot reports: for a sorted sample x[1..n] and quantile q, with
p = q(n+1) and i = floor(p), the result is x[1] if p < 1, x[n] if p >= n and
otherwise x[i] + (p - i)(x[i+1] - x[i]).  An empty sample gives 0.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Quantiles a snapshot publishes, by field name.
QUANTILES = (("median", 0.5), ("p75", 0.75), ("p95", 0.95), ("p98", 0.98),
             ("p99", 0.99), ("p999", 0.999))

DISTRIBUTION_FIELDS = ("max", "min", "mean", "stddev") + tuple(n for n, _ in QUANTILES)


def quantile_sql(xs: str, q: float) -> str:
    """SQL text of quantile q of the ascending array expression ``xs``."""
    n = f"size({xs})"
    p = f"({q!r}D * CAST({n} + 1 AS DOUBLE))"
    i = f"CAST(floor({p}) AS INT)"
    lo = f"CAST(element_at({xs}, greatest({i}, 1)) AS DOUBLE)"
    hi = f"CAST(element_at({xs}, least({i} + 1, greatest({n}, 1))) AS DOUBLE)"
    return (f"CASE WHEN {n} = 0 THEN 0D "
            f"WHEN {p} < 1 THEN CAST(element_at({xs}, 1) AS DOUBLE) "
            f"WHEN {p} >= {n} THEN CAST(element_at({xs}, {n}) AS DOUBLE) "
            f"ELSE {lo} + ({p} - {i}) * ({hi} - {lo}) END")


def quantile_of_sorted(xs, q: float) -> Column:
    """Quantile q of an ascending array of numbers (definition 6); ``xs`` is a
    column name (built as one SQL expression) or a Column."""
    if isinstance(xs, str):
        return F.expr(quantile_sql(xs, q))
    n = F.size(xs)
    p = F.lit(q) * (n + F.lit(1)).cast("double")
    i = F.floor(p).cast("int")
    lo = F.element_at(xs, F.greatest(i, F.lit(1))).cast("double")
    hi = F.element_at(xs, F.least(i + F.lit(1), F.greatest(n, F.lit(1)))).cast("double")
    return (F.when(n == 0, F.lit(0.0))
            .when(p < 1, F.element_at(xs, 1).cast("double"))
            .when(p >= n, F.element_at(xs, n).cast("double"))
            .otherwise(lo + (p - i) * (hi - lo)))


def quantile_rank_pair(n: Column, q: float):
    """For a sample of n values, the 1-based ranks (lo, hi) and weight w such that
    the quantile is x[lo] + w (x[hi] - x[lo])."""
    p = F.lit(q) * (n + F.lit(1)).cast("double")
    i = F.floor(p).cast("long")
    lo = F.when(p < 1, F.lit(1)).when(p >= n, n).otherwise(i)
    hi = F.when(p < 1, F.lit(1)).when(p >= n, n).otherwise(i + 1)
    w = F.when((p < 1) | (p >= n), F.lit(0.0)).otherwise(p - i)
    return lo, hi, w


def sample_aggregates(value: str = "amount") -> list[Column]:
    """Aggregates over the sample rows of one series; pair with
    :func:`distribution_columns` on the result."""
    v = F.col(value)
    return [
        F.count(v).alias("_n"),
        F.max(v).cast("double").alias("_max"),
        F.min(v).cast("double").alias("_min"),
        F.avg(v).alias("_mean"),
        F.stddev_samp(v).alias("_sd"),
        F.sort_array(F.collect_list(v)).alias("_xs"),
    ]


def distribution_columns(scale: float = 1.0) -> list[Column]:
    """The ten distribution fields from :func:`sample_aggregates`, divided by scale.
    An empty sample gives 0 in every field.  Each field is one SQL expression."""
    xs = "coalesce(_xs, CAST(array() AS ARRAY<BIGINT>))"
    cols = {"max": "_max", "min": "_min", "mean": "_mean",
            "stddev": "CASE WHEN _n <= 1 THEN 0D ELSE _sd END"}
    for name, q in QUANTILES:
        cols[name] = quantile_sql(xs, q)
    divide = "" if scale == 1.0 else f" / {float(scale)!r}D"
    return [F.expr(f"CAST((CASE WHEN coalesce(_n, 0) = 0 THEN 0D ELSE {cols[name]} END){divide} AS DOUBLE)")
            .alias(name) for name in DISTRIBUTION_FIELDS]


WINDOWS_AT_ONCE = 64


def latest_statistics(values, ends, last_n: int | None = None) -> np.ndarray:
    """The ten distribution fields of the latest ``last_n`` of ``values[:e]``, one row for
    every ``e`` of the ascending ``ends``; an empty sample gives zeros.  Windows are sorted
    many at a time, and those that end alike only once."""
    values = np.asarray(values, dtype=np.float64)
    distinct, which = np.unique(np.asarray(ends, dtype=np.int64), return_inverse=True)
    sizes = distinct if last_n is None else np.minimum(distinct, last_n)
    out = np.zeros((len(distinct), len(DISTRIBUTION_FIELDS)))
    for i in range(int(np.searchsorted(distinct, 1)), len(distinct), WINDOWS_AT_ONCE):
        n = sizes[i:i + WINDOWS_AT_ONCE]
        place, row = np.arange(n[-1]), np.arange(len(n))
        held = place < n[:, None]
        first = distinct[i:i + WINDOWS_AT_ONCE] - n
        xs = np.where(held, values[np.minimum(first[:, None] + place, len(values) - 1)], np.inf)
        xs.sort(axis=1)
        mean = np.where(held, xs, 0.0).sum(axis=1) / n
        apart = np.where(held, xs - mean[:, None], 0.0)
        fields = [xs[row, n - 1], xs[:, 0], mean, np.sqrt((apart * apart).sum(axis=1) / np.maximum(n - 1, 1))]
        for _, q in QUANTILES:
            p = q * (n + 1)
            k = np.floor(p).astype(np.int64)
            low, high = xs[row, np.clip(k - 1, 0, n - 1)], xs[row, np.clip(k, 0, n - 1)]
            fields.append(low + (p - k) * (high - low))
        out[i:i + WINDOWS_AT_ONCE] = np.column_stack(fields)
    return out[which]


def sample_statistics(values) -> list[float]:
    """The ten distribution fields of a sample held in task memory (numpy),
    in the order of ``DISTRIBUTION_FIELDS``; an empty sample gives zeros.
    Used by the per-series scans that slide a bounded reservoir."""
    n = len(values)
    if n == 0:
        return [0.0] * len(DISTRIBUTION_FIELDS)
    xs = np.sort(np.asarray(values, dtype=np.float64))
    out = [float(xs[-1]), float(xs[0]), float(xs.mean()), float(np.std(xs, ddof=1)) if n > 1 else 0.0]
    for _, q in QUANTILES:
        p = q * (n + 1)
        i = math.floor(p)
        if p < 1:
            out.append(float(xs[0]))
        elif p >= n:
            out.append(float(xs[-1]))
        else:
            out.append(float(xs[i - 1]) + (p - i) * (float(xs[i]) - float(xs[i - 1])))
    return out
