"""Exponentially weighted moving rates in closed form.

A meter ticks every 5 seconds from its start.  With d = exp(-5 / (60 M)) for an
M-minute rate, K = floor((T - start) / 5) complete buckets and n[j] marks in
bucket j, the rate at T is

    d^(K-1) n[0] / 5 + sum_{1 <= j < K} (1 - d) d^(K-1-j) n[j] / 5     (0 if K = 0).

Because the start is a multiple of 5 s, the exponent K-1-j equals
floor(T/5) - 1 - b for the absolute bucket b = floor(ts / 5), so the weight of
a bucket depends only on the report time and can be summed by a plain
aggregate.  The first bucket's extra weight is d^K n[0] / 5.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_MICROS = 5_000_000
TICK_SECONDS = 5.0
# The three moving-rate windows in minutes.
RATE_WINDOWS = (("m1", 1), ("m5", 5), ("m15", 15))


def decay(minutes: int) -> float:
    return math.exp(-TICK_SECONDS / (60.0 * minutes))


def bucket_of(ts_col) -> Column:
    """Absolute 5 s bucket number of a timestamp."""
    return F.floor(F.unix_micros(F.col(ts_col) if isinstance(ts_col, str) else ts_col)
                   / F.lit(BUCKET_MICROS)).cast("long")


def decayed_sums(added, buckets, log_decay: float, before: float = 0.0, before_bucket: int | None = None) -> np.ndarray:
    """At each of the ascending ``buckets``, everything ``added`` so far, decayed since it was
    added; ``before`` stands at ``before_bucket`` already.

    Sums are taken over stretches short enough that no weight leaves a double's range."""
    added, buckets = np.asarray(added, dtype=np.float64), np.asarray(buckets, dtype=np.int64)
    out, start = np.zeros(len(added)), 0
    at = buckets[:1] if before_bucket is None else before_bucket
    while start < len(added):
        held = before * math.exp(float(buckets[start] - at) * log_decay if before else 0.0) + added[start]
        stop = int(np.searchsorted(buckets, buckets[start] + 400.0 / -log_decay, side="right"))
        left = np.exp((buckets[start:stop] - buckets[start]) * log_decay)
        sums = added[start:stop] / left
        sums[0] = held
        out[start:stop] = left * np.cumsum(sums)
        before, at, start = float(out[stop - 1]), buckets[stop - 1], stop
    return out


def report_bucket(report_micros: int) -> int:
    return report_micros // BUCKET_MICROS


def bucket_weight(bucket: Column, report_bucket_col: Column, minutes: int) -> Column:
    """(1 - d) d^(R-1-b) / 5 for complete buckets b < R, else 0."""
    d = decay(minutes)
    age = (report_bucket_col - F.lit(1) - bucket).cast("double")
    return F.when(bucket < report_bucket_col,
                  F.lit((1.0 - d) / TICK_SECONDS) * F.exp(age * F.lit(math.log(d))))\
            .otherwise(F.lit(0.0))


def first_bucket_term(start_bucket: Column, first_marks: Column, report_bucket_col: Column,
                      minutes: int) -> Column:
    """d^K n[0] / 5 when at least one bucket is complete, else 0."""
    d = decay(minutes)
    k = (report_bucket_col - start_bucket).cast("double")
    return F.when(k >= 1, F.exp(k * F.lit(math.log(d))) * first_marks.cast("double")
                  / F.lit(TICK_SECONDS)).otherwise(F.lit(0.0))
