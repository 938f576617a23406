"""Histories, whole-history quantiles and deliveries."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from spark_telemetry.operators import quantiles
from spark_telemetry.schemas import PROCESSES, SINK_SETTINGS
from spark_telemetry.sources import observations as obs_src
from tests.compare import assert_same_rows
from tests.rows import at, obs


def _hand_rows():
    rows = []
    rng = np.random.default_rng(7)
    for i, t in enumerate(sorted(rng.uniform(0, 230 * 60, 400))):
        rows.append(obs("p:1", "h", "histogram", float(round(t, 3)), seq=i, amount=int(rng.integers(0, 1000))))
        rows.append(obs("p:1", "t", "timer", float(round(t, 3)), seq=i, amount=int(rng.integers(1, 10 ** 9))))
        if i % 3 == 0:
            rows.append(obs("p:1", "m", "meter", float(round(t, 3)), seq=i, amount=int(rng.integers(1, 5))))
        if i % 50 == 0:
            rows.append(obs("p:1", "g", "gauge", float(round(t, 3)), seq=i, gauge=str(i)))
            rows.append(obs("p:1", "c", "counter", float(round(t, 3)), seq=i, amount=int(rng.integers(-3, 9))))
    return rows


def test_exact_quantiles_match_brute_force(spark, sf001):
    clean = obs_src.read_clean(spark, sf001)
    got = quantiles.histogram_full_quantiles(clean).toPandas()
    samples = quantiles.samples_before(clean, "2026-11-03T00:00:00Z").toPandas()
    rows = []
    for (s, n, k), g in samples.groupby(["source", "name", "kind"]):
        xs = np.sort(g["amount"].to_numpy(dtype=float))
        cnt = len(xs)
        row = [s, n, k, cnt, xs[-1], xs[0], xs.mean(), xs.std(ddof=1) if cnt > 1 else 0.0]
        for q in (0.5, 0.75, 0.95, 0.98, 0.99, 0.999):
            p = q * (cnt + 1)
            i = int(np.floor(p))
            row.append(xs[0] if p < 1 else xs[-1] if p >= cnt else xs[i - 1] + (p - i) * (xs[i] - xs[i - 1]))
        rows.append(row)
    expected = pd.DataFrame(rows, columns=got.columns)
    assert_same_rows(got[got["n"] > 0], expected, digits=8)
    empty = got[got["n"] == 0]
    assert len(empty) > 0 and (empty[["max", "min", "median", "p999"]] == 0).all(axis=None)


def test_approx_quantiles_rank_bound(spark, sf001):
    clean = obs_src.read_clean(spark, sf001)
    got = quantiles.approx_quantiles(clean).toPandas().set_index(["source", "name", "kind"])
    samples = quantiles.samples_before(clean, "2026-11-03T00:00:00Z").toPandas()
    assert (got[got["n"] == 0][["min", "max", "median"]] == 0).all(axis=None)
    for key, g in samples.groupby(["source", "name", "kind"]):
        xs = np.sort(g["amount"].to_numpy())
        n = len(xs)
        r = got.loc[key]
        assert (r["n"], r["min"], r["max"]) == (n, xs[0], xs[-1])
        for name, q in (("median", 0.5), ("p75", 0.75), ("p95", 0.95), ("p99", 0.99), ("p999", 0.999)):
            v = r[name]
            assert v in set(xs)
            assert np.sum(xs <= v) >= (q - 0.01) * n and np.sum(xs < v) <= (q + 0.01) * n


def _settings(spark):
    """Applications with a period that cuts days and rate buckets, with one over a day, and with none that works."""
    options = [("a", "period", "7001"), ("a", "prefix", "pre"), ("b", "period", "2"), ("b", "unit", "DAYS"), ("c", "port", "x"), ("d", "period", "1800")]
    sets = spark.createDataFrame([(i, app, option, value, at(0)) for i, (app, option, value) in enumerate(options)], SINK_SETTINGS)
    return spark.createDataFrame([(f"{app}:1", app, "h", "executor", "1", at(0), None) for app in "abcd"], PROCESSES), sets


def _rows_over_days(days, per_day=40):
    rng = np.random.default_rng(3)
    kinds = {"counter": "c", "gauge": "g", "meter": "m", "timer": "t", "histogram": "h"}
    return [obs(f"{app}:1", name, kind, float(round(t, 3)), seq=i, amount=int(rng.integers(1, 99)), gauge=str(i))
            for app in "abcde" for kind, name in kinds.items()
            for i, t in enumerate(sorted(rng.uniform(3600 if app == "e" else -90, 86_400 * days, per_day)))
            if not (app == "d" and 86_400 < t < 2 * 86_400)]
