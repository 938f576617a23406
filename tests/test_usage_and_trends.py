"""Peak usage, timer comparison, tag timelines and unusual values against plain Python.

All rows are made up for the tests.
"""

from __future__ import annotations

import random
import statistics
from collections import defaultdict

import pytest

from spark_telemetry.operators.identity import source_identity
from spark_telemetry.plans.health import timer_regressions
from spark_telemetry.plans.rollups import app_peak_usage
from spark_telemetry.schemas import TABLES
from tests.rows import at, frame, obs

HOUR = 3600


def _processes(spark, rows):
    return spark.createDataFrame([(s, app, "h", "executor", executor, at(0), stopped) for s, app, executor, stopped in rows],
                                 TABLES["processes"])


def test_peak_is_taken_at_one_moment(spark):
    rows = [obs("a", "app.1.heap", "gauge", 10, gauge="5"), obs("a", "app.1.heap", "gauge", 20, gauge="1"),
            obs("b", "heap", "gauge", 20, gauge="7")]
    found, = app_peak_usage(frame(spark, rows), _processes(spark, [("a", "app", "1", None), ("b", "app", "2", None)])).collect()
    assert tuple(found)[:5] == ("app", "heap", 2, 7.0, 8.0)
    assert found.peak_ts.timestamp() == at(20).timestamp()


def test_peak_usage_equals_a_walk_through_all_moments(spark):
    rng = random.Random(5)
    texts = ["null", None, "[]", '"12"', "NaN", "-3", "0", "2.5"] + [str(i) for i in range(1, 12)]
    rows = [obs(s, f"{p}{m}", "gauge", rng.choice([rng.randrange(0, 5 * HOUR), HOUR, 2 * HOUR]), seq=rng.randrange(3), gauge=rng.choice(texts))
            for s, p in (("a", "app.1."), ("b", "app.2."), ("c", "app.2."), ("d", ""), ("gone", "")) for m in ("heap", "cpu") for _ in range(60)]
    rows += rng.sample(rows, 40)
    stops = {"a": None, "b": at(3 * HOUR), "c": at(HOUR + 1), "d": at(-1)}
    processes = [("a", "app", "1", None), ("b", "app", "2", stops["b"]), ("c", "app", "3", stops["c"]), ("d", "app", None, stops["d"]),
                 ("daemon", None, None, None)]

    def number(text):
        return float(text) if text and text.lstrip("-").replace(".", "").isdigit() else None

    prefix = {"a": "app.1.", "b": "app.2.", "c": "app.3.", "d": "?"}
    last = {}
    for r in sorted(set(rows), key=lambda r: (r[4], r[5], r[0])):
        if r[1] in stops:
            last[r[1], r[2], r[4]] = number(r[7])
    moments = sorted({t for _, _, t in last} | {t for t in stops.values() if t})
    totals, singles, sources = defaultdict(dict), defaultdict(list), defaultdict(set)
    for moment in moments:
        held = {}
        for (source, name, t), value in sorted(last.items(), key=lambda item: item[0][2]):
            if t <= moment:
                held[source, name] = value
        for (source, name), value in held.items():
            if value is not None and not (stops[source] and stops[source] <= moment):
                metric = name.removeprefix(prefix[source])
                totals[metric][moment] = totals[metric].get(moment, 0) + value
                singles[metric].append(value)
                sources[metric].add(source)

    found = {r.metric: r for r in app_peak_usage(frame(spark, rows), _processes(spark, processes)).collect()}
    assert found.keys() == totals.keys() and "app.2.heap" in found
    for metric, r in found.items():
        assert (r.n_sources, r.max_single) == (len(sources[metric]), max(singles[metric]))
        assert r.peak == pytest.approx(max(totals[metric].values()))
        assert totals[metric][max(t for t in moments if t.timestamp() <= r.peak_ts.timestamp())] == pytest.approx(r.peak)


def _timers(rows):
    return [obs(source, name, "timer", i, amount=amount) for i, (source, name, amount) in enumerate(rows)]


def test_timers_compare_all_pairs_of_durations(spark):
    rng = random.Random(7)
    before = [("a", "app.1.slow", 10), ("b", "app.2.slow", 20)] + [("a", "same", rng.choice([0, -4, 1, 5, 10**9, 10**9 + 1, 10**12])) for _ in range(80)]
    after = [("a", "app.1.slow", 20), ("b", "app.2.slow", 30)] + [("b", "same", rng.choice([0, 1, 7, 10**9, 10**12])) for _ in range(50)]
    before += [("x", "application-1-2.7.old", 5), ("a", "registered", None)]
    after += [("b", "new", 9)]
    old, new = frame(spark, _timers(before)), frame(spark, _timers(after))
    processes = _processes(spark, [("a", "app", "1", None), ("b", "app", "2", None)])
    found = {r.metric: r for r in timer_regressions(old, new, processes, source_identity(old.union(new))).collect()}
    assert found.keys() == {"slow", "same", "old", "new"}
    assert found["slow"].slower == 0.875
    assert (found["old"].n_after, found["old"].median_after, found["old"].slower, found["new"].n_before) == (0, None, None, 0)
    a, b = ([v for _, name, v in rows if name == "same"] for rows in (before, after))
    same = found["same"]
    assert (same.n_before, same.n_after) == (80, 50)
    assert same.slower == pytest.approx(sum((y > x) + (y == x) / 2 for x in a for y in b) / 4000)
    assert same.median_before == pytest.approx(statistics.median(a) / 1e9)
    assert same.p95_after == pytest.approx(statistics.quantiles(b, n=20)[-1] / 1e9)
    back = {r.metric: r.slower for r in timer_regressions(new, old, processes, source_identity(old.union(new))).collect()}
    assert back["same"] == pytest.approx(1 - same.slower)


@pytest.fixture(scope="module")
def received(spark):
    rng = random.Random(9)
    start = int(at(0).timestamp())
    rows = [(i, rng.randrange(3), rng.choice("st"), "e", rng.choice("mn"), tags, start + rng.choice([60 * rng.randrange(-9, 90), rng.randrange(5000)]),
             rng.choice([60, 60, 300, 90, 0, 2**31 - 1]), rng.choice([None, 1.0, 4.0, 9.5, 1e9]), rng.choice(["GAUGE", "GAUGE", "COUNTER"]))
            for tags in (None, "", "a=1", "a=1,b", "b,a=2,,a=1") for i in range(120)]
    rows += [(9000, 0, "s", "e", "m", "a=1", 2**62, 60, 1.0, "GAUGE"), (9001, 0, "s", "e", "m", "a=1", -2**62, 60, 1.0, "GAUGE")]
    return spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(rows)],
                                 "body_id long, point_no int, sender string, endpoint string, metric string, tags string, "
                                 "timestamp long, step int, value double, counterType string")
