"""Golden values for the distribution and rate formulas and unit conversion."""

from __future__ import annotations

import pytest

from spark_telemetry.operators import stats
from tests.rows import frame, iso, obs

DIST_CASES = {
    # sample: (min, max, mean, stddev, median, p75, p95, p98, p99, p999)
    "empty": ([], (0, 0, 0, 0, 0, 0, 0, 0, 0, 0)),
    "single": ([7], (7, 7, 7, 0, 7, 7, 7, 7, 7, 7)),
    "one_to_five": ([1, 2, 3, 4, 5], (1, 5, 3, 1.581139, 3, 4.5, 5, 5, 5, 5)),
    "tens": ([10, 20, 30, 40], (10, 40, 25, 12.909944, 25, 37.5, 40, 40, 40, 40)),
    "hundred": (list(range(1, 101)), (1, 100, 50.5, 29.011492, 50.5, 75.75, 95.95, 98.98, 99.99, 100)),
}


def test_distribution_definition(spark):
    rows = []
    for name, (sample, _) in DIST_CASES.items():
        rows.append(obs("p:1", name, "histogram", 0, amount=None))  # registers the series
        for i, v in enumerate(sample):
            rows.append(obs("p:1", name, "histogram", 1 + i, seq=i, amount=v))
    got = {r["name"]: r for r in stats.histogram_summary(frame(spark, rows), iso(1000)).collect()}
    for name, (sample, expected) in DIST_CASES.items():
        r = got[name]
        assert r["count"] == len(sample)
        fields = ("min", "max", "mean", "stddev", "median", "p75", "p95", "p98", "p99", "p999")
        for f, e in zip(fields, expected):
            assert r[f] == pytest.approx(e, abs=1e-6), (name, f)


def test_reservoir_keeps_latest_samples(spark):
    rows = [obs("p:1", "h", "histogram", i, seq=i, amount=1000 + i) for i in range(30)]
    got = stats.histogram_summary(frame(spark, rows), iso(100), last_n=4).first()
    assert got["count"] == 30
    assert (got["min"], got["max"]) == (1026, 1029)


RATE_CASES = [
    # marks at seconds, report at, count, mean_rate, m1, m5, m15
    ([], 60, 0, 0.0, 0.0, 0.0, 0.0),
    ([1, 2, 3], 4, 3, 0.75, 0.0, 0.0, 0.0),
    ([1, 2, 3], 6, 3, 0.5, 0.6, 0.6, 0.6),
    ([1, 2, 3], 66, 3, 0.045455, 0.220728, 0.491238, 0.561304),
    ([1, 5.5], 11, 2, 0.181818, 0.2, 0.2, 0.2),
    ([1, 2, 3, 57], 60.5, 4, 0.066116, 0.255901, 0.502800, 0.565539),
]


@pytest.mark.parametrize("marks,report,count,mean_rate,m1,m5,m15", RATE_CASES)
def test_meter_rates(spark, marks, report, count, mean_rate, m1, m5, m15):
    rows = [obs("p:1", "m", "meter", 0, seq=0, amount=None)]
    rows += [obs("p:1", "m", "meter", t, seq=i + 1, amount=1) for i, t in enumerate(marks)]
    df = frame(spark, rows)
    summary = stats.meter_summary(df, iso(report)).first()
    rates = stats.moving_rates(df, iso(report)).first()
    assert summary["count"] == count
    assert summary["mean_rate"] == pytest.approx(mean_rate, abs=1e-6)
    assert rates["m1"] == pytest.approx(m1, abs=1e-6)
    assert rates["m5"] == pytest.approx(m5, abs=1e-6)
    assert rates["m15"] == pytest.approx(m15, abs=1e-6)


def test_timer_marks_and_seconds(spark):
    rows = [obs("p:1", "t", "timer", t, seq=i, amount=1_500_000_000) for i, t in enumerate([1, 2, 3])]
    rows.append(obs("p:1", "t", "timer", 3.5, seq=9, amount=None))
    got = stats.timer_summary(frame(spark, rows), iso(6)).first()
    assert got["count"] == 3
    assert got["m1"] == pytest.approx(0.6)
    assert got["max"] == pytest.approx(1.5)
    ms = stats.convert_durations(stats.timer_summary(frame(spark, rows), iso(6), timer_scale=1.0),
                                 "milliseconds").first()
    assert ms["duration_unit"] == "MILLISECONDS" and ms["median"] == pytest.approx(1500.0)


def test_rate_unit(spark):
    rows = [obs("p:1", "m", "meter", 0, seq=0, amount=None), obs("p:1", "m", "meter", 1, seq=1, amount=8)]
    snaps = stats.series_snapshots(frame(spark, rows), iso(4))
    per_sec = snaps.first()["mean_rate"]
    per_min = stats.convert_rates(snaps, "minutes").first()
    assert per_min["rate_unit"] == "MINUTES"
    assert per_min["mean_rate"] == pytest.approx(per_sec * 60)
    with pytest.raises(ValueError):
        stats.convert_rates(snaps, "fortnights")


def test_counter_total_and_final_null_gauge(spark):
    rows = [obs("p:1", "c", "counter", 1, seq=1, amount=5), obs("p:1", "c", "counter", 2, seq=2, amount=-7),
            obs("p:1", "c", "counter", 3, seq=3, amount=None),
            obs("p:1", "r", "counter", 3, seq=4, amount=None),
            obs("p:1", "g", "gauge", 1, seq=1, gauge="5"), obs("p:1", "g", "gauge", 2, seq=2, gauge=None)]
    df = frame(spark, rows)
    totals = {r["name"]: r["count"] for r in stats.counter_totals(df, iso(10)).collect()}
    assert totals == {"c": -2, "r": 0}
    g = stats.gauge_latest(df, iso(10)).first()
    assert g["gauge_json"] is None
    # ties on ts are broken by seq, then obs_id
    tie = [obs("p:1", "g", "gauge", 5, seq=2, gauge="2"), obs("p:1", "g", "gauge", 5, seq=1, gauge="1")]
    assert stats.gauge_latest(frame(spark, tie), iso(10)).first()["gauge_json"] == "2"
