"""Receiver and executor health, and hourly points, against plain Python over small rows."""

import statistics
from datetime import datetime, timedelta, timezone

import pytest
from spark_telemetry.plans.health import delivery_latency, straggler_executors

START = datetime(2026, 11, 2, tzinfo=timezone.utc)


def test_response_times_and_failures_per_receiver(spark):
    sends = [(i, "a", START + timedelta(seconds=i), START + timedelta(seconds=i, milliseconds=ms), status)
             for i, (ms, status) in enumerate([(10, 200), (30, 500), (20, 200), (40, 204), (50, None)])]
    sends.append((9, "b", START, None, None))
    rows = spark.createDataFrame(sends, "delivery_id long, receiver string, sent_ts timestamp, done_ts timestamp, status int")
    a, b = delivery_latency(rows).orderBy("receiver").collect()
    assert (a.attempts, a.failures, a.failures_since_ok) == (5, 3, 2)
    assert (a.mean_ms, a.median_ms, a.p95_ms, a.max_ms) == pytest.approx((25, 25, 40, 40))
    assert a.last_ok_ts.timestamp() == (START + timedelta(seconds=2)).timestamp()
    assert (b.attempts, b.failures, b.failures_since_ok, b.median_ms, b.max_ms, b.last_ok_ts) == (1, 1, 1, None, None, None)


@pytest.mark.parametrize("executors", [1, 2, 3, 4, 5])
def test_peers_leave_the_executor_itself_out(spark, executors):
    seconds = [3.0, 1.0, 7.0, 1.0, 5.0][:executors]
    clean = spark.createDataFrame([(f"s{i}", f"app.{i}.task", "timer", START, int(s * 1e9)) for i, s in enumerate(seconds)],
                                  "source string, name string, kind string, ts timestamp, amount long")
    processes = spark.createDataFrame([(f"s{i}", "app", "executor", str(i)) for i in range(executors)],
                                      "source string, app_key string, role string, executor_id string")
    found = straggler_executors(clean, processes).orderBy("source").collect()
    assert {r.metric for r in found} == {"task"}
    for i, r in enumerate(found):
        others = seconds[:i] + seconds[i + 1:]
        assert r.peer_seconds == (pytest.approx(statistics.median(others)) if others else None)
        assert r.slowdown == (pytest.approx(seconds[i] / r.peer_seconds) if others else None)
