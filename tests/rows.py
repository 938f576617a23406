"""Building small observation tables by hand for tests.

All rows are made up for the tests; times are seconds after a fixed origin.
"""

from __future__ import annotations

import datetime as dt
import itertools

from spark_telemetry.schemas import OBSERVATIONS

ORIGIN = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
_ids = itertools.count(1)


def at(seconds: float) -> dt.datetime:
    return ORIGIN + dt.timedelta(seconds=seconds)


def iso(seconds: float) -> str:
    return at(seconds).isoformat().replace("+00:00", "Z")


def obs(source, name, kind, seconds, seq=0, amount=None, gauge=None, obs_id=None, late=0.0):
    """One observation row; received ``late`` seconds after its ts."""
    return (obs_id if obs_id is not None else next(_ids), source, name, kind, at(seconds), seq, amount,
            gauge, at(seconds + late))


def frame(spark, rows):
    return spark.createDataFrame(rows, OBSERVATIONS)
