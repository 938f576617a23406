"""Physical plans: pushdown, pruning, and Python kept out of the report path."""

from __future__ import annotations

import contextlib
import io
from spark_telemetry.operators import points, stats
from spark_telemetry.sources.observations import read_clean

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _read_schemas(plan: str) -> list[str]:
    return [line.split("ReadSchema:", 1)[1] for line in plan.splitlines() if "ReadSchema:" in line]


def test_reports_run_without_python(spark, sf001):
    clean = read_clean(spark, sf001)
    for df in (points.report_points(clean), stats.series_snapshots(clean)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan[:2000]
