"""Reference SQL shipped beside the queries it describes.

Some queries can be stated in plain SQL over the raw tables.  Those
statements are kept as ``.sql`` files next to the module that implements the
query; tests run them in DuckDB with the tables registered as views under
their names and compare the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def sql_text(package: str, name: str) -> str:
    """The SQL of ``spark_telemetry/<package>/<name>.sql``."""
    return resources.files(f"spark_telemetry.{package}").joinpath(f"{name}.sql").read_text("utf-8")
