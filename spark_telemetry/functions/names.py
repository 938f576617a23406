"""Column expressions for the names a sink publishes.

A published metric name is ``prefix.stripped_name.field`` where empty parts are
left out, the endpoint is its first dot-separated segment, and the stripped
name is the registered name with the process's ``<app_id>.<executor_id>.``
text removed wherever it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Registered names of a Spark process start with its application and executor
# ids; the whole first name of a process must match for the ids to be taken.
IDENTITY_PATTERN = r"(?s)\A(application-[0-9]+-[0-9]+)\.([0-9]+|driver)\..+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def identity_part(first_name, group: int, pattern: str = IDENTITY_PATTERN) -> Column:
    """Group 1 (application id) or 2 (executor id) of a full match, else null."""
    return F.nullif(F.regexp_extract(_col(first_name), pattern, group), F.lit(""))


def removal_text(app_id, executor_id) -> Column:
    """``<app_id>.<executor_id>.`` or null when the identity is unknown."""
    return F.concat(_col(app_id), F.lit("."), _col(executor_id), F.lit("."))


def strip_name(name, remove) -> Column:
    """Delete every non-overlapping occurrence of ``remove``; null removes nothing."""
    return F.replace(_col(name), F.coalesce(_col(remove), F.lit("")), F.lit(""))


def shared_metric(name, app_key, executor_id) -> Column:
    """``name`` without a leading ``<app_key>.<executor_id>.``, so that all processes of an
    application share their metrics; names of processes without these ids stay whole."""
    own = removal_text(app_key, executor_id)
    return F.when(F.startswith(_col(name), own), F.substr(_col(name), F.length(own) + 1)).otherwise(_col(name))


def qualify(*parts) -> Column:
    """Join the parts with dots, leaving out null and empty parts."""
    return F.concat_ws(".", *[F.nullif(_col(p), F.lit("")) for p in parts])


def endpoint_of(qualified) -> Column:
    """Text before the first dot, or the whole text when there is none."""
    return F.substring_index(_col(qualified), ".", 1)
