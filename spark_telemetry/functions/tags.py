"""Tag strings of the form ``k=v,k=v``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_entries(tags) -> Column:
    """Array of (tag_key, tag_value, pos) structs: pieces split on commas, empty
    pieces dropped, each split at its first '=' (no '=' gives a null value).
    Spaces are kept as they are."""
    c = F.col(tags) if isinstance(tags, str) else tags
    pieces = F.filter(F.split(F.coalesce(c, F.lit("")), ",", -1), lambda p: p != F.lit(""))

    def entry(p, i):
        eq = F.locate("=", p)
        return F.struct(
            F.when(eq > 0, F.substring_index(p, "=", 1)).otherwise(p).alias("tag_key"),
            F.when(eq > 0, F.substr(p, eq + F.lit(1))).alias("tag_value"),
            i.alias("pos"))

    return F.transform(pieces, entry)


def last_entries(tags) -> Column:
    """The entries of :func:`tag_entries` with every key once; a repeated key keeps its last value."""
    entries = tag_entries(tags)
    return F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + F.lit(2), F.greatest(F.size(entries), F.lit(1))),
        lambda later: later["tag_key"] == e["tag_key"]))


def tag_map(tags) -> Column:
    """Map of tag key to value; a repeated key keeps its last value."""
    return F.map_from_entries(F.transform(last_entries(tags), lambda e: F.struct(e["tag_key"], e["tag_value"])))
