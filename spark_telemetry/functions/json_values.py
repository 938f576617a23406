"""JSON handling of point values and request bodies.

Values are carried twice: ``value`` as a double for arithmetic and
``value_json`` as exact JSON text for the wire, since a double loses integers
beyond 2^53 and cannot hold non-numeric gauges.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


NUMBER_TYPES = "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def is_json_sql(col: str) -> str:
    """SQL text: whether ``col`` is exactly one JSON value.

    The parser stops after the first value, so text behind it shows only when the
    value stands inside an array and an object."""
    return (f"(try_parse_json(concat('[', {col}, ']')) IS NOT NULL "
            f"AND try_parse_json(concat('{{\"v\":', {col}, '}}')) IS NOT NULL)")


def json_number_sql(col: str) -> str:
    """SQL text: the JSON value of ``col`` as a double when it is a finite number."""
    v = f"try_parse_json({col})"
    d = f"try_variant_get({v}, '$', 'double')"
    return (f"CASE WHEN {is_json_sql(col)} AND schema_of_variant({v}) RLIKE '{NUMBER_TYPES}' AND {d} IS NOT NULL "
            f"AND NOT isnan({d}) AND abs({d}) != CAST('Infinity' AS DOUBLE) THEN {d} END")


def json_text_sql(col: str) -> str:
    """SQL text: ``col`` unchanged when it parses as JSON, else null."""
    return f"CASE WHEN {is_json_sql(col)} THEN {col} END"


def is_empty_array_sql(col: str) -> str:
    """SQL text: true when ``col`` parses as an empty JSON array."""
    return f"coalesce(json_array_length({col}) = 0 AND {is_json_sql(col)}, false)"


def parsed(text) -> Column:
    """The text parsed as a variant; null when it is not valid JSON."""
    return F.try_parse_json(_col(text))


def json_number(text: str) -> Column:
    """The JSON value of column ``text`` as a double when it is a finite number, else null."""
    return F.expr(json_number_sql(text))


def json_text(text: str) -> Column:
    """Column ``text`` unchanged when it parses as JSON, else null."""
    return F.expr(json_text_sql(text))


def is_empty_array(text: str) -> Column:
    """True when column ``text`` parses as a JSON array with no elements (spacing ignored)."""
    return F.expr(is_empty_array_sql(text))


def quote(text) -> Column:
    """A string as a JSON string literal, or ``null``."""
    arr = F.to_json(F.array(_col(text)))
    return F.substring(arr, F.lit(2), F.length(arr) - F.lit(2))


def number_text(col) -> Column:
    """Numeric column as JSON number text, ``null`` for SQL null."""
    return F.coalesce(_col(col).cast("string"), F.lit("null"))


def point_object(endpoint, metric, timestamp, step, value_json, counter_type, tags) -> Column:
    """The seven-key JSON object of one point; null fields are written as null.

    The value is spliced in as the raw JSON text so integers beyond 2^53 and
    any gauge value keep their exact form.
    """
    return F.concat(
        F.lit('{"endpoint":'), quote(endpoint),
        F.lit(',"metric":'), quote(metric),
        F.lit(',"timestamp":'), number_text(timestamp),
        F.lit(',"step":'), number_text(step),
        F.lit(',"value":'), F.coalesce(_col(value_json), F.lit("null")),
        F.lit(',"counterType":'), quote(counter_type),
        F.lit(',"tags":'), quote(tags),
        F.lit("}"),
    )
