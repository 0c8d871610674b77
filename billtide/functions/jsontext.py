"""JSON text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_keys(line: Column) -> Column:
    """Top-level keys of a JSON object text; null unless it is exactly one JSON object."""
    return F.when(is_json_object(line), F.json_object_keys(line))


def is_json_object(line: Column) -> Column:
    """True when the text is one JSON object with nothing after it.

    The parser stops at the end of the first value, so the text is read as a
    member of an enclosing object: anything that follows then breaks it. One
    value that starts with a brace is an object, so one reading is enough.
    """
    enclosed = F.json_object_keys(F.concat(F.lit('{"v":'), line, F.lit(',"end_of_line":0}')))
    whole = enclosed == F.array(F.lit("v"), F.lit("end_of_line"))
    return F.coalesce(F.ltrim(line, F.lit(" \t\r\n")).startswith("{") & whole, F.lit(False))


def nested_to_json(value: Column) -> Column:
    """Compact JSON text of a struct, array or map value; null stays null.

    Null fields inside a struct are written as ``null`` rather than omitted.
    """
    return F.to_json(value, {"ignoreNullFields": "false"})
