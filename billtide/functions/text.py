"""Text predicates and clean-ups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters allowed in a file-name-safe invoice id; anything else becomes '_'.
UNSAFE_ID_CHARS = r"[^A-Za-z0-9-]"


def sanitize_id(value: Column) -> Column:
    """Replace each character other than ASCII letters, digits and '-' by '_'."""
    return F.regexp_replace(value, UNSAFE_ID_CHARS, "_")


def starts_with(value: Column, prefix: str) -> Column:
    """Case-sensitive prefix test with no trimming; null never matches."""
    return F.coalesce(value.startswith(prefix), F.lit(False))


def is_blank(line: Column) -> Column:
    """True when a text line is empty or only white space."""
    return line.rlike(r"^\s*$")
