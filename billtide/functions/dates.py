"""Date and month expressions for billing periods and charge dates.

Billing periods arrive as text such as ``2024-07-01T00:00:00Z`` (sometimes a
bare date or a 7-digit fraction). The period month is the text's first seven
characters; the period date is its first ten read strictly as ``yyyy-MM-dd``.

Charge start dates are accepted only as ``yyyy-MM-ddTHH:mm:ss`` with an optional
fraction of 1 to 9 digits and an optional ``Z``. Offsets such as ``-08:00`` are
rejected rather than shifted, because shifting could move a charge into
another month. Fraction digits beyond microseconds are dropped, not rounded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted charge-start text: date, 'T', time, optional fraction, optional Z.
CHARGE_START_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?Z?\z"
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}\z"
_SECONDS_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"


def period_month(text: Column) -> Column:
    """``YYYY-MM``: the first seven characters of a billing-period text."""
    return F.substring(text, 1, 7)


def period_date(text: Column) -> Column:
    """Date of the first ten characters as ``yyyy-MM-dd``; null if invalid."""
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def is_strict_period_text(text: Column) -> Column:
    """True only for exactly ``yyyy-MM-ddTHH:mm:ssZ`` or ``yyyy-MM-dd``, valid."""
    date_only = text.rlike(_DATE_ONLY) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    seconds_z = text.rlike(_SECONDS_Z) & F.try_to_timestamp(
        text, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")
    ).isNotNull()
    return F.coalesce(date_only | seconds_z, F.lit(False))


def parse_charge_start(text: Column) -> Column:
    """UTC timestamp of an accepted charge-start text, else null."""
    base = F.regexp_extract(text, CHARGE_START_PATTERN, 1)
    fraction = F.rpad(F.substring(F.regexp_extract(text, CHARGE_START_PATTERN, 2), 1, 6), 6, "0")
    parsed = F.try_to_timestamp(
        F.concat(base, F.lit("."), fraction), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    )
    return F.when(text.rlike(CHARGE_START_PATTERN), parsed)


def charge_reject_reason(text: Column) -> Column:
    """Why a charge-start text is rejected: missing, empty, unparseable; else null."""
    return (
        F.when(text.isNull(), F.lit("missing"))
        .when(text == "", F.lit("empty"))
        .when(parse_charge_start(text).isNull(), F.lit("unparseable"))
    )


def charge_month(text: Column) -> Column:
    """Day 1 of the month of an accepted charge start; null when rejected."""
    return F.trunc(parse_charge_start(text).cast("date"), "month")


def parse_iso_timestamp(text: Column) -> Column:
    """An ISO-8601 UTC timestamp text (``Z`` or offset allowed); null if invalid."""
    return F.try_to_timestamp(text)


def month_start(day: Column) -> Column:
    """Day 1 of the month of a date or timestamp."""
    return F.trunc(day.cast("date"), "month")


def month_of(yyyymm: Column) -> Column:
    """Day 1 of a ``yyyyMM`` month text; null if invalid."""
    return F.try_to_date(yyyymm, "yyyyMM")


def month_label(month_text: Column) -> Column:
    """English month name and year, e.g. ``August_2023``, of a ``YYYY-MM`` text."""
    return F.date_format(F.try_to_date(month_text, "yyyy-MM"), "MMMM_yyyy")


def previous_month(as_of: date | str) -> str:
    """``YYYY-MM`` of the calendar month before ``as_of`` (January gives December)."""
    day = date.fromisoformat(str(as_of)[:10])
    if day.month == 1:
        return f"{day.year - 1:04d}-12"
    return f"{day.year:04d}-{day.month - 1:02d}"
