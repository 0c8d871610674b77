"""Broadcast decisions backed by a measured size.

A side is broadcast only after counting shows it is within a row bound; a
larger side is returned unchanged and the planner falls back to a shuffle
join (with adaptive skew splitting). The count stops at ``max_rows + 1``, so
checking a large side costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
