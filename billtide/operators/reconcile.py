"""Period reconciliation: customer totals, two-period comparison, header.

Totals are exact decimal sums. Each period is aggregated before the join
(partial aggregation map-side, so one very large customer costs one row per
task, not a hot shuffle partition), and only the per-customer totals are
joined. Customers match on equal non-null names; a null name forms its own
group in each period and never matches across periods.

``diff`` is the earlier total minus the later one, computed from unrounded
totals, rounded half-up to cents, and null when the customer is missing from
either period. The header sums the rounded detail values, so its ``diff`` may
differ from the gap between its two totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billtide.functions.money import exact_sum, money


def customer_totals_exact(lines: DataFrame, key: str = "customerName", amount: str = "totalForCustomer") -> DataFrame:
    """Per customer: ``customer_name``, ``line_count``, exact decimal ``total``."""
    return lines.groupBy(F.col(key).alias("customer_name")).agg(
        F.count(F.lit(1)).alias("line_count"),
        exact_sum(F.col(amount)).alias("total"),
    )


def customer_totals(lines: DataFrame, key: str = "customerName", amount: str = "totalForCustomer") -> DataFrame:
    """Per customer: ``customer_name``, ``line_count``, ``total`` rounded to cents."""
    exact = customer_totals_exact(lines, key, amount)
    return exact.select("customer_name", "line_count", money(F.col("total")).alias("total"))


def diff_sides(sided: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Compare side ``a`` with side ``b`` per customer name.

    ``sided`` holds exact totals with ``customer_name``, ``total`` and
    ``_side`` (``"a"`` or ``"b"``), at most one row per side and name (plus
    ``keys``, e.g. a month pair). The result is what a full outer join of
    the two sides on equal names gives, but computed as one aggregation: no
    join, no second pass over the input, and partial aggregation keeps even a
    huge customer to one row per task. Null names are kept apart per side, so
    they never match across periods.
    """
    side = F.col("_side")
    null_side = F.when(F.col("customer_name").isNull(), side).alias("_null_side")
    grouped = sided.groupBy(*keys, "customer_name", null_side).agg(
        F.sum(F.when(side == "a", F.col("total"))).alias("exact_a"),
        F.sum(F.when(side == "b", F.col("total"))).alias("exact_b"),
    )
    return grouped.select(
        *keys,
        "customer_name",
        money(F.col("exact_a")).alias("total_a"),
        money(F.col("exact_b")).alias("total_b"),
        money(F.col("exact_a") - F.col("exact_b")).alias("diff"),
    )


def period_diff(totals: DataFrame, period: str, period_a: str, period_b: str) -> DataFrame:
    """Two periods' customer totals side by side, with ``diff`` = a minus b.

    ``totals`` holds exact totals per (``period``, ``customer_name``); a row
    of a period equal to both ``period_a`` and ``period_b`` feeds both sides.
    """
    sides = F.array_compact(
        F.array(
            F.when(F.col(period) == period_a, F.lit("a")),
            F.when(F.col(period) == period_b, F.lit("b")),
        )
    )
    sided = totals.select("customer_name", "total", F.explode(sides).alias("_side"))
    return diff_sides(sided)


def sort_by_diff(detail: DataFrame) -> DataFrame:
    """Largest drop in spend first; nulls last, then by name for a stable order."""
    return detail.orderBy(F.col("diff").desc_nulls_last(), F.col("customer_name").asc_nulls_last())


def recon_header(detail: DataFrame) -> DataFrame:
    """One row: exact sums of the rounded detail values, rounded to cents."""
    return detail.agg(
        money(exact_sum(F.col("total_a"))).alias("total_a"),
        money(exact_sum(F.col("total_b"))).alias("total_b"),
        money(exact_sum(F.col("diff"))).alias("diff"),
    )
