"""Invoice selection: period lookup, prefix and month filters, latest period.

Invoices come from the listing as items with an arrival order
(``page_no``, ``position``). An id may be listed more than once, sometimes
with a corrected billing period; the last-arriving listing wins. Only invoices
whose id starts with an upper-case ``G`` are reconciled and extracted by
default; the prefix is a parameter everywhere.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billtide.functions.dates import (
    is_strict_period_text,
    month_label,
    period_date,
    period_month,
    previous_month,
)
from billtide.functions.text import sanitize_id, starts_with

DEFAULT_PREFIX = "G"
ITEM_COLUMNS = ["page_no", "position", "id", "billingPeriodStartDate"]


def _arrival():
    """Arrival order of a listing item: page number, then position in the page."""
    return F.struct(F.col("page_no"), F.col("position"))


def invoice_periods(items: DataFrame) -> DataFrame:
    """One row per distinct id with the period of its last-arriving listing.

    Columns: ``id``, ``billingPeriodStartDate`` (text of the last listing),
    ``period_month`` (its first 7 characters) and ``billing_period_start``
    (date of its first 10 characters, null when invalid). A hash aggregate
    with partial aggregation: each id's group is reduced map-side first.
    """
    last = items.groupBy("id").agg(F.max_by("billingPeriodStartDate", _arrival()).alias("billingPeriodStartDate"))
    text = F.col("billingPeriodStartDate")
    return last.select(
        "id",
        "billingPeriodStartDate",
        period_month(text).alias("period_month"),
        period_date(text).alias("billing_period_start"),
    )


def with_prefix(df: DataFrame, prefix: str = DEFAULT_PREFIX, column: str = "id") -> DataFrame:
    """Rows whose id starts with ``prefix`` (case-sensitive, no trimming)."""
    return df.filter(starts_with(F.col(column), prefix))


def target_invoices(
    periods: DataFrame,
    months: Iterable[str] | None = None,
    prefix: str | None = DEFAULT_PREFIX,
) -> DataFrame:
    """Distinct invoice ids to extract: matching ``prefix`` and period ``months``."""
    chosen = periods if prefix is None else with_prefix(periods, prefix)
    if months is not None:
        chosen = chosen.filter(F.col("period_month").isin(list(months)))
    return chosen


def filter_invoice_prefix(items: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Listing items whose id starts with ``prefix``; repeated listings kept."""
    return with_prefix(items, prefix).select(*ITEM_COLUMNS)


def filter_invoices_month(items: DataFrame, month: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """``prefix`` items whose billing-period text starts with ``month`` (YYYY-MM)."""
    matched = with_prefix(items, prefix).filter(starts_with(F.col("billingPeriodStartDate"), month))
    return matched.select(*ITEM_COLUMNS)


def filter_invoices_months(
    items: DataFrame, months: Iterable[str], prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """``prefix`` items whose period month is one of ``months``."""
    matched = with_prefix(items, prefix).filter(
        period_month(F.col("billingPeriodStartDate")).isin(list(months))
    )
    return matched.select(*ITEM_COLUMNS)


def filter_invoices_previous_month(items: DataFrame, as_of: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """``prefix`` items of the calendar month before ``as_of``."""
    return filter_invoices_month(items, previous_month(as_of), prefix)


def filter_invoices_since(items: DataFrame, cutoff: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """``prefix`` items whose period date is on or after ``cutoff``; invalid dates never match."""
    start = period_date(F.col("billingPeriodStartDate"))
    matched = with_prefix(items, prefix).filter(start >= F.lit(cutoff).cast("date"))
    return matched.select(*ITEM_COLUMNS)


def latest_item_month(items: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One row: ``latest_month``, the greatest period month over ``prefix`` items."""
    return with_prefix(items, prefix).agg(
        F.max(period_month(F.col("billingPeriodStartDate"))).alias("latest_month")
    )


def filter_latest_if_previous_month(items: DataFrame, as_of: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Last month's ``prefix`` items, only when the newest such item is from last month.

    Expressed as an equi semi-join of last month's items (on their own period
    month) with the one-row latest month, so no value is collected to the
    driver and no nested-loop join is planned.
    """
    last_month = filter_invoices_previous_month(items, as_of, prefix).withColumn(
        "_month", period_month(F.col("billingPeriodStartDate"))
    )
    latest = latest_item_month(items, prefix)
    kept = last_month.join(latest, last_month["_month"] == latest["latest_month"], "left_semi")
    return kept.select(*ITEM_COLUMNS)


def first_matching_invoice(items: DataFrame, month: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The earliest-arriving ``prefix`` item of ``month``; at most one row."""
    return filter_invoices_month(items, month, prefix).orderBy("page_no", "position").limit(1)


def latest_billing_period(periods: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One row: newest ``billing_period_start`` among distinct ``prefix`` ids, and their count."""
    return with_prefix(periods, prefix).agg(
        F.max("billing_period_start").alias("latest_period_start"),
        F.count("id").alias("g_invoices"),
    )


def done_ids(spark: SparkSession, done: DataFrame | Iterable[str] | None) -> DataFrame:
    """Ids already extracted, as a one-column DataFrame ``id``."""
    if isinstance(done, DataFrame):
        return done.select(F.col(done.columns[0]).cast("string").alias("id"))
    schema = T.StructType([T.StructField("id", T.StringType())])
    return spark.createDataFrame([(str(i),) for i in (done or [])], schema)


def pending_invoices(periods: DataFrame, month: str, done: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Distinct ``prefix`` ids of ``month`` not yet in ``done``: ``id``, ``billing_period_start``."""
    targets = target_invoices(periods, [month], prefix)
    return targets.join(done, "id", "left_anti").select("id", "billing_period_start")


def invoice_relisted_ids(items: DataFrame) -> DataFrame:
    """Ids listed more than once, with the period their last listing keeps."""
    grouped = items.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct("billingPeriodStartDate").alias("distinct_periods"),
        F.max_by("billingPeriodStartDate", _arrival()).alias("kept_period"),
    )
    return grouped.filter(F.col("listings") > 1)


def parse_period_dates(items: DataFrame) -> DataFrame:
    """Each listing item's period text read as a date, with a strict-form flag."""
    text = F.col("billingPeriodStartDate")
    return items.select(
        "page_no",
        "position",
        "id",
        "billingPeriodStartDate",
        period_date(text).alias("period_date"),
        is_strict_period_text(text).alias("strict"),
    )


def sanitized_ids(items: DataFrame) -> DataFrame:
    """Distinct non-null ids with a file-name-safe form of each."""
    ids = items.select("id").filter(F.col("id").isNotNull()).distinct()
    return ids.select("id", sanitize_id(F.col("id")).alias("safe_id"))


def extract_file_labels(periods: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """File names and labels the extracts use for each ``prefix`` invoice."""
    month = F.col("period_month")
    return with_prefix(periods, prefix).select(
        F.col("id").alias("invoice_id"),
        month.alias("period_month"),
        F.concat(month, F.lit("_recon_line_items.csv")).alias("month_file"),
        month_label(month).alias("month_label"),
        F.concat(F.lit("invoice_"), F.col("id"), F.lit(".csv")).alias("invoice_file"),
    )


def invoice_load_counts(items: DataFrame, page_counts: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One row of load counts: items listed, ids, ``prefix`` ids, their lines, gaps.

    ``page_counts`` holds one row per stored page with its ``line_count``.
    Both sides are reduced to one row per id before a single full outer join,
    so neither the listing nor the lines are ever joined row by row.
    """
    listed = items.groupBy("id").agg(F.count(F.lit(1)).alias("listings"))
    per_invoice = page_counts.groupBy("invoice_id").agg(F.sum("line_count").alias("line_count"))
    both = listed.join(per_invoice, listed["id"] == per_invoice["invoice_id"], "full_outer")
    is_g = starts_with(F.col("id"), prefix)
    return both.agg(
        F.coalesce(F.sum("listings"), F.lit(0)).cast("bigint").alias("items"),
        F.count("id").alias("distinct_ids"),
        F.count_if(is_g).alias("g_invoices"),
        F.coalesce(F.sum(F.when(is_g, F.col("line_count"))), F.lit(0)).cast("bigint").alias("g_lines"),
        F.count_if(is_g & (F.coalesce("line_count", F.lit(0)) == 0)).alias("g_without_lines"),
        F.count_if(F.col("invoice_id").isNotNull() & F.col("listings").isNull()).alias(
            "unlisted_line_invoices"
        ),
    )
