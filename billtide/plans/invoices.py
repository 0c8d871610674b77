"""Jobs over the invoice listing: scans, filters, lookups and counts.

Each job takes ``(spark, tables_dir, **parameters)`` and returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from billtide.operators import invoices as inv
from billtide.plans.common import ITEMS_CTE, LINES_CTE, items_of, periods_of
from billtide.sources.lines import page_line_counts
from billtide.sources.tables import read_billing_table


def scan_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice item of every listing page, with ``page_no`` and ``position``."""
    return items_of(spark, tables_dir)


def invoice_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` listed invoices in arrival order (a top-n, not a full sort)."""
    cols = ["page_no", "position", "id", "billingPeriodStartDate", "invoiceDate", "invoiceType", "currencyCode", "totalCharges"]
    items = items_of(spark, tables_dir, cols[2:])
    return items.orderBy("page_no", "position").limit(n).select(*cols)


def filter_invoice_prefix(spark: SparkSession, tables_dir: str, prefix: str = "G") -> DataFrame:
    """Listing items whose id starts with ``prefix`` (case-sensitive)."""
    return inv.filter_invoice_prefix(items_of(spark, tables_dir, ["id", "billingPeriodStartDate"]), prefix)


def filter_invoices_month(spark: SparkSession, tables_dir: str, month: str = "2024-07") -> DataFrame:
    """G items whose billing period starts in ``month``."""
    return inv.filter_invoices_month(items_of(spark, tables_dir, ["id", "billingPeriodStartDate"]), month)


def filter_invoices_months(
    spark: SparkSession, tables_dir: str, months: Iterable[str] = ("2024-07", "2024-08")
) -> DataFrame:
    """G items whose billing period is one of ``months``."""
    return inv.filter_invoices_months(items_of(spark, tables_dir, ["id", "billingPeriodStartDate"]), months)


def filter_invoices_previous_month(spark: SparkSession, tables_dir: str, as_of: str = "2024-08-15") -> DataFrame:
    """G items of the calendar month before ``as_of``."""
    return inv.filter_invoices_previous_month(items_of(spark, tables_dir, ["id", "billingPeriodStartDate"]), as_of)


def filter_invoices_since(spark: SparkSession, tables_dir: str, cutoff: str = "2024-04-01") -> DataFrame:
    """G items whose billing period starts on or after ``cutoff``."""
    return inv.filter_invoices_since(items_of(spark, tables_dir, ["id", "billingPeriodStartDate"]), cutoff)


def filter_latest_if_previous_month(spark: SparkSession, tables_dir: str, as_of: str = "2025-01-15") -> DataFrame:
    """Last month's G items, only when the newest G item is from last month."""
    return inv.filter_latest_if_previous_month(items_of(spark, tables_dir, ["id", "billingPeriodStartDate"]), as_of)


def first_matching_invoice(spark: SparkSession, tables_dir: str, month: str = "2024-07") -> DataFrame:
    """The first G item of ``month`` in listing order."""
    return inv.first_matching_invoice(items_of(spark, tables_dir, ["id", "billingPeriodStartDate"]), month)


def invoice_period_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each id's billing period start and month, from its last listing."""
    return periods_of(spark, tables_dir).select("id", "billing_period_start", "period_month")


def latest_billing_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest billing period among G invoices, and how many G invoices there are."""
    return inv.latest_billing_period(periods_of(spark, tables_dir))


def invoice_relisted_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids listed more than once and the period their last listing keeps."""
    return inv.invoice_relisted_ids(items_of(spark, tables_dir, ["id", "billingPeriodStartDate"]))


def parse_period_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's period text as a date, flagged when not in a strict form."""
    return inv.parse_period_dates(items_of(spark, tables_dir, ["id", "billingPeriodStartDate"]))


def sanitize_invoice_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct id with a file-name-safe form."""
    return inv.sanitized_ids(items_of(spark, tables_dir, ["id"]))


def extract_file_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month file name, month label and invoice file name of each G invoice."""
    return inv.extract_file_labels(periods_of(spark, tables_dir))


def pending_invoices(
    spark: SparkSession,
    tables_dir: str,
    month: str = "2024-07",
    done: DataFrame | Iterable[str] | None = None,
) -> DataFrame:
    """G invoices of ``month`` not yet extracted (not in ``done``)."""
    return inv.pending_invoices(periods_of(spark, tables_dir), month, inv.done_ids(spark, done))


def invoice_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices listed and kept, and the lines of the kept ones, in one row."""
    items = items_of(spark, tables_dir, ["id"])
    pages = page_line_counts(read_billing_table(spark, tables_dir, "line_pages"))
    return inv.invoice_load_counts(items, pages)


# DuckDB statements of what the jobs above return with default parameters.
G_ITEMS_SQL = f"""WITH {ITEMS_CTE}
SELECT page_no, position, id, period_text AS billingPeriodStartDate
FROM flat_items WHERE starts_with(id, 'G')"""

G_ITEMS_OF_MONTH_SQL = G_ITEMS_SQL + " AND starts_with(period_text, '2024-07')"

G_ITEMS_OF_TWO_MONTHS_SQL = G_ITEMS_SQL + " AND left(period_text, 7) IN ('2024-07', '2024-08')"

G_ITEMS_SINCE_SQL = (
    G_ITEMS_SQL + " AND CAST(try_strptime(left(period_text, 10), '%Y-%m-%d') AS DATE) >= DATE '2024-04-01'"
)

G_ITEMS_IF_LATEST_IS_PREVIOUS_MONTH_SQL = (
    G_ITEMS_SQL
    + " AND starts_with(period_text, '2024-12')"
    + " AND (SELECT max(left(period_text, 7)) FROM flat_items WHERE starts_with(id, 'G')) = '2024-12'"
)

FIRST_G_ITEM_OF_MONTH_SQL = G_ITEMS_OF_MONTH_SQL + " ORDER BY page_no, position LIMIT 1"

INVOICE_PERIODS_SQL = f"""WITH {ITEMS_CTE}
SELECT id, billing_period_start, period_month FROM periods"""

LATEST_G_PERIOD_SQL = f"""WITH {ITEMS_CTE}
SELECT max(billing_period_start) AS latest_period_start, count(id) AS g_invoices
FROM periods WHERE starts_with(id, 'G')"""

RELISTED_IDS_SQL = f"""WITH {ITEMS_CTE}
SELECT id, count(*) AS listings, count(DISTINCT period_text) AS distinct_periods,
       arg_max_null(period_text, page_no * 1000000 + position) AS kept_period
FROM flat_items WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

SAFE_IDS_SQL = f"""WITH {ITEMS_CTE}
SELECT DISTINCT id, regexp_replace(id, '[^A-Za-z0-9-]', '_', 'g') AS safe_id
FROM flat_items WHERE id IS NOT NULL"""

FILE_LABELS_SQL = f"""WITH {ITEMS_CTE}
SELECT id AS invoice_id, period_month,
       period_month || '_recon_line_items.csv' AS month_file,
       strftime(CAST(try_strptime(period_month, '%Y-%m') AS DATE), '%B_%Y') AS month_label,
       'invoice_' || id || '.csv' AS invoice_file
FROM periods WHERE starts_with(id, 'G')"""

PENDING_G_INVOICES_SQL = f"""WITH {ITEMS_CTE}
SELECT id, billing_period_start FROM periods
WHERE starts_with(id, 'G') AND period_month = '2024-07'"""

LOAD_COUNTS_SQL = f"""WITH {ITEMS_CTE}, {LINES_CTE},
per_invoice AS (SELECT invoice_id, sum(coalesce(len(items), 0)) AS n FROM pages GROUP BY invoice_id),
ids AS (SELECT DISTINCT id FROM flat_items WHERE id IS NOT NULL)
SELECT
    (SELECT count(*) FROM flat_items) AS items,
    (SELECT count(*) FROM ids) AS distinct_ids,
    (SELECT count(*) FROM ids WHERE starts_with(id, 'G')) AS g_invoices,
    (SELECT coalesce(sum(n), 0) FROM per_invoice WHERE starts_with(invoice_id, 'G')
        AND invoice_id IN (SELECT id FROM ids)) AS g_lines,
    (SELECT count(*) FROM ids WHERE starts_with(id, 'G')
        AND id NOT IN (SELECT invoice_id FROM per_invoice WHERE n > 0)) AS g_without_lines,
    (SELECT count(*) FROM per_invoice WHERE invoice_id NOT IN (SELECT id FROM ids)) AS unlisted_line_invoices"""

PERIOD_DATES_SQL = f"""WITH {ITEMS_CTE}
SELECT page_no, position, id, period_text AS billingPeriodStartDate,
       CAST(try_strptime(left(period_text, 10), '%Y-%m-%d') AS DATE) AS period_date,
       coalesce(
           (regexp_matches(period_text, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
               AND try_strptime(period_text, '%Y-%m-%d') IS NOT NULL)
           OR (regexp_matches(period_text, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z$')
               AND try_strptime(left(period_text, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL),
           false) AS strict
FROM flat_items"""

ALL_ITEMS_SQL = f"""WITH {ITEMS_CTE}
SELECT page_no, position, unnest(item) FROM flat_items"""

FIRST_ITEMS_SQL = f"""WITH {ITEMS_CTE}
SELECT page_no, position, id, period_text AS billingPeriodStartDate, item.invoiceDate AS invoiceDate,
       item.invoiceType AS invoiceType, item.currencyCode AS currencyCode, item.totalCharges AS totalCharges
FROM flat_items ORDER BY page_no, position LIMIT 5"""

G_ITEMS_OF_PREVIOUS_MONTH_SQL = G_ITEMS_SQL + " AND starts_with(period_text, '2024-07')"
