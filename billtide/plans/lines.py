"""Jobs over invoice lines: scans, page checks, charge dates, filters, joins."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billtide.functions.dates import month_start
from billtide.operators import invoices as inv
from billtide.operators import lines as ln
from billtide.plans.common import ITEMS_CTE, LINES_CTE, lines_of, periods_of
from billtide.schemas import LINE_FIELDS, line_fields_without, NOISE_FIELDS
from billtide.operators.sizing import broadcast_if_small
from billtide.sources.lines import page_line_counts, repeated_pages
from billtide.sources.tables import read_billing_table

KEY = ["invoice_id", "page_no", "position"]


def scan_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every stored page, each page once, nested values kept."""
    return lines_of(spark, tables_dir)


def scan_paged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice: pages, lines, whether all pages arrived, and its billing month.

    Works on page headers only (no line is exploded): complete means pages
    1..n are all present and the last one carries no continuation token.
    """
    pages = page_line_counts(read_billing_table(spark, tables_dir, "line_pages"))
    per_invoice = pages.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("line_count").cast("bigint").alias("lines"),
        F.min("page_no").alias("_first"),
        F.max("page_no").alias("_last"),
        F.max_by(F.col("continuation_token").isNull(), F.col("page_no")).alias("_last_closed"),
    )
    complete = (F.col("_first") == 1) & (F.col("_last") == F.col("pages")) & F.col("_last_closed")
    periods = periods_of(spark, tables_dir).select(
        F.col("id").alias("invoice_id"), month_start(F.col("billing_period_start")).alias("billing_month")
    )
    return per_invoice.join(periods, "invoice_id", "left").select(
        "invoice_id", "pages", "lines", F.coalesce(complete, F.lit(False)).alias("complete"), "billing_month"
    )


def duplicate_line_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages stored more than once, with copy count, fetch times and item equality.

    Duplicated keys are found on the narrow page header first; only those
    pages' items are then compared, so the items of the (many) single pages
    are never shuffled.
    """
    pages = read_billing_table(spark, tables_dir, "line_pages")
    repeated = broadcast_if_small(repeated_pages(pages).select("invoice_id", "page_no"))
    copies = pages.join(repeated, ["invoice_id", "page_no"], "left_semi")
    items = F.col("items")
    grouped = copies.groupBy("invoice_id", "page_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count(items).alias("_present"),
        F.min(items).alias("_low"),
        F.max(items).alias("_high"),
    )
    all_or_none = (F.col("_present") == 0) | (F.col("_present") == F.col("copies"))
    same = all_or_none & F.col("_low").eqNullSafe(F.col("_high"))
    return grouped.select(
        "invoice_id", "page_no", "copies", "first_fetched_at", "last_fetched_at", same.alias("same_items")
    )


def parse_charge_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's charge start text and the UTC timestamp it denotes (or null)."""
    lines = lines_of(spark, tables_dir, ["chargeStartDate"])
    return ln.with_charge_start(lines).select(*KEY, "chargeStartDate", "charge_start")


def charge_date_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose charge start is missing, empty or unparseable, with the reason."""
    return ln.charge_date_rejects(lines_of(spark, tables_dir, ["chargeStartDate"]))


def charge_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line count and total per invoice and charge month."""
    return ln.charge_month_summary(lines_of(spark, tables_dir, ["chargeStartDate", "totalForCustomer"]))


def clean_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines without noise fields, missing subscription dates as empty text."""
    lines = lines_of(spark, tables_dir, line_fields_without(*NOISE_FIELDS))
    return ln.clean_invoice_lines(lines)


def filter_customer_prefix(spark: SparkSession, tables_dir: str, prefix: str = "Quill") -> DataFrame:
    """Lines whose customer name starts with ``prefix``."""
    lines = lines_of(spark, tables_dir, ["customerName", "totalForCustomer"])
    return ln.filter_customer_prefix(lines, prefix)


def lines_for_invoices(
    spark: SparkSession, tables_dir: str, months: Iterable[str] = ("2024-07", "2024-08")
) -> DataFrame:
    """Lines of the G invoices of ``months``, with each invoice's period start."""
    targets = inv.target_invoices(periods_of(spark, tables_dir), months)
    lines = lines_of(spark, tables_dir, ["customerName", "totalForCustomer"])
    return ln.lines_of_invoices(lines, targets, ["billing_period_start"])


def union_periods(
    spark: SparkSession, tables_dir: str, month_a: str = "2024-07", month_b: str = "2024-08"
) -> DataFrame:
    """Lines of month A's invoices stacked on month B's, duplicates kept.

    Both months come from one scan of the lines: each invoice is tagged with
    its period (twice when both months are the same) and joined once.
    """
    periods = periods_of(spark, tables_dir)
    tagged = periods.filter(F.col("period_month") == month_a).select("id", F.lit(month_a).alias("period")).unionAll(
        periods.filter(F.col("period_month") == month_b).select("id", F.lit(month_b).alias("period"))
    )
    lines = lines_of(spark, tables_dir, ln.LINE_VIEW)
    joined = ln.lines_of_invoices(lines, tagged, ["period"])
    return joined.select("period", *KEY, *ln.LINE_VIEW)


def customer_drilldown(
    spark: SparkSession,
    tables_dir: str,
    prefix: str = "Quill",
    month_a: str = "2024-07",
    month_b: str = "2024-08",
) -> DataFrame:
    """One customer's lines from two months, sorted by SKU then subscription."""
    targets = inv.target_invoices(periods_of(spark, tables_dir), [month_a, month_b], prefix=None)
    lines = ln.filter_customer_prefix(lines_of(spark, tables_dir, ln.LINE_VIEW), prefix)
    chosen = ln.lines_of_invoices(lines, targets)
    return ln.sort_by_sku_subscription(ln.select_line_columns(chosen))


# DuckDB statements of what the jobs above return with default parameters.
CUSTOMER_PREFIX_LINES_SQL = f"""WITH {LINES_CTE}
SELECT invoice_id, page_no, position, l.customerName AS customerName, l.totalForCustomer AS totalForCustomer
FROM line_rows WHERE starts_with(l.customerName, 'Quill')"""

PAGED_LINES_SQL = f"""WITH {ITEMS_CTE}, {LINES_CTE}
SELECT p.invoice_id, count(*) AS pages, sum(coalesce(len(p.items), 0)) AS lines,
       coalesce(min(p.page_no) = 1 AND max(p.page_no) = count(*)
                AND arg_max_null(p.continuation_token IS NULL, p.page_no), false) AS complete,
       CAST(date_trunc('month', any_value(r.billing_period_start)) AS DATE) AS billing_month
FROM pages p LEFT JOIN periods r ON r.id = p.invoice_id
GROUP BY p.invoice_id"""

CHARGE_REJECTS_SQL = f"""WITH {LINES_CTE},
charges AS (
    SELECT invoice_id, page_no, position, l.chargeStartDate AS s,
           regexp_matches(l.chargeStartDate, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?Z?$')
           AND try_strptime(left(l.chargeStartDate, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL AS accepted
    FROM line_rows
)
SELECT invoice_id, page_no, position, s AS chargeStartDate,
       CASE WHEN s IS NULL THEN 'missing' WHEN s = '' THEN 'empty' ELSE 'unparseable' END AS reason
FROM charges WHERE NOT coalesce(accepted, false)"""

CHARGE_MONTH_SUMMARY_SQL = f"""WITH {LINES_CTE}
SELECT invoice_id,
       CAST(date_trunc('month', try_strptime(left(l.chargeStartDate, 19), '%Y-%m-%dT%H:%M:%S')) AS DATE) AS billing_month,
       count(*) AS line_count,
       CAST(round(sum(CAST(CAST(l.totalForCustomer AS VARCHAR) AS DECIMAL(28, 10))), 2) AS DOUBLE) AS total
FROM line_rows
WHERE regexp_matches(l.chargeStartDate, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?Z?$')
  AND try_strptime(left(l.chargeStartDate, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
GROUP BY ALL"""

LINES_OF_G_INVOICES_SQL = f"""WITH {ITEMS_CTE}, {LINES_CTE}
SELECT r.invoice_id, r.page_no, r.position, r.l.customerName AS customerName,
       r.l.totalForCustomer AS totalForCustomer, p.billing_period_start
FROM line_rows r JOIN periods p ON p.id = r.invoice_id
WHERE starts_with(p.id, 'G') AND p.period_month IN ('2024-07', '2024-08')"""

UNION_PERIODS_SQL = f"""WITH {ITEMS_CTE}, {LINES_CTE},
view AS (
    SELECT p.period_month AS period, r.invoice_id, r.page_no, r.position,
           r.l.customerName AS customerName, r.l.subscriptionId AS subscriptionId, r.l.skuName AS skuName,
           r.l.unitPrice AS unitPrice, r.l.quantity AS quantity, r.l.totalForCustomer AS totalForCustomer
    FROM line_rows r JOIN periods p ON p.id = r.invoice_id
)
SELECT * FROM view WHERE period = '2024-07'
UNION ALL
SELECT * FROM view WHERE period = '2024-08'"""

CUSTOMER_DRILLDOWN_SQL = f"""WITH {ITEMS_CTE}, {LINES_CTE}
SELECT r.l.customerName AS customerName, r.l.subscriptionId AS subscriptionId, r.l.skuName AS skuName,
       r.l.unitPrice AS unitPrice, r.l.quantity AS quantity, r.l.totalForCustomer AS totalForCustomer
FROM line_rows r JOIN periods p ON p.id = r.invoice_id
WHERE p.period_month IN ('2024-07', '2024-08') AND starts_with(r.l.customerName, 'Quill')
ORDER BY skuName NULLS LAST, subscriptionId NULLS LAST"""

_CHARGE_PATTERN = "'^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?Z?$'"
# DuckDB: the accepted charge start of a line's chargeStartDate, else NULL.
CHARGE_START_EXPR = f"""CASE WHEN regexp_matches(l.chargeStartDate, {_CHARGE_PATTERN})
      AND try_strptime(left(l.chargeStartDate, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
    THEN try_strptime(left(l.chargeStartDate, 19), '%Y-%m-%dT%H:%M:%S')
         + to_microseconds(CAST(rpad(substr(regexp_extract(l.chargeStartDate, '\\.(\\d+)', 1), 1, 6), 6, '0') AS BIGINT))
    END"""

SCAN_LINES_SQL = f"""WITH {LINES_CTE}
SELECT invoice_id, page_no, position, unnest(l) FROM line_rows"""

CLEAN_LINES_SQL = f"""WITH {LINES_CTE}
SELECT invoice_id, page_no, position, {", ".join(
    f"coalesce(l.{name}, '') AS {name}" if name in ("subscriptionStartDate", "subscriptionEndDate") else f"l.{name} AS {name}"
    for name in LINE_FIELDS if name not in NOISE_FIELDS
)}
FROM line_rows"""

CHARGE_TIMESTAMPS_SQL = f"""WITH {LINES_CTE}
SELECT invoice_id, page_no, position, l.chargeStartDate AS chargeStartDate, {CHARGE_START_EXPR} AS charge_start
FROM line_rows"""

DUPLICATE_PAGES_SQL = """
SELECT invoice_id, page_no, count(*) AS copies, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       (count(items) = 0 OR count(items) = count(*)) AND count(DISTINCT items) <= 1 AS same_items
FROM line_pages GROUP BY invoice_id, page_no HAVING count(*) > 1"""
