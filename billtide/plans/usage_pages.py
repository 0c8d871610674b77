"""Billed usage from the paged responses of each invoice, and its reconciliation.

A page is one ``(invoice_id, page_no)``; a page stored more than once counts
once, as the copy fetched last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billtide.functions.money import exact_sum, money
from billtide.plans.common import ITEMS_CTE, output_dir_for, periods_of
from billtide.plans.usage import EXPORT_CTE, current_usage_records
from billtide.session import apply_sql_defaults
from billtide.sinks.files import write_parquet
from billtide.sources.invoices import item_field_names
from billtide.sources.lines import unique_line_pages
from billtide.sources.tables import read_billing_table


def usage_pages_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed usage pages of ``tables_dir``."""
    apply_sql_defaults(spark)
    return read_billing_table(spark, tables_dir, "usage_pages")


def page_completeness(usage_pages: DataFrame) -> DataFrame:
    """Per invoice: its distinct pages, its last page number, and whether all pages arrived.

    Complete means pages 1 to n without a gap, the last one without a
    continuation token. Only page headers are read and shuffled.
    """
    latest = usage_pages.groupBy("invoice_id", "page_no").agg(
        F.max_by("continuation_token", "fetched_at").alias("continuation_token")
    )
    per_invoice = latest.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.min("page_no").alias("first_page"),
        F.max("page_no").alias("last_page"),
        F.max_by("continuation_token", "page_no").alias("next_token"),
    )
    whole = (F.col("first_page") == 1) & (F.col("last_page") == F.col("pages")) & F.col("next_token").isNull()
    return per_invoice.select(
        "invoice_id", "pages", "last_page", F.col("next_token").isNotNull().alias("more_expected"), whole.alias("complete")
    )


def page_records(pages: DataFrame, periods: DataFrame) -> DataFrame:
    """One row per item of the given pages, with the billing month of its invoice.

    ``billing_month`` is null when the invoice was never listed or its period
    is not a valid month.
    """
    month = F.when(F.col("period_month").rlike(r"^[0-9]{4}-[0-9]{2}\z"), F.concat("period_month", F.lit("-01")))
    months = periods.select(F.col("id").alias("invoice_id"), F.try_to_date(month, "yyyy-MM-dd").alias("billing_month"))
    items = pages.join(months, "invoice_id", "left").select(
        "invoice_id", "page_no", "billing_month", F.posexplode("items").alias("position", "item")
    )
    return items.select(
        "invoice_id",
        "page_no",
        F.col("position").cast("int").alias("position"),
        "billing_month",
        *[F.col("item")[name].alias(name) for name in item_field_names(pages)],
    )


def complete_usage_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed usage records of every invoice whose pages all arrived."""
    pages = usage_pages_of(spark, tables_dir)
    complete = page_completeness(pages).filter("complete").select("invoice_id")
    return page_records(
        unique_line_pages(pages).join(complete, "invoice_id", "left_semi"), periods_of(spark, tables_dir)
    )


def usage_paged_scan(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Billed usage records of complete invoices; the others are reported, not loaded.

    The report, ``incomplete_invoices`` under ``output_dir``, has one row per
    invoice that lacks pages.
    """
    out = output_dir_for(spark, "usage_paged_scan", output_dir)
    incomplete = page_completeness(usage_pages_of(spark, tables_dir)).filter("NOT complete").drop("complete")
    write_parquet(incomplete, f"{out}/incomplete_invoices")
    return complete_usage_records(spark, tables_dir)


def usage_billing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported usage against billed usage, per month, currency and subscription.

    Finds usage that was never billed or billed at another amount. Both sides
    go through one aggregation; a group with a null in its key never matches
    the other side and keeps a row of its own.
    """
    exported = current_usage_records(
        spark, tables_dir, keep=["billing_month"], fields=["BillingCurrency", "SubscriptionId", "BillingPreTaxTotal"]
    ).withColumnsRenamed(
        {"BillingCurrency": "currency", "SubscriptionId": "subscription_id", "BillingPreTaxTotal": "amount"}
    )
    billed = complete_usage_records(spark, tables_dir).select(
        "billing_month",
        F.col("subscriptionId").alias("subscription_id"),
        F.col("billingPreTaxTotal").alias("amount"),
        F.col("billingCurrency").alias("currency"),
    )
    rows = exported.withColumn("billed", F.lit(False)).unionByName(billed.withColumn("billed", F.lit(True)))
    key = ["billing_month", "currency", "subscription_id"]
    unmatched_side = F.when(F.greatest(*[F.col(c).isNull() for c in key]), F.col("billed"))
    groups = rows.groupBy(*key, unmatched_side.alias("side")).agg(
        F.count_if(~F.col("billed")).alias("exported_records"),
        F.count_if("billed").alias("billed_records"),
        exact_sum(F.when(~F.col("billed"), F.col("amount"))).alias("exported"),
        exact_sum(F.when(F.col("billed"), F.col("amount"))).alias("invoiced"),
    )
    return groups.select(
        *key,
        "exported_records",
        "billed_records",
        money(F.col("exported")).alias("exported_total"),
        money(F.col("invoiced")).alias("billed_total"),
        money(F.col("exported") - F.col("invoiced")).alias("diff"),
    )


# DuckDB statements of what the jobs above return.
USAGE_PAGES_CTE = f"""{ITEMS_CTE},
latest_usage_pages AS (
    SELECT * FROM usage_pages
    QUALIFY row_number() OVER (PARTITION BY invoice_id, page_no ORDER BY fetched_at DESC) = 1
),
complete_invoices AS (
    SELECT invoice_id FROM latest_usage_pages GROUP BY invoice_id
    HAVING min(page_no) = 1 AND max(page_no) = count(*) AND arg_max_null(continuation_token, page_no) IS NULL
),
usage_items AS (
    SELECT invoice_id, page_no, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position, unnest(items) AS item
    FROM latest_usage_pages
),
staged_usage AS (
    SELECT u.invoice_id, u.page_no, u.position,
           CAST(try_strptime(p.period_month || '-01', '%Y-%m-%d') AS DATE) AS billing_month, u.item
    FROM usage_items u LEFT JOIN periods p ON p.id = u.invoice_id
),
billed_usage AS (SELECT * FROM staged_usage SEMI JOIN complete_invoices USING (invoice_id))"""

STAGED_USAGE_SQL = f"""WITH {USAGE_PAGES_CTE}
SELECT invoice_id, page_no, position, billing_month, unnest(item) FROM staged_usage"""

PAGED_USAGE_SQL = f"""WITH {USAGE_PAGES_CTE}
SELECT invoice_id, page_no, position, billing_month, unnest(item) FROM billed_usage"""

USAGE_BILLING_SQL = f"""WITH {USAGE_PAGES_CTE}, {EXPORT_CTE},
exported AS (
    SELECT billing_month, json_extract_string(line, '$.BillingCurrency') AS currency,
           json_extract_string(line, '$.SubscriptionId') AS subscription_id, count(*) AS n,
           sum(CAST(CAST(TRY_CAST(json_extract_string(line, '$.BillingPreTaxTotal') AS DOUBLE) AS VARCHAR)
               AS DECIMAL(28, 10))) AS total
    FROM records GROUP BY ALL
),
billed AS (
    SELECT billing_month, item.billingCurrency AS currency, item.subscriptionId AS subscription_id, count(*) AS n,
           sum(CAST(CAST(item.billingPreTaxTotal AS VARCHAR) AS DECIMAL(28, 10))) AS total
    FROM billed_usage GROUP BY ALL
)
SELECT coalesce(e.billing_month, b.billing_month) AS billing_month, coalesce(e.currency, b.currency) AS currency,
       coalesce(e.subscription_id, b.subscription_id) AS subscription_id,
       coalesce(e.n, 0) AS exported_records, coalesce(b.n, 0) AS billed_records,
       CAST(round(e.total, 2) AS DOUBLE) AS exported_total, CAST(round(b.total, 2) AS DOUBLE) AS billed_total,
       CAST(round(e.total - b.total, 2) AS DOUBLE) AS diff
FROM exported e FULL JOIN billed b
  ON e.billing_month = b.billing_month AND e.currency = b.currency AND e.subscription_id = b.subscription_id"""
