"""Shared inputs of the jobs: items, periods and lines read from a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billtide.operators.invoices import invoice_periods
from billtide.session import apply_sql_defaults, run_dir
from billtide.sources.invoices import invoice_items
from billtide.sources.lines import invoice_lines
from billtide.sources.tables import read_billing_table


def items_of(spark: SparkSession, tables_dir: str, fields: list[str] | None = None) -> DataFrame:
    """Invoice listing items of ``tables_dir`` in arrival order."""
    apply_sql_defaults(spark)
    return invoice_items(read_billing_table(spark, tables_dir, "invoice_pages"), fields)


def periods_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed id with the period of its last listing."""
    return invoice_periods(items_of(spark, tables_dir, ["id", "billingPeriodStartDate"]))


def lines_of(spark: SparkSession, tables_dir: str, fields: list[str] | None = None) -> DataFrame:
    """Invoice lines of ``tables_dir``, each stored page once."""
    apply_sql_defaults(spark)
    return invoice_lines(read_billing_table(spark, tables_dir, "line_pages"), fields)


def output_dir_for(spark: SparkSession, job: str, output_dir: str | None) -> str:
    """The caller's output folder, or a fresh one under the shared folder."""
    return output_dir.rstrip("/") if output_dir else run_dir(spark, job)


# DuckDB common table expressions over the landed tables, used by the SQL
# statements that state what the jobs return: listing items in arrival
# order, each id's last-listed period, each stored page once, and lines.
ITEMS_CTE = """
items AS (
    SELECT page_no, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position, unnest(items) AS item
    FROM invoice_pages
),
flat_items AS (
    SELECT page_no, position, item.id AS id, item.billingPeriodStartDate AS period_text, item
    FROM items
),
periods AS (
    SELECT id, period_text,
           left(period_text, 7) AS period_month,
           CAST(try_strptime(left(period_text, 10), '%Y-%m-%d') AS DATE) AS billing_period_start
    FROM (
        SELECT id, arg_max_null(period_text, page_no * 1000000 + position) AS period_text
        FROM flat_items GROUP BY id
    )
)"""

LINES_CTE = """
pages AS (
    SELECT invoice_id, page_no, continuation_token, items FROM line_pages
    QUALIFY row_number() OVER (PARTITION BY invoice_id, page_no ORDER BY fetched_at DESC) = 1
),
line_rows AS (
    SELECT invoice_id, page_no, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position, unnest(items) AS l
    FROM pages
)"""
