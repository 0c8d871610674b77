"""Caller SQL over the billing tables registered as named views."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from billtide.plans.common import items_of, lines_of, periods_of
from billtide.sources.tables import register_billing_views

# Example query: each customer's invoiced total per billing month, using a
# common table expression over the derived views.
MONTHLY_CUSTOMER_SPEND_SQL = """
WITH line_months AS (
    SELECT p.period_month, l.customerName, l.totalForCustomer
    FROM invoice_lines l
    JOIN invoice_periods p ON p.id = l.invoice_id
)
SELECT period_month,
       customerName AS customer_name,
       COUNT(*) AS line_count,
       CAST(ROUND(SUM(CAST(totalForCustomer AS DECIMAL(28, 10))), 2) AS DOUBLE) AS total
FROM line_months
GROUP BY period_month, customerName
"""


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register the landed tables and the derived views.

    Derived views: ``invoice_items`` (listing items in arrival order),
    ``invoice_periods`` (each id's last-listed period) and ``invoice_lines``
    (every line, each stored page once).
    """
    names = register_billing_views(spark, tables_dir)
    if "invoice_pages" in names:
        items_of(spark, tables_dir).createOrReplaceTempView("invoice_items")
        periods_of(spark, tables_dir).createOrReplaceTempView("invoice_periods")
        names += ["invoice_items", "invoice_periods"]
    if "line_pages" in names:
        lines_of(spark, tables_dir).createOrReplaceTempView("invoice_lines")
        names.append("invoice_lines")
    return names


def sql_over_views(
    spark: SparkSession,
    tables_dir: str,
    sql: str = MONTHLY_CUSTOMER_SPEND_SQL,
    args: dict[str, Any] | None = None,
) -> DataFrame:
    """Run ``sql`` (with optional named parameters) over the registered views.

    Earlier results can be queried by registering them as views first. Errors
    in the SQL raise.
    """
    register_views(spark, tables_dir)
    return spark.sql(sql, args or None)
