"""Period reconciliation jobs: compare customer spend between billing months.

The flagship job totals each customer's invoiced amount in two billing
months, matches customers across the months with a full outer join, and
reports the difference, plus a one-row header of grand totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billtide.functions.money import exact_sum
from billtide.operators import reconcile as rc
from billtide.operators.lines import with_charge_start
from billtide.plans.common import ITEMS_CTE, LINES_CTE, lines_of, output_dir_for, periods_of
from billtide.plans.lines import CHARGE_START_EXPR
from billtide.plans.usage import EXPORT_CTE, current_usage_records
from billtide.sinks.files import write_csv

#: Line field that customers are matched on; ``customerId`` keeps renamed customers together.
DEFAULT_KEY = "customerName"


def lines_with_period(spark: SparkSession, tables_dir: str, months: list[str] | None = None, key: str = DEFAULT_KEY) -> DataFrame:
    """Lines (``key`` and amount) tagged with their invoice's period month, any prefix."""
    periods = periods_of(spark, tables_dir)
    if months is not None:
        periods = periods.filter(F.col("period_month").isin(months))
    side = periods.select(F.col("id").alias("invoice_id"), "period_month")
    return lines_of(spark, tables_dir, [key, "totalForCustomer"]).join(side, "invoice_id")


def monthly_customer_totals(
    spark: SparkSession, tables_dir: str, months: list[str] | None = None, key: str = DEFAULT_KEY
) -> DataFrame:
    """Exact totals per month and customer, one aggregation for all months.

    ``customer_name`` holds the values of ``key``.
    """
    lines = lines_with_period(spark, tables_dir, months, key)
    return lines.groupBy("period_month", F.col(key).alias("customer_name")).agg(
        F.count(F.lit(1)).alias("line_count"),
        exact_sum(F.col("totalForCustomer")).alias("total"),
    )


def reconciliation_detail(
    spark: SparkSession, tables_dir: str, month_a: str = "2024-07", month_b: str = "2024-08", key: str = DEFAULT_KEY
) -> DataFrame:
    """Detail rows: ``customer_name``, ``total_a``, ``total_b``, ``diff``, sorted."""
    totals = monthly_customer_totals(spark, tables_dir, [month_a, month_b], key)
    return rc.sort_by_diff(rc.period_diff(totals, "period_month", month_a, month_b))


def customer_totals(spark: SparkSession, tables_dir: str, month: str = "2024-07", key: str = DEFAULT_KEY) -> DataFrame:
    """Line count and total per customer (by ``key``) for one billing month."""
    exact = monthly_customer_totals(spark, tables_dir, [month], key)
    return exact.select(
        "customer_name", "line_count", F.round(F.col("total"), 2).cast("double").alias("total")
    )


def period_reconciliation(
    spark: SparkSession,
    tables_dir: str,
    month_a: str = "2024-07",
    month_b: str = "2024-08",
    output_dir: str | None = None,
    key: str = DEFAULT_KEY,
) -> DataFrame:
    """Reconcile two months and write the detail and header CSV reports.

    Customers match on the line field ``key``, whose values ``customer_name`` holds.

    The detail is persisted once and feeds both reports and the returned
    rows. Reports land in ``<output_dir>/recon_detail`` (part files in diff
    order, written in parallel) and ``<output_dir>/recon_header`` (one row,
    one file).
    """
    out = output_dir_for(spark, "period_reconciliation", output_dir)
    detail = reconciliation_detail(spark, tables_dir, month_a, month_b, key).persist()
    write_csv(detail, f"{out}/recon_detail")
    write_csv(rc.recon_header(detail), f"{out}/recon_header", single_file=True)
    return detail


def recon_header(
    spark: SparkSession, tables_dir: str, month_a: str = "2024-07", month_b: str = "2024-08"
) -> DataFrame:
    """Grand totals of the reconciliation detail, in one row."""
    return rc.recon_header(reconciliation_detail(spark, tables_dir, month_a, month_b))


def month_over_month_customer_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile every consecutive pair of billing months over the whole history.

    Pairs run from the first to the last period month among all listed ids.
    Totals are computed once per (month, customer). Each total is then the
    earlier side of the pair starting in its month and the later side of the
    pair starting the month before; one aggregation over those sides compares
    every pair at once. The pair list (one row per month in range) is the
    only thing joined.
    """
    periods = periods_of(spark, tables_dir)
    valid = periods.filter(F.try_to_date(F.col("period_month"), "yyyy-MM").isNotNull())
    bounds = valid.agg(F.min("period_month").alias("first"), F.max("period_month").alias("last"))
    first = F.try_to_date(F.col("first"), "yyyy-MM")
    last = F.try_to_date(F.col("last"), "yyyy-MM")
    pairs = bounds.select(
        F.explode(
            F.when(
                first < last,
                F.sequence(first, F.add_months(last, -1), F.expr("INTERVAL 1 MONTH")),
            ).otherwise(F.array().cast("array<date>"))
        ).alias("start")
    ).select(
        F.date_format("start", "yyyy-MM").alias("month_a"),
        F.date_format(F.add_months("start", 1), "yyyy-MM").alias("month_b"),
    )
    totals = monthly_customer_totals(spark, tables_dir)
    month = F.try_to_date(F.col("period_month"), "yyyy-MM")
    sides = F.array(
        F.struct(F.lit("a").alias("side"), month.alias("start")),
        F.struct(F.lit("b").alias("side"), F.add_months(month, -1).alias("start")),
    )
    sided = totals.filter(month.isNotNull()).select(
        "customer_name", "total", F.explode(sides).alias("s")
    ).select(
        F.date_format("s.start", "yyyy-MM").alias("month_a"),
        "customer_name",
        "total",
        F.col("s.side").alias("_side"),
    )
    in_range = sided.join(pairs, "month_a")
    detail = rc.diff_sides(in_range, keys=("month_a", "month_b"))
    return detail.orderBy("month_a", F.col("diff").desc_nulls_last(), F.col("customer_name").asc_nulls_last())


def usage_vs_invoiced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoiced amounts against metered usage, per charge month, currency and customer.

    Side a: invoice lines with an accepted charge start, summed by the
    charge month, line currency and customer id. Side b: pre-tax billing of
    the usage records of each month's latest export snapshot, by billing
    month, billing currency and customer id. Both are exact sums compared in
    one aggregation, so a customer billed without usage (or using without
    being billed) shows with a null on the other side; null ids never match.
    """
    lines = with_charge_start(lines_of(spark, tables_dir, ["customerId", "currency", "chargeStartDate", "totalForCustomer"]))
    invoiced = (
        lines.filter(F.col("charge_start").isNotNull())
        .groupBy(
            F.date_format("billing_month", "yyyy-MM").alias("month"),
            "currency",
            F.col("customerId").alias("customer_name"),
        )
        .agg(exact_sum(F.col("totalForCustomer")).alias("total"))
        .withColumn("_side", F.lit("a"))
    )
    records = current_usage_records(
        spark, tables_dir, keep=["billing_month"], fields=["CustomerId", "BillingCurrency", "BillingPreTaxTotal"]
    )
    metered = (
        records.groupBy(
            F.date_format("billing_month", "yyyy-MM").alias("month"),
            F.col("BillingCurrency").alias("currency"),
            F.col("CustomerId").alias("customer_name"),
        )
        .agg(exact_sum(F.col("BillingPreTaxTotal")).alias("total"))
        .withColumn("_side", F.lit("b"))
    )
    compared = rc.diff_sides(invoiced.unionByName(metered), keys=("month", "currency"))
    return compared.select(
        F.to_date(F.concat(F.col("month"), F.lit("-01"))).alias("billing_month"),
        "currency",
        F.col("customer_name").alias("customer_id"),
        F.col("total_a").alias("invoiced"),
        F.col("total_b").alias("usage"),
        "diff",
    )


# DuckDB statements of what the jobs above return with default parameters.
_MONTH_TOTALS_CTE = f"""{ITEMS_CTE}, {LINES_CTE},
totals AS (
    SELECT p.period_month, r.l.customerName AS customer_name, count(*) AS line_count,
           sum(CAST(CAST(r.l.totalForCustomer AS VARCHAR) AS DECIMAL(28, 10))) AS total
    FROM line_rows r JOIN periods p ON p.id = r.invoice_id
    GROUP BY ALL
)"""

RECONCILIATION_DETAIL_SQL = f"""WITH {_MONTH_TOTALS_CTE},
detail AS (
    SELECT coalesce(a.customer_name, b.customer_name) AS customer_name,
           CAST(round(a.total, 2) AS DOUBLE) AS total_a,
           CAST(round(b.total, 2) AS DOUBLE) AS total_b,
           CAST(round(a.total - b.total, 2) AS DOUBLE) AS diff
    FROM (SELECT * FROM totals WHERE period_month = '2024-07') a
    FULL OUTER JOIN (SELECT * FROM totals WHERE period_month = '2024-08') b
      ON a.customer_name = b.customer_name
)
SELECT * FROM detail ORDER BY diff DESC NULLS LAST, customer_name NULLS LAST"""

RECON_HEADER_SQL = f"""WITH d AS ({RECONCILIATION_DETAIL_SQL})
SELECT CAST(round(sum(CAST(CAST(total_a AS VARCHAR) AS DECIMAL(28, 10))), 2) AS DOUBLE) AS total_a,
       CAST(round(sum(CAST(CAST(total_b AS VARCHAR) AS DECIMAL(28, 10))), 2) AS DOUBLE) AS total_b,
       CAST(round(sum(CAST(CAST(diff AS VARCHAR) AS DECIMAL(28, 10))), 2) AS DOUBLE) AS diff
FROM d"""

CUSTOMER_TOTALS_SQL = f"""WITH {_MONTH_TOTALS_CTE}
SELECT customer_name, line_count, CAST(round(total, 2) AS DOUBLE) AS total
FROM totals WHERE period_month = '2024-07'"""

MONTH_OVER_MONTH_SQL = f"""WITH {_MONTH_TOTALS_CTE},
bounds AS (SELECT min(period_month) AS first, max(period_month) AS last FROM periods),
pairs AS (
    SELECT strftime(m, '%Y-%m') AS month_a, strftime(m + INTERVAL 1 MONTH, '%Y-%m') AS month_b
    FROM bounds, unnest(generate_series(CAST(strptime(first, '%Y-%m') AS DATE),
                                        CAST(strptime(last, '%Y-%m') AS DATE) - INTERVAL 1 MONTH,
                                        INTERVAL 1 MONTH)) AS g(m)
),
a AS (SELECT pairs.*, customer_name, total FROM totals JOIN pairs ON period_month = month_a),
b AS (SELECT pairs.*, customer_name, total FROM totals JOIN pairs ON period_month = month_b)
SELECT coalesce(a.month_a, b.month_a) AS month_a, coalesce(a.month_b, b.month_b) AS month_b,
       coalesce(a.customer_name, b.customer_name) AS customer_name,
       CAST(round(a.total, 2) AS DOUBLE) AS total_a, CAST(round(b.total, 2) AS DOUBLE) AS total_b,
       CAST(round(a.total - b.total, 2) AS DOUBLE) AS diff
FROM a FULL OUTER JOIN b ON a.month_a = b.month_a AND a.customer_name = b.customer_name"""

USAGE_VS_INVOICED_SQL = f"""WITH {LINES_CTE}, {EXPORT_CTE},
invoiced AS (
    SELECT strftime({CHARGE_START_EXPR}, '%Y-%m') AS month, l.currency AS currency, l.customerId AS customer_id,
           sum(CAST(CAST(l.totalForCustomer AS VARCHAR) AS DECIMAL(28, 10))) AS total
    FROM line_rows WHERE {CHARGE_START_EXPR} IS NOT NULL
    GROUP BY ALL
),
metered AS (
    SELECT strftime(billing_month, '%Y-%m') AS month, json_extract_string(line, '$.BillingCurrency') AS currency,
           json_extract_string(line, '$.CustomerId') AS customer_id,
           sum(CAST(CAST(TRY_CAST(json_extract_string(line, '$.BillingPreTaxTotal') AS DOUBLE) AS VARCHAR)
               AS DECIMAL(28, 10))) AS total
    FROM records GROUP BY ALL
)
SELECT CAST(strptime(coalesce(i.month, m.month) || '-01', '%Y-%m-%d') AS DATE) AS billing_month,
       coalesce(i.currency, m.currency) AS currency, coalesce(i.customer_id, m.customer_id) AS customer_id,
       CAST(round(i.total, 2) AS DOUBLE) AS invoiced, CAST(round(m.total, 2) AS DOUBLE) AS usage,
       CAST(round(i.total - m.total, 2) AS DOUBLE) AS diff
FROM invoiced i FULL OUTER JOIN metered m
  ON i.month IS NOT DISTINCT FROM m.month AND i.currency IS NOT DISTINCT FROM m.currency
 AND i.customer_id = m.customer_id"""
