"""Customer jobs across billing months: the names customers went by, and why their spend changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billtide.functions.dates import month_start
from billtide.functions.money import exact_sum, proportion
from billtide.plans.common import ITEMS_CTE, LINES_CTE, lines_of, periods_of


def customer_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's names with the months they were valid.

    A customer is a customer id, so a renamed one stays one and two that share a
    name stay apart. A month's name is the one on most of its lines. Lines are
    counted per invoice and name before anything is joined.
    """
    lines = lines_of(spark, tables_dir, ["customerId", "customerName"])
    named = lines.where("customerId is not null and customerName is not null")
    counts = named.groupBy("invoice_id", F.col("customerId").alias("customer_id"), F.col("customerName").alias("customer_name")).agg(F.count("*").alias("lines"))
    periods = periods_of(spark, tables_dir).select(F.col("id").alias("invoice_id"), month_start(F.col("billing_period_start")).alias("month"))
    per_month = counts.join(periods.where("month is not null"), "invoice_id").groupBy("customer_id", "month", "customer_name").agg(F.sum("lines").alias("lines"))
    chosen = per_month.groupBy("customer_id", "month").agg(F.min(F.struct(-F.col("lines"), "customer_name"))["customer_name"].alias("customer_name"))

    by_month = Window.partitionBy("customer_id").orderBy("month")
    renamed = F.coalesce(F.col("customer_name") != F.lag("customer_name").over(by_month), F.lit(True))
    series = chosen.withColumn("renamed", renamed.cast("int")).withColumn("series", F.sum("renamed").over(by_month))
    rows = series.groupBy("customer_id", "series").agg(F.first("customer_name").alias("customer_name"), F.min("month").alias("valid_from"), F.count("*").alias("months"))
    rows = rows.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("series")))
    bearers = rows.groupBy("customer_name").agg((F.countDistinct("customer_id") - 1).alias("shared_with"))
    return rows.join(bearers, "customer_name").select("customer_id", "customer_name", "valid_from", "valid_to", "months", "shared_with")


def spend_change_breakdown(spark: SparkSession, tables_dir: str, month_a: str = "2024-07", month_b: str = "2024-08") -> DataFrame:
    """Why spend changed between two months: started or stopped products, quantity, or price.

    One pass over the lines totals both months per customer and product; the
    levels above (customer, product, all) are sums of those rounded rows, so they
    add up to each other to the cent.
    """
    periods = periods_of(spark, tables_dir).where(F.col("period_month").isin(month_a, month_b))
    lines = lines_of(spark, tables_dir, ["customerId", "skuName", "currency", "quantity", "totalForCustomer"])
    dated = lines.join(periods.select(F.col("id").alias("invoice_id"), "period_month"), "invoice_id")
    sides = {"a": F.col("period_month") == month_a, "b": F.col("period_month") == month_b}
    keys = [F.col("currency"), F.col("customerId").alias("customer_id"), F.col("skuName").alias("sku_name")]
    groups = dated.groupBy(*keys).agg(
        *[F.count_if(inside).alias(f"lines_{side}") for side, inside in sides.items()],
        *[F.coalesce(F.round(exact_sum(F.when(inside, F.col("totalForCustomer"))), 2), F.lit(0)).cast("decimal(28,2)").alias(f"total_{side}") for side, inside in sides.items()],
        *[F.coalesce(exact_sum(F.when(inside, F.col("quantity"))), F.lit(0)).alias(f"quantity_{side}") for side, inside in sides.items()],
    )
    both = (F.col("lines_a") > 0) & (F.col("lines_b") > 0)
    none = F.lit(0).cast("decimal(28,2)")
    by_quantity = F.coalesce(proportion(F.col("total_a"), F.col("quantity_a") - F.col("quantity_b"), F.col("quantity_a")), none)
    causes = (
        groups.withColumn("diff", F.col("total_a") - F.col("total_b"))
        .withColumn("started", F.when(F.col("lines_a") == 0, -F.col("total_b")).otherwise(none))
        .withColumn("stopped", F.when(F.col("lines_b") == 0, F.col("total_a")).otherwise(none))
        .withColumn("quantity_effect", F.when(both, by_quantity).otherwise(none))
        .withColumn("price_effect", F.when(both, F.col("diff") - F.col("quantity_effect")).otherwise(none))
    )
    levels = {"customer_sku": ["currency", "customer_id", "sku_name"], "customer": ["currency", "customer_id"], "sku": ["currency", "sku_name"], "total": ["currency"]}
    amounts = ["total_a", "total_b", "diff", "started", "stopped", "quantity_effect", "price_effect"]
    summed = causes.groupingSets([[F.col(c) for c in columns] for columns in levels.values()], "currency", "customer_id", "sku_name").agg(
        F.grouping("customer_id").alias("all_customers"), F.grouping("sku_name").alias("all_skus"), *[F.sum(name).cast("double").alias(name) for name in amounts]
    )
    level = (
        F.when((F.col("all_customers") == 0) & (F.col("all_skus") == 0), "customer_sku")
        .when(F.col("all_customers") == 0, "customer")
        .when(F.col("all_skus") == 0, "sku")
        .otherwise("total")
    )
    return summed.select(level.alias("level"), "currency", "customer_id", "sku_name", *amounts)


# DuckDB statements of what the jobs above return with default parameters.
NAME_HISTORY_SQL = f"""WITH {ITEMS_CTE}, {LINES_CTE},
named AS (
    SELECT r.l.customerId AS customer_id, r.l.customerName AS customer_name,
           CAST(date_trunc('month', p.billing_period_start) AS DATE) AS month
    FROM line_rows r JOIN periods p ON p.id = r.invoice_id
    WHERE r.l.customerId IS NOT NULL AND r.l.customerName IS NOT NULL AND p.billing_period_start IS NOT NULL
),
chosen AS (
    SELECT customer_id, month, customer_name FROM named GROUP BY customer_id, month, customer_name
    QUALIFY row_number() OVER (PARTITION BY customer_id, month ORDER BY count(*) DESC, encode(customer_name)) = 1
),
begins AS (
    SELECT * FROM chosen
    QUALIFY customer_name IS DISTINCT FROM lag(customer_name) OVER (PARTITION BY customer_id ORDER BY month)
),
spans AS (SELECT *, lead(month) OVER (PARTITION BY customer_id ORDER BY month) AS valid_to FROM begins)
SELECT s.customer_id, s.customer_name, s.month AS valid_from, s.valid_to,
       (SELECT count(*) FROM chosen c WHERE c.customer_id = s.customer_id AND c.month >= s.month
            AND (s.valid_to IS NULL OR c.month < s.valid_to)) AS months,
       (SELECT count(DISTINCT o.customer_id) - 1 FROM begins o WHERE o.customer_name = s.customer_name) AS shared_with
FROM spans s"""

SPEND_CHANGE_SQL = f"""WITH {ITEMS_CTE}, {LINES_CTE},
dated AS (
    SELECT r.l.currency AS currency, r.l.customerId AS customer_id, r.l.skuName AS sku_name, p.period_month = '2024-07' AS a,
           CAST(CAST(r.l.totalForCustomer AS VARCHAR) AS DECIMAL(28, 10)) AS total,
           CAST(CAST(r.l.quantity AS VARCHAR) AS DECIMAL(28, 10)) AS quantity
    FROM line_rows r JOIN periods p ON p.id = r.invoice_id WHERE p.period_month IN ('2024-07', '2024-08')
),
groups AS (
    SELECT currency, customer_id, sku_name, count(*) FILTER (WHERE a) AS lines_a, count(*) FILTER (WHERE NOT a) AS lines_b,
           coalesce(round(sum(total) FILTER (WHERE a), 2), 0) AS total_a,
           coalesce(round(sum(total) FILTER (WHERE NOT a), 2), 0) AS total_b,
           CAST(coalesce(sum(quantity) FILTER (WHERE a), 0) * 10000 AS HUGEINT) AS q_a,
           CAST(coalesce(sum(quantity) FILTER (WHERE NOT a), 0) * 10000 AS HUGEINT) AS q_b
    FROM dated GROUP BY ALL
),
effects AS (
    SELECT *, total_a - total_b AS diff, CAST(total_a * 100 AS HUGEINT) * (q_a - q_b) AS product,
           CASE WHEN lines_a > 0 AND lines_b > 0 AND q_a <> 0
                THEN CAST(sign(product) * sign(q_a) * ((2 * abs(product) + abs(q_a)) // (2 * abs(q_a))) AS DECIMAL(28, 2)) / 100
                ELSE 0 END AS quantity_effect
    FROM groups
)
SELECT CASE grouping_id(customer_id, sku_name) WHEN 0 THEN 'customer_sku' WHEN 1 THEN 'customer' WHEN 2 THEN 'sku' ELSE 'total' END AS level,
       currency, customer_id, sku_name, CAST(sum(total_a) AS DOUBLE) AS total_a, CAST(sum(total_b) AS DOUBLE) AS total_b,
       CAST(sum(diff) AS DOUBLE) AS diff, CAST(sum(CASE WHEN lines_a = 0 THEN -total_b ELSE 0 END) AS DOUBLE) AS started,
       CAST(sum(CASE WHEN lines_b = 0 THEN total_a ELSE 0 END) AS DOUBLE) AS stopped,
       CAST(sum(quantity_effect) AS DOUBLE) AS quantity_effect,
       CAST(sum(CASE WHEN lines_a > 0 AND lines_b > 0 THEN diff - quantity_effect ELSE 0 END) AS DOUBLE) AS price_effect
FROM effects
GROUP BY GROUPING SETS ((currency, customer_id, sku_name), (currency, customer_id), (currency, sku_name), (currency))"""
