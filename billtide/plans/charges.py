"""Jobs that read invoice lines by the days they charge: cost per day, and days billed twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billtide.functions.money import money
from billtide.operators import charge_days as cd
from billtide.plans.common import LINES_CTE, lines_of, output_dir_for
from billtide.plans.lines import CHARGE_START_EXPR, KEY
from billtide.sinks.files import write_parquet


def daily_charge_allocation(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every invoice line's amount spread over the days it pays for, per customer, currency and day.

    Lines without an amount or a usable pair of dates are written to
    ``<out>/set_aside`` with the reason; they are part of no day's amount.
    """
    out = output_dir_for(spark, "daily_charge_allocation", output_dir)
    lines = lines_of(spark, tables_dir, ["customerId", "currency", *cd.CHARGE_DAY_FIELDS])
    judged = cd.with_charge_days(lines).withColumn("reason", cd.not_spread_reason())
    write_parquet(judged.where("reason is not null").select(*KEY, *cd.CHARGE_DAY_FIELDS, "reason"), f"{out}/set_aside")
    spread = judged.where("reason is null").withColumnsRenamed({"customerId": "customer_id"})
    return cd.daily_amounts(spread, ["customer_id", "currency"])


def double_billed_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods for which a subscription was charged more than once for the same product.

    Credits, lines without a subscription and lines without usable dates can't
    bill a day twice and are left out.
    """
    names = {"subscriptionId": "subscription_id", "productId": "product_id", "skuId": "sku_id"}
    lines = cd.with_charge_days(lines_of(spark, tables_dir, [*names, "currency", *cd.CHARGE_DAY_FIELDS]))
    charging = lines.where(cd.not_spread_reason().isNull() & F.col("subscriptionId").isNotNull() & (F.col("totalForCustomer") > 0))
    found = cd.overlapping_charges(charging.withColumnsRenamed(names), [*names.values(), "currency"])
    return found.withColumn("amount", money(F.col("amount")))


# DuckDB statements of what the jobs above return. Both turn every line into one row per day.
_DAYS_CTE = f"""{LINES_CTE},
dated AS (
    SELECT invoice_id, page_no, position, l, CAST(CAST(l.totalForCustomer AS VARCHAR) AS DECIMAL(28, 10)) AS total,
           CAST({CHARGE_START_EXPR} AS DATE) AS first_day,
           CAST({CHARGE_START_EXPR.replace("chargeStartDate", "chargeEndDate")} AS DATE) AS last_day
    FROM line_rows
),
line_days AS (
    SELECT *, last_day - first_day + 1 AS days, unnest(range(last_day - first_day + 1)) AS day_no
    FROM dated WHERE total IS NOT NULL AND last_day >= first_day
)"""

DAILY_ALLOCATION_SQL = f"""WITH {_DAYS_CTE},
cents AS (SELECT *, CAST(round(total, 2) * 100 AS BIGINT) AS cents FROM line_days)
SELECT l.customerId AS customer_id, l.currency AS currency, first_day + CAST(day_no AS INTEGER) AS day, count(*) AS charges,
       CAST(sum(CAST(trunc(cents / days) AS BIGINT)
                + CASE WHEN day_no < abs(cents - CAST(trunc(cents / days) AS BIGINT) * days) THEN sign(cents) ELSE 0 END) AS DOUBLE) / 100 AS amount
FROM cents GROUP BY ALL"""

DOUBLE_BILLED_SQL = f"""WITH {_DAYS_CTE},
charges AS (
    SELECT l.subscriptionId AS s, l.productId AS p, l.skuId AS k, l.currency AS c, total, first_day, last_day,
           first_day + CAST(day_no AS INTEGER) AS day
    FROM line_days WHERE total > 0 AND l.subscriptionId IS NOT NULL
),
doubled AS (SELECT s, p, k, c, day, count(*) AS n FROM charges GROUP BY ALL HAVING count(*) > 1),
runs AS (
    SELECT s, p, k, c, min(day) AS from_date, max(day) AS to_date, max(n) AS most_charges
    FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY s, p, k, c ORDER BY day) AS INTEGER) AS run FROM doubled)
    GROUP BY s, p, k, c, run
)
SELECT r.s AS subscription_id, r.p AS product_id, r.k AS sku_id, r.c AS currency, r.from_date, r.to_date, r.most_charges,
       count(*) AS charges, CAST(round(sum(x.total), 2) AS DOUBLE) AS amount
FROM runs r JOIN charges x
  ON x.s = r.s AND x.p IS NOT DISTINCT FROM r.p AND x.k IS NOT DISTINCT FROM r.k AND x.c IS NOT DISTINCT FROM r.c
 AND x.day = greatest(x.first_day, r.from_date) AND x.day <= r.to_date
GROUP BY ALL"""
