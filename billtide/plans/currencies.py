"""Invoice lines in one currency, at the exchange rates that the usage exports state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billtide.functions.dates import parse_charge_start
from billtide.functions.money import exact, proportion
from billtide.plans.common import LINES_CTE, lines_of
from billtide.plans.lines import CHARGE_START_EXPR, KEY
from billtide.plans.usage import EXPORT_CTE, current_usage_records


def exchange_rates(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Units of each billing currency that one unit of ``target`` cost, by date of the rate.

    Should records disagree on a day's rate, the highest counts.
    """
    fields = ["BillingCurrency", "PricingCurrency", "PCToBCExchangeRate", "PCToBCExchangeRateDate"]
    records = current_usage_records(spark, tables_dir, keep=[], fields=fields)
    stated = records.where((F.col("PricingCurrency") == target) & (F.col("BillingCurrency") != target) & (F.col("PCToBCExchangeRate") > 0))
    dated = stated.where("PCToBCExchangeRateDate is not null")
    return dated.groupBy(F.col("BillingCurrency").alias("currency"), F.col("PCToBCExchangeRateDate").cast("date").alias("rate_date")).agg(
        F.max("PCToBCExchangeRate").alias("rate")
    )


def lines_in_one_currency(spark: SparkSession, tables_dir: str, target: str = "USD") -> DataFrame:
    """Every invoice line's amount in ``target``, at the last rate dated on or before its charge.

    Each rate is written out for the days it holds, up to the next one, so lines
    find theirs by an equal day instead of a search; later charges use the last.
    ``problem`` says why a line has no converted amount: no amount, no charge
    date, or no rate yet on that day.
    """
    rates = exchange_rates(spark, tables_dir, target).persist()  # a row per currency and day, used twice
    by_date = Window.partitionBy("currency").orderBy("rate_date")
    until = F.coalesce(F.date_sub(F.lead("rate_date").over(by_date), 1), F.col("rate_date"))
    days = rates.withColumn("until", until).withColumn("rate_day", F.explode(F.sequence("rate_date", "until")))
    last = rates.groupBy("currency").agg(F.max("rate_date").alias("last_day"))

    lines = lines_of(spark, tables_dir, ["currency", "chargeStartDate", "totalForCustomer"])
    charged = lines.withColumn("charge_day", parse_charge_start(F.col("chargeStartDate")).cast("date")).join(last, "currency", "left")
    rated = charged.withColumn("rate_day", F.when(F.col("charge_day").isNotNull(), F.least("charge_day", "last_day"))).join(days, ["currency", "rate_day"], "left")
    amount, same = exact(F.col("totalForCustomer")), F.col("currency") == target
    one = F.lit(1).cast("decimal(38,18)")
    converted = F.when(same, F.round(amount, 2)).otherwise(proportion(amount, one, exact(F.col("rate"))))
    problem = (
        F.when(amount.isNull(), "no amount")
        .when(F.coalesce(same, F.lit(False)), None)
        .when(F.col("charge_day").isNull(), "no charge date")
        .when(F.col("rate").isNull(), "no rate")
    )
    return rated.select(*KEY, "currency", "charge_day", "totalForCustomer", "rate_date", "rate", converted.cast("double").alias("converted"), problem.alias("problem"))


# DuckDB statement of what the job above returns with default parameters.
LINES_IN_DOLLARS_SQL = f"""WITH {EXPORT_CTE}, {LINES_CTE},
rates AS (
    SELECT json_extract_string(line, '$.BillingCurrency') AS currency,
           CAST(left(json_extract_string(line, '$.PCToBCExchangeRateDate'), 10) AS DATE) AS rate_date,
           max(CAST(json_extract_string(line, '$.PCToBCExchangeRate') AS DOUBLE)) AS rate
    FROM records
    WHERE json_extract_string(line, '$.PricingCurrency') = 'USD' AND json_extract_string(line, '$.BillingCurrency') <> 'USD'
      AND CAST(json_extract_string(line, '$.PCToBCExchangeRate') AS DOUBLE) > 0
      AND json_extract_string(line, '$.PCToBCExchangeRateDate') IS NOT NULL
    GROUP BY 1, 2
),
charged AS (
    SELECT invoice_id, page_no, position, l.currency AS currency, CAST({CHARGE_START_EXPR} AS DATE) AS charge_day, l.totalForCustomer AS total
    FROM line_rows
)
SELECT c.invoice_id, c.page_no, c.position, c.currency, c.charge_day, c.total AS totalForCustomer, r.rate_date, r.rate,
       round(CASE WHEN c.currency = 'USD' THEN CAST(CAST(c.total AS VARCHAR) AS DECIMAL(28, 10)) ELSE c.total / r.rate END, 2) AS converted,
       CASE WHEN c.total IS NULL THEN 'no amount' WHEN c.currency = 'USD' THEN NULL WHEN c.charge_day IS NULL THEN 'no charge date'
            WHEN r.rate IS NULL THEN 'no rate' END AS problem
FROM charged c ASOF LEFT JOIN rates r ON c.currency = r.currency AND c.charge_day >= r.rate_date"""
