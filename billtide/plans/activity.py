"""Activity jobs: who is active over any range of months, and when metered resources run or idle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billtide.functions.dates import month_start
from billtide.functions.money import exact_sum, money
from billtide.plans.common import ITEMS_CTE, LINES_CTE, lines_of, output_dir_for, periods_of
from billtide.plans.usage import EXPORT_CTE, current_usage_records
from billtide.sinks.files import write_parquet

SKETCH_BITS = 14  # 16,384 registers: a standard error of about 0.8 %
SPANS = (1, 3, 12)


def last_months(month: Column, spans: tuple[int, ...] = SPANS) -> Column:
    """The spans (months, last_month) that a month belongs to, one row each."""

    def ending(span: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(span - 1)), lambda later: F.struct(F.lit(span).alias("months"), F.add_months(month, later).alias("last_month")))

    return F.inline(F.concat(*map(ending, spans)))


def active_in(sketches: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Estimated distinct ids of each kind over the spans that end in each month.

    ``sketches``: month, kind and sketch, any number of rows for a month, so
    months can be added to the stored ones without reading older lines.
    """
    spread = sketches.select("month", "kind", "sketch", last_months(F.col("month"), spans))
    merged = spread.groupBy("kind", "months", "last_month").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("kind", "months", "last_month", F.hll_sketch_estimate("sketch").alias("estimated"))


def active_customers(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Customers and subscriptions invoiced over the last 1, 3 and 12 months, as of every month.

    Each month's ids are stored as mergeable sketches of a few kilobytes in
    ``<output>/activity``; the estimates come from those alone. The exact count
    beside them shows the error. Ids that are null don't count, nor do lines of
    invoices without a billing month.
    """
    periods = periods_of(spark, tables_dir).select(F.col("id").alias("invoice_id"), month_start(F.col("billing_period_start")).alias("month")).where("month is not null")
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(name).alias("id")) for kind, name in (("customer", "customerId"), ("subscription", "subscriptionId"))])
    ids = lines_of(spark, tables_dir, ["customerId", "subscriptionId"]).select("invoice_id", F.inline(kinds)).where("id is not null")

    per_invoice = ids.groupBy("invoice_id", "kind").agg(F.hll_sketch_agg("id", SKETCH_BITS).alias("sketch"))
    per_month = per_invoice.join(periods, "invoice_id").groupBy("month", "kind").agg(F.hll_union_agg("sketch").alias("sketch"))
    path = f"{output_dir_for(spark, 'active-customers', output_dir)}/activity"
    write_parquet(per_month, path)
    sketches = spark.read.schema(per_month.schema).parquet(path)

    seen = ids.distinct().join(periods, "invoice_id").select("month", "kind", "id").distinct()
    exact = seen.select("kind", "id", last_months(F.col("month"))).groupBy("kind", "months", "last_month").agg(F.countDistinct("id").alias("exact"))
    ended = sketches.select(F.col("month").alias("last_month")).distinct()
    both = active_in(sketches).join(exact, ["kind", "months", "last_month"]).join(ended, "last_month", "left_semi")
    return both.select("kind", "months", "last_month", "estimated", "exact", (F.col("estimated") / F.col("exact") - 1).alias("error"))


def usage_runs(spark: SparkSession, tables_dir: str, idle_days: int = 7) -> DataFrame:
    """Runs of use of every subscription and meter, broken where more than ``idle_days`` days pass without use.

    ``idle_before`` counts the days without use since the run before; it is null
    for the first. A resource that stops and starts again shows as several runs.
    Records without a usage date belong to no run.
    """
    records = current_usage_records(spark, tables_dir, keep=[], fields=["BillingCurrency", "SubscriptionId", "MeterId", "UsageDate", "BillingPreTaxTotal"])
    keys = ["currency", "subscription_id", "meter_id"]
    named = [F.col(name).alias(key) for name, key in zip(("BillingCurrency", "SubscriptionId", "MeterId"), keys, strict=True)]
    daily = records.where("UsageDate is not null").groupBy(*named, F.col("UsageDate").alias("day")).agg(exact_sum(F.col("BillingPreTaxTotal")).alias("cost"))
    # Half a day more than the longest pause within a run, so that clock changes don't matter.
    session = F.session_window(F.col("day").cast("timestamp"), f"{24 * (idle_days + 1) + 12} hours")
    runs = daily.groupBy(*keys, session).agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("days_used"), money(F.sum("cost")).alias("cost")
    )
    before = F.lag("last_day").over(Window.partitionBy(*keys).orderBy("first_day"))
    return runs.select(*keys, "first_day", "last_day", "days_used", "cost", (F.datediff("first_day", before) - 1).alias("idle_before"))


# DuckDB statements: the exact counts of active_customers, and usage_runs with default parameters.
ACTIVE_EXACT_SQL = f"""WITH {ITEMS_CTE}, {LINES_CTE},
dated AS (
    SELECT CAST(date_trunc('month', p.billing_period_start) AS DATE) AS month, r.l.customerId AS customer, r.l.subscriptionId AS subscription
    FROM line_rows r JOIN periods p ON p.id = r.invoice_id WHERE p.billing_period_start IS NOT NULL
),
ids AS (
    SELECT DISTINCT month, 'customer' AS kind, customer AS id FROM dated WHERE customer IS NOT NULL
    UNION ALL SELECT DISTINCT month, 'subscription', subscription FROM dated WHERE subscription IS NOT NULL
)
SELECT i.kind, s.months, e.month AS last_month, count(DISTINCT i.id) AS exact
FROM (SELECT DISTINCT month FROM ids) e CROSS JOIN (VALUES (1), (3), (12)) s(months)
JOIN ids i ON i.month <= e.month AND i.month > e.month - to_months(s.months)
GROUP BY ALL"""

USAGE_RUNS_SQL = f"""WITH {EXPORT_CTE},
dated AS (
    SELECT json_extract_string(line, '$.BillingCurrency') AS currency, json_extract_string(line, '$.SubscriptionId') AS subscription_id,
           json_extract_string(line, '$.MeterId') AS meter_id,
           CAST(try_strptime(left(json_extract_string(line, '$.UsageDate'), 10), '%Y-%m-%d') AS DATE) AS day,
           CAST(CAST(TRY_CAST(json_extract_string(line, '$.BillingPreTaxTotal') AS DOUBLE) AS VARCHAR) AS DECIMAL(28, 10)) AS amount
    FROM records
),
daily AS (SELECT currency, subscription_id, meter_id, day, sum(amount) AS cost FROM dated WHERE day IS NOT NULL GROUP BY ALL),
paused AS (SELECT *, day - lag(day) OVER (PARTITION BY currency, subscription_id, meter_id ORDER BY day) - 1 AS idle FROM daily),
numbered AS (
    SELECT *, count(*) FILTER (WHERE idle > 7) OVER (PARTITION BY currency, subscription_id, meter_id ORDER BY day) AS run FROM paused
)
SELECT currency, subscription_id, meter_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days_used,
       CAST(round(sum(cost), 2) AS DOUBLE) AS cost, arg_min(idle, day) FILTER (WHERE idle > 7) AS idle_before
FROM numbered GROUP BY currency, subscription_id, meter_id, run"""
