"""Invoice-line extracts to CSV and Parquet.

Each extract selects invoices (prefix ``G`` and a period rule), joins their
lines, cleans them and writes one output. The join on the invoice id replaces
a per-invoice request loop: all chosen invoices are extracted in one job. What an
extract returns is its output read back, so the lines are joined and cleaned once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billtide.functions.dates import previous_month
from billtide.operators import invoices as inv
from billtide.operators import lines as ln
from billtide.plans.common import ITEMS_CTE, LINES_CTE, lines_of, output_dir_for, periods_of
from billtide.plans.lines import CHARGE_START_EXPR
from billtide.schemas import LINE_FIELDS, NESTED_LINE_FIELDS, NOISE_FIELDS, line_fields_without
from billtide.sinks.files import write_csv, write_parquet, written_csv

EXTRACT_FIELDS = line_fields_without(*NOISE_FIELDS)
SPLIT_FIELDS = line_fields_without(*NESTED_LINE_FIELDS)


def _month_day(month: str):
    return F.lit(f"{month}-01").cast("date")


def charge_month_split(
    spark: SparkSession,
    tables_dir: str,
    months: Iterable[str] = ("2024-07", "2024-08"),
    output_dir: str | None = None,
) -> DataFrame:
    """Re-bucket the lines of two months' G invoices by each line's charge month.

    Accepted lines are written as CSV under ``<out>/by_charge_month``
    partitioned by ``billing_month`` and ``invoice_id``; lines without a usable
    charge date go to ``<out>/rejects`` with the reason. Accepted plus
    rejected lines equal the chosen invoices' lines.
    """
    out = output_dir_for(spark, "charge_month_split", output_dir)
    targets = inv.target_invoices(periods_of(spark, tables_dir), list(months))
    lines = ln.lines_of_invoices(lines_of(spark, tables_dir, SPLIT_FIELDS), targets)
    classified = ln.with_charge_start(lines)
    accepted = ln.default_subscription_dates(classified.filter(F.col("charge_start").isNotNull())).select(
        "invoice_id", *SPLIT_FIELDS, "billing_month"
    )
    rejects = ln.charge_date_rejects(classified)
    write_csv(rejects, f"{out}/rejects")
    written = written_csv(accepted, f"{out}/by_charge_month", partition_by=["billing_month", "invoice_id"])
    return ln.lines_of_invoices(written, targets).select(accepted.columns)


def period_invoice_lines(spark: SparkSession, tables_dir: str, month: str, targets: DataFrame) -> DataFrame:
    """Lines of ``targets`` stamped with ``month``; nested fields as JSON text."""
    lines = ln.lines_of_invoices(lines_of(spark, tables_dir), targets)
    stamped = ln.stringify_line_fields(lines).withColumn("billing_month", _month_day(month))
    return stamped.select("invoice_id", *LINE_FIELDS, "billing_month")


def period_invoice_extract(
    spark: SparkSession, tables_dir: str, month: str = "2024-07", output_dir: str | None = None
) -> DataFrame:
    """Lines of ``month``'s G invoices stamped with the month, one CSV per invoice."""
    out = output_dir_for(spark, "period_invoice_extract", output_dir)
    targets = inv.target_invoices(periods_of(spark, tables_dir), [month])
    rows = period_invoice_lines(spark, tables_dir, month, targets)
    written = written_csv(rows, f"{out}/by_invoice", partition_by=["invoice_id"])
    return ln.lines_of_invoices(written, targets).select(rows.columns)


def latest_period_invoice_extract(spark: SparkSession, tables_dir: str, as_of: str = "2025-01-15") -> DataFrame:
    """Last month's G invoice lines, only when the newest G invoice is from last month.

    The condition is a semi-join of last month's invoices with the one-row
    latest period, so the decision stays on the executors. Nothing is written.
    """
    last_month = previous_month(as_of)
    periods = periods_of(spark, tables_dir)
    latest = inv.latest_billing_period(periods).select(
        F.date_format("latest_period_start", "yyyy-MM").alias("latest_month")
    )
    targets = inv.target_invoices(periods, [last_month])
    targets = targets.join(latest, targets["period_month"] == latest["latest_month"], "left_semi")
    return period_invoice_lines(spark, tables_dir, last_month, targets)


def monthly_invoice_extract(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = "2024-08-15",
    done: DataFrame | Iterable[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Last month's G invoice lines as one CSV snapshot, skipped when already done.

    ``done`` holds the invoice ids already in the current snapshot. When no
    target is pending the job writes nothing and returns no rows; otherwise it
    rewrites the snapshot from every target invoice (not only the pending
    ones), so a rerun never loses earlier invoices.
    """
    out = output_dir_for(spark, "monthly_invoice_extract", output_dir)
    targets = inv.target_invoices(periods_of(spark, tables_dir), [previous_month(as_of)])
    lines = ln.lines_of_invoices(lines_of(spark, tables_dir, EXTRACT_FIELDS), targets)
    rows = lines.select("invoice_id", *EXTRACT_FIELDS)
    pending = targets.join(inv.done_ids(spark, done), "id", "left_anti")
    if pending.isEmpty():
        return rows.limit(0)
    return written_csv(rows, f"{out}/snapshot")


def backfill_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines of every G invoice with its period month as ``invoice_month``."""
    targets = inv.target_invoices(periods_of(spark, tables_dir)).withColumnRenamed("period_month", "invoice_month")
    lines = ln.lines_of_invoices(lines_of(spark, tables_dir, EXTRACT_FIELDS), targets, ["invoice_month"])
    return lines.select("invoice_month", "invoice_id", *EXTRACT_FIELDS)


def invoice_backfill_by_month(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every G invoice's cleaned lines, one CSV output per invoice month.

    Written partitioned by ``invoice_month`` with dynamic overwrite, so a rerun
    replaces only the months it writes and invoices sharing a month all keep
    their rows.
    """
    out = output_dir_for(spark, "invoice_backfill_by_month", output_dir)
    rows = backfill_rows(spark, tables_dir)
    return written_csv(rows, f"{out}/by_invoice_month", partition_by=["invoice_month"])


def invoice_full_load(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every G invoice's cleaned lines as one combined CSV output, overwritten."""
    out = output_dir_for(spark, "invoice_full_load", output_dir)
    rows = backfill_rows(spark, tables_dir)
    return written_csv(rows, f"{out}/full_load")


def write_parquet_by_invoice(
    spark: SparkSession, tables_dir: str, cutoff: str = "2024-04-01", output_dir: str | None = None
) -> DataFrame:
    """G invoice lines from ``cutoff`` on, as Parquet by billing month and invoice.

    Dynamic partition overwrite replaces only the (month, invoice) partitions
    written; other partitions stay.
    """
    out = output_dir_for(spark, "write_parquet_by_invoice", output_dir)
    periods = inv.with_prefix(periods_of(spark, tables_dir)).filter(
        F.col("billing_period_start") >= F.lit(cutoff).cast("date")
    )
    targets = periods.withColumnRenamed("billing_period_start", "billing_month")
    lines = ln.lines_of_invoices(lines_of(spark, tables_dir), targets, ["billing_month"])
    rows = lines.select("invoice_id", "billing_month", *LINE_FIELDS)
    write_parquet(rows, f"{out}/by_invoice", partition_by=["billing_month", "invoice_id"])
    written = spark.read.schema(rows.schema).parquet(f"{out}/by_invoice")
    return ln.lines_of_invoices(written, targets).select(rows.columns)


# DuckDB statements of what the jobs above return with default parameters.
def _line_columns(drop: tuple[str, ...] = (), as_json: tuple[str, ...] = (), default_empty: tuple[str, ...] = ()) -> str:
    columns = []
    for name in LINE_FIELDS:
        if name in drop:
            continue
        if name in as_json:
            columns.append(f"to_json(r.l.{name}) AS {name}")
        elif name in default_empty:
            columns.append(f"coalesce(r.l.{name}, '') AS {name}")
        else:
            columns.append(f"r.l.{name} AS {name}")
    return ", ".join(columns)


_G_LINES = f"""WITH {ITEMS_CTE}, {LINES_CTE}
SELECT {{columns}}
FROM line_rows r JOIN periods p ON p.id = r.invoice_id
WHERE starts_with(p.id, 'G')"""

BACKFILL_SQL = _G_LINES.format(columns="p.period_month AS invoice_month, r.invoice_id, " + _line_columns(NOISE_FIELDS))

MONTHLY_EXTRACT_SQL = (
    _G_LINES.format(columns="r.invoice_id, " + _line_columns(NOISE_FIELDS)) + " AND p.period_month = '2024-07'"
)

PERIOD_EXTRACT_SQL = (
    _G_LINES.format(
        columns="r.invoice_id, " + _line_columns(as_json=NESTED_LINE_FIELDS) + ", DATE '2024-07-01' AS billing_month"
    )
    + " AND p.period_month = '2024-07'"
)

LATEST_PERIOD_EXTRACT_SQL = (
    _G_LINES.format(
        columns="r.invoice_id, " + _line_columns(as_json=NESTED_LINE_FIELDS) + ", DATE '2024-12-01' AS billing_month"
    )
    + " AND p.period_month = '2024-12'"
    + " AND (SELECT strftime(max(billing_period_start), '%Y-%m') FROM periods WHERE starts_with(id, 'G')) = '2024-12'"
)

PARQUET_BY_INVOICE_SQL = (
    _G_LINES.format(columns="r.invoice_id, p.billing_period_start AS billing_month, " + _line_columns())
    + " AND p.billing_period_start >= DATE '2024-04-01'"
)

CHARGE_SPLIT_SQL = (
    _G_LINES.format(
        columns="r.invoice_id, "
        + _line_columns(NESTED_LINE_FIELDS, default_empty=("subscriptionStartDate", "subscriptionEndDate"))
        + ", CAST(date_trunc('month', " + CHARGE_START_EXPR.replace("l.", "r.l.") + ") AS DATE) AS billing_month"
    )
    + " AND p.period_month IN ('2024-07', '2024-08') AND "
    + CHARGE_START_EXPR.replace("l.", "r.l.")
    + " IS NOT NULL"
)
