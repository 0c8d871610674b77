"""Invoice-line operators: clean-up, charge months, joins to invoices, unions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billtide.functions.dates import charge_reject_reason, parse_charge_start
from billtide.functions.jsontext import nested_to_json
from billtide.functions.money import exact_sum, money
from billtide.functions.text import starts_with
from billtide.schemas import LINE_FIELDS, NESTED_LINE_FIELDS, NOISE_FIELDS, SUBSCRIPTION_DATE_FIELDS

LINE_KEY = ["invoice_id", "page_no", "position"]
# The six-column line view used by drill-downs and period unions.
LINE_VIEW = ["customerName", "subscriptionId", "skuName", "unitPrice", "quantity", "totalForCustomer"]


def drop_noise_columns(lines: DataFrame, noise: Iterable[str] = NOISE_FIELDS) -> DataFrame:
    """Remove noise fields; names that are absent are ignored."""
    return lines.drop(*noise)


def default_subscription_dates(lines: DataFrame) -> DataFrame:
    """Null or absent subscription start and end dates become empty text."""
    out = lines
    for name in SUBSCRIPTION_DATE_FIELDS:
        value = F.col(name) if name in lines.columns else F.lit(None).cast("string")
        out = out.withColumn(name, F.coalesce(value, F.lit("")))
    return out


def clean_invoice_lines(lines: DataFrame) -> DataFrame:
    """Noise fields removed and subscription dates defaulted; no line removed."""
    return default_subscription_dates(drop_noise_columns(lines))


def with_charge_start(lines: DataFrame) -> DataFrame:
    """Adds ``charge_start`` (timestamp or null) and ``billing_month`` (charge month)."""
    start = parse_charge_start(F.col("chargeStartDate"))
    return lines.withColumn("charge_start", start).withColumn(
        "billing_month", F.trunc(F.col("charge_start").cast("date"), "month")
    )


def charge_date_rejects(lines: DataFrame) -> DataFrame:
    """Lines whose charge start is missing, empty or unparseable, with the reason."""
    reason = charge_reject_reason(F.col("chargeStartDate"))
    return lines.select(*LINE_KEY, "chargeStartDate", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def charge_month_summary(lines: DataFrame) -> DataFrame:
    """Line count and exact total per invoice and charge month (accepted dates only)."""
    accepted = with_charge_start(lines.select("invoice_id", "chargeStartDate", "totalForCustomer")).filter(
        F.col("charge_start").isNotNull()
    )
    return accepted.groupBy("invoice_id", "billing_month").agg(
        F.count(F.lit(1)).alias("line_count"),
        money(exact_sum(F.col("totalForCustomer"))).alias("total"),
    )


def lines_of_invoices(lines: DataFrame, invoices: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """Lines of the given invoices (``id``), carrying invoice columns along.

    With nothing to carry this is a left semi-join. The invoice side holds
    one row per invoice, so adaptive execution broadcasts it whenever its
    measured size allows; otherwise both sides shuffle on the invoice id and
    skewed ids are split.
    """
    carry = list(carry)
    if not carry:
        return lines.join(invoices.select(F.col("id").alias("invoice_id")), "invoice_id", "left_semi")
    side = invoices.select(F.col("id").alias("invoice_id"), *carry)
    return lines.join(side, "invoice_id")


def filter_customer_prefix(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines whose customer name starts with ``prefix`` (case-sensitive, no trimming)."""
    return lines.filter(starts_with(F.col("customerName"), prefix))


def select_line_columns(lines: DataFrame) -> DataFrame:
    """The six-column line view: customer, subscription, SKU, price, quantity, total."""
    return lines.select(*LINE_VIEW)


def sort_by_sku_subscription(lines: DataFrame) -> DataFrame:
    """SKU, then subscription, ascending with nulls last."""
    return lines.orderBy(F.col("skuName").asc_nulls_last(), F.col("subscriptionId").asc_nulls_last())


def stringify_line_fields(lines: DataFrame) -> DataFrame:
    """The nested line fields (attributes, qualifiers) as compact JSON text."""
    out = lines
    for name in NESTED_LINE_FIELDS:
        if name in lines.columns:
            out = out.withColumn(name, nested_to_json(F.col(name)))
    return out
