"""Cost jobs over small tables, with every expected row worked out by hand.

All names, ids, amounts and the broken JSON lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from billtide.functions.money import proportion
from billtide.plans import charges, currencies, customers, reconciliation, usage
from tests.builders import export_folder, invoice_item, line, write_exports, write_invoice_pages, write_line_pages
from tests.test_usage import record, snapshot


def day(text):
    return dt.date.fromisoformat(text)


def rows(df, *columns):
    return sorted((tuple(row) for row in df.select(*columns or df.columns).collect()), key=str)


def charge(total, start, end, **extra):
    times = {"chargeStartDate": start and f"{start}T10:00:00Z", "chargeEndDate": end and f"{end}T00:00:00"}
    return line("A", total, **{"customerId": "c", "currency": "INR", "subscriptionId": "s", "productId": "p", **times, **extra})


def test_amounts_are_spread_over_days_to_the_cent(spark, scratch):
    lines = [
        charge(1.0, "2024-02-28", "2024-03-01"),  # 34, 33, 33
        charge(-0.05, "2024-03-01", "2024-03-02"),  # -3, -2
        charge(1.005, "2024-03-05", "2024-03-05"),  # a half cent rounds up
        charge(0.0, "2024-03-07", "2024-03-07"),
        charge(5.0, "2024-03-01", "2024-03-01", customerId=None),
        charge(None, "2024-03-01", "2024-03-01"),
        charge(9.0, "2024-03-02", "2024-03-01"),
        charge(9.0, None, "2024-03-01"),
        charge(9.0, "2024-03-02", None),
        charge(9.0, "2024-03-02", None, chargeEndDate="2024-03-03T00:00:00-08:00"),
    ]
    write_line_pages(spark, scratch, [{"invoice_id": "G1", "items": lines}])
    found = rows(charges.daily_charge_allocation(spark, scratch, output_dir=f"{scratch}/out"), "customer_id", "day", "charges", "amount")
    assert found == sorted(
        [
            ("c", day("2024-02-28"), 1, 0.34),
            ("c", day("2024-02-29"), 1, 0.33),
            ("c", day("2024-03-01"), 2, 0.30),
            ("c", day("2024-03-02"), 1, -0.02),
            ("c", day("2024-03-05"), 1, 1.01),
            ("c", day("2024-03-07"), 1, 0.0),
            (None, day("2024-03-01"), 1, 5.0),
        ],
        key=str,
    )
    aside = spark.read.parquet(f"{scratch}/out/set_aside")
    assert rows(aside, "position", "reason") == [(5, "no amount"), (6, "ends before it starts"), (7, "no start date"), (8, "no end date"), (9, "no end date")]


def test_days_billed_twice(spark, scratch):
    lines = [
        charge(10.0, "2024-01-01", "2024-01-10"),
        charge(20.0, "2024-01-05", "2024-01-06"),
        charge(40.0, "2024-01-07", "2024-01-12"),  # joins the run without a gap
        charge(1.005, "2024-01-11", "2024-01-20"),
        charge(1.0, "2024-01-15", "2024-01-15"),
        charge(1.0, "2024-01-15", "2024-01-15"),
        charge(7.0, "2024-02-01", "2024-02-02"),
        charge(7.0, "2024-02-03", "2024-02-04"),  # neighbours don't overlap
        charge(-7.0, "2024-02-03", "2024-02-04"),
        charge(7.0, "2024-02-03", "2024-02-04", productId=None),
        charge(7.0, "2024-02-03", "2024-02-04", productId=None),
        charge(7.0, "2024-02-03", "2024-02-04", subscriptionId=None),
        charge(7.0, "2024-02-03", "2024-02-04", subscriptionId=None),
    ]
    write_line_pages(spark, scratch, [{"invoice_id": "G1", "items": lines[:6]}, {"invoice_id": "D2", "items": lines[6:]}])
    found = rows(charges.double_billed_periods(spark, scratch), "product_id", "from_date", "to_date", "most_charges", "charges", "amount")
    assert found == sorted(
        [
            ("p", day("2024-01-05"), day("2024-01-12"), 2, 4, 71.01),
            ("p", day("2024-01-15"), day("2024-01-15"), 3, 3, 3.01),
            (None, day("2024-02-03"), day("2024-02-04"), 2, 2, 14.0),
        ],
        key=str,
    )


@pytest.fixture(scope="module")
def two_months(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("months"))
    periods = {"G5": "2024-05-01", "G7": "2024-07-01", "D7": "2024-07-01", "G8": "2024-08-01", "G9": "2024-09-01", "GX": "soon"}
    write_invoice_pages(spark, folder, [[invoice_item(i, p) for i, p in periods.items()]])

    def sold(name, customer, sku, quantity, total, currency="INR"):
        return line(name, total, customerId=customer, skuName=sku, quantity=quantity, currency=currency)

    pages = {
        "G5": [sold("Old", "c1", "x", 1.0, 1.0), sold("Same", "c2", "x", 1.0, 1.0)],
        "G7": [sold("Old", "c1", "x", 2.0, 10.01), sold("New", "c1", "y", 1.0, 5.0), sold("Old", "c1", "z", 0.0, 3.0)],
        "D7": [sold("Same", "c2", None, 3.0, 10.0)],
        "G8": [sold("New", "c1", "x", 1.0, 6.0), sold("New", "c1", "z", 4.0, 3.5), sold("Same", "c2", None, 2.0, 10.0), sold(None, None, "w", None, None)],
        "G9": [sold("Old", "c1", "x", 1.0, 1.0), sold("Same", "c3", "x", 1.0, 1.0)],
        "GX": [sold("Lost", "c1", "x", 1.0, 1.0)],
    }
    write_line_pages(spark, folder, [{"invoice_id": invoice, "items": items} for invoice, items in pages.items()])
    return folder


def test_names_keep_their_months(spark, two_months):
    may, august, september = day("2024-05-01"), day("2024-08-01"), day("2024-09-01")
    assert rows(customers.customer_name_history(spark, two_months)) == [
        ("c1", "New", august, september, 1, 0),
        ("c1", "Old", may, august, 2, 0),
        ("c1", "Old", september, None, 1, 0),
        ("c2", "Same", may, None, 3, 1),
        ("c3", "Same", september, None, 1, 1),
    ]


def test_spend_changes_have_causes_that_add_up(spark, two_months):
    found = customers.spend_change_breakdown(spark, two_months).collect()
    causes = {(r["level"], r["customer_id"], r["sku_name"]): (r["diff"], r["started"], r["stopped"], r["quantity_effect"], r["price_effect"]) for r in found}
    assert causes[("customer_sku", "c1", "x")] == (4.01, 0, 0, 5.01, -1.0)  # half of 10.01 is a half cent more than 5.00
    assert causes[("customer_sku", "c1", "y")] == (5.0, 0, 5.0, 0, 0)
    assert causes[("customer_sku", "c1", "z")] == (-0.5, 0, 0, 0, -0.5)  # no quantity to compare with
    assert causes[("customer_sku", "c2", None)] == (0, 0, 0, 3.33, -3.33)
    assert causes[("customer_sku", None, "w")] == (0, 0, 0, 0, 0)
    assert causes[("customer", "c1", None)] == (8.51, 0, 5.0, 5.01, -1.5)
    assert causes[("total", None, None)] == (8.51, 0, 5.0, 8.34, -4.83)
    assert len(found) == 5 + 3 + 5 + 1


def test_proportions_round_half_cents_away_from_zero(spark):
    values = [("10.01", "1", "2", 5.01), ("-10.01", "1", "2", -5.01), ("10", "1", "3", 3.33), ("0.01", "-1", "2", -0.01), ("5", "0", "7", 0.0), ("5", "1", "0", None)]
    big = [("12345678901234.56", "12345678901234.5", "2", None)]
    made = spark.createDataFrame([v[:3] for v in values + big], "v string, p string, w string").select(*[F.col(c).cast("decimal(38,18)") for c in "vpw"])
    found = [row[0] for row in made.select(proportion(F.col("v"), F.col("p"), F.col("w")).cast("double")).collect()]
    assert found[:-1] == [v[3] for v in values] and math.isclose(found[-1], 12345678901234.56 * 12345678901234.5 / 2)


def write_usage(spark, folder, texts):
    """``texts``: lines by (snapshot, month), all in one currency."""
    roots = {export_folder(taken, month, "INR"): lines for (taken, month), lines in texts.items()}
    manifests = [{"id": root, "rootDirectory": root, "blobs": ["a.json.gz"]} for root in roots]
    write_exports(spark, folder, manifests, [row for root, lines in roots.items() for row in snapshot(root, ["a.json.gz"], {"a.json.gz": lines})])


def test_snapshots_keep_every_digit_and_count_only_whole_objects(spark, scratch):
    small = 1 / 2400
    lines = {("202407100000", "202407"): [record("c", 1.0, quantity=1.0), "{} and more"], ("202407200000", "202407"): [record("c", 1.0, quantity=small)]}
    write_usage(spark, scratch, lines)
    assert rows(usage.usage_snapshot_changes(spark, scratch), "prev_quantity", "quantity") == [(1.0, small)]
    assert rows(usage.export_snapshot_growth(spark, scratch), "records", "bad_lines") == [(1, 0), (1, 1)]


def test_customers_can_be_matched_by_id(spark, two_months):
    assert rows(reconciliation.reconciliation_detail(spark, two_months, key="customerId")) == [("c1", 18.01, 9.5, 8.51), ("c2", 10.0, 10.0, 0.0), (None, None, None, None)]
    assert rows(reconciliation.customer_totals(spark, two_months, key="customerId")) == [("c1", 3, 18.01), ("c2", 1, 10.0)]


def test_amounts_are_converted_at_the_last_known_rate(spark, scratch):
    def rated(day_, rate, **extra):
        return record("c", 1.0, **{"PricingCurrency": "USD", "PCToBCExchangeRate": rate, "PCToBCExchangeRateDate": day_ and f"{day_}T00:00:00Z", **extra})

    rates = [rated("2024-07-01", 80.0), rated("2024-07-01", 80.0), rated("2024-07-10", 100.0), rated("2024-07-12", 0), rated(None, 5.0), rated("2024-07-05", 1.0, PricingCurrency="INR")]
    write_usage(spark, scratch, {("202408030000", "202407"): rates})
    lines = [
        charge(160.0, "2024-07-01", None),
        charge(160.0, "2024-07-09", None),
        charge(100.5, "2024-07-10", None),
        charge(100.0, "2030-01-01", None),
        charge(100.0, "2024-06-30", None),
        charge(7.0, "2020-01-01", None, currency="USD"),
        charge(7.0, "2024-07-10", None, currency="EUR"),
        charge(7.0, None, None),
        charge(None, "2024-07-10", None),
    ]
    write_line_pages(spark, scratch, [{"invoice_id": "G1", "items": lines}])
    found = rows(currencies.lines_in_one_currency(spark, scratch), "position", "rate_date", "converted", "problem")
    first, second = day("2024-07-01"), day("2024-07-10")
    assert found == [
        (0, first, 2.0, None),
        (1, first, 2.0, None),
        (2, second, 1.01, None),
        (3, second, 1.0, None),
        (4, None, None, "no rate"),
        (5, None, 7.0, None),
        (6, None, None, "no rate"),
        (7, None, None, "no charge date"),
        (8, second, None, "no amount"),
    ]
