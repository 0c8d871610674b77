"""Jobs over one small set of tables, with every expected row worked out by hand.

All names, ids, amounts and the one broken JSON line are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from billtide.plans import extracts, invoices, lines, reconciliation, usage
from billtide.sinks.files import read_csv
from tests.builders import export_folder, invoice_item, line, write_exports, write_invoice_pages, write_line_pages
from tests.test_usage import record, snapshot

JULY, AUGUST = dt.date(2024, 7, 1), dt.date(2024, 8, 1)
FIRST, SECOND = "202407100000", "202407200000"


@pytest.fixture(scope="module")
def tables(spark) -> str:
    folder = tempfile.mkdtemp(prefix="billtide-test-")
    write_invoice_pages(
        spark,
        folder,
        [
            [invoice_item("G1", "2024-07-01T00:00:00Z"), invoice_item("g2", "2024-07-01"), invoice_item("G3", "2024-06-01")],
            None,
            [invoice_item("G3", "2024-08-01T00:00:00Z"), invoice_item("D4", "2024-08-01"), invoice_item("G5", "soon")],
        ],
    )
    charged = {"customerId": "c1", "currency": "INR"}
    july = line("Quill A", 1.005, skuName="B", subscriptionId="s2", chargeStartDate="2024-07-03T00:00:00Z", **charged)
    august = line("Quill A", 10.0, skuName="A", chargeStartDate="2024-08-01T00:00:00", **charged)
    write_line_pages(
        spark,
        folder,
        [
            {"invoice_id": "G1", "page_no": 1, "items": [july, line("quill", 5.0), line(None, 2.0)]},
            {"invoice_id": "G1", "page_no": 2, "items": [august]},
            {"invoice_id": "G1", "page_no": 2, "items": [august]},
            {"invoice_id": "g2", "items": [line("Quill B", 3.0, skuName="B", subscriptionId="s1")]},
            {"invoice_id": "G3", "items": [line("Quill A", 4.0)]},
            {"invoice_id": "D4", "items": [line("Other", 7.0)]},
            {"invoice_id": "Z9", "items": [line("Quill C", 9.0)]},
        ],
    )
    old, new, dollars = export_folder(FIRST, "202407", "INR"), export_folder(SECOND, "202407", "INR"), export_folder("202408200000", "202408", "USD")
    texts = {
        old: [record("c1", 1.0), '{"CustomerId": "c1'],
        new: [record("c1", 1.005), "", record("c1", 2.0), record("c2", None)],
        dollars: [record("c1", 4.0, BillingCurrency="USD")],
    }
    manifests = [{"id": root, "rootDirectory": root, "blobs": ["a.json.gz"]} for root in texts]
    write_exports(spark, folder, manifests, [row for root, some in texts.items() for row in snapshot(root, ["a.json.gz"], {"a.json.gz": some})])
    return folder


def rows(df, *columns):
    return sorted((tuple(row) for row in df.select(*columns or df.columns).collect()), key=str)


PLACE = ("page_no", "position", "id")
LINE = ("invoice_id", "page_no", "position")


def test_listing_jobs(spark, tables):
    listed = [(1, 0, "G1"), (1, 1, "g2"), (1, 2, "G3"), (3, 0, "G3"), (3, 1, "D4"), (3, 2, "G5")]
    assert rows(invoices.scan_invoices(spark, tables), *PLACE) == listed
    assert [tuple(r)[:3] for r in invoices.invoice_preview(spark, tables).collect()] == listed[:5]
    assert rows(invoices.filter_invoices_month(spark, tables), *PLACE) == [(1, 0, "G1")]
    assert rows(invoices.filter_invoices_months(spark, tables), *PLACE) == [(1, 0, "G1"), (3, 0, "G3")]
    assert rows(invoices.filter_invoices_since(spark, tables, cutoff="2024-07-01"), *PLACE) == [(1, 0, "G1"), (3, 0, "G3")]
    assert rows(invoices.latest_billing_period(spark, tables)) == [(AUGUST, 3)]
    assert rows(invoices.pending_invoices(spark, tables)) == [("G1", JULY)]
    assert rows(invoices.pending_invoices(spark, tables, done=["G1"])) == []


def test_line_jobs(spark, tables):
    assert rows(lines.filter_customer_prefix(spark, tables), *LINE) == [("G1", 1, 0), ("G1", 2, 0), ("G3", 1, 0), ("Z9", 1, 0), ("g2", 1, 0)]
    assert rows(lines.lines_for_invoices(spark, tables), *LINE, "billing_period_start") == [
        *[("G1", *place, JULY) for place in ((1, 0), (1, 1), (1, 2), (2, 0))],
        ("G3", 1, 0, AUGUST),
    ]
    assert rows(lines.union_periods(spark, tables), "period", "invoice_id", "totalForCustomer") == [
        *[("2024-07", "G1", total) for total in (1.005, 10.0, 2.0, 5.0)],
        ("2024-07", "g2", 3.0),
        ("2024-08", "D4", 7.0),
        ("2024-08", "G3", 4.0),
    ]
    assert [row["totalForCustomer"] for row in lines.customer_drilldown(spark, tables).collect()] == [10.0, 3.0, 1.005, 4.0]
    assert rows(lines.charge_month_summary(spark, tables)) == sorted([("G1", JULY, 1, 1.01), ("G1", AUGUST, 1, 10.0)], key=str)
    clean = lines.clean_invoice_lines(spark, tables)
    assert not {"priceAdjustmentDescription", "attributes", "productQualifiers"} & set(clean.columns)
    assert rows(clean, "subscriptionStartDate", "subscriptionEndDate") == [("", "")] * 8


def test_totals_and_comparisons(spark, tables):
    assert rows(reconciliation.customer_totals(spark, tables)) == [("Quill A", 2, 11.01), ("Quill B", 1, 3.0), ("quill", 1, 5.0), (None, 1, 2.0)]
    compared = [
        (JULY, "INR", "c1", 1.01, 3.01, -2.0),
        (JULY, "INR", "c2", None, None, None),
        (AUGUST, "INR", "c1", 10.0, None, None),
        (AUGUST, "USD", "c1", None, 4.0, None),
    ]
    assert rows(reconciliation.usage_vs_invoiced(spark, tables)) == sorted(compared, key=str)


def test_extracts(spark, tables, scratch):
    whole = [("2024-07", "G1", total) for total in (1.005, 10.0, 2.0, 5.0)] + [("2024-08", "G3", 4.0)]
    columns = ("invoice_month", "invoice_id", "totalForCustomer")
    assert rows(extracts.invoice_full_load(spark, tables, output_dir=scratch), *columns) == whole
    assert rows(read_csv(spark, f"{scratch}/full_load"), *columns) == sorted([(m, i, f"{t:g}") for m, i, t in whole], key=str)
    latest = extracts.latest_period_invoice_extract(spark, tables, as_of="2024-09-15")
    assert rows(latest, "invoice_id", "totalForCustomer", "billing_month") == [("G3", 4.0, AUGUST)]
    assert rows(extracts.latest_period_invoice_extract(spark, tables, as_of="2024-08-15")) == []


def test_usage_jobs(spark, tables):
    assert rows(usage.filter_export_scope(spark, tables), "snapshot", "line_no") == [(FIRST, 1), (FIRST, 2), *[(SECOND, n) for n in (1, 2, 3, 4)]]
    assert rows(usage.usage_customer_month_totals(spark, tables)) == [
        (JULY, "INR", "c1", 2, 2.0, 3.01),
        (JULY, "INR", "c2", 1, 1.0, None),
        (AUGUST, "USD", "c1", 1, 1.0, 4.0),
    ]
    assert rows(usage.usage_period_diff(spark, tables)) == [("c1", 3.01, 4.0, -1.0), ("c2", None, None, None)]
    assert rows(usage.export_snapshot_growth(spark, tables)) == [
        (JULY, "INR", FIRST, 1, 1, 1.0, None, None),
        (JULY, "INR", SECOND, 3, 0, 3.01, FIRST, 2),
        (AUGUST, "USD", "202408200000", 1, 0, 4.0, None, None),
    ]


def test_extracts_return_their_output(spark, tables, scratch, monkeypatch):
    from billtide.sinks import files

    texts = ['a "b", c', "", None, " x ", "two\r\nlines", "back\\", "-0.1"]
    df = spark.createDataFrame([(i, t, 1 / 2400, "m" if i % 2 else "n") for i, t in enumerate(texts)], "i int, t string, d double, part string")
    assert rows(files.written_csv(df, f"{scratch}/texts", ["part"])) == rows(df)
    whole = extracts.invoice_full_load(spark, tables, output_dir=f"{scratch}/whole").count()
    monkeypatch.setattr(files, "_plain_doubles", lambda written: written.limit(1))  # a sink that loses rows
    assert (whole, extracts.invoice_full_load(spark, tables, output_dir=f"{scratch}/broken").count()) == (5, 1)
