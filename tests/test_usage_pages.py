"""Billed usage pages: completeness and repeated copies. All ids and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt

from billtide.plans.usage_pages import usage_paged_scan
from billtide.streaming.usage_pages import stage_usage_pages
from tests.builders import BASE_TIME, invoice_item, schema_of, write_invoice_pages


def _page(spark, invoice, number, minute, token, customers):
    fields = schema_of(spark, "usage_pages")["items"].dataType.elementType.fieldNames()
    items = [{name: None for name in fields} | {"customerId": c} for c in customers]
    return {
        "invoice_id": invoice,
        "page_no": number,
        "fetched_at": BASE_TIME + dt.timedelta(minutes=minute),
        "continuation_token": token,
        "items": items,
    }


def test_only_complete_invoices_are_scanned_and_the_last_copy_counts(spark, scratch):
    write_invoice_pages(spark, scratch, [[invoice_item("G1", "2024-07-01T00:00:00Z"), invoice_item("G2", "2024-13")]])
    pages = [
        _page(spark, "G1", 2, 2, None, ["b"]),
        _page(spark, "G1", 1, 5, "more", ["a", "a"]),
        _page(spark, "G1", 1, 1, "more", ["stale"]),
        _page(spark, "G2", 1, 1, "more", ["c"]),
        _page(spark, "G3", 2, 1, None, ["d"]),
    ]
    spark.createDataFrame(pages, schema_of(spark, "usage_pages")).write.parquet(f"{scratch}/usage_pages.parquet")
    july = dt.date(2024, 7, 1)
    whole = [("G1", 1, 0, july, "a"), ("G1", 1, 1, july, "a"), ("G1", 2, 0, july, "b")]

    def rows(df):
        return sorted(tuple(r) for r in df.select("invoice_id", "page_no", "position", "billing_month", "customerId").collect())

    assert rows(usage_paged_scan(spark, scratch, output_dir=f"{scratch}/out")) == whole
    report = spark.read.parquet(f"{scratch}/out/incomplete_invoices").collect()
    assert sorted(r.invoice_id for r in report) == ["G2", "G3"]
    assert rows(stage_usage_pages(spark, scratch)) == [*whole, ("G2", 1, 0, None, "c"), ("G3", 2, 0, None, "d")]
