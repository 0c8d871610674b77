"""Raw landed files read into the landed-table shapes, then used by the jobs.

Every invoice, customer and amount below is made up for the tests.
"""

from __future__ import annotations

import gzip
import json
import os

from billtide.operators import invoices as inv
from billtide.operators.reconcile import customer_totals
from billtide.sources import exports as ex
from billtide.sources.invoices import invoice_items
from billtide.sources.landed import read_export_files, read_line_pages, read_listing_pages
from billtide.sources.lines import invoice_lines


def _write_json(path: str, body) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        json.dump(body, handle)


def test_listing_pages_keep_arrival_order_and_skip_missing_items(spark, scratch):
    folder = f"{scratch}/invoices"
    _write_json(
        f"{folder}/page-00001.json",
        {"items": [{"id": "G1", "billingPeriodStartDate": "2024-07-01"}, {"id": "g2", "extraKey": 1}], "continuationToken": "t"},
    )
    _write_json(f"{folder}/page-00002.json", {"items": [{"id": "G1", "billingPeriodStartDate": "2024-08-01"}]})
    _write_json(f"{folder}/page-00003.json", {"continuationToken": None})
    items = invoice_items(read_listing_pages(spark, folder))
    got = sorted((r.page_no, r.position, r.id, r.billingPeriodStartDate, r.invoiceDate) for r in items.collect())
    assert got == [(1, 0, "G1", "2024-07-01", None), (1, 1, "g2", None, None), (2, 0, "G1", "2024-08-01", None)]
    periods = {r.id: r.period_month for r in inv.invoice_periods(items).collect()}
    assert periods == {"G1": "2024-08", "g2": None}


def test_line_pages_union_keys_and_take_invoice_from_folder(spark, scratch):
    folder = f"{scratch}/lines"
    _write_json(
        f"{folder}/invoice_id=G1/page-00001.json",
        {"items": [{"customerName": "Alder", "totalForCustomer": 10.5}], "continuationToken": "next"},
    )
    _write_json(f"{folder}/invoice_id=G1/page-00002.json", {"items": [{"customerName": "Alder", "totalForCustomer": 1.0}]})
    _write_json(
        f"{folder}/invoice_id=G2/page-00001.json",
        {"items": [{"customerName": "Birch", "totalForCustomer": 2.0, "newField": "x"}]},
    )
    pages = read_line_pages(spark, folder)
    assert sorted((r.invoice_id, r.page_no, r.continuation_token) for r in pages.collect()) == [
        ("G1", 1, "next"),
        ("G1", 2, None),
        ("G2", 1, None),
    ]
    lines = invoice_lines(pages)
    assert lines.count() == 3
    totals = {r.customer_name: r.total for r in customer_totals(lines).collect()}
    assert totals == {"Alder": 11.5, "Birch": 2.0}


def test_export_files_number_every_physical_line(spark, scratch):
    landing = f"{scratch}/landing"
    folder = "unbilled-usage/v1/202410030557/PartnerTenantId=t/BillingMonth=202409/Currency=INR/Fragment=p/PartitionType=default"
    texts = {
        "part-00000.json.gz": ['{"CustomerId": "c1", "BillingPreTaxTotal": 1.5}', "", '{"CustomerId": "c2", "Quantity": "2.5"}'],
        "part-00001.json.gz": ['{"CustomerId": "c3"}'],
    }
    for name, lines in texts.items():
        os.makedirs(f"{landing}/{folder}", exist_ok=True)
        with gzip.open(f"{landing}/{folder}/{name}", "wt", encoding="utf-8") as handle:
            handle.write("\n".join(lines) + "\n")
    rows = read_export_files(spark, landing, "https://acct.example").collect()
    got = sorted((r.blob_path.rsplit("/", 1)[1], r.line_no, r.line) for r in rows)
    assert got == [
        ("part-00000.json.gz", 1, texts["part-00000.json.gz"][0]),
        ("part-00000.json.gz", 2, ""),
        ("part-00000.json.gz", 3, texts["part-00000.json.gz"][2]),
        ("part-00001.json.gz", 1, texts["part-00001.json.gz"][0]),
    ]
    assert all(r.blob_path.startswith(f"https://acct.example/{folder}/") for r in rows)
    manifests = spark.createDataFrame(
        [("m1", f"https://acct.example/{folder}", [("part-00000.json.gz",), ("part-00001.json.gz",)])],
        "id string, rootDirectory string, blobs array<struct<name:string>>",
    ).selectExpr("id", "current_timestamp() AS createdDateTime", "rootDirectory", "CAST(2 AS BIGINT) AS blobCount", "blobs")
    chosen = ex.chosen_snapshots(manifests)
    lines = ex.snapshot_lines(read_export_files(spark, landing, "https://acct.example"), ex.snapshot_files(manifests, chosen))
    records = ex.usage_records(lines, fields=["CustomerId", "Quantity", "BillingPreTaxTotal"]).collect()
    assert sorted((r.CustomerId, r.Quantity, r.BillingPreTaxTotal) for r in records) == [
        ("c1", None, 1.5),
        ("c2", 2.5, None),
        ("c3", None, None),
    ]
