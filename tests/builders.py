"""Small landed tables built inside tests, with the real tables' schemas.

All names, ids and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from billtide.schemas import INVOICE_FIELDS, LINE_FIELDS

BASE_TIME = dt.datetime(2024, 9, 5, 0, 0, 0)


def schema_of(spark: SparkSession, name: str):
    return spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/{name}.parquet").schema


def invoice_item(id_: str | None, period: str | None, **extra) -> dict:
    item = {name: None for name in INVOICE_FIELDS}
    item.update(id=id_, billingPeriodStartDate=period, **extra)
    return item


def line(customer: str | None = None, total: float | None = None, **extra) -> dict:
    row = {name: None for name in LINE_FIELDS}
    row.update(customerName=customer, totalForCustomer=total, **extra)
    return row


def write_invoice_pages(spark: SparkSession, folder: str, pages: list[list[dict] | None]) -> None:
    rows = [
        {"page_no": i + 1, "fetched_at": BASE_TIME + dt.timedelta(seconds=i), "continuation_token": None, "items": items}
        for i, items in enumerate(pages)
    ]
    spark.createDataFrame(rows, schema_of(spark, "invoice_pages")).write.mode("overwrite").parquet(
        f"{folder}/invoice_pages.parquet"
    )


def write_line_pages(spark: SparkSession, folder: str, pages: list[dict]) -> None:
    """``pages``: dicts with invoice_id, page_no, items and optional fetched_at / token."""
    rows = []
    for i, page in enumerate(pages):
        rows.append(
            {
                "invoice_id": page["invoice_id"],
                "page_no": page.get("page_no", 1),
                "fetched_at": page.get("fetched_at", BASE_TIME + dt.timedelta(minutes=i)),
                "continuation_token": page.get("continuation_token"),
                "items": page["items"],
            }
        )
    spark.createDataFrame(rows, schema_of(spark, "line_pages")).write.mode("overwrite").parquet(
        f"{folder}/line_pages.parquet"
    )


def write_exports(spark: SparkSession, folder: str, manifests: list[dict], lines: list[tuple[str, int, str]]) -> None:
    """Manifests (id, rootDirectory, blobs as names) and export lines (path, line_no, text)."""
    rows = []
    for m in manifests:
        blobs = None if m.get("blobs") is None else [{"name": n, "partitionValue": "default"} for n in m["blobs"]]
        rows.append(
            {
                "id": m["id"],
                "createdDateTime": BASE_TIME,
                "schemaVersion": "2",
                "dataFormat": "compressedJSON",
                "partitionType": "default",
                "eTag": "e",
                "partnerTenantId": "tenant",
                "rootDirectory": m["rootDirectory"],
                "sasToken": "made-up-token",
                "blobCount": len(m.get("blobs") or []),
                "blobs": blobs,
            }
        )
    spark.createDataFrame(rows, schema_of(spark, "export_manifests")).write.mode("overwrite").parquet(
        f"{folder}/export_manifests.parquet"
    )
    spark.createDataFrame(lines, schema_of(spark, "export_lines")).write.mode("overwrite").parquet(
        f"{folder}/export_lines.parquet"
    )


def export_folder(snapshot: str, month: str, currency: str, host: str = "https://acct.example") -> str:
    return (
        f"{host}/unbilled-usage/v1/{snapshot}/PartnerTenantId=tenant/BillingMonth={month}"
        f"/Currency={currency}/Fragment=p000-00/PartitionType=default"
    )
