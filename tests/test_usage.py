"""Usage exports: parsing, snapshots, the usage table and the streams.

All manifests, records and ids are made up for the tests, including the
deliberately truncated or broken JSON lines.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from billtide.plans import usage
from billtide.sinks.usage_table import EmptyBatchError
from billtide.streaming.row_counts import stream_export_row_counts
from billtide.streaming.usage_snapshots import SnapshotLoader, stream_usage_snapshot_load
from tests.builders import export_folder, write_exports

FAILURES = (PySparkException, Py4JJavaError)


def record(customer: str, amount, quantity=1.0, **extra) -> str:
    # Made-up usage records for the tests.
    body = {"CustomerId": customer, "CustomerName": customer, "BillingPreTaxTotal": amount, "Quantity": quantity,
            "BillingCurrency": "INR", "ChargeStartDate": "2024-07-01T00:00:00Z", "UsageDate": "2024-07-05T00:00:00Z"}
    body.update(extra)
    return json.dumps(body)


def snapshot(folder_url: str, names: list[str], texts: dict[str, list[str]]):
    lines = []
    for name in names:
        for i, text in enumerate(texts.get(name, []), start=1):
            lines.append((f"{folder_url}/{name}", i, text))
    return lines


def _two_month_exports(spark, folder, september_extra=(), october_lines=None):
    sep = export_folder("202410030557", "202409", "INR")
    octo = export_folder("202410200641", "202410", "INR")
    manifests = [
        {"id": "m1", "rootDirectory": sep, "blobs": ["a.json.gz"]},
        {"id": "m2", "rootDirectory": octo + "/", "blobs": ["b.json.gz"]},
    ]
    lines = snapshot(sep, ["a.json.gz"], {"a.json.gz": [record("c1", 1.0), "", record("c2", 2.5, quantity="1.5"), *september_extra]})
    lines += snapshot(octo, ["b.json.gz"], {"b.json.gz": october_lines or [record("c1", 4.0)]})
    write_exports(spark, folder, manifests, lines)


def test_scan_fails_on_a_truncated_line(spark, scratch):
    _two_month_exports(spark, scratch, september_extra=['{"CustomerId": "c3", "Billing'])
    with pytest.raises(FAILURES):
        usage.scan_usage_export(spark, scratch, billing_month="202409").collect()


def test_split_storage_url(spark, scratch):
    manifests = [
        {"id": "m1", "rootDirectory": "http://a.example.com:8443/c/v1/?x=1", "blobs": []},
        {"id": "m2", "rootDirectory": "not a url", "blobs": None},
    ]
    write_exports(spark, scratch, manifests, [])
    got = {r.manifest_id: (r.account_url, r.container_path) for r in usage.split_storage_url(spark, scratch).collect()}
    assert got == {"m1": ("https://a.example.com:8443", "c/v1"), "m2": (None, None)}


def test_manifest_files_with_absent_empty_and_many_blobs(spark, scratch):
    root = export_folder("202410030557", "202409", "INR")
    manifests = [
        {"id": "m0", "rootDirectory": root, "blobs": None},
        {"id": "m1", "rootDirectory": root, "blobs": []},
        {"id": "m3", "rootDirectory": root + "/", "blobs": ["x", "y", "z"]},
    ]
    write_exports(spark, scratch, manifests, [])
    rows = usage.scan_export_manifests(spark, scratch).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.manifest_id, []).append((r.position, r.blob_path))
    assert by_id["m0"] == [(None, None)] and by_id["m1"] == [(None, None)]
    assert sorted(by_id["m3"]) == [(i, f"{root}/{n}") for i, n in enumerate("xyz")]
    assert "sasToken" not in usage.scan_export_manifests(spark, scratch).columns


def test_reload_is_idempotent_and_keeps_other_months(spark, scratch):
    _two_month_exports(spark, scratch)
    out = f"{scratch}/table"
    history = usage.usage_history_load(spark, scratch, output_dir=out)
    assert history.count() == 3
    from billtide.sinks.usage_table import UsageTable

    table = UsageTable(spark, f"{out}/usage").create_if_absent()
    for _ in range(2):
        october = usage.reload_billing_month(spark, scratch, month="202410", table=table)
        assert october.count() == 1
    assert table.read().count() == 3
    with pytest.raises(EmptyBatchError):
        usage.reload_billing_month(spark, scratch, month="202411", table=table)
    assert table.read().filter("billing_month = DATE'2024-09-01'").count() == 2


def test_month_load_fails_on_corrupt_line_without_changing_table(spark, scratch):
    _two_month_exports(spark, scratch)
    out = f"{scratch}/table"
    usage.usage_history_load(spark, scratch, output_dir=out)
    from billtide.sinks.usage_table import UsageTable

    table = UsageTable(spark, f"{out}/usage").create_if_absent()
    before = sorted(map(tuple, table.read().collect()), key=str)
    _two_month_exports(spark, scratch, october_lines=[record("c1", 4.0), "{broken"])
    with pytest.raises(FAILURES):
        usage.usage_month_load(spark, scratch, as_of="2024-10-25T00:00:00Z", table=table)
    table.refresh()
    assert sorted(map(tuple, table.read().collect()), key=str) == before


def test_delete_month_removes_only_that_month(spark, scratch):
    _two_month_exports(spark, scratch)
    rest = usage.delete_billing_month(spark, scratch, month="2024-09-01", output_dir=f"{scratch}/t")
    assert [r.billing_month for r in rest.collect()] == [dt.date(2024, 10, 1)]
    absent = usage.delete_billing_month(spark, scratch, month="2023-01-01", output_dir=f"{scratch}/t2")
    assert absent.count() == 3


def test_append_twice_stores_rows_twice(spark, scratch):
    _two_month_exports(spark, scratch)
    out = f"{scratch}/append"
    usage.append_usage(spark, scratch, export_month="202409", output_dir=out).collect()
    usage.append_usage(spark, scratch, export_month="202409", output_dir=out).collect()
    assert spark.read.parquet(f"{out}/usage").count() == 4


def test_bad_lines_and_unknown_fields(spark, scratch):
    _two_month_exports(spark, scratch, september_extra=["[1, 2]", "  ", record("c9", 1.0, customerId="lower")])
    bad = usage.usage_export_bad_lines(spark, scratch).collect()
    assert [(r.line_no, r.billing_month, r.currency) for r in bad] == [(4, dt.date(2024, 9, 1), "INR")]
    unknown = {r.field: r.lines for r in usage.usage_unknown_fields(spark, scratch).collect()}
    assert unknown == {"customerId": 1}


def _land(spark, exports_dir, landing, names):
    """Land some export files in a folder, one Parquet file per export file."""
    os.makedirs(landing, exist_ok=True)
    table = pq.read_table(f"{exports_dir}/export_lines.parquet")
    for name in names:
        rows = table.filter(pc.ends_with(table["blob_path"], "/" + name))
        pq.write_table(rows, f"{landing}/{name}.parquet")


def test_stream_counts_survive_restart(spark, scratch):
    _two_month_exports(spark, scratch)
    landing = f"{scratch}/landing"
    out = f"{scratch}/stream"
    _land(spark, scratch, landing, ["a.json.gz"])
    first = stream_export_row_counts(spark, scratch, source=landing, output_dir=out).collect()
    assert [(r.snapshot, r.row_count) for r in first] == [("202410030557", 3)]
    _land(spark, scratch, landing, ["b.json.gz"])
    final = {r.snapshot: r.row_count for r in stream_export_row_counts(spark, scratch, source=landing, output_dir=out).collect()}
    assert final == {"202410030557": 3, "202410200641": 1}
    again = {r.snapshot: r.row_count for r in stream_export_row_counts(spark, scratch, source=landing, output_dir=out).collect()}
    assert again == final


def test_stream_applies_complete_clean_snapshots_once(spark, scratch):
    sep_old = export_folder("202409200641", "202409", "INR")
    sep_new = export_folder("202410030557", "202409", "INR")
    manifests = [
        {"id": "m1", "rootDirectory": sep_old, "blobs": ["a.json.gz"]},
        {"id": "m2", "rootDirectory": sep_new, "blobs": ["b.json.gz", "c.json.gz"]},
    ]
    lines = snapshot(sep_old, ["a.json.gz"], {"a.json.gz": [record("c1", 1.0)]})
    lines += snapshot(sep_new, ["b.json.gz", "c.json.gz"], {"b.json.gz": [record("c1", 1.0)], "c.json.gz": [record("c2", 2.0), "{cut"]})
    write_exports(spark, scratch, manifests, lines)
    landing = f"{scratch}/landing"
    out = f"{scratch}/load"
    _land(spark, scratch, landing, ["a.json.gz", "b.json.gz"])
    table = stream_usage_snapshot_load(spark, scratch, lines_source=landing, output_dir=out)
    assert [r.CustomerId for r in table.collect()] == ["c1"]
    _land(spark, scratch, landing, ["c.json.gz"])
    table = stream_usage_snapshot_load(spark, scratch, lines_source=landing, output_dir=out)
    assert [r.CustomerId for r in table.collect()] == ["c1"]
    quarantined = spark.read.parquet(f"{out}/quarantine").filter("snapshot = '202410030557'").collect()
    assert [(r.blob_path.rsplit("/", 1)[1], r.line_no) for r in quarantined] == [("c.json.gz", 2)]
    applied = spark.read.parquet(f"{out}/applied").collect()
    assert [r.snapshot for r in applied] == ["202409200641"]


def test_stream_counts_late_manifests_lines_and_corruption_as_if_in_time(spark, scratch):
    old = export_folder("202409200641", "202409", "INR")
    new = export_folder("202410030557", "202409", "INR")
    first = {"id": "m1", "rootDirectory": old, "blobs": ["a.json.gz"]}
    second = {"id": "m2", "rootDirectory": new, "blobs": ["b.json.gz"]}
    late = {"id": "m3", "rootDirectory": new, "blobs": ["c.json.gz"]}
    empty = {"id": "m4", "rootDirectory": export_folder("202410050000", "202409", "INR"), "blobs": []}
    sources = {"manifests_source": f"{scratch}/manifests", "lines_source": f"{scratch}/lines", "output_dir": f"{scratch}/load"}

    def arrive(step, manifests, lines):
        write_exports(spark, f"{scratch}/{step}", manifests, lines)
        for table, folder in (("export_manifests", "manifests"), ("export_lines", "lines")):
            spark.read.parquet(f"{scratch}/{step}/{table}.parquet").write.mode("append").parquet(f"{scratch}/{folder}")
        return sorted(r.CustomerId for r in stream_usage_snapshot_load(spark, scratch, **sources).collect())

    assert arrive("s1", [first, second], [(f"{old}/a.json.gz", 1, record("old", 1.0)), (f"{new}/b.json.gz", 1, record("b1", 1.0))]) == ["b1"]
    assert arrive("s2", [empty], [(f"{new}/b.json.gz", 2, record("b2", 1.0))]) == ["b1", "b2"]
    assert arrive("s3", [late], [(f"{new}/c.json.gz", 1, record("c1", 1.0))]) == ["b1", "b2", "c1"]
    assert arrive("s4", [], [(f"{new}/c.json.gz", 2, "{cut")]) == ["old"]
    assert arrive("s5", [], [(f"{old}/a.json.gz", 2, "{cut")]) == []


def test_history_passes_over_snapshots_without_data(spark, scratch):
    folders = [export_folder(s, "202409", "INR") for s in ("202409200641", "202410030557", "202410050000")]
    manifests = [{"id": f"m{i}", "rootDirectory": f, "blobs": ["a.json.gz"] if i < 2 else []} for i, f in enumerate(folders)]
    lines = [(f"{folders[0]}/a.json.gz", 1, record("c1", 1.0)), (f"{folders[1]}/a.json.gz", 1, "  ")]
    write_exports(spark, scratch, manifests, lines)
    assert [r.CustomerId for r in usage.usage_history_load(spark, scratch).collect()] == ["c1"]
    assert [r.customer_id for r in usage.usage_customer_month_totals(spark, scratch).collect()] == ["c1"]


def test_files_match_across_url_spellings_of_one_folder(spark, scratch):
    https_root = export_folder("202410030557", "202409", "INR")
    http_root = export_folder("202410030557", "202409", "INR", host="http://acct.example:8443") + "/"
    manifests = [
        {"id": "m1", "rootDirectory": http_root, "blobs": ["a.json.gz"]},
        {"id": "m2", "rootDirectory": https_root, "blobs": ["b.json.gz", "never.json.gz"]},
    ]
    lines = snapshot(https_root, ["a.json.gz", "b.json.gz"], {"a.json.gz": [record("c1", 1.0), ""], "b.json.gz": [record("c2", 2.0)]})
    write_exports(spark, scratch, manifests, lines)
    inventory = {(r.manifest_id, r.blob_name): r.lines for r in usage.export_blob_inventory(spark, scratch).collect()}
    assert inventory == {("m1", "a.json.gz"): 2, ("m2", "b.json.gz"): 1, ("m2", "never.json.gz"): 0}
    latest = usage.latest_export_snapshots(spark, scratch).collect()
    assert [(r.snapshot, r.snapshots, r.manifests, r.files, r.lines) for r in latest] == [("202410030557", 1, 2, 3, 3)]
    assert usage.scan_usage_export(spark, scratch, billing_month="202409").count() == 2


def test_stream_counts_raw_gzip_files_across_restarts(spark, scratch):
    import gzip

    def land(snapshot_time: str, name: str, lines: list[str]) -> None:
        folder = f"{scratch}/landing/unbilled-usage/v1/{snapshot_time}/PartnerTenantId=t/BillingMonth=202409/Currency=INR"
        os.makedirs(folder, exist_ok=True)
        with gzip.open(f"{folder}/{name}", "wt", encoding="utf-8") as handle:
            handle.write("\n".join(lines) + "\n")

    out = f"{scratch}/raw-stream"
    land("202409100612", "part-00000.json.gz", [record("c1", 1.0), "", "{cut"])
    first = stream_export_row_counts(spark, scratch, source=f"{scratch}/landing", output_dir=out, source_format="text")
    assert [(r.snapshot, r.billing_month, r.row_count) for r in first.collect()] == [("202409100612", dt.date(2024, 9, 1), 3)]
    land("202409200641", "part-00000.json.gz", [record("c1", 1.0), record("c2", 2.0)])
    final = stream_export_row_counts(spark, scratch, source=f"{scratch}/landing", output_dir=out, source_format="text")
    assert {r.snapshot: r.row_count for r in final.collect()} == {"202409100612": 3, "202409200641": 2}


def test_streamed_lines_are_staged_where_they_are_read(spark, scratch):
    folder = export_folder("202408010000", "202407", "EUR")
    rows = [(f"{folder}/part-{at % 2}.json.gz", at, '{"CustomerId": "made up"}') for at in range(8)]
    batch = spark.createDataFrame(rows, "blob_path string, line_no long, line string").repartition(4, "line_no").cache()
    filled = batch.select(F.spark_partition_id()).distinct().count()
    loader = SnapshotLoader(spark, f"{scratch}/loader")
    loader.stage_lines(batch, 0)
    staged = spark.read.parquet(loader.lines_dir)
    assert sorted(tuple(row) for row in staged.select("blob_path", "line_no", "line").collect()) == sorted(rows)
    # One file a reading task: nothing gathers a snapshot's text in one place first.
    assert filled > 1 and len(staged.inputFiles()) == filled
