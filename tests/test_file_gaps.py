"""Files listed but not landed, or landed but not listed, over several runs. All files are made up."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from billtide.streaming.file_gaps import GAP_COLUMNS, FileGapWatch
from tests.builders import export_folder, write_exports

ROOT = export_folder("202407100000", "202407", "INR")
PLAIN = ROOT.removeprefix("https://acct.example/")


def arrive(spark, scratch, landing, blobs, lines):
    """Land one more manifest and some more lines."""
    write_exports(spark, scratch, [{"id": "m", "rootDirectory": f"{ROOT.replace('https', 'http')}/", "blobs": blobs}], lines)
    for table in ("export_manifests", "export_lines"):
        spark.read.parquet(f"{scratch}/{table}.parquet").coalesce(1).write.mode("append").parquet(f"{landing}/{table}")


def names(df):
    return sorted((row["path"].removeprefix(f"{PLAIN}/"), row["problem"], row["lines"]) for row in df.collect())


def test_gaps_close_late_and_are_reported_once(spark, scratch):
    landing = f"{scratch}/landing"

    def watch():
        found = FileGapWatch(spark, f"{scratch}/watch", f"{landing}/export_manifests", f"{landing}/export_lines")
        found.catch_up()
        return found

    later = datetime.now(timezone.utc) + timedelta(hours=2)
    arrive(spark, scratch, landing, ["a", "b", "c", None], [(f"{ROOT}/a", 1, "{}"), (f"{ROOT}/x", 1, ""), (f"{ROOT}/x", 2, "broken")])
    first = watch()
    assert names(first.gaps()) == [("b", "missing", 0), ("c", "missing", 0), ("x", "unlisted", 2)]
    assert first.report().collect() == []  # nothing has waited for an hour
    arrive(spark, scratch, landing, ["b"], [(f"{ROOT}/b", 1, "{}")])
    assert names(watch().report(now=later)) == [("c", "missing", 0), ("x", "unlisted", 2)]
    assert watch().report(now=later + timedelta(hours=1)).collect() == []
    arrive(spark, scratch, landing, ["x", "d"], [(f"{ROOT}/x", 3, "{}"), ("lost", 1, "{}")])
    last = watch()
    assert names(last.gaps()) == [("c", "missing", 0), ("d", "missing", 0), ("lost", "unlisted", 1)]
    assert names(last.report(now=later + timedelta(hours=2))) == [("d", "missing", 0), ("lost", "unlisted", 1)]
    found = {row["path"]: row for row in last.gaps().select(GAP_COLUMNS).collect()}
    assert (found[f"{PLAIN}/d"]["snapshot"], str(found[f"{PLAIN}/d"]["billing_month"]), found[f"{PLAIN}/d"]["currency"]) == ("202407100000", "2024-07-01", "INR")
