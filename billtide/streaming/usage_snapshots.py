"""Keep the usage table current as export snapshots land.

Two Structured Streaming queries feed a staging area:

- manifests: each micro-batch stages the listed files of the manifests that
  arrived (snapshot, month, currency, file key);
- export lines: each micro-batch stages the lines that arrived, keyed by the
  URL path of their file.

Staged batches are written under their batch id with partition overwrite, so
a batch replayed after a restart replaces itself instead of adding rows.
Landed lines are also summarised per file (lines, bad lines), and bad lines
are quarantined with their file and line number as they arrive.

After every batch the loader works out which snapshot each month and currency
should hold: the newest one whose listed files have all landed, with at least
one record and no corrupt line. Where the table holds something else, or holds
that snapshot as it was before more of its files or lines arrived, the month
and currency's partition is replaced. So input that arrives late counts as if
it had come in time, an empty snapshot never replaces stored rows, and a
snapshot found corrupt after it was loaded gives way to the one before it.
What was applied is recorded, so a restart applies nothing twice.

Readiness is decided on the small metadata tables; only the chosen
snapshots' lines are read back, filtered on the snapshot column. Only
snapshot keys (one per month and currency) are collected to the driver;
records stay on the executors.
"""

from __future__ import annotations

import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billtide.functions.jsontext import json_keys
from billtide.functions.text import is_blank
from billtide.functions.urls import blob_snapshot
from billtide.plans.common import output_dir_for
from billtide.plans.usage import EXPORT_CTE, USAGE_FIELDS_SQL
from billtide.schemas import USAGE_TABLE_COLUMNS
from billtide.session import apply_sql_defaults, path_exists
from billtide.sinks.files import write_parquet
from billtide.sinks.usage_table import UsageTable
from billtide.sources import exports as ex
from billtide.streaming.row_counts import EXPORT_LINE_SCHEMA, read_parquet_stream

KEY = ex.SNAPSHOT_KEY
PAIR = ["billing_month_text", "currency"]

STAGED_FILES = "billing_month_text string, currency string, snapshot string, billing_month date, blob_name string, file_key string, batch_id bigint"
LANDED_FILES = "file_key string, lines bigint, bad_lines bigint, records bigint, batch_id bigint"
STAGED_LINES = "snapshot string, file_key string, blob_path string, line_no bigint, line string, batch_id bigint"
# What a month and currency's partition holds; a null snapshot means that it was emptied.
APPLIED = "billing_month_text string, currency string, billing_month date, snapshot string, files bigint, records bigint, applied_order bigint"


class SnapshotLoader:
    """Staging folders, the usage table and the applied-snapshot record under ``root``.

    Folders: ``staged_files`` (listed files per manifest batch),
    ``staged_lines`` (landed lines per batch, each file sorted by snapshot so the
    snapshot filter skips row groups),
    ``landed_files`` (one narrow row per landed file and batch: line and bad
    line counts), ``quarantine`` (bad lines), ``applied`` (snapshots loaded,
    with their files and records at that time)
    and ``usage`` (the table, partitioned by month and currency).
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.files_dir = f"{self.root}/staged_files"
        self.lines_dir = f"{self.root}/staged_lines"
        self.landed_dir = f"{self.root}/landed_files"
        self.applied_dir = f"{self.root}/applied"
        self.quarantine_dir = f"{self.root}/quarantine"
        self.table = UsageTable(
            spark, f"{self.root}/usage", partition_columns=("billing_month", "currency")
        ).create_if_absent()
        self._applying = threading.Lock()  # both streams' batches end in apply_ready

    def _read(self, path: str, schema: str) -> DataFrame:
        if path_exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    def stage_manifests(self, batch: DataFrame, batch_id: int) -> None:
        """Stage the files listed by newly landed manifests, then apply what is ready."""
        files = ex.manifest_files(batch, keep_empty=True).filter(F.col("snapshot").isNotNull())
        staged = files.select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), *KEY, "billing_month", "blob_name", "file_key"
        )
        write_parquet(staged, self.files_dir, partition_by=["batch_id"])
        self.apply_ready()

    def stage_lines(self, batch: DataFrame, batch_id: int) -> None:
        """Stage newly landed lines, summarise their files, quarantine bad lines."""
        keyed = ex.export_line_keys(batch).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            blob_snapshot(F.col("blob_path")).alias("snapshot"),
            "file_key",
            "blob_path",
            "line_no",
            "line",
            (~is_blank(F.col("line")) & json_keys(F.col("line")).isNull()).alias("bad"),
        ).persist()
        try:
            # Each task stages the lines it reads, in order of snapshot: the raw text is never shuffled.
            staged = keyed.drop("bad").sortWithinPartitions("snapshot", "file_key", "line_no")
            write_parquet(staged, self.lines_dir, partition_by=["batch_id"], rebalance=False)
            summary = keyed.groupBy("batch_id", "file_key").agg(
                F.count(F.lit(1)).alias("lines"),
                F.count_if("bad").alias("bad_lines"),
                F.count_if(~F.col("bad") & ~is_blank(F.col("line"))).alias("records"),
            )
            write_parquet(summary, self.landed_dir, partition_by=["batch_id"])
            bad = keyed.filter("bad").select("batch_id", "snapshot", "blob_path", "line_no", "line")
            write_parquet(bad, self.quarantine_dir, partition_by=["batch_id"])
        finally:
            keyed.unpersist()
        self.apply_ready()

    def _listed_files(self) -> DataFrame:
        """Each listed file of each snapshot once."""
        files = self._read(self.files_dir, STAGED_FILES).filter(F.col("blob_name").isNotNull())
        return files.select(*KEY, "billing_month", "file_key").distinct()

    def due(self) -> DataFrame:
        """Months and currencies whose partition is not what the landed input calls for.

        One row each: the snapshot to hold with its files and records, or
        nulls when a stored snapshot is no longer fit and no other one is.
        """
        landed = self._read(self.landed_dir, LANDED_FILES)
        per_file = landed.groupBy("file_key").agg(F.sum("bad_lines").alias("bad_lines"), F.sum("records").alias("records"))
        fit = (
            self._listed_files()
            .join(per_file, "file_key", "left")
            .groupBy(*KEY, "billing_month")
            .agg(
                F.count(F.lit(1)).alias("files"),
                F.count("records").alias("landed"),
                F.sum("bad_lines").alias("bad_lines"),
                F.sum("records").alias("records"),
            )
            .filter("files = landed AND bad_lines = 0 AND records > 0")
        )
        wanted = fit.groupBy(*PAIR, "billing_month").agg(
            F.max_by(F.struct("snapshot", "files", "records"), "snapshot").alias("wanted")
        )
        held = (
            self._read(self.applied_dir, APPLIED)
            .groupBy(*PAIR, "billing_month")
            .agg(F.max_by(F.struct("snapshot", "files", "records"), "applied_order").alias("held"))
        )
        state = wanted.join(held, [*PAIR, "billing_month"], "full")
        changed = ~F.col("wanted.snapshot").eqNullSafe(F.col("held.snapshot")) | (
            F.col("wanted.snapshot").isNotNull() & (F.col("wanted") != F.col("held"))
        )
        return state.filter(changed).select(*PAIR, "billing_month", "wanted.*")

    def apply_ready(self) -> None:
        """Bring every partition that is due to the snapshot it should hold.

        The record of what was applied is written last: a run that stops in
        between replaces the same partitions again with the same rows.
        """
        with self._applying:
            due = self.due()
            rows = due.collect()
            if not rows:
                return
            snapshots = sorted({row["snapshot"] for row in rows if row["snapshot"]})
            if snapshots:
                chosen = self.spark.createDataFrame(rows, due.schema).select(*KEY)
                lines = self._read(self.lines_dir, STAGED_LINES).filter(F.col("snapshot").isin(snapshots))
                files = self._listed_files().join(chosen, KEY, "left_semi")
                records = ex.usage_records(
                    files.join(lines.drop("snapshot", "batch_id"), "file_key"), keep=["billing_month", "currency"]
                )
                self.table.replace(records.select(*USAGE_TABLE_COLUMNS, "currency"))
            for row in rows:
                if not row["snapshot"]:
                    self.table.clear_partition({"billing_month": str(row["billing_month"]), "currency": row["currency"]})
            stamped = self.spark.createDataFrame(rows, due.schema).withColumn("applied_order", F.lit(time.time_ns()))
            write_parquet(stamped, self.applied_dir, mode="append")

    def read(self) -> DataFrame:
        """The usage table: the applied snapshots' records, 53 columns."""
        self.table.refresh()
        return self.table.read()


def run_snapshot_streams(
    spark: SparkSession,
    manifests_source: str,
    lines_source: str,
    root: str,
    available_now: bool = True,
) -> SnapshotLoader:
    """Run the manifest and line streams over their landing folders."""
    apply_sql_defaults(spark)
    loader = SnapshotLoader(spark, root)
    manifest_schema = spark.read.parquet(manifests_source).schema
    streams = [
        (read_parquet_stream(spark, manifest_schema, manifests_source), loader.stage_manifests, "manifests"),
        (read_parquet_stream(spark, EXPORT_LINE_SCHEMA, lines_source), loader.stage_lines, "lines"),
    ]
    for stream, handler, name in streams:
        writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{loader.root}/checkpoints/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
        query = writer.start()
        if available_now:
            query.awaitTermination()
    return loader


def stream_usage_snapshot_load(
    spark: SparkSession,
    tables_dir: str,
    manifests_source: str | None = None,
    lines_source: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream manifests and export lines into the usage table; returns its rows.

    Sources default to the landed ``export_manifests`` and ``export_lines``
    tables of ``tables_dir``. Rerunning with the same ``output_dir`` resumes
    from the checkpoints.
    """
    out = output_dir_for(spark, "stream_usage_snapshot_load", output_dir)
    base = tables_dir.rstrip("/")
    loader = run_snapshot_streams(
        spark,
        manifests_source or f"{base}/export_manifests.parquet",
        lines_source or f"{base}/export_lines.parquet",
        out,
    )
    return loader.read()


# DuckDB statement of the final table once every landed manifest and line is
# consumed: per month and currency, the newest snapshot whose listed files all
# landed, with at least one record and no corrupt line.
STREAMED_USAGE_TABLE_SQL = f"""WITH {EXPORT_CTE},
landed AS (
    SELECT file_key,
           count(*) FILTER (WHERE NOT regexp_matches(line, '^\\s*$')) AS filled,
           count(*) FILTER (WHERE NOT regexp_matches(line, '^\\s*$')
               AND NOT (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)) AS bad
    FROM keyed_lines GROUP BY file_key
),
applied AS (
    SELECT month_text, currency, snapshot
    FROM (SELECT DISTINCT month_text, currency, snapshot, file_key FROM keyed_files) f
    LEFT JOIN landed l USING (file_key)
    GROUP BY month_text, currency, snapshot
    HAVING count(*) = count(l.filled) AND sum(l.bad) = 0 AND sum(l.filled) > 0
    QUALIFY snapshot = max(snapshot) OVER (PARTITION BY month_text, currency)
)
SELECT {USAGE_FIELDS_SQL}, CAST(strptime(month_text, '%Y%m') AS DATE) AS billing_month
FROM snapshot_records JOIN applied USING (month_text, currency, snapshot)"""
