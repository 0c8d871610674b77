"""Export files that were listed but never landed, or landed but were never listed.

Manifests and export lines are read as two streams. Each micro-batch reduces what it
brings to one small row per file (listed, or landed with so many lines) and writes
those sightings under its batch id, so a batch replayed after a restart overwrites
its own. The lines themselves are never kept or shuffled.

A file with both sightings is no gap, in whatever order they came. One with only one
of them is reported once it has waited long enough for the other; reports are kept,
so that no later run repeats them.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billtide.functions.dates import month_of
from billtide.functions.urls import blob_currency, blob_month_text, blob_snapshot, url_path_key
from billtide.plans.common import output_dir_for
from billtide.plans.usage import EXPORT_CTE
from billtide.session import apply_sql_defaults, path_exists
from billtide.sinks.files import write_parquet
from billtide.sources import exports as ex
from billtide.streaming.row_counts import EXPORT_LINE_SCHEMA, read_parquet_stream

SIGHTING_COLUMNS = "path string, listed boolean, lines bigint, seen_at timestamp, source string, batch_id bigint"
GAP_COLUMNS = ["path", "problem", "snapshot", "billing_month", "currency", "lines"]


def listed_files(manifests: DataFrame) -> DataFrame:
    """Paths that manifests list; entries without a name or a root folder name no file."""
    named = ex.manifest_files(manifests.where("rootDirectory is not null")).where("blob_name <> ''")
    return named.select(F.col("file_key").alias("path"), F.lit(True).alias("listed"), F.lit(0).cast("bigint").alias("lines")).distinct()


def landed_files(export_lines: DataFrame) -> DataFrame:
    """Paths that lines landed for, with their physical lines."""
    per_file = export_lines.groupBy("blob_path").agg(F.count("*").alias("lines"))
    return per_file.groupBy(url_path_key(F.col("blob_path")).alias("path")).agg(F.lit(False).alias("listed"), F.sum("lines").alias("lines"))


def _record(files_of: Callable[[DataFrame], DataFrame], source: str, folder: str):
    def record(batch: DataFrame, batch_id: int) -> None:
        seen = files_of(batch).select("path", "listed", "lines", F.current_timestamp().alias("seen_at"), F.lit(source).alias("source"), F.lit(batch_id).cast("bigint").alias("batch_id"))
        write_parquet(seen, folder, partition_by=["source", "batch_id"])

    return record


def file_gaps(sightings: DataFrame) -> DataFrame:
    """Files with only one kind of sighting, and since when (``waiting_since``)."""
    files = sightings.groupBy("path").agg(
        F.bool_or("listed").alias("listed"), F.bool_or(~F.col("listed")).alias("landed"), F.sum("lines").alias("lines"), F.min("seen_at").alias("waiting_since")
    )
    path = F.concat(F.lit("/"), F.col("path"))
    return files.where(~(F.col("listed") & F.col("landed"))).select(
        "path",
        F.when(F.col("listed"), "missing").otherwise("unlisted").alias("problem"),
        blob_snapshot(path).alias("snapshot"),
        month_of(blob_month_text(path)).alias("billing_month"),
        blob_currency(path).alias("currency"),
        "lines",
        "waiting_since",
    )


class FileGapWatch:
    """A watch over export files whose state lies under ``folder``; runs with the same folder go on from there."""

    def __init__(self, spark: SparkSession, folder: str, manifests_source: str, lines_source: str, max_files_per_trigger: int | None = None) -> None:
        self.spark, self.folder = spark, folder
        self.sources = {"manifests": (manifests_source, listed_files), "lines": (lines_source, landed_files)}
        self.max_files = max_files_per_trigger

    def catch_up(self) -> None:
        """Take in all manifests and lines that have arrived since the last run."""
        apply_sql_defaults(self.spark)
        for name, (source, files_of) in self.sources.items():
            schema = EXPORT_LINE_SCHEMA if name == "lines" else self.spark.read.parquet(source).schema
            stream = read_parquet_stream(self.spark, schema, source, self.max_files)
            writer = stream.writeStream.foreachBatch(_record(files_of, name, f"{self.folder}/sightings"))
            writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}").trigger(availableNow=True).start().awaitTermination()

    def gaps(self) -> DataFrame:
        """All files that lack their other half as of now, however short the wait."""
        folder = f"{self.folder}/sightings"
        if not path_exists(self.spark, folder):
            return file_gaps(self.spark.createDataFrame([], SIGHTING_COLUMNS))
        return file_gaps(self.spark.read.schema(SIGHTING_COLUMNS).parquet(folder))

    def report(self, wait: timedelta = timedelta(hours=1), now: datetime | None = None) -> DataFrame:
        """Report gaps that have waited for ``wait`` and whose file no earlier run reported; returns the new reports."""
        now = now or datetime.now(timezone.utc)
        reports = f"{self.folder}/reports"
        due = self.gaps().where(F.col("waiting_since") <= F.lit((now - wait).isoformat()).cast("timestamp"))
        if path_exists(self.spark, reports):
            known = self.spark.read.parquet(f"{reports}/*").select("path")
            due = due.join(known, "path", "left_anti")
        written = f"{reports}/{now.astimezone(timezone.utc):%Y%m%dT%H%M%S%f}"
        write_parquet(due.select(*GAP_COLUMNS, F.lit(now.isoformat()).cast("timestamp").alias("reported_at")), written)
        return self.spark.read.parquet(written)


def stream_export_file_gaps(
    spark: SparkSession,
    tables_dir: str,
    manifests_source: str | None = None,
    lines_source: str | None = None,
    output_dir: str | None = None,
    wait: timedelta = timedelta(hours=1),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in what has arrived, report files that waited too long, and return all present gaps.

    The sources default to the landed tables of ``tables_dir``. Run it again with
    the same ``output_dir``, for example every hour, to go on.
    """
    tables = tables_dir.rstrip("/")
    out = output_dir_for(spark, "stream_export_file_gaps", output_dir)
    watch = FileGapWatch(
        spark, out, manifests_source or f"{tables}/export_manifests.parquet", lines_source or f"{tables}/export_lines.parquet", max_files_per_trigger
    )
    watch.catch_up()
    watch.report(wait)
    return watch.gaps().select(*GAP_COLUMNS)


# DuckDB statement of the gaps once all manifests and lines are consumed.
FILE_GAPS_SQL = f"""WITH {EXPORT_CTE},
listed AS (SELECT DISTINCT file_key FROM keyed_files WHERE rootDirectory IS NOT NULL AND blob_name <> ''),
landed AS (SELECT file_key, count(*) AS lines FROM keyed_lines GROUP BY file_key),
gaps AS (
    SELECT coalesce(a.file_key, b.file_key) AS path, CASE WHEN b.file_key IS NULL THEN 'missing' ELSE 'unlisted' END AS problem,
           coalesce(b.lines, 0) AS lines
    FROM listed a FULL JOIN landed b ON a.file_key = b.file_key WHERE a.file_key IS NULL OR b.file_key IS NULL
)
SELECT path, problem, nullif(regexp_extract('/' || path, '/(\\d{{12}})(/|$)', 1), '') AS snapshot,
       CAST(try_strptime(nullif(regexp_extract(path, '/BillingMonth=(\\d{{6}})(/|$)', 1), ''), '%Y%m') AS DATE) AS billing_month,
       nullif(regexp_extract(path, '/Currency=([^/]*)(/|$)', 1), '') AS currency, lines
FROM gaps"""
