"""Continuous export row counts.

Export lines arrive as files in a landing folder (rows of ``blob_path``,
``line_no``, ``line``). A Structured Streaming query picks up new files, and
each micro-batch counts its rows per snapshot, billing month and currency
(taken from the path segments) and writes those counts to the row-count log
under its batch id.

Exactly-once counting without a state store: the file source records in its
checkpoint which files belong to which batch, and a batch replayed after a
restart overwrites its own log partition instead of appending again. The
final counts are the sums over the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billtide.functions.dates import month_of
from billtide.functions.urls import blob_currency, blob_month_text, blob_snapshot
from billtide.plans.common import output_dir_for
from billtide.session import apply_sql_defaults, is_file, path_exists
from billtide.sinks.files import write_parquet

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("blob_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
COUNT_KEY = ["snapshot", "billing_month", "currency"]


def read_parquet_stream(spark: SparkSession, schema: T.StructType, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``source``: a landing folder, or one landed Parquet file.

    A single file is read through its folder with a name filter, because the
    file stream source watches folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def read_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the physical lines of gzipped export files landing under ``folder``.

    Rows carry ``blob_path`` (the file's path, which holds the snapshot, month
    and currency segments) and ``line``; blank lines are kept.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.gz")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(folder)
    return lines.select(F.col("_metadata.file_path").alias("blob_path"), F.col("value").alias("line"))


def batch_row_counts(lines: DataFrame) -> DataFrame:
    """Rows per (snapshot, billing_month, currency) of a batch of export lines."""
    path = F.col("blob_path")
    keyed = lines.select(
        blob_snapshot(path).alias("snapshot"),
        month_of(blob_month_text(path)).alias("billing_month"),
        blob_currency(path).alias("currency"),
    )
    return keyed.groupBy(*COUNT_KEY).agg(F.count(F.lit(1)).alias("row_count"))


def _log_batch(log_dir: str):
    def log(batch: DataFrame, batch_id: int) -> None:
        counts = batch_row_counts(batch).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            *COUNT_KEY,
            "row_count",
            F.current_timestamp().alias("observed_at"),
        )
        write_parquet(counts, log_dir, partition_by=["batch_id"])

    return log


def run_row_count_stream(
    spark: SparkSession,
    source: str,
    log_dir: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    source_format: str = "parquet",
) -> None:
    """Run the counting stream over ``source`` until caught up (or hourly).

    ``source_format`` is ``"parquet"`` for landed export-line rows or
    ``"text"`` for the raw gzipped export files. ``available_now`` processes
    everything that has landed and stops, which suits scheduled runs and
    tests; otherwise the query triggers hourly and keeps running.
    """
    apply_sql_defaults(spark)
    if source_format == "text":
        stream = read_text_stream(spark, source, max_files_per_trigger)
    else:
        stream = read_parquet_stream(spark, EXPORT_LINE_SCHEMA, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_log_batch(log_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    query = writer.start()
    if available_now:
        query.awaitTermination()


def row_count_totals(spark: SparkSession, log_dir: str) -> DataFrame:
    """Final counts: the log summed per snapshot, billing month and currency."""
    if not path_exists(spark, log_dir):
        schema = "snapshot string, billing_month date, currency string, row_count bigint"
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(log_dir)
    return log.groupBy(*COUNT_KEY).agg(F.sum("row_count").cast("bigint").alias("row_count"))


def stream_export_row_counts(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    source_format: str = "parquet",
) -> DataFrame:
    """Count export lines as their files land; returns the counts logged so far.

    ``source`` is the landing folder (default: the landed ``export_lines``
    table of ``tables_dir``); ``source_format="text"`` reads raw gzipped
    export files instead of export-line rows. The log and the stream
    checkpoint live under ``output_dir``; rerunning with the same folder
    resumes where it stopped.
    """
    out = output_dir_for(spark, "stream_export_row_counts", output_dir)
    src = source or f"{tables_dir.rstrip('/')}/export_lines.parquet"
    run_row_count_stream(
        spark,
        src,
        f"{out}/row_count_log",
        f"{out}/checkpoint",
        max_files_per_trigger=max_files_per_trigger,
        source_format=source_format,
    )
    return row_count_totals(spark, f"{out}/row_count_log")


# DuckDB statement of the final counts once all landed lines are consumed.
STREAMED_ROW_COUNTS_SQL = """
SELECT nullif(regexp_extract(blob_path, '/(\\d{12})(/|$)', 1), '') AS snapshot,
       CAST(try_strptime(nullif(regexp_extract(blob_path, '/BillingMonth=(\\d{6})(/|$)', 1), ''), '%Y%m') AS DATE)
           AS billing_month,
       nullif(regexp_extract(blob_path, '/Currency=([^/]*)(/|$)', 1), '') AS currency,
       count(*) AS row_count
FROM export_lines GROUP BY ALL"""
