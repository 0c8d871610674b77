"""Readers for raw landed files, producing the landed-table shapes.

The billing jobs drop API responses and exports as files:

- listing pages: ``<folder>/page-00001.json``, one JSON envelope per file
  (``items`` array, optional ``continuationToken``);
- line pages: ``<folder>/invoice_id=<id>/page-00001.json``, the same
  envelope holding one invoice's lines;
- usage exports: gzipped JSON-lines files under the export folder layout
  (``<landing root>/unbilled-usage/v1/<snapshot>/.../part-00000.json.gz``).

These readers turn them into rows shaped like ``invoice_pages``,
``line_pages`` and ``export_lines``, so every job runs unchanged on top of
them. The page number comes from the digits at the end of the file name, the
fetch time from the file's modification time, the invoice id from the folder
name; item schemas are the union of all keys seen (a key missing from a page
is null) unless the caller passes a schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billtide.functions.urls import url_path_key
from billtide.operators.sizing import broadcast_if_small

_PAGE_NUMBER = r"(\d+)\D*$"
_INVOICE_FOLDER = r"/invoice_id=([^/]+)/[^/]*$"


def _envelopes(spark: SparkSession, folder: str, schema: T.StructType | None) -> DataFrame:
    reader = spark.read.option("multiLine", "true").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "*.json"
    )
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(folder)
    if "items" not in df.columns:
        df = df.withColumn("items", F.lit(None).cast("array<struct<id:string>>"))
    if "continuationToken" not in df.columns:
        df = df.withColumn("continuationToken", F.lit(None).cast("string"))
    return df.select(
        "items",
        "continuationToken",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
    )


def _file_name(path_col: str = "_file"):
    return F.regexp_extract(F.col(path_col), r"([^/]+)$", 1)


def read_listing_pages(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """Landed listing pages as rows of ``page_no``, ``fetched_at``, ``continuation_token``, ``items``."""
    pages = _envelopes(spark, folder, schema)
    return pages.select(
        F.regexp_extract(_file_name(), _PAGE_NUMBER, 1).cast("bigint").alias("page_no"),
        "fetched_at",
        F.col("continuationToken").alias("continuation_token"),
        "items",
    )


def read_line_pages(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """Landed line pages as rows of ``invoice_id``, ``page_no``, ``fetched_at``, ``continuation_token``, ``items``."""
    pages = _envelopes(spark, folder, schema)
    return pages.select(
        F.regexp_extract(F.col("_file"), _INVOICE_FOLDER, 1).alias("invoice_id"),
        F.regexp_extract(_file_name(), _PAGE_NUMBER, 1).cast("int").alias("page_no"),
        "fetched_at",
        F.col("continuationToken").alias("continuation_token"),
        "items",
    )


def read_export_files(spark: SparkSession, landing_root: str, account_url: str) -> DataFrame:
    """Landed gzipped JSON-lines export files as ``blob_path``, ``line_no``, ``line``.

    Every physical line is a row, blank and broken lines included (the text
    reader, unlike the JSON reader, skips nothing). ``blob_path`` is
    ``account_url`` plus the file's path below ``landing_root``, matching the
    manifests' folder URLs.

    Line numbers: a gzip file cannot be split, so one task reads each file
    from start to end and a monotonically increasing id is consecutive within
    it; the line number is that id minus the file's first id, plus one. Only
    the per-file first ids (one row per file) are joined back.
    """
    text = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.gz")
        .text(landing_root)
        .select(
            "value",
            F.col("_metadata.file_path").alias("_file"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    firsts = broadcast_if_small(text.groupBy("_file").agg(F.min("_row").alias("_first")))
    numbered = text.join(firsts, "_file")
    root_path = url_path_key(F.lit(_as_url(landing_root)))
    file_path = url_path_key(F.col("_file"))
    relative = F.btrim(F.substring(file_path, F.length(root_path) + 1, 1 << 30), F.lit("/"))
    return numbered.select(
        F.concat(F.lit(account_url.rstrip("/")), F.lit("/"), relative).alias("blob_path"),
        (F.col("_row") - F.col("_first") + 1).alias("line_no"),
        F.col("value").alias("line"),
    )


def _as_url(path: str) -> str:
    """A folder path as a URL, so its path part compares with file URLs."""
    if "://" in path or path.startswith("file:"):
        return path
    return "file://" + path
