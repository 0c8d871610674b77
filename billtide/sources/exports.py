"""Usage export manifests and landed export lines.

An export snapshot restates one billing month and currency so far. It is
described by one or more manifests, whose root folder path carries the
snapshot time (``yyyyMMddHHmm``), ``BillingMonth`` and ``Currency``; its files
are the entries of the manifests' ``blobs`` lists. A file's lines are the
``export_lines`` rows whose URL path equals the folder path plus the file
name, ignoring scheme, host, port and outer slashes.

Snapshots are cumulative, so a load reads exactly one snapshot per month and
currency; reading every landed file would count restated records twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billtide.functions.dates import parse_iso_timestamp
from billtide.functions.jsontext import is_json_object
from billtide.functions.text import is_blank
from billtide.functions.urls import export_path_parts, url_path_key
from billtide.schemas import USAGE_FIELDS

SNAPSHOT_KEY = ["billing_month_text", "currency", "snapshot"]


def manifests_with_folders(manifests: DataFrame) -> DataFrame:
    """Manifests with their folder path parts; the access token is never kept."""
    folder = url_path_key(F.col("rootDirectory"))
    parts = export_path_parts(folder)
    return manifests.select(
        F.col("id").alias("manifest_id"),
        F.col("createdDateTime").alias("created_at"),
        F.col("rootDirectory").alias("root_directory"),
        F.col("blobCount").alias("blob_count"),
        "blobs",
        folder.alias("folder_key"),
        *[value.alias(name) for name, value in parts.items()],
    ).withColumn("billing_month", F.try_to_date(F.col("billing_month_text"), "yyyyMM"))


def manifest_files(manifests: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per ``blobs`` entry of each manifest, with its folder parts.

    ``keep_empty`` keeps one row with null ``position``/``blob_name`` for a
    manifest whose list is null or empty.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    folders = manifests_with_folders(manifests)
    files = folders.select(
        "*",
        F.coalesce(F.size("blobs"), F.lit(0)).alias("actual_count"),
        explode("blobs").alias("position", "blob"),
    )
    return files.select(
        "manifest_id",
        "created_at",
        "root_directory",
        "blob_count",
        F.when(F.col("blobs").isNull(), F.lit(0)).otherwise(F.col("actual_count")).cast("int").alias(
            "actual_count"
        ),
        F.col("position").cast("int").alias("position"),
        F.col("blob.name").alias("blob_name"),
        "folder_key",
        F.btrim(F.concat_ws("/", F.col("folder_key"), F.col("blob.name")), F.lit("/")).alias("file_key"),
        "snapshot",
        "billing_month_text",
        "billing_month",
        "currency",
        "fragment",
    )


def chosen_snapshots(
    manifests: DataFrame,
    billing_month_text: str | None = None,
    currencies: list[str] | None = None,
    snapshot: str | None = None,
    not_after: str | None = None,
) -> DataFrame:
    """The snapshot to read per (month, currency): the given one, else the latest.

    ``not_after`` (``yyyyMMddHHmm``) ignores snapshots taken later, for loads
    that must not see the future. Returns ``billing_month_text``,
    ``currency``, ``snapshot``.
    """
    folders = manifests_with_folders(manifests).filter(F.col("snapshot").isNotNull())
    if billing_month_text is not None:
        folders = folders.filter(F.col("billing_month_text") == billing_month_text)
    if currencies is not None:
        folders = folders.filter(F.col("currency").isin(list(currencies)))
    if snapshot is not None:
        folders = folders.filter(F.col("snapshot") == snapshot)
    if not_after is not None:
        folders = folders.filter(F.col("snapshot") <= not_after)
    return folders.groupBy("billing_month_text", "currency").agg(F.max("snapshot").alias("snapshot"))


def latest_filled_snapshots(manifests: DataFrame, export_lines: DataFrame) -> DataFrame:
    """The newest snapshot holding data per (month, currency), for loads that restate the usage table.

    A snapshot holds data when its listed files have at least one line that is
    not blank. An empty export is passed over, so it never hides an earlier
    snapshot. Files are found on distinct paths, so only one row per file is shuffled.
    """
    filled_paths = export_lines.filter(~is_blank(F.col("line"))).select("blob_path").distinct()
    filled_files = export_line_keys(filled_paths).select("file_key")
    files = manifest_files(manifests).filter(F.col("snapshot").isNotNull())
    filled = files.join(filled_files, "file_key", "left_semi")
    return filled.groupBy("billing_month_text", "currency").agg(F.max("snapshot").alias("snapshot"))


def snapshot_files(manifests: DataFrame, chosen: DataFrame) -> DataFrame:
    """Files of the chosen snapshots, each file once per snapshot."""
    files = manifest_files(manifests).join(chosen, SNAPSHOT_KEY, "left_semi")
    return files.dropDuplicates(SNAPSHOT_KEY + ["file_key"])


def export_line_keys(export_lines: DataFrame) -> DataFrame:
    """Export lines with ``file_key``, the URL path their file is matched on."""
    return export_lines.withColumn("file_key", url_path_key(F.col("blob_path")))


def snapshot_lines(export_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Physical lines of the given snapshot files, blank and corrupt included.

    The file list is small next to the lines; adaptive execution broadcasts it
    when its measured size is under the broadcast threshold and otherwise
    falls back to a shuffle join with skewed files split.
    """
    file_cols = files.select(
        "file_key", "snapshot", "billing_month_text", "billing_month", "currency"
    )
    return export_line_keys(export_lines).join(file_cols, "file_key")


def _typed(raw: Column, name: str, kind: str) -> Column:
    value = raw[name]
    if kind == "double":
        return value.try_cast("double").alias(name)
    if kind == "timestamp":
        return parse_iso_timestamp(value).alias(name)
    if kind == "date":
        return F.try_to_date(F.substring(value, 1, 10), "yyyy-MM-dd").alias(name)
    return value.alias(name)


CORRUPT_FIELD = "_corrupt_record"
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}


def parse_json_fields(line: Column, fields: list[str]) -> Column:
    """One parse of a JSON line into text ``fields`` plus ``_corrupt_record``.

    ``_corrupt_record`` holds the line when it is not one JSON object (broken
    text, an array, a bare value), and is null otherwise.
    """
    schema = T.StructType(
        [T.StructField(name, T.StringType()) for name in fields] + [T.StructField(CORRUPT_FIELD, T.StringType())]
    )
    return F.from_json(line, schema, JSON_OPTIONS)


def usage_records(
    lines: DataFrame,
    keep: list[str] | None = None,
    fields: list[str] | None = None,
    skip_corrupt: bool = False,
) -> DataFrame:
    """Typed usage records from non-blank export lines; corrupt lines fail the job.

    Keys match case-sensitively; absent or null keys give null; unknown keys
    are ignored; numbers may be JSON numbers or numeric text. ``keep`` lists
    extra input columns carried in front of the usage fields. ``fields``
    limits the usage fields parsed and returned (all 52 by default).

    A line that is not exactly one JSON object stops the job with an error
    naming the snapshot, file and line. The check is a filter, so it runs
    whatever columns are read, counts included. It refers to the snapshot
    column, so it stays above the join that picked the snapshot's files and
    never sees other snapshots' lines. ``skip_corrupt`` leaves such lines out
    instead, for reports that must not stop.
    """
    wanted = [(name, kind) for name, kind in USAGE_FIELDS if fields is None or name in fields]
    message = F.concat(
        F.lit("corrupt usage export line in snapshot "),
        F.coalesce(F.col("snapshot"), F.lit("?")),
        F.lit(": "),
        F.col("blob_path"),
        F.lit(" line "),
        F.col("line_no").cast("string"),
    )
    if skip_corrupt:
        sound = is_json_object(F.col("line"))
    else:
        clean = is_json_object(F.col("line")) | F.col("snapshot").isNull()
        sound = F.when(clean, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    checked = lines.filter(~is_blank(F.col("line"))).filter(sound).withColumn(
        "_raw", parse_json_fields(F.col("line"), [name for name, _ in wanted])
    )
    raw = F.col("_raw")
    return checked.select(*(keep or []), *[_typed(raw, name, kind) for name, kind in wanted])
