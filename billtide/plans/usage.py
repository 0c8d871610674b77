"""Usage export jobs: manifests, snapshots, typed records and the usage table."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billtide.functions.jsontext import is_json_object, json_keys
from billtide.functions.money import exact_sum, money, unrounded, unrounded_sum
from billtide.functions.text import is_blank
from billtide.functions.urls import account_url, blob_currency, blob_month_text, blob_snapshot, container_path
from billtide.operators import reconcile as rc
from billtide.plans.common import output_dir_for
from billtide.schemas import USAGE_FIELD_NAMES, USAGE_FIELDS, USAGE_TABLE_COLUMNS
from billtide.session import apply_sql_defaults
from billtide.sinks.files import write_parquet
from billtide.sinks.usage_table import UsageTable
from billtide.sources import exports as ex
from billtide.sources.tables import read_billing_table


def manifests_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed export manifests of ``tables_dir``."""
    apply_sql_defaults(spark)
    return read_billing_table(spark, tables_dir, "export_manifests")


def export_lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed export lines of ``tables_dir``."""
    apply_sql_defaults(spark)
    return read_billing_table(spark, tables_dir, "export_lines")


def scan_export_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed file of each manifest with its full path; no access token."""
    files = ex.manifest_files(manifests_of(spark, tables_dir), keep_empty=True)
    root = F.regexp_replace(F.col("root_directory"), "/+$", "")
    return files.select(
        "manifest_id",
        "position",
        "blob_name",
        "root_directory",
        F.when(F.col("blob_name").isNotNull(), F.concat(root, F.lit("/"), F.col("blob_name"))).alias("blob_path"),
        "blob_count",
        "created_at",
    )


def split_storage_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each manifest's root URL as a secure account address and a container path."""
    root = F.col("rootDirectory")
    return manifests_of(spark, tables_dir).select(
        F.col("id").alias("manifest_id"),
        account_url(root).alias("account_url"),
        container_path(root).alias("container_path"),
    )


def lines_per_file(export_lines: DataFrame) -> DataFrame:
    """Physical line count per landed file, keyed by its URL path.

    Lines are counted per ``blob_path`` first (partial aggregation keeps a
    huge file to one row per task); only the small per-file result has its
    URL parsed.
    """
    per_path = export_lines.groupBy("blob_path").agg(F.count(F.lit(1)).alias("lines"))
    return ex.export_line_keys(per_path).groupBy("file_key").agg(F.sum("lines").alias("lines"))


def export_blob_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed export file with its snapshot, month, currency, fragment and landed lines."""
    files = ex.manifest_files(manifests_of(spark, tables_dir))
    counts = lines_per_file(export_lines_of(spark, tables_dir))
    joined = files.join(counts, "file_key", "left")
    return joined.select(
        "manifest_id",
        "snapshot",
        "billing_month",
        "currency",
        "fragment",
        "blob_name",
        F.col("blob_count").alias("listed_count"),
        "actual_count",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def latest_export_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest snapshot per billing month and currency, with its manifests, files and lines."""
    manifests = manifests_of(spark, tables_dir)
    folders = ex.manifests_with_folders(manifests).filter(F.col("snapshot").isNotNull())
    per_pair = folders.groupBy("billing_month_text", "currency").agg(
        F.max("snapshot").alias("snapshot"), F.countDistinct("snapshot").alias("snapshots")
    )
    latest_manifests = folders.join(per_pair.select(*ex.SNAPSHOT_KEY), ex.SNAPSHOT_KEY, "left_semi")
    manifest_counts = latest_manifests.groupBy(*ex.SNAPSHOT_KEY).agg(F.count(F.lit(1)).alias("manifests"))
    files = ex.manifest_files(manifests).join(per_pair.select(*ex.SNAPSHOT_KEY), ex.SNAPSHOT_KEY, "left_semi")
    counts = lines_per_file(export_lines_of(spark, tables_dir))
    file_counts = (
        files.groupBy(*ex.SNAPSHOT_KEY, "file_key")
        .agg(F.count(F.lit(1)).alias("entries"))  # a file that two manifests list holds its lines once
        .join(counts, "file_key", "left")
        .groupBy(*ex.SNAPSHOT_KEY)
        .agg(F.sum("entries").alias("files"), F.sum(F.coalesce("lines", F.lit(0))).alias("lines"))
    )
    out = per_pair.join(manifest_counts, ex.SNAPSHOT_KEY, "left").join(file_counts, ex.SNAPSHOT_KEY, "left")
    return out.select(
        F.try_to_date(F.col("billing_month_text"), "yyyyMM").alias("billing_month"),
        "currency",
        "snapshot",
        "snapshots",
        F.coalesce("manifests", F.lit(0)).cast("bigint").alias("manifests"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )


def filter_export_scope(
    spark: SparkSession, tables_dir: str, billing_month: str = "202407", currency: str = "INR"
) -> DataFrame:
    """Export lines of one billing month and currency across all snapshots, unparsed.

    The segment tests are plain substring filters, which reach the Parquet
    scan as pushed filters.
    """
    path = F.col("blob_path")
    month_segment = f"/BillingMonth={billing_month}/"
    currency_segment = f"/Currency={currency}/"
    scoped = export_lines_of(spark, tables_dir).filter(path.contains(month_segment) & path.contains(currency_segment))
    return scoped.select("blob_path", "line_no", blob_snapshot(path).alias("snapshot"))


def export_lines_within(
    spark: SparkSession,
    tables_dir: str,
    months: Iterable[str] | None = None,
    currencies: Iterable[str] | None = None,
) -> DataFrame:
    """Export lines of the given months (``yyyyMM``) and currencies; all by default.

    Both become plain substring filters on the file paths, which reach the
    Parquet scan, so other months' lines are not read.
    """
    export_lines = export_lines_of(spark, tables_dir)
    for name, values in (("BillingMonth", months), ("Currency", currencies)):
        if values is not None:
            segments = [F.col("blob_path").contains(f"/{name}={value}/") for value in values]
            export_lines = export_lines.filter(reduce(or_, segments, F.lit(False)))
    return export_lines


def snapshot_usage_records(
    spark: SparkSession,
    tables_dir: str,
    chosen: DataFrame,
    keep: list[str] | None = None,
    fields: list[str] | None = None,
    months: Iterable[str] | None = None,
    currencies: Iterable[str] | None = None,
) -> DataFrame:
    """Typed usage records of the chosen snapshots (one per month and currency).

    ``months`` (``yyyyMM``) and ``currencies`` state what ``chosen`` is limited
    to, so that other months' lines are not read.
    """
    files = ex.snapshot_files(manifests_of(spark, tables_dir), chosen)
    lines = ex.snapshot_lines(export_lines_within(spark, tables_dir, months, currencies), files)
    return ex.usage_records(lines, keep, fields)


def scan_usage_export(
    spark: SparkSession,
    tables_dir: str,
    billing_month: str = "202407",
    currency: str = "INR",
    snapshot: str | None = None,
) -> DataFrame:
    """Typed records of one snapshot (default: the latest of month and currency)."""
    chosen = ex.chosen_snapshots(manifests_of(spark, tables_dir), billing_month, [currency], snapshot)
    return snapshot_usage_records(spark, tables_dir, chosen, keep=["blob_path", "line_no"], months=[billing_month], currencies=[currency])


def current_usage_records(
    spark: SparkSession,
    tables_dir: str,
    keep: list[str],
    fields: list[str] | None = None,
    months: list[str] | None = None,
    currencies: list[str] | None = None,
) -> DataFrame:
    """Records of the newest snapshot holding data of every month and currency in scope."""
    lines = export_lines_within(spark, tables_dir, months, currencies)
    chosen = ex.latest_filled_snapshots(manifests_of(spark, tables_dir), lines)
    return snapshot_usage_records(spark, tables_dir, chosen, keep, fields, months, currencies)


def latest_usage_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usage table's rows: all current records, stamped with their month."""
    return current_usage_records(spark, tables_dir, keep=["billing_month"]).select(*USAGE_TABLE_COLUMNS)


def _table(spark: SparkSession, job: str, output_dir: str | None) -> UsageTable:
    out = output_dir_for(spark, job, output_dir)
    return UsageTable(spark, f"{out}/usage").create_if_absent()


def usage_history_load(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Backfill the usage table from the latest snapshot of every month and currency.

    Months present in the exports are replaced as a whole, so a rerun gives
    the same table. Returns the table's rows.
    """
    table = _table(spark, "usage_history_load", output_dir)
    table.replace(latest_usage_records(spark, tables_dir))
    return table.read()


def delete_billing_month(
    spark: SparkSession, tables_dir: str, month: str = "2024-07-01", output_dir: str | None = None
) -> DataFrame:
    """Build the history table, then delete ``month``'s partition; returns the rest."""
    table = _table(spark, "delete_billing_month", output_dir)
    table.replace(latest_usage_records(spark, tables_dir))
    table.delete_month(month)
    return table.read()


def append_usage(
    spark: SparkSession,
    tables_dir: str,
    billing_month: str = "2024-07-01",
    export_month: str = "202407",
    currency: str = "INR",
    snapshot: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append one snapshot's records, stamped with ``billing_month``; no dedup.

    The parsed batch is kept under ``<out>/appended`` and returned from there.
    """
    out = output_dir_for(spark, "append_usage", output_dir)
    table = UsageTable(spark, f"{out}/usage").create_if_absent()
    records = scan_usage_export(spark, tables_dir, export_month, currency, snapshot)
    batch = records.withColumn("billing_month", F.lit(str(billing_month)[:10]).cast("date")).select(
        *USAGE_TABLE_COLUMNS
    )
    kept = spark.read.schema(batch.schema).parquet(write_parquet(batch, f"{out}/appended/{uuid.uuid4().hex}"))
    table.append(kept)
    return kept


def reload_billing_month(
    spark: SparkSession,
    tables_dir: str,
    month: str = "202407",
    currencies: Iterable[str] = ("INR", "USD"),
    output_dir: str | None = None,
    table: UsageTable | None = None,
) -> DataFrame:
    """Replace one month in a usage table with its latest snapshot per currency.

    Without a ``table`` the job builds the history table first and reloads the
    month on top of it. Running it again yields the same table. The new month is
    written beside the old one and published when complete, so queries that run
    meanwhile see one or the other.
    """
    if table is None:
        table = _table(spark, "reload_billing_month", output_dir)
        table.replace(latest_usage_records(spark, tables_dir))
    currencies = list(currencies)
    batch = current_usage_records(
        spark, tables_dir, keep=["billing_month"], months=[month], currencies=currencies
    )
    table.publish(batch.select(*USAGE_TABLE_COLUMNS))
    return table.read().filter(F.col("billing_month") == F.lit(f"{month[:4]}-{month[4:6]}-01").cast("date"))


def usage_month_load(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = "2024-08-25T00:00:00Z",
    currencies: Iterable[str] = ("INR",),
    output_dir: str | None = None,
    table: UsageTable | None = None,
) -> DataFrame:
    """Load the open month's latest snapshot (not after ``as_of``) into the usage table.

    The month is replaced as a whole; an empty batch or a corrupt line fails
    the job with the table unchanged. Returns the table's rows of the month.
    """
    when = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    when = when.astimezone(timezone.utc) if when.tzinfo else when
    currencies = list(currencies)
    month_text = when.strftime("%Y%m")
    table = table or _table(spark, "usage_month_load", output_dir)
    chosen = ex.chosen_snapshots(
        manifests_of(spark, tables_dir), month_text, currencies, not_after=when.strftime("%Y%m%d%H%M")
    )
    batch = snapshot_usage_records(
        spark, tables_dir, chosen, keep=["billing_month"], months=[month_text], currencies=currencies
    ).select(*USAGE_TABLE_COLUMNS)
    table.replace(batch)
    return table.read().filter(F.col("billing_month") == F.lit(when.strftime("%Y-%m-01")).cast("date"))


def usage_customer_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and pre-tax billing per month, currency and customer (latest snapshots)."""
    fields = ["CustomerId", "Quantity", "BillingPreTaxTotal", "BillingCurrency"]
    records = current_usage_records(spark, tables_dir, keep=["billing_month"], fields=fields)
    return records.groupBy(
        "billing_month", F.col("BillingCurrency").alias("currency"), F.col("CustomerId").alias("customer_id")
    ).agg(
        F.count(F.lit(1)).alias("records"),
        money(exact_sum(F.col("Quantity"))).alias("quantity"),
        money(exact_sum(F.col("BillingPreTaxTotal"))).alias("billing_total"),
    )


def usage_period_diff(
    spark: SparkSession, tables_dir: str, month_a: str = "202407", month_b: str = "202408"
) -> DataFrame:
    """Each customer's pre-tax usage billing compared between two months."""
    records = current_usage_records(
        spark,
        tables_dir,
        keep=["billing_month_text"],
        fields=["CustomerName", "BillingPreTaxTotal"],
        months=[month_a, month_b],
    )
    totals = records.groupBy("billing_month_text", F.col("CustomerName").alias("customer_name")).agg(
        exact_sum(F.col("BillingPreTaxTotal")).alias("total")
    )
    return rc.sort_by_diff(rc.period_diff(totals, "billing_month_text", month_a, month_b))


def usage_unknown_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON keys of export lines that are not one of the 52 usage fields.

    Known keys are dropped from each line's key array before exploding, so
    only unknown keys become rows.
    """
    known = F.array(*[F.lit(name) for name in USAGE_FIELD_NAMES])
    keys = F.array_distinct(json_keys(F.col("line")))
    unknown = F.filter(keys, lambda key: ~F.array_contains(known, key))
    lines = export_lines_of(spark, tables_dir).select(unknown.alias("keys")).filter(F.size("keys") > 0)
    return lines.select(F.explode("keys").alias("field")).groupBy("field").agg(F.count(F.lit(1)).alias("lines"))


def usage_export_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that are neither blank nor one JSON object (quarantine)."""
    path = F.col("blob_path")
    lines = export_lines_of(spark, tables_dir)
    bad = lines.filter(~is_blank(F.col("line")) & json_keys(F.col("line")).isNull())
    return bad.select(
        "blob_path",
        "line_no",
        blob_snapshot(path).alias("snapshot"),
        F.try_to_date(blob_month_text(path), "yyyyMM").alias("billing_month"),
        blob_currency(path).alias("currency"),
        F.char_length("line").alias("length"),
    )


def snapshot_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot (all snapshots): records, bad lines, exact billed total."""
    manifests = manifests_of(spark, tables_dir)
    folders = ex.manifests_with_folders(manifests).filter(F.col("snapshot").isNotNull())
    snapshots = folders.select(*ex.SNAPSHOT_KEY, "billing_month").distinct()
    files = ex.manifest_files(manifests).dropDuplicates(ex.SNAPSHOT_KEY + ["file_key"])
    lines = ex.snapshot_lines(export_lines_of(spark, tables_dir), files)
    line = F.col("line")
    parsed = lines.withColumn("_raw", ex.parse_json_fields(line, ["BillingPreTaxTotal"]))
    is_record = ~is_blank(line) & is_json_object(line)
    amount = F.col("_raw")["BillingPreTaxTotal"].try_cast("double")
    stats = parsed.groupBy(*ex.SNAPSHOT_KEY).agg(
        F.count_if(is_record).alias("records"),
        F.count_if(~is_record & ~is_blank(line)).alias("bad_lines"),
        exact_sum(F.when(is_record, amount)).alias("billing_total"),
    )
    return snapshots.join(stats, ex.SNAPSHOT_KEY, "left")


def export_snapshot_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's export grows from snapshot to snapshot."""
    stats = snapshot_line_stats(spark, tables_dir)
    order = Window.partitionBy("billing_month_text", "currency").orderBy("snapshot")
    records = F.coalesce(F.col("records"), F.lit(0)).cast("bigint")
    return stats.select(
        "billing_month",
        "currency",
        "snapshot",
        records.alias("records"),
        F.coalesce(F.col("bad_lines"), F.lit(0)).cast("bigint").alias("bad_lines"),
        money(F.col("billing_total")).alias("billing_total"),
        F.lag("snapshot").over(order).alias("prev_snapshot"),
        (records - F.lag(records).over(order)).alias("records_added"),
    )


CHANGE_GROUP = {
    "CustomerId": "customer_id",
    "SubscriptionId": "subscription_id",
    "ResourceURI": "resource_uri",
    "MeterId": "meter_id",
    "UsageDate": "usage_date",
}


def usage_snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage that each snapshot added, removed or restated against the one before it.

    Records are totalled once per snapshot and usage group. Each total then
    counts as the later side of its own snapshot and as the earlier side of the
    next one, so neighbours are compared in one aggregation without a join.
    Corrupt lines are left out; snapshots without records are passed over.
    """
    files = ex.manifest_files(manifests_of(spark, tables_dir)).filter(F.col("snapshot").isNotNull())
    lines = ex.snapshot_lines(export_lines_of(spark, tables_dir), files.dropDuplicates(ex.SNAPSHOT_KEY + ["file_key"]))
    key = [*ex.SNAPSHOT_KEY, "billing_month"]
    records = ex.usage_records(lines, key, [*CHANGE_GROUP, "Quantity", "BillingPreTaxTotal"], skip_corrupt=True)
    group = list(CHANGE_GROUP.values())
    totals = (
        records.withColumnsRenamed(CHANGE_GROUP)
        .groupBy(*key, *group)
        .agg(
            F.count(F.lit(1)).alias("records"),
            unrounded_sum(F.col("Quantity")).alias("quantity"),
            unrounded_sum(F.col("BillingPreTaxTotal")).alias("total"),
        )
    )
    by_time = Window.partitionBy("billing_month_text", "currency").orderBy("snapshot")
    neighbours = (
        totals.select(*ex.SNAPSHOT_KEY)
        .distinct()
        .withColumn("before", F.lag("snapshot").over(by_time))
        .withColumn("after", F.lead("snapshot").over(by_time))
    )
    own = F.struct(F.col("snapshot"), F.col("before").alias("prev_snapshot"), F.lit(True).alias("later"))
    following = F.struct(F.col("after").alias("snapshot"), F.col("snapshot").alias("prev_snapshot"), F.lit(False).alias("later"))
    sides = (
        totals.join(neighbours, ex.SNAPSHOT_KEY)
        .withColumn("pair", F.explode(F.array(own, following)))
        .filter("pair.snapshot IS NOT NULL AND pair.prev_snapshot IS NOT NULL")
    )
    values = F.struct("records", "quantity", "total")
    compared = sides.groupBy("billing_month", "currency", "pair.snapshot", "pair.prev_snapshot", *group).agg(
        F.max(F.when(F.col("pair.later"), values)).alias("new"), F.max(F.when(~F.col("pair.later"), values)).alias("old")
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("restated")
    return compared.filter(~F.col("new").eqNullSafe(F.col("old"))).select(
        "billing_month",
        "currency",
        "snapshot",
        "prev_snapshot",
        *group,
        change.alias("change"),
        F.col("old.records").alias("prev_records"),
        F.col("new.records").alias("records"),
        unrounded(F.col("old.quantity")).alias("prev_quantity"),
        unrounded(F.col("new.quantity")).alias("quantity"),
        unrounded(F.col("old.total")).alias("prev_total"),
        unrounded(F.col("new.total")).alias("total"),
    )


# DuckDB statements of what the jobs above return with default parameters.
_URL_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"
_FOLDER = (
    r"(?:^|/)(\d{12})/PartnerTenantId=([^/]*)/BillingMonth=(\d{6})"
    r"/Currency=([^/]*)/Fragment=([^/]*)/PartitionType=([^/]*)"
)
EXPORT_CTE = f"""
folders AS (
    SELECT id AS manifest_id, blobCount, blobs, rootDirectory, createdDateTime,
           trim(regexp_extract(rootDirectory, '{_URL_PATH}', 1), '/') AS folder
    FROM export_manifests
),
snaps AS (
    SELECT *,
           nullif(regexp_extract(folder, '{_FOLDER}', 1), '') AS snapshot,
           nullif(regexp_extract(folder, '{_FOLDER}', 3), '') AS month_text,
           nullif(regexp_extract(folder, '{_FOLDER}', 4), '') AS currency,
           nullif(regexp_extract(folder, '{_FOLDER}', 5), '') AS fragment
    FROM folders
),
files AS (
    SELECT s.*, CAST(generate_subscripts(blobs, 1) - 1 AS INTEGER) AS position, unnest(blobs) AS blob FROM snaps s
),
keyed_files AS (
    SELECT *, blob.name AS blob_name, trim(folder || '/' || blob.name, '/') AS file_key FROM files
),
keyed_lines AS (
    SELECT *, trim(regexp_extract(blob_path, '{_URL_PATH}', 1), '/') AS file_key FROM export_lines
),
latest AS (
    SELECT month_text, currency, max(snapshot) AS snapshot FROM snaps WHERE snapshot IS NOT NULL GROUP BY ALL
),
latest_lines AS (
    SELECT DISTINCT l.blob_path, l.line_no, l.line, f.month_text, f.currency, f.snapshot
    FROM keyed_lines l
    JOIN keyed_files f ON f.file_key = l.file_key
    JOIN latest t ON t.month_text = f.month_text AND t.currency = f.currency AND t.snapshot = f.snapshot
),
snapshot_records AS (
    SELECT DISTINCT l.blob_path, l.line_no, l.line, f.month_text, f.currency, f.snapshot
    FROM keyed_lines l JOIN keyed_files f ON f.file_key = l.file_key
    WHERE NOT regexp_matches(l.line, '^\\s*$')
),
records AS (
    SELECT month_text, currency, CAST(strptime(month_text, '%Y%m') AS DATE) AS billing_month, line
    FROM snapshot_records
    QUALIFY snapshot = max(snapshot) OVER (PARTITION BY month_text, currency)
)"""

EXPORT_FILE_ROWS_SQL = """
SELECT blob_path, count(*) AS lines, count(*) FILTER (WHERE regexp_matches(line, '^\\s*$')) AS blank_lines
FROM export_lines GROUP BY blob_path"""

EXPORT_SCOPE_SQL = """
SELECT blob_path, line_no, nullif(regexp_extract(blob_path, '/(\\d{12})(/|$)', 1), '') AS snapshot
FROM export_lines
WHERE contains(blob_path, '/BillingMonth=202407/') AND contains(blob_path, '/Currency=INR/')"""

BAD_EXPORT_LINES_SQL = """
SELECT blob_path, line_no,
       nullif(regexp_extract(blob_path, '/(\\d{12})(/|$)', 1), '') AS snapshot,
       CAST(try_strptime(nullif(regexp_extract(blob_path, '/BillingMonth=(\\d{6})(/|$)', 1), ''), '%Y%m') AS DATE)
           AS billing_month,
       nullif(regexp_extract(blob_path, '/Currency=([^/]*)(/|$)', 1), '') AS currency,
       CAST(length(line) AS INTEGER) AS length
FROM export_lines
WHERE NOT regexp_matches(line, '^\\s*$') AND NOT (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)"""

UNKNOWN_USAGE_FIELDS_SQL = f"""
SELECT field, count(*) AS lines
FROM (
    SELECT DISTINCT blob_path, line_no, unnest(json_keys(CASE WHEN json_valid(line) THEN line END)) AS field
    FROM export_lines
    WHERE NOT regexp_matches(line, '^\\s*$') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
)
WHERE field NOT IN ({", ".join(repr(name) for name in USAGE_FIELD_NAMES)})
GROUP BY field"""

MANIFEST_FILES_SQL = f"""WITH {EXPORT_CTE},
all_files AS (
    SELECT s.manifest_id, s.rootDirectory, s.blobCount, s.createdDateTime,
           CAST(generate_subscripts(s.blobs, 1) - 1 AS INTEGER) AS position, unnest(s.blobs).name AS blob_name
    FROM snaps s WHERE len(s.blobs) > 0
)
SELECT manifest_id, position, blob_name, rootDirectory AS root_directory,
       regexp_replace(rootDirectory, '/+$', '') || '/' || blob_name AS blob_path,
       blobCount AS blob_count, createdDateTime AS created_at
FROM all_files
UNION ALL
SELECT manifest_id, NULL, NULL, rootDirectory, NULL, blobCount, createdDateTime
FROM snaps WHERE blobs IS NULL OR len(blobs) = 0"""

STORAGE_URL_SQL = f"""
SELECT id AS manifest_id,
       CASE WHEN regexp_matches(rootDirectory, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+')
            THEN 'https://' || regexp_extract(rootDirectory, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)', 1) END
           AS account_url,
       CASE WHEN regexp_matches(rootDirectory, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+')
            THEN trim(regexp_extract(rootDirectory, '{_URL_PATH}', 1), '/') END AS container_path
FROM export_manifests"""

BLOB_INVENTORY_SQL = f"""WITH {EXPORT_CTE},
file_lines AS (SELECT file_key, count(*) AS lines FROM keyed_lines GROUP BY file_key)
SELECT f.manifest_id, f.snapshot, CAST(try_strptime(f.month_text, '%Y%m') AS DATE) AS billing_month,
       f.currency, f.fragment, f.blob_name, f.blobCount AS listed_count,
       CAST(len(f.blobs) AS INTEGER) AS actual_count, coalesce(l.lines, 0) AS lines
FROM keyed_files f LEFT JOIN file_lines l ON l.file_key = f.file_key"""

LATEST_SNAPSHOTS_SQL = f"""WITH {EXPORT_CTE},
file_lines AS (SELECT file_key, count(*) AS lines FROM keyed_lines GROUP BY file_key),
pairs AS (
    SELECT month_text, currency, max(snapshot) AS snapshot, count(DISTINCT snapshot) AS snapshots
    FROM snaps WHERE snapshot IS NOT NULL GROUP BY ALL
),
latest_files AS (
    SELECT DISTINCT f.month_text, f.currency, f.snapshot, f.file_key FROM keyed_files f
    JOIN pairs p USING (month_text, currency, snapshot)
)
SELECT CAST(strptime(p.month_text, '%Y%m') AS DATE) AS billing_month, p.currency, p.snapshot, p.snapshots,
       (SELECT count(*) FROM snaps s WHERE s.month_text = p.month_text AND s.currency = p.currency
            AND s.snapshot = p.snapshot) AS manifests,
       (SELECT count(*) FROM latest_files f WHERE f.month_text = p.month_text AND f.currency = p.currency)
           AS files,
       (SELECT coalesce(sum(l.lines), 0) FROM latest_files f JOIN file_lines l USING (file_key)
            WHERE f.month_text = p.month_text AND f.currency = p.currency) AS lines
FROM pairs p"""

USAGE_CUSTOMER_MONTH_TOTALS_SQL = f"""WITH {EXPORT_CTE}
SELECT billing_month, json_extract_string(line, '$.BillingCurrency') AS currency,
       json_extract_string(line, '$.CustomerId') AS customer_id, count(*) AS records,
       CAST(round(sum(CAST(CAST(TRY_CAST(json_extract_string(line, '$.Quantity') AS DOUBLE) AS VARCHAR) AS DECIMAL(28, 10))), 2)
           AS DOUBLE) AS quantity,
       CAST(round(sum(CAST(CAST(TRY_CAST(json_extract_string(line, '$.BillingPreTaxTotal') AS DOUBLE) AS VARCHAR) AS DECIMAL(28, 10))), 2) AS DOUBLE) AS billing_total
FROM records GROUP BY ALL"""

USAGE_PERIOD_DIFF_SQL = f"""WITH {EXPORT_CTE},
totals AS (
    SELECT month_text, json_extract_string(line, '$.CustomerName') AS customer_name,
           sum(CAST(CAST(TRY_CAST(json_extract_string(line, '$.BillingPreTaxTotal') AS DOUBLE) AS VARCHAR) AS DECIMAL(28, 10)))
               AS total
    FROM records GROUP BY ALL
)
SELECT coalesce(a.customer_name, b.customer_name) AS customer_name,
       CAST(round(a.total, 2) AS DOUBLE) AS total_a, CAST(round(b.total, 2) AS DOUBLE) AS total_b,
       CAST(round(a.total - b.total, 2) AS DOUBLE) AS diff
FROM (SELECT * FROM totals WHERE month_text = '202407') a
FULL OUTER JOIN (SELECT * FROM totals WHERE month_text = '202408') b ON a.customer_name = b.customer_name
ORDER BY diff DESC NULLS LAST, customer_name NULLS LAST"""

SNAPSHOT_GROWTH_SQL = f"""WITH {EXPORT_CTE},
snapshot_files AS (SELECT DISTINCT month_text, currency, snapshot, file_key FROM keyed_files),
stats AS (
    SELECT f.month_text, f.currency, f.snapshot,
           count(*) FILTER (WHERE CASE WHEN json_valid(l.line) THEN json_type(l.line) = 'OBJECT' ELSE false END) AS records,
           count(*) FILTER (WHERE NOT regexp_matches(l.line, '^\\s*$')
                            AND NOT (CASE WHEN json_valid(l.line) THEN json_type(l.line) = 'OBJECT' ELSE false END)) AS bad_lines,
           sum(CASE WHEN CASE WHEN json_valid(l.line) THEN json_type(l.line) = 'OBJECT' ELSE false END THEN
               CAST(CAST(TRY_CAST(json_extract_string(l.line, '$.BillingPreTaxTotal') AS DOUBLE) AS VARCHAR) AS DECIMAL(28, 10))
               END) AS billing_total
    FROM snapshot_files f JOIN keyed_lines l USING (file_key)
    GROUP BY ALL
),
all_snaps AS (SELECT DISTINCT month_text, currency, snapshot FROM snaps WHERE snapshot IS NOT NULL)
SELECT CAST(strptime(s.month_text, '%Y%m') AS DATE) AS billing_month, s.currency, s.snapshot,
       coalesce(t.records, 0) AS records, coalesce(t.bad_lines, 0) AS bad_lines,
       CAST(round(t.billing_total, 2) AS DOUBLE) AS billing_total,
       lag(s.snapshot) OVER (PARTITION BY s.month_text, s.currency ORDER BY s.snapshot) AS prev_snapshot,
       coalesce(t.records, 0) - lag(coalesce(t.records, 0))
           OVER (PARTITION BY s.month_text, s.currency ORDER BY s.snapshot) AS records_added
FROM all_snaps s LEFT JOIN stats t USING (month_text, currency, snapshot)"""


SNAPSHOT_CHANGES_SQL = f"""WITH {EXPORT_CTE},
totals AS (
    SELECT month_text, currency, snapshot, json_extract_string(line, '$.CustomerId') AS customer_id,
           json_extract_string(line, '$.SubscriptionId') AS subscription_id,
           json_extract_string(line, '$.ResourceURI') AS resource_uri, json_extract_string(line, '$.MeterId') AS meter_id,
           CAST(try_strptime(left(json_extract_string(line, '$.UsageDate'), 10), '%Y-%m-%d') AS DATE) AS usage_date,
           count(*) AS records,
           sum(CAST(CAST(TRY_CAST(json_extract_string(line, '$.Quantity') AS DOUBLE) AS VARCHAR) AS DECIMAL(28, 10))) AS quantity,
           sum(CAST(CAST(TRY_CAST(json_extract_string(line, '$.BillingPreTaxTotal') AS DOUBLE) AS VARCHAR) AS DECIMAL(28, 10))) AS total
    FROM (SELECT * REPLACE (CASE WHEN json_valid(line) THEN line END AS line) FROM snapshot_records)
    WHERE json_type(line) = 'OBJECT' GROUP BY ALL
),
pairs AS (
    SELECT *, lag(snapshot) OVER (PARTITION BY month_text, currency ORDER BY snapshot) AS prev_snapshot
    FROM (SELECT DISTINCT month_text, currency, snapshot FROM totals)
),
new AS (SELECT * FROM pairs JOIN totals USING (month_text, currency, snapshot) WHERE prev_snapshot IS NOT NULL),
old AS (
    SELECT p.snapshot AS next_snapshot, p.prev_snapshot, t.*
    FROM pairs p JOIN totals t ON t.month_text = p.month_text AND t.currency = p.currency AND t.snapshot = p.prev_snapshot
)
SELECT CAST(strptime(coalesce(n.month_text, o.month_text), '%Y%m') AS DATE) AS billing_month,
       coalesce(n.currency, o.currency) AS currency, coalesce(n.snapshot, o.next_snapshot) AS snapshot,
       coalesce(n.prev_snapshot, o.prev_snapshot) AS prev_snapshot, coalesce(n.customer_id, o.customer_id) AS customer_id,
       coalesce(n.subscription_id, o.subscription_id) AS subscription_id,
       coalesce(n.resource_uri, o.resource_uri) AS resource_uri, coalesce(n.meter_id, o.meter_id) AS meter_id,
       coalesce(n.usage_date, o.usage_date) AS usage_date,
       CASE WHEN o.records IS NULL THEN 'added' WHEN n.records IS NULL THEN 'removed' ELSE 'restated' END AS change,
       o.records AS prev_records, n.records AS records, CAST(o.quantity AS DOUBLE) AS prev_quantity,
       CAST(n.quantity AS DOUBLE) AS quantity, CAST(o.total AS DOUBLE) AS prev_total, CAST(n.total AS DOUBLE) AS total
FROM new n FULL JOIN old o
  ON n.month_text = o.month_text AND n.currency = o.currency AND n.snapshot = o.next_snapshot
 AND n.customer_id IS NOT DISTINCT FROM o.customer_id AND n.subscription_id IS NOT DISTINCT FROM o.subscription_id
 AND n.resource_uri IS NOT DISTINCT FROM o.resource_uri AND n.meter_id IS NOT DISTINCT FROM o.meter_id
 AND n.usage_date IS NOT DISTINCT FROM o.usage_date
WHERE (n.records, n.quantity, n.total) IS DISTINCT FROM (o.records, o.quantity, o.total)"""


def _usage_field_sql(text: str = "line") -> str:
    """DuckDB expressions typing the 52 usage fields of a JSON line, in table order."""
    columns = []
    for name, kind in USAGE_FIELDS:
        value = f"json_extract_string({text}, '$.{name}')"
        if kind == "double":
            value = f"TRY_CAST({value} AS DOUBLE)"
        elif kind == "timestamp":
            value = f"CAST(TRY_CAST({value} AS TIMESTAMPTZ) AS TIMESTAMP)"
        elif kind == "date":
            value = f"CAST(try_strptime(left({value}, 10), '%Y-%m-%d') AS DATE)"
        columns.append(f"{value} AS {name}")
    return ", ".join(columns)


USAGE_FIELDS_SQL = _usage_field_sql()

SCAN_USAGE_EXPORT_SQL = f"""WITH {EXPORT_CTE}
SELECT blob_path, line_no, {USAGE_FIELDS_SQL}
FROM latest_lines
WHERE month_text = '202407' AND currency = 'INR' AND NOT regexp_matches(line, '^\\s*$')"""

USAGE_HISTORY_SQL = f"""WITH {EXPORT_CTE}
SELECT {USAGE_FIELDS_SQL}, billing_month FROM records"""

USAGE_AFTER_DELETE_SQL = USAGE_HISTORY_SQL + " WHERE billing_month <> DATE '2024-07-01'"

USAGE_RELOADED_MONTH_SQL = USAGE_HISTORY_SQL + " WHERE billing_month = DATE '2024-07-01'"

APPENDED_USAGE_SQL = f"""WITH {EXPORT_CTE}
SELECT {USAGE_FIELDS_SQL}, DATE '2024-07-01' AS billing_month
FROM latest_lines
WHERE month_text = '202407' AND currency = 'INR' AND NOT regexp_matches(line, '^\\s*$')"""

USAGE_MONTH_LOAD_SQL = f"""WITH {EXPORT_CTE},
chosen AS (
    SELECT max(snapshot) AS snapshot FROM snaps
    WHERE month_text = '202408' AND currency = 'INR' AND snapshot <= '202408250000'
),
picked AS (
    SELECT DISTINCT l.blob_path, l.line_no, l.line
    FROM keyed_lines l
    JOIN keyed_files f ON f.file_key = l.file_key
    WHERE f.month_text = '202408' AND f.currency = 'INR' AND f.snapshot = (SELECT snapshot FROM chosen)
)
SELECT {USAGE_FIELDS_SQL}, DATE '2024-08-01' AS billing_month
FROM picked WHERE NOT regexp_matches(line, '^\\s*$')"""
