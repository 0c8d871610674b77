"""Invoice line pages to invoice lines.

A page requested again after a failed call may be stored twice. Copies share
``(invoice_id, page_no)`` and carry the same items, so each page counts once:
the copy fetched last is kept. Deduplication works on whole pages, before the
items are exploded, and only the narrow page header is shuffled to find the
repeated pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billtide.operators.sizing import broadcast_if_small
from billtide.schemas import LINE_FIELDS


def prune_items(fields: list[str]) -> Column:
    """``items`` reduced to the given fields, element by element.

    Built from ``items.<field>`` projections, which Parquet nested-schema
    pruning understands: the scan reads only these fields of each line, and
    the dedup shuffle carries only them.
    """
    return F.arrays_zip(*[F.col(f"items.{name}") for name in fields])


def _prune_items(line_pages: DataFrame, fields: list[str]) -> DataFrame:
    """Keep only the needed line fields inside ``items`` before shuffling."""
    return line_pages.select(
        "invoice_id", "page_no", "fetched_at", "continuation_token", prune_items(fields).alias("items")
    )


def repeated_pages(line_pages: DataFrame) -> DataFrame:
    """Pages stored more than once, with the fetch time of the copy to keep.

    Computed from the narrow page header (no items), so its shuffle is one
    small row per stored page.
    """
    return (
        line_pages.groupBy("invoice_id", "page_no")
        .agg(F.count(F.lit(1)).alias("_copies"), F.max("fetched_at").alias("_latest"))
        .filter(F.col("_copies") > 1)
        .select("invoice_id", "page_no", "_latest")
    )


def unique_line_pages(line_pages: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per ``(invoice_id, page_no)``: the copy fetched last.

    A stored page is identified by ``(invoice_id, page_no, fetched_at)``.
    Repeated pages are rare, so they are found on the page header alone and
    broadcast (after a row count proves the set small); every other page then
    passes through without its items ever being shuffled. Should the set of
    repeated pages be large, the join falls back to a shuffle join.
    ``fields`` prunes the line fields carried inside ``items`` (all by
    default).
    """
    available = line_pages.schema["items"].dataType.elementType.fieldNames()
    pages = line_pages if fields is None or list(fields) == list(available) else _prune_items(line_pages, fields)
    repeats = broadcast_if_small(repeated_pages(line_pages))
    flagged = pages.join(repeats, ["invoice_id", "page_no"], "left")
    kept = F.col("_latest").isNull() | (F.col("fetched_at") == F.col("_latest"))
    return flagged.filter(kept).drop("_latest")


def invoice_lines(line_pages: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per invoice line: ``invoice_id``, ``page_no``, 0-based ``position``, fields.

    Every page of every invoice is read, each page once. Identical lines at
    different positions stay separate rows. ``fields`` selects the line fields
    returned (all, in API order, by default).
    """
    wanted = fields or LINE_FIELDS
    available = line_pages.schema["items"].dataType.elementType.fieldNames()
    present = [name for name in wanted if name in available]
    pages = unique_line_pages(line_pages, present if present and present != list(available) else None)
    exploded = pages.select(
        "invoice_id", "page_no", F.posexplode("items").alias("position", "line")
    )
    return exploded.select(
        "invoice_id",
        "page_no",
        F.col("position").cast("int").alias("position"),
        *[
            F.col("line")[name].alias(name) if name in present else F.lit(None).cast("string").alias(name)
            for name in wanted
        ],
    )


def page_line_counts(line_pages: DataFrame) -> DataFrame:
    """One row per stored page, each page once, without its items.

    Columns: ``invoice_id``, ``page_no``, ``continuation_token`` and
    ``line_count`` (elements in ``items``; 0 when null). Only the narrow page
    header is shuffled.
    """
    narrow = line_pages.select(
        "invoice_id",
        "page_no",
        "fetched_at",
        "continuation_token",
        F.when(F.col("items").isNull(), F.lit(0)).otherwise(F.size("items.currency")).alias("line_count"),
    )
    latest_first = Window.partitionBy("invoice_id", "page_no").orderBy(F.col("fetched_at").desc())
    return (
        narrow.withColumn("_copy", F.row_number().over(latest_first))
        .filter(F.col("_copy") == 1)
        .drop("_copy", "fetched_at")
    )
