"""Invoice listing pages to invoice items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billtide.schemas import INVOICE_FIELDS


def invoice_items(invoice_pages: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per element of ``items``, in arrival order.

    ``page_no`` and the 0-based ``position`` within the page identify an item
    and give its arrival order; a page whose ``items`` is null or empty adds
    nothing. Repeated ids stay separate rows. ``fields`` restricts the item
    fields returned (all by default).
    """
    wanted = fields or INVOICE_FIELDS
    present = [name for name in wanted if name in item_field_names(invoice_pages)]
    # items.<field> projections let the Parquet scan read only the wanted fields.
    items = F.arrays_zip(*[F.col(f"items.{name}") for name in present or ["id"]])
    exploded = invoice_pages.select("page_no", F.posexplode(items).alias("position", "item"))
    return exploded.select(
        "page_no",
        F.col("position").cast("int").alias("position"),
        *[
            F.col("item")[name].alias(name) if name in present else F.lit(None).cast("string").alias(name)
            for name in wanted
        ],
    )


def item_field_names(pages: DataFrame) -> list[str]:
    """Field names of the structs in a page table's ``items`` column."""
    element = pages.schema["items"].dataType.elementType
    return list(element.fieldNames())
