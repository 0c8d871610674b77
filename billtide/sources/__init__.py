"""Readers that turn landed billing data into tidy rows.

The landed tables are:

- ``invoice_pages``: pages of the invoice listing (``page_no``, ``fetched_at``,
  ``continuation_token``, ``items``).
- ``line_pages``: pages of each invoice's lines (``invoice_id``, ``page_no``,
  ``fetched_at``, ``continuation_token``, ``items``).
- ``export_manifests``: usage export manifests (root folder URL, file list).
- ``export_lines``: the physical lines of the landed export files.
"""

from billtide.sources.tables import BILLING_TABLES, read_billing_table, register_billing_views
from billtide.sources.invoices import invoice_items
from billtide.sources.lines import invoice_lines, unique_line_pages
from billtide.sources.exports import (
    export_line_keys,
    manifest_files,
    snapshot_files,
    snapshot_lines,
    usage_records,
)

__all__ = [
    "BILLING_TABLES",
    "export_line_keys",
    "invoice_items",
    "invoice_lines",
    "manifest_files",
    "read_billing_table",
    "register_billing_views",
    "snapshot_files",
    "snapshot_lines",
    "unique_line_pages",
    "usage_records",
]
