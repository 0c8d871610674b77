"""Storage URL expressions.

Usage exports live under folder URLs such as
``https://<account>/unbilled-usage/v1/<yyyyMMddHHmm>/PartnerTenantId=<t>/
BillingMonth=<yyyyMM>/Currency=<c>/Fragment=<f>/PartitionType=<p>``.
The same folder may be written with ``http`` and an explicit port, or with a
trailing slash, so files are matched on their URL path with the outer slashes
trimmed, never on the full URL text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segments of an export folder path: snapshot time, tenant, month, currency,
# fragment and partition type.
EXPORT_FOLDER_PATTERN = (
    r"(?:^|/)(\d{12})/PartnerTenantId=([^/]*)/BillingMonth=(\d{6})"
    r"/Currency=([^/]*)/Fragment=([^/]*)/PartitionType=([^/]*)"
)
_SNAPSHOT_SEGMENT = r"/(\d{12})(?:/|$)"
_MONTH_SEGMENT = r"/BillingMonth=(\d{6})(?:/|$)"
_CURRENCY_SEGMENT = r"/Currency=([^/]*)(?:/|$)"


# Scheme, authority and path of a URL. Paths are taken as written: file names may
# hold spaces, pipes and other characters that strict URL parsers refuse.
_URL = r"^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(?://([^/?#]*))?([^?#]*)"
_PARTS = {"PROTOCOL": 1, "AUTHORITY": 2, "PATH": 3}


def _part(url: Column, part: str) -> Column:
    value = F.regexp_extract(url, _URL, _PARTS[part])
    return value if part == "PATH" else F.nullif(value, F.lit(""))


def url_path_key(url: Column) -> Column:
    """URL path without scheme, host, port, query or outer slashes."""
    return F.btrim(_part(url, "PATH"), F.lit("/"))


def account_url(url: Column) -> Column:
    """``https://`` plus the URL's authority; null unless an absolute URL."""
    authority = _part(url, "AUTHORITY")
    absolute = _part(url, "PROTOCOL").isNotNull() & authority.isNotNull() & (authority != "")
    return F.when(absolute, F.concat(F.lit("https://"), authority))


def container_path(url: Column) -> Column:
    """The URL path with outer slashes trimmed; null unless an absolute URL."""
    authority = _part(url, "AUTHORITY")
    absolute = _part(url, "PROTOCOL").isNotNull() & authority.isNotNull() & (authority != "")
    return F.when(absolute, url_path_key(url))


def _segment(text: Column, pattern: str, group: int = 1) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def export_path_parts(path: Column) -> dict[str, Column]:
    """Snapshot, tenant, month, currency, fragment of an export folder path."""
    names = ["snapshot", "tenant", "billing_month_text", "currency", "fragment", "partition_type"]
    return {name: _segment(path, EXPORT_FOLDER_PATTERN, i + 1) for i, name in enumerate(names)}


def blob_snapshot(blob_path: Column) -> Column:
    """The ``yyyyMMddHHmm`` snapshot segment of a file path, or null."""
    return _segment(blob_path, _SNAPSHOT_SEGMENT)


def blob_month_text(blob_path: Column) -> Column:
    """The ``BillingMonth=yyyyMM`` value of a file path, or null."""
    return _segment(blob_path, _MONTH_SEGMENT)


def blob_currency(blob_path: Column) -> Column:
    """The ``Currency=`` value of a file path, or null."""
    return _segment(blob_path, _CURRENCY_SEGMENT)
