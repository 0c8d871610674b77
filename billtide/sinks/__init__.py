"""Writers for reports, extracts, archives and the usage table."""

from billtide.sinks.files import (
    CSV_OPTIONS,
    read_csv,
    write_csv,
    write_parquet,
    write_text,
)
from billtide.sinks.usage_table import UsageTable

__all__ = ["CSV_OPTIONS", "UsageTable", "read_csv", "write_csv", "write_parquet", "write_text"]
