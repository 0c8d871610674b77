"""Access to the landed billing tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billtide.session import path_exists

BILLING_TABLES: tuple[str, ...] = ("invoice_pages", "line_pages", "usage_pages", "export_manifests", "export_lines")


def read_billing_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table, ``<tables_dir>/<name>.parquet``.

    Reading stays lazy: column pruning and filters of the calling query reach
    the Parquet scan.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def register_billing_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register each landed table present in ``tables_dir`` as a temporary view of its name."""
    registered = []
    for name in BILLING_TABLES:
        if path_exists(spark, f"{tables_dir.rstrip('/')}/{name}.parquet"):
            read_billing_table(spark, tables_dir, name).createOrReplaceTempView(name)
            registered.append(name)
    return registered
