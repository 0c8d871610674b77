"""billtide: billing ingestion and reconciliation on Apache Spark.

The package reads a cloud reseller's billing data as it lands (invoice listing
pages, pages of invoice lines, usage export manifests and the lines of the
exported files), cleans and types it, reconciles customer spend between billing
periods, extracts invoice lines to CSV and Parquet, and keeps a usage table
partitioned by billing month current, in batch or as a stream.

Layout:

- ``functions``  Column expressions: dates, money, text, URLs, JSON.
- ``sources``    Readers that turn landed pages and exports into tidy rows.
- ``operators``  DataFrame-to-DataFrame building blocks (filters, lookups,
                 aggregates, joins).
- ``sinks``      CSV, Parquet, text and usage-table writers.
- ``plans``      End-to-end jobs; each has a ``(spark, tables_dir)`` entry.
- ``streaming``  Structured Streaming jobs over landing folders.
"""

__version__ = "0.1.0"
