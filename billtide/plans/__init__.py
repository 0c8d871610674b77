"""End-to-end jobs over a folder of landed billing tables.

Each job takes ``(spark, tables_dir, **parameters)`` and returns a lazy
DataFrame; jobs that write also take ``output_dir``.

- ``invoices``: listing scans, invoice filters, period lookup, load counts.
- ``lines``: line scans, page checks, charge dates, drill-downs and unions.
- ``reconciliation``: customer totals, two-month and month-over-month
  comparisons, invoiced against metered usage.
- ``extracts``: CSV and Parquet extracts of invoice lines.
- ``usage``: manifests, snapshots, typed usage records and the usage table.
- ``audit``: physical line counts and the export row audit.
- ``sql``: caller SQL over the tables registered as views.
"""
