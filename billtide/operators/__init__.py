"""DataFrame-to-DataFrame building blocks of the jobs.

- ``invoices``: period lookup, prefix and month filters, latest period,
  pending invoices, load counts.
- ``lines``: clean-up, nested values as JSON, charge months and rejects,
  joins of lines to chosen invoices.
- ``reconcile``: customer totals and the two-sided comparison.
- ``sizing``: broadcast decisions backed by a bounded row count.
"""
