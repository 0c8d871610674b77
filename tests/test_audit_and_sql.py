"""Export row audit outputs and caller SQL over the billing views.

Every id, customer and amount below is made up for the tests.
"""

from __future__ import annotations

import glob
import json
import random

from billtide.plans import reconciliation
from billtide.plans.sql import sql_over_views
from tests.builders import invoice_item, line, write_invoice_pages, write_line_pages


def test_sql_over_views_runs_caller_sql_with_parameters(spark, scratch):
    write_invoice_pages(spark, scratch, [[invoice_item("G1", "2024-07-01T00:00:00Z"), invoice_item("G2", "2024-08-01T00:00:00Z")]])
    write_line_pages(
        spark,
        scratch,
        [{"invoice_id": "G1", "items": [line("Alder", 1.25), line("Alder", 2.0)]}, {"invoice_id": "G2", "items": [line("Alder", 5.0)]}],
    )
    default = {(r.period_month, r.customer_name): r.total for r in sql_over_views(spark, scratch).collect()}
    assert default == {("2024-07", "Alder"): 3.25, ("2024-08", "Alder"): 5.0}
    query = """
        WITH july AS (SELECT invoice_id FROM invoice_periods p JOIN invoice_lines l ON l.invoice_id = p.id
                      WHERE p.period_month = :month)
        SELECT count(*) AS n FROM july
    """
    assert sql_over_views(spark, scratch, query, {"month": "2024-07"}).collect()[0].n == 2
    reconciliation.reconciliation_detail(spark, scratch).createOrReplaceTempView("earlier_result")
    assert spark.sql("SELECT diff FROM earlier_result").collect()[0].diff == -1.75
