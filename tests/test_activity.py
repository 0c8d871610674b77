"""Activity jobs against rows worked out by hand and plain SQL. All ids and amounts are made up for the tests."""

from __future__ import annotations

import duckdb
import pytest

from billtide.plans import activity
from tests.builders import invoice_item, line, write_invoice_pages, write_line_pages
from tests.test_costs import day, rows, write_usage
from tests.test_usage import record


def test_runs_of_use_break_at_long_pauses(spark, scratch):
    def used(meter, *days, cost=1.0):
        return [record("c", cost, SubscriptionId="s", MeterId=meter, UsageDate=f"2024-03-{at:02d}T00:00:00Z") for at in days]

    lines = used("a", 1, 1, 9, 18) + used("b", 31, cost=None) + [record("c", 5.0, SubscriptionId="s", MeterId="a", UsageDate=None)]
    write_usage(spark, scratch, {("202404030000", "202403"): lines})
    found = rows(activity.usage_runs(spark, scratch), "meter_id", "first_day", "last_day", "days_used", "cost", "idle_before")
    assert found == [
        ("a", day("2024-03-01"), day("2024-03-09"), 2, 3.0, None),  # seven days without use don't end a run
        ("a", day("2024-03-18"), day("2024-03-18"), 1, 1.0, 8),
        ("b", day("2024-03-31"), day("2024-03-31"), 1, None, None),
    ]


def test_stored_months_add_up_to_spans(spark, scratch):
    months = {"G1": "2024-01-01", "G2": "2024-02-01", "G4": "2024-04-01", "GX": "soon"}
    write_invoice_pages(spark, scratch, [[invoice_item(i, p) for i, p in months.items()]])
    customers = {"G1": ["a", "b", None], "G2": ["a"], "G4": ["c", "c"], "GX": ["z"]}
    pages = [{"invoice_id": i, "items": [line("N", 1.0, customerId=c) for c in ids]} for i, ids in customers.items()]
    write_line_pages(spark, scratch, pages)
    found = rows(activity.active_customers(spark, scratch, output_dir=f"{scratch}/out"), "months", "last_month", "estimated", "exact")
    january, february, april = day("2024-01-01"), day("2024-02-01"), day("2024-04-01")
    expected = {(1, january): 2, (1, february): 1, (1, april): 1, (3, january): 2, (3, february): 2, (3, april): 2, (12, january): 2, (12, february): 2, (12, april): 3}
    assert found == sorted(((*span, count, count) for span, count in expected.items()), key=str)
    stored = spark.read.parquet(f"{scratch}/out/activity")
    assert {tuple(row)[1:] for row in activity.active_in(stored, spans=(4,)).where("last_month = '2024-04-01'").collect()} == {(4, april, 3)}


def test_estimates_stay_close_to_exact_counts(spark, sf001, scratch):
    con = duckdb.connect()
    for name in ("invoice_pages", "line_pages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    exact = {row[:3]: row[3] for row in con.execute(activity.ACTIVE_EXACT_SQL).fetchall()}
    found = activity.active_customers(spark, sf001, output_dir=f"{scratch}/out").collect()
    assert {(row["kind"], row["months"], row["last_month"]): row["exact"] for row in found} == exact
    assert all(row["estimated"] == pytest.approx(row["exact"], rel=0.04) for row in found)
