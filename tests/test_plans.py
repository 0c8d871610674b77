"""Physical plans: filters reach the scan, and no job runs Python per row."""

from __future__ import annotations

import pytest

from billtide.plans import extracts, invoices, lines, reconciliation, usage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def full_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_export_scope_filters_reach_the_scan(spark, sf001):
    plan = _plan(usage.filter_export_scope(spark, sf001))
    assert "PushedFilters: [IsNotNull(blob_path), StringContains(blob_path,/BillingMonth=202407/)" in plan


def test_scans_read_only_needed_item_fields(spark, sf001):
    plan = _plan(reconciliation.reconciliation_detail(spark, sf001))
    assert "items:array<struct<customerName:string,totalForCustomer:double>>" in plan
    assert "items:array<struct<id:string,billingPeriodStartDate:string>>" in plan
    assert "chargeStartDate" not in plan and "invoiceDate" not in plan


def test_reconciliation_reads_line_items_once_without_shuffle_joins(spark, sf001):
    plan = _plan(reconciliation.reconciliation_detail(spark, sf001))
    assert plan.count("items:array<struct<customerName:string,totalForCustomer:double>>") == 1
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "job",
    [
        reconciliation.reconciliation_detail,
        reconciliation.month_over_month_customer_diff,
        lines.charge_month_summary,
        invoices.invoice_load_counts,
        usage.latest_usage_records,
        usage.export_snapshot_growth,
    ],
)
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


READ_ONLY_JOBS = [
    invoices.scan_invoices,
    invoices.invoice_preview,
    invoices.filter_latest_if_previous_month,
    invoices.latest_billing_period,
    invoices.invoice_load_counts,
    invoices.pending_invoices,
    lines.scan_paged_lines,
    lines.duplicate_line_pages,
    lines.union_periods,
    lines.customer_drilldown,
    reconciliation.reconciliation_detail,
    reconciliation.recon_header,
    reconciliation.month_over_month_customer_diff,
    reconciliation.usage_vs_invoiced,
    extracts.latest_period_invoice_extract,
    usage.export_blob_inventory,
    usage.latest_export_snapshots,
    usage.scan_usage_export,
    usage.usage_customer_month_totals,
    usage.usage_period_diff,
    usage.export_snapshot_growth,
    usage.usage_unknown_fields,
]


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda job: job.__name__)
def test_no_cartesian_or_nested_loop_joins(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_customer_totals_aggregate_before_the_shuffle(spark, sf001):
    plan = _plan(reconciliation.customer_totals(spark, sf001))
    assert "partial_sum" in plan and "partial_count" in plan
