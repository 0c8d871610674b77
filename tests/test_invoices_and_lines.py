"""Edge cases of invoice selection, line handling and reconciliation.

All invoices, customers and amounts are made up for the tests, including the
deliberately malformed dates and CSV-hostile text.
"""

from __future__ import annotations

import datetime as dt

import pytest

from billtide.functions.dates import previous_month
from billtide.plans import extracts, invoices, lines, reconciliation
from billtide.sinks.files import read_csv
from tests.builders import invoice_item, line, write_invoice_pages, write_line_pages


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_previous_month_crosses_year_boundary():
    assert previous_month("2024-01-15") == "2023-12"
    assert previous_month("2024-03-31") == "2024-02"


def test_prefix_is_case_sensitive(spark, scratch):
    write_invoice_pages(
        spark, scratch, [[invoice_item("G1", "2024-07-01"), invoice_item("g2", "2024-07-01"), invoice_item("D3", "2024-07-01")], None, []]
    )
    got = _rows(invoices.filter_invoice_prefix(spark, scratch))
    assert got == [(1, 0, "G1", "2024-07-01")]


def test_relisted_id_keeps_last_arrival(spark, scratch):
    write_invoice_pages(
        spark,
        scratch,
        [[invoice_item("G1", "2024-06-01T00:00:00Z")], [invoice_item("G1", "2024-07-01T00:00:00Z")]],
    )
    periods = _rows(invoices.invoice_period_lookup(spark, scratch))
    assert periods == [("G1", dt.date(2024, 7, 1), "2024-07")]
    relisted = _rows(invoices.invoice_relisted_ids(spark, scratch))
    assert relisted == [("G1", 2, 2, "2024-07-01T00:00:00Z")]


def test_latest_month_gate(spark, scratch):
    write_invoice_pages(spark, scratch, [[invoice_item("G1", "2024-07-01"), invoice_item("G2", "2024-08-01")]])
    assert invoices.filter_latest_if_previous_month(spark, scratch, as_of="2024-08-15").count() == 0
    assert _rows(invoices.filter_invoices_previous_month(spark, scratch, as_of="2024-08-15")) == [
        (1, 0, "G1", "2024-07-01")
    ]
    assert invoices.filter_latest_if_previous_month(spark, scratch, as_of="2024-09-15").count() == 1


def test_first_matching_invoice_is_first_in_listing_order(spark, scratch):
    write_invoice_pages(
        spark, scratch, [[invoice_item("D9", "2024-07-01"), invoice_item("G5", "2024-07-01")], [invoice_item("G1", "2024-07-01")]]
    )
    assert _rows(invoices.first_matching_invoice(spark, scratch)) == [(1, 1, "G5", "2024-07-01")]


def test_period_dates_and_strictness(spark, scratch):
    texts = ["2024-07-01T00:00:00Z", "2024-07-01", "2024-07-01T00:00:00.1234567Z", "2024-02-30", None, "junk"]
    write_invoice_pages(spark, scratch, [[invoice_item(f"G{i}", t) for i, t in enumerate(texts)]])
    got = {r.id: (r.period_date, r.strict) for r in invoices.parse_period_date(spark, scratch).collect()}
    july = dt.date(2024, 7, 1)
    assert got == {
        "G0": (july, True),
        "G1": (july, True),
        "G2": (july, False),
        "G3": (None, False),
        "G4": (None, False),
        "G5": (None, False),
    }


def test_sanitized_ids_keep_length(spark, scratch):
    write_invoice_pages(spark, scratch, [[invoice_item("G-1.ä b", "2024-07-01"), invoice_item(None, "2024-07-01")]])
    assert _rows(invoices.sanitize_invoice_id(spark, scratch)) == [("G-1.ä b", "G-1___b")]


def test_file_labels(spark, scratch):
    write_invoice_pages(spark, scratch, [[invoice_item("G1", "2023-08-01T00:00:00Z"), invoice_item("G2", "20x3-99")]])
    got = {r.invoice_id: (r.month_file, r.month_label, r.invoice_file) for r in invoices.extract_file_labels(spark, scratch).collect()}
    assert got["G1"] == ("2023-08_recon_line_items.csv", "August_2023", "invoice_G1.csv")
    assert got["G2"][1] is None


CHARGE_CASES = [
    ("2024-07-31T23:59:59.9999999Z", dt.datetime(2024, 7, 31, 23, 59, 59, 999999), None),
    ("2024-07-01T00:00:00Z", dt.datetime(2024, 7, 1), None),
    ("2024-07-01T00:00:00", dt.datetime(2024, 7, 1), None),
    ("2024-07-01T00:00:00.123Z", dt.datetime(2024, 7, 1, 0, 0, 0, 123000), None),
    ("2024-07-01T00:00:00-08:00", None, "unparseable"),
    ("2024-02-30T00:00:00Z", None, "unparseable"),
    ("   ", None, "unparseable"),
    ("", None, "empty"),
    (None, None, "missing"),
]


def _charge_tables(spark, folder):
    items = [line("Alder", 1.0, chargeStartDate=text) for text, _, _ in CHARGE_CASES]
    write_line_pages(spark, folder, [{"invoice_id": "G1", "items": items}])


def test_charge_start_parsing_and_rejects(spark, scratch):
    _charge_tables(spark, scratch)
    parsed = {r.position: r.charge_start for r in lines.parse_charge_timestamp(spark, scratch).collect()}
    assert [parsed[i] for i in range(len(CHARGE_CASES))] == [expected for _, expected, _ in CHARGE_CASES]
    rejects = {r.position: r.reason for r in lines.charge_date_rejects(spark, scratch).collect()}
    assert rejects == {i: reason for i, (_, _, reason) in enumerate(CHARGE_CASES) if reason}


def test_duplicate_pages_count_once_and_compare_items(spark, scratch):
    first = dt.datetime(2024, 8, 1)
    write_line_pages(
        spark,
        scratch,
        [
            {"invoice_id": "G1", "page_no": 1, "fetched_at": first, "items": [line("A", 1.0)]},
            {"invoice_id": "G1", "page_no": 1, "fetched_at": first + dt.timedelta(hours=1), "items": [line("A", 1.0)]},
            {"invoice_id": "G2", "page_no": 1, "fetched_at": first, "items": [line("A", 1.0)]},
            {"invoice_id": "G2", "page_no": 1, "fetched_at": first + dt.timedelta(hours=2), "items": [line("B", 2.0)]},
            {"invoice_id": "G3", "page_no": 1, "fetched_at": first, "items": [line("C", 3.0), line("C", 3.0)]},
        ],
    )
    assert lines.scan_invoice_lines(spark, scratch).count() == 4
    dups = {r.invoice_id: (r.copies, r.same_items) for r in lines.duplicate_line_pages(spark, scratch).collect()}
    assert dups == {"G1": (2, True), "G2": (2, False)}


def test_paged_lines_completeness(spark, scratch):
    write_invoice_pages(spark, scratch, [[invoice_item("G1", "2024-07-01"), invoice_item("G2", "2024-07-01")]])
    write_line_pages(
        spark,
        scratch,
        [
            {"invoice_id": "G1", "page_no": 1, "continuation_token": "t1", "items": [line("A", 1.0)]},
            {"invoice_id": "G1", "page_no": 2, "items": [line("A", 1.0), line("B", 1.0)]},
            {"invoice_id": "G2", "page_no": 1, "continuation_token": "t2", "items": [line("A", 1.0)]},
            {"invoice_id": "G9", "page_no": 2, "items": None},
        ],
    )
    got = {r.invoice_id: (r.pages, r.lines, r.complete, r.billing_month) for r in lines.scan_paged_lines(spark, scratch).collect()}
    assert got == {
        "G1": (2, 3, True, dt.date(2024, 7, 1)),
        "G2": (1, 1, False, dt.date(2024, 7, 1)),
        "G9": (1, 0, False, None),
    }


def _reconciliation_tables(spark, folder):
    write_invoice_pages(spark, folder, [[invoice_item("G1", "2024-07-01T00:00:00Z"), invoice_item("G2", "2024-08-01T00:00:00Z")]])
    write_line_pages(
        spark,
        folder,
        [
            {
                "invoice_id": "G1",
                "items": [line("Alder", 100.0), line("Alder", -20.0), line("Dogwood", 1.005), line("Birch", 10.0), line(None, 1.0)],
            },
            {"invoice_id": "G2", "items": [line("Alder", 50.0), line("Dogwood", 0.004), line("Cedar", 7.5), line(None, 2.0)]},
        ],
    )


def test_reconciliation_detail_and_header(spark, scratch):
    _reconciliation_tables(spark, scratch)
    detail = _rows(reconciliation.reconciliation_detail(spark, scratch))
    assert detail[:2] == [("Alder", 80.0, 50.0, 30.0), ("Dogwood", 1.01, 0.0, 1.0)]
    assert sorted(detail[2:], key=str) == sorted(
        [("Birch", 10.0, None, None), ("Cedar", None, 7.5, None), (None, 1.0, None, None), (None, None, 2.0, None)], key=str
    )
    assert _rows(reconciliation.recon_header(spark, scratch)) == [(92.01, 59.5, 31.0)]


def test_swapping_periods_negates_diff(spark, scratch):
    _reconciliation_tables(spark, scratch)
    forward = {r.customer_name: r.diff for r in reconciliation.reconciliation_detail(spark, scratch).collect() if r.customer_name}
    backward = {
        r.customer_name: r.diff
        for r in reconciliation.reconciliation_detail(spark, scratch, month_a="2024-08", month_b="2024-07").collect()
        if r.customer_name
    }
    assert {k: (-v if v is not None else None) for k, v in forward.items()} == backward


def test_reconciliation_reports_are_written(spark, scratch):
    _reconciliation_tables(spark, scratch)
    out = f"{scratch}/out"
    reconciliation.period_reconciliation(spark, scratch, output_dir=out).collect()
    header = read_csv(spark, f"{out}/recon_header").collect()
    assert [(float(r.total_a), float(r.total_b), float(r.diff)) for r in header] == [(92.01, 59.5, 31.0)]
    assert read_csv(spark, f"{out}/recon_detail").count() == 6


def test_month_over_month_pairs_empty_months(spark, scratch):
    write_invoice_pages(spark, scratch, [[invoice_item("G1", "2024-06-01"), invoice_item("G3", "2024-08-01")]])
    write_line_pages(spark, scratch, [{"invoice_id": "G1", "items": [line("Alder", 5.0)]}, {"invoice_id": "G3", "items": [line("Birch", 7.0)]}])
    got = sorted(_rows(reconciliation.month_over_month_customer_diff(spark, scratch)))
    assert got == [
        ("2024-06", "2024-07", "Alder", 5.0, None, None),
        ("2024-07", "2024-08", "Birch", None, 7.0, None),
    ]


def test_monthly_extract_skips_when_done_and_keeps_text(spark, scratch):
    # Customer names below are made up for the test, with CSV-hostile text.
    tricky = 'Quote "Q", comma, and\nnewline  '
    write_invoice_pages(spark, scratch, [[invoice_item("G1", "2024-07-01"), invoice_item("G2", "2024-07-01"), invoice_item("G3", "2024-06-01")]])
    write_line_pages(
        spark,
        scratch,
        [
            {"invoice_id": "G1", "items": [line(tricky, 1.0)]},
            {"invoice_id": "G2", "items": [line("  spaced  ", 2.0)]},
            {"invoice_id": "G3", "items": [line("Other", 3.0)]},
        ],
    )
    out = f"{scratch}/extract"
    rows = extracts.monthly_invoice_extract(spark, scratch, as_of="2024-08-15", output_dir=out)
    assert sorted(r.invoice_id for r in rows.collect()) == ["G1", "G2"]
    back = {r.invoice_id: r.customerName for r in read_csv(spark, f"{out}/snapshot").collect()}
    assert back == {"G1": tricky, "G2": "  spaced  "}
    again = extracts.monthly_invoice_extract(spark, scratch, as_of="2024-08-15", done=["G1", "G2"], output_dir=f"{scratch}/again")
    assert again.count() == 0


def test_backfill_keeps_invoices_sharing_a_month(spark, scratch):
    write_invoice_pages(spark, scratch, [[invoice_item("G1", "2024-07-01"), invoice_item("G2", "2024-07-01"), invoice_item("D1", "2024-07-01")]])
    write_line_pages(
        spark,
        scratch,
        [{"invoice_id": i, "items": [line("A", 1.0), line("B", 2.0)]} for i in ("G1", "G2", "D1")],
    )
    out = f"{scratch}/backfill"
    rows = extracts.invoice_backfill_by_month(spark, scratch, output_dir=out)
    assert rows.count() == 4
    assert read_csv(spark, f"{out}/by_invoice_month").count() == 4


def test_charge_month_split_accounts_for_every_line(spark, scratch):
    _charge_tables(spark, scratch)
    write_invoice_pages(spark, scratch, [[invoice_item("G1", "2024-07-01")]])
    out = f"{scratch}/split"
    accepted = extracts.charge_month_split(spark, scratch, output_dir=out)
    rejected = read_csv(spark, f"{out}/rejects")
    assert accepted.count() + rejected.count() == len(CHARGE_CASES)
    assert {r.billing_month for r in accepted.collect()} == {dt.date(2024, 7, 1)}
    assert {r.subscriptionStartDate for r in accepted.collect()} == {""}


def test_period_extract_writes_nested_values_as_json(spark, scratch):
    write_invoice_pages(spark, scratch, [[invoice_item("G1", "2024-07-01")]])
    write_line_pages(
        spark,
        scratch,
        [
            {
                "invoice_id": "G1",
                "items": [
                    line("A", 1.0, attributes={"objectType": "X"}, productQualifiers=["a", "b"]),
                    line("B", 2.0, attributes=None, productQualifiers=[]),
                ],
            }
        ],
    )
    rows = extracts.period_invoice_extract(spark, scratch, output_dir=f"{scratch}/period").collect()
    got = sorted((r.customerName, r.attributes, r.productQualifiers, r.billing_month) for r in rows)
    assert got == [("A", '{"objectType":"X"}', '["a","b"]', dt.date(2024, 7, 1)), ("B", None, "[]", dt.date(2024, 7, 1))]


@pytest.mark.parametrize("cutoff,expected", [("2024-07-01", 1), ("2024-06-01", 2)])
def test_parquet_by_invoice_respects_cutoff(spark, scratch, cutoff, expected):
    write_invoice_pages(spark, scratch, [[invoice_item("G1", "2024-07-01"), invoice_item("G2", "2024-06-01")]])
    write_line_pages(spark, scratch, [{"invoice_id": i, "items": [line("A", 1.0)]} for i in ("G1", "G2")])
    out = f"{scratch}/parquet"
    rows = extracts.write_parquet_by_invoice(spark, scratch, cutoff=cutoff, output_dir=out)
    assert rows.count() == expected
    assert spark.read.parquet(f"{out}/by_invoice").count() == expected


def test_csv_writes_plain_numbers_and_reads_them_back(spark, scratch):
    from billtide.sinks.files import write_csv

    values = [41606828.14, 0.1, -2.5, 1e-7, None, 123456789012345678901234.0]
    df = spark.createDataFrame(list(enumerate(values)), "id int, amount double")
    write_csv(df, f"{scratch}/numbers", single_file=True)
    texts = [r.value for r in spark.read.text(f"{scratch}/numbers").collect()]
    assert texts[:5] == ["id,amount", "0,41606828.14", "1,0.1", "2,-2.5", "3,0.0000001"]
    back = sorted(read_csv(spark, f"{scratch}/numbers", schema=df.schema).collect())
    assert [r.amount for r in back] == values


def test_load_counts_cover_unlisted_and_lineless_invoices(spark, scratch):
    write_invoice_pages(
        spark,
        scratch,
        [[invoice_item("G1", "2024-07-01"), invoice_item("G1", "2024-07-01"), invoice_item("G2", "2024-07-01"), invoice_item("g3", "2024-07-01")], []],
    )
    write_line_pages(
        spark,
        scratch,
        [
            {"invoice_id": "G1", "items": [line("A", 1.0), line("B", 2.0)]},
            {"invoice_id": "g3", "items": [line("C", 3.0)]},
            {"invoice_id": "G9", "items": [line("D", 4.0)]},
            {"invoice_id": "G2", "page_no": 1, "items": []},
            {"invoice_id": "G2", "page_no": 2, "items": None},
        ],
    )
    row = invoices.invoice_load_counts(spark, scratch).collect()[0]
    assert row.asDict() == {
        "items": 4,
        "distinct_ids": 3,
        "g_invoices": 2,
        "g_lines": 2,
        "g_without_lines": 1,
        "unlisted_line_invoices": 1,
    }
