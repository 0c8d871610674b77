"""Each job equals its DuckDB statement over the same landed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pytest

from billtide.plans import  lines, reconciliation
from billtide.sources.tables import BILLING_TABLES


def _folders() -> list[str]:
    """sf0.01, plus the small copy with nulls and repeated keys when present."""
    base = os.environ["TEST_DATA_DIR"].rstrip("/")
    found = [f"{base}/sf0.01"]
    if os.path.exists(f"{base}/odd/line_pages.parquet"):
        found.append(f"{base}/odd")
    return found


def _norm(value):
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sorted(rows):
    normalised = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(normalised, key=lambda r: tuple((v is None, str(v)) for v in r))


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in BILLING_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="module", params=_folders(), ids=os.path.basename)
def folder(request):
    return request.param


def test_reconciliation_order_matches_statement(spark, sf001):
    got = [tuple(r) for r in reconciliation.reconciliation_detail(spark, sf001).collect()]
    expected = [tuple(r) for r in _duck(sf001).execute(reconciliation.RECONCILIATION_DETAIL_SQL).fetchall()]
    assert got == expected


def test_drilldown_order_matches_statement(spark, sf001):
    got = [(r.skuName, r.subscriptionId) for r in lines.customer_drilldown(spark, sf001).collect()]
    expected = [(r[2], r[1]) for r in _duck(sf001).execute(lines.CUSTOMER_DRILLDOWN_SQL).fetchall()]
    assert got == expected
