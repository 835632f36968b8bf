"""Hand-made warehouse rows covering every batch edge case (made-up people and amounts)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerflow import schemas
from ledgerflow.plans import quality, warehouse as w

T = dt.datetime


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("edges")
    customers = [(1, "Ann", "a@example.com", "555-0001", "1 Main St"),
                 (2, "Ann", "a@example.com", "555-0002", "2 Main St"),
                 (3, "Bo", "b@example.com", None, "3 Main St"),
                 (4, "Cy", "c@example.com", "555-0004", None)]
    accounts = [(10, 1, "savings", Decimal("10.00"), T(2020, 1, 1)), (20, 2, "checking", Decimal("5.00"), None),
                (30, 3, "savings", None, T(2021, 5, 5)), (40, None, "Savings ", Decimal("1.00"), T(2022, 2, 2))]
    txns = [(1, 10, "deposit", Decimal("100.10"), T(2024, 2, 29, 23, 59, 59)),
            (2, 20, "withdrawal", Decimal("50.20"), T(2024, 2, 29, 0, 0, 0)),
            (3, 30, "transfer", Decimal("10.00"), T(2024, 12, 31, 12, 0, 0)),
            (4, 77, "deposit", Decimal("5.00"), T(2025, 1, 1, 8, 0, 0)),
            (5, 40, "deposit", Decimal("7.00"), T(2024, 12, 31, 13, 0, 0)),
            (6, 30, "deposit", Decimal("1.00"), None),
            (7, None, "deposit", Decimal("2.00"), T(2024, 12, 31, 14, 0, 0))]
    events = [(1, "atm", "192.0.2.1", ("NL", "Delft"), 0.5), (99, "web_browser", None, None, 0.1),
              (3, "mobile_app", "::1", ("DE", None), 0.9), (3, "mobile_app", "::1", ("DE", None), 0.9)]
    spark.createDataFrame(customers, schemas.CUSTOMERS).write.parquet(str(root / "customers.parquet"))
    spark.createDataFrame(accounts, schemas.ACCOUNTS).write.parquet(str(root / "accounts.parquet"))
    spark.createDataFrame(txns, schemas.TRANSACTIONS).write.parquet(str(root / "account_transactions.parquet"))
    spark.createDataFrame(events, schemas.TRANSACTION_EVENTS).write.parquet(str(root / "transaction_events.parquet"))
    return str(root)


def test_fact_edges(spark, edge_dir):
    fact = sorted((r.transaction_id, r.date_key, r.account_key, r.customer_key, r.device_type)
                  for r in w.fact_transactions(spark, edge_dir).collect())
    assert fact == [(1, 20240229, 10, 1, "atm"), (2, 20240229, 20, 2, None),
                    (3, 20241231, 30, 3, "mobile_app"), (3, 20241231, 30, 3, "mobile_app"),
                    (5, 20241231, 40, None, None), (6, None, 30, 3, None)]


def test_dates_edges(spark, edge_dir):
    dates = sorted(w.dim_dates(spark, edge_dir).collect(), key=lambda r: (r.date is None, r.date))
    assert [r.date_key for r in dates] == [20240229, 20241231, 20250101, None]
    assert dates[-1].year is None and dates[0].day == 29


def test_totals_edges(spark, edge_dir):
    rows = [(r.name, r.email, r.total_transaction_amount) for r in w.customer_totals(spark, edge_dir).collect()]
    assert rows == [("Ann", "a@example.com", Decimal("150.30")), ("Bo", "b@example.com", Decimal("21.00"))]
    keyed = {r.customer_key: (r.fact_rows, r.total_amount) for r in w.customer_key_totals(spark, edge_dir).collect()}
    assert keyed == {1: (1, Decimal("100.10")), 2: (1, Decimal("50.20")), 3: (3, Decimal("21.00"))}


def test_checks_edges(spark, edge_dir):
    grain = {r.transaction_id: (r.fact_rows, r.distinct_rows) for r in quality.fact_grain_check(spark, edge_dir).collect()}
    assert grain == {3: (2, 1)}
    orphans = [(r.transaction_id, r.account_id) for r in quality.orphan_transactions(spark, edge_dir).collect()]
    assert orphans == [(4, 77)]
    lost = {r.transaction_id: r.event_rows for r in quality.unmatched_events(spark, edge_dir).collect()}
    assert lost == {99: 1}
    recon = {r.date_key: (r.source_rows, r.fact_rows) for r in w.fact_reconciliation(spark, edge_dir).collect()}
    assert recon == {20240229: (2, 2), 20241231: (3, 3), 20250101: (1, 0), None: (1, 1)}
    types = {r.account_type: (r.accounts, r.fact_rows) for r in w.account_type_totals(spark, edge_dir).collect()}
    assert types == {"savings": (2, 4), "checking": (1, 1), "Savings ": (1, 1)}
