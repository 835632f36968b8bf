"""The standing star schema ends as one build from all rows would leave it, however the rows arrive."""

from __future__ import annotations

import pytest
from conftest import normalized, spark_rows
from pyspark.sql import functions as F

from ledgerflow.operators import star
from ledgerflow.plans.jobs import StarSources
from ledgerflow.plans.standing_star import StandingStar
from ledgerflow.sources.tables import RawTables


def in_parts(raw: RawTables, parts: int) -> list[StarSources]:
    """The raw rows spread at random over deliveries."""
    tables = [raw.customers, raw.accounts, raw.transactions, raw.events]
    return [StarSources(*[t.where(F.pmod(F.xxhash64(F.lit(n), t.columns[0], t.columns[1]), F.lit(parts)) == part)
                          for n, t in enumerate(tables)]) for part in range(parts)]


def assert_whole(standing: StandingStar, raw: RawTables) -> None:
    want = {
        "dim_customers": star.dim_customers(raw.customers), "dim_accounts": star.dim_accounts(raw.accounts),
        "dim_dates": star.dim_dates(raw.transactions),
        "fact_transactions": star.fact_transactions(raw.transactions, raw.accounts, raw.events),
    }
    for table, rows in want.items():
        got = getattr(standing, table)().drop("changed_in")
        assert got.dtypes == rows.dtypes
        assert normalized(spark_rows(got)) == normalized(spark_rows(rows)), table


def test_rows_spread_over_deliveries(spark, small_dir, tmp_path):
    raw, standing = RawTables(spark, small_dir), StandingStar(spark, str(tmp_path))
    for n, rows in enumerate(in_parts(raw, 3)):
        assert standing.load(f"day {n}", rows)
    assert_whole(standing, raw)
    assert not standing.load("day 1", in_parts(raw, 3)[1])
    assert_whole(standing, raw)


def test_a_stopped_delivery_is_completed_after_others(spark, small_dir, tmp_path, monkeypatch):
    raw, standing = RawTables(spark, small_dir), StandingStar(spark, str(tmp_path))
    first, second = in_parts(raw, 2)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(standing, "_update_facts", stop)
        standing.load("first", first)
    assert standing.load("second", second)
    assert standing.load("first", first)
    assert_whole(standing, raw)


def test_late_accounts_and_documents(spark, tmp_path):
    def rows(customers=(), accounts=(), transactions=(), events=()):
        return StarSources(
            spark.createDataFrame(list(customers), "customer_id long, name string, email string, address string, phone string"),
            spark.createDataFrame(list(accounts), "account_id long, customer_id long").selectExpr(
                "*", "'x' account_type", "timestamp_ntz'2025-01-01' opened_at", "1.00 balance"),
            spark.createDataFrame(list(transactions), "transaction_id long, account_id long, day string").selectExpr(
                "transaction_id", "account_id", "'buy' transaction_type", "2.00 amount", "cast(day as timestamp_ntz) timestamp"),
            spark.createDataFrame(list(events), "transaction_id long, device_type string, fraud_score double"))

    def facts():
        return sorted((r.transaction_id, r.device_type or "", r.changed_in) for r in standing.fact_transactions().collect())

    standing = StandingStar(spark, str(tmp_path), period=1)
    standing.load("transactions", rows(transactions=[(1, 10, "2025-01-01"), (2, 10, None), (3, 11, "2025-01-01"), (4, None, "2025-02-01")]))
    assert facts() == [] and standing.dim_dates().count() == 3
    standing.load("accounts", rows(accounts=[(10, 1)]))
    assert facts() == [(1, "", 2), (2, "", 2)]
    # A document without any value looks like no document, so nothing changes.
    standing.load("documents", rows(events=[(1, "web", 0.5), (1, "web", 0.5), (2, None, None), (3, "web", 0.1), (None, "web", 0.1)]))
    assert facts() == [(1, "web", 3), (1, "web", 3), (2, "", 2)]
    standing.load("more", rows(accounts=[(11, None)], events=[(1, "web", 0.5)]))
    assert facts() == [(1, "web", 4)] * 3 + [(2, "", 2), (3, "web", 4)]
