"""Balances, statements and country hops: hand-made rows with stated answers, and the given tables against SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from conftest import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from ledgerflow.operators import balances, joins, ordered
from ledgerflow.plans import balances as plans
from ledgerflow.plans import quality

D = Decimal


def at(minute: int, micros: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, 31, 12, 0, 0, micros) + dt.timedelta(minutes=minute)


@pytest.fixture(scope="module")
def bank(spark):
    accounts = [(1, D("70.00")), (2, D("5.00")), (3, None), (4, D("0.00"))]
    openings = [(1, D("100.00")), (3, D("1.00")), (4, None), (99, D("9.00"))]
    transactions = [
        (10, 1, " DEPOSIT", D("20.00"), at(5)), (11, 1, "Transfer ", D("50.00"), at(1)), (12, 1, "withdrawal", None, at(2)),
        (13, 1, "gift", D("7.00"), at(2)), (14, 1, "deposit", D("-5.00"), None), (15, 1, "withdrawal", D("-5.00"), at(2_000)),
        (16, 2, "deposit", D("5.00"), at(0)), (17, None, "deposit", D("1.00"), at(0)), (18, 98, "deposit", D("1.00"), at(0))]
    return (spark.createDataFrame(accounts, "account_id long, balance decimal(12,2)"),
            spark.createDataFrame(transactions, "transaction_id long, account_id long, transaction_type string, "
                                                "amount decimal(12,2), timestamp timestamp_ntz"),
            spark.createDataFrame(openings, "account_id long, opening_balance decimal(12,2)"))


def test_drift_of_hand_made_accounts(bank):
    got = {r[0]: r[1:] for r in spark_rows(balances.balance_drift(*bank))}
    assert got == {1: (D(100), D(-30), D(70), D(70), D(0), False, 2), 2: (None, D(5), None, D(5), None, None, 0),
                   3: (D(1), D(0), D(1), None, None, None, 0), 4: (None, D(0), None, D(0), None, None, 0)}


@pytest.mark.parametrize("ranges", [None, 1, 5])
def test_statement_of_hand_made_accounts(bank, ranges):
    got = {r.transaction_id: (r.account_id, r.entry_no, r.signed_amount, r.balance_after)
           for r in balances.account_statement(*bank, ranges=ranges).collect()}
    assert got == {11: (1, 1, D(-50), D(50)), 12: (1, 2, None, D(50)), 13: (1, 3, None, D(50)), 10: (1, 4, D(20), D(70)),
                   15: (1, 5, D(5), D(75)), 14: (1, 6, D(-5), D(70)), 16: (2, 1, D(5), None)}


def test_month_ends_of_hand_made_accounts(bank):
    got = {(r.account_id, r.month.month): tuple(r)[2:] for r in balances.monthly_balances(*bank).collect()}
    assert got[1, 3] == (D(20), D(50), D(70)) and got[1, 4] == (D(5), D(0), D(75))
    assert got[3, 4] == (D(0), D(0), D(1)) and got[2, 3] == (D(5), D(0), None) and len(got) == 8


@pytest.mark.parametrize("ranges", [None, 1, 6])
def test_hops_of_hand_made_transactions(spark, ranges):
    rows = [(1, 1, at(0)), (2, 1, at(60)), (3, 1, at(120, 1)), (4, 1, at(121)), (5, 1, at(122)), (6, 2, at(122)),
            (7, 1, None), (8, None, at(1)), (9, 1, at(123))]
    places = [(1, "AT"), (1, "AT"), (1, None), (2, "DE"), (3, "AT"), (4, "DE"), (4, "AT"), (5, "AT"), (6, "DE"), (7, "XX"),
              (8, "XX"), (9, "at"), (None, "DE")]
    transactions = spark.createDataFrame(rows, "transaction_id long, account_id long, timestamp timestamp_ntz")
    events = spark.createDataFrame(places, "transaction_id long, country string").select(
        "transaction_id", F.struct("country").alias("geolocation"))
    got = sorted(spark_rows(balances.country_hops(transactions, events, ranges=ranges)), key=lambda r: r[1])
    assert got == [(1, 2, "DE", 1, "AT", 3_600_000_000), (1, 9, "at", 5, "AT", 60_000_000)]


def test_a_hot_key_is_spread_over_tasks(spark):
    rows = spark.range(5_000).select(F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id") % 40).alias("key"), "id")
    ranges = ordered.sorted_ranges(rows, "key", [F.asc("id")], 12)
    assert ranges.where("key = 7").select("_range").distinct().count() >= 7
    total = ordered.with_running_totals(ranges, "key", {"n": F.lit(1), "sum": F.col("id")})
    kept = ordered.with_previous(total, "key", ["id"]).orderBy("key", "id").collect()
    n = running = previous = key = None
    for r in kept:
        if r.key != key:
            key, n, running, previous = r.key, 0, 0, None
        n, running = n + 1, running + r.id
        assert (r.n, r["sum"], r.previous and r.previous.id) == (n, running, previous)
        previous = r.id


@pytest.mark.parametrize("query, sql", [
    (plans.account_balance_drift, plans.ACCOUNT_BALANCE_DRIFT_SQL), (plans.account_statement, plans.ACCOUNT_STATEMENT_SQL),
    (plans.monthly_account_balances, plans.MONTHLY_ACCOUNT_BALANCES_SQL), (plans.country_hops, plans.COUNTRY_HOPS_SQL)])
def test_given_tables(spark, mid_dir, query, sql):
    assert_same_rows(query(spark, mid_dir), mid_dir, sql)


def test_statements_end_at_the_expected_balance(spark, mid_dir):
    last = plans.account_statement(spark, mid_dir).groupBy("account_id").agg(F.max_by("balance_after", "entry_no").alias("end"))
    drift = plans.account_balance_drift(spark, mid_dir)
    assert last.join(drift, "account_id").where(~F.col("end").eqNullSafe(F.col("expected_balance"))).count() == 0


@pytest.mark.parametrize("query", [plans.monthly_account_balances, quality.fact_grain_check])
def test_larger_tables_get_more_tasks(spark, small_dir, monkeypatch, query):
    monkeypatch.setattr(joins, "TASK_ROWS", 100)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert query(spark, small_dir).rdd.getNumPartitions() > 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
