"""Jobs that keep tables between runs: reloads, the refreshed warehouse and merged customers."""

from __future__ import annotations

import uuid
from decimal import Decimal

import pytest
from conftest import assert_same_rows, normalized, spark_rows
from pyspark.sql import functions as F

from ledgerflow.plans import ingest, jobs
from ledgerflow.sources.tables import catalog_scan

CUSTOMERS = "customer_id long, name string, email string, phone string, address string"
ACCOUNTS = "account_id long, customer_id long, account_type string, balance decimal(12,2), opened_at timestamp_ntz"
TRANSACTIONS = ("transaction_id long, account_id long, transaction_type string, amount decimal(12,2), "
                "timestamp timestamp_ntz")
EVENTS = ("transaction_id long, device_type string, ip_address string, "
          "geolocation struct<country: string, city: string>, fraud_score double")


def write_bank(spark, folder, customers=(), accounts=(), transactions=(), events=()):
    for name, rows, schema in (("customers", customers, CUSTOMERS), ("accounts", accounts, ACCOUNTS),
                               ("account_transactions", transactions, TRANSACTIONS), ("transaction_events", events, EVENTS)):
        spark.createDataFrame(list(rows), schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_reload_keeps_stored_rows_and_adds_new_ones(spark, tmp_path):
    database = f"bank_{uuid.uuid4().hex[:8]}"
    long = "x" * 101
    first = write_bank(spark, tmp_path / "first", [(1, "Ann", None, None, None), (2, long, None, None, None)],
                       [(10, 1, "savings", None, None), (11, 2, "savings", None, None)], [(100, 10, "deposit", None, None)])
    got = {r[:2]: r[2:] for r in spark_rows(ingest.relational_reload(spark, first, database))}
    assert got == {(1, "customers"): (1, 0, 1, 1), (1, "accounts"): (1, 0, 1, 1), (1, "transactions"): (1, 0, 0, 1),
                   (2, "customers"): (0, 1, 1, 1), (2, "accounts"): (0, 1, 1, 1), (2, "transactions"): (0, 1, 0, 1)}
    # The source has changed since: Ann's name, a shorter name for 2, an account of a customer stored earlier.
    later = write_bank(spark, tmp_path / "later", [(1, "Anna", None, None, None), (2, "Bob", None, None, None)],
                       [(12, 1, "checking", None, None), (13, 77, "savings", None, None)])
    again = {r[:2]: r[2:] for r in spark_rows(ingest.relational_reload(spark, later, database))}
    assert again[1, "customers"] == (1, 1, 0, 2) and again[1, "accounts"] == (1, 0, 1, 2)
    assert again[1, "transactions"] == (0, 0, 0, 1)
    assert {tuple(r) for r in catalog_scan(spark, database, "customers").select("customer_id", "name").collect()} == \
        {(1, "Ann"), (2, "Bob")}
    aside = spark.read.parquet(f"{ingest._database_root(spark, database)}/accounts_rejects")
    assert sorted(map(tuple, aside.select("account_id", "reject_reason").collect())) == \
        [(11, "missing_parent"), (13, "missing_parent")]


def test_refresh_replaces_what_an_earlier_run_left(spark, small_dir, odd_dir, tmp_path):
    places = str(tmp_path / "raw"), str(tmp_path / "analytics"), f"bank_{uuid.uuid4().hex[:8]}"
    jobs.warehouse_refresh(spark, odd_dir, *places).collect()
    assert_same_rows(jobs.warehouse_refresh(spark, small_dir, *places), small_dir, jobs.WAREHOUSE_REFRESH_SQL)
    assert normalized(spark_rows(catalog_scan(spark, places[2], "fact_transactions"))) == \
        normalized(spark_rows(jobs.star_schema_job(spark, small_dir)))
    empty = write_bank(spark, tmp_path / "empty")
    assert {r.row_count for r in jobs.warehouse_refresh(spark, empty, *places).collect()} == {0}
    spark.range(3).select(F.col("id").alias("other")).write.mode("overwrite").parquet(f"{empty}/transaction_events.parquet")
    with pytest.raises(ValueError, match="transaction_id"):
        jobs.warehouse_refresh(spark, empty, *places)


def test_persons_with_one_row_each(spark, tmp_path):
    people = [(3, " Zoë Ö", "Z@x.org", None, "a"), (5, "zoë ö  ", "z@X.org ", "1", None), (4, "Zoë Ö", None, None, None),
              (6, "Zoë Ö", None, None, None), (7, "Zoe O", "z@x.org", None, None)]
    accounts = [(10, 5, "savings", None, None), (11, 3, "savings", None, None), (12, None, None, None, None),
                (13, 99, None, None, None), (14, 7, None, None, None)]
    moves = [(i, 10 + i, "deposit", Decimal(i + 1), None) for i in range(5)]
    bank, out = write_bank(spark, tmp_path / "bank", people, accounts, moves, [(0, "atm", None, None, 0.5)] * 2), str(tmp_path / "out")
    got = sorted(spark_rows(jobs.merge_customers(spark, bank, out)))
    assert got == [(3, 3, 2), (4, 4, 1), (5, 3, 2), (6, 6, 1), (7, 7, 1)]
    dim = spark.read.parquet(f"{out}/dim_customers")
    assert sorted(r.customer_key for r in dim.collect()) == [3, 4, 6, 7]
    fact = spark.read.parquet(f"{out}/fact_transactions").select("transaction_id", "customer_key")
    assert sorted(map(tuple, fact.collect()), key=repr) == [(0, 3), (0, 3), (1, 3), (2, None), (3, 99), (4, 7)]


@pytest.mark.parametrize("query, sql", [(jobs.merge_customers, jobs.MERGE_CUSTOMERS_SQL),
                                        (ingest.relational_reload, ingest.RELATIONAL_RELOAD_SQL)])
def test_given_tables(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)


def test_merging_loses_no_amount(spark, odd_dir, tmp_path):
    jobs.merge_customers(spark, odd_dir, str(tmp_path))
    sums = [t.agg(F.count("*"), F.sum("amount")).first() for t in
            (spark.read.parquet(f"{tmp_path}/fact_transactions"), jobs.star_schema_job(spark, odd_dir))]
    assert sums[0] == sums[1]
