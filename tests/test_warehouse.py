"""Star schema and reports against SQL over the raw tables, at two scales and on odd data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import warehouse as w

from conftest import assert_same_rows, normalized, duck_rows, spark_rows

CASES = [
    (w.dim_customers, w.DIM_CUSTOMERS_SQL),
    (w.dim_accounts, w.DIM_ACCOUNTS_SQL),
    (w.dim_dates, w.DIM_DATES_SQL),
    (w.fact_transactions, w.FACT_TRANSACTIONS_SQL),
    (w.customer_totals, w.CUSTOMER_TOTALS_SQL),
    (w.customer_key_totals, w.CUSTOMER_KEY_TOTALS_SQL),
    (w.customer_monthly_totals, w.CUSTOMER_MONTHLY_TOTALS_SQL),
    (w.daily_totals, w.DAILY_TOTALS_SQL),
    (w.monthly_totals, w.MONTHLY_TOTALS_SQL),
    (w.yearly_totals, w.YEARLY_TOTALS_SQL),
    (w.totals_by_transaction_type, w.TOTALS_BY_TRANSACTION_TYPE_SQL),
    (w.totals_by_device_type, w.TOTALS_BY_DEVICE_TYPE_SQL),
    (w.account_type_totals, w.ACCOUNT_TYPE_TOTALS_SQL),
    (w.account_totals, w.ACCOUNT_TOTALS_SQL),
    (w.top_fraud_transactions, w.TOP_FRAUD_TRANSACTIONS_SQL),
    (w.fact_with_dimensions, w.FACT_WITH_DIMENSIONS_SQL),
    (w.fact_reconciliation, w.FACT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, query, sql, scale):
    from conftest import sf_dir
    d = sf_dir(scale)
    assert_same_rows(query(spark, d), d, sql)


def test_customer_totals_order(spark, odd_dir):
    rows = w.customer_totals(spark, odd_dir).collect()
    totals = [r.total_transaction_amount for r in rows]
    present = [t for t in totals if t is not None]
    assert present == sorted(present, reverse=True)
    assert totals[:len(present)] == present  # null totals come last


def test_fact_schema(spark, small_dir):
    fact = w.fact_transactions(spark, small_dir)
    assert [f.name for f in fact.schema.fields] == [
        "transaction_id", "date_key", "account_key", "customer_key", "amount",
        "transaction_type", "device_type", "fraud_score"]
    assert fact.schema["amount"].dataType.simpleString() == "decimal(12,2)"
    assert fact.schema["date_key"].dataType.simpleString() == "int"


def test_preview_rows_come_from_table(spark, odd_dir):
    preview = w.preview_dim_customers(spark, odd_dir)
    rows = spark_rows(preview)
    assert len(rows) == 10 and len(set(r[0] for r in rows)) == 10
    full = set(normalized(spark_rows(w.dim_customers(spark, odd_dir))))
    assert set(normalized(rows)) <= full
    facts = spark_rows(w.preview_fact_transactions(spark, odd_dir))
    assert len(facts) == 10


def test_plans_have_no_python_or_cartesian(spark, small_dir):
    for query, _ in CASES:
        plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan, query.__name__


def test_sum_conserved_when_keys_clean(spark, small_dir):
    fact = w.fact_transactions(spark, small_dir)
    d = duck_rows(small_dir, "SELECT COUNT(*) FROM (" + w.FACT_TRANSACTIONS_SQL + ")")[0][0]
    assert fact.count() == d
    date_keys = w.dim_dates(spark, small_dir).select("date_key")
    missing = fact.where(F.col("date_key").isNotNull()).join(date_keys, "date_key", "left_anti")
    assert missing.count() == 0


def test_customer_fraud_exposure(spark, odd_dir):
    assert_same_rows(w.customer_fraud_exposure(spark, odd_dir), odd_dir, w.CUSTOMER_FRAUD_EXPOSURE_SQL)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_fact_preview_rows_are_fact_rows(spark, scale):
    from collections import Counter
    from conftest import sf_dir
    d = sf_dir(scale)
    preview = Counter(normalized(spark_rows(w.preview_fact_transactions(spark, d))))
    full = Counter(normalized(spark_rows(w.fact_transactions(spark, d))))
    assert sum(preview.values()) == 10
    assert all(full[row] >= k for row, k in preview.items())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_amount_conserved_per_transaction(spark, scale):
    from conftest import sf_dir
    d = sf_dir(scale)
    fact = w.fact_transactions(spark, d).dropDuplicates(["transaction_id"])
    got = fact.agg(F.sum("amount")).first()[0]
    want = duck_rows(d, "SELECT SUM(t.amount) FROM account_transactions t "
                        "WHERE t.account_id IN (SELECT account_id FROM accounts)")[0][0]
    assert got == want


def test_scans_are_pruned_and_filtered(spark, small_dir):
    plan = w.customer_totals(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    schemas = {s.split("ReadSchema: ")[1] for s in scans}
    # events: only the join key; transactions: key, account and amount; customers: key, name, email
    assert "struct<transaction_id:bigint>" in schemas
    assert any(s.startswith("struct<transaction_id:bigint,account_id:bigint,amount:decimal(12,2)>") for s in schemas)
    assert any(s.startswith("struct<customer_id:bigint,name:string,email:string>") for s in schemas)
    assert all("address" not in s and "ip_address" not in s and "geolocation" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(account_id)" in plan


def test_fact_with_hot_accounts_split(spark, odd_dir):
    from ledgerflow.operators import star
    from ledgerflow.sources.tables import RawTables
    raw = RawTables(spark, odd_dir)
    # a low threshold sends the busiest accounts (one holds about a tenth of all rows) down the broadcast path
    fact = star.fact_transactions(raw.transactions, raw.accounts, raw.events)
    assert_same_rows(fact, odd_dir, w.FACT_TRANSACTIONS_SQL)
