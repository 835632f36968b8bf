"""Quality checks, privacy steps, loaders and whole jobs."""

from __future__ import annotations

import csv
import glob
import hashlib
import os
import uuid
import re

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_rows, normalized, spark_rows
from ledgerflow.plans import ingest, jobs, privacy, quality
from ledgerflow.plans import warehouse as w

SQL_CASES = [
    (quality.source_key_check, quality.SOURCE_KEY_CHECK_SQL),
    (quality.event_match_summary, quality.EVENT_MATCH_SUMMARY_SQL),
    (quality.orphan_accounts, quality.ORPHAN_ACCOUNTS_SQL),
    (quality.orphan_transactions, quality.ORPHAN_TRANSACTIONS_SQL),
    (quality.unmatched_events, quality.UNMATCHED_EVENTS_SQL),
    (quality.ddl_violations, quality.DDL_VIOLATIONS_SQL),
    (quality.fact_grain_check, quality.FACT_GRAIN_CHECK_SQL),
    (quality.truncate_phones, quality.TRUNCATE_PHONES_SQL),
    (quality.quality_summary, quality.QUALITY_SUMMARY_SQL),
    (privacy.pii_hash_customers, privacy.PII_HASH_CUSTOMERS_SQL),
    (privacy.pii_token_vault, privacy.PII_TOKEN_VAULT_SQL),
    (privacy.pii_tokenize_customers, privacy.PII_TOKENIZE_CUSTOMERS_SQL),
    (privacy.pii_detokenize, privacy.PII_DETOKENIZE_SQL),
    (ingest.flatten_events, ingest.FLATTEN_EVENTS_SQL),
    (ingest.prefixed_account_ids, ingest.PREFIXED_ACCOUNT_IDS_SQL),
    (ingest.assign_serial_keys, ingest.ASSIGN_SERIAL_KEYS_SQL),
    (ingest.read_events, ingest.READ_TRANSACTION_EVENTS_SQL),
    (ingest.events_json_roundtrip, ingest.EVENTS_JSON_ROUNDTRIP_SQL),
    (jobs.star_schema_job, w.FACT_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql_on_odd_data(spark, query, sql, odd_dir):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)


def test_quality_summary_has_all_checks(spark, odd_dir):
    rows = quality.quality_summary(spark, odd_dir).collect()
    assert len(rows) == 21 and len({(r.check_name, r.table_name) for r in rows}) == 21


def test_mask_laws(spark):
    # made-up personal values for the test, in several scripts
    values = [("Ann Lee",), ("ÉLODIE ß",), ("李小龍 42",), ("a@b.example\nLine 2",), (None,), ("Ǆemal 𝐀𝑏 ٣",)]
    df = spark.createDataFrame(values, "v string")
    from ledgerflow.functions.privacy import pii_mask
    got = [r[0] for r in df.select(pii_mask(F.col("v"))).collect()]
    assert got[0] == "Xxx Xxx"
    assert got[1] == "XXXXXX x"
    assert got[2] == "xxx nn"
    assert got[3] == "x@x.xxxxxxx\nXxxx n"
    assert got[4] is None
    for (v,), g in zip(values, got):
        if v is not None:
            assert len(g) == len(v)


def test_mask_customers_written(spark, odd_dir):
    masked = spark_rows(privacy.pii_mask_customers(spark, odd_dir))
    clear = {r[0]: r for r in spark_rows(w.dim_customers(spark, odd_dir))}
    assert len(masked) == len(clear)
    for row in masked:
        for m, c in zip(row[1:], clear[row[0]][1:]):
            assert (m is None) == (c is None)
            if c is not None:
                assert len(m) == len(c) and re.fullmatch(r"[Xxn\W_]*", m.replace(" ", ""), re.S) is not None


def test_hash_groups_like_clear(spark, odd_dir):
    raw = spark.read.parquet(os.path.join(odd_dir, "customers.parquet"))
    clear_groups = raw.groupBy("name", "email").count().count()
    hashed = privacy.pii_hash_customers(spark, odd_dir, salt="pepper")
    assert hashed.groupBy("name", "email").count().count() == clear_groups
    first = raw.where(F.col("name").isNotNull()).orderBy("customer_id").first()
    h = hashed.where(F.col("customer_key") == first.customer_id).first()
    assert h.name == hashlib.sha256(("pepper" + first.name).encode()).hexdigest()


def test_private_job_has_no_clear_values(spark, odd_dir, tmp_path):
    out = str(tmp_path / "star")
    dim = jobs.private_star_schema_job(spark, odd_dir, out_dir=out, salt="s")
    assert dim.count() == spark.read.parquet(os.path.join(odd_dir, "customers.parquet")).count()
    emails = [r.email for r in spark.read.parquet(os.path.join(odd_dir, "customers.parquet"))
              .where(F.col("email").isNotNull()).limit(20).collect()]
    written = spark.read.parquet(out + "/dim_customers")
    assert written.where(F.col("email").isin(emails)).count() == 0
    for t in jobs.STAR_TABLES:
        assert os.path.isdir(os.path.join(out, t))


def test_star_job_rerun_identical(spark, small_dir, tmp_path):
    out = str(tmp_path / "star")
    first = normalized(spark_rows(jobs.star_schema_job(spark, small_dir, out_dir=out)))
    dates1 = normalized(spark_rows(spark.read.parquet(out + "/dim_dates")))
    second = normalized(spark_rows(jobs.star_schema_job(spark, small_dir, out_dir=out)))
    assert first == second
    assert normalized(spark_rows(spark.read.parquet(out + "/dim_dates"))) == dates1


def test_register_and_sql(spark, small_dir):
    counts = {r.table_name: r.row_count for r in jobs.register_star_tables(spark, small_dir).collect()}
    assert counts["fact_transactions"] == len(duck_rows(small_dir, w.FACT_TRANSACTIONS_SQL))
    assert counts["dim_dates"] == len(duck_rows(small_dir, w.DIM_DATES_SQL))
    volume = jobs.warehouse_sql(spark, small_dir)
    known_dates = f"SELECT SUM(amount) FROM ({w.FACT_TRANSACTIONS_SQL}) WHERE date_key IS NOT NULL"
    assert volume.selectExpr("sum(volume)").first()[0] == duck_rows(small_dir, known_dates)[0][0]


def test_warehouse_sql_keeps_braces(spark, small_dir):
    found = jobs.warehouse_sql(spark, small_dir,
                               "SELECT count_if(CAST(date_key AS STRING) RLIKE '^[0-9]{8}$') FROM {db}.dim_dates")
    assert found.first()[0] > 0


def test_customer_totals_export_file(spark, odd_dir):
    df = jobs.customer_totals_export(spark, odd_dir)
    want = duck_rows(odd_dir, w.CUSTOMER_TOTALS_SQL)
    got = spark_rows(df)
    assert normalized(got) == normalized([(n, e, None if t is None else f"{t:.2f}") for n, e, t in want])
    parts = sorted(glob.glob(spark.sparkContext.getCheckpointDir().replace("file:", "")
                             + "/ledgerflow/customer_totals_export-*/part-*"))
    assert parts
    latest_dir = max({os.path.dirname(p) for p in parts}, key=os.path.getmtime)
    lines = []
    for p in sorted(glob.glob(latest_dir + "/part-*")):
        with open(p, encoding="utf-8", newline="") as fh:
            lines.extend(fh.read().splitlines(keepends=False))
    assert lines[0] == "name,email,total_transaction_amount"
    rows = list(csv.reader(lines[1:]))
    totals = [r[2] for r in rows]
    present = [float(t) for t in totals if t != ""]
    assert present == sorted(present, reverse=True)
    assert all(re.fullmatch(r"-?[0-9]+\.[0-9]{2}", t) for t in totals if t)
    assert all(line.startswith('"') or line.startswith(",") for line in lines[1:])


def test_load_raw_zone_counts(spark, odd_dir):
    got = {r.table_name: r.row_count for r in ingest.load_raw_zone(spark, odd_dir).collect()}
    for t in ("customers", "accounts", "account_transactions", "transaction_events"):
        assert got[t] == duck_rows(odd_dir, f"SELECT COUNT(*) FROM {t}")[0][0]


def test_raw_zone_load_replaces_the_last_one(spark, small_dir, odd_dir, tmp_path):
    target = str(tmp_path / "raw")
    ingest.load_raw_zone(spark, odd_dir, target)
    again = {r.table_name: r.row_count for r in ingest.load_raw_zone(spark, small_dir, target).collect()}
    assert again["customers"] == spark.read.parquet(f"{small_dir}/customers.parquet").count()
    none = tmp_path / "none"  # the same tables without accounts
    for t in ("customers", "accounts", "account_transactions", "transaction_events"):
        rows = spark.read.parquet(f"{small_dir}/{t}.parquet")
        (rows.limit(0) if t == "accounts" else rows).write.parquet(f"{none}/{t}.parquet")
    assert {r.table_name: r.row_count for r in ingest.load_raw_zone(spark, str(none), target).collect()}["accounts"] == 0


def test_relational_load_keeps_earlier_rows(spark, small_dir):
    database = f"bank_{uuid.uuid4().hex[:8]}"
    first = {r.table_name: r.inserted for r in ingest.relational_append(spark, small_dir, database).collect()}
    second = {r.table_name: r.inserted for r in ingest.relational_append(spark, small_dir, database).collect()}
    assert first["customers"] > 0 and set(second.values()) == {0}
    assert spark.table(f"{database}.customers").count() == first["customers"]


def test_relational_append(spark, odd_dir):
    res = {r.table_name: (r.inserted, r.rejected) for r in ingest.relational_append(spark, odd_dir).collect()}
    sizes = {"customers": "customers", "accounts": "accounts", "transactions": "account_transactions"}
    for name, src in sizes.items():
        assert sum(res[name]) == duck_rows(odd_dir, f"SELECT COUNT(*) FROM {src}")[0][0]
    ok_customers = duck_rows(odd_dir, "SELECT COUNT(*) FROM customers WHERE coalesce(length(name) <= 100, true) "
                                      "AND coalesce(length(email) <= 100, true) AND coalesce(length(phone) <= 20, true)")
    assert res["customers"][0] == ok_customers[0][0]
    ok_accounts = duck_rows(odd_dir, """
        WITH c AS (SELECT customer_id FROM customers WHERE coalesce(length(name) <= 100, true)
                   AND coalesce(length(email) <= 100, true) AND coalesce(length(phone) <= 20, true))
        SELECT COUNT(*) FROM accounts a WHERE coalesce(length(account_type) <= 50, true)
          AND (a.customer_id IS NULL OR a.customer_id IN (SELECT customer_id FROM c))""")
    assert res["accounts"][0] == ok_accounts[0][0]


def test_publish_messages_parse_back(spark, odd_dir):
    import json
    from decimal import Decimal
    msgs = {r.seq: json.loads(r.body, parse_float=Decimal)
            for r in ingest.publish_transaction_messages(spark, odd_dir).collect()}
    src = duck_rows(odd_dir, 'SELECT transaction_id, account_id, transaction_type, amount, "timestamp" '
                             'FROM account_transactions')
    assert len(msgs) == len(src)
    for tid, acc, typ, amt, ts in src:
        body = msgs[tid]
        assert set(body) == {"transaction_id", "account_id", "transaction_type", "amount", "timestamp"}
        assert body["transaction_id"] == tid and body["account_id"] == acc and body["transaction_type"] == typ
        assert (body["amount"] is None and amt is None) or Decimal(str(body["amount"])) == amt
        if ts is None:
            assert body["timestamp"] is None
        else:
            want = ts.strftime("%Y-%m-%dT%H:%M:%S") + (f".{ts.microsecond:06d}" if ts.microsecond else "")
            assert body["timestamp"] == want


def test_read_events_fails_without_key(spark, tmp_path):
    path = str(tmp_path / "ev")
    spark.createDataFrame([("x", 0.5)], "device_type string, fraud_score double").write.parquet(path)
    from ledgerflow.sources.tables import read_transaction_events
    with pytest.raises(ValueError):
        read_transaction_events(spark, path)


def test_serial_keys_law(spark, odd_dir):
    keys = ingest.assign_serial_keys(spark, odd_dir)
    n = keys.count()
    agg = keys.agg(F.min("serial_key"), F.max("serial_key"), F.count_distinct("serial_key")).first()
    assert tuple(agg) == (1, n, n)


def test_orphans_with_hot_references_split(spark, odd_dir):
    from ledgerflow.operators.quality import orphans
    from ledgerflow.sources.tables import RawTables
    raw = RawTables(spark, odd_dir)
    found = orphans(raw.transactions, raw.accounts, "account_id", "account_id") \
        .select("transaction_id", "account_id")
    assert_same_rows(found, odd_dir, quality.ORPHAN_TRANSACTIONS_SQL)
