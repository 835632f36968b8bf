"""The payment store over time: deliveries, history, cleanup, its star schema; and erasing customers."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import duckdb
import payment_rules as R
import pytest
from conftest import assert_same_rows, normalized, spark_rows
from pyspark.sql import functions as F

from ledgerflow.operators import payments
from ledgerflow.plans import payments as plans
from ledgerflow.plans import privacy, stream
from ledgerflow.sinks.keyed import KeyedPaymentTable


def write_messages(spark, folder, bodies):
    """A queue of made-up messages: (seq, body as object or text)."""
    rows = [(seq, body if isinstance(body, str) else json.dumps(body)) for seq, body in bodies]
    messages = spark.createDataFrame(rows, "seq long, body string")
    messages.select("seq", F.lit("2025-11-01 00:00:00").cast("timestamp_ntz").alias("enqueued_at"), "body") \
        .write.parquet(f"{folder}/payment_messages.parquet")
    return str(folder)


def payment(key, amount=1, **more):
    return {"transaction_id": key, "amount": amount, **more}


def test_counts_of_each_batch(spark, odd_dir, tmp_path):
    messages = duckdb.connect().execute(f"select seq, body from '{odd_dir}/payment_messages.parquet' order by seq").fetchall()
    want = []
    for at in range(0, len(messages), 10):
        part = messages[at:at + 10]
        reasons = Counter(R.decode(body)[0] for _, body in part)
        want.append((at // 10 + 1, part[0][0], part[-1][0], len(part), reasons[None], *[reasons[r] for r in payments.REJECT_REASONS]))
    assert sorted(spark_rows(stream.payment_batch_counts(spark, odd_dir))) == want
    one = write_messages(spark, tmp_path / "one", [(i * 7, payment("a")) for i in range(5)])
    assert [r.received for r in stream.payment_batch_counts(spark, one, 2).orderBy("batch_no").collect()] == [2, 2, 1]


def test_an_empty_queue(spark, tmp_path):
    empty = write_messages(spark, tmp_path, [])
    assert stream.payment_batch_counts(spark, empty).count() == 0
    assert {r.outcome: r.messages for r in stream.stream_counts(spark, empty).collect()} == dict.fromkeys(
        ["received", "stored", "items", *payments.REJECT_REASONS], 0)
    assert plans.payment_history(spark, empty).count() == plans.payment_star_job(spark, empty).count() == 0


def test_cleanup_leaves_exactly_the_current_items(spark, odd_dir):
    want = normalized(spark_rows(plans.latest_payment_per_id(spark, odd_dir)))
    assert normalized(spark_rows(stream.payment_log_cleanup(spark, odd_dir))) == want


def test_cleanup_survives_stops_and_replays(spark, tmp_path, monkeypatch):
    from ledgerflow.sinks import keyed

    def items(*bodies):
        return payments.item_log(spark.createDataFrame([(s, json.dumps(b)) for s, b in bodies], "seq long, body string"))

    def current():
        return sorted((r.transaction_id, r.last_seq, r.versions) for r in table.current().collect())

    table = KeyedPaymentTable(spark, str(tmp_path))
    table.write_batch(items((1, payment("a")), (2, payment("b"))), 0)
    table.write_batch(items((3, payment("a"))), 1)
    before = current()
    assert table.remove_replaced() == 0  # nothing is compacted yet
    table.compact()
    removed = []

    def stop_after_one(session, path):
        if removed:
            raise RuntimeError("stopped")
        removed.append(path)
        remove(session, path)

    remove = keyed.remove_folder
    monkeypatch.setattr(keyed, "remove_folder", stop_after_one)
    with pytest.raises(RuntimeError):
        table.remove_replaced()
    assert current() == before
    monkeypatch.setattr(keyed, "remove_folder", remove)
    table.remove_replaced()
    assert table.remove_replaced() == 0 and current() == before and table.log() is None
    table.write_batch(items((3, payment("a"))), 1)  # a replay must not bring its batch back
    assert table.log() is None and current() == before
    table.write_batch(items((4, payment("b"))), 2)
    assert current() == [("a", 3, 2), ("b", 4, 2)] and table.stored_rows().count() == 3
    table.compact()
    table.remove_replaced()
    assert current() == [("a", 3, 2), ("b", 4, 2)] and table.stored_rows().count() == 2
    other = KeyedPaymentTable(spark, str(tmp_path))
    assert other.remove_replaced() == 0  # it wrote none of them


def test_history_of_hand_made_items(spark, tmp_path):
    bodies = [payment("x", 1), payment("x", 1.0, note="other"), payment("y", 5), payment("x", 2), payment("x", 1), "bad",
              payment("x", 1), payment("x", 1, currency="EUR")]
    queue = write_messages(spark, tmp_path, enumerate(bodies, 1))
    for ranges in (None, 1, 4):
        got = sorted(tuple(r)[:5] + (r.amount,) for r in plans.payment_history(spark, queue, ranges).collect())
        assert got == [("x", 1, 1, 4, 2, 1), ("x", 2, 4, 5, 1, 2), ("x", 3, 5, 8, 2, 1), ("x", 4, 8, None, 1, 1),
                       ("y", 1, 3, None, 1, 5)]


def test_history_ends_with_the_current_items(spark, odd_dir):
    history = plans.payment_history(spark, odd_dir)
    content = ["transaction_id", *plans.CURRENT_ITEM_COLUMNS[3:]]
    latest = plans.latest_payment_per_id(spark, odd_dir)
    assert normalized(spark_rows(history.where("to_seq IS NULL").select(content))) == normalized(spark_rows(latest.select(content)))
    sums = history.groupBy("transaction_id").agg(F.sum("deliveries").alias("n"), F.max("version_no").alias("last"),
                                                 F.count("*").alias("rows"))
    assert sums.join(latest, "transaction_id").where("n <> versions OR last <> rows").count() == 0


def test_payment_star(spark, odd_dir, tmp_path):
    got = plans.payment_star_job(spark, odd_dir, str(tmp_path))
    columns = ["transaction_id", "user_id", "merchant", "currency", "amount", "transaction_category"]
    latest = plans.latest_payment_per_id(spark, odd_dir)
    assert normalized(spark_rows(got.select(columns))) == normalized(spark_rows(latest.select(columns)))
    for key, text in (("payer_key", "user_id"), ("merchant_key", "merchant")):
        pairs = got.select(key, text).distinct().collect()
        assert len(pairs) == len({p[0] for p in pairs}) == len({p[1] for p in pairs})
    dates = defaultdict(int)
    for r in latest.collect():
        time = R.event_time(r.transaction_timestamp_utc)
        dates[time and int(time.strftime("%Y%m%d"))] += 1
    assert dict(got.groupBy("date_key").count().collect()) == dates
    known = spark.read.parquet(f"{tmp_path}/dim_payment_dates")
    assert sorted(r.date_key for r in known.collect()) == sorted(d for d in dates if d)


def test_erased_values_are_in_no_file(spark, odd_dir, tmp_path):
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 10**12, None)], "customer_id long")
    for _ in range(2):
        privacy.erase_customers(spark, odd_dir, ids, str(tmp_path))
    privacy.erase_personal_data(spark, ids, *[f"{tmp_path}/{t}" for t in ("customers", "dim_customers", "token_vault")])
    source = {r.customer_id: r for r in spark.read.parquet(f"{odd_dir}/customers.parquet").collect()}
    for r in spark.read.parquet(f"{tmp_path}/dim_customers").collect():
        s = source.pop(r.customer_key)
        assert tuple(r)[1:] == ((None,) * 4 if r.customer_key <= 3 else (s.name, s.email, s.address, s.phone))
    assert not source
    for column in ("name", "email", "address", "phone"):
        held = f"SELECT {column} FROM read_parquet('{odd_dir}/customers.parquet') WHERE {column} IS NOT NULL AND customer_id"
        gone = set(duckdb.sql(f"{held} <= 3").fetchall()) - set(duckdb.sql(f"{held} > 3").fetchall())
        left = [duckdb.sql(f"SELECT {column} FROM read_parquet('{tmp_path}/{t}/*.parquet')").fetchall()
                for t in ("customers", "dim_customers")]
        vault = set(duckdb.sql(f"SELECT value FROM read_parquet('{tmp_path}/token_vault/*.parquet') "
                               f"WHERE column_name = '{column}'").fetchall())
        assert gone and not gone & set(left[0]) and not gone & set(left[1])
        assert vault == set(duckdb.sql(f"{held} > 3").fetchall())


def test_erase_customers_without_accounts(spark, odd_dir):
    assert_same_rows(privacy.erase_customers(spark, odd_dir), odd_dir, privacy.ERASE_CUSTOMERS_SQL)
