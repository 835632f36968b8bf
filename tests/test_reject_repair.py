"""Repair of messages rejected for an amount in quotes."""

from __future__ import annotations

import json

import duckdb
import payment_rules as R
from conftest import normalized, spark_rows
from test_payment_store import payment, write_messages

from ledgerflow.plans import payments as plans
from ledgerflow.plans import stream
from ledgerflow.sinks.keyed import KeyedPaymentTable
from ledgerflow.streaming import payment_job

# Made up for the test: (body, the same body with its amount as a number, or None if it can't be repaired).
BODIES = [
    (payment("a", "600.5"), payment("a", 600.5)), (payment("a", 7), None),
    (payment("b", 1), None), (payment("b", "-1e3", note="kept"), payment("b", -1e3, note="kept")),
    (payment("c", "12,50"), None), (payment("d", " 12"), None), (payment("e", "012"), None), (payment("f", "NaN"), None),
    (payment("g", ""), None), (payment("h", "12\n"), None), (payment("i", ["1"]), None), (payment("", "1"), None),
    (payment("j", "0"), payment("j", 0)), ('{"amount": "1"', None), (payment("k", "1."), None),
]


def test_repaired_messages_take_their_place(spark, tmp_path):
    given = write_messages(spark, tmp_path / "given", enumerate(body for body, _ in BODIES))
    fixed = write_messages(spark, tmp_path / "fixed", enumerate(good or body for body, good in BODIES))
    got = stream.payment_reject_recovery(spark, given)
    assert {r.transaction_id: r.repaired for r in got.collect()} == {"a": False, "b": True, "j": True}
    assert normalized(spark_rows(got.drop("repaired"))) == normalized(spark_rows(plans.latest_payment_per_id(spark, fixed)))


def test_rejects_keep_what_was_not_repaired_and_a_second_run_changes_nothing(spark, tmp_path):
    messages = spark.read.parquet(write_messages(spark, tmp_path / "in", enumerate(b for b, _ in BODIES)) + "/payment_messages.parquet")
    table = KeyedPaymentTable(spark, str(tmp_path / "table"))
    job = payment_job.PaymentStreamJob(table)
    job.process_batch(messages, 0)
    before = {r.seq for r in table.rejects().collect()}
    repaired = {seq for seq, (_, good) in enumerate(BODIES) if good}
    first = None
    for step in (lambda: None, lambda: job.process_batch(messages, 0), table.compact):  # a replay and a compaction, too
        payment_job.repair_rejects(table)
        step()
        assert {r.seq for r in table.rejects().collect()} == before - repaired
        now = normalized(spark_rows(table.current().drop("processed_at_utc", "payload")))
        first = first or now
        assert now == first
    assert '"amount":-1000' in table.current().where("transaction_id = 'b'").first().payload.replace(".0", "")


def test_all_messages_of_a_queue(spark, odd_dir, tmp_path):
    rows = duckdb.connect().execute(f"select seq, body from '{odd_dir}/payment_messages.parquet'").fetchall()

    def repair(body):
        if R.decode(body)[0] != "bad_amount":
            return body
        message = json.loads(body)
        try:
            number = json.loads(message["amount"]) if message["amount"].strip() == message["amount"] else None
        except (ValueError, AttributeError):
            return body
        return json.dumps(message | {"amount": number}) if type(number) in (int, float) and number == number else body

    fixed = write_messages(spark, tmp_path, [(seq, repair(body)) for seq, body in rows])
    got = stream.payment_reject_recovery(spark, odd_dir).drop("repaired")
    assert normalized(spark_rows(got)) == normalized(spark_rows(plans.latest_payment_per_id(spark, fixed)))
