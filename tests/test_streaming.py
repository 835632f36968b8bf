"""The stream job equals the batch view, survives restarts, and keeps running totals exact."""

from __future__ import annotations

import json
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import normalized, spark_rows
from ledgerflow.plans import payments as batch
from ledgerflow.plans import stream
from ledgerflow.sinks.keyed import KeyedPaymentTable
from ledgerflow.streaming import running_totals

COMPARED = ["transaction_id", "user_id", "amount", "currency", "merchant", "transaction_timestamp_utc",
            "transaction_category", "last_seq"]


def _without_stamp(payload: str):
    obj = json.loads(payload)
    obj.pop("processed_at_utc", None)
    return json.dumps(obj, sort_keys=True)


@pytest.fixture(scope="module")
def expected(spark, odd_dir):
    cur = batch.current_items(spark, odd_dir, payload=True)
    return {r.transaction_id: (tuple(r[c] for c in COMPARED), _without_stamp(r.payload))
            for r in cur.collect()}


def test_stream_equals_batch(spark, odd_dir, expected):
    got = stream.payment_stream_job(spark, odd_dir)
    assert got.columns == ["transaction_id", "user_id", "amount", "currency", "merchant",
                           "transaction_timestamp_utc", "transaction_category", "processed_at_utc",
                           "last_seq", "payload"]
    rows = {r.transaction_id: (tuple(r[c] for c in COMPARED), _without_stamp(r.payload)) for r in got.collect()}
    assert rows == expected
    stamps = got.select("processed_at_utc").where(F.col("processed_at_utc").isNull()).count()
    assert stamps == 0


def test_restart_equals_uninterrupted(spark, odd_dir, expected):
    got = stream.payment_stream_restart(spark, odd_dir)
    rows = {r.transaction_id: (tuple(r[c] for c in COMPARED), _without_stamp(r.payload)) for r in got.collect()}
    assert rows == expected


def test_restart_rejects_once(spark, odd_dir):
    run = stream._Run(spark, stream._messages(spark, odd_dir), "restart_rejects")
    job = stream.payment_job.PaymentStreamJob(run.table)
    calls = {"n": 0}

    def stop_after_first(batch_df, batch_id):
        calls["n"] += 1
        job.process_batch(batch_df, batch_id)
        if calls["n"] == 1:
            raise stream.Interrupted("stop")

    try:
        run.run(stop_after_first)
    except Exception:
        pass
    run.run()
    rej = run.table.rejects()
    assert rej.count() == rej.select("seq").distinct().count()
    want = {r.seq for r in batch.payment_rejects(spark, odd_dir).collect()}
    assert {r.seq for r in rej.select("seq").collect()} == want
    counts = run.table.counts().groupBy("outcome").agg(F.sum("messages").alias("n"))
    totals = {r.outcome: r.n for r in counts.collect()}
    assert totals["received"] == spark.read.parquet(f"{odd_dir}/payment_messages.parquet").count()
    assert totals["received"] == totals["stored"] + sum(
        totals[k] for k in ("malformed_json", "not_object", "bad_transaction_id", "bad_amount"))


@pytest.mark.parametrize("query,cols", [
    (stream.tier_counts_stream, ["transaction_category"]),
    (stream.user_payment_totals_stream, ["user_id"]),
    (stream.merchant_totals_stream, ["merchant", "currency"]),
])
def test_running_totals_equal_batch(spark, odd_dir, query, cols):
    cur = batch.current_items(spark, odd_dir, payload=True)
    want = cur.groupBy(*cols).agg(F.count(F.lit(1)).alias("items"),
                                  F.sum("amount").cast("decimal(38,18)").alias("total_amount"))
    got = query(spark, odd_dir)
    assert got.columns == [*cols, "items", "total_amount"]
    assert normalized(spark_rows(got)) == normalized(spark_rows(want))


def test_batch_schedule(spark, odd_dir):
    sched = stream.payment_batch_schedule(spark, odd_dir)
    rows = sched.collect()
    total = spark.read.parquet(f"{odd_dir}/payment_messages.parquet").count()
    assert sum(r.received for r in rows) == total
    assert all(r.received <= 10 for r in rows)
    assert all((r.last_enqueued_at - r.first_enqueued_at).total_seconds() < 5 for r in rows)


def test_batches_after_compaction_apply_on_top(spark, odd_dir, tmp_path):
    from ledgerflow.operators import payments
    from ledgerflow.sinks.keyed import KeyedPaymentTable
    msgs = spark.read.parquet(f"{odd_dir}/payment_messages.parquet")
    middle = msgs.approxQuantile("seq", [0.5], 0.0)[0]
    table = KeyedPaymentTable(spark, str(tmp_path / "keyed"))
    table.write_batch(payments.item_log(msgs.where(F.col("seq") <= middle)), 0)
    table.compact()
    table.write_batch(payments.item_log(msgs.where(F.col("seq") > middle)), 1)
    table.write_batch(payments.item_log(msgs.where(F.col("seq") > middle)), 1)  # a replayed batch
    got = {r.transaction_id: (r.last_seq, r.versions, r.transaction_category) for r in table.current().collect()}
    want = {r.transaction_id: (r.last_seq, r.versions, r.transaction_category)
            for r in batch.current_items(spark, odd_dir, payload=True).collect()}
    assert got == want
    table.compact()
    again = {r.transaction_id: (r.last_seq, r.versions, r.transaction_category) for r in table.current().collect()}
    assert again == want


def test_tier_counts_equal_batch_at_larger_scale(spark, mid_dir):
    cur = batch.current_items(spark, mid_dir, payload=True)
    want = cur.groupBy("transaction_category").agg(F.count(F.lit(1)).alias("items"),
                                                   F.sum("amount").cast("decimal(38,18)").alias("total_amount"))
    got = stream.tier_counts_stream(spark, mid_dir)
    assert normalized(spark_rows(got)) == normalized(spark_rows(want))


def test_restart_equals_uninterrupted_at_larger_scale(spark, mid_dir):
    cur = batch.current_items(spark, mid_dir, payload=True)
    want = {r.transaction_id: (tuple(r[c] for c in COMPARED), _without_stamp(r.payload)) for r in cur.collect()}
    got = stream.payment_stream_restart(spark, mid_dir)
    rows = {r.transaction_id: (tuple(r[c] for c in COMPARED), _without_stamp(r.payload)) for r in got.collect()}
    assert rows == want


def test_one_call_replaces_items_of_many_ids():
    state = SimpleNamespace(exists=False, get=None)

    def update(value):
        state.exists, state.get = True, value

    state.update = update
    deltas = running_totals._delta_fn(["user_id"])

    def arrive(*rows):
        items = pd.DataFrame(rows, columns=["seq", "transaction_id", "amount", "user_id"])
        out = pd.concat(list(deltas((0,), iter([items]), state)))
        return sorted(out.itertuples(index=False, name=None), key=str)

    assert arrive((1, "a", "5", "u"), (2, "b", "7", "u"), (3, "a", "6", "v")) == [("u", 1, "7"), ("v", 1, "6")]
    assert arrive((4, "b", "8", "w"), (3, "a", "6", "v"), (1, "a", "5", "u")) == [("u", -1, "7"), ("w", 1, "8")]


def test_restart_drill_takes_few_micro_batches(spark, mid_dir, monkeypatch):
    tables = []

    def result(table):
        tables.append(table)
        return table.current()

    monkeypatch.setattr(stream.payment_job, "keyed_result", result)
    stream.payment_stream_restart(spark, mid_dir)
    assert tables[0].counts().select("batch_id").distinct().count() == 4


def test_totals_take_a_long_waiting_log_in_one_micro_batch(spark, tmp_path, monkeypatch):
    table = KeyedPaymentTable(spark, str(tmp_path / "table"))
    items = spark.range(400).select(
        F.col("id").alias("seq"), F.concat(F.lit("t"), F.col("id") % 300).alias("transaction_id"),
        F.concat(F.lit("u"), (F.col("id") / 100).cast("int")).alias("user_id"), F.lit(2).cast("decimal(38,18)").alias("amount"))
    table.write_batch(items.repartition(200), 0)
    monkeypatch.setattr(stream, "_messages", lambda *_: None)
    monkeypatch.setattr(stream, "_processed", lambda *_: SimpleNamespace(root=str(tmp_path), table=table))
    got = stream.user_payment_totals_stream(spark, "")
    # Items 300 to 399 replace the first hundred, which were all of u0.
    assert {(r.user_id, r.items, int(r.total_amount)) for r in got.collect()} == {("u1", 100, 200), ("u2", 100, 200), ("u3", 100, 200)}
    assert len(list((tmp_path / "totals_user_id").glob("batch_id=*"))) == 1


def test_a_long_queue_takes_few_micro_batches(spark):
    messages = spark.range(500_000).select(F.col("id").alias("seq"), F.lit("{}").alias("body"))
    run = stream._Run(spark, messages, "long_queue")
    assert len(spark.read.parquet(run.queue).inputFiles()) == 2 * stream.BATCH_FILES
