"""Payment operators against the plain-Python rules, on the message tables and hand-made cases."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

import payment_rules as R
from conftest import sf_dir
from ledgerflow.functions import messages as m
from ledgerflow.operators import payments
from ledgerflow.plans import payments as plans
from ledgerflow.plans import stream

# Hand-made messages covering the boundaries of every rule (made up for the test).
EDGE = [
    (1, '{"transaction_id":"a","amount":500}', "standard_value"),
    (2, '{"transaction_id":"b","amount":500.001}', "medium_value"),
    (3, '{"transaction_id":"c","amount":10000.00}', "medium_value"),
    (4, '{"transaction_id":"d","amount":10000.01}', "high_value"),
    (5, '{"transaction_id":"e","amount":-5}', "standard_value"),
    (6, '{"transaction_id":"f"}', "standard_value"),
    (7, '{"transaction_id":"g","amount":true}', "standard_value"),
    (8, '{"transaction_id":"h","amount":1e3,"currency":"EUR"}', "medium_value"),
    (9, '{"transaction_id":"i","amount":500.00000000000001}', "standard_value"),
    (10, '{"transaction_id":"j","amount":1,"transaction_category":"x","extra":{"fees":[0.1,2]}}', "standard_value"),
    (11, '{"transaction_id":"k","amount":1,"amount":600}', "medium_value"),
    (12, '{"transaction_id":"a","amount":20000}', "high_value"),
    (13, '{"transaction_id":"l","amount":null}', "bad_amount"),
    (14, '{"transaction_id":"m","amount":"12.5"}', "bad_amount"),
    (15, '{"transaction_id":"n","amount":[1]}', "bad_amount"),
    (16, '{"transaction_id":"o","amount":NaN}', "malformed_json"),
    (17, '{"amount":1}', "bad_transaction_id"),
    (18, '{"transaction_id":7,"amount":1}', "bad_transaction_id"),
    (19, '[1,2]', "not_object"),
    (20, 'null', "not_object"),
    (21, '{"transaction_id":"p"', "malformed_json"),
    (22, '{"transaction_id":"q","amount":1} trailing', "malformed_json"),
    (23, '  {"transaction_id":"r","amount":2}\n', "standard_value"),
    (24, '{"transaction_id":"s","amount":1}{"x":1}', "malformed_json"),
    (25, '{"transaction_id":"t","amount":1}]}', "malformed_json"),
    (26, '', "malformed_json"),
    (27, '"text"', "not_object"),
    (28, '5 6', "malformed_json"),
    (29, '{"transaction_id":"","amount":1}', "bad_transaction_id"),
    (30, '{"transaction_id":"u","amount":{"v":1}}', "bad_amount"),
    (31, '{"transaction_id":"w","note":"braces } ] { [ and \\" quotes","amount":501}', "medium_value"),
    (32, '{"transaction_id":"x","amount":Infinity}', "malformed_json"),
    (33, '{"transaction_id":"y","amount":1,}', "malformed_json"),
    (34, '{"transaction_id":"z","amount":false}', "standard_value"),
    (35, '[{"transaction_id":"q"}] x', "malformed_json"),
]


@pytest.fixture(scope="module")
def edge_df(spark):
    rows = [(s, dt.datetime(2025, 11, 1, 0, 0, s), b) for s, b, _ in EDGE]
    return spark.createDataFrame(rows, "seq bigint, enqueued_at timestamp_ntz, body string")


def test_edge_outcomes(edge_df):
    decoded = payments.decode_messages(edge_df)
    reasons = {r.seq: r.reject_reason for r in decoded.select("seq", "reject_reason").collect()}
    cats = {r.seq: r.transaction_category for r in
            payments.tiered(edge_df).select("seq", "transaction_category").collect()}
    for seq, body, want in EDGE:
        got = reasons[seq] if reasons[seq] is not None else cats[seq]
        assert got == want, (seq, body, got)
        # the plain-Python rules agree with the expected outcome
        reason, obj = R.decode(body)
        assert (reason or R.tier(R.tier_value(obj))) == want, (seq, body)


def test_edge_latest_and_payload(spark, edge_df):
    items = payments.item_log(edge_df)
    latest = {r.transaction_id: r for r in payments.latest_by_key(items).collect()}
    assert len(latest) == 14
    assert latest["a"].seq == 12 and latest["a"].versions == 2 and latest["a"].transaction_category == "high_value"
    assert latest["f"].amount is None
    assert latest["i"].amount == Decimal(500)
    assert latest["b"].amount == Decimal("500.001")
    j = json.loads(latest["j"].payload)
    assert j["transaction_category"] == "standard_value" and j["extra"] == {"fees": [0.1, 2]}
    assert "processed_at_utc" in j
    assert json.loads(latest["k"].payload)["amount"] == 600


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejects_and_tiers_match_rules(spark, scale):
    d = sf_dir(scale)
    msgs = duckdb.connect().execute(f"select seq, body from '{d}/payment_messages.parquet'").fetchall()
    want_rej, want_tier, want_doc = {}, {}, {}
    for seq, body in msgs:
        reason, obj = R.decode(body)
        if reason:
            want_rej[seq] = reason
        else:
            v = R.tier_value(obj)
            want_tier[seq] = (obj["transaction_id"], R.tier(v), R.tier_documented(v))
    got_rej = {r.seq: r.reject_reason for r in plans.payment_rejects(spark, d).collect()}
    assert got_rej == want_rej
    got_tier = {r.seq: (r.transaction_id, r.transaction_category) for r in plans.payment_tiers(spark, d).collect()}
    assert got_tier == {k: v[:2] for k, v in want_tier.items()}
    got_doc = {r.seq: r.transaction_category for r in plans.payment_tiers_documented(spark, d).collect()}
    assert got_doc == {k: v[2] for k, v in want_tier.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_and_payload_match_rules(spark, scale):
    d = sf_dir(scale)
    msgs = duckdb.connect().execute(f"select seq, enqueued_at, body from '{d}/payment_messages.parquet'").fetchall()
    want, want_payload = {}, {}
    for seq, enq, body in msgs:
        reason, obj = R.decode(body)
        if reason:
            continue
        ts = R.text(obj, "transaction_timestamp_utc")
        want[seq] = (enq, R.text(obj, "transaction_id"), R.text(obj, "user_id"), R.exact_amount(obj.get("amount")),
                     R.text(obj, "currency"), R.text(obj, "merchant"), ts, R.event_time(ts))
        expected = {k: v for k, v in obj.items() if k != "processed_at_utc"}
        expected["transaction_category"] = R.tier(R.tier_value(obj))
        want_payload[seq] = R._canon(R.round_floats(expected))
    got = {r.seq: tuple(r)[1:] for r in plans.parse_payment_messages(spark, d).collect()}
    assert got.keys() == want.keys()
    for seq in want:
        g, w = got[seq], want[seq]
        assert g[:3] == w[:3] and g[4:] == w[4:], seq
        assert (g[3] is None and w[3] is None) or g[3] == w[3], (seq, g[3], w[3])
    payloads = {r.seq: R.as_value(r.payload) for r in plans.stored_payload_exact(spark, d).collect()}
    assert payloads == want_payload


def test_latest_per_id_matches_rules(spark, odd_dir):
    msgs = duckdb.connect().execute(f"select seq, body from '{odd_dir}/payment_messages.parquet'").fetchall()
    best, counts = {}, {}
    for seq, body in msgs:
        reason, obj = R.decode(body)
        if reason:
            continue
        tid = obj["transaction_id"]
        counts[tid] = counts.get(tid, 0) + 1
        if tid not in best or seq > best[tid][0]:
            best[tid] = (seq, R.tier(R.tier_value(obj)), R.exact_amount(obj.get("amount")))
    got = {r.transaction_id: (r.last_seq, r.transaction_category, r.amount, r.versions)
           for r in plans.latest_payment_per_id(spark, odd_dir).collect()}
    assert got == {k: (*v, counts[k]) for k, v in best.items()}
    compacted = {r.transaction_id: (r.last_seq, r.transaction_category, r.amount, r.versions)
                 for r in stream.compact_payment_log(spark, odd_dir).collect()}
    assert compacted == got


def test_counts_duplicates_rounding(spark, odd_dir):
    msgs = duckdb.connect().execute(f"select seq, body from '{odd_dir}/payment_messages.parquet'").fetchall()
    counts = {k: 0 for k in ("received", "stored", "items", *payments.REJECT_REASONS)}
    ids, groups, rounded = set(), {}, {}
    for seq, body in msgs:
        counts["received"] += 1
        reason, obj = R.decode(body)
        if reason:
            counts[reason] += 1
            continue
        counts["stored"] += 1
        ids.add(obj["transaction_id"])
        groups.setdefault(obj["transaction_id"], []).append((seq, body))
        a = obj.get("amount")
        if "amount" in obj and not isinstance(a, bool):
            q = R.exact_amount(a).quantize(Decimal("0.01"), rounding="ROUND_HALF_EVEN")
            rounded[seq] = q if abs(q) < Decimal(10) ** 10 else None
    counts["items"] = len(ids)
    got = {r.outcome: r.messages for r in stream.stream_counts(spark, odd_dir).collect()}
    assert got == counts
    assert got["received"] == got["stored"] + sum(got[r] for r in payments.REJECT_REASONS)
    dup = {r.transaction_id: (r.messages, r.distinct_bodies, r.first_seq, r.last_seq)
           for r in plans.duplicate_deliveries(spark, odd_dir).collect()}
    want_dup = {k: (len(v), len({b for _, b in v}), min(s for s, _ in v), max(s for s, _ in v))
                for k, v in groups.items() if len(v) >= 2}
    assert dup == want_dup
    got_r = {r.seq: r.amount_2dp for r in plans.payment_amounts_rounded(spark, odd_dir).collect()}
    assert got_r == rounded


def test_rounding_half_even(spark):
    df = spark.createDataFrame([(1, "2.675"), (2, "2.665"), (3, "-0.125")], "seq int, a string") \
        .select("seq", F.bround(F.col("a").cast("decimal(38,18)"), 2).try_cast("decimal(12,2)").alias("r"))
    assert {r.seq: r.r for r in df.collect()} == {1: Decimal("2.68"), 2: Decimal("2.66"), 3: Decimal("-0.12")}


def test_latency_summary_exact_and_approx(spark, odd_dir):
    con = duckdb.connect()
    msgs = con.execute(f"select enqueued_at, body from '{odd_dir}/payment_messages.parquet'").fetchall()
    lat = []
    for enq, body in msgs:
        reason, obj = R.decode(body)
        if reason:
            continue
        et = R.event_time(R.text(obj, "transaction_timestamp_utc"))
        if et is not None:
            lat.append((enq - et) / dt.timedelta(microseconds=1) / 1000.0)
    lat.sort()
    row = plans.delivery_latency_summary(spark, odd_dir).first()
    assert row.messages == len(lat)
    assert row.min_ms == lat[0] and row.max_ms == lat[-1]
    assert abs(row.mean_ms - sum(lat) / len(lat)) < 1e-6
    assert row.under_100ms == sum(1 for x in lat if x < 100)
    for name, p in plans.PERCENTILES.items():
        assert row[name] == R.nearest_rank(lat, p), name
    approx = plans.delivery_latency_approx(spark, odd_dir).first()
    assert approx.messages == len(lat) and approx.under_100ms == row.under_100ms
    for name, p in plans.PERCENTILES.items():
        import math
        pos = math.ceil(p * len(lat))
        lo, hi = lat[max(0, pos - 1 - int(0.01 * len(lat)))], lat[min(len(lat) - 1, pos - 1 + int(0.01 * len(lat)))]
        assert lo <= approx[name] <= hi


def test_late_payments_match_rules(spark, odd_dir):
    msgs = duckdb.connect().execute(
        f"select seq, enqueued_at, body from '{odd_dir}/payment_messages.parquet'").fetchall()
    want = {}
    for seq, enq, body in msgs:
        reason, obj = R.decode(body)
        if reason:
            continue
        et = R.event_time(R.text(obj, "transaction_timestamp_utc"))
        if et is None:
            continue
        delay = (enq - et) / dt.timedelta(microseconds=1) / 1000.0
        if delay >= 60000:
            want[seq] = (obj["transaction_id"], delay)
    got = {r.seq: (r.transaction_id, r.delay_ms) for r in plans.late_payments(spark, odd_dir).collect()}
    assert got == want and len(want) > 0


def test_payment_plans_stay_in_the_jvm(spark, small_dir):
    for query in (plans.parse_payment_messages, plans.payment_tiers, plans.stored_payload_exact,
                  plans.latest_payment_per_id, plans.duplicate_deliveries, stream.stream_counts):
        plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "CartesianProduct" not in plan, query.__name__


def test_merchant_daily_payments_match_rules(spark, odd_dir):
    msgs = duckdb.connect().execute(f"select seq, body from '{odd_dir}/payment_messages.parquet'").fetchall()
    best = {}
    for seq, body in msgs:
        reason, obj = R.decode(body)
        if reason is None and (obj["transaction_id"] not in best or seq > best[obj["transaction_id"]][0]):
            best[obj["transaction_id"]] = (seq, obj)
    want = {}
    for _, obj in best.values():
        et = R.event_time(R.text(obj, "transaction_timestamp_utc"))
        k = (R.text(obj, "merchant"), R.text(obj, "currency"), et.date() if et else None)
        items, total = want.get(k, (0, None))
        a = R.exact_amount(obj.get("amount"))
        want[k] = (items + 1, total if a is None else (a if total is None else total + a))
    got = {(r.merchant, r.currency, r.event_date): (r.items, r.total_amount)
           for r in plans.merchant_daily_payments(spark, odd_dir).collect()}
    assert got == want


def test_payloads_from_typed_columns_read_as_serialised_objects(spark):
    """Messages made up for the test: known fields only, and each thing that needs the whole object."""
    known = {"transaction_id": "t", "user_id": 'q"\\\n\u0001/é€😀', "currency": "", "merchant": "1234567890123456.50"}
    bodies = [known | more for more in (
        {}, {"amount": 12}, {"amount": -0.5}, {"amount": True}, {"amount": 9223372036854775807}, {"amount": 10**25},
        {"amount": 1e300}, {"amount": 0.1234567890123456789}, {"merchant": None}, {"user_id": 5}, {"note": [1.50, {"a": "b"}]},
        {"transaction_category": "x"}, {"processed_at_utc": None})]
    df = spark.createDataFrame([(i, json.dumps(b)) for i, b in enumerate(bodies)], "seq long, body string")
    typed = payments.tiered(df)
    sets = {"transaction_category": F.col("transaction_category"), "processed_at_utc": F.lit("2025-11-01T00:00:00")}
    whole = m.shortest_numbers(m.object_json(m.with_fields(F.col("_fields"), **sets)))
    rows = payments.with_payload(typed, **sets).select("seq", "payload", whole.alias("whole")).collect()
    assert len(rows) == len(bodies)
    for r in rows:
        got, want = (json.loads(text, parse_float=Decimal, object_pairs_hook=list) for text in (r.payload, r.whole))
        assert got == want
