"""Property test: Spark's message validation agrees with the plain-Python rules on generated bodies."""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import payment_rules as R
from ledgerflow.operators import payments

# Generated bodies are made up for the test: JSON values with awkward strings,
# wrapped in white space and sometimes followed by stray text.
TEXT = st.text(alphabet=st.sampled_from(list('ab{}[]",:\\ x\n\t0é€')), max_size=12)
SCALARS = st.one_of(st.none(), st.booleans(), st.integers(-2**63, 2**63 - 1),
                    st.floats(allow_nan=False, allow_infinity=False, allow_subnormal=False), TEXT)
VALUES = st.recursive(SCALARS, lambda inner: st.one_of(st.lists(inner, max_size=3),
                                                       st.dictionaries(TEXT, inner, max_size=3)), max_leaves=8)
IDS = st.one_of(st.just("tx-1"), st.just(""), TEXT, st.integers(0, 9), st.none())
AMOUNTS = st.one_of(st.integers(-10**12, 10**12),
                    st.floats(allow_nan=False, allow_infinity=False, allow_subnormal=False),
                    st.booleans(), st.none(), TEXT, st.lists(st.integers(), max_size=2))


@st.composite
def body(draw):
    kind = draw(st.integers(0, 5))
    if kind == 0:
        value = draw(VALUES)
    else:
        value = draw(st.dictionaries(TEXT, VALUES, max_size=3))
        if draw(st.booleans()):
            value["transaction_id"] = draw(IDS)
        if draw(st.booleans()):
            value["amount"] = draw(AMOUNTS)
    text = json.dumps(value, ensure_ascii=draw(st.booleans()),
                      indent=draw(st.sampled_from([None, 2])))
    before = draw(st.sampled_from(["", " ", "\n\t "]))
    after = draw(st.sampled_from(["", " ", "\n", " x", "}", "]", "{}", '"', ",", " 0", "]}", "[]"]))
    return before + text + after


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(body(), min_size=50, max_size=120))
def test_reasons_match_rules(spark, bodies):
    rows = [(i, dt.datetime(2025, 11, 1), b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "seq bigint, enqueued_at timestamp_ntz, body string")
    got = {r.seq: r.reject_reason for r in payments.decode_messages(df).select("seq", "reject_reason").collect()}
    want = {i: R.decode(b)[0] for i, b in enumerate(bodies)}
    bad = {i: (bodies[i], got[i], want[i]) for i in want if got[i] != want[i]}
    assert not bad


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.one_of(st.integers(-10**15, 10**15),
                          st.floats(min_value=-1e15, max_value=1e15, allow_nan=False, allow_subnormal=False),
                          st.integers(0, 17).flatmap(
                              lambda p: st.decimals(min_value=-10**6, max_value=10**6, places=p,
                                                    allow_nan=False, allow_infinity=False)).map(str)),
                min_size=30, max_size=80))
def test_amounts_and_tiers_match_rules(spark, amounts):
    bodies = ['{"transaction_id": "t%d", "amount": %s}' % (i, a if isinstance(a, str) else json.dumps(a))
              for i, a in enumerate(amounts)]
    rows = [(i, dt.datetime(2025, 11, 1), b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "seq bigint, enqueued_at timestamp_ntz, body string")
    got = {r.seq: (r.amount, r.transaction_category)
           for r in payments.tiered(df).select("seq", "amount", "transaction_category").collect()}
    for i, b in enumerate(bodies):
        reason, obj = R.decode(b)
        assert reason is None
        # the amount column is DECIMAL(38,18): more than 18 places are rounded half up
        with localcontext() as ctx:
            ctx.prec = 60
            exact = R.exact_amount(obj["amount"]).quantize(Decimal("1e-18"), rounding=ROUND_HALF_UP)
        assert got[i] == (exact, R.tier(R.tier_value(obj))), b


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.dictionaries(TEXT, VALUES, max_size=4), min_size=30, max_size=80))
def test_payloads_match_rules(spark, objects):
    bodies = [json.dumps({**o, "transaction_id": f"t{i}"}) for i, o in enumerate(objects)]
    rows = [(i, dt.datetime(2025, 11, 1), b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "seq bigint, enqueued_at timestamp_ntz, body string")
    t = payments.tiered(df)
    got = {r.seq: R.as_value(r.payload) for r in payments.with_payload(
        t, transaction_category=t["transaction_category"]).select("seq", "payload").collect()}
    for i, b in enumerate(bodies):
        reason, obj = R.decode(b)
        if reason is not None:
            assert i not in got
            continue
        want = dict(obj)
        want["transaction_category"] = R.tier(R.tier_value(obj))
        assert got[i] == R._canon(R.round_floats(want)), b
