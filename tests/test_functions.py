"""Column functions: text forms of money and time, tiers, dates, serial keys."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.functions import messages as m
from ledgerflow.functions.dates import date_key
from ledgerflow.functions.tiers import amount_tier, amount_tier_documented
from ledgerflow.operators.keys import assign_serial_keys
from ledgerflow.plans import payments as plans


def test_plain_decimal(spark):
    vals = ["5723.98", "500", "0.1", "0", "-23862.31", "12345678901234567890", "0.000000000000000001", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string").select(
        m.plain_decimal(F.col("v").cast("decimal(38,18)")).alias("t"))
    assert [r.t for r in df.collect()] == ["5723.98", "500", "0.1", "0", "-23862.31", "12345678901234567890",
                                           "0.000000000000000001", None]


def test_iso_timestamp(spark):
    rows = [(dt.datetime(2025, 11, 1, 0, 7, 11, 548865),), (dt.datetime(2025, 11, 1, 0, 7, 11),),
            (dt.datetime(2025, 11, 1, 0, 7, 11, 500000),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz").select(m.iso_timestamp(F.col("ts")).alias("t"))
    assert [r.t for r in df.collect()] == ["2025-11-01T00:07:11.548865", "2025-11-01T00:07:11",
                                           "2025-11-01T00:07:11.500000", None]


def test_tiers_boundaries(spark):
    vals = [10000.0, 10000.01, 500.0, 500.001, 0.0, -5.0, 1000.0, 100.0, 99.99]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [(r.a, r.b) for r in df.select(amount_tier(F.col("v")).alias("a"),
                                          amount_tier_documented(F.col("v")).alias("b")).collect()]
    assert got == [("medium_value", "high_value"), ("high_value", "high_value"), ("standard_value", "medium_value"),
                   ("medium_value", "medium_value"), ("standard_value", "standard"),
                   ("standard_value", "standard"), ("medium_value", "high_value"),
                   ("standard_value", "medium_value"), ("standard_value", "standard")]


def test_date_key(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(1999, 1, 1),), (None,)], "d date")
    assert [r.k for r in df.select(date_key(F.col("d")).alias("k")).collect()] == [20240229, 19990101, None]


def test_serial_keys_brute_force(spark):
    # made-up rows with ties on time, null times and a single hot timestamp
    rows = [(i, None if i % 7 == 0 else dt.datetime(2024, 1, 1 + (i % 3))) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "transaction_id bigint, timestamp timestamp_ntz").repartition(5)
    got = {r.transaction_id: r.serial_key for r in assign_serial_keys(
        df, [F.asc_nulls_last("timestamp"), F.asc("transaction_id")]).collect()}
    want = sorted(rows, key=lambda r: (r[1] is None, r[1] or dt.datetime.min, r[0]))
    assert got == {tid: i + 1 for i, (tid, _) in enumerate(want)}


def test_payments_csv_round_trip(spark, odd_dir):
    got = {r.transaction_id: r for r in plans.payments_csv_export(spark, odd_dir).collect()}
    cur = {r.transaction_id: r for r in plans.current_items(spark, odd_dir).collect()}
    assert got.keys() == cur.keys()
    for tid, row in got.items():
        src = cur[tid]
        assert (row.amount is None) == (src.amount is None)
        if src.amount is not None:
            assert Decimal(row.amount) == src.amount and "E" not in row.amount
            assert not row.amount.endswith(".") and not ("." in row.amount and row.amount.endswith("0"))
        assert row.user_id == src.user_id and row.merchant == src.merchant and row.currency == src.currency
    root = spark.sparkContext.getCheckpointDir().replace("file:", "")
    folder = max(glob.glob(root + "/ledgerflow/payments_csv_export-*"), key=os.path.getmtime)
    lines = []
    for p in sorted(glob.glob(folder + "/part-*")):
        with open(p, encoding="utf-8", newline="") as fh:
            lines.extend(fh.read().splitlines())
    assert lines[0] == ("transaction_id,amount,currency,merchant,processed_at_utc,transaction_category,"
                        "transaction_timestamp_utc,user_id")
    first = next(csv.reader([lines[1]]))
    assert lines[1].startswith('"') and len(first) == 8


def test_round_money_half_even(spark):
    from ledgerflow.functions.money import round_money
    df = spark.createDataFrame([("2.675",), ("2.665",), ("-0.125",), ("12345678901.999",)], "v string")
    got = [r.r for r in df.select(round_money(F.col("v").cast("decimal(38,18)")).alias("r")).collect()]
    assert got == [Decimal("2.68"), Decimal("2.66"), Decimal("-0.12"), None]


def test_nest_flatten_law(spark, odd_dir):
    from ledgerflow.operators.star import flatten_documents, nest_documents
    from ledgerflow.sources.tables import read_transaction_events
    ev = read_transaction_events(spark, os.path.join(odd_dir, "transaction_events.parquet"))
    back = nest_documents(flatten_documents(ev))
    fixed = ev.withColumn("geolocation", F.when(F.col("geolocation").isNull(),
                                                F.struct(F.lit(None).cast("string").alias("country"),
                                                         F.lit(None).cast("string").alias("city")))
                          .otherwise(F.col("geolocation")))
    assert back.exceptAll(fixed).count() == 0 and fixed.exceptAll(back).count() == 0


def test_document_full_load(spark, odd_dir, tmp_path):
    from ledgerflow.sinks.files import document_append
    from ledgerflow.sources.tables import document_full_load, read_transaction_events
    ev = read_transaction_events(spark, os.path.join(odd_dir, "transaction_events.parquet"))
    export = str(tmp_path / "export")
    document_append(ev, export)
    n = document_full_load(spark, export, str(tmp_path / "raw"))
    assert n == ev.count()
    again = spark.read.parquet(str(tmp_path / "raw"))
    assert again.exceptAll(ev).count() == 0 and ev.exceptAll(again).count() == 0


def test_join_by_key_equals_plain_join(spark):
    from ledgerflow.operators.joins import join_by_key
    # made-up rows: key 1 is common, key 9 has no partner, null keys never match
    rows = spark.createDataFrame([(i, 1 if i % 3 else (2 if i % 2 else 9)) for i in range(300)]
                                 + [(999, None), (998, None)], "id long, k long")
    partners = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, v string")
    for how in ("left", "left_anti"):
        got, want = join_by_key(rows, partners, "k", how), rows.join(partners, "k", how)
        assert got.count() == want.count(), how
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, how


def test_csv_export_keeps_every_row_of_every_part(spark, tmp_path):
    from ledgerflow.sinks.files import csv_export, read_csv_export
    out = str(tmp_path / "parts")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        csv_export(spark.range(1000).selectExpr("id", "lpad(id, 4, '0') as a"), out, [("a", "desc")])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = sorted(p for p in (tmp_path / "parts").glob("part-*") if p.stat().st_size)
    assert len(parts) >= 8 and all(p.read_text().startswith("id,a\n") for p in parts)
    assert [int(line.split(",")[0].strip('"')) for p in parts for line in p.read_text().splitlines()[1:]] \
        == list(range(999, -1, -1))
    assert sorted(int(r.id) for r in read_csv_export(spark, out, ["id", "a"]).collect()) == list(range(1000))
    csv_export(spark.range(0), out)
    assert read_csv_export(spark, out, ["id"]).count() == 0


def test_csv_export_round_trip_keeps_empty_and_null(spark, tmp_path):
    from ledgerflow.sinks.files import csv_export, read_csv_export
    # made-up values with quotes, commas, line breaks, empty text and nulls
    rows = [("", None, 'say "hi"'), ("a,b", "x\ny", ""), ("Zoë", "ü@example.com", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    out = str(tmp_path / "csv")
    csv_export(df, out, [("a", "asc")])
    back = sorted((tuple(r) for r in read_csv_export(spark, out, df.columns).collect()), key=repr)
    assert back == sorted(rows, key=repr)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(out + "/part-*")))
    assert text.splitlines()[0] == "a,b,c"
    assert '"",,"say ""hi"""' in text


def test_long_whole_numbers_read_as_doubles(spark):
    from ledgerflow.functions.messages import long_wholes_as_doubles
    # made-up bodies: only numbers outside of texts change
    cases = {'{"a":9007199254740993.0}': '{"a":9007199254740993.0e0}',
             '{"t":"9007199254740993.0","b":[1.5,-9007199254740993.00 ]}':
                 '{"t":"9007199254740993.0","b":[1.5,-9007199254740993.00e0 ]}',
             '{"a":9007199254740993,"b":12.0}': '{"a":9007199254740993,"b":12.0}'}
    rows = spark.createDataFrame([(b,) for b in cases], "body string")
    got = rows.select("body", long_wholes_as_doubles(rows.body).alias("read")).collect()
    assert {r.body: r["read"] for r in got} == cases


def test_trailing_line_breaks_are_not_part_of_values(spark):
    from ledgerflow.operators.payments import decode_messages, parse_payment_messages
    body = '{"transaction_id":"7f1b0c52-6a0e-4d7e-9a33-0d8f3b0a1c11","amount":%s,"transaction_timestamp_utc":"%s"}'
    rows = [(1, body % ("9007199254740993.0", "2025-11-01T00:00:00\\n")), (2, body % ("1", "2025-11-01T00:00:00") + "\u0085")]
    messages = spark.createDataFrame(rows, "seq long, body string").selectExpr(
        "seq", "timestamp_ntz'2025-11-01 00:00:00' as enqueued_at", "body")
    parsed = parse_payment_messages(messages).collect()
    assert [(r.seq, int(r.amount), r.event_time) for r in parsed] == [(1, 9007199254740992, None)]
    assert {r.seq: r.reject_reason for r in decode_messages(messages).collect()}[2] == "malformed_json"


def test_every_file_needs_the_key_column(spark, tmp_path):
    import pytest
    from ledgerflow.sources.tables import read_transaction_events
    folder = str(tmp_path / "events")
    spark.sql("SELECT 1L AS transaction_id, 'atm' AS device_type").write.parquet(folder)
    assert [r.transaction_id for r in read_transaction_events(spark, folder).collect()] == [1]
    spark.sql("SELECT 'atm' AS device_type").write.mode("append").parquet(folder)
    with pytest.raises(Exception, match="missing"):
        read_transaction_events(spark, folder).select("transaction_id").collect()


def test_flat_bodies_are_told_without_building_text(spark):
    # Made-up bodies: brackets inside strings do not count, anything after the value does.
    bodies = [('{"a": "x[{]"}', True), (' [1, "\\"}"] ', True), ('{"a": {"b": 1}}', False), ('{"a": 1} x', False),
              ('{"a": 1}{}', False), ('{"a": 1} "', False), ("12", False), ('{"a": "' + "long " * 50_000 + '"}', True)]
    rows = spark.createDataFrame([(b,) for b, _ in bodies], "body string").select(m.is_flat(F.col("body")).alias("flat"))
    assert [r.flat for r in rows.collect()] == [flat for _, flat in bodies]
