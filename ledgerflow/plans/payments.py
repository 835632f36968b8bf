"""Payment-message queries as batch jobs over the message table.

The same operators run inside the streaming job's micro-batches
(:mod:`ledgerflow.streaming.payment_job`); here they run over a whole table at
once, which is how the stream is audited and backfilled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import messages as m
from ledgerflow.functions.dates import date_key, timestamp_to_date
from ledgerflow.functions.tiers import DOCUMENTED_DEFAULT, DOCUMENTED_TIERS
from ledgerflow.operators import keys, payments, star
from ledgerflow.operators.joins import join_by_key
from ledgerflow.session import work_dir
from ledgerflow.sinks import files
from ledgerflow.sinks.keyed import KeyedPaymentTable
from ledgerflow.sources.tables import RawTables

CURRENT_ITEM_COLUMNS = ["transaction_id", "last_seq", "versions", "user_id", "amount", "currency",
                        "merchant", "transaction_timestamp_utc", "transaction_category"]


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).payment_messages


def payment_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages with the first rule they fail, written to their own table."""
    out = work_dir(spark, "payment_rejects")
    payments.rejected(payments.decode_messages(_messages(spark, data_dir))) \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def parse_payment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages with their known fields as typed columns."""
    return payments.parse_payment_messages(_messages(spark, data_dir))


def payment_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of each accepted payment with the processor's thresholds."""
    return payments.tiered(_messages(spark, data_dir)).select("seq", "transaction_id", "transaction_category")


def payment_tiers_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of each accepted payment with the documented thresholds (opt-in preset)."""
    return payments.tiered(_messages(spark, data_dir), DOCUMENTED_TIERS, DOCUMENTED_DEFAULT) \
        .select("seq", "transaction_id", "transaction_category")


def payment_item_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted message as a stored item, written to the keyed table's log."""
    table = KeyedPaymentTable(spark, work_dir(spark, "payment_item_log"))
    table.write_batch(payments.item_log(_messages(spark, data_dir)), 0)
    return table.log().select("seq", *payments.ITEM_COLUMNS, "processed_at_utc") \
        .select("seq", "transaction_id", "user_id", "amount", "currency", "merchant",
                "transaction_timestamp_utc", "transaction_category", "processed_at_utc")


def current_items(spark: SparkSession, data_dir: str, payload: bool = False) -> DataFrame:
    """The current item per transaction_id over the whole message table (last seq wins).

    The stored JSON object is only built and shuffled when ``payload`` asks for it.
    """
    log = payments.item_log(_messages(spark, data_dir))
    return payments.latest_by_key(log if payload else log.drop("payload")) \
        .withColumnRenamed("seq", "last_seq")


def latest_payment_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed scan: the current stored item for each transaction_id."""
    return current_items(spark, data_dir).select(*CURRENT_ITEM_COLUMNS)


def merchant_daily_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and value of current payment items per merchant, currency and event date.

    The settlement view for merchants: each transaction_id counts once with its
    latest item; items whose event time is unreadable form the null date.
    Amounts in different currencies are never combined.
    """
    cur = current_items(spark, data_dir)
    day = F.to_date(m.event_time(F.col("transaction_timestamp_utc")))
    return cur.groupBy("merchant", "currency", day.alias("event_date")).agg(
        F.count(F.lit(1)).alias("items"), F.sum("amount").cast("decimal(38,18)").alias("total_amount"))


def stored_payload_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored JSON object of each accepted message with its category set.

    The processing time is left out: a stored item carries the processor's own stamp, whatever the message said.
    """
    t = payments.tiered(_messages(spark, data_dir))
    t = t.withColumn("_fields", F.map_filter("_fields", lambda name, _: name != "processed_at_utc"))
    return payments.with_payload(t, transaction_category=F.col("transaction_category")).select("seq", "payload")


def payment_amounts_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted numeric amounts with their DECIMAL(12,2) money value."""
    return payments.amounts_rounded(_messages(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids delivered more than once, redeliveries told from corrections."""
    return payments.duplicate_deliveries(_messages(spark, data_dir))


def late_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted payments queued a minute or more after they were created."""
    return payments.late_payments(_messages(spark, data_dir))


def _latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = payments.parse_payment_messages(_messages(spark, data_dir))
    return parsed.where(F.col("event_time").isNotNull()).select(
        (F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("enqueued_at")) / F.lit(1000.0))
        .alias("latency_ms"))


LATENCY_SCHEMA = ("messages bigint, min_ms double, p50_ms double, p95_ms double, p99_ms double, "
                  "max_ms double, mean_ms double, under_100ms bigint")
PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def _latency_stats(lat: DataFrame) -> DataFrame:
    return lat.agg(F.count(F.lit(1)).alias("messages"), F.min("latency_ms").alias("min_ms"),
                   F.max("latency_ms").alias("max_ms"), F.avg("latency_ms").alias("mean_ms"),
                   F.count_if(F.col("latency_ms") < 100).alias("under_100ms"))


def delivery_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation-to-queue latency: exact min, max, mean and nearest-rank percentiles."""
    lat = _latencies(spark, data_dir).persist()
    stats = _latency_stats(lat).first()
    pct = keys.nearest_rank_values(lat, "latency_ms", PERCENTILES, n=stats["messages"]).first()
    lat.unpersist()
    row = (stats["messages"], stats["min_ms"], pct["p50_ms"], pct["p95_ms"], pct["p99_ms"],
           stats["max_ms"], stats["mean_ms"], stats["under_100ms"])
    return spark.createDataFrame([row], LATENCY_SCHEMA)


def delivery_latency_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """The latency summary with sketch-based percentiles (one pass, bounded memory).

    ``percentile_approx`` merges fixed-size sketches, so the one-row result costs
    the same at any volume; its rank error is at most messages / ``accuracy``.
    """
    lat = _latencies(spark, data_dir)
    pct = F.percentile_approx("latency_ms", list(PERCENTILES.values()), accuracy)
    agg = lat.agg(F.count(F.lit(1)).alias("messages"), F.min("latency_ms").alias("min_ms"),
                  pct.alias("_p"), F.max("latency_ms").alias("max_ms"),
                  F.avg("latency_ms").alias("mean_ms"),
                  F.count_if(F.col("latency_ms") < 100).alias("under_100ms"))
    return agg.select("messages", "min_ms", *[F.col("_p")[i].alias(n) for i, n in enumerate(PERCENTILES)],
                      "max_ms", "mean_ms", "under_100ms")


EXPORT_COLUMNS = ["transaction_id", "amount", "currency", "merchant", "processed_at_utc",
                  "transaction_category", "transaction_timestamp_utc", "user_id"]


def payments_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current payment items as a quoted CSV file, read back as text columns."""
    cur = current_items(spark, data_dir)
    text = cur.select("transaction_id", m.plain_decimal(F.col("amount")).alias("amount"), "currency",
                      "merchant", m.iso_timestamp(F.col("processed_at_utc")).alias("processed_at_utc"),
                      "transaction_category", "transaction_timestamp_utc", "user_id")
    out = work_dir(spark, "payments_csv_export")
    files.csv_export(text, out, [("transaction_id", "asc")])
    return files.read_csv_export(spark, out, EXPORT_COLUMNS)


def export_payments_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current payment items as JSON lines (the stored payload), read back."""
    out = work_dir(spark, "export_payments_json")
    files.json_lines(current_items(spark, data_dir, payload=True), "payload", out)
    lines = spark.read.text(out)
    return lines.select(F.variant_get(F.parse_json("value"), "$.transaction_id", "string").alias("transaction_id"),
                        F.col("value").alias("body"))


def payment_star_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build a star schema of the current payments; the fact with its payer and merchant looked up.

    Payers and merchants get dense keys in the order of their exact text. Each run replaces the tables of the last.
    """
    out = out_dir or work_dir(spark, "payment_star")
    staged = f"{work_dir(spark, 'payment_star')}/items"
    current_items(spark, data_dir).select(*ITEM_FACTS, m.event_time(F.col("transaction_timestamp_utc")).alias("timestamp")) \
        .write.parquet(staged)
    items = spark.read.parquet(staged)
    dims = {name: keys.assign_serial_keys(items.select(text).dropna().distinct(), [F.asc(text)], key).select(key, text)
            for name, (key, text) in PAYMENT_DIMENSIONS.items()}
    paths = files.write_tables(dims | {"dim_payment_dates": star.dim_dates(items.where(F.col("timestamp").isNotNull()))}, out)
    dims = {name: spark.read.parquet(paths[name]) for name in dims}
    fact = items.withColumn("date_key", date_key(timestamp_to_date(F.col("timestamp"))))
    for name, (_, text) in PAYMENT_DIMENSIONS.items():
        fact = join_by_key(fact, dims[name], text, "left")
    fact = fact.select("transaction_id", "date_key", "payer_key", "merchant_key", "currency", "amount", "transaction_category")
    fact = spark.read.parquet(files.write_tables({"fact_payments": fact}, out)["fact_payments"])
    for name, (key, _) in PAYMENT_DIMENSIONS.items():
        fact = join_by_key(fact, dims[name], key, "left")
    return fact.select("transaction_id", "date_key", "payer_key", "user_id", "merchant_key", "merchant", "currency",
                       "amount", "transaction_category")


ITEM_FACTS = ["transaction_id", "user_id", "merchant", "currency", "amount", "transaction_category"]
# Dimension table: its key and the text that it stands for.
PAYMENT_DIMENSIONS = {"dim_payers": ("payer_key", "user_id"), "dim_merchants": ("merchant_key", "merchant")}


def payment_history(spark: SparkSession, data_dir: str, ranges: int | None = None) -> DataFrame:
    """Every version of each stored item and the arrivals between which it was current."""
    return payments.item_versions(payments.item_log(_messages(spark, data_dir)), ranges)
