"""Loading and publishing: raw-zone snapshots, relational append, documents and messages."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.messages import iso_timestamp
from ledgerflow.functions.text import prefixed_id
from ledgerflow.operators import keys, star
from ledgerflow.session import shared_root, work_dir
from ledgerflow.sinks import files
from ledgerflow.sinks.catalog import register_tables
from ledgerflow.sinks.relational import load_relations
from ledgerflow.sources.tables import RawTables, catalog_scan, read_transaction_events, table_path

RAW_SCHEMAS = {"customers": schemas.CUSTOMERS, "accounts": schemas.ACCOUNTS,
               "account_transactions": schemas.TRANSACTIONS}


def with_declared_types(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns, cast to their declared types, in declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def snapshot_raw_zone(spark: SparkSession, source: RawTables, raw_root: str) -> dict[str, str]:
    """Full-load copy of the three relational tables and the event documents.

    Every row is copied, bad ones included; each folder is overwritten, so a
    second load replaces the first (no change capture).
    """
    paths = {}
    for name, schema in RAW_SCHEMAS.items():
        paths[name] = f"{raw_root}/{name}"
        files.parquet_overwrite(with_declared_types(getattr(source, _attr(name)), schema), paths[name])
    paths["transaction_events"] = f"{raw_root}/transaction_events"
    files.parquet_overwrite(with_declared_types(source.events, schemas.TRANSACTION_EVENTS),
                            paths["transaction_events"])
    return paths


def _attr(name: str) -> str:
    return {"customers": "customers", "accounts": "accounts", "account_transactions": "transactions"}[name]


def load_raw_zone(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Snapshot the sources into raw Parquet folders; row counts read back per folder.

    A second load into the same ``target`` folder replaces the first; without one the load gets a fresh folder.
    """
    paths = snapshot_raw_zone(spark, RawTables(spark, data_dir), target or work_dir(spark, "raw_zone"))
    counts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name, p in paths.items()]
    return reduce(DataFrame.unionByName, counts)


def _relational_run(spark: SparkSession, data_dir: str, root: str, database: str | None) -> dict[str, tuple[int, int, int]]:
    """Load the relational copies of ``data_dir`` into the tables under ``root``; name them if there is a database."""
    raw = RawTables(spark, data_dir)
    sources = {name: with_declared_types(getattr(raw, _attr(name)), schema) for name, schema in RAW_SCHEMAS.items()}
    results = load_relations(sources, root)
    if database:
        register_tables(spark, database, {name: f"{root}/{name}" for name in results})
    return results


def _database_root(spark: SparkSession, database: str) -> str:
    return f"{shared_root(spark)}/ledgerflow/relational/{database}"


def relational_append(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Append the relational copies into declared tables, parents before children.

    A row is inserted when every text fits its declared length and its
    reference is null or names a row of the parent table as committed just
    before. Refused rows go to ``<table>_rejects`` with their reason. Targets are
    Parquet tables, registered in ``database`` when it is named; that database
    keeps its folder, so rows of earlier loads stay and none is inserted twice
    (rows already there count neither as inserted nor as rejected). Without a
    database the load fills a fresh one.
    """
    root = _database_root(spark, database) if database else work_dir(spark, "relational_append")
    results = _relational_run(spark, data_dir, root, database)
    rows = [(name, inserted, rejected) for name, (inserted, _, rejected) in results.items()]
    return spark.createDataFrame(rows, "table_name string, inserted bigint, rejected bigint")


def relational_reload(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Load the relational copies twice into one standing database and report both loads.

    The second load finds every accepted row present and inserts none. ``database`` should be new or empty; by
    default it gets a name of its own.
    """
    database = database or f"ledger_{uuid.uuid4().hex[:12]}"
    root, rows = _database_root(spark, database), []
    for run in (1, 2):
        for name, counts in _relational_run(spark, data_dir, root, database).items():
            rows.append((run, name, *counts, catalog_scan(spark, database, name).count()))
    return spark.createDataFrame(rows, "run int, table_name string, inserted bigint, present bigint, rejected bigint, "
                                       "target_rows bigint")


def events_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the event documents to a JSON folder and read them back by declared schema."""
    folder = work_dir(spark, "event_documents")
    files.document_append(RawTables(spark, data_dir).events, folder)
    return files.read_documents(spark, folder, schemas.TRANSACTION_EVENTS)


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event documents with geolocation flattened into country and city."""
    return star.flatten_documents(RawTables(spark, data_dir).events)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event documents read with the declared nested schema (fails without a key column)."""
    return read_transaction_events(spark, table_path(data_dir, "transaction_events"))


def transaction_messages(transactions: DataFrame) -> DataFrame:
    """One JSON message per transaction: seq is the id, nulls kept as JSON null."""
    record = F.struct("transaction_id", "account_id", "transaction_type", "amount",
                      iso_timestamp(F.col("timestamp")).alias("timestamp"))
    return transactions.select(F.col("transaction_id").alias("seq"),
                               F.to_json(record, {"ignoreNullFields": "false"}).alias("body"))


def publish_transaction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every transaction as one JSON message into a queue folder; read it back."""
    folder = work_dir(spark, "transaction_queue")
    transaction_messages(RawTables(spark, data_dir).transactions).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def prefixed_account_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable ids for accounts and their owners (acct_42, cust_7)."""
    acc = RawTables(spark, data_dir).accounts
    return acc.select("account_id", prefixed_id("acct_", F.col("account_id")).alias("account_ref"),
                      prefixed_id("cust_", F.col("customer_id")).alias("customer_ref"))


def assign_serial_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 1..N keys for all transactions in (timestamp, nulls last; transaction_id) order."""
    txn = RawTables(spark, data_dir).transactions.select("transaction_id", "timestamp")
    numbered = keys.assign_serial_keys(txn, [F.asc_nulls_last("timestamp"), F.asc("transaction_id")])
    return numbered.select("transaction_id", "serial_key")


FLATTEN_EVENTS_SQL = """
SELECT transaction_id, device_type, ip_address, geolocation.country AS country, geolocation.city AS city,
       fraud_score
FROM transaction_events
"""

PREFIXED_ACCOUNT_IDS_SQL = """
SELECT account_id, 'acct_' || CAST(account_id AS VARCHAR) AS account_ref,
       'cust_' || CAST(customer_id AS VARCHAR) AS customer_ref
FROM accounts
"""

ASSIGN_SERIAL_KEYS_SQL = """
SELECT transaction_id, ROW_NUMBER() OVER (ORDER BY "timestamp" ASC NULLS LAST, transaction_id ASC) AS serial_key
FROM account_transactions
"""

READ_TRANSACTION_EVENTS_SQL = """
SELECT transaction_id, device_type, ip_address, geolocation, fraud_score FROM transaction_events
"""

EVENTS_JSON_ROUNDTRIP_SQL = READ_TRANSACTION_EVENTS_SQL

LOAD_RAW_ZONE_SQL = """
SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM customers
UNION ALL SELECT 'accounts', COUNT(*) FROM accounts
UNION ALL SELECT 'account_transactions', COUNT(*) FROM account_transactions
UNION ALL SELECT 'transaction_events', COUNT(*) FROM transaction_events
"""

RELATIONAL_APPEND_SQL = """
WITH c AS (SELECT customer_id FROM customers
           WHERE coalesce(length(name) <= 100, true) AND coalesce(length(email) <= 100, true)
             AND coalesce(length(phone) <= 20, true)),
a AS (SELECT account_id FROM accounts
      WHERE coalesce(length(account_type) <= 50, true)
        AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM c))),
t AS (SELECT transaction_id FROM account_transactions
      WHERE coalesce(length(transaction_type) <= 20, true)
        AND (account_id IS NULL OR account_id IN (SELECT account_id FROM a)))
SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM c) AS inserted,
       (SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM c) AS rejected
UNION ALL SELECT 'accounts', (SELECT COUNT(*) FROM a), (SELECT COUNT(*) FROM accounts) - (SELECT COUNT(*) FROM a)
UNION ALL SELECT 'transactions', (SELECT COUNT(*) FROM t),
       (SELECT COUNT(*) FROM account_transactions) - (SELECT COUNT(*) FROM t)
"""

# Each load judges the source rows alike; only the first finds the tables empty.
RELATIONAL_RELOAD_SQL = f"""
WITH once AS ({RELATIONAL_APPEND_SQL})
SELECT 1 AS run, table_name, inserted, 0 AS present, rejected, inserted AS target_rows FROM once
UNION ALL SELECT 2, table_name, 0, inserted, rejected, inserted FROM once
"""
