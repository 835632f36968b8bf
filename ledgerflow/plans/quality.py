"""Data-quality queries over the raw copies, with their SQL twins (DuckDB dialect)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import quality, star
from ledgerflow.operators.joins import tasks_for
from ledgerflow.sources.tables import RawTables


def source_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated primary keys in the raw copies and repeated event ids."""
    raw = RawTables(spark, data_dir)
    parts = [quality.key_occurrences(raw.customers, "customer_id", "customers"),
             quality.key_occurrences(raw.accounts, "account_id", "accounts"),
             quality.key_occurrences(raw.transactions, "transaction_id", "account_transactions"),
             quality.key_occurrences(raw.events, "transaction_id", "transaction_events")]
    return reduce(DataFrame.unionByName, parts)


def fact_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions appearing more than once in the fact table.

    Events are spread by transaction over as many tasks as the tables need; their join and the counts keep to that.
    """
    raw = RawTables(spark, data_dir)
    tasks = tasks_for(spark, raw.transactions.count() + raw.events.count())
    events = raw.events.repartition(tasks, "transaction_id")
    return quality.fact_grain_check(star.fact_transactions(raw.transactions, raw.accounts, events))


def event_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the number of event documents per transaction."""
    raw = RawTables(spark, data_dir)
    return quality.event_match_summary(raw.transactions, raw.events)


def orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose owner is not a known customer."""
    raw = RawTables(spark, data_dir)
    return quality.orphans(raw.accounts, raw.customers, "customer_id", "customer_id") \
        .select("account_id", "customer_id")


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose account is not a known account."""
    raw = RawTables(spark, data_dir)
    return quality.orphans(raw.transactions, raw.accounts, "account_id", "account_id") \
        .select("transaction_id", "account_id")


def unmatched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event documents the fact build drops because they name no transaction."""
    raw = RawTables(spark, data_dir)
    return quality.unmatched_events(raw.events, raw.transactions)


def ddl_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values longer than their declared column length."""
    raw = RawTables(spark, data_dir)
    return quality.ddl_violations({"customers": (raw.customers, "customer_id"),
                                   "accounts": (raw.accounts, "account_id"),
                                   "account_transactions": (raw.transactions, "transaction_id")})


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each kind of defect per raw table."""
    raw = RawTables(spark, data_dir)
    return quality.quality_summary(raw.customers, raw.accounts, raw.transactions, raw.events)


def truncate_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer phones cut to their declared 20 characters before loading."""
    from ledgerflow.functions.text import truncate_text
    return RawTables(spark, data_dir).customers.select("customer_id", truncate_text(F.col("phone"), 20).alias("phone"))


SOURCE_KEY_CHECK_SQL = """
SELECT 'customers' AS table_name, customer_id AS key_value, COUNT(*) AS occurrences FROM customers
GROUP BY customer_id HAVING customer_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'accounts', account_id, COUNT(*) FROM accounts
GROUP BY account_id HAVING account_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'account_transactions', transaction_id, COUNT(*) FROM account_transactions
GROUP BY transaction_id HAVING transaction_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'transaction_events', transaction_id, COUNT(*) FROM transaction_events
GROUP BY transaction_id HAVING transaction_id IS NULL OR COUNT(*) > 1
"""

EVENT_MATCH_SUMMARY_SQL = """
SELECT CAST(COALESCE(e.n, 0) AS INTEGER) AS events_per_transaction, COUNT(*) AS transactions
FROM account_transactions t
LEFT JOIN (SELECT transaction_id, COUNT(*) AS n FROM transaction_events
           WHERE transaction_id IS NOT NULL GROUP BY transaction_id) e
  ON t.transaction_id = e.transaction_id
GROUP BY 1
"""

ORPHAN_ACCOUNTS_SQL = """
SELECT a.account_id, a.customer_id FROM accounts a
WHERE a.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = a.customer_id)
"""

ORPHAN_TRANSACTIONS_SQL = """
SELECT t.transaction_id, t.account_id FROM account_transactions t
WHERE t.account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.account_id)
"""

UNMATCHED_EVENTS_SQL = """
SELECT e.transaction_id, COUNT(*) AS event_rows FROM transaction_events e
WHERE e.transaction_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM account_transactions t WHERE t.transaction_id = e.transaction_id)
GROUP BY e.transaction_id
"""

DDL_VIOLATIONS_SQL = """
SELECT 'customers' AS table_name, customer_id AS row_id, 'name' AS column_name,
       CAST(length(name) AS INTEGER) AS length FROM customers WHERE length(name) > 100
UNION ALL SELECT 'customers', customer_id, 'email', CAST(length(email) AS INTEGER) FROM customers
  WHERE length(email) > 100
UNION ALL SELECT 'customers', customer_id, 'phone', CAST(length(phone) AS INTEGER) FROM customers
  WHERE length(phone) > 20
UNION ALL SELECT 'accounts', account_id, 'account_type', CAST(length(account_type) AS INTEGER) FROM accounts
  WHERE length(account_type) > 50
UNION ALL SELECT 'account_transactions', transaction_id, 'transaction_type',
  CAST(length(transaction_type) AS INTEGER) FROM account_transactions WHERE length(transaction_type) > 20
"""

FACT_GRAIN_CHECK_SQL = """
WITH fact AS (
SELECT t.transaction_id,
       CAST(year(CAST(t."timestamp" AS DATE)) * 10000 + month(CAST(t."timestamp" AS DATE)) * 100
            + day(CAST(t."timestamp" AS DATE)) AS INTEGER) AS date_key,
       a.account_id AS account_key, a.customer_id AS customer_key,
       t.amount, t.transaction_type, e.device_type, e.fraud_score
FROM account_transactions t
JOIN accounts a ON t.account_id = a.account_id
LEFT JOIN transaction_events e ON t.transaction_id = e.transaction_id),
rows_ AS (SELECT transaction_id, date_key, account_key, customer_key, amount, transaction_type,
                 device_type, fraud_score, COUNT(*) AS n FROM fact GROUP BY ALL)
SELECT transaction_id, SUM(n) AS fact_rows, COUNT(*) AS distinct_rows FROM rows_
GROUP BY transaction_id HAVING SUM(n) > 1
"""

TRUNCATE_PHONES_SQL = """
SELECT customer_id, substring(phone, 1, 20) AS phone FROM customers
"""

QUALITY_SUMMARY_SQL = """
WITH
tl_c AS (SELECT COUNT(*) AS v FROM customers
         WHERE coalesce(length(name) > 100, false) OR coalesce(length(email) > 100, false)
            OR coalesce(length(phone) > 20, false)),
tl_a AS (SELECT COUNT(*) AS v FROM accounts WHERE coalesce(length(account_type) > 50, false)),
tl_t AS (SELECT COUNT(*) AS v FROM account_transactions WHERE coalesce(length(transaction_type) > 20, false))
SELECT 'null_key' AS check_name, 'customers' AS table_name,
       (SELECT COUNT(*) FROM customers WHERE customer_id IS NULL) AS violations
UNION ALL SELECT 'null_key', 'accounts', (SELECT COUNT(*) FROM accounts WHERE account_id IS NULL)
UNION ALL SELECT 'null_key', 'account_transactions',
  (SELECT COUNT(*) FROM account_transactions WHERE transaction_id IS NULL)
UNION ALL SELECT 'null_key', 'transaction_events',
  (SELECT COUNT(*) FROM transaction_events WHERE transaction_id IS NULL)
UNION ALL SELECT 'repeated_key', 'customers', (SELECT COALESCE(SUM(n), 0) FROM
  (SELECT COUNT(*) AS n FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1))
UNION ALL SELECT 'repeated_key', 'accounts', (SELECT COALESCE(SUM(n), 0) FROM
  (SELECT COUNT(*) AS n FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING COUNT(*) > 1))
UNION ALL SELECT 'repeated_key', 'account_transactions', (SELECT COALESCE(SUM(n), 0) FROM
  (SELECT COUNT(*) AS n FROM account_transactions WHERE transaction_id IS NOT NULL
   GROUP BY transaction_id HAVING COUNT(*) > 1))
UNION ALL SELECT 'repeated_key', 'transaction_events', (SELECT COALESCE(SUM(n), 0) FROM
  (SELECT COUNT(*) AS n FROM transaction_events WHERE transaction_id IS NOT NULL
   GROUP BY transaction_id HAVING COUNT(*) > 1))
UNION ALL SELECT 'null_reference', 'accounts', (SELECT COUNT(*) FROM accounts WHERE customer_id IS NULL)
UNION ALL SELECT 'null_reference', 'account_transactions',
  (SELECT COUNT(*) FROM account_transactions WHERE account_id IS NULL)
UNION ALL SELECT 'missing_parent', 'accounts', (SELECT COUNT(*) FROM accounts a WHERE a.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = a.customer_id))
UNION ALL SELECT 'missing_parent', 'account_transactions', (SELECT COUNT(*) FROM account_transactions t
  WHERE t.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.account_id))
UNION ALL SELECT 'missing_parent', 'transaction_events', (SELECT COUNT(*) FROM transaction_events e
  WHERE e.transaction_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM account_transactions t WHERE t.transaction_id = e.transaction_id))
UNION ALL SELECT 'too_long', 'customers', (SELECT v FROM tl_c)
UNION ALL SELECT 'too_long', 'accounts', (SELECT v FROM tl_a)
UNION ALL SELECT 'too_long', 'account_transactions', (SELECT v FROM tl_t)
UNION ALL SELECT 'duplicate_row', 'customers',
  (SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers))
UNION ALL SELECT 'duplicate_row', 'accounts',
  (SELECT COUNT(*) FROM accounts) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM accounts))
UNION ALL SELECT 'duplicate_row', 'account_transactions',
  (SELECT COUNT(*) FROM account_transactions) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM account_transactions))
UNION ALL SELECT 'duplicate_row', 'transaction_events',
  (SELECT COUNT(*) FROM transaction_events) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM transaction_events))
UNION ALL SELECT 'no_event', 'account_transactions', (SELECT COUNT(*) FROM account_transactions t
  WHERE NOT EXISTS (SELECT 1 FROM transaction_events e WHERE e.transaction_id = t.transaction_id))
"""
