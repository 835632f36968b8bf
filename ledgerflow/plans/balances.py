"""Account balances and statements over the raw copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import balances
from ledgerflow.sources.tables import RawTables


def account_balance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored balance of each account against its opening balance and activity."""
    raw = RawTables(spark, data_dir)
    return balances.balance_drift(raw.accounts, raw.transactions, raw.opening_balances)


def account_statement(spark: SparkSession, data_dir: str, ranges: int | None = None) -> DataFrame:
    """Every transaction of each account in order, with the balance it leaves."""
    raw = RawTables(spark, data_dir)
    return balances.account_statement(raw.accounts, raw.transactions, raw.opening_balances, ranges)


def monthly_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money in, money out and month-end balance of every account, quiet months included."""
    raw = RawTables(spark, data_dir)
    return balances.monthly_balances(raw.accounts, raw.transactions, raw.opening_balances)


def country_hops(spark: SparkSession, data_dir: str, window_minutes: int = 60, ranges: int | None = None) -> DataFrame:
    """Accounts used from two countries within an hour."""
    raw = RawTables(spark, data_dir)
    return balances.country_hops(raw.transactions, raw.events, window_minutes, ranges)


_SIGNED_SQL = """
  SELECT transaction_id, account_id, "timestamp", CASE
    WHEN lower(trim(transaction_type, ' ')) = 'deposit' THEN amount
    WHEN lower(trim(transaction_type, ' ')) IN ('withdrawal', 'transfer') THEN -amount END AS signed_amount
  FROM account_transactions"""

ACCOUNT_BALANCE_DRIFT_SQL = f"""
WITH signed AS ({_SIGNED_SQL}),
moved AS (SELECT account_id, coalesce(sum(signed_amount), 0) AS activity,
                 count(*) - count(signed_amount) AS unsigned_rows FROM signed GROUP BY account_id),
parts AS (SELECT a.account_id, o.opening_balance, coalesce(m.activity, 0) AS activity, a.balance AS stored_balance,
                 o.opening_balance + coalesce(m.activity, 0) AS expected_balance,
                 coalesce(m.unsigned_rows, 0) AS unsigned_rows
          FROM accounts a LEFT JOIN opening_balances o USING (account_id) LEFT JOIN moved m USING (account_id))
SELECT account_id, opening_balance, activity, expected_balance, stored_balance,
       stored_balance - expected_balance AS drift, stored_balance - expected_balance <> 0 AS drifted, unsigned_rows
FROM parts
"""

ACCOUNT_STATEMENT_SQL = f"""
WITH signed AS ({_SIGNED_SQL})
SELECT s.account_id, row_number() OVER entries AS entry_no, s.transaction_id, s."timestamp", s.signed_amount,
       o.opening_balance + sum(coalesce(s.signed_amount, 0)) OVER entries AS balance_after
FROM signed s JOIN accounts a USING (account_id) LEFT JOIN opening_balances o USING (account_id)
WINDOW entries AS (PARTITION BY s.account_id ORDER BY s."timestamp" NULLS LAST, s.transaction_id
                   ROWS UNBOUNDED PRECEDING)
"""

MONTHLY_ACCOUNT_BALANCES_SQL = f"""
WITH signed AS ({_SIGNED_SQL}),
dated AS (SELECT account_id, CAST(date_trunc('month', "timestamp") AS DATE) AS month, signed_amount
          FROM signed WHERE "timestamp" IS NOT NULL),
sums AS (SELECT account_id, month, sum(greatest(signed_amount, 0)) AS money_in,
                -sum(least(signed_amount, 0)) AS money_out FROM dated GROUP BY ALL)
SELECT a.account_id, m.month, coalesce(s.money_in, 0) AS money_in, coalesce(s.money_out, 0) AS money_out,
       o.opening_balance + sum(coalesce(s.money_in, 0) - coalesce(s.money_out, 0))
         OVER (PARTITION BY a.account_id ORDER BY m.month) AS closing_balance
FROM accounts a CROSS JOIN (SELECT DISTINCT month FROM dated) m
LEFT JOIN sums s ON s.account_id = a.account_id AND s.month = m.month
LEFT JOIN opening_balances o ON o.account_id = a.account_id
"""

COUNTRY_HOPS_SQL = """
WITH places AS (SELECT transaction_id, min(geolocation.country) AS country FROM transaction_events
                GROUP BY transaction_id HAVING count(DISTINCT geolocation.country) = 1),
steps AS (SELECT account_id, transaction_id, country, lag(transaction_id) OVER w AS previous_transaction_id,
                 lag(country) OVER w AS previous_country,
                 date_diff('microseconds', lag("timestamp") OVER w, "timestamp") AS gap_us
          FROM account_transactions JOIN places USING (transaction_id)
          WHERE account_id IS NOT NULL AND "timestamp" IS NOT NULL
          WINDOW w AS (PARTITION BY account_id ORDER BY "timestamp", transaction_id))
SELECT * FROM steps WHERE country <> previous_country AND gap_us <= 3600000000
"""
