"""Warehouse queries over the star schema, built from the raw tables in one plan.

Each function takes a session and the raw-zone folder and returns a lazy
DataFrame; Catalyst sees the whole plan (scans, star build, report) and prunes
columns and pushes filters into the Parquet scans. Beside each query sits the
same result written as SQL over the raw tables (DuckDB dialect), used as an
independent check of the DataFrame plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import reports, star
from ledgerflow.sources.tables import RawTables


def _fact(raw: RawTables, account_columns: tuple[str, ...] = ()) -> DataFrame:
    return star.fact_transactions(raw.transactions, raw.accounts, raw.events, account_columns)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: every customer with its id renamed to customer_key."""
    return star.dim_customers(RawTables(spark, data_dir).customers)


def dim_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account dimension: every account with both keys renamed."""
    return star.dim_accounts(RawTables(spark, data_dir).accounts)


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension over the dates on which transactions occurred."""
    return star.dim_dates(RawTables(spark, data_dir).transactions)


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table: transactions with a known account, once per matching event."""
    return _fact(RawTables(spark, data_dir))


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount per customer name and email, largest first."""
    raw = RawTables(spark, data_dir)
    return reports.customer_totals(_fact(raw), star.dim_customers(raw.customers))


def customer_key_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total per customer key."""
    raw = RawTables(spark, data_dir)
    return reports.customer_key_totals(_fact(raw), star.dim_customers(raw.customers))


def customer_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total per customer key and calendar month."""
    raw = RawTables(spark, data_dir)
    return reports.customer_monthly_totals(_fact(raw), star.dim_customers(raw.customers),
                                           star.dim_dates(raw.transactions))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total per calendar day."""
    raw = RawTables(spark, data_dir)
    return reports.period_totals(_fact(raw), star.dim_dates(raw.transactions), "day") \
        .select("date", "date_key", "fact_rows", "total_amount")


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total per calendar month."""
    raw = RawTables(spark, data_dir)
    return reports.period_totals(_fact(raw), star.dim_dates(raw.transactions), "month")


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total per calendar year."""
    raw = RawTables(spark, data_dir)
    return reports.period_totals(_fact(raw), star.dim_dates(raw.transactions), "year")


def totals_by_transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total per exact transaction_type text."""
    return reports.totals_by(_fact(RawTables(spark, data_dir)), "transaction_type")


def totals_by_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, total and mean fraud score per device type."""
    return reports.totals_by_device_type(_fact(RawTables(spark, data_dir)))


def account_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, rows and total per exact account_type text."""
    raw = RawTables(spark, data_dir)
    return reports.account_type_totals(_fact(raw), star.dim_accounts(raw.accounts))


def account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, total and first/last date per account."""
    return reports.account_totals(_fact(RawTables(spark, data_dir)))


def top_fraud_transactions(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k fact rows with the highest fraud score."""
    return reports.top_fraud_transactions(_fact(RawTables(spark, data_dir)), k)


def fact_with_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row with its customer, account and date attributes."""
    raw = RawTables(spark, data_dir)
    owned = reports.accounts_with_owner(raw.accounts, star.dim_customers(raw.customers))
    wide = star.fact_transactions(raw.transactions, owned, raw.events,
                                  ("account_type", "balance", "name", "email"))
    return reports.fact_with_dimensions(wide, star.dim_dates(raw.transactions))


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source against fact rows and amounts per date_key."""
    raw = RawTables(spark, data_dir)
    return reports.fact_reconciliation(raw.transactions, _fact(raw))


def customer_fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: how many transactions carry a high fraud score, and their amount."""
    raw = RawTables(spark, data_dir)
    return reports.customer_fraud_exposure(_fact(raw), star.dim_customers(raw.customers))


def preview_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten rows of the customer dimension."""
    return reports.table_preview(star.dim_customers(RawTables(spark, data_dir).customers), 10)


def preview_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten rows of the fact table, found from a bounded probe of transactions."""
    raw = RawTables(spark, data_dir)
    return reports.fact_preview(raw.transactions, raw.accounts, raw.events, 10)


# ---------------------------------------------------------------------------
# The same results as SQL over the raw tables (DuckDB dialect).

FACT_TRANSACTIONS_SQL = """
SELECT t.transaction_id,
       CAST(year(CAST(t."timestamp" AS DATE)) * 10000 + month(CAST(t."timestamp" AS DATE)) * 100
            + day(CAST(t."timestamp" AS DATE)) AS INTEGER) AS date_key,
       a.account_id AS account_key, a.customer_id AS customer_key,
       t.amount, t.transaction_type, e.device_type, e.fraud_score
FROM account_transactions t
JOIN accounts a ON t.account_id = a.account_id
LEFT JOIN transaction_events e ON t.transaction_id = e.transaction_id
"""

_WITH_FACT = "WITH fact AS (" + FACT_TRANSACTIONS_SQL + ")\n"

DIM_CUSTOMERS_SQL = """
SELECT customer_id AS customer_key, name, email, address, phone FROM customers
"""

DIM_ACCOUNTS_SQL = """
SELECT account_id AS account_key, customer_id AS customer_key, account_type, opened_at, balance
FROM accounts
"""

DIM_DATES_SQL = """
SELECT d AS date, CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day
FROM (SELECT DISTINCT CAST("timestamp" AS DATE) AS d FROM account_transactions)
"""

_WITH_FACT_AND_DATES = ("WITH fact AS (" + FACT_TRANSACTIONS_SQL + "),\n dates AS (" + DIM_DATES_SQL + ")\n")

CUSTOMER_TOTALS_SQL = _WITH_FACT + """
SELECT c.name, c.email, CAST(SUM(f.amount) AS DECIMAL(22,2)) AS total_transaction_amount
FROM fact f JOIN customers c ON f.customer_key = c.customer_id
GROUP BY c.name, c.email
ORDER BY total_transaction_amount DESC NULLS LAST, c.name NULLS FIRST, c.email NULLS FIRST
"""

CUSTOMER_KEY_TOTALS_SQL = _WITH_FACT + """
SELECT c.customer_id AS customer_key, c.name, c.email, COUNT(*) AS fact_rows,
       CAST(SUM(f.amount) AS DECIMAL(22,2)) AS total_amount
FROM fact f JOIN customers c ON f.customer_key = c.customer_id
GROUP BY c.customer_id, c.name, c.email
"""

CUSTOMER_MONTHLY_TOTALS_SQL = _WITH_FACT_AND_DATES + """
SELECT f.customer_key, d.year, d.month, COUNT(*) AS fact_rows,
       CAST(SUM(f.amount) AS DECIMAL(22,2)) AS total_amount
FROM fact f JOIN customers c ON f.customer_key = c.customer_id
JOIN dates d ON f.date_key = d.date_key
GROUP BY f.customer_key, d.year, d.month
"""

DAILY_TOTALS_SQL = _WITH_FACT_AND_DATES + """
SELECT d.date, d.date_key, COUNT(*) AS fact_rows, CAST(SUM(f.amount) AS DECIMAL(22,2)) AS total_amount
FROM fact f JOIN dates d ON f.date_key = d.date_key
GROUP BY d.date, d.date_key
"""

MONTHLY_TOTALS_SQL = _WITH_FACT_AND_DATES + """
SELECT d.year, d.month, COUNT(*) AS fact_rows, CAST(SUM(f.amount) AS DECIMAL(22,2)) AS total_amount
FROM fact f JOIN dates d ON f.date_key = d.date_key
GROUP BY d.year, d.month
"""

YEARLY_TOTALS_SQL = _WITH_FACT_AND_DATES + """
SELECT d.year, COUNT(*) AS fact_rows, CAST(SUM(f.amount) AS DECIMAL(22,2)) AS total_amount
FROM fact f JOIN dates d ON f.date_key = d.date_key
GROUP BY d.year
"""

TOTALS_BY_TRANSACTION_TYPE_SQL = _WITH_FACT + """
SELECT transaction_type, COUNT(*) AS fact_rows, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_amount
FROM fact GROUP BY transaction_type
"""

TOTALS_BY_DEVICE_TYPE_SQL = _WITH_FACT + """
SELECT device_type, COUNT(*) AS fact_rows, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_amount,
       AVG(fraud_score) AS avg_fraud_score
FROM fact GROUP BY device_type
"""

ACCOUNT_TYPE_TOTALS_SQL = _WITH_FACT + """
SELECT a.account_type, COUNT(DISTINCT f.account_key) AS accounts, COUNT(*) AS fact_rows,
       CAST(SUM(f.amount) AS DECIMAL(22,2)) AS total_amount
FROM fact f JOIN accounts a ON f.account_key = a.account_id
GROUP BY a.account_type
"""

ACCOUNT_TOTALS_SQL = _WITH_FACT + """
SELECT account_key, customer_key, COUNT(*) AS fact_rows, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_amount,
       MIN(date_key) AS first_date_key, MAX(date_key) AS last_date_key
FROM fact GROUP BY account_key, customer_key
"""

TOP_FRAUD_TRANSACTIONS_SQL = _WITH_FACT + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY fraud_score DESC, transaction_id ASC, device_type ASC NULLS FIRST,
            date_key ASC NULLS FIRST, account_key ASC NULLS FIRST, customer_key ASC NULLS FIRST,
            amount ASC NULLS FIRST, transaction_type ASC NULLS FIRST) AS INTEGER) AS rank,
       transaction_id, date_key, account_key, customer_key, amount, transaction_type, device_type, fraud_score
FROM fact WHERE fraud_score IS NOT NULL
ORDER BY rank LIMIT 100
"""

FACT_WITH_DIMENSIONS_SQL = _WITH_FACT_AND_DATES + """
SELECT f.transaction_id, f.date_key, f.account_key, f.customer_key, f.amount, f.transaction_type,
       f.device_type, f.fraud_score, c.name, c.email, a.account_type, a.balance,
       d.date, d.year, d.month, d.day
FROM fact f
JOIN customers c ON f.customer_key = c.customer_id
JOIN accounts a ON f.account_key = a.account_id
JOIN dates d ON f.date_key = d.date_key
"""

FACT_RECONCILIATION_SQL = _WITH_FACT + """,
src AS (
  SELECT CAST(year(CAST("timestamp" AS DATE)) * 10000 + month(CAST("timestamp" AS DATE)) * 100
              + day(CAST("timestamp" AS DATE)) AS INTEGER) AS date_key, amount
  FROM account_transactions),
s AS (SELECT date_key, COUNT(*) AS n, SUM(amount) AS amt FROM src GROUP BY date_key),
g AS (SELECT date_key, COUNT(*) AS n, SUM(amount) AS amt FROM fact GROUP BY date_key)
SELECT COALESCE(s.date_key, g.date_key) AS date_key,
       COALESCE(s.n, 0) AS source_rows, CAST(s.amt AS DECIMAL(22,2)) AS source_amount,
       COALESCE(g.n, 0) AS fact_rows, CAST(g.amt AS DECIMAL(22,2)) AS fact_amount
FROM s FULL OUTER JOIN g ON s.date_key IS NOT DISTINCT FROM g.date_key
"""

CUSTOMER_FRAUD_EXPOSURE_SQL = _WITH_FACT + """
SELECT c.customer_id AS customer_key, c.name, c.email, COUNT(*) AS fact_rows,
       COUNT(*) FILTER (WHERE f.fraud_score >= 0.8) AS risky_rows,
       CAST(SUM(CASE WHEN f.fraud_score >= 0.8 THEN f.amount END) AS DECIMAL(22,2)) AS risky_amount,
       MAX(f.fraud_score) AS max_fraud_score
FROM fact f JOIN customers c ON f.customer_key = c.customer_id
GROUP BY c.customer_id, c.name, c.email
"""
