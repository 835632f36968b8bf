"""Star-schema builders: three dimensions and the transaction fact.

No cleaning happens here: text is copied as it is, duplicates stay, and only the
inner join to accounts removes rows (transactions with a null or unknown account).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import date_key, date_parts, timestamp_to_date

FACT_COLUMNS = ["transaction_id", "date_key", "account_key", "customer_key", "amount",
                "transaction_type", "device_type", "fraud_score"]


def dim_customers(customers: DataFrame) -> DataFrame:
    """Every customer row with its id renamed; address comes before phone."""
    return customers.select(F.col("customer_id").alias("customer_key"), "name", "email",
                            "address", "phone")


def dim_accounts(accounts: DataFrame) -> DataFrame:
    """Every account row with both keys renamed; unknown or null owners are kept."""
    return accounts.select(F.col("account_id").alias("account_key"),
                           F.col("customer_id").alias("customer_key"),
                           "account_type", "opened_at", "balance")


def distinct_dates(transactions: DataFrame) -> DataFrame:
    """Distinct calendar dates of all transactions; a null timestamp yields one null row."""
    return transactions.select(timestamp_to_date(F.col("timestamp")).alias("date")).distinct()


def dim_dates(transactions: DataFrame) -> DataFrame:
    """Date dimension over observed dates only (not a full calendar).

    Dates come from every transaction, including those whose account is unknown.
    The distinct is a partial/final hash aggregate: map-side it keeps one row per
    date, so the shuffle carries at most (tasks x dates) rows.
    """
    d = F.col("date")
    return distinct_dates(transactions).select(d, date_key(d).alias("date_key"), *date_parts(d))


def fact_transactions(transactions: DataFrame, accounts: DataFrame, events: DataFrame,
                      account_columns: tuple[str, ...] = ()) -> DataFrame:
    """Transactions with a known account, enriched from their event documents.

    Inner join to accounts on account_id, then left join to events on
    transaction_id: a transaction with k matching events gives k rows, with none
    it gives one row with null device_type and fraud_score. Only the columns the
    fact needs are selected, so the scans read nothing else.

    ``account_columns`` carries extra account attributes (for example
    account_type and balance) through the same join, for star joins that would
    otherwise join the fact to the account dimension a second time.

    The account join is the skewed one: a single account may hold a large share
    of all transactions. Adaptive execution splits such a partition by its size.
    """
    t = transactions.select("transaction_id", "account_id", "transaction_type", "amount", "timestamp")
    a = accounts.select("account_id", "customer_id", *account_columns)
    e = events.select("transaction_id", "device_type", "fraud_score")
    joined = t.join(a, "account_id").join(e, "transaction_id", "left")
    return joined.select(
        "transaction_id",
        date_key(timestamp_to_date(F.col("timestamp"))).alias("date_key"),
        F.col("account_id").alias("account_key"),
        F.col("customer_id").alias("customer_key"),
        "amount", "transaction_type", "device_type", "fraud_score", *account_columns,
    )


def flatten_documents(events: DataFrame) -> DataFrame:
    """Event documents with geolocation flattened into plain country and city columns."""
    return events.select("transaction_id", "device_type", "ip_address",
                         F.col("geolocation.country").alias("country"), F.col("geolocation.city").alias("city"),
                         "fraud_score")


def nest_documents(flat: DataFrame) -> DataFrame:
    """The inverse of :func:`flatten_documents`: country and city back into geolocation.

    A geolocation that was null comes back as one whose fields are null.
    """
    return flat.select("transaction_id", "device_type", "ip_address",
                       F.struct("country", "city").alias("geolocation"), "fraud_score")
