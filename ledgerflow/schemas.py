"""Declared schemas of the sources and the star tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(12, 2)

CUSTOMERS = StructType([
    StructField("customer_id", LongType()),
    StructField("name", StringType()),
    StructField("email", StringType()),
    StructField("phone", StringType()),
    StructField("address", StringType()),
])

ACCOUNTS = StructType([
    StructField("account_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("account_type", StringType()),
    StructField("balance", MONEY),
    StructField("opened_at", TimestampNTZType()),
])

TRANSACTIONS = StructType([
    StructField("transaction_id", LongType()),
    StructField("account_id", LongType()),
    StructField("transaction_type", StringType()),
    StructField("amount", MONEY),
    StructField("timestamp", TimestampNTZType()),
])

GEOLOCATION = StructType([
    StructField("country", StringType()),
    StructField("city", StringType()),
])

# The event documents carry no schema of their own; this is the one they are read with.
TRANSACTION_EVENTS = StructType([
    StructField("transaction_id", LongType()),
    StructField("device_type", StringType()),
    StructField("ip_address", StringType()),
    StructField("geolocation", GEOLOCATION),
    StructField("fraud_score", DoubleType()),
])

PAYMENT_MESSAGES = StructType([
    StructField("seq", LongType()),
    StructField("enqueued_at", TimestampNTZType()),
    StructField("body", StringType()),
])

# Primary key of each relational source table.
PRIMARY_KEYS = {
    "customers": "customer_id",
    "accounts": "account_id",
    "account_transactions": "transaction_id",
}

# Declared VARCHAR lengths of the relational schema: (table, column) -> max characters.
DECLARED_LENGTHS = {
    ("customers", "name"): 100,
    ("customers", "email"): 100,
    ("customers", "phone"): 20,
    ("accounts", "account_type"): 50,
    ("account_transactions", "transaction_type"): 20,
}

PII_COLUMNS = ("name", "email", "address", "phone")
