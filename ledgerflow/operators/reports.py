"""Analyst reports over the star schema.

Every report that goes through a dimension first aggregates the fact by the join
key (partial aggregation runs map-side, so a hot account or customer is reduced
before the shuffle), then joins the much smaller result to the dimension. Sums of
DECIMAL(12,2) amounts are DECIMAL(22,2); re-summing partial sums widens the type,
so results are cast back to DECIMAL(22,2), which always holds the exact total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


TOTAL = "decimal(22,2)"


def _fact_by(fact: DataFrame, *keys: str) -> DataFrame:
    """Fact rows and summed amount per key (nulls skipped; null when all are null)."""
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("fact_rows"),
                                   F.sum("amount").alias("total_amount"))


def _resum(col: str = "total_amount") -> F.Column:
    return F.sum(col).cast(TOTAL).alias(col)


def customer_totals(fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Total amount per exact (name, email), largest first, null totals last.

    Customers sharing a name and email merge into one row; facts whose
    customer_key is null or unknown drop out at the inner join.
    """
    per_key = _fact_by(fact.where(F.col("customer_key").isNotNull()), "customer_key")
    joined = per_key.join(customers_dim.select("customer_key", "name", "email"), "customer_key")
    totals = joined.groupBy("name", "email").agg(
        F.sum("total_amount").cast(TOTAL).alias("total_transaction_amount"))
    return totals.orderBy(F.desc_nulls_last("total_transaction_amount"),
                          F.asc_nulls_first("name"), F.asc_nulls_first("email"))


def customer_key_totals(fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Rows and total per customer key, so customers sharing a name stay apart."""
    per_key = _fact_by(fact.where(F.col("customer_key").isNotNull()), "customer_key")
    return (per_key.join(customers_dim.select("customer_key", "name", "email"), "customer_key")
            .select("customer_key", "name", "email", "fact_rows",
                    F.col("total_amount").cast(TOTAL).alias("total_amount")))


def customer_monthly_totals(fact: DataFrame, customers_dim: DataFrame, dates_dim: DataFrame) -> DataFrame:
    """Rows and total per customer key and calendar month, through both dimensions."""
    per_key = _fact_by(fact.where(F.col("customer_key").isNotNull() & F.col("date_key").isNotNull()),
                       "customer_key", "date_key")
    known = per_key.join(customers_dim.select("customer_key"), "customer_key", "left_semi")
    dated = known.join(dates_dim.select("date_key", "year", "month"), "date_key")
    return dated.groupBy("customer_key", "year", "month").agg(F.sum("fact_rows").alias("fact_rows"), _resum())


def period_totals(fact: DataFrame, dates_dim: DataFrame, grain: str) -> DataFrame:
    """Rows and total per calendar period: grain is "day", "month" or "year".

    Facts with a null date_key drop out at the inner join to the date dimension.
    """
    keys = {"day": ["date", "date_key"], "month": ["year", "month"], "year": ["year"]}[grain]
    per_day = _fact_by(fact.where(F.col("date_key").isNotNull()), "date_key")
    dated = per_day.join(dates_dim.select("date_key", *[k for k in ("date", "year", "month")
                                                        if k in keys]), "date_key")
    return dated.groupBy(*keys).agg(F.sum("fact_rows").alias("fact_rows"), _resum())


def totals_by(fact: DataFrame, column: str) -> DataFrame:
    """Rows and total per exact value of a fact column; null is its own group."""
    return fact.groupBy(column).agg(F.count(F.lit(1)).alias("fact_rows"),
                                    F.sum("amount").cast(TOTAL).alias("total_amount"))


def totals_by_device_type(fact: DataFrame) -> DataFrame:
    """Volume and mean fraud score per device type (no event gives the null group)."""
    return fact.groupBy("device_type").agg(F.count(F.lit(1)).alias("fact_rows"),
                                           F.sum("amount").cast(TOTAL).alias("total_amount"),
                                           F.avg("fraud_score").alias("avg_fraud_score"))


def account_type_totals(fact: DataFrame, accounts_dim: DataFrame) -> DataFrame:
    """Accounts, rows and total per exact account_type text, through the account dimension."""
    per_account = _fact_by(fact.where(F.col("account_key").isNotNull()), "account_key")
    typed = per_account.join(accounts_dim.select("account_key", "account_type"), "account_key")
    return typed.groupBy("account_type").agg(F.count_distinct("account_key").alias("accounts"),
                                             F.sum("fact_rows").alias("fact_rows"), _resum())


def account_totals(fact: DataFrame) -> DataFrame:
    """Rows, total and first/last date key per account."""
    return fact.groupBy("account_key", "customer_key").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("amount").cast(TOTAL).alias("total_amount"),
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
    ).select("account_key", "customer_key", "fact_rows", "total_amount", "first_date_key", "last_date_key")


def top_fraud_transactions(fact: DataFrame, k: int = 100) -> DataFrame:
    """The k fact rows with the highest fraud score, ranked 1..k.

    Ordered by fraud_score descending, transaction_id ascending, device_type
    ascending with nulls first, then the other columns ascending. The limit runs
    as a per-partition top-k followed by one merge of at most k rows per partition,
    so the ranking window only ever sees k rows.
    """
    order = [F.desc("fraud_score"), F.asc("transaction_id"), F.asc_nulls_first("device_type"),
             F.asc_nulls_first("date_key"), F.asc_nulls_first("account_key"),
             F.asc_nulls_first("customer_key"), F.asc_nulls_first("amount"),
             F.asc_nulls_first("transaction_type")]
    top = fact.where(F.col("fraud_score").isNotNull()).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "transaction_id", "date_key", "account_key", "customer_key", "amount",
                         "transaction_type", "device_type", "fraud_score")


def accounts_with_owner(accounts: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Accounts carrying their owner's name and email; accounts without a known owner drop out.

    Joining the customer attributes to the account side (far smaller than the
    transactions) lets the fact pick them up in its one account join, instead
    of joining the whole fact to customers on a key a hot account makes hot.
    """
    owners = customers_dim.select(F.col("customer_key").alias("customer_id"), "name", "email")
    return accounts.join(owners, "customer_id")


def fact_with_dimensions(wide_fact: DataFrame, dates_dim: DataFrame) -> DataFrame:
    """Each fact row with customer, account and date attributes (all inner joins).

    ``wide_fact`` is the fact built over :func:`accounts_with_owner`, carrying
    account_type, balance, name and email (see
    :func:`ledgerflow.operators.star.fact_transactions` with ``account_columns``);
    the date dimension, one row per calendar day and so bounded in size, is broadcast.
    """
    with_date = wide_fact.join(F.broadcast(dates_dim), "date_key")
    return with_date.select("transaction_id", "date_key", "account_key", "customer_key", "amount",
                            "transaction_type", "device_type", "fraud_score", "name", "email",
                            "account_type", "balance", "date", "year", "month", "day")


def fact_reconciliation(transactions: DataFrame, fact: DataFrame) -> DataFrame:
    """Source rows and amount against fact rows and amount, per date_key (null is one row)."""
    from ledgerflow.functions.dates import date_key, timestamp_to_date

    src = (transactions.select(date_key(timestamp_to_date(F.col("timestamp"))).alias("date_key"), "amount")
           .groupBy("date_key").agg(F.count(F.lit(1)).alias("source_rows"),
                                    F.sum("amount").alias("source_amount")))
    fct = fact.groupBy("date_key").agg(F.count(F.lit(1)).alias("fact_rows"),
                                       F.sum("amount").alias("fact_amount"))
    s, f = src.alias("s"), fct.alias("f")
    both = s.join(f, F.col("s.date_key").eqNullSafe(F.col("f.date_key")), "full_outer")
    return both.select(
        F.coalesce(F.col("s.date_key"), F.col("f.date_key")).alias("date_key"),
        F.coalesce(F.col("source_rows"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.col("source_amount").cast(TOTAL).alias("source_amount"),
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
        F.col("fact_amount").cast(TOTAL).alias("fact_amount"),
    )


def customer_fraud_exposure(fact: DataFrame, customers_dim: DataFrame, risky_score: float = 0.8) -> DataFrame:
    """Per customer: fact rows, rows scored at or above ``risky_score``, their amount and the top score.

    Fraud scores come from the event enrichment, so rows without an event are
    counted but never risky. Aggregated per customer key before the join.
    """
    risky = F.col("fraud_score") >= F.lit(risky_score)
    per_key = fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(risky).alias("risky_rows"),
        F.sum(F.when(risky, F.col("amount"))).cast(TOTAL).alias("risky_amount"),
        F.max("fraud_score").alias("max_fraud_score"))
    return per_key.join(customers_dim.select("customer_key", "name", "email"), "customer_key").select(
        "customer_key", "name", "email", "fact_rows", "risky_rows", "risky_amount", "max_fraud_score")


def table_preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any n rows of a table, as analysts glance at a freshly built table."""
    return df.limit(n)


def fact_preview(transactions: DataFrame, accounts: DataFrame, events: DataFrame, n: int = 10,
                 probe: int = 1000) -> DataFrame:
    """Any n fact rows, without building the whole fact table.

    ``probe`` transactions are read once and held fixed; only their accounts and
    event documents are then looked up, so every row found is a complete fact row.
    Should they give fewer than n rows, the full fact is limited instead.
    """
    from ledgerflow.operators.star import fact_transactions

    spark = transactions.sparkSession
    t = transactions.select("transaction_id", "account_id", "transaction_type", "amount", "timestamp")
    sample = spark.createDataFrame(t.limit(probe).collect(), t.schema)
    acc = accounts.join(F.broadcast(sample.select("account_id").distinct()), "account_id", "left_semi")
    ev = events.join(F.broadcast(sample.select("transaction_id")), "transaction_id", "left_semi")
    found = fact_transactions(sample, acc, ev).limit(n)
    rows = found.collect()
    if len(rows) < n:
        return fact_transactions(transactions, accounts, events).limit(n)
    return spark.createDataFrame(rows, found.schema)
