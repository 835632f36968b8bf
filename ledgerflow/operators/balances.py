"""Account balances over time: signed activity, drift, statements and month ends.

A deposit raises a balance; a withdrawal or a transfer lowers it, since a transfer is booked on the account that pays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.joins import tasks_for
from ledgerflow.operators.ordered import sorted_ranges, with_previous, with_running_totals

SUM = "decimal(22,2)"
RAISING, LOWERING = ("deposit",), ("withdrawal", "transfer")


def signed_amount(transaction_type: Column, amount: Column) -> Column:
    """The amount as it moves the balance; null if there is no amount or the type is none of the known ones.

    The type is read without regard to case and outer spaces. A negative amount keeps its sign, so it works the
    other way round.
    """
    kind = F.lower(F.trim(transaction_type))
    return F.when(kind.isin(*RAISING), amount).when(kind.isin(*LOWERING), (-amount).cast("decimal(12,2)"))


def balance_drift(accounts: DataFrame, transactions: DataFrame, openings: DataFrame) -> DataFrame:
    """Each account's stored balance against its opening balance and its signed transactions.

    Transactions are summed by account first, so the account that holds a large share of them is one row in the join.
    """
    signed = signed_amount(F.col("transaction_type"), F.col("amount"))
    moved = transactions.groupBy("account_id").agg(
        F.coalesce(F.sum(signed), F.lit(0)).cast(SUM).alias("activity"), F.count_if(signed.isNull()).alias("unsigned_rows"))
    rows = (accounts.select("account_id", F.col("balance").alias("stored_balance"))
            .join(openings.select("account_id", "opening_balance"), "account_id", "left")
            .join(moved, "account_id", "left").fillna(0, ["unsigned_rows"])
            .withColumn("activity", F.coalesce("activity", F.lit(0).cast(SUM)))
            .withColumn("expected_balance", (F.col("opening_balance") + F.col("activity")).cast(SUM))
            .withColumn("drift", (F.col("stored_balance") - F.col("expected_balance")).cast(SUM)))
    return rows.select("account_id", "opening_balance", "activity", "expected_balance", "stored_balance", "drift",
                       (F.col("drift") != 0).alias("drifted"), "unsigned_rows")


def account_statement(accounts: DataFrame, transactions: DataFrame, openings: DataFrame,
                      ranges: int | None = None) -> DataFrame:
    """Every transaction of the known accounts in order of time, with the balance it leaves.

    Undated transactions come last, ties go by transaction_id. Transactions without a signed amount are listed and
    leave the balance as it was. Without an opening balance there is none to carry on.
    """
    known = accounts.select("account_id").join(openings.select("account_id", "opening_balance"), "account_id", "left")
    entries = transactions.select(
        "account_id", "transaction_id", "timestamp",
        signed_amount(F.col("transaction_type"), F.col("amount")).alias("signed_amount")).join(known, "account_id")
    entries = sorted_ranges(entries, "account_id", [F.asc_nulls_last("timestamp"), F.asc("transaction_id")], ranges)
    entries = with_running_totals(entries, "account_id", {
        "entry_no": F.lit(1), "moved": F.coalesce("signed_amount", F.lit(0).cast("decimal(12,2)"))})
    return entries.select("account_id", F.col("entry_no").cast("bigint").alias("entry_no"), "transaction_id", "timestamp",
                          "signed_amount", (F.col("opening_balance") + F.col("moved")).cast(SUM).alias("balance_after"))


def monthly_balances(accounts: DataFrame, transactions: DataFrame, openings: DataFrame) -> DataFrame:
    """Money in, money out and closing balance of every account for every month in which the bank had transactions.

    Transactions are summed by account and month first, so what follows has at most one row for each of them. The rows
    are spread over tasks by their number, so that what a task has to sort stays the same for any number of accounts.
    """
    signed = signed_amount(F.col("transaction_type"), F.col("amount"))
    dated = transactions.where(F.col("timestamp").isNotNull()).select(
        "account_id", F.trunc(F.to_date("timestamp"), "month").alias("month"), signed.alias("signed"))
    months = dated.agg(F.sort_array(F.collect_set("month")).alias("months"))
    tasks = tasks_for(transactions.sparkSession, max(
        transactions.count(), accounts.count() * months.select(F.size("months")).first()[0]))
    sums = dated.repartition(tasks, "account_id", "month").groupBy("account_id", "month").agg(
        F.sum(F.when(F.col("signed") > 0, F.col("signed"))).alias("money_in"),
        F.sum(F.when(F.col("signed") < 0, -F.col("signed"))).alias("money_out"))
    zero = F.lit(0).cast(SUM)
    rows = (accounts.select("account_id").join(openings.select("account_id", "opening_balance"), "account_id", "left")
            .select("account_id", "opening_balance", F.explode(months.scalar()).alias("month"))
            .repartition(tasks, "account_id", "month")
            .join(sums, ["account_id", "month"], "left")
            .withColumns({c: F.coalesce(F.col(c).cast(SUM), zero) for c in ("money_in", "money_out")})
            .repartition(tasks, "account_id"))
    through = F.sum(F.col("money_in") - F.col("money_out")).over(
        Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select("account_id", "month", "money_in", "money_out",
                       (F.col("opening_balance") + through).cast(SUM).alias("closing_balance"))


def country_hops(transactions: DataFrame, events: DataFrame, window_minutes: int = 60,
                 ranges: int | None = None) -> DataFrame:
    """Transactions made from another country than the account's last one, at most ``window_minutes`` after it.

    A transaction's country is the one that its event documents name; it has none if they name several or none.
    Transactions without a country, an account or a time are passed over.
    """
    country = events.groupBy("transaction_id").agg(
        F.min("geolocation.country").alias("country"), F.max("geolocation.country").alias("other"))
    country = country.where(F.col("country") == F.col("other")).drop("other")
    placed = (transactions.select("account_id", "transaction_id", "timestamp").dropna()
              .join(country, "transaction_id"))
    placed = sorted_ranges(placed, "account_id", [F.asc("timestamp"), F.asc("transaction_id")], ranges)
    placed = with_previous(placed, "account_id", ["transaction_id", "country", "timestamp"])
    hops = placed.withColumn("gap_us", F.timestamp_diff("MICROSECOND", F.col("previous.timestamp"), F.col("timestamp")))
    return hops.where((F.col("country") != F.col("previous.country")) & (F.col("gap_us") <= window_minutes * 60_000_000)) \
        .select("account_id", "transaction_id", "country", F.col("previous.transaction_id").alias("previous_transaction_id"),
                F.col("previous.country").alias("previous_country"), "gap_us")
