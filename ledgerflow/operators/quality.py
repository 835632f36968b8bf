"""Data-quality checks over the raw copies: keys, references, lengths and duplicates.

The copies enforce none of the source database's constraints, so these checks
restate them as Spark jobs. Each check is an aggregate or an anti-join; counts
are partial aggregates, so a hot key is reduced map-side before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import join_by_key
from ledgerflow.schemas import DECLARED_LENGTHS


def key_occurrences(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are null or held by more than one row, with their row count.

    All null keys form one row with a null key_value.
    """
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("key_value").isNull() | (F.col("occurrences") > 1)).select(
        F.lit(table_name).alias("table_name"), F.col("key_value").cast("bigint").alias("key_value"),
        "occurrences")


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Children whose non-null reference names no parent row (a foreign-key check)."""
    parents = parent.select(F.col(parent_key).alias(child_key))
    return child.where(F.col(child_key).isNotNull()).join(parents, child_key, "left_anti")


def missing_parent_count(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Number of children whose non-null reference names no parent row, as one ``violations`` row.

    Children are first counted per reference (map-side partial aggregation),
    so the anti-join sees one row per distinct reference and no key can be hot.
    """
    per_key = child.where(F.col(child_key).isNotNull()).groupBy(child_key).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_key).alias(child_key))
    missing = per_key.join(parents, child_key, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations"))


def unmatched_events(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Event rows naming no existing transaction (or none at all), counted per id.

    Documents without a transaction id never enter the join (see join_by_key).
    """
    lost = join_by_key(events.select("transaction_id"), transactions.select("transaction_id"),
                       "transaction_id", "left_anti")
    return lost.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("event_rows"))


def event_match_summary(transactions: DataFrame, events: DataFrame) -> DataFrame:
    """How many transactions have exactly n matching event rows, for every n that occurs."""
    per_txn = events.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id") \
        .agg(F.count(F.lit(1)).alias("n"))
    matched = transactions.select("transaction_id").join(per_txn, "transaction_id", "left")
    return matched.groupBy(F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("events_per_transaction")) \
        .agg(F.count(F.lit(1)).alias("transactions"))


def fact_grain_check(fact: DataFrame) -> DataFrame:
    """Transactions held by more than one fact row, with how many distinct full rows.

    Grouping by all columns first treats nulls as equal and collapses identical
    rows before the per-transaction count.
    """
    per_row = fact.groupBy(*fact.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_txn = per_row.groupBy("transaction_id").agg(F.sum("_n").alias("fact_rows"),
                                                    F.count(F.lit(1)).alias("distinct_rows"))
    return per_txn.where(F.col("fact_rows") > 1)


def length_violations(df: DataFrame, table_name: str, key: str, limits: dict[str, int]) -> DataFrame:
    """One row per value longer than its declared length (Unicode code points, untrimmed)."""
    parts = [df.where(F.length(c) > n).select(F.lit(table_name).alias("table_name"),
                                              F.col(key).alias("row_id"), F.lit(c).alias("column_name"),
                                              F.length(c).alias("length"))
             for c, n in limits.items()]
    return reduce(DataFrame.unionByName, parts)


def limits_for(table_name: str) -> dict[str, int]:
    return {c: n for (t, c), n in DECLARED_LENGTHS.items() if t == table_name}


def ddl_violations(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Length violations across tables given as name -> (DataFrame, primary key)."""
    parts = [length_violations(df, name, key, limits_for(name))
             for name, (df, key) in tables.items() if limits_for(name)]
    return reduce(DataFrame.unionByName, parts)


def too_long_rows(df: DataFrame, table_name: str) -> F.Column:
    """Condition: the row has at least one over-long value."""
    conds = [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in limits_for(table_name).items()]
    return reduce(lambda a, b: a | b, conds)


def _cells(df: DataFrame, table: str, checks: dict[str, F.Column]) -> DataFrame:
    """Evaluate several counting aggregates in one pass; one (check, table, violations) row each."""
    row = df.agg(*[c.cast("bigint").alias(name) for name, c in checks.items()])
    stacked = ", ".join(f"'{name}', `{name}`" for name in checks)
    return row.selectExpr(f"stack({len(checks)}, {stacked}) as (check_name, violations)") \
        .select("check_name", F.lit(table).alias("table_name"), "violations")


def _row_and_key_repeats(df: DataFrame, key: str, table: str) -> DataFrame:
    """duplicate_row and repeated_key from one aggregation over whole rows.

    Grouping by every column counts identical rows (partial aggregation
    collapses copies map-side); regrouping those counts by key gives how many
    rows share each non-null key, and both cells come from that one result.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(key).agg(F.sum("_n").alias("_k"), F.sum(F.col("_n") - 1).alias("_copies"))
    repeated = F.when(F.col(key).isNotNull() & (F.col("_k") > 1), F.col("_k"))
    return _cells(per_key, table, {"duplicate_row": F.coalesce(F.sum("_copies"), F.lit(0)),
                                   "repeated_key": F.coalesce(F.sum(repeated), F.lit(0))})


def _count_cell(df: DataFrame, check: str, table: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), "violations")


def quality_summary(customers: DataFrame, accounts: DataFrame, transactions: DataFrame,
                    events: DataFrame) -> DataFrame:
    """One scorecard row per (check, table): 21 rows, zero where clean.

    Null keys, null references and over-long values are counted in one scan per
    table; duplicate rows and repeated keys share one aggregation per table;
    missing parents and transactions without events are anti-joins.
    """
    def null(c: str) -> F.Column:
        return F.count_if(F.col(c).isNull())

    parts = [
        _cells(customers, "customers", {"null_key": null("customer_id"),
                                        "too_long": F.count_if(too_long_rows(customers, "customers"))}),
        _cells(accounts, "accounts", {"null_key": null("account_id"), "null_reference": null("customer_id"),
                                      "too_long": F.count_if(too_long_rows(accounts, "accounts"))}),
        _cells(transactions, "account_transactions", {
            "null_key": null("transaction_id"), "null_reference": null("account_id"),
            "too_long": F.count_if(too_long_rows(transactions, "account_transactions"))}),
        _cells(events, "transaction_events", {"null_key": null("transaction_id")}),
    ]
    for name, df, key in (("customers", customers, "customer_id"), ("accounts", accounts, "account_id"),
                          ("account_transactions", transactions, "transaction_id"),
                          ("transaction_events", events, "transaction_id")):
        parts.append(_row_and_key_repeats(df, key, name))
    refs = [("accounts", accounts, customers, "customer_id"),
            ("account_transactions", transactions, accounts, "account_id"),
            ("transaction_events", events, transactions, "transaction_id")]
    for name, child, parent, k in refs:
        parts.append(missing_parent_count(child, parent, k, k).select(
            F.lit("missing_parent").alias("check_name"), F.lit(name).alias("table_name"),
            F.col("violations").cast("bigint").alias("violations")))
    no_event = transactions.join(events.select("transaction_id"), "transaction_id", "left_anti")
    parts.append(_count_cell(no_event, "no_event", "account_transactions"))
    return reduce(DataFrame.unionByName, parts)
