"""A standing star schema that is brought up to date from newly delivered rows, in whatever order they arrive."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import date_key, timestamp_to_date
from ledgerflow.operators import star
from ledgerflow.plans.jobs import StarSources
from ledgerflow.session import shared_dir
from ledgerflow.sinks.files import write_tables
from ledgerflow.sources.tables import read_if_written

MONTH = 100


class StandingStar:
    """Star tables under one folder, updated delivery by delivery.

    Dimensions, and the columns of transactions and event documents that facts need, are kept in one folder for each
    delivery. Facts are partitioned by period. A delivery touches the transactions that it brings, those whose event
    documents it brings and those whose account it brings; only periods with such transactions are written again. The
    tables end as one build from all rows would leave them, however the rows were spread over deliveries.

    A delivery is known by its name and loaded once. One that stopped half way is completed by loading it again, also
    after others. Loads must not run at the same time.

    ``period`` divides date keys like 20250731: 100 makes a partition of each month, 1 of each day. Days suit tables so
    large that a day fills several files. It must stay the same for one folder.
    """

    def __init__(self, spark: SparkSession, root: str, period: int = MONTH):
        self.spark, self.root, self.period = spark, root.rstrip("/"), period
        shared_dir(spark)  # makes sure that checkpoints have a folder

    def load(self, delivery: str, rows: StarSources) -> bool:
        """Bring all four tables up to date with the rows of ``delivery``; False if it was loaded before."""
        loads = self._stored("loads")
        if loads is not None and not loads.where(F.col("name") == delivery).isEmpty():
            return False
        number = 1 + (loads.count() if loads is not None else 0)
        self._keep(delivery, {
            "dim_customers": star.dim_customers(rows.customers),
            "dim_accounts": star.dim_accounts(rows.accounts),
            "dim_dates": star.dim_dates(rows.transactions),
            "transactions": rows.transactions.select("transaction_id", "account_id", "transaction_type", "amount", "timestamp"),
            "events": rows.events.select("transaction_id", "device_type", "fraud_score"),
        })
        self._update_facts(rows, number)
        self._keep(delivery, {"loads": self.spark.createDataFrame([(delivery, number)], "name string, number int")})
        return True

    def dim_customers(self) -> DataFrame:
        return self._stored("dim_customers")

    def dim_accounts(self) -> DataFrame:
        return self._stored("dim_accounts")

    def dim_dates(self) -> DataFrame:
        """Every date once; each delivery keeps its own few."""
        return self._stored("dim_dates").distinct()

    def fact_transactions(self) -> DataFrame:
        """The fact rows, with ``changed_in``: the number of the load that last changed the rows of the transaction."""
        facts = self._stored("fact_transactions")
        if facts is None:  # no transaction has an account yet
            facts = self._build(self._stored("transactions"), self._stored("events")).withColumn("changed_in", F.lit(0))
        return facts.select(*star.FACT_COLUMNS, "changed_in")

    def _stored(self, table: str) -> DataFrame | None:
        rows = read_if_written(self.spark, f"{self.root}/{table}")
        return None if rows is None else rows.drop("delivery")

    def _keep(self, delivery: str, tables: dict[str, DataFrame]) -> None:
        """Write a delivery's part of each table, in place of an earlier attempt at the same delivery."""
        write_tables({f"{table}/delivery={quote(delivery, safe='')}": rows for table, rows in tables.items()}, self.root)

    def _build(self, transactions: DataFrame, events: DataFrame) -> DataFrame:
        accounts = self.dim_accounts().withColumnsRenamed({"account_key": "account_id", "customer_key": "customer_id"})
        return star.fact_transactions(transactions, accounts, events)

    def _update_facts(self, rows: StarSources, number: int) -> None:
        transactions, events = self._stored("transactions"), self._stored("events")
        if self._stored("fact_transactions") is None:
            facts = self._build(transactions, events).withColumn("changed_in", F.lit(number))
        else:
            of_new_accounts = transactions.join(rows.accounts.select("account_id"), "account_id", "left_semi")
            ids = [part.select("transaction_id") for part in (rows.transactions, rows.events, of_new_accounts)]
            touched = ids[0].union(ids[1]).union(ids[2]).distinct().toDF("touched").checkpoint()

            def pick(table: DataFrame, how: str = "left_semi") -> DataFrame:
                return table.join(touched, F.col("transaction_id").eqNullSafe(F.col("touched")), how)

            changed = pick(transactions)
            period = self._period(date_key(timestamp_to_date(F.col("timestamp"))))
            periods = [p for p, in changed.select(period).distinct().collect()]  # no more than the calendar has
            before = self._stored("fact_transactions").where(F.col("period").isin(periods)).drop("period")
            after = self._build(changed, pick(events))
            facts = pick(before, "left_anti").unionByName(with_last_change(pick(before), after, number))
        (facts.withColumn("period", self._period(F.col("date_key"))).hint("rebalance", "period")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period")
         .parquet(f"{self.root}/fact_transactions"))

    def _period(self, key: Column) -> Column:
        """The partition of a date key; 0 without a date."""
        return F.coalesce(F.floor(key / self.period).cast("int"), F.lit(0))


def with_last_change(before: DataFrame, after: DataFrame, number: int) -> DataFrame:
    """The fact rows ``after`` a load, with ``changed_in``.

    That is ``number`` for transactions whose rows differ from those ``before``, repeats counted, and stays what it was
    for the others.
    """
    both = before.withColumns({"_old": F.lit(1), "_new": F.lit(0)}).unionByName(
        after.withColumns({"changed_in": F.lit(None).cast("int"), "_old": F.lit(0), "_new": F.lit(1)}))
    rows = both.groupBy(*star.FACT_COLUMNS).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"),
                                                F.max("changed_in").alias("changed_in"))
    one = Window.partitionBy("transaction_id")
    last = F.when(F.max(F.col("_old") != F.col("_new")).over(one), F.lit(number)).otherwise(F.max("changed_in").over(one))
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("_new").cast("int")))
    return rows.withColumn("changed_in", last).withColumn("_copy", repeats).select(*star.FACT_COLUMNS, "changed_in")
