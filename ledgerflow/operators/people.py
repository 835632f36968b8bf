"""Recognising customers who were registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import join_by_key


def persons(customers: DataFrame) -> DataFrame:
    """(customer_id, person_key, registrations) for every customer row.

    Rows are one person if name and email are equal without outer spaces and in lower case; a row that lacks either
    stands alone. person_key is the smallest customer_id of the person. Only people with several registrations are
    looked up again, so a name and email that many rows share are one row in the join.
    """
    who = customers.select("customer_id", F.struct(F.lower(F.trim("name")).alias("name"),
                                                   F.lower(F.trim("email")).alias("email")).alias("who"))
    who = who.withColumn("who", F.when(F.col("who.name").isNotNull() & F.col("who.email").isNotNull(), F.col("who")))
    several = (who.where(F.col("who").isNotNull()).groupBy("who")
               .agg(F.min("customer_id").alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1"))
    return join_by_key(who, several, "who", "left").select(
        "customer_id", F.coalesce("first", "customer_id").alias("person_key"),
        F.coalesce("rows", F.lit(1)).cast("bigint").alias("registrations"))


def accounts_of_persons(accounts: DataFrame, known: DataFrame) -> DataFrame:
    """Accounts whose owner is the person's key; null and unknown owners stay as they are."""
    merged = known.where("customer_id <> person_key").select("customer_id", "person_key")
    owned = join_by_key(accounts, merged, "customer_id", "left")
    return owned.withColumn("customer_id", F.coalesce("person_key", "customer_id")).select(*accounts.columns)
