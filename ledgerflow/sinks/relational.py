"""Loading the relational copies into standing tables that keep what they hold.

The source database declares keys, references and text lengths; plain Parquet tables enforce none of them. So every
row is judged before it is stored: it is inserted, its key is present already, or it is refused for a reason.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow import schemas
from ledgerflow.operators import quality
from ledgerflow.operators.joins import join_by_key
from ledgerflow.session import work_dir
from ledgerflow.sources.tables import read_if_written

INSERTED, PRESENT = "inserted", "present"


class Relation(NamedTuple):
    """A target table: its name and that of its source, columns, primary key and reference (column, parent table)."""

    name: str
    source: str
    schema: StructType
    key: str
    reference: tuple[str, str] | None = None


# Parents come before their children.
RELATIONS = (Relation("customers", "customers", schemas.CUSTOMERS, "customer_id"),
             Relation("accounts", "accounts", schemas.ACCOUNTS, "account_id", ("customer_id", "customers")),
             Relation("transactions", "account_transactions", schemas.TRANSACTIONS, "transaction_id",
                      ("account_id", "accounts")))


def judge(rows: DataFrame, relation: Relation, root: str) -> DataFrame:
    """Add ``outcome``: inserted, present, or the reason for which a row is refused (too_long, missing_parent).

    A reference may name any stored parent, of this load or an earlier one. Of rows that repeat a key within one load,
    one is inserted.
    """
    spark, key = rows.sparkSession, relation.key
    refused = F.when(quality.too_long_rows(rows, relation.source), F.lit("too_long"))
    if relation.reference:
        column, parent = relation.reference
        parents = spark.read.parquet(f"{root}/{parent}").select(F.col(column), F.lit(True).alias("_parent"))
        rows = join_by_key(rows, parents, column, "left")
        refused = refused.when(F.col(column).isNotNull() & F.col("_parent").isNull(), F.lit("missing_parent"))
    rows = rows.withColumn("_refused", refused)
    stored = read_if_written(spark, f"{root}/{relation.name}")
    if stored is not None:
        rows = rows.join(stored.select(key, F.lit(True).alias("_stored")), key, "left")
    else:
        rows = rows.withColumn("_stored", F.lit(None).cast("boolean"))
    first = F.row_number().over(Window.partitionBy(key).orderBy(F.asc_nulls_first("_refused"))) == 1
    outcome = F.coalesce("_refused", F.when(F.col("_stored").isNull() & first, INSERTED).otherwise(PRESENT))
    return rows.select(*relation.schema.fieldNames(), outcome.alias("outcome"))


def load_relation(rows: DataFrame, relation: Relation, root: str) -> dict[str, int]:
    """Insert the rows whose key is not stored yet; set refused rows aside once, in ``<name>_rejects``.

    Returns the number of rows by outcome. Stored rows are never touched. Judgements are written down before anything
    is inserted, so a load that stops half way is completed by running it again.
    """
    spark, target = rows.sparkSession, f"{root}/{relation.name}"
    judged_path = f"{work_dir(spark, 'relational_load')}/{relation.name}"
    judge(rows, relation, root).write.parquet(judged_path)
    judged = spark.read.parquet(judged_path)
    judged.where(F.col("outcome") == INSERTED).drop("outcome").write.mode("append").parquet(target)
    refused = judged.where(~F.col("outcome").isin(INSERTED, PRESENT)).withColumnRenamed("outcome", "reject_reason")
    aside = read_if_written(spark, f"{target}_rejects")
    if aside is not None:
        refused = refused.join(aside.select(relation.key, "reject_reason"), [relation.key, "reject_reason"], "left_anti")
    refused.select(*relation.schema.fieldNames(), "reject_reason").write.mode("append").parquet(f"{target}_rejects")
    return {r.outcome: r["count"] for r in judged.groupBy("outcome").count().collect()}


def load_relations(sources: dict[str, DataFrame], root: str) -> dict[str, tuple[int, int, int]]:
    """Load all relations (source name to rows), each parent before its children: inserted, present, refused by name."""
    results = {}
    for relation in RELATIONS:
        counts = load_relation(sources[relation.source], relation, root)
        inserted, present = counts.get(INSERTED, 0), counts.get(PRESENT, 0)
        results[relation.name] = (inserted, present, sum(counts.values()) - inserted - present)
    return results
