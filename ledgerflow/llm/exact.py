"""Exact copies of texts: sorted runs of digests, merged over a tree of partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import read_table
from ledgerflow.session import shared_dir

FAN_IN = 16
# Texts are taken as equal if all three agree: the digest names them, length and checksum verify it.
TEXT = ["digest", "bytes", "checksum"]


def digest_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, run, digest, bytes, checksum) of every row; the rows of one input partition are one run."""
    text = F.coalesce("text", F.lit(""))
    shared_dir(docs.sparkSession)  # make sure a checkpoint folder exists
    return docs.select("doc_id", F.spark_partition_id().alias("run"), F.unhex(F.sha2(text, 256)).alias("digest"),
                       F.octet_length(text).alias("bytes"), F.xxhash64(text).alias("checksum")).checkpoint()


def merge_runs(runs: DataFrame) -> DataFrame:
    """One entry for each text of a run: the identifier that stays and the number of rows.

    The identifier is held in a struct, which Spark can only aggregate by sorting. So runs are sorted where they
    lie, dealt out by digest and merged in order, with one text at a time in memory.
    """
    return runs.groupBy("run", *TEXT).agg(F.max("keep").alias("keep"), F.sum("size").alias("size"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) by identical text: doc_id, keep_id, group_size, kept, text_sha256.

    The row with the largest doc_id of a group stays. Null counts as the empty text. A row without doc_id stays only
    if its whole group has none; rows that repeat both id and text share their fate. An empty table gives an empty
    result.

    Each input partition starts as one run. A level merges up to ``FAN_IN`` runs into one, so a few levels join any
    number of partitions, and a text that fills a third of all rows is one entry for each run from the first level
    on. The answers go back by run and text: no task meets more copies than its run held.
    """
    rows = digest_runs(docs)
    first = merge_runs(rows.withColumn("keep", F.struct("doc_id")).withColumn("size", F.lit(1)))
    merged, last = first, rows.agg(F.max("run")).first()[0] or 0
    while last:
        merged, last = merge_runs(merged.withColumn("run", F.expr(f"run div {FAN_IN}"))), last // FAN_IN
    answers = first.select("run", *TEXT).join(merged.drop("run"), TEXT)
    return rows.join(answers, ["run", *TEXT]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep.doc_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents of the corpus."""
    return exact_copies(read_table(spark, data_dir, "documents"))
