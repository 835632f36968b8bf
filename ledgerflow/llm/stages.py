"""Stages of a corpus pipeline: each takes (spark, docs, data_dir) and returns the documents that go on.

All but the last return the columns of documents. An empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, language, mixing, quality, simhash
from ledgerflow.llm.corpus import read_table

LEAST_LANGUAGE_SHARE = 0.3
ENCODER_MEMORY = 0.25  # the workers still hold what earlier stages left


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the co-trained classifier does not reject."""
    score = quality.quality_of(spark, quality.fit_quality(docs, read_table(spark, data_dir, "labels")))
    return docs.filter(score("text", "source", "lang")["score"] >= quality.KEEP_FROM)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose words look like those of the known languages, a fair share of them in one language."""
    predict = language.language_of(spark, language.fit_languages(docs))
    least, found = language.least_familiar(docs, predict), predict("text")
    return docs.filter((found["score"] >= LEAST_LANGUAGE_SHARE) & (found["familiar"] >= least))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Ids may be missing or repeated, so rows are told apart by id and fingerprint together; of rows that share both,
    one stays.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "code")).alias("first")
    kept = simhash.near_duplicates(docs).groupBy("component_id").agg(first)
    row = F.struct("doc_id", simhash.fingerprint_of()("text").alias("code"))
    rows = docs.select(row.alias("row"), F.struct(*docs.columns).alias("document")).dropDuplicates(["row"])
    return rows.join(kept.select(F.struct("first.doc_id", "first.code").alias("row")), "row", "left_semi").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix by source takes them: not at all, once or twice."""
    _, mix, _ = mixing.mix_documents(docs)
    rows = docs.select("doc_id", F.array("source").alias("members"), F.struct(*docs.columns).alias("document"))
    copies = mix.copies(rows).filter("copies > 0")
    return copies.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to its text."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encode = bpe.tokenizer(spark, ranks, texts_back=False, memory=ENCODER_MEMORY, stay_warm=False)
    return docs.select("doc_id", "lang", "source", encode("text").alias("tokens")).select(
        "doc_id", "lang", "source", "tokens.ids", F.size("tokens.ids").alias("n_tokens"), "tokens.exact")
