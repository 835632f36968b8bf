"""Every pipeline stage on made-up rows: what it must drop, what it must keep, and odd rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerflow.llm import language, stages
from ledgerflow.llm.corpus import held_out
from test_operators import ODD, SCHEMA, made_up_docs


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rows, labels = made_up_docs()
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(rows + ODD + ODD[:1], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet"), folder


def test_one_row_of_each_group_stays(spark):
    one, two, three = (" ".join(f"{word}{i}" for i in range(80)) for word in ("ka", "lo", "mi"))
    rows = [(1, one), (5, one), (5, two), (7, two), (7, two), (None, one), (None, three), (None, three), (9, None), (9, "")]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, code int, row string")
    kept = stages.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text or "") for r in kept.collect()) == Counter([(1, one), (5, two), (None, three), (9, "")])


def test_stages_drop_only_what_they_should(spark, corpus):
    docs, folder = corpus
    good = {r.doc_id for r in stages.keep_good(spark, docs, folder).collect()}
    clean = {i for i in range(240) if i % 5}
    assert len(clean - good) <= 4 and len(good - clean - {1002, 1003}) <= 4
    known = {r.doc_id for r in stages.keep_known_languages(spark, docs, folder).collect()}
    assert known == {*range(240), 1003}


def test_documents_in_a_language_never_learnt_go(spark, corpus):
    docs, folder = corpus
    # Made-up words of a third language that no document is tagged with.
    strange = [(2000 + i, " ".join(["zyx", "qwop", "vuzz", "hyqqa", "xip"][i % 4:] * 12)) for i in range(8)]
    foreign = spark.createDataFrame(strange, "doc_id long, text string")
    known = stages.keep_known_languages(spark, docs.unionByName(foreign, allowMissingColumns=True), folder)
    assert {r.doc_id for r in known.select("doc_id").collect()} == {*range(240), 1003}


def test_language_threshold_counts_every_held_out_document(spark):
    docs = spark.range(12_000).selectExpr("id AS doc_id", "string(xxhash64(id) & 1048575) AS text", "'en' AS lang")
    shares = sorted(int(r.text) for r in docs.filter(held_out(F.col("doc_id"))).collect())
    least = language.least_familiar(docs, lambda text: F.struct(F.col(text).cast("double").alias("familiar")))
    assert least == 0.75 * shares[-(-len(shares) // 100) - 1]


def test_stages_take_empty_tables_and_keep_columns(spark, corpus):
    docs, folder = corpus
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns


def test_whole_run_encodes_exactly(spark, corpus):
    docs, folder = corpus
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.count() > 100 and tokens.filter(~F.col("exact")).count() == 0
    assert tokens.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
