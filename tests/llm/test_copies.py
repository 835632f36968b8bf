"""Exact copies against plain grouping, on made-up rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerflow.llm.exact import document_copies, exact_copies


def grouped(rows):
    """(doc_id, keep_id, group_size, kept, text_sha256) by a plain dictionary."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = groups[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        out.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=repr)


def test_copies_equal_plain_grouping_over_many_runs(spark):
    texts = ["one", "One", "one ", "é", "é", "", None, "long " * 50_000]
    rows = [(i, "hot" if i % 3 == 0 else texts[i % 8] if i % 5 else f"text {i // 2}") for i in range(600)]
    rows += [(None, "hot"), (None, "no id"), (None, "no id"), (7, rows[7][1])]  # missing and repeated ids
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit(1)).withColumn("run", F.lit(2))
    for partitions in (1, 40):
        got = exact_copies(docs.repartition(partitions))
        assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
        assert sorted(map(tuple, got.collect()), key=repr) == grouped(rows)
    assert exact_copies(docs.limit(0)).count() == 0


def test_copies_among_given_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    assert sorted(map(tuple, document_copies(spark, odd_dir).collect()), key=repr) == grouped([tuple(r) for r in docs.collect()])


def test_the_merge_runs_without_python(spark):
    plan = exact_copies(spark.range(9).select(F.col("id").alias("doc_id"), F.lit("x").alias("text")))
    shown = plan._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" in shown and "Python" not in shown and "Arrow" not in shown
