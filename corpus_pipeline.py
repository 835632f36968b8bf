"""From raw documents to training tokens, in stages that each store their result.

Low-quality documents and those in no known language go, one document of each near-duplicate group stays, the rest
is mixed by source, and the mix is tokenized. Every stage takes (spark, docs, data_dir) and reads what the previous
one wrote, so a lost executor or a failed run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import stages
from ledgerflow.llm.corpus import read_table
from ledgerflow.session import work_dir

STAGES = [
    ("quality classifier", stages.keep_good),
    ("language identification", stages.keep_known_languages),
    ("near-duplicate removal", stages.drop_near_duplicates),
    ("source mixing", stages.mix_sources),
    ("tokenization", stages.encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents of ``data_dir``; returns the stored result of the last."""
    docs, folder = read_table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
