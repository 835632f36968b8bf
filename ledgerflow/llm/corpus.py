"""Reading corpus tables and choosing bounded training samples from their labels."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import release_memory


BATCH_BYTES = 8 << 20


def limit_batches(spark: SparkSession) -> None:
    """Let batches of rows that go to Python end at ``BATCH_BYTES``: ten thousand long texts are too much at once."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the corpus; from then on the session hands its rows to Python in batches of bounded size."""
    limit_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that models never learn from: CRC-32 of the id's text, modulo 4, is 2."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Rows picked by a hash of ``key``: all up to ``max_rows``, else about that many, the same ones each run."""
    share = min(1.0, max_rows / max(1, rows.count()))
    return rows.filter(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) < int(share * 1_000_000))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Documents (with ``label``) that are labelled and not held out; at most about ``max_rows``.

    The chosen ids are few enough to be broadcast, so documents are read once and not shuffled.
    """
    known = labels.select("doc_id", label).filter(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
    chosen = bounded_sample(known, "doc_id", max_rows).dropDuplicates(["doc_id"])
    return docs.drop(label).join(F.broadcast(chosen), "doc_id")


def fit_in_task(rows: DataFrame, fit: Callable[[pa.Table], Any]) -> Any:
    """Fit a model on a bounded training sample inside one executor task; only the fitted model reaches the driver."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            model = pickle.dumps(fit(pa.Table.from_batches(batches)))
            del batches
            release_memory()
            yield pa.record_batch({"model": pa.array([model], pa.binary())})

    fitted = rows.repartition(1).mapInArrow(task, "model binary").collect()
    return pickle.loads(fitted[0].model) if fitted else None
