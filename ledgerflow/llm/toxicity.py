"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

The model is fitted by FTRL-proximal: every coordinate has its own learning rate and an L1 penalty keeps
most weights at exactly zero, so the fitted weights are a short list that is cheap to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.arrays import byte_slices, sigmoid, word_codes
from ledgerflow.llm.corpus import fit_in_task, held_out, read_table, training_rows

HASH_BITS = 22
TRAIN_ROWS = 20_000
TOXIC_FROM = 0.3


def hashed_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text index, feature) of every word, word pair and pair with one word skipped, in lower-cased texts."""
    rows, codes, words = word_codes(pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\p{L}\p{N}]+"))
    word_hash = pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)[codes]
    grams, owners = [word_hash], [rows]
    for gap in (1, 2):
        together = rows[gap:] == rows[:-gap]
        pair = word_hash[:-gap] * np.uint64(0x9E3779B97F4A7C15) + word_hash[gap:] * np.uint64(2 * gap + 1)
        grams.append((pair ^ (pair >> np.uint64(29)))[together] * np.uint64(0xBF58476D1CE4E5B9))
        owners.append(rows[gap:][together])
    return np.concatenate(owners), (np.concatenate(grams) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def gram_features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The distinct features of each text, in rising order."""
    for batch in texts:
        parts = []
        for part in byte_slices(batch):
            rows, features = hashed_grams(part)
            pairs = np.unique((rows << HASH_BITS) | features)
            ends = np.searchsorted(pairs, np.arange(len(part) + 1) << HASH_BITS)
            values = (pairs & ((1 << HASH_BITS) - 1)).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values)))
        yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def fit_ftrl(features: list[np.ndarray], labels: np.ndarray, epochs: int = 5, alpha: float = 3.0, beta: float = 1.0,
             l1: float = 3.0, l2: float = 1.0) -> tuple[np.ndarray, np.ndarray, float]:
    """Nonzero coordinates, their weights and the bias after ``epochs`` passes over rows of distinct features."""
    used, compact = np.unique(np.concatenate(features), return_inverse=True)
    bias = len(used)
    rows = [np.append(r, bias) for r in np.split(compact, np.cumsum([len(f) for f in features])[:-1])]
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)
    penalty = np.full(bias + 1, l1)
    penalty[bias] = 0.0

    def weights(at):
        excess = np.sign(z[at]) * penalty[at] - z[at]
        return np.where(np.abs(z[at]) > penalty[at], excess / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    shuffle = np.random.default_rng(7)
    for _ in range(epochs):
        for i in shuffle.permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            gradient = float(sigmoid(w.sum())) - labels[i]
            step = (np.sqrt(n[at] + gradient * gradient) - np.sqrt(n[at])) / alpha
            z[at] += gradient - step * w
            n[at] += gradient * gradient
    w = weights(np.arange(bias + 1))
    kept = np.flatnonzero(w[:bias])
    return used[kept], w[kept], float(w[bias])


def fit_rows(rows: pa.Table, rare: int = 4, common: float = 0.3) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit on columns features and toxic, each distinct text once.

    Features of fewer than ``rare`` texts would only memorise those texts, and features of more than a
    ``common`` share of them tell nothing; both are left out.
    """
    distinct = {}
    for chunk in rows.to_batches():
        ends = np.cumsum(pc.list_value_length(chunk["features"]).to_numpy(zero_copy_only=False))
        lists = np.split(chunk["features"].flatten().to_numpy(), ends[:-1])
        for features, label in zip(lists, chunk["toxic"].to_pylist()):
            distinct.setdefault(features.tobytes(), (features, label))
    texts = [f for f, _ in distinct.values()]
    seen = np.bincount(np.concatenate(texts), minlength=1 << HASH_BITS)
    useful = (seen >= min(rare, len(texts))) & (seen <= max(1, common * len(texts)))
    return fit_ftrl([f[useful[f]] for f in texts], np.array([y for _, y in distinct.values()], float))


def fit_toxicity(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit on a bounded sample of rows (text, toxic 0/1); returns nonzero coordinates, their weights and the bias."""
    rows = labelled.select(gram_features("text").alias("features"), F.col("toxic").cast("int").alias("toxic"))
    return fit_in_task(rows, fit_rows) or (np.zeros(0, np.int64), np.zeros(0), -np.inf)


def toxicity_score(spark: SparkSession, model: tuple[np.ndarray, np.ndarray, float]):
    """A column function: the probability that a text is toxic. A model without training rows scores 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coordinates, weights, bias = shared.value
        table = np.zeros(1 << HASH_BITS, np.float32)
        table[coordinates] = weights
        for batch in texts:
            scores = [np.zeros(0)]
            for part in byte_slices(batch):
                rows, features = hashed_grams(part)
                found = np.flatnonzero(table[features])
                pairs = np.unique((rows[found] << HASH_BITS) | features[found])
                total = np.bincount(pairs >> HASH_BITS, table[pairs & ((1 << HASH_BITS) - 1)], len(part))
                scores.append(sigmoid(total + bias) if np.isfinite(bias) else np.zeros(len(part)))
            yield pa.array(np.concatenate(scores))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = TRAIN_ROWS) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1), predicted (1 from a score of 0.3).

    Null and empty texts get the score of a text without any known word. Repeated rows are scored each.
    Only ``max_rows`` labelled rows are used for fitting; scoring covers every row and whole texts.
    """
    spark = docs.sparkSession
    score: Column = toxicity_score(spark, fit_toxicity(training_rows(docs, labels, "toxic", max_rows)))("text")
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document of the corpus, learnt from its labels."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
