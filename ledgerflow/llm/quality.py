"""Document quality by co-training: two classifiers that see different things teach each other.

The text view sees only how words look and follow each other; the metadata view sees only what a crawler
notes about a page: source, language tag, sizes, line counts and shares of character classes. Each labels the
documents it is sure of for the other, round by round; the calibrated views together score every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.arrays import byte_slices, sigmoid, word_codes
from ledgerflow.llm.corpus import bounded_sample, fit_in_task, held_out, read_table, training_rows

TEXT_BITS = 7
TAG_SLOTS = 32
TRAIN_ROWS = 6_000
KEEP_FROM = 0.5


class QualityModel(NamedTuple):
    text: np.ndarray       # weights of the text view, the last for a constant
    metadata: np.ndarray
    blend: np.ndarray      # weight of each view's log-odds and a constant


def text_view(texts: pa.Array) -> np.ndarray:
    """Shares of hashed word shapes, shape pairs, immediate repeats and new words in each text.

    A shape is the word with runs of capitals, small letters and digits cut to one sign each.
    """
    owner, codes, words = word_codes(pc.ascii_split_whitespace(texts))
    shapes = words
    for run, sign in ((r"\p{Lu}+", "A"), (r"\p{L}*\p{Ll}\p{L}*", "a"), (r"\p{N}+", "9")):
        shapes = pc.replace_substring_regex(shapes, run, sign)
    shape = pd.util.hash_array(shapes.to_numpy(zero_copy_only=False).astype(object), categorize=False)[codes]
    same_text = owner[1:] == owner[:-1]
    pair = (shape[1:] * np.uint64(0x9E3779B97F4A7C15) + shape[:-1])[same_text] * np.uint64(0xBF58476D1CE4E5B9)
    size, words_in = 1 << TEXT_BITS, np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    rows = np.concatenate([owner, owner[1:][same_text]])
    slots = (np.concatenate([shape, pair]) >> np.uint64(64 - TEXT_BITS)).astype(np.int64)
    shares = np.bincount(rows * size + slots, minlength=len(texts) * size).reshape(-1, size) / words_in[:, None]
    repeats = np.bincount(owner[1:][same_text & (codes[1:] == codes[:-1])], minlength=len(texts)) / words_in
    distinct = np.bincount(np.unique(owner * (len(words) + 1) + codes) // (len(words) + 1), minlength=len(texts))
    return np.column_stack([np.sqrt(shares), np.sqrt(repeats), distinct / words_in, np.log1p(words_in)])


def _character_classes() -> np.ndarray:
    classes = np.zeros(256, np.int64)
    for number, members in enumerate((b"\n", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:'", b" \t\r"), 1):
        classes[list(members)] = number
    classes[[c for c in range(33, 127) if not classes[c] and not chr(c).isalnum()]] = 6
    return classes


def metadata_view(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> np.ndarray:
    """Hashed source and language tag, size, lines, line length and character-class shares of each document."""
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    held = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    counts = np.bincount(np.repeat(np.arange(len(texts)), lengths) * 8 + _character_classes()[held],
                         minlength=len(texts) * 8).reshape(-1, 8)
    tags = np.zeros((len(texts), 2 * TAG_SLOTS))
    for offset, column in ((0, sources), (TAG_SLOTS, langs)):
        values = pc.fill_null(column.cast(pa.string()), "").to_numpy(zero_copy_only=False).astype(object)
        slots = pd.util.hash_array(values, categorize=False) % np.uint64(TAG_SLOTS)
        tags[np.arange(len(texts)), offset + slots.astype(np.int64)] = 0.3
    shares = counts[:, 1:7] / np.maximum(lengths, 1)[:, None]
    return np.column_stack([tags, np.sqrt(shares), np.log1p(lengths), np.log1p(counts[:, 1]),
                            np.log1p(lengths / (counts[:, 1] + 1))])


@F.arrow_udf(T.StructType([T.StructField("text", T.ArrayType(T.FloatType())),
                           T.StructField("metadata", T.ArrayType(T.FloatType()))]))
def both_views(texts: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for batch, sources, langs in texts:
        views, at = [[], []], 0
        for part in byte_slices(batch):
            tags = sources.slice(at, len(part)), langs.slice(at, len(part))
            at += len(part)
            views[0] += list(text_view(part).astype(np.float32))
            views[1] += list(metadata_view(part, *tags).astype(np.float32))
        yield pa.StructArray.from_arrays([pa.array(v, pa.list_(pa.float32())) for v in views], ["text", "metadata"])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression by Newton steps, the last for the constant; classes weigh the same."""
    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = sigmoid(x @ w)
        curve = x.T @ (x * (share * p * (1 - p) + 1e-9)[:, None]) + np.diag(penalty)
        w -= np.linalg.solve(curve, x.T @ (share * (p - y)) + penalty * w)
    return w


def log_odds(view: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(view @ weights[:-1] + weights[-1], -20, 20)


def co_train(text: np.ndarray, metadata: np.ndarray, label: np.ndarray, rounds: int = 4,
             sure: float = 0.95, share: float = 0.1) -> QualityModel:
    """Fit both views; ``label`` is 1, 0 or -1 for unknown.

    A fifth of the labelled rows only calibrates. In each round either view passes on at most ``share`` of the
    unlabelled rows per class, those it is surest of and at least ``sure``, to be learnt by the other view.
    """
    known = np.flatnonzero(label >= 0)
    calibrate, learn = known[::5], np.setdiff1d(known, known[::5])
    unknown, views = np.flatnonzero(label < 0), (text, metadata)
    taught = [np.full(len(label), -1), np.full(len(label), -1)]
    for own in taught:
        own[learn] = label[learn]
    for _ in range(rounds):
        weights = [fit_logistic(v[own >= 0], own[own >= 0]) for v, own in zip(views, taught)]
        for teacher, pupil in ((0, 1), (1, 0)):
            odds = log_odds(views[teacher][unknown], weights[teacher])
            for answer, sign in ((1, 1), (0, -1)):
                ranked = np.argsort(-sign * odds, kind="stable")[:int(share * len(unknown)) + 1]
                certain = unknown[ranked[sigmoid(sign * odds[ranked]) >= sure]]
                taught[pupil][certain[taught[pupil][certain] < 0]] = answer
    weights = [fit_logistic(v[own >= 0], own[own >= 0]) for v, own in zip(views, taught)]
    odds = np.column_stack([log_odds(v[calibrate], w) for v, w in zip(views, weights)])
    return QualityModel(*weights, fit_logistic(odds, label[calibrate]))


def _fit_rows(rows: pa.Table) -> QualityModel | None:
    label = rows["quality"].to_numpy()
    if len(set(label) & {0, 1}) < 2 or min((label == 0).sum(), (label == 1).sum()) < 10:
        return None
    return co_train(*(np.array(rows[c].to_pylist(), np.float64) for c in ("text", "metadata")), label)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAIN_ROWS) -> QualityModel | None:
    """Fit on at most about ``max_rows`` labelled and as many unlabelled documents, none of them held out.

    None if fewer than ten rows of either class are labelled.
    """
    docs = docs.select("doc_id", "text", "source", "lang")
    known = training_rows(docs, labels, "quality", max_rows).select(*docs.columns, "quality")
    others = bounded_sample(docs.select("doc_id").filter(~held_out(F.col("doc_id"))), "doc_id", max_rows)
    others = others.join(labels.select("doc_id"), "doc_id", "left_anti").dropDuplicates(["doc_id"])
    unknown = docs.join(F.broadcast(others), "doc_id").withColumn("quality", F.lit(-1))
    rows = known.unionByName(unknown).withColumn("views", both_views("text", "source", "lang"))
    return fit_in_task(rows.select("views.text", "views.metadata", F.col("quality").cast("int")), _fit_rows)


def quality_of(spark: SparkSession, model: QualityModel | None):
    """A column function of (text, source, lang): struct (text_score, metadata_score, score), each from 0 to 1.

    Texts without a word score 0; without a model all others score 1, so that nothing is lost.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<text_score double, metadata_score double, score double>")
    def score(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch, sources, langs in columns:
            found, at = [np.zeros((0, 3))], 0
            for part in byte_slices(batch):
                tags = sources.slice(at, len(part)), langs.slice(at, len(part))
                at += len(part)
                scores = np.ones((len(part), 3))
                if shared.value is not None:
                    text = log_odds(text_view(part), shared.value.text)
                    metadata = log_odds(metadata_view(part, *tags), shared.value.metadata)
                    both = log_odds(np.column_stack([text, metadata]), shared.value.blend)
                    scores = sigmoid(np.column_stack([text, metadata, both]))
                scores[pc.equal(pc.ascii_trim_whitespace(part), "").to_numpy(zero_copy_only=False)] = 0.0
                found.append(scores)
            yield pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found).T],
                                             ["text_score", "metadata_score", "score"])

    return score.asNondeterministic()  # keeps the optimizer from running it once for each use of its result


def score_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAIN_ROWS) -> DataFrame:
    """Quality of every document: doc_id, text_score, metadata_score, score (0 to 1) and keep (score from 0.5).

    Null texts count as empty and are not kept. Repeated rows are scored each; an empty table gives an empty
    result. Fitting uses bounded samples; scoring covers every row and whole texts.
    """
    score = quality_of(docs.sparkSession, fit_quality(docs, labels, max_rows))
    return (docs.select("doc_id", score("text", "source", "lang").alias("quality"))
            .select("doc_id", "quality.*", (F.col("quality.score") >= KEEP_FROM).alias("keep")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document of the corpus, learnt from its labels."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
