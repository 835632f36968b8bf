"""Language identification word by word with a linear-chain conditional random field.

Every word is described by its affixes, its character n-grams and itself (the lexicon); learned transitions
say how rarely a text switches language. Forward-backward gives each word's language probabilities, also in
text that mixes languages, and a document takes the language that most of its words carry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import byte_slices, word_codes
from ledgerflow.llm.corpus import bounded_sample, fit_in_task, held_out, read_table
from ledgerflow.operators.keys import nearest_rank_values

HASH_BITS = 18
TRAIN_ROWS = 1_500
BLOCK = 256
SEEN_TIMES = 5           # fewer occurrences can be quotes from another language
FAMILIAR_FEATURES = 0.9  # share of a word's features that training must have seen for the word to be familiar
GRANTED_WORDS = 10       # familiar words that every text is granted, so that a few rare ones decide nothing
UNKNOWN = "und"


class ChainModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray      # feature x language
    transitions: np.ndarray  # language x language, probabilities by row
    seen: np.ndarray         # whether training had a feature at least SEEN_TIMES


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    return word_codes(pc.split_pattern_regex(pc.utf8_lower(texts), r"\P{L}+"))


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(word, feature) of the whole word and of its 1- to 4-grams, where a blank marks both word ends.

    Grams that hold a blank are the affixes: prefixes and suffixes of up to three letters.
    """
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    listed = words.to_pylist()
    letters = np.frombuffer((" " + " ".join(listed) + " ").encode("utf-32-le"), np.uint32).astype(np.uint64)
    blank = letters == 32
    owner = np.cumsum(blank) - 1
    owners = [np.arange(len(listed))]
    hashes = [pd.util.hash_array(np.array(listed, object), categorize=False)]
    blanks = np.concatenate([[0], np.cumsum(blank)])
    gram = np.zeros(len(letters), np.uint64)
    for n in range(1, 5):
        size = len(letters) - n + 1
        gram = gram[:size] * np.uint64(0x100000001B3) + letters[n - 1:] + np.uint64(n)
        whole = blanks[n - 1:n - 1 + size] == blanks[1:size + 1]  # no blank but at the ends
        owners.append(owner[:size][whole])
        hashes.append(gram[whole] * np.uint64(0x9E3779B97F4A7C15))
    return np.concatenate(owners), (np.concatenate(hashes) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def forward_backward(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray,
                     count_pairs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and expected label pairs if asked for, of texts laid end to end.

    ``first`` marks the words that begin a text. The chain is cut into blocks that are worked on side by side:
    one pass gives each block's transfer matrix, these carry the exact state from block to block, and two more
    passes fill in the words. Results do not depend on the cut, and one very long text costs no more per word.
    """
    n, k = scores.shape
    blocks = -(-n // BLOCK)
    emit = np.ones((blocks * BLOCK, k))
    emit[:n] = np.exp(scores - scores.max(1, keepdims=True))
    start = np.ones(blocks * BLOCK, bool)
    start[:n] = first
    emit = np.ascontiguousarray(emit.reshape(blocks, BLOCK, k).swapaxes(0, 1))
    starts = [np.flatnonzero(row) for row in start.reshape(blocks, BLOCK).T]

    transfer = np.tile(np.eye(k), (blocks, 1, 1))
    for i in range(BLOCK):
        moved = (transfer.reshape(-1, k) @ transitions).reshape(blocks, k, k)
        moved[starts[i]] = transfer[starts[i]].sum(2, keepdims=True)
        transfer = moved * emit[i][:, None, :]
        if i % 4 == 3:
            transfer /= transfer.sum((1, 2), keepdims=True)
    into, out_of = np.ones((blocks, k)), np.ones((blocks, k))
    for b in range(blocks - 1):
        into[b + 1] = into[b] @ transfer[b]
        into[b + 1] /= into[b + 1].sum()
    for b in range(blocks - 1, 0, -1):
        out_of[b - 1] = transfer[b] @ out_of[b]
        out_of[b - 1] /= out_of[b - 1].sum()

    ahead, state = np.empty_like(emit), into
    for i in range(BLOCK):
        state = state @ transitions
        state[starts[i]] = 1.0
        state *= emit[i]
        if i % 4 == 3:
            state /= state.sum(1, keepdims=True)
        ahead[i] = state
    state, pairs = out_of, np.zeros((k, k))
    for i in range(BLOCK - 1, -1, -1):
        reached = emit[i] * state
        if count_pairs:
            before = ahead[i - 1] if i else into
            odds = 1.0 / ((before @ transitions) * reached).sum(1)
            odds[starts[i]] = 0.0
            pairs += transitions * ((before * odds[:, None]).T @ reached)
        ahead[i] *= state
        state = reached @ transitions.T
        state[starts[i]] = 1.0
        if i % 4 == 3:
            state /= state.sum(1, keepdims=True)
    marginals = ahead.swapaxes(0, 1).reshape(-1, k)[:n]
    return marginals / marginals.sum(1, keepdims=True), pairs


def fit_chain(rows: pa.Table, steps: int = 20, rate: float = 0.2, l2: float = 1e-8,
              segment: int = 24) -> ChainModel:
    """Fit on columns text and lang by gradient steps with one rate per weight.

    Labels are given by document, so texts that switch language are made by shuffling runs of ``segment``
    words and joining ten runs to one text; half the runs stay in their own order.
    """
    texts, langs = rows["text"].combine_chunks(), rows["lang"].to_pylist()
    languages = sorted(set(langs))
    owner, codes, words = split_words(pc.fill_null(texts, ""))
    gold = np.array([languages.index(x) for x in langs])[owner] if len(owner) else np.zeros(0, np.int64)
    runs = np.arange(len(codes)) // segment
    shuffle = np.random.default_rng(7)
    place = np.arange(runs[-1] + 1 if len(runs) else 0)
    moved = place[shuffle.random(len(place)) < 0.5]
    place[moved] = shuffle.permutation(moved)
    order = np.argsort(place[runs], kind="stable")
    codes, gold = codes[order], gold[order]
    first = np.arange(len(codes)) % (10 * segment) == 0

    k = len(languages)
    word, feature = word_features(words)
    used, feature = np.unique(feature, return_inverse=True)
    observed, inner = np.zeros((k, k)), np.flatnonzero(~first)
    np.add.at(observed, (gold[inner - 1], gold[inner]), 1)
    weights, moves = np.zeros((len(used), k)), np.zeros((k, k))
    squares, move_squares = np.full_like(weights, 1e-12), np.full_like(moves, 1e-12)
    for _ in range(steps if len(codes) else 0):
        transitions = _by_row(moves)
        scores = _word_scores(word, feature, weights, len(words))[codes]
        wrong, pairs = forward_backward(scores, first, transitions, count_pairs=True)
        wrong[np.arange(len(gold)), gold] -= 1.0
        by_word = np.stack([np.bincount(codes, x, len(words)) for x in wrong.T], 1) / len(codes)
        slope = np.stack([np.bincount(feature, x[word], len(used)) for x in by_word.T], 1) + l2 * weights
        squares += slope * slope
        weights -= rate * slope / np.sqrt(squares)
        slope = (pairs - observed) / len(codes)
        slope -= transitions * slope.sum(1, keepdims=True)
        move_squares += slope * slope
        moves -= rate * slope / np.sqrt(move_squares)
    table = np.zeros((1 << HASH_BITS, k), np.float32)
    table[used] = weights
    seen = np.zeros(1 << HASH_BITS, bool)
    seen[used] = np.bincount(feature, np.bincount(codes, minlength=len(words))[word], len(used)) >= SEEN_TIMES
    return ChainModel(languages, table, _by_row(moves), seen)


def _by_row(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True)


def _word_scores(word: np.ndarray, feature: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(word, weights[feature, label], n) for label in range(weights.shape[1])], 1)


def text_languages(texts: pa.Array, model: ChainModel) -> tuple[np.ndarray, np.ndarray]:
    """Share of each language in the words of each text, and the share of familiar words.

    The languages' shares add up to 1 in whatever language a text is; in one that was never learnt, few words are
    familiar. All are zero for a text without a letter.
    """
    owner, codes, words = split_words(texts)
    if not len(owner):
        return np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    word, feature = word_features(words)
    scores = _word_scores(word, feature, model.weights, len(words))[codes]
    met = np.bincount(word, model.seen[feature], len(words)) >= FAMILIAR_FEATURES * np.bincount(word, minlength=len(words))
    marginals, _ = forward_backward(scores, np.diff(owner, prepend=-1) != 0, model.transitions)
    words_in = np.bincount(owner, minlength=len(texts))
    familiar = (np.bincount(owner, met[codes], len(texts)) + GRANTED_WORDS) / (words_in + GRANTED_WORDS)
    shares = np.stack([np.bincount(owner, m, len(texts)) for m in marginals.T], 1) / np.maximum(words_in, 1)[:, None]
    return shares, np.where(words_in > 0, familiar, 0.0)


def fit_languages(docs: DataFrame, max_rows: int = TRAIN_ROWS) -> ChainModel | None:
    """Fit on at most about ``max_rows`` documents with a known language that are not held out."""
    known = docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")))
    return fit_in_task(bounded_sample(known, "doc_id", max_rows).select("text", "lang"), fit_chain)


def language_of(spark: SparkSession, model: ChainModel | None):
    """A column function: struct (lang_pred, score, familiar).

    These are the most frequent language of a text, its share of the words, and the share of words that look like those
    of the learnt languages. ``und`` with 0 for both shares for a null text, a text without a letter, or when no model could be fitted.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred string, score double, familiar double>")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            names, scores, known = [pa.array([], pa.string())], [np.zeros(0)], [np.zeros(0)]
            for part in byte_slices(batch):
                if shared.value is None or not shared.value.languages:
                    names.append(pa.array([UNKNOWN] * len(part)))
                    scores.append(np.zeros(len(part)))
                    known.append(np.zeros(len(part)))
                    continue
                shares, familiar = text_languages(part, shared.value)
                best = np.where(shares.any(1), shares.argmax(1), len(shared.value.languages))
                names.append(pa.array([*shared.value.languages, UNKNOWN]).take(pa.array(best)))
                scores.append(np.clip(shares.max(1), 0.0, 1.0))
                known.append(familiar)
            yield pa.StructArray.from_arrays([pa.concat_arrays(names), pa.array(np.concatenate(scores)),
                                              pa.array(np.concatenate(known))], ["lang_pred", "score", "familiar"])

    return predict


def least_familiar(docs: DataFrame, predict: Callable[[str], Column]) -> float:
    """Share of familiar words below which a text is in none of the learnt languages.

    It lies a quarter below what all but one in a hundred of all held-out documents with a known language reach; 0 without any.
    """
    known = docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & held_out(F.col("doc_id")))
    # The always-true test keeps Spark from moving filters below the prediction, which would then run twice.
    shares = known.select(F.when(F.spark_partition_id() >= 0, predict("text")["familiar"]).alias("familiar"))
    met = shares.select(F.when(F.col("familiar") > 0, F.col("familiar")).alias("familiar"))
    reached = nearest_rank_values(met, "familiar", {"least": 0.01}).first()["least"]
    return 0.75 * (reached or 0.0)


def identify_languages(docs: DataFrame, max_rows: int = TRAIN_ROWS) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score.

    Only ``max_rows`` documents are used for fitting; every row's whole text is labelled. Repeated rows are
    labelled each; an empty table gives an empty result.
    """
    predict = language_of(docs.sparkSession, fit_languages(docs, max_rows))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict("text").alias("language"))
            .select("doc_id", "held_out", "language.lang_pred", "language.score"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document of the corpus, learnt from its language tags."""
    return identify_languages(read_table(spark, data_dir, "documents"))
