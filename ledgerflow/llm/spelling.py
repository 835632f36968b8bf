"""Spelling variants: words one letter apart, found through an index of grams of variable length.

Common grams are told apart by more letters than rare ones, so no list of the index grows long. One changed letter can
only affect the grams around it. Hence two near words share a gram among the few rarest of each, and only the lists of
those are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import whole_groups
from ledgerflow.llm.corpus import read_table
from ledgerflow.session import shared_dir

WORD = "[A-Za-zÀ-ÿ]+"
SHORTEST, LONGEST = 2, 5
# A near pair keeps at least letters + 1 - SHORTEST - LONGEST grams; with seven letters that is one.
LEAST_LETTERS = SHORTEST + LONGEST
LEAST_COUNT = 2
COMMONER = 10
# A gram is common if it makes up one in this many of all grams, so at most this many of each length are.
COMMON_GRAMS = 20_000
END = "\0"
# A checksum of letters is their sum weighted by the powers of an odd number, modulo 2^64.
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPREAD = np.uint64(0xD6E8FEB86659FD93)


def words_of(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every word of the whole texts, A-Z in lower case."""
    words = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    return words.withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def common_grams(words: DataFrame) -> dict[str, int]:
    """The grams of ``SHORTEST`` to ``LONGEST`` letters that many words hold, and how often.

    The beginning of a common gram is common too, so they form a tree; what is rare is pruned and ends it.
    """
    total = words.agg(F.sum(F.length("word"))).first()[0] or 0
    padded = F.concat("word", F.lit(END * (LONGEST - SHORTEST)))
    starts = F.sequence(F.lit(1), F.length("word") - (SHORTEST - 1))
    sizes = F.sequence(F.lit(SHORTEST), F.lit(LONGEST))
    grams = F.flatten(F.transform(starts, lambda at: F.transform(sizes, lambda size: F.substring(padded, at, size))))
    counts = words.select(F.explode(grams).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
    return {r.gram: r.n for r in counts.filter(F.col("n") > total / COMMON_GRAMS).collect()}


def rarest_grams(word: str, common: dict[str, int]) -> set[str]:
    """The grams of a word of which any word one letter apart shares at least one.

    From each letter a gram grows as long as it is common. ``affected`` counts the grams that a change at each
    position touches, so one more than its maximum of them, rarest first, always hold one that is left untouched.
    """
    padded, grams = word + END * (LONGEST - SHORTEST), []
    affected = [0] * (len(padded) + 1)
    for at in range(len(word) - SHORTEST + 1):
        end = at + SHORTEST
        while end - at < LONGEST and padded[at:end] in common:
            end += 1
        grams.append((common.get(padded[at:end], 0), padded[at:end], at))
        for i in range(at, end):
            affected[i] += 1
    return {gram for _, gram, _ in sorted(grams)[:max(affected) + 1]}


def links_in_lists(words: pa.Array, letters: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of words of one list that are one letter apart, in time linear in the letters.

    A list holds words of two lengths. Two of the shorter ones are linked if they agree without the letter at one
    place, a shorter and a longer one if the longer agrees with it once a letter is left out. Texts are compared by
    checksum, so the pairs are still to be confirmed.
    """
    replaced, added = [], []
    shorter = np.zeros(len(words), bool)
    starts = np.flatnonzero(np.diff(lists, prepend=~lists[:1]))
    least = np.repeat(np.minimum.reduceat(letters, starts), np.diff(starts, append=len(lists)))
    for size in np.unique(letters):
        rows = np.flatnonzero(letters == size)
        codes = np.array(words.take(pa.array(rows)).to_pylist(), f"U{size}").view(np.uint32).reshape(-1, size)
        terms = (codes + np.uint64(1)) * BASE ** np.arange(size, dtype=np.uint64)
        through = np.cumsum(terms, axis=1, dtype=np.uint64)
        without = through - terms + (through[:, -1:] - through) * BASE_INVERSE
        own, short = lists[rows].view(np.uint64)[:, None], least[rows] == size
        shorter[rows] = short
        places = np.arange(1, size + 1, dtype=np.uint64) * SPREAD
        replaced.append((np.repeat(rows[short], size), ((without + places) * BASE ^ own)[short].ravel()))
        added.append((rows[short], (through[:, -1:] * BASE ^ own)[short].ravel()))
        added.append((np.repeat(rows[~short], size), (without * BASE ^ own)[~short].ravel()))
    pairs = []
    rows, keys = map(np.concatenate, zip(*replaced))
    order = np.argsort(keys)
    rows, keys = rows[order], keys[order]
    for step in range(1, len(keys)):  # as many steps as letters that stand at one place
        same = np.flatnonzero(keys[step:] == keys[:-step])
        if not len(same):
            break
        pairs.append((rows[same], rows[same + step]))
    rows, keys = map(np.concatenate, zip(*added))
    order = np.lexsort((~shorter[rows], keys))
    rows, keys = rows[order], keys[order]
    new = np.diff(keys, prepend=~keys[:1]) != 0
    first = rows[np.flatnonzero(new)[np.cumsum(new) - 1]]
    longer = shorter[first] & ~shorter[rows]
    pairs.append((first[longer], rows[longer]))
    return tuple(map(np.concatenate, zip(*pairs)))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for any two of the distinct words (word, n) that are one letter apart, both ways round.

    Every list of the index holds the words of one length, and those one letter longer, that share a gram.
    """
    common = words.sparkSession.sparkContext.broadcast(common_grams(words))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [rarest_grams(w, common.value) for w in batch.column("word").to_pylist()]
            rows = pa.array(np.repeat(np.arange(len(batch)), list(map(len, grams))))
            yield pa.record_batch({"word": batch.column("word").take(rows), "n": batch.column("n").take(rows),
                                   "gram": pa.array([g for own in grams for g in own], pa.string())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches):
            words, n = part["word"].combine_chunks(), part["n"].combine_chunks()
            a, b = map(pa.array, links_in_lists(words, part["letters"].to_numpy(), part["list"].to_numpy()))
            yield pa.record_batch({"word": words.take(a), "n": n.take(a), "near": words.take(b), "near_n": n.take(b)})

    letters = F.length("word")
    entries = words.select("word", "n").mapInArrow(index, "word string, n long, gram string")
    entries = entries.withColumn("shorter", F.explode(F.array(letters, letters - 1)))
    lists = (entries.select("word", "n", letters.alias("letters"), F.xxhash64("gram", "shorter").alias("list"))
             .repartition("list").sortWithinPartitions("list"))
    found = lists.mapInArrow(merge, "word string, n long, near string, near_n long")
    sure = found.filter(F.levenshtein("word", "near", 1) == 1)
    word, near = F.struct("word", "n").alias("a"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"))
    both = F.explode(F.array(F.struct(word, near.alias("b")), F.struct(near.alias("a"), word.alias("b")))).alias("pair")
    return sure.select(both).select("pair.a.*", F.col("pair.b.word").alias("near"), F.col("pair.b.n").alias("near_n")).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): where following forms from word to word ends.

    Each round doubles the steps taken. A form is at least ``COMMONER`` times as common as its word, so the chains are
    short and have no loops.
    """
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = links.join(onward, "root", "left").checkpoint()
        links = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.filter("further IS NOT NULL").isEmpty():
            return links


def spelling_variants(words: DataFrame) -> DataFrame:
    """Group the spellings of words, given one row for each occurrence (word).

    Words of at least ``LEAST_LETTERS`` letters that occur ``LEAST_COUNT`` times or more are returned, once each: word,
    form (its commonest near word if at least ``COMMONER`` times as common, else null), root (where forms lead to in
    the end, the word itself without one), n, n_near (words that differ by one letter added, left out or replaced) and
    form_n. Of equally common near words the first in code-point order counts. Nulls and an empty table give nothing.
    """
    shared_dir(words.sparkSession)  # make sure a checkpoint folder exists
    counts = (words.filter(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
              .filter(F.col("n") >= LEAST_COUNT)).checkpoint()
    best = near_words(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    rows = counts.join(best, "word", "left").withColumn("is_form", -F.col("best.rank") >= COMMONER * F.col("n"))
    rows = rows.select("word", F.when(F.col("is_form"), F.col("best.near")).alias("form"), "n",
                       F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                       F.when(F.col("is_form"), -F.col("best.rank")).alias("form_n")).checkpoint()
    roots = last_forms(rows.filter("form IS NOT NULL"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                                                   "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents of the corpus."""
    return spelling_variants(words_of(read_table(spark, data_dir, "documents")))
