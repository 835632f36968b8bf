"""Spelling variants against a comparison of all words, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from ledgerflow.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def compared(occurrences):
    """(word, form, root, n, n_near, form_n) by comparing all words with each other."""
    counts = {w: n for w, n in Counter(occurrences).items() if w is not None and len(w) >= 7 and n >= 2}
    form, near = {}, {}
    for w in counts:
        near[w] = [v for v in counts if one_apart(w, v)]
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(rows, key=repr)


def misspelt_words():
    """Invented words, some of one repeated letter, with changed, added and lost letters."""
    draw, out = random.Random(5), []
    letters = "abcdeéß"
    for _ in range(60):
        word = "".join(draw.choices(letters[:draw.choice([1, 2, 7])], k=draw.randint(6, 12)))
        out += [word] * draw.choice([2, 30, 400])
        for _ in range(12):
            at, kind = draw.randrange(len(word) + 1), draw.randrange(3)
            other = word[:at] + (draw.choice(letters) if kind else "") + word[at + (kind < 2):]
            out += [other] * draw.choice([1, 2, 3, 25])
            word = draw.choice([word, word, other])
    return out


def test_variants_equal_brute_force(spark, monkeypatch):
    occurrences = misspelt_words() + [None, "", "short"]
    words = spark.createDataFrame([(w,) for w in occurrences], "word string").withColumn("n", F.lit("x"))
    want = compared(occurrences)
    assert any(r[1] and r[2] != r[1] for r in want)  # some forms lead on to others
    for grams in (10, 200, 20_000):  # few, some and all grams are common
        monkeypatch.setattr(spelling, "COMMON_GRAMS", grams)
        assert sorted(map(tuple, spelling.spelling_variants(words).collect()), key=repr) == want
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_words_of_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Ärger, naïve-ÉTÉ x×y 12 Straße"), (2, None), (3, ""), (4, "w " * 70_000)],
                                 "doc_id long, text string").withColumn("word", F.lit("clash"))
    words = spelling.words_of(docs)
    assert [r.word for r in words.filter("doc_id = 1").collect()] == ["Ärger", "naïve", "ÉtÉ", "x×y", "straße"]
    assert words.groupBy("doc_id").count().filter("doc_id > 1").collect() == [(4, 70_000)]


def test_given_documents(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").transform(spelling.words_of).collect()
    got = spelling.document_spellings(spark, small_dir).collect()
    assert sorted(map(tuple, got), key=repr) == compared([r.word for r in rows])
