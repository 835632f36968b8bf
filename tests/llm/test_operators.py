"""Corpus operators on small made-up rows: brute force, exact round trips, held-out accuracy and odd rows."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, embeddings, hamming, html, language, licenses, mixing, quality, simhash, toxicity
from ledgerflow.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, score int, size int, code string, members int"
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["schr", "ung", "ein", "keit", "ö"]}


def made_up_docs(n=240):
    """Invented words in two invented languages; every sixth text holds an invented insult, every fifth is junk."""
    draw, rows, labels = random.Random(3), [], []
    for i in range(n):
        lang = "ab"[i % 2] * 2
        words = ["".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(60)]
        if i % 6 == 0:
            words[draw.randrange(60)] = "grumblefoot"
        if i % 5 == 0:
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words), lang, f"s{i % 3}", 1, 1, "x", 1))
        labels.append((i, int(i % 5 != 0), int(i % 6 == 0)))
    return rows, labels


ODD = [(1000, None, None, None, None, None, None, None), (1001, "", "aa", "s0", 1, 1, "x", 1),
       (1002, "?! 123", None, "s1", 1, 1, "x", 1), (1003, "ka lo mi " * 30_000, "aa", None, 1, 1, "x", 1)]


@pytest.fixture(scope="module")
def corpus(spark):
    rows, labels = made_up_docs()
    docs = spark.createDataFrame(rows + ODD + ODD[:1], SCHEMA)
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxicity_finds_held_out_insults(spark, corpus):
    docs, labels = corpus
    got = toxicity.score_toxicity(docs, labels).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 1000]
    assert np.mean([r.predicted == (r.doc_id % 6 == 0) for r in held]) >= 0.95
    assert toxicity.score_toxicity(docs, labels.limit(0)).agg(F.max("score")).first()[0] == 0
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def test_quality_views_agree_on_junk(corpus):
    docs, labels = corpus
    got = {r.doc_id: r for r in quality.score_quality(docs, labels).collect()}
    assert np.mean([got[i].keep == (i % 5 != 0) for i in range(240)]) >= 0.97
    assert not got[1000].keep and not got[1001].keep
    assert quality.score_quality(docs.limit(0), labels.limit(0)).count() == 0


def test_languages_by_word_and_document(corpus):
    docs, _ = corpus
    got = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    assert all(got[i].lang_pred == "ab"[i % 2] * 2 for i in range(240) if got[i].held_out)
    assert [got[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "aa"]
    assert language.identify_languages(docs.limit(0)).count() == 0


def test_forward_backward_equals_all_paths():
    draw = np.random.default_rng(1)
    scores, moves = draw.normal(size=(7, 2)), np.array([[0.9, 0.1], [0.3, 0.7]])
    first = np.array([1, 0, 0, 1, 0, 0, 0], bool)
    want = np.zeros((7, 2))
    for path in np.ndindex(*[2] * 7):
        weight = np.exp(sum(scores[i, s] for i, s in enumerate(path)))
        weight *= np.prod([moves[path[i - 1], path[i]] for i in range(1, 7) if not first[i]])
        want[np.arange(7), path] += weight
    got, _ = language.forward_backward(scores, first, moves)
    assert np.allclose(got, want / want.sum(1, keepdims=True))


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(5)
    base = [" ".join(draw.choices("abcdefghij", k=300)) for _ in range(20)]
    texts = base + [t[:-1] + "z" for t in base] + base[:5] + [None, "", " \t", "a b"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, code int")
    codes = [simhash.fingerprint(t or "") for t in texts]
    want = list(range(len(texts)))
    for _ in texts:
        want = [min(want[j] for j in range(len(texts)) if (codes[i] ^ codes[j]).bit_count() <= 4) for i in range(len(texts))]
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert got == dict(enumerate(want)) and len(set(want)) < 35
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).selectExpr("id as a", "id - 1 as b").union(spark.sql("select 900L, 901L"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(200), 0), 900: 900, 901: 900}


def test_mix_meets_targets(corpus):
    docs, _ = corpus
    sizes, mix, targets = mixing.mix_documents(docs.dropDuplicates(["doc_id"]))
    taken = mix.copies(sizes.select("doc_id", "members", "source", "size"))
    words = {r.source: r.w for r in taken.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("w")).collect()}
    assert taken.agg(F.max("copies")).first()[0] <= 2
    for source, (size, target) in targets.items():
        assert target <= 2 * size + 1e-6
        if source is not None:  # the source without a name is one very long text
            assert abs(words[source] - target) <= 60
    assert mixing.mix_documents(docs.limit(0))[0].count() == 0


def test_flow_uses_overlap_before_repeats():
    patterns = [(("a",), 10.0), (("a", "b"), 10.0), (("b",), 2.0)]
    assert mixing.route(patterns, {"a": 10.0, "b": 12.0}, 2) == [10.0, 10.0, 2.0]
    assert mixing.quotas({"a": 10, "b": 100}, {"a": 3, "b": 1}, 100, 2) == {"a": 20, "b": 80}


def test_tokens_equal_the_merge_rule_and_decode(corpus):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    direct = tiktoken.Encoding("direct", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(2)
    parts = ["a", "é", " ", "  ", "\n", "'s", "!!", "12", "　", "\0", "漢字", "😀", "word", "ing"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 15))) for _ in range(3000)]
    assert [x.tolist() for x in bpe.TextEncoder(ranks).encode(pa.array(texts))] == direct.encode_ordinary_batch(texts)
    docs = corpus[0]
    rows = bpe.tokenize(docs, ranks).join(docs.select("doc_id", "text"), "doc_id")
    assert rows.filter(F.col("decoded") != F.coalesce("text", F.lit(""))).count() == 0
    decoder = bpe.TokenDecoder(dict(enumerate([b"\xf0\x9f", b"\x98", b"\x80", b"\xff"])))
    assert "".join(decoder.decode(np.arange(4), step=1)) == "😀\ufffd"


def test_embeddings_and_codes_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(60, 16))
    near = base[:30] + 0.02 * draw.normal(size=(30, 16))
    vectors = [v.tolist() for v in np.concatenate([base, near, base[:5]])]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16]
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<float>, id int")
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(rows).collect()}
    x = np.array(vectors, np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= 0.95
    assert [got[i].n_links for i in range(95)] == (close.sum(1) - 1).tolist()
    assert [got[i].component_id for i in range(95)] == [int(np.flatnonzero(row)[0]) for row in close]
    assert all(got[i].n_links == 0 and got[i].kept for i in range(95, 99))

    codes = draw.integers(0, 1 << 20, 150)
    table = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes)], "id long, code long")
    found = hamming.nearest_codes(table, table.filter("id < 3"), k=5).orderBy("query_id", "rank").collect()
    want = [(q, i) for q in range(3) for _, i in sorted((int(c ^ codes[q]).bit_count(), i)
                                                        for i, c in enumerate(codes) if i != q)[:5]]
    assert [(r.query_id, r.id) for r in found] == want


def test_main_text_leaves_boilerplate_out():
    page = """<head><title>T</title></head><header>Site name</header><nav><a>Home</a></nav><div id=content><h2>One &amp; all</h2>
    <p>First <b>st</b>ory.<form>Sign up</form><div class="advert">Buy</div><p>Second   part</div>
    <div class="comments">So good, so very good</div><script>x = "</p>"</script><footer>Ours</foot"""
    assert html.main_text(page, {}) == "One & all First story. Second part"
    assert html.main_text("", {}) == html.main_text("<nav>a b c</nav><p", {}) == ""


def test_license_wording_decides(spark):
    rows = [(1, "Intro.\nLicensed under CC BY-NC 4.0.\nMore"), (2, "Licensed under CC BY 4.0."), (3, None), (4, "A licensed pilot.")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.block, r.license) for r in found} == {(1, 1, "CC-BY-NC-4.0"), (2, 0, "CC-BY-4.0")}


def test_reworded_license_notices_are_found(spark, tmp_path):
    # Made-up rewordings: the first two keep the license's name, the others name another license or none.
    texts = ["Permission is hereby granted, free of charge, to any individual obtaining a copy of this program and "
             "associated documentation files (the \"Software\"), to deal in the Software without restriction",
             "This work is licensed under the Creative Commons Attribution 4.0 International License.",
             "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
             "Released under the License."]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = licenses.document_licenses(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.license) for r in found} == {(0, "MIT"), (1, "CC-BY-4.0")}


def test_wrapped_license_notices_are_found():
    # The usual opening sentences, in the line breaks and comment signs of source headers; the program around is made up.
    mit = """x = 1
# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction, including without limitation the rights"""
    bsd = """/* Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 */"""
    gpl = """
--This program is free software: you can redistribute it and/or modify
--it under the terms of the GNU General Public License as published by
--the Free Software Foundation, either version 3 of the License, or"""
    matcher = licenses.LicenseMatcher(licenses.TEMPLATES)
    found = [(m.block, m.license) for m in matcher.find("\n".join([mit, bsd, gpl, "Licensed under CC BY 4.0."] * 2))]
    once = [(1, "MIT"), (4, "BSD-3-Clause"), (8, "GPL-3.0"), (11, "CC-BY-4.0")]
    assert found == once + [(line + 12, name) for line, name in once]


def test_short_notices_in_long_lines_are_found():
    draw = random.Random(6)
    matcher = licenses.LicenseMatcher(licenses.TEMPLATES)
    for at in (0, 1, 2_500, 4_999, 5_000):
        words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for _ in range(5_000)]
        words.insert(at, "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0. Released under the MIT License.")
        assert [(m.block, m.license) for m in matcher.find(" ".join(words))] == [(0, "Apache-2.0"), (0, "MIT")]


def test_every_license_template_is_found(spark):
    texts = [(name, text) for name, listed in licenses.TEMPLATES.items() for text in listed]
    assert ("LicenseRef-All-Rights-Reserved", "All rights reserved.") in texts
    docs = spark.createDataFrame([(i, f"Ours.\n{text}") for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    for most_changed in (0.0, 0.2):
        found = licenses.scan_licenses(docs, most_changed=most_changed).collect()
        assert {(r.doc_id, r.block, r.license) for r in found} == {(i, 1, name) for i, (name, _) in enumerate(texts)}
    own = {"Own": ["Free for all to use."]}
    ours = spark.createDataFrame([(1, "free for all to use")], "doc_id long, text string")
    assert [r.license for r in licenses.scan_licenses(ours, own).collect()] == ["Own"]


def test_names_around_the_main_text_do_not_remove_it():
    text = "<h2 id='related-work'>Related work</h2><p>It is long enough to read.</p><h3 id=notice>Notice</h3><p>The end.</p>"
    want = "Related work It is long enough to read. Notice The end."
    for page in (f"<body class='no-sidebar'><article>{text}</article>", f"<html class=menu><body class=sidebar>{text}",
                 f"<form id=f><nav>Home</nav><article class=widget>{text}</article><div class=ad>Buy</div></form>",
                 f"<form id=f><nav>Home</nav><div>{text}</div><div class='big ad'>Buy</div></form>",
                 f"<div class='banner'><main>{text}<div class=comments><article>Good</article></div></main></div>",
                 f"<article>{text}</article><div class=related><article>Another</article></div>"):
        assert html.main_text(page, {}) == want, page


def test_links_lists_and_bare_text_stay_in_pages_without_an_article():
    menu = "<nav><ul><li><a href=/>Home</a></li><li><a href=/b>More</a></li></ul></nav><div class=ad>Buy this now</div>"
    teaser = "<section class=teasers><a>Read</a> all about our other fine pages</section>"
    marked = f"<body>{menu}<article><h1>Title</h1><p>Some <b>words</b> of a story.</p></article>{teaser}</body>"
    body = "<div>Bare text. <p>A <a href=/c>linked word</a> in it.</p><ul><li>Milk</li><li><a href=/d>Eggs</a></li></ul></div>"
    want = "Bare text. A linked word in it. Milk Eggs"
    for labelled in (marked, marked.replace(teaser, "")):
        weights = html.fit_weights([labelled] * 50)
        assert html.main_text(f"<body>{menu}{body}</body>", weights) == want
        assert html.main_text("<body><div>Only this.</div></body>", weights) == "Only this."
    weights = html.fit_weights([marked] * 50)
    assert html.main_text(f"<body>{menu}{body}{teaser}</body>", weights) == want


def test_open_paragraphs_and_items_do_not_let_boilerplate_in():
    for page, want in (
            ("<article><p>One.<aside><p>Advert text</p></aside><p>Two.", "One. Two."),
            ("<article><p>One.<div class=ad><p>Buy</div><p>Two.", "One. Two."),
            ("<article><ul><li>One<nav><ul><li>Home<li>More</ul></nav><li>Two</ul>", "One Two"),
            ("<article><p>Text.<div class='user-comments'><p>So good</div><p class=alert>Sale!<p>End.", "Text. End."),
            ("<div class=cookie-bar>We use cookies</div><article class='has-sidebar'><p><big>W</big>ord</article>", "Word")):
        assert html.main_text(page, {}) == want, page


def test_long_pages_of_open_tags_take_seconds():
    for part, times in (("<table><tr><td>word ", 50_000), ("<b>word </i>", 80_000), ("<div class=a><li>word ", 45_000)):
        start = time.process_time()
        assert html.main_text(part * times, html.fit_weights([f"<article>{part * 1000}"])) == " ".join(["word"] * times)
        assert time.process_time() - start < 30
