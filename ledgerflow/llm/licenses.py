"""License notices in documents, ranked by conditional compression and confirmed word by word.

A block that repeats a license's wording shrinks far more when that license's text is the compressor's dictionary.
The license with the largest reduction wins, and only an exact comparison of the wording confirms it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import byte_slices
from ledgerflow.llm.corpus import read_table

# Public notices by SPDX identifier: the usual short statements and opening sentences of the licenses.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                     "License."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
MOST_CHANGED = 0.2  # of a notice's words, in documents of the corpus: copies are often reworded a little
WORD = re.compile(r"\w(?:[\w.+-]*\w)?")
COMMENT_WORD = re.compile(r"^[ \t]*(?:rem|dnl)(?=[ \t])", re.I | re.M)  # comment signs that look like words


class Match(NamedTuple):
    block: int           # number of the line, from 0, on which the notice begins
    license: str
    reduction: float     # share of the compressed size of the text around it that the license's text saves
    missing: list[str]   # words of the notice that the text lacks
    added: list[str]     # words the text has between those of the notice


def cue_words(notices: list[list[str]], most_changed: float = 0.0) -> set[str]:
    """Words of which every text that repeats a notice has at least one.

    Each notice gives one word more than may be missing from it: long ones that many notices share come first.
    """
    shared = Counter(word for notice in notices for word in set(notice) if len(word) > 6)
    return {word for notice in notices for word in
            sorted(set(notice), key=lambda w: (-shared[w] * len(w), -len(w), w))[:int(most_changed * len(notice)) + 1]}


def naming_words(notice: str) -> set[str]:
    """Words that tell which license a notice names: those with a capital or a digit, but for the first."""
    return {word.lower() for word in WORD.findall(notice)[1:] if word != word.lower() or re.search(r"\d", word)}


class LicenseMatcher:
    """Finds the notices that a text repeats, however its lines are broken."""

    def __init__(self, templates: dict[str, list[str]], most_changed: float = 0.0):
        """``most_changed``: share of a notice's words that may be missing or added; 0 asks for its exact wording.

        The words that name the license may never be missing.
        """
        self.plain, self.most_changed = zstandard.ZstdCompressor(), most_changed
        self.notices = []
        for name, texts in templates.items():
            for text in texts:
                words = WORD.findall(text.lower())
                content = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                self.notices.append((name, words, naming_words(text), zstandard.ZstdCompressor(dict_data=content)))
        self.cues = cue_words([words for _, words, _, _ in self.notices], most_changed)
        self.longest = max((int(len(words) * (1 + most_changed)) for _, words, _, _ in self.notices), default=1)

    def find(self, text: str) -> list[Match]:
        """All notices of a text in order.

        The text is read as one run of words, so line breaks and comment signs count as blanks. It is searched in
        blocks of twice the longest notice that overlap by half: every notice lies whole in one of them.
        """
        places = list(WORD.finditer(COMMENT_WORD.sub(lambda sign: " " * len(sign[0]), text)))
        words = [place[0].lower() for place in places]
        found = []
        for start in range(0, max(1, len(words) - self.longest), self.longest):
            found += self._find_in_block(words[start:start + 2 * self.longest], start)
        found.sort(key=lambda hit: (len(hit[3].missing) + len(hit[3].added), -hit[2]))
        taken, kept = set(), []
        for first, end, _, match in found:
            if taken.isdisjoint(range(first, end)):
                taken.update(range(first, end))
                kept.append((first, match))
        kept.sort(key=lambda hit: hit[0])
        return [match._replace(block=text.count("\n", 0, places[first].start())) for first, match in kept]

    def _find_in_block(self, words: list[str], start: int) -> list[tuple[int, int, float, Match]]:
        """(first word, end, reduction, match) of every notice in a block that begins at word ``start`` of its text."""
        if self.cues.isdisjoint(words):
            return []
        data, held, found = " ".join(words).encode(), set(words), []
        alone = len(self.plain.compress(data))
        ranked = sorted(((1 - len(compressor.compress(data)) / alone, -n) for n, (_, _, _, compressor) in
                         enumerate(self.notices)), reverse=True)
        for reduction, n in ranked:
            name, notice, naming, _ = self.notices[-n]
            if not naming <= held or len(set(notice) - held) > self.most_changed * len(notice):
                continue  # too many of its words are nowhere in the block
            left = words
            while True:
                span, missing, added = differences(notice, left)
                if not span or len(missing) + len(added) > self.most_changed * len(notice):
                    break
                if naming.issubset(left[span.start:span.stop]):
                    found.append((start + span.start, start + span.stop, reduction, Match(0, name, reduction, missing, added)))
                left = [*left[:span.start], *[""] * len(span), *left[span.stop:]]
        return found


def differences(notice: list[str], words: list[str]) -> tuple[range, list[str], list[str]]:
    """The stretch of a block that repeats a notice, the notice's words missing from it, and the words added in it."""
    runs = [m for m in SequenceMatcher(None, notice, words, autojunk=False).get_matching_blocks() if m.size]
    kept = {i for m in runs for i in range(m.a, m.a + m.size)}
    held = {i for m in runs for i in range(m.b, m.b + m.size)}
    span = range(runs[0].b, runs[-1].b + runs[-1].size) if runs else range(0)
    return span, [w for i, w in enumerate(notice) if i not in kept], [words[i] for i in span if i not in held]


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, most_changed: float = 0.0) -> DataFrame:
    """License notices of all documents: doc_id, block (the line it begins on, from 0), license, reduction, missing, added.

    A notice may run over several lines, commented ones included. Only documents with a cue word of some notice
    are searched. Documents without a notice have no row, as have null texts. Repeated rows are scanned each.
    """
    kind = pa.list_(pa.struct([("block", pa.int32()), ("license", pa.string()), ("reduction", pa.float64()),
                               ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string()))]))

    @F.arrow_udf("array<struct<block int, license string, reduction double, missing array<string>, added array<string>>>")
    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LicenseMatcher(templates, most_changed)
        for batch in texts:
            yield pa.array([[match._asdict() for match in matcher.find(text)]
                            for part in byte_slices(batch) for text in part.to_pylist()], kind)

    cues = cue_words([WORD.findall(text.lower()) for texts in templates.values() for text in texts], most_changed)
    start = r"(?iu)(?<![\p{L}\p{Nd}_])"  # cue words are looked for only where a word begins
    suspects = docs.filter(F.col("text").rlike(f"{start}(?:{'|'.join(re.escape(word) for word in sorted(cues))})"))
    notices = suspects.select("doc_id", F.explode(find.asNondeterministic()("text")).alias("notice"))
    return notices.select("doc_id", "notice.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in the documents of the corpus, slightly reworded ones included."""
    return scan_licenses(read_table(spark, data_dir, "documents"), most_changed=MOST_CHANGED)
