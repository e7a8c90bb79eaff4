"""Licence notices in text, by likeness to templates.

A passage is compared with a template by the Dice coefficient of their sets of
word bigrams, after case, punctuation and white space are evened out. Dice
cannot reach a threshold t when one set is more than (2 - t) / t times the
size of the other, so most templates are ruled out by their size alone. And a
passage that reaches it shares so many pairs that it must hold one of a few
telling words of the template; only passages with such a word are taken apart.

A notice can also stand inside a longer line or block. So wherever the text has
a telling word, the stretch of as many words as the template has, placed so that
this word is where the template has it, is compared too.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GNU = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free"
       " Software Foundation, either version {2} of the License, or (at your option) any later version.")
CC = "This work is licensed under a Creative Commons {0} 4.0 International License."

#: Notices as they are commonly written, by licence identifier.
TEMPLATES = {
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3.", GNU.format("program", "Affero General Public License", "3")],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance'
        " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
        " following conditions are met:",
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", CC.format("Attribution")],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", CC.format("Attribution-NonCommercial")],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0.", CC.format("Attribution-NonCommercial-NoDerivatives")],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0.", CC.format("Attribution-NonCommercial-ShareAlike")],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.", CC.format("Attribution-NoDerivatives")],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", CC.format("Attribution-ShareAlike")],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"
                " which is available at https://www.eclipse.org/legal/epl-2.0/"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", GNU.format("program", "General Public License", "2")],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", GNU.format("program", "General Public License", "3")],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
            " provided that the above copyright notice and this permission notice appear in all copies."],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1.", GNU.format("library", "Lesser General Public License", "2.1")],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.", GNU.format("library", "Lesser General Public License", "3")],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation'
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and"
        " to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
        " distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable"
             " for any damages arising from the use of this software."],
}


#: Names that tell a licence from others with nearly the same notices.
NAMES = {"affero", "apache", "boost", "eclipse", "lesser", "mozilla"}


def marks_of(templates: list[tuple[str, list[str], list[str]]]) -> dict[str, list[str]]:
    """The numbers and names that all templates of a licence have; a notice without them is of another licence."""
    found: dict[str, set[str]] = {}
    for name, words, _ in templates:
        marks = {w for w in words if w.isdigit() or w in NAMES}
        found[name] = found.get(name, marks) & marks
    return {name: sorted(marks) for name, marks in found.items()}


def strings(values: list[str]) -> Column:
    """An array of texts without line feeds, as one expression instead of one for each text."""
    return F.split(F.lit("\n".join(values)), "\n") if values else F.array().cast("array<string>")


def words_of(text: Column) -> Column:
    """A text's words in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def bigrams(words: Column) -> Column:
    """Set of the pairs of neighbouring words; a single word pairs with nothing."""
    return F.element_at(F.transform(F.array(words), lambda w: F.array_distinct(F.filter(
        F.transform(w, lambda word, i: F.concat(word, F.lit(" "), F.get(w, i + 1))), lambda pair: pair.isNotNull()))), 1)


def telling_words(pairs: list[str], threshold: float) -> list[str]:
    """A few of a template's words, of which every passage that reaches the threshold has at least one.

    Such a passage misses no more pairs than its size allows; the words are
    taken, longest first, until more pairs than that have one of them.
    """
    size = len(pairs)
    shared = math.ceil(threshold / 2 * (size + math.ceil(size * threshold / (2 - threshold))) - 1e-9)
    words: list[str] = []
    for word in sorted({w for pair in pairs for w in pair.split(" ")}, key=lambda w: (-len(w), w)):
        if sum(not set(words).isdisjoint(pair.split(" ")) for pair in pairs) > size - shared:
            break
        words.append(word)
    return words


def windows(text: Column, templates: list[tuple[str, list[str], list[str]]], threshold: float) -> Column:
    """Matches (license, score, passage) of stretches as long as a template, around its telling words.

    ``templates`` are given as licence, words and word pairs.
    """
    anchors: dict[str, list[Column]] = {}
    for number, (_, words, pairs) in enumerate(templates):
        telling = telling_words(pairs, threshold)
        for at, word in enumerate(words):
            if word in telling:
                anchors.setdefault(word, []).append(F.struct(F.lit(number).alias("template"), F.lit(at).alias("at")))
    places = F.create_map(*[x for word, found in anchors.items() for x in (F.lit(word), F.array(*found))])
    known = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(len(words)).alias("size"), strings(pairs).alias("pairs"))
                      for name, words, pairs in templates])

    # Only templates whose marks the text has at all.
    marks = marks_of(templates)
    has = {mark: F.lower(text).contains(mark) for found in marks.values() for mark in found}
    possible = F.array_compact(F.array(*[F.when(reduce(Column.__and__, [has[m] for m in marks[name]], F.lit(True)), F.lit(number))
                                         for number, (name, _, _) in enumerate(templates)]))

    def of(given: Column) -> Column:
        # Each part is a word and what parts it from the next.
        parts = given["parts"]
        word = lambda part: F.lower(F.regexp_extract(part, r"^[\p{L}\p{N}]+", 0))
        begins = F.array_distinct(F.flatten(F.filter(F.transform(parts, lambda part, i: F.transform(
            F.filter(F.try_element_at(places, word(part)), lambda a: F.array_contains(given["possible"], a["template"])),
            lambda a: F.struct(a["template"].alias("template"), F.greatest(i - a["at"], F.lit(0)).alias("begin")))), lambda x: x.isNotNull())))

        def compare(b: Column) -> Column:
            template = F.get(known, b["template"])
            return F.element_at(F.transform(F.array(F.slice(parts, b["begin"] + 1, template["size"])), lambda w: F.element_at(F.transform(
                F.array(bigrams(F.transform(w, word))), lambda pairs: F.struct(
                    template["license"].alias("license"),
                    (F.lit(2.0) * F.size(F.array_intersect(pairs, template["pairs"])) / (F.size(pairs) + F.size(template["pairs"]))).alias("score"),
                    F.regexp_replace(F.array_join(w, ""), r"[^\p{L}\p{N}]+$", "").alias("passage"))), 1)), 1)
        return F.filter(F.transform(begins, compare), lambda x: x["score"] >= threshold)
    parts = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0))
    return F.element_at(F.transform(F.array(F.struct(parts.alias("parts"), possible.alias("possible"))), of), 1)


def find_licenses(docs: DataFrame, text: str = "text", templates: dict[str, list[str]] | None = None,
                  threshold: float = 0.8) -> DataFrame:
    """Add ``licenses``: per licence found, its best passage as (license, score, passage).

    Passages are the text's lines, the paragraphs that blank lines part, for
    notices wrapped over lines, and stretches of a template's length anywhere
    in the text. Of equally good ones the first of these kinds counts. A passage
    has to hold the numbers, such as versions, and names that all templates of
    the licence have. Where the passages of several licences overlap, only the most alike
    licence is reported. Sorted by licence; empty for null texts and
    texts without a notice. An existing column of this name is replaced.
    """
    templates = TEMPLATES if templates is None else templates
    flat = [(name, notice) for name, notices in sorted(templates.items()) for notice in notices]
    one = docs.sparkSession.range(1)
    taken = one.select(*[F.struct(words_of(F.lit(notice)), bigrams(words_of(F.lit(notice)))).alias(str(i)) for i, (_, notice) in enumerate(flat)]).first() if flat else []
    whole = [(name, words, pairs) for (name, _), (words, pairs) in zip(flat, taken) if pairs]
    sets = [(name, pairs) for name, _, pairs in whole]
    result = "array<struct<license:string,score:double,passage:string>>"
    docs = docs.drop("licenses")
    if not sets:
        return docs.withColumn("licenses", F.lit([]).cast(result))
    ratio = (2 - threshold) / threshold
    words = sorted({re.escape(w) for _, pairs in sets for w in telling_words(pairs, threshold)})
    telling = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(words)})(?![\p{{L}}\p{{N}}])"

    def matches(passage: Column, pairs: Column) -> Column:
        def against(name: str, template: list[str]) -> Column:
            n, m = F.size(pairs), len(template)
            score = F.lit(2.0) * F.size(F.array_intersect(pairs, strings(template))) / (n + m)
            return F.when((n >= m / ratio) & (n <= m * ratio), F.struct(
                F.lit(name).alias("license"), score.alias("score"), passage.alias("passage")))
        return F.filter(F.array(*[against(*s) for s in sets]), lambda x: x["score"] >= threshold)
    lines = F.split(F.col(text), "\n")
    blocks = F.filter(F.split(F.col(text), r"\n[ \t]*\n"), lambda block: block.contains("\n"))
    passages = F.transform(F.filter(F.concat(lines, blocks), lambda p: F.lower(p).rlike(telling)),
                           lambda p: F.struct(p.alias("passage"), bigrams(words_of(p)).alias("pairs")))
    marks = F.create_map(*[x for name, found in marks_of(whole).items() for x in (F.lit(name), strings(found))])
    found = F.array(F.filter(
        F.concat(F.flatten(F.transform(passages, lambda p: matches(p["passage"], p["pairs"]))), windows(F.col(text), whole, threshold)),
        lambda x: F.size(F.array_except(marks[x["license"]], words_of(x["passage"]))) == 0))
    # Inside a lambda ``all_found`` is a value; the expression itself would be worked out again for each match.
    best = F.element_at(F.transform(found, lambda all_found: F.filter(all_found, lambda x, i: ~F.exists(
        F.transform(all_found, lambda y, j: (y["license"] == x["license"]) & ((y["score"] > x["score"]) | ((y["score"] == x["score"]) & (j < i)))),
        lambda better: better))), 1)
    # Passages are stretches of the text, so where they stand shows which of them compete.
    placed = F.array(F.transform(best, lambda x: F.struct(x.alias("match"), F.instr(F.col(text), x["passage"]).alias("start"))))
    stop = lambda x: x["start"] + F.length(x["match"]["passage"])
    alone = F.element_at(F.transform(placed, lambda all_placed: F.filter(all_placed, lambda x: ~F.exists(
        all_placed, lambda y: (y["match"]["score"] > x["match"]["score"]) & (y["start"] < stop(x)) & (x["start"] < stop(y))))), 1)
    none = F.lit([]).cast(result)
    return docs.withColumn("licenses", F.when(F.lower(F.col(text)).rlike(telling), F.array_sort(F.transform(alone, lambda x: x["match"]))).otherwise(none))
