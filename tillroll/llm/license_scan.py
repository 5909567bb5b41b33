"""Find licence notices in documents by the Dice coefficient over word bigrams.

Lines, paragraphs and stretches of words inside them are compared with licence templates. With
DataFrame functions only: texts are split and compared on the executors' JVMs.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _gnu_header(subject: str, name: str, version: str) -> str:
    return (
        f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published "
        f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )


def _creative_commons() -> dict[str, list[str]]:
    kinds = {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }
    versions = {"4.0": "4.0 International", "3.0": "3.0 Unported", "2.5": "2.5 Generic", "2.0": "2.0 Generic"}
    return {
        f"CC-{kind}-{version}": [
            f"Licensed under CC {kind} {version}.",
            f"This work is licensed under a Creative Commons {name} {edition} License.",
        ]
        for kind, name in kinds.items()
        for version, edition in versions.items()
    }


# Short public notices and the standard wording of short licences, by SPDX identifier. Wording
# that all versions or variants of a licence share stands under the family's name: GPL, LGPL,
# AGPL and BSD. Only its own clauses tell one BSD licence from another.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT license. See the LICENSE file in the project root for license information.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "Apache-1.1": ["Licensed under the Apache License, Version 1.1."],
    "GPL": ["This work is licensed under the GNU General Public License."],
    "GPL-1.0": [_gnu_header("program", "General Public License", "1")],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        _gnu_header("program", "General Public License", "2"),
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License version 2 as published by the Free Software Foundation.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        _gnu_header("program", "General Public License", "3"),
    ],
    "LGPL": ["This work is licensed under the GNU Lesser General Public License."],
    "LGPL-2.0": [_gnu_header("library", "Library General Public License", "2")],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        _gnu_header("library", "Lesser General Public License", "2.1"),
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        _gnu_header("program", "Lesser General Public License", "3"),
        _gnu_header("library", "Lesser General Public License", "3"),
    ],
    "AGPL": ["This work is licensed under the GNU Affero General Public License."],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        _gnu_header("program", "Affero General Public License", "3"),
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "BSD": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ],
    "BSD-3-Clause": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ],
    "BSD-4-Clause": [
        "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
} | _creative_commons()

# Words that name a licence or its variant. Like version numbers, those of a template must be in
# a notice: "licensed under the ... license, see the file ..." alone says nothing.
NAMING = set(
    "mit apache gnu affero lesser library mozilla bsd cc nc sa nd creative commons noncommercial sharealike noderivatives".split()
)

# What stands between two words.
GAP = r"[^\p{L}\p{N}]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is referred to."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), GAP), "")


def _pairs(words: Column) -> Column:
    """All word pairs in order; a text of one word has none."""
    return _let(
        words,
        lambda w: F.zip_with(
            F.slice(w, F.lit(1), F.greatest(F.size(w) - 1, F.lit(0))),
            F.slice(w, F.lit(2), F.greatest(F.size(w) - 1, F.lit(0))),
            lambda a, b: F.concat_ws(" ", a, b),
        ),
    )


def _dice(pairs: Column, wanted: Column) -> Column:
    return 2 * F.size(F.array_intersect(pairs, wanted)) / (F.size(F.array_distinct(pairs)) + F.size(wanted))


def _likeness(pairs: Column, t: Column, min_dice: float) -> Column:
    """The coefficient of a passage and a template, 0 if it is too small or a naming word is missing."""
    named = lambda: F.size(F.array_except(t["names"], F.split(F.array_join(pairs, " "), " "))) == 0
    return _let(_dice(pairs, t["wanted"]), lambda dice: F.when((dice >= min_dice) & named(), dice).otherwise(0.0))


def _nearest(passages: Column, near: Column, min_dice: float) -> Column:
    """The licence nearest to each passage; the distance is 0 where none is near enough."""

    def nearest(passage: Column) -> Column:
        best = lambda pairs: F.array_min(F.transform(near, lambda t: F.struct((-_likeness(pairs, t, min_dice)).alias("distance"), t["license"].alias("license"))))
        return _let(_let(_pairs(_words(passage)), best), lambda b: F.struct(b["distance"].alias("distance"), b["license"].alias("license"), passage.alias("passage")))

    return F.transform(passages, nearest)


def _passage_of_word(passages: Column) -> Column:
    """For each word of the text that ``passages`` make up, the number of its passage."""
    n_words = lambda passage: F.size(F.array_remove(F.split(passage, GAP), ""))
    return F.flatten(F.transform(passages, lambda p, i: F.array_repeat(i, n_words(p))))


def _apart(found: Column) -> Column:
    """The finds that overlap no nearer one that stays.

    Sorted by place, they fall into groups that don't overlap each other: a group starts at the
    k-th start if that lies behind the (k-1)-th end, with starts and ends each in order. Only
    finds of one group are compared.
    """
    kept = lambda group: F.aggregate(
        F.array_sort(group), F.filter(group, lambda w: F.lit(False)),
        lambda kept, w: F.when(F.exists(kept, lambda k: (k["start"] <= w["end"]) & (w["start"] <= k["end"])), kept).otherwise(F.concat(kept, F.array(w))),
    )

    def groups(by_start: Column, ends: Column) -> Column:
        opens = lambda k: (k < F.size(ends)) & ((k == 0) | (F.get(by_start, k)["start"] > F.get(ends, k - 1)))
        return _let(
            F.filter(F.sequence(F.lit(0), F.size(ends)), opens),
            lambda first: F.transform(
                first,
                lambda k, i: F.transform(F.slice(by_start, k + 1, F.coalesce(F.get(first, i + 1), F.size(ends)) - k), lambda w: w["find"]),
            ),
        )

    by_start = F.array_sort(F.transform(found, lambda w: F.struct(w["start"].alias("start"), w.alias("find"))))
    ends = F.array_sort(F.transform(found, lambda w: w["end"]))
    return F.flatten(F.transform(_let(by_start, lambda s: _let(ends, lambda e: groups(s, e))), kept))


def _stretches(text: Column, shared: Column, near: Column, min_dice: float) -> Column:
    """Notices anywhere in the text, with their first and last word pair, none overlapping a nearer one.

    Taking in a neighbouring pair of the template never lowers the coefficient, and a pair
    that is not in the template never raises it. The best stretch therefore goes from the
    start of a run of the template's pairs to the end of one.
    """

    def of_template(pairs: Column, places: Column, t: Column) -> Column:
        def between(at: Column) -> Column:
            starts = F.filter(at, lambda x, i: (i == 0) | (F.get(at, i - 1) < x - 1))
            ends = F.filter(at, lambda x, i: (i == F.size(at) - 1) | (F.get(at, i + 1) > x + 1))
            reach = lambda s, i, e: F.transform(
                # Runs are at least two places apart.
                F.filter(F.slice(e, i + 1, F.floor(t["longest"] / 2).cast("int") + 1), lambda x: x - s < t["longest"]),
                lambda x: F.struct(
                    (-_let(F.slice(pairs, s + 1, x - s + 1), lambda p: _likeness(p, t, min_dice))).alias("distance"),
                    (s - x).alias("shortness"), t["license"].alias("license"), s.alias("start"), x.alias("end"),
                ),
            )
            return _let(ends, lambda e: F.flatten(F.transform(starts, lambda s, i: reach(s, i, e))))

        at = F.filter(places, lambda i: F.array_contains(t["wanted"], F.get(pairs, i)))
        return F.filter(_let(at, between), lambda w: w["distance"] <= -min_dice)

    def chosen(pieces: Column, pairs: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size(pairs)), lambda i: F.array_contains(shared, F.get(pairs, i)))
        found = _let(places, lambda at: F.flatten(F.transform(near, lambda t: of_template(pairs, at, t))))
        cut = lambda w: F.array_join(F.slice(pieces, w["start"] + 1, w["end"] - w["start"] + 2), "")
        return F.transform(_let(found, _apart), lambda w: w.withField("passage", F.regexp_replace(cut(w), r"\s+$", "")))

    # Words with what follows them, so that a stretch can be given as it stands in the text.
    pieces = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0))
    words = lambda found: F.transform(found, lambda p: F.lower(F.regexp_replace(p, GAP, "")))
    return _let(pieces, lambda found: _let(_pairs(words(found)), lambda pairs: chosen(found, pairs)))


def find_licenses(documents: DataFrame, templates: dict[str, list[str]] = TEMPLATES, min_dice: float = 0.8) -> DataFrame:
    """The licence notices of ``documents`` (``doc_id``, ``text``), one row per document and licence.

    Returns ``doc_id``, ``license``, ``dice`` (the best of its passages), ``passage`` (the text
    that scored it) and ``passages`` (how many different ones reached ``min_dice``). A passage
    is a line, a paragraph of several lines between empty ones, or a stretch of words anywhere
    in the text, up to (2 - min_dice) / min_dice times as long as the template. It counts for
    the template nearest to it; of equally near ones, the first by name. Version numbers and words of ``NAMING`` in the template must be in the
    passage. A stretch within a
    line or paragraph that counts for the same licence is not counted again. Documents without
    text or notice give no row, and rows that repeat a ``doc_id`` count as one document.

    A Dice coefficient of t needs a share of t / (2 - t) of the template's word pairs at least.
    Only documents that hold so many of them are looked at closely.
    """
    spark = documents.sparkSession
    widest = (2 - min_dice) / min_dice
    rows = [(name, text) for name, texts in templates.items() for text in texts]
    known = (
        spark.createDataFrame(rows, "license string, template string")
        .select("license", _pairs(_words(F.col("template"))).alias("pairs"))
        .select("license", F.array_distinct("pairs").alias("wanted"), F.size("pairs").alias("n"))
        .collect()
    )
    names = lambda r: sorted({w for pair in r.wanted for w in pair.split() if w in NAMING or w.isdecimal() and w != "0"})
    template = lambda r: F.struct(
        F.lit(r.license).alias("license"), F.lit(r.wanted).alias("wanted"), F.array(*map(F.lit, names(r))).cast("array<string>").alias("names"),
        F.lit(math.ceil(len(r.wanted) / widest - 1e-9)).alias("least"), F.lit(math.floor(r.n * widest + 1e-9)).alias("longest"),
    )
    all_templates = F.array(*map(template, known))
    all_pairs = F.lit(sorted({pair for r in known for pair in r.wanted}))

    def notices(text: Column) -> Column:
        def close(shared: Column, near: Column) -> Column:
            lines, paragraphs = F.split(text, "\n"), F.split(text, r"\n[ \t\r]*\n")
            return _let(
                F.struct(
                    _nearest(lines, near, min_dice).alias("lines"), _passage_of_word(lines).alias("line_of"),
                    # A paragraph of one line is judged as that.
                    _nearest(F.transform(paragraphs, lambda p: F.when(p.contains("\n"), p)), near, min_dice).alias("paragraphs"),
                    _passage_of_word(paragraphs).alias("paragraph_of"),
                ),
                lambda whole: F.concat(
                    F.transform(
                        F.filter(F.concat(whole["lines"], whole["paragraphs"]), lambda p: p["distance"] <= -min_dice),
                        lambda p: p.withField("counted", F.lit(1)),
                    ),
                    F.transform(
                        _stretches(text, shared, near, min_dice),
                        lambda s: F.struct(
                            s["distance"].alias("distance"), s["license"].alias("license"), s["passage"].alias("passage"),
                            F.when(within(s, whole["lines"], whole["line_of"]) | within(s, whole["paragraphs"], whole["paragraph_of"]), 0).otherwise(1).alias("counted"),
                        ),
                    ),
                ),
            )

        def within(stretch: Column, passages: Column, passage_of: Column) -> Column:
            """Whether the stretch lies in a passage that counts for the same licence."""
            first = F.get(passage_of, stretch["start"])
            passage = F.get(passages, first)
            # The last pair's second word is the stretch's last.
            return (first == F.get(passage_of, stretch["end"] + 1)) & (passage["distance"] <= -min_dice) & (passage["license"] == stretch["license"])

        enough = lambda shared: F.filter(all_templates, lambda t: F.size(F.array_intersect(shared, t["wanted"])) >= t["least"])
        return _let(
            F.array_intersect(_pairs(_words(text)), all_pairs),
            lambda shared: _let(enough(shared), lambda near: F.when(F.size(near) > 0, close(shared, near))),
        )

    nearest = (
        documents.select("doc_id", F.explode(notices(F.col("text"))).alias("found"))
        .groupBy("doc_id", F.col("found.passage").alias("passage"))
        .agg(F.min(F.struct("found.distance", "found.license")).alias("best"), F.max("found.counted").alias("counted"))
    )
    return nearest.groupBy("doc_id", F.col("best.license").alias("license")).agg(
        (-F.min("best.distance")).alias("dice"),
        F.min_by("passage", F.struct("best.distance", "passage")).alias("passage"),
        F.sum("counted").alias("passages"),
    )
