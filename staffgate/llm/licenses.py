"""Find licence statements by the Dice coefficient over word bigrams.

Texts are normalised to lower-case words and compared with templates: short notices and the
paragraphs of common licence texts. Compared are lines, blocks of lines between blank ones, and, for
statements that share their line or block with other text, windows of about a template's length. Two
sets of bigrams of sizes a and b can reach a Dice coefficient of d only if a / b lies between
d / (2 - d) and (2 - d) / d, so lines and blocks are compared with the templates of fitting size only.

For the same reason a passage can lack only some of a template's bigrams. One more than these, the
longest ones, are the template's anchors: a block without any anchor holds no statement, and windows
are laid where an anchor of the text falls on its place in the template.

A block is reported unless one of its lines states the same licence, and a window unless it
overlaps a line or block reported for the same licence. Of overlapping windows the one that
covers most of its template counts. NULL and empty texts hold no licence. A passage that is equally close to
several templates gets the one that comes first by name; repeated passages are reported for each place.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgate.llm.text import let, whole

MIN_DICE = 0.8
# Lengths of windows, as shares of the template's. As the beginning of a notice ("released under the MIT") may go on
# differently, a window shorter than its template must be close enough without one of the bigrams they share.
WINDOW_SHARES = (0.75, 1.0, 1.25, 1.5)

# Wordings to look for, by SPDX identifier: usual notices, and paragraphs of the licence texts.
TEMPLATES: dict[str, list[str]] = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    ],
    "BSD-3-Clause": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "AGPL": [
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Affero General Public License for more details.",
    ],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "GPL": [
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.",
    ],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "LGPL": [
        "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for more details.",
    ],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}


def normal_words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def _bigrams_of(text: str) -> list[str]:
    words = normal_words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def _bigrams(words: Column) -> Column:
    """Distinct pairs of neighbouring words."""
    pairs = F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda word, i: F.concat_ws(" ", words[i], word))
    return F.array_distinct(pairs)


def _known(templates: Mapping[str, Sequence[str]], min_dice: float) -> Column:
    """All templates as one constant: their bigrams, anchors with their places, and the windows' lengths."""
    rows = []
    for name in sorted(templates):
        for words in map(normal_words, templates[name]):
            pairs = [f"{a} {b}" for a, b in pairwise(words)]
            anchors = _anchors(pairs, min_dice)
            rows.append({
                "license": name, "pairs": sorted(set(pairs)), "anchors": anchors,
                "places": [pairs.index(anchor) for anchor in anchors], "lengths": sorted({round(len(words) * share) for share in WINDOW_SHARES}),
                "words": len(words),
            })
    kind = "array<struct<license: string, pairs: array<string>, anchors: array<string>, places: array<int>, lengths: array<int>, words: int>>"
    return F.from_json(F.lit(json.dumps(rows)), kind)


def best_match(passage: Column, templates: Mapping[str, Sequence[str]] = TEMPLATES, min_dice: float = MIN_DICE) -> Column:
    """A struct of the closest template's licence and its Dice coefficient, or NULL below ``min_dice``."""
    reach = (2 - min_dice) / min_dice

    def compare(pairs: Column) -> Column:
        def judged(template: Column) -> Column:
            size = F.size(template["pairs"])
            shared = F.size(F.array_intersect(pairs, template["pairs"]))
            score = F.when(F.size(pairs).between(size / reach, size * reach), 2.0 * shared / (F.size(pairs) + size))
            return F.struct(score.alias("dice"), template["license"].alias("license"))

        def closest(found: Column) -> Column:
            best = F.array_max(F.transform(found, lambda one: one["dice"]))
            return let(best, lambda dice: F.get(F.filter(found, lambda one: one["dice"] == dice), F.lit(0)))

        return let(F.filter(F.transform(_known(templates, min_dice), judged), lambda one: one["dice"] >= min_dice), closest)

    sizes = [len(_bigrams_of(text)) for texts in templates.values() for text in texts]
    words = F.array_remove(F.split(F.lower(passage), "[^a-z0-9]+"), "")
    possible = F.length(passage).between(2 * min(sizes) / reach, 40 * max(sizes) * reach)
    return F.when(possible, let(words, lambda w: let(_bigrams(w), compare)))


def _anchors(pairs: Sequence[str], min_dice: float) -> list[str]:
    """Bigrams of a template of which every passage that is close enough has at least one."""
    distinct = sorted(set(pairs), key=lambda pair: (pairs.count(pair), -len(pair), pair))
    return distinct[: len(distinct) - math.ceil(len(distinct) * min_dice / (2 - min_dice) - 1e-9) + 1]


def _has_anchor(block: Column, anchors: Sequence[str]) -> Column:
    words = F.array_remove(F.split(F.lower(block), "[^a-z0-9]+"), "")
    return let(words, lambda w: F.exists(_bigrams(w), lambda pair: pair.isin(*anchors)))


def _windows(words: Column, templates: Mapping[str, Sequence[str]], min_dice: float) -> Column:
    """The best windows over ``words`` that do not overlap: licence, Dice coefficient, first and last word's index."""

    def search(pairs: Column) -> Column:
        def compare(template: Column, start: Column, length: Column) -> Column:
            inside = F.array_distinct(F.slice(pairs, start + 1, length - 1))
            both = F.size(inside) + F.size(template["pairs"])
            dice = 2.0 * F.size(F.array_intersect(inside, template["pairs"])) / both
            end = F.least(start + length - 1, F.size(pairs))
            return F.struct(
                (-dice * F.size(template["pairs"])).alias("rank"), (end - start).alias("reach"), template["license"].alias("license"),
                start.alias("start"), end.alias("end"), dice.alias("dice"), (dice - F.when(length < template["words"], 2.0 / both).otherwise(0)).alias("sure"),
            )

        def laid(template: Column) -> Column:
            place = lambda pair: F.array_position(template["anchors"], pair).cast("int")
            starts = F.transform(pairs, lambda pair, i: F.when(place(pair) > 0, F.greatest(i - F.get(template["places"], place(pair) - 1), F.lit(0))))
            tried = F.transform(
                F.array_distinct(F.array_compact(starts)),
                lambda start: F.transform(template["lengths"], lambda length: compare(template, start, length)),
            )
            return F.filter(F.flatten(tried), lambda one: one["sure"] >= min_dice)

        return F.array_sort(F.flatten(F.transform(_known(templates, min_dice), laid)))

    pairs = F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda word, i: F.concat_ws(" ", words[i], word))
    kind = "array<struct<rank: double, reach: int, license: string, start: int, end: int, dice: double, sure: double>>"
    apart = lambda one, other: (one["end"] < other["start"]) | (one["start"] > other["end"])
    keep = lambda kept, one: F.when(F.forall(kept, lambda other: apart(one, other)), F.concat(kept, F.array(one))).otherwise(kept)
    return let(pairs, lambda p: F.aggregate(search(p).cast(kind), F.array().cast(kind), keep))


def _in_block(block: Column, templates: Mapping[str, Sequence[str]], min_dice: float) -> Column:
    """The statements of a block: lines, the block as a whole, and windows over its words."""
    match = lambda passage: best_match(passage, templates, min_dice)
    row = lambda passage, found: F.struct(passage.alias("passage"), found["license"].alias("license"), found["dice"].alias("dice"))

    def judged(lines: Column) -> Column:
        stated = F.filter(lines, lambda line: line["match"].isNotNull())
        licenses = F.transform(stated, lambda line: line["match"]["license"])
        several = F.when(F.contains(block, F.lit("\n")), match(block))
        return let(several, lambda found: let(
            F.when(found.isNotNull() & ~F.array_contains(licenses, found["license"]), found),
            lambda whole_block: F.concat(
                F.transform(stated, lambda line: row(line["line"], line["match"])),
                F.array_compact(F.array(F.when(whole_block.isNotNull(), row(block, whole_block)))),
                elsewhere(lines, whole_block),
            ),
        ))

    def elsewhere(lines: Column, whole_block: Column) -> Column:
        tokens = F.regexp_extract_all(block, F.lit("([A-Za-z0-9]+[^A-Za-z0-9]*)"))
        line_of = F.flatten(F.transform(lines, lambda line, i: F.array_repeat(i, F.regexp_count(line["line"], F.lit("[A-Za-z0-9]+")))))

        def cut(tokens: Column, line_of: Column) -> Column:
            def is_new(one: Column) -> Column:
                first, last = line_of[one["start"]], line_of[one["end"]]
                reported = F.transform(F.slice(lines, first + 1, last - first + 1), lambda line: line["match"]["license"])
                return ~F.exists(reported, lambda name: name.eqNullSafe(one["license"])) & ~F.coalesce(whole_block["license"] == one["license"], F.lit(False))

            words = F.transform(tokens, lambda token: F.lower(F.regexp_extract(token, "[A-Za-z0-9]+", 0)))
            text = lambda one: F.regexp_replace(F.array_join(F.slice(tokens, one["start"] + 1, one["end"] - one["start"] + 1), ""), r"\s+$", "")
            found = let(words, lambda w: _windows(w, templates, min_dice))
            return F.transform(F.filter(found, is_new), lambda one: row(text(one), one))

        return let(tokens, lambda t: let(line_of, lambda n: cut(t, n)))

    lines = F.transform(F.split(block, "\n"), lambda line: F.struct(line.alias("line"), match(line).alias("match")))
    return let(lines, judged)


def scan(
    docs: DataFrame, text: str = "text", min_dice: float = MIN_DICE, templates: Mapping[str, Sequence[str]] = TEMPLATES,
) -> DataFrame:
    """One row per licence statement: the columns of ``docs`` but the text, with ``license``, ``dice`` and ``passage``."""
    others = [c for c in docs.columns if c not in (text, "passage", "license", "dice")]
    blocks = docs.select(*others, F.explode(F.split(whole(text), r"\n[\x20\t\r]*\n")).alias("_block"))
    pairs = [[f"{a} {b}" for a, b in pairwise(normal_words(one))] for texts in templates.values() for one in texts]
    anchors = sorted({anchor for one in pairs for anchor in _anchors(one, min_dice)})
    near = blocks.where(_has_anchor(F.col("_block"), anchors))
    found = near.select(*others, F.explode(_in_block(F.col("_block"), templates, min_dice)).alias("_found"))
    return found.select(*others, "_found.passage", "_found.license", "_found.dice")
