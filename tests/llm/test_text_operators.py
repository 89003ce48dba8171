"""Text operators against plain versions on small built rows, odd ones included."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staffgate.llm import bpe, langid, licenses, pii, quality, simhash
from staffgate.llm.components import connected_components

DOCS = "doc_id long, text string"
ODD = [None, "", " \n\t", "a", "word " * 3000, "x" * 50_000, "é漢😀 \x1c   ß"]


def made_up_texts(count, seed=3):
    """Random words, with lines and passages that repeat."""
    rng = random.Random(seed)
    passage = " ".join(rng.choices("stone river lamp cloud green seven".split(), k=12))
    parts = [passage, "\n", "\nsame line\n", "## | ok", "lamp", "River", "!!"]
    return [" ".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*enumerate(ODD + made_up_texts(60))], DOCS).repartition(3)


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + j for i, window in enumerate(windows) if seen[window] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_equal_a_plain_count(docs):
    for row in quality.measure(docs.withColumn("n_words", F.lit("clash"))).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain_counts(row.text)


def test_verdict_does_not_depend_on_the_order_of_rules(docs):
    rules = quality.all_rules()
    for order in (rules, rules[::-1]):
        verdicts = docs.select("doc_id", quality.first_failure(order).isNull().alias("kept")).collect()
        expected = docs.select("doc_id", ~F.greatest(*(F.coalesce(rule.fails, F.lit(False)) for rule in rules)).alias("kept")).collect()
        assert sorted(verdicts) == sorted(expected)
    assert quality.judge(docs.limit(0)).count() == 0
    assert {row.rejected_by for row in quality.judge(docs).where("text is null").collect()} == {"too_short"}


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def test_fingerprints_equal_a_plain_version():
    for text in ODD + made_up_texts(20):
        assert simhash.fingerprint((text or "").encode()) % 2**64 == plain_fingerprint(text)


def test_near_duplicate_links_equal_all_pairs(spark):
    rng = random.Random(5)
    codes = [rng.getrandbits(64) for _ in range(150)]
    for _ in range(250):
        codes.append(rng.choice(codes) ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))))
    codes = sorted({code - 2**64 if code >> 63 else code for code in codes})
    table = spark.createDataFrame([(code,) for code in codes], "fingerprint long")
    found = {row.node: row.component for row in connected_components(simhash.close_fingerprints(table)).collect()}
    group = {code: code for code in codes}
    for a in codes:
        for b in codes:
            if group[a] != group[b] and ((a ^ b) % 2**64).bit_count() <= 4:
                low, high = sorted((group[a], group[b]))
                group = {code: low if g == high else g for code, g in group.items()}
    assert {code: found.get(code, code) for code in codes} == group


def test_copies_and_blank_texts_form_groups(spark):
    text = " ".join(made_up_texts(3))
    rows = spark.createDataFrame([(4, text), (2, text.upper()), (9, None), (7, " "), (5, "alone in here"), (5, "alone in here")], DOCS)
    groups = {row.doc_id: row.component_id for row in simhash.near_duplicates(rows).collect()}
    assert groups == {4: 2, 2: 2, 9: 7, 7: 7, 5: 5}
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(90, 91), (7, 7)], "a long, b long")
    found = connected_components(links).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(41)] + [(90, 90), (91, 90)]


def test_tokens_equal_the_tokenizer_and_decode_back(spark, docs):
    reference = Tokenizer.from_file(bpe.vocabulary_path())
    codec = bpe.SharedCodec(spark)
    rng = random.Random(1)
    parts = ["don't", " ", "  ", "\n", "1234", "aaaa", "é", "漢", "😀", "<|endoftext|>", " ", "\x1c", "!?"]
    mixed = [(100 + i, "".join(rng.choices(parts, k=rng.randint(0, 30)))) for i in range(200)]
    encoded = docs.union(spark.createDataFrame(mixed, DOCS)).withColumn("ids", bpe.encode(F.col("text"), codec))
    for row in encoded.withColumn("decoded", bpe.decode(F.col("ids"), codec)).collect():
        assert row.ids == reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")
    both = encoded.select("ids", bpe.round_trip(F.col("text"), codec).alias("coded"), F.coalesce("text", F.lit("")).alias("text"))
    assert both.where("coded.ids <> ids or coded.decoded <> text or coded is null").count() == 0


def test_forward_sums_equal_all_segmentations():
    pieces = [" a", "b", "ab", " ab", "ba", "c"]
    segmenter = langid.Segmenter(pieces)
    chances = np.random.default_rng(1).dirichlet(np.ones(segmenter.size))

    def total(word):
        if not word:
            return 1.0
        ids = {word[:n]: segmenter.ids.get(word[:n], 0 if n == 1 else None) for n in range(1, len(word) + 1)}
        return sum(chances[i] * total(word[len(piece) :]) for piece, i in ids.items() if i is not None)

    words = [" abab", " a", " bac", " xyz"]
    assert np.allclose(segmenter.log_sums(words, chances[:, None])[:, 0], [*map(math.log, map(total, words))])


def test_sums_of_long_words_are_rescaled_and_not_cut(monkeypatch):
    segmenter = langid.Segmenter([" a", "b", "ab", "ababa", "c"])
    chances = np.random.default_rng(2).dirichlet(np.ones(segmenter.size), 2).T
    words, weights = [" " + "ab" * 40 + "c", " aba", " " + "b" * 33], np.array([1.0, 2.0, 5.0])
    found = segmenter.log_sums(words, chances), segmenter.expected(words, weights, chances[:, 0])
    monkeypatch.setattr(langid, "RESCALED_EVERY", 1000)
    assert np.allclose(found[0], segmenter.log_sums(words, chances))
    assert np.allclose(found[1], segmenter.expected(words, weights, chances[:, 0]))
    monkeypatch.undo()
    twice = segmenter.log_sums([" " + "b" * 4001, " " + "b" * 8001], chances)
    assert np.isfinite(twice).all() and np.allclose(twice[1] - twice[0], 4000 * np.log(chances[segmenter.ids["b"]]))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    words = {"en": "the and with house that this water from".split(), "de": "der und nicht haus dass dieses wasser von".split()}
    make = lambda lang: " ".join(rng.choices(words[lang], k=15))
    labelled = spark.createDataFrame([(i, make(lang), lang) for i in range(40) for lang in words], "doc_id long, text string, lang string")
    model = langid.learn(labelled, langid.load_pieces())
    asked = [(make(lang), lang) for lang in words for _ in range(10)] + [(None, "und"), ("12 !? ²", "und"), ("", "und")]
    found = spark.createDataFrame(asked, "text string, lang string").withColumn("found", langid.identify(F.col("text"), model, spark))
    assert all(row.found.lang == row.lang and 0 <= row.found.score <= 1 for row in found.collect())
    untrained = langid.learn(labelled.limit(0), langid.load_pieces())
    assert untrained.classify(["some text"]) == [("und", 0.0)]


def test_license_statements(spark):
    rows = [
        (1, "Some prose.\nReleased under the MIT License.\nMore prose."), (2, "licensed under the apache license version 2.0"),
        (3, "This work is licensed to nobody at all."), (4, None), (5, ""), (6, "Released under the MIT License.\nReleased under the MIT License."),
        (7, "Intro.\n\n" + licenses.TEMPLATES["MIT"][1].replace(", to any", ",\nto any") + "\n\nEnd."),
    ]
    found = licenses.scan(spark.createDataFrame(rows, DOCS).withColumn("license", F.lit("clash"))).collect()
    assert sorted((row.doc_id, row.license) for row in found) == [(1, "MIT"), (2, "Apache-2.0"), (6, "MIT"), (6, "MIT"), (7, "MIT")]


def test_licenses_stated_within_other_text(spark):
    gpl = [licenses.TEMPLATES["GPL-3.0"][1], licenses.TEMPLATES["GPL"][0]]
    wrapped = gpl[0].replace(" and/or", "\nand/or").replace(" by the", "\nby the").replace(" or (at", "\nor (at")
    rows = [
        (1, "(c) 2024 Example Ltd. Released under the MIT License. All rights reserved."),
        (2, "We took many photos. This work is licensed under a Creative Commons Attribution 4.0 International License. Write to us for more of them."),
        (3, "# " + wrapped.replace("\n", "\n# ") + "\n#\n# " + gpl[1]), (4, "It was released under the MIT Press name."),
        (5, "Note: released under the MIT License. Part two of it is also released under the MIT License, as said."),
    ]
    found = licenses.scan(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((row.doc_id, row.license) for row in found) == [(1, "MIT"), (2, "CC-BY-4.0"), (3, "GPL"), (3, "GPL-3.0"), (5, "MIT"), (5, "MIT")]
    assert all(row.passage in rows[row.doc_id - 1][1] for row in found)


def test_a_block_is_compared_besides_its_lines(spark):
    gpl = licenses.TEMPLATES["GPL-3.0"][1].replace(" and/or", "\nand/or").replace(" by the", "\nby the").replace(" or (at", "\nor (at")
    apache = licenses.TEMPLATES["Apache-2.0"][1].replace("; you", ";\nyou").replace(" with the", "\nwith the")
    text = "Released under the MIT License.\n" + gpl
    found = licenses.scan(spark.createDataFrame([(1, text), (2, apache)], DOCS)).collect()
    assert sorted((row.doc_id, row.license) for row in found) == [(1, "GPL-3.0"), (1, "MIT"), (2, "Apache-2.0")]
    assert [row.passage for row in found if row.license == "GPL-3.0"] == [text]


# Made-up personal data for the tests.
CARD, OTHER_CARD = "4539 5787 6362 1486", "4539 5787 6362 1487"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_pattern_spans_equal_plain_patterns():
    def accepted(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {
            "email": True, "ip": all(int(part) <= 255 for part in found.split(".")) if kind == "ip" else None,
            "card": 14 <= len(digits) <= 19 and pii.passes_luhn(digits), "phone": 10 <= len(digits) <= 15,
        }[kind]

    rng = random.Random(4)
    parts = ["a", "b.", "@", ".", "1", "25", "+1", "-", " ", "(", ")", "300", "x@y.z", "%", "é", CARD, "1.2.3.4"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        plain = [(m.start(), m.end(), kind) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if accepted(kind, m[0])]
        assert sorted(pii.pattern_spans(text)) == sorted(plain)


def test_similar_numbers_take_the_label_of_their_twin(spark):
    # Made-up numbers: the second card fails its checksum.
    rng = random.Random(6)
    noise = lambda: " ".join(rng.choices("lamp river stone".split(), k=5))
    rows = [(i, f"{noise()} {CARD} {noise()} {CARD} +1 (555) 010-{i:04} {noise()} {rng.randint(10**8, 10**9)} {noise()}") for i in range(200)]
    docs = spark.createDataFrame(rows, DOCS)
    field = pii.learn(docs)
    text = f"Paid with {CARD}. {noise()} Later again with {OTHER_CARD}, order 123456789."
    asked = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    found = asked.select(pii.find(F.col("text"), field, spark).alias("found"), pii.redact(F.col("text"), field, spark).alias("clean")).collect()
    assert [text[s.start : s.end] for s in found[0].found if s.kind == "card"] == [CARD, OTHER_CARD]
    assert found[0].clean.count("<card>") == 2 and "123456789" in found[0].clean
    assert [(row.found, row.clean) for row in found[1:]] == [([], None), ([], "")]


@pytest.mark.parametrize("link", ["twin", "chain"])
def test_labels_reach_distant_tokens(link):
    # Made-up numbers: the second card fails its checksum.
    field = pii.Field(np.zeros(0, int), np.zeros((0, pii.TWIN + len(pii.LABELS))))
    if link == "twin":
        field.shape[0, 0], field.twin = 0.5, 2 * np.eye(len(pii.LABELS))
        later = [OTHER_CARD] * 60
    else:
        field.chain = 5 * np.eye(len(pii.LABELS))
        later = [str(10**9 + 7919 * i) for i in range(60)]
    text = f"Paid with {CARD}, then {', then '.join(later)}."
    assert [text[start:end] for kind, start, end, _ in field.spans(text) if kind == "card"] == [CARD, *later]


# Headers as they stand at the top of source files, wrapped and with small changes.
HEADERS = {
    "LGPL-2.1": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "AGPL-3.0": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published
by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "GPL-2.0": """This file is free software; you can redistribute it and/or modify it
under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License,
or (at your option) any later version.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
}


def test_related_licenses_are_told_apart(spark):
    rows = [*enumerate(["Intro.\n\n" + header + "\n\nCode." for header in HEADERS.values()]), (9, "She was released under the MIT banner.")]
    found = licenses.scan(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((row.doc_id, row.license) for row in found) == [*enumerate(HEADERS)]


def plain_best(text):
    """The closest template by Dice coefficient over sets of word bigrams."""
    pairs = lambda words: set(zip(words, words[1:]))
    own, best = pairs(licenses.normal_words(text)), (0, None)
    for name in sorted(licenses.TEMPLATES):
        for other in map(pairs, map(licenses.normal_words, licenses.TEMPLATES[name])):
            dice = 2 * len(own & other) / max(1, len(own) + len(other))
            best = max(best, (dice, name), key=lambda found: found[0])
    return best if best[0] >= licenses.MIN_DICE else (None, None)


def test_best_match_equals_a_comparison_with_every_template(spark):
    rng, rows = random.Random(4), []
    for texts in licenses.TEMPLATES.values():
        for text in texts:
            words = text.split()
            for _ in range(3):
                changed = [rng.choice(["", "other", word]) if rng.random() < 0.12 else word for word in words]
                rows.append((len(rows), " ".join(filter(None, changed))))
    found = spark.createDataFrame(rows, DOCS).select("text", licenses.best_match(F.col("text")).alias("found")).collect()
    for row in found:
        dice, name = (row.found.dice, row.found.license) if row.found else (None, None)
        closest = plain_best(row.text)
        assert name == closest[1] and (dice is None or math.isclose(dice, closest[0])), row.text
