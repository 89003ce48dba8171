"""The Merkle manifest, the search for periodic runs and the packing of token sequences, on made-up rows."""

import os
import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staffgate.llm import jobs, merkle, packing, periodic

RECORDS = "id long, lang string, text string, received string, tree string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_audit(rows, fanout):
    """The tree level by level, and every copy folded with all siblings."""
    def leaf(row, text):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], text)))

    def build(nodes):
        levels = [nodes]
        while len(levels[-1]) > 1:
            levels.append([digest("".join(levels[-1][at : at + fanout])) for at in range(0, len(levels[-1]), fanout)])
        return levels

    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    lined_up = {lang: sorted(groups[lang], key=lambda row: (row[0] is not None, row[0], leaf(row, row[2]))) for lang in langs}
    trees = {lang: build([leaf(row, row[2]) for row in lined_up[lang]]) for lang in langs}
    top = build([trees[lang][-1][0] for lang in langs])
    found = []
    for place, lang in enumerate(langs):
        for at, row in enumerate(lined_up[lang]):
            value, proof, here = leaf(row, row[3]), "", at
            for levels, here in ((trees[lang], at), (top, place)):
                for nodes in levels[:-1]:
                    first = here - here % fanout
                    left, right = "".join(nodes[first:here]), "".join(nodes[here + 1 : first + fanout])
                    value, proof, here = digest(left + value + right), proof + left + right, here // fanout
            found.append((row[0], trees[lang][0][at], trees[lang][-1][0], top[-1][0], proof, value, value == top[-1][0]))
    return sorted(found, key=repr)


@pytest.mark.parametrize("fanout", [2, 5])
def test_manifest_equals_a_tree_built_level_by_level(spark, monkeypatch, fanout):
    monkeypatch.setattr(merkle, "BLOCK_NODES", 8)
    texts = [None, "", "déjà", "same", "x" * 30_000]
    rows = [(i, random.Random(i).choice([None, "", "de", "en", "en", "en"]), texts[i % 5], texts[i % 5], "other") for i in range(90)]
    rows = [(r[0], r[1], r[2], "forged" if r[0] % 7 == 0 else r[3], r[4]) for r in rows]
    rows += [(None, "de", "no key", "no key", None), (3, rows[3][1], rows[3][2], rows[3][3], None), (500, "xx", "alone", "alone", None)]
    found = merkle.audit(spark.createDataFrame(rows, RECORDS), "id", "lang", ["id", "text"], {"text": "received"}, fanout)
    joined = found.withColumn("proof", F.array_join("proof", ""))
    assert sorted(map(tuple, joined.collect()), key=repr) == plain_audit(rows, fanout)
    assert found.where("not verified").count() == sum(row[3] == "forged" for row in rows)


def test_manifest_of_no_records_and_of_one(spark):
    assert merkle.audit(spark.createDataFrame([], RECORDS), "id", "lang", ["id"]).count() == 0
    only = merkle.audit(spark.createDataFrame([(1, None, "a", "a", "b")], RECORDS), "id", "lang", ["id"]).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.proof == [] and only.verified


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[at : end + period]
            smallest = not any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if len(stretch) >= max(6, 4 * period) and smallest:
                found.append((at, len(stretch), period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_search_by_every_period():
    rng = random.Random(5)
    for _ in range(1500):
        words = [rng.randint(0, rng.choice([1, 2, 6])) for _ in range(rng.choice([0, 1, 5, 6, 12, 40, 90]))]
        while len(words) > 8 and rng.random() < 0.7:
            start, period = rng.randrange(len(words)), rng.randint(1, len(words) // 4)
            for at in range(max(start, period), rng.randint(start, len(words))):
                words[at] = words[at - period]
        assert [tuple(run) for run in periodic.find_runs(np.array(words, int)).tolist()] == plain_runs(words), words


def test_runs_at_large_scales():
    song = [*range(1000, 1700)] * 5
    words = np.array([*range(300), *song, *range(300), *[7] * 5000])
    assert periodic.find_runs(words).tolist() == [[300, 3500, 700], [4100, 5000, 1]]


def test_repeats_are_taken_out_of_texts(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "go " * 9 + "home"), (5, "a b a b a b a b c"), (6, "a b a b a b a"), (7, "go " * 9 + "home"),
            (8, "x y\n" * 6 + "z")]
    found = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", periodic.periodic_runs(F.col("text")).alias("found"))
    kept = {row.doc_id: ([tuple(run) for run in row.found.runs], row.found.collapsed) for row in found.collect()}
    assert kept == {
        1: ([], ""), 2: ([], ""), 3: ([], ""), 4: ([(0, 9, 1)], "go home"), 5: ([(0, 8, 2)], "a b c"), 6: ([], "a b a b a b a"),
        7: ([(0, 9, 1)], "go home"), 8: ([(0, 6, 1)], "x y z"),
    }


def test_repetition_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c " * 8), (2, "plain words")], "doc_id long, text string")
    first, second = jobs.repetition_report(docs).orderBy("doc_id").collect()
    assert first[:6] == (1, 2, 0, 8, 2, 4000)
    assert first.runs_sha256 == digest("0,8,2\n8,8,1\n") and first.collapsed_sha256 == digest("a b c")
    assert second[:6] == (2, 0, None, None, None, None) and second.runs_sha256 == digest("")


# Texts made up to hold what tokenizers treat specially: control strings, combining marks, odd blanks and cases.
ODD_TEXTS = [
    None, "", " ", "\n\n", "Hello, world. It's 12,5 (or so), don't.", "café İstanbul STRASSE straße", "a<|endoftext|>b <|endoftext|>",
    "a b c\td\x01e\x1cf", "one,two .three ..., four.", "word " * 9000, "你好 \U0001f600!", "Å Å é, x",
]


def test_token_pieces_equal_the_tokenizer(spark):
    rng = random.Random(2)
    letters = "aAbB zZ$*_@=,.'\néÉ́ ß×01-<|>Σ "
    texts = ODD_TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = [[*found.ids, 1] for found in tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False)]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for doc_id, pieces in rows.select("doc_id", packing.pieces(F.col("text"), capacity=512)).collect():
        assert np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist() == expected[doc_id], texts[doc_id]
        assert [piece.start for piece in pieces] == [*range(0, len(expected[doc_id]), 512)]
        assert all(piece.length == len(piece.ids) // 4 <= 512 for piece in pieces)


def test_repeated_words_are_encoded_once(monkeypatch):
    codec = packing.WordCodec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded, encode = [], codec.plain.encode_ordinary
    monkeypatch.setattr(codec.plain, "encode_ordinary", lambda text: encoded.append(text) or encode(text))
    texts = ["tree house, tree", "house,\ntree 2nd", ""] * 50
    ids = [*codec.encode(texts)]
    assert "".join(encoded).count("tree") == "".join(encoded).count("house") == 1
    expected = codec.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(found, "<u4").tolist() for found in ids] == [found.ids for found in expected]


def test_packed_sequences_are_full_and_gapless(spark):
    rng = random.Random(3)
    lengths = [rng.choice([100, 8, rng.randint(1, 100), rng.randint(1, 9)]) for _ in range(2000)]
    rows = spark.createDataFrame([(at % 1900, length, "kept") for at, length in enumerate(lengths)], "id long, length long, offset string")
    sequences = defaultdict(list)
    packed = packing.pack(rows, ["id"], capacity=100).collect()
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length))
    assert sorted(row.length for row in packed) == sorted(lengths) and sorted(sequences) == [*range(len(sequences))]
    for pieces in sequences.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == [sum(length for _, length in pieces[:at]) for at in range(len(pieces))]
        assert sum(length for _, length in pieces) <= 100
    assert len(sequences) <= 1.01 * sum(lengths) / 100 + 1


def test_packing_nothing(spark):
    assert packing.pack(spark.createDataFrame([], "id long, length long"), ["id"]).count() == 0


def test_a_length_goes_to_the_emptiest_sequences_first():
    placed = packing.plan({70: 2, 50: 2, 30: 3}, capacity=100)
    assert placed == [(70, 0, 0, 0), (50, 0, 2, 0), (50, 1, 2, 50), (30, 0, 0, 70), (30, 2, 3, 0)]
