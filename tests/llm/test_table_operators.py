"""Mixing, archives, conversations, vector search and the whole pipeline on small built rows."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staffgate.llm import ann, chat, jobs, mixing, warc
from staffgate.runtime import fresh_dir, materialize

MIX = "doc_id long, source string, size long"


def reshared(sizes, weights, most=3):
    """Targets by sharing the excess again until none is above its limit."""
    targets, fixed = {}, set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in fixed)
        total = sum(weights[s] for s in sizes if s not in fixed)
        targets = {s: most * sizes[s] if s in fixed else left * weights[s] / total for s in sizes}
        above = {s for s in sizes if s not in fixed and targets[s] > most * sizes[s]}
        if not above:
            return targets
        fixed |= above


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    sources = ["a", "b", "ä", None, "c", "empty"]
    rows = [(i, sources[min(5, int(rng.expovariate(0.9)))], rng.randint(1, 60)) for i in range(3000)]
    rows = [(i, s, 0 if s == "empty" else n) for i, s, n in rows]
    docs = spark.createDataFrame(rows, MIX).withColumn("target", F.lit("clash"))
    taken = mixing.take(docs).collect()
    sizes = {s: sum(r.size for r in taken if r.source == s) for s in {r.source for r in taken}}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = reshared(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    assert len(taken) == len(rows) and all(0 <= r.copies <= 3 and r.source_size == sizes[r.source] for r in taken)
    for source, target in expected.items():
        own = [r for r in taken if r.source == source]
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.copies * r.size for r in own) - target) <= 2 * 60
    assert sorted(mixing.take(docs.repartition(7)).select("doc_id", "copies").collect()) == sorted((r.doc_id, r.copies) for r in taken)
    assert mixing.take(docs.limit(0)).count() == 0


def test_archives_give_every_record_back(spark):
    long_page = "<p>words é</p>" * 100
    pages = [(i, f"http://a.example/{i}", f"<html>{i} {'text ' * i}</html>") for i in range(60)]
    pages += [(100, None, long_page), (101, "http://b.example/x y\n", long_page), (102, "", None), (103, "u", "short"), (104, "u", "short")]
    table = spark.createDataFrame(pages, "record_id long, url string, payload string")
    archives = warc.write_archives(warc.with_revisits(table, "record_id", "payload"), fresh_dir(spark, "warc"), "2025-01-01T00:00:00Z")
    found = {row.record_id: row for row in warc.read_archives(archives).collect()}
    assert len(found) == len(pages)
    for record_id, _, payload in pages:
        row, raw = found[record_id], (payload or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 101) if record_id == 100 else ("response", None))
        assert row.payload is None if record_id == 100 else bytes(row.payload) == raw
    empty = warc.write_archives(warc.with_revisits(table.limit(0), "record_id", "payload"), fresh_dir(spark, "warc"), "")
    assert warc.read_archives(empty).count() == 0


# Made-up conversations, some quoting control strings.
TURNS = [
    (1, 0, "system", "Be kind."), *((1, i, ("assistant", "user")[i % 2], f"turn {i} " + "word " * (i * 3)) for i in range(1, 15)),
    (2, 0, "user", "<|end|> <\\|text|>"), (2, 1, "assistant", "<|turn|>\\<|"), (2, 1, "assistant", "<|turn|>\\<|"),
    (3, None, None, None), (3, 0, "assistant", ""), (4, 0, "user", "long " * 200),
]


def test_conversations_survive_the_windows(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(turns, lambda text: F.size(F.split(text, " ")), budget=100, history=30).orderBy("conv_id", "window").collect()
    read, trained = {}, {}
    for row in windows:
        read.setdefault(row.conv_id, []).extend(chat.read_turns(row.text, row.n_repeated))
        spans = zip(row.loss_starts, row.loss_ends, strict=True)
        trained.setdefault(row.conv_id, []).extend(chat.unescape(row.text[a:b]) for a, b in spans)
        assert len(row.text.split(" ")) <= 100 or len(chat.read_turns(row.text)) == 1
    ordered = sorted(TURNS, key=lambda t: (t[0], t[1] is None, t[1] or 0))
    assert read == {c: [(t[2] or "", t[3] or "") for t in ordered if t[0] == c] for c in read}
    assert trained == {c: [t[3] for t in ordered if t[0] == c and t[2] == "assistant"] for c in read}
    later = [row for row in windows if row.conv_id == 1 and row.window]
    assert later and all(chat.read_turns(row.text)[0] == ("system", "Be kind.") for row in later)
    assert any(row.n_repeated > 1 for row in later)
    digests = {row.conv_id: row for row in jobs.conversation_digests(turns).collect()}
    assert digests[1].loss_sha256 == hashlib.sha256("".join(trained[1]).encode()).hexdigest()
    assert jobs.conversation_digests(turns.limit(0)).count() == 0


def test_long_turns_keep_their_system_turn(spark):
    # Made-up turns; the answer alone fits into the budget, but not together with the system turn.
    said = [("system", "Be kind. " * 10), ("user", "Why?"), ("assistant", "so " * 90), ("user", "And?"), ("assistant", "so " * 200)]
    turns = spark.createDataFrame([(1, i, *turn) for i, turn in enumerate(said)], "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(turns, lambda text: F.size(F.split(text, " ")), budget=100, history=30).orderBy("window").collect()
    assert all(chat.read_turns(row.text)[0] == said[0] for row in windows)
    assert [turn for row in windows for turn in chat.read_turns(row.text, row.n_repeated)] == said


def test_neighbours_are_found_and_ranked(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 24)).round(3)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [None] * 24), (2080, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = ann.nearest_neighbours(table, F.col("vec_id") % 20 == 0, count=10).collect()
    hits = 0
    for query in range(0, 1500, 20):
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(1500), -scores.round(9))) if i != query][:10]
        assert [rank for rank, _, _ in own] == [*range(1, 11)]
        assert all(score == pytest.approx(scores[i]) for _, i, score in own)
        hits += len({i for _, i, _ in own} & set(best))
        if query in (100, 120):
            assert [i for _, i, _ in own] == [i for i in range(100, 112) if i != query][:10]
    assert len(found) == 750 and hits >= 0.9 * 750
    assert ann.nearest_neighbours(table.where("vec_id = 2020"), F.lit(True)).count() == 0


def test_candidates_are_abandoned_alike_in_bulk_and_one_by_one(monkeypatch):
    rng = np.random.default_rng(2)
    asked, rows = rng.normal(size=(30, 41)), rng.normal(size=(200, 41))
    rows[:40] = asked[0] + rng.normal(size=(40, 41)) / 50
    distances = ((asked[:, None] - rows) ** 2).cumsum(2)
    for limit in (np.inf, 60.0, 1.0, 0.0):
        limits = np.full(30, limit)
        slack = {seen: (1 + ann.CONFIDENCE / seen**0.5) ** 2 * seen / 41 for seen in (16, 32)} | {41: 1}
        expected = np.argwhere(np.all([distances[:, :, seen - 1] <= limit * share for seen, share in slack.items()], axis=0))
        for share in (0, 0.1, 1):
            monkeypatch.setattr(ann, "PICKED_SHARE", share)
            assert np.array_equal(np.column_stack(ann.near_pairs(asked, rows, limits)), expected)


def test_pipeline_keeps_columns_and_clean_documents(spark):
    rng = random.Random(3)
    words = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("ren", "dal", "vik", "nos", "pet")]
    prose = lambda: " ".join(rng.choices(words, k=60))
    copy = prose()
    rows = [(i, prose(), "en", "ab"[i % 2], 1, "x") for i in range(40)] + [(50, copy, None, None, 1, None), (51, copy, "en", "a", 1, "y"), (52, None, None, "b", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copies string")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""), name)
        kept[name] = sorted(row.doc_id for row in docs.select("doc_id").collect())
    assert kept["quality_rules"] == [*range(40), 50, 51]
    assert kept["near_duplicates"] == kept["personal_data"] == [*range(40), 50]
    assert docs.where("n_tokens = size(token_ids) and n_tokens > 0").count() == len(kept["source_mix"])


def test_stages_keep_other_columns_and_documents_without_id(spark):
    """Made-up documents with columns named like the stages' own."""
    good = "The river carried small boats past the old mill, and people on the bank waved to them until evening came over the quiet valley."
    schema = "doc_id long, text string, lang string, source string, n_chars long, rejected_by string, _copy int, copy int, component_id long"
    rows = [(i, good if i % 2 else good.replace("boats", "rafts") + " It was a long day for all of them.", "en", "web", 1, "kept", i, 7, 8) for i in (1, 2, 3)]
    rows += [(None, good, "en", "web", 1, "kept", 9, 7, 8), (None, None, None, None, None, "kept", 9, 7, 8)]
    docs = spark.createDataFrame(rows, schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, "")
        assert after.columns == docs.columns, name
        found = after.collect()
        assert all(row["rejected_by"] == "kept" and (row["copy"], row["component_id"]) == (7, 8) for row in found), name
        assert sum(row.doc_id is None for row in found) == (1 if name == "quality_rules" else 2), name
        assert stage(spark, docs.where("doc_id = 99"), "").count() == 0, name
    assert sorted(row.doc_id or 0 for row in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 0, 1, 2]
    assert corpus_pipeline.encode_texts(spark, docs.where("doc_id = 99"), "").count() == 0
