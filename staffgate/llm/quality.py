"""Rule-based quality filter that tries the most rewarding rule first.

Every rule is a Boolean expression over a text that is true where the text fails.
``learn_order`` runs each rule on a small sample, measures its cost and its rejection
rate, and sorts the rules by rejections per second. ``judge`` then evaluates them as
one CASE expression, which stops at the first failed rule, so costly rules only see
texts that the cheap ones let through. The order changes the time a run takes and
which of several failed rules is named, never whether a text is kept.

NULL texts count as empty and fail the rule on length. Repeated rows get equal verdicts,
an empty table gives an empty result, and other columns pass through untouched.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgate.llm.text import let, whole, words

WINDOW_DOUBLINGS = 3
WINDOW = 2**WINDOW_DOUBLINGS
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


class Rule(NamedTuple):
    name: str
    fails: Column


def symbol_count(text: Column) -> Column:
    """Number of characters ``# * $ % & | < >``."""
    return (F.size(F.split(text, "[#*$%&|<>]")) - 1).cast("long")


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    excess = lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    with_words = lambda lines: F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    repeats = lambda lines: F.when(excess(lines) == 0, 0).otherwise(let(with_words(lines), excess))
    return let(F.split(text, "\n"), repeats).cast("long")


def _window_hashes(found: Column) -> Column:
    """A 64-bit hash of every window of words: pairs of hashes are hashed again until they span it."""

    def joined(hashes: Column, step: int) -> Column:
        return let(hashes, lambda h: F.transform(h, lambda one, i: F.xxhash64(one, F.get(h, i + step))))

    hashes = F.transform(found, lambda word: F.xxhash64(word))
    for doubling in range(WINDOW_DOUBLINGS):
        hashes = joined(hashes, 2**doubling)
    return F.slice(hashes, 1, F.size(found) - WINDOW + 1)


def _covered_words(hashes: Column) -> Column:
    """Number of words that windows with a repeated hash cover together."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def starts_of_repeats(ranked: Column) -> Column:
        same = lambda one, i: F.coalesce(F.get(ranked, i)["hash"] == one["hash"], F.lit(False))
        found = F.filter(ranked, lambda one, i: same(one, i - 1) | same(one, i + 1))
        return F.sort_array(F.transform(found, lambda one: one["at"]))

    def union_length(starts: Column) -> Column:
        reach = lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW)))
        return F.aggregate(F.transform(starts, reach), F.lit(0), lambda total, n: total + n)

    return let(let(placed, starts_of_repeats), union_length)


def repeated_words(found: Column) -> Column:
    """Number of words inside windows of eight words that occur twice or more in the array ``found``.

    Most texts repeat no window; only the others sort their hashes.
    """
    count = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_covered_words(h))
    return F.when(F.size(found) <= WINDOW, 0).otherwise(let(_window_hashes(found), count)).cast("long")


def too_short(n_words: Column) -> Column:
    return n_words < MIN_WORDS


def too_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    return 100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words


def base_rules(text: str = "text") -> list[Rule]:
    """Texts of under 20 words, and texts with over 30% of their words in repeated windows."""
    enough = rf"^[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]++){{{MIN_WORDS - 1}}}[^\x20\x09-\x0D]"
    repetitive = lambda found: too_repetitive(repeated_words(found), F.size(found))
    return [
        Rule("too_short", ~whole(text).rlike(enough)),
        Rule("too_repetitive", let(words(whole(text)), repetitive)),
    ]


def style_rules(text: str = "text") -> list[Rule]:
    """Markup debris and tables of fragments, shouting, and boilerplate lines said again and again."""
    body = whole(text)
    exclamations = F.octet_length(body) - F.octet_length(F.replace(body, F.lit("!"), F.lit("")))
    return [
        Rule("symbols", 100 * symbol_count(body) > 3 * F.length(body)),
        Rule("shouting", 100 * exclamations > 3 * F.length(body)),
        Rule("repeated_lines", 2 * repeated_lines(body) > F.size(F.split(body, "\n"))),
    ]


def all_rules(text: str = "text") -> list[Rule]:
    return base_rules(text) + style_rules(text)


def learn_order(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 2000, seed: int = 7) -> list[Rule]:
    """The rules by falling rejections per second, as measured on about ``sample_rows`` documents."""
    total = docs.count()
    if not total:
        return list(rules)
    sample = docs.sample(fraction=min(1.0, sample_rows / total), seed=seed).persist()

    def run(fails: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(F.coalesce(fails, F.lit(False)))).first()[0]
        return time.perf_counter() - began, rejected

    try:
        run(F.lit(False))
        idle = run(F.lit(False))[0]
        worth = {}
        for rule in rules:
            seconds, rejected = min(run(rule.fails) for _ in range(2))
            worth[rule.name] = rejected / max(seconds - idle, 0.001)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: (-worth[rule.name], rule.name))


def first_failure(rules: Sequence[Rule]) -> Column:
    """Name of the first rule a text fails, NULL if it passes them all; later rules are not run."""
    cascade = F
    for rule in rules:
        cascade = cascade.when(F.coalesce(rule.fails, F.lit(False)), rule.name)
    return cascade if rules else F.lit(None).cast("string")


def judge(docs: DataFrame, rules: Sequence[Rule] | None = None, sample_rows: int = 2000, text: str = "text") -> DataFrame:
    """``docs`` with ``rejected_by``: the rule that rejects a document, or NULL for those to keep."""
    ordered = learn_order(docs, all_rules(text) if rules is None else rules, sample_rows)
    return docs.withColumn("rejected_by", first_failure(ordered))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that quality reports show, in place of any columns of their names."""
    counts = lambda found: F.struct(
        F.size(found).cast("long").alias("n_words"),
        F.aggregate(found, F.lit(0).cast("long"), lambda total, word: total + F.length(word)).alias("word_chars"),
        repeated_words(found).alias("n_repeat_words"),
    )
    body = whole(text)
    measured = docs.withColumns({
        "_words": let(words(body), counts), "n_symbols": symbol_count(body), "n_dup_lines": repeated_lines(body),
    })
    names = ["_words.n_words", "_words.word_chars", "n_symbols", "n_dup_lines", "_words.n_repeat_words"]
    others = [c for c in docs.columns if c not in {name.removeprefix("_words.") for name in names}]
    return measured.select(*others, *names)
