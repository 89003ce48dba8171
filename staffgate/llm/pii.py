"""Personal data in texts: fixed patterns, completed by a skip-chain conditional random field.

The patterns find e-mail addresses, IP addresses, card numbers that pass their checksum and
international phone numbers. What only resembles these (long numbers in other notation, spelled-out
addresses) becomes a token of a conditional random field, as do the patterns' own finds, whose
labels are fixed. Neighbouring tokens share a potential, and so do distant ones that are equal or
similar: a number mistyped once, or written again without its country code, takes the label of its
twin. Loopy belief propagation passes these messages through each document until they settle, and tokens that end
up with a label are added to the patterns' finds.

The weights are learned by pseudo-likelihood from the patterns' finds in a bounded sample of
documents. NULL and empty texts hold nothing. Repeated rows give equal results.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)
SPANS = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"(?<![A-Za-z0-9])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,}+(?![A-Za-z0-9])")
SPELLED_AT = re.compile(r" ?[\[(]at[\])] ?")
SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++")

TRAINING_DOCUMENTS = 20_000
TRAINING_TOKENS = 50_000
STEPS, RATE, DECAY = 300, 0.5, 1e-3
# Messages count as settled once none changes by more. Should they swing, steps shrink after a round for each token, 50 at least.
SETTLED, SHRINK = 1e-4, 0.9
# Features: bias, seven classes of digit counts, five marks, and the labels around a token.
DIGIT_CLASSES = (7, 10, 12, 14, 17, 20)
MARKS = ("+", "(", ".", "-", " ")
SHAPES = 2 + len(DIGIT_CLASSES) + len(MARKS) + 2
BEFORE, AFTER, TWIN = SHAPES, SHAPES + len(LABELS), SHAPES + 2 * len(LABELS)


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def _addresses(text: str, sign: re.Pattern, domain: re.Pattern) -> Iterator[tuple[int, int]]:
    """Leftmost addresses around each sign, without trying every start of a long run."""
    end = past = 0
    while found := sign.search(text, past):
        before = text[max(end, past) : found.start()] if past > end else text[end : found.start()]
        start = found.start() - (len(before) - len(before.rstrip(LOCAL_PART)))
        past = found.end()
        if start < found.start() and (rest := domain.match(text, found.end())):
            yield start, rest.end()
            end = past = rest.end()


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns by start, then kind; matches that fail their check are dropped."""
    found = [Span(a, b, "email") for a, b in _addresses(text, re.compile("@"), DOMAIN)]
    for match in IP.finditer(text):
        if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in match[0].split("."))):
            found.append(Span(*match.span(), "ip"))
    for match in CARD.finditer(text):
        if len(match[0]) >= 14 and 14 <= len(digits := _digits(match[0])) <= 19 and passes_luhn(digits):
            found.append(Span(*match.span(), "card"))
    for match in PHONE.finditer(text):
        if 10 <= len(_digits(match[0])) <= 15:
            found.append(Span(*match.span(), "phone"))
    return sorted(found, key=lambda span: (span.start, KINDS.index(span.kind)))


class Tokens:
    """The tokens of one document's random field, and the links between them."""

    def __init__(self, text: str, known: list[Span]):
        taken = bytearray(len(text) + 1) if known else b""
        for span in known:
            taken[span.start : span.end] = b"\1" * (span.end - span.start)
        maybe = [match.span() for match in NUMBER.finditer(text)]
        if "at)" in text or "at]" in text:
            maybe += _addresses(text, SPELLED_AT, SPELLED_DOMAIN)
        free = [Span(a, b, "other") for a, b in maybe if not known or not any(taken[a:b])]
        self.spans = sorted([*known, *free])
        self.labels = np.array([LABELS.index(span.kind) for span in self.spans], int)
        self.fixed = self.labels > 0
        self.texts = [text[span.start : span.end] for span in self.spans]

    def shapes(self) -> np.ndarray:
        rows = np.zeros((len(self.spans), SHAPES))
        for row, text in zip(rows, self.texts, strict=True):
            digits = _digits(text)
            row[0] = 1
            row[1 + sum(len(digits) >= least for least in DIGIT_CLASSES)] = 1
            row[2 + len(DIGIT_CLASSES) : -2] = [mark in text for mark in MARKS]
            row[-2:] = any(c.isalpha() for c in text), 14 <= len(digits) <= 19 and passes_luhn(digits)
        return rows

    def twins(self) -> list[tuple[int, int]]:
        """Pairs of tokens with the same ending or beginning: each with the one before it and the nearest find of a pattern."""
        groups, pairs = defaultdict(list), set()
        for i, text in enumerate(self.texts):
            plain = re.sub(r"[\[(](?:at|dot)[\])]|[^a-z0-9]", "", text.lower())
            digits = _digits(text)
            keys = [plain] if any(c.isalpha() for c in plain) else [("end", digits[-7:]), *([("start", digits[:8])] if len(digits) >= 14 else [])]
            for key in keys:
                groups[key].append(i)
        for group in groups.values():
            pairs.update(pairwise(group))
            finds = [i for i in group if self.fixed[i]]
            for i in group if finds else []:
                if not self.fixed[i]:
                    at = bisect(finds, i)
                    nearest = min(finds[max(at - 1, 0) : at + 1], key=lambda find: abs(find - i))
                    pairs.add((min(i, nearest), max(i, nearest)))
        return sorted(pairs)


def _training_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each token: its label, and its shape with the labels around it."""
    for batch in batches:
        rows = []
        for text in batch["text"]:
            tokens = Tokens(text, pattern_spans(text))
            if not tokens.spans:
                continue
            features = np.hstack([tokens.shapes(), np.zeros((len(tokens.spans), 3 * len(LABELS)))])
            for i, j in pairwise(range(len(tokens.spans))):
                features[j, BEFORE + tokens.labels[i]] = features[i, AFTER + tokens.labels[j]] = 1
            for i, j in tokens.twins():
                features[j, TWIN + tokens.labels[i]] += 1
                features[i, TWIN + tokens.labels[j]] += 1
            rows += zip(tokens.labels, features, strict=True)
        yield pd.DataFrame(rows, columns=["label", "features"])


class Field:
    """Log-potentials of token shapes, of neighbours and of similar tokens."""

    def __init__(self, labels: np.ndarray, features: np.ndarray):
        weights, wanted = np.zeros((TWIN + len(LABELS), len(LABELS))), np.eye(len(LABELS))[labels]
        for _ in range(STEPS if len(labels) else 0):
            chances = np.exp(features @ weights)
            chances /= chances.sum(1, keepdims=True)
            weights += RATE * (features.T @ (wanted - chances) / len(labels) - DECAY * weights)
        self.shape, twin = weights[:SHAPES], weights[TWIN:]
        self.chain = (weights[BEFORE:AFTER] + weights[AFTER:TWIN].T) / 2
        self.twin = (twin + twin.T) / 2

    def label(self, tokens: Tokens) -> np.ndarray:
        """The likeliest label of each token after passing messages along all links."""
        count = len(tokens.spans)
        own = np.exp(tokens.shapes() @ self.shape)
        own[tokens.fixed] = np.eye(len(LABELS))[tokens.labels[tokens.fixed]]
        chain, twins = [*pairwise(range(count))], tokens.twins()
        links = np.array(chain + twins, int).reshape(-1, 2)
        ties = np.exp(np.array([self.chain] * len(chain) + [self.twin] * len(twins)).reshape(-1, len(LABELS), len(LABELS)))
        source, target = np.concatenate([links, links[:, ::-1]]).T
        ties = np.concatenate([ties, ties.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(links))
        messages = np.full((len(source), len(LABELS)), 1 / len(LABELS))
        step, change, rounds = 0.5, 1.0, 0
        while len(source) and change > SETTLED:
            logs = np.log(messages)
            heard = np.zeros((count, len(LABELS)))
            np.add.at(heard, target, logs)
            sent = heard[source] - logs[back]
            sent = own[source] * np.exp(sent - sent.max(1, keepdims=True)) + 1e-30
            new = np.einsum("ea,eab->eb", sent, ties)
            moved = step * (new / new.sum(1, keepdims=True) - messages)
            messages, change, rounds = messages + moved, np.abs(moved).max(), rounds + 1
            if rounds > max(count, 50):
                step *= SHRINK
        heard = np.zeros((count, len(LABELS)))
        np.add.at(heard, target, np.log(messages))
        return (np.log(own + 1e-300) + heard).argmax(1)

    def spans(self, text: str) -> list[tuple[str, int, int, bool]]:
        known = pattern_spans(text)
        tokens = Tokens(text, known)
        found = [(span.kind, span.start, span.end, True) for span in known]
        if not tokens.fixed.all():
            for span, label, fixed in zip(tokens.spans, self.label(tokens), tokens.fixed, strict=True):
                if label and not fixed:
                    found.append((LABELS[label], span.start, span.end, False))
        return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def learn(docs: DataFrame, documents: int = TRAINING_DOCUMENTS, tokens: int = TRAINING_TOKENS) -> Field:
    """Fit to the first ``tokens`` tokens of about ``documents`` documents (``doc_id``, ``text``)."""
    share = min(1.0, documents / max(1, docs.count()))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = docs.select("text").where((draw < share) & F.col("text").rlike("[0-9@]"))
    rows = sample.mapInPandas(_training_rows, "label int, features array<double>").limit(tokens).toPandas()
    features = np.stack(rows["features"]) if len(rows) else np.zeros((0, TWIN + len(LABELS)))
    return Field(rows["label"].to_numpy(int), features)


def find(text: Column, field: Field, spark: SparkSession) -> Column:
    """All spans of a text column, by start, then kind; offsets count code points."""
    shared = spark.sparkContext.broadcast(field)

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "by_pattern")
        return texts.map(lambda text: [dict(zip(names, span, strict=True)) for span in shared.value.spans(text)])

    return spans(F.coalesce(text, F.lit("")))


def redact(text: Column, field: Field, spark: SparkSession) -> Column:
    """The text with every span replaced by its kind in angle brackets; NULL stays NULL."""
    shared = spark.sparkContext.broadcast(field)

    def replaced(text: str) -> str:
        parts, at = [], 0
        for kind, start, end, _ in shared.value.spans(text):
            if start >= at:
                parts += [text[at:start], f"<{kind}>"]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(replaced, na_action="ignore")

    return redacted(text)
