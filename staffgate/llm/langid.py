"""Language identification by unigram models over all segmentations of a text.

Words are lower-cased runs of letters with a leading blank. Each language has a probability for every
piece of a fixed public vocabulary, and a word's probability is the sum over all ways to segment it
into pieces, worked out by the forward algorithm. A text belongs to the language that gives the
product over its words the highest value. Piece probabilities are learned by
expectation-maximisation, whose expected counts come from the same sums.

NULL texts and texts without letters are ``und`` with score 0. Sums over long words are rescaled on the way, so
runs of letters of any length count whole. If no labelled text is given, every text is ``und``; ties go to the language
that comes first by name.
"""

from __future__ import annotations

import base64
import itertools
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LETTERS = regex.compile(r"\p{L}+")
RESCALED_EVERY = 32
BATCH_LETTERS = 1 << 16
UNDETERMINED = "und"
TRAINING_DOCUMENTS = 1000
TRAINING_WORDS = 4000
ROUNDS = 3
REMEMBERED = 400_000
GROUP = 200


def load_pieces(path: str | None = None) -> list[str]:
    """Lower-case pieces of letters, with or without a leading blank, from a file of token ranks."""
    pieces = set()
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        for line in file:
            piece = base64.b64decode(line.split()[0]).decode("utf-8", "ignore")
            if piece.removeprefix(" ").isalpha() and piece == piece.lower():
                pieces.add(piece)
    return sorted(pieces)


class Segmenter:
    """Finds the vocabulary pieces that start at every letter of many words at once."""

    def __init__(self, pieces: Sequence[str]):
        self.ids = {piece: i for i, piece in enumerate(pieces, 1)}
        self.beginnings = {piece[:n]: -1 for piece in pieces for n in range(1, len(piece))} | self.ids
        self.size, self.longest = len(pieces) + 1, max(map(len, pieces), default=1)

    def places(self, words: Sequence[str]) -> np.ndarray:
        """Piece ids by word, start and length; -1 where there is none. Unknown letters share piece 0."""
        letters, longest = max(map(len, words)), self.longest
        cells, found, get = [], [], self.beginnings.get
        for row, word in enumerate(words):
            for start in range(len(word)):
                cell = (row * letters + start) * longest
                cells.append(cell)
                found.append(max(get(word[start], 0), 0))
                for end in range(start + 2, min(start + longest, len(word)) + 1):
                    piece = get(word[start:end])
                    if piece is None:
                        break
                    cells.append(cell + end - start - 1)
                    found.append(piece)
        ids = np.full(len(words) * letters * longest, -1, np.int32)
        ids[cells] = found
        return ids.reshape(len(words), letters, longest)

    def forward(self, places: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum over segmentations of each word's first letters: word by end by language, and the logarithms of their scales.

        From time to time the sums still in use are divided by the largest, so that long words don't run out of range.
        """
        letters, padded = places.shape[1], np.vstack([chances, np.zeros(chances.shape[1])])
        sums, scales = np.zeros((2, len(places), letters + 1, chances.shape[1]))
        sums[:, 0] = 1
        for start in range(letters):
            if start and start % RESCALED_EVERY == 0:
                ahead = sums[:, start : start + self.longest]
                largest = ahead.max(1, keepdims=True)
                largest[largest == 0] = 1
                ahead /= largest
                scales[:, start:] += np.log(largest)
            for n in self._lengths(places, start):
                sums[:, start + n] += sums[:, start] * padded[places[:, start, n - 1]]
        return sums, scales

    def _lengths(self, places: np.ndarray, start: int) -> list[int]:
        """Lengths of the pieces that any of the words has at ``start``."""
        return [int(n) + 1 for n in np.flatnonzero((places[:, start] >= 0).any(0))]

    def log_sums(self, words: Sequence[str], chances: np.ndarray) -> np.ndarray:
        """Logarithm of every word's sum over all segmentations, by language."""
        sums, scales = self.forward(self.places(words), chances)
        rows, lengths = np.arange(len(words)), [*map(len, words)]
        return np.log(sums[rows, lengths]) + scales[rows, lengths]

    def expected(self, words: Sequence[str], weights: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """Expected number of uses of every piece in one language's weighted words."""
        places, lengths = self.places(words), np.array([*map(len, words)])
        sums, scales = self.forward(places, chances[:, None])
        ahead, scales, padded, rows = sums[:, :, 0], scales[:, :, 0], np.append(chances, 0), np.arange(len(words))
        behind = np.zeros_like(ahead)
        behind[rows, lengths] = weights / ahead[rows, lengths]
        uses = np.zeros(len(padded))
        for start in range(places.shape[1] - 1, -1, -1):
            for n in self._lengths(places, start):
                pieces = places[:, start, n - 1]
                through = padded[pieces] * behind[:, start + n] * np.exp(scales[:, start] - scales[:, start + n])
                np.add.at(uses, pieces, ahead[:, start] * through)
                behind[:, start] += through
        return uses[:-1]


def batches(words: Sequence[str]) -> Iterator[list[str]]:
    """``words``, shortest first, in batches of a bounded number of letters once padded; a longer word is alone."""
    words, at = sorted(words, key=len), 0
    while at < len(words):
        some = words[at : at + 4096]
        while len(some) > 1 and len(some) * len(some[-1]) > BATCH_LETTERS:
            some = some[: max(1, BATCH_LETTERS // len(some[-1]))]
        yield some
        at += len(some)


def words_of(text: str) -> list[str]:
    return [" " + word for word in LETTERS.findall(text.lower())]


class Model:
    def __init__(self, pieces: Sequence[str], languages: Sequence[str], chances: np.ndarray):
        self.segmenter, self.languages, self.chances = Segmenter(pieces), list(languages), chances
        self.rows: dict[str, int] = {}
        self.logs = np.zeros((0, len(self.languages)))

    def __reduce__(self):
        return Model, (list(self.segmenter.ids), self.languages, self.chances)

    def _remember(self, words: Iterable[str]) -> None:
        new = {word for word in words if word not in self.rows}
        if len(self.rows) + len(new) > REMEMBERED:
            self.rows, self.logs = {}, self.logs[:0]
            new = set(words)
        scored = [self.logs]
        for some in batches(sorted(new)):
            scored.append(self.segmenter.log_sums(some, self.chances))
            self.rows.update(zip(some, range(len(self.rows), len(self.rows) + len(some)), strict=True))
        self.logs = np.concatenate(scored)

    def classify(self, texts: Sequence[str | None]) -> list[tuple[str, float]]:
        """Best language of each text and its share of the probability of all."""
        found = [words_of(text or "") for text in texts]
        self._remember([word for words in found for word in words])
        verdicts = []
        for words in found:
            if not words or not self.languages:
                verdicts.append((UNDETERMINED, 0.0))
                continue
            total = self.logs[[self.rows[word] for word in words]].sum(0)
            shares = np.exp(total - total.max())
            verdicts.append((self.languages[int(total.argmax())], float(1 / shares.sum())))
        return verdicts


def fit(pieces: Sequence[str], counts: dict[str, Counter]) -> Model:
    """Learn each language's piece probabilities from its word counts."""
    segmenter, languages = Segmenter(pieces), sorted(counts)
    chances = np.full((segmenter.size, len(languages)), 1 / segmenter.size)
    for column, language in enumerate(languages):
        groups = [(words, np.array([counts[language][word] for word in words], float)) for words in batches(sorted(counts[language]))]
        for _ in range(ROUNDS):
            uses = 0.1 + sum(segmenter.expected(words, weights, chances[:, column]) for words, weights in groups)
            chances[:, column] = uses / uses.sum()
    return Model(pieces, languages, chances)


def learn(
    labelled: DataFrame, pieces: Sequence[str], documents: int = TRAINING_DOCUMENTS, words: int = TRAINING_WORDS,
) -> Model:
    """Fit on the ``words`` most frequent words of about ``documents`` documents (``doc_id``, ``text``, ``lang``) per language."""
    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(words_of)

    known = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    # One number per language, for each of which the model has a column.
    shares = {lang: min(1.0, documents / count) for lang, count in known.groupBy("lang").count().collect()}
    share = F.element_at(F.create_map(*map(F.lit, itertools.chain(*shares.items()))), F.col("lang")) if shares else F.lit(0.0)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = known.where(draw < share)
    counted = sample.select("lang", F.explode(split("text")).alias("word")).groupBy("lang", "word").count()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    counts: dict[str, Counter] = {}
    for lang, word, n in counted.withColumn("place", place).where(F.col("place") <= words).select("lang", "word", "count").collect():
        counts.setdefault(lang, Counter())[word] = n
    return fit(pieces, counts)


def identify(text: Column, model: Model, spark) -> Column:
    """A struct of ``lang`` and ``score`` for a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        groups = (texts.iloc[at : at + GROUP].tolist() for at in range(0, len(texts), GROUP))
        verdicts = [verdict for group in groups for verdict in shared.value.classify(group)]
        return pd.DataFrame(verdicts, columns=["lang", "score"])

    return classify(text)
