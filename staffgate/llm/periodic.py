"""Periodic runs: stretches of a text that repeat the same words over and over, and the text without the repeats.

A run is a stretch of words whose smallest period is ``q``, at least ``MIN_REPEATS`` periods and ``MIN_WORDS`` words
long, that neither neighbouring word continues.

For every power of two ``s`` the words are cut into blocks of ``s``. A block's sum of squared differences to the
words after it is worked out for all distances at once by a number-theoretic transform. Distances where the
sum is zero repeat the block; each is then extended in both directions as far as words at that distance agree.
A run of period ``q`` always covers a block of the scale that is responsible for ``q``, and that block's repeat.
Blocks with a word that does not come back within the scale's largest distance can't repeat and are passed over.

Sums are exact modulo a prime. A sum that is a multiple of the prime, but not zero, is found out by the extension.

NULL texts have no words. All texts of a batch are searched as one sequence in which different texts share no word,
so short texts cost no more than long ones. Memory follows the batch, and transforms run over a bounded number of words at a
time or over a single block's window. Repeated rows are judged one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_REPEATS = 4
MIN_WORDS = 6
WORDS = re.compile(r"[^\x20\x09-\x0D]+")

# A prime below 2^31 with 2^27-th roots of unity: products of two residues fit 64 bits.
PRIME = 2013265921
GENERATOR = 31
TRANSFORM_CELLS = 1 << 20
BATCH_CHARS = 4 << 20


def _powers(root: int, count: int) -> np.ndarray:
    """``root`` to the powers 0 to ``count`` - 1, for a power of two ``count``."""
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % PRIME])
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row, its results in bit-reversed order."""
    size = rows.shape[1]
    while size > 1:
        half = size // 2
        parts = rows.reshape(len(rows), -1, 2, half)
        low, high = parts[:, :, 0], parts[:, :, 1]
        twiddled = (low + PRIME - high) * _powers(pow(GENERATOR, (PRIME - 1) // size, PRIME), half) % PRIME
        rows = np.stack([(low + high) % PRIME, twiddled], 2).reshape(len(rows), -1)
        size = half
    return rows


def _inverse(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms, in bit-reversed order, are given."""
    length, size = rows.shape[1], 2
    while size <= length:
        half = size // 2
        parts = rows.reshape(len(rows), -1, 2, half)
        low = parts[:, :, 0]
        high = parts[:, :, 1] * _powers(pow(GENERATOR, PRIME - 1 - (PRIME - 1) // size, PRIME), half) % PRIME
        rows = np.stack([(low + high) % PRIME, (low + PRIME - high) % PRIME], 2).reshape(len(rows), -1)
        size *= 2
    return rows * np.uint64(pow(length, -1, PRIME)) % PRIME


def repeats(words: np.ndarray, blocks: np.ndarray, size: int, furthest: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of ``blocks`` of ``size`` words and distances from 1 to ``furthest`` at which their words come again."""
    length = 1 << (size + furthest - 1).bit_length()
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    squares = np.concatenate([[np.uint64(0)], np.cumsum(padded * padded % PRIME, dtype=np.uint64)])
    found = []
    for at in range(0, len(blocks), max(1, TRANSFORM_CELLS // length)):
        starts = blocks[at : at + max(1, TRANSFORM_CELLS // length)]
        windows = padded[starts[:, None] + np.arange(length)]
        windows[:, size + furthest :] = 0
        mirrored = np.zeros_like(windows)
        mirrored[:, -np.arange(size) % length] = windows[:, :size]
        products = _inverse(_transform(windows) * _transform(mirrored) % PRIME)[:, 1 : furthest + 1]
        after = starts[:, None] + np.arange(1, furthest + 1)
        own = squares[starts + size] - squares[starts]
        sums = (own[:, None] + squares[after + size] - squares[after]) % PRIME
        row, distance = np.nonzero((sums + 2 * (PRIME - products)) % PRIME == 0)
        found.append((starts[row], distance + 1))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0, int))


def _returns(words: np.ndarray) -> np.ndarray:
    """How many words further on every word comes next; a distance no text reaches if it doesn't."""
    order = np.argsort(words, kind="stable")
    distances = np.full(len(words), np.iinfo(np.int64).max)
    same = words[order[1:]] == words[order[:-1]]
    distances[order[:-1][same]] = np.diff(order)[same]
    return distances


def find_runs(words: np.ndarray) -> np.ndarray:
    """Start, length and period of every run in a sequence of words given as numbers, by start, then period."""
    values = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B1) % np.uint64(PRIME)
    runs: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    size, slowest = 1, _returns(words)
    while MIN_REPEATS * (nearest := _least_period(size)) <= len(words):
        furthest = _least_period(2 * size) - 1
        blocks = np.flatnonzero(slowest <= furthest) * size
        # Deep inside a run of a period up to the block's size, only multiples of that period can repeat a block.
        for period, (start, end) in runs.items():
            if period <= size:
                blocks = _outside(blocks, blocks + size + furthest, start, end)
        starts, distances = repeats(values, blocks, size, furthest)
        order = np.lexsort((starts, distances))
        periods, first = np.unique(distances[order], return_index=True)
        for period, seeds in zip(map(int, periods), np.split(starts[order], first[1:]), strict=False):
            if period >= nearest and len((found := _extend(words, seeds, size, period, runs))[0]):
                runs[period] = found
        slowest = slowest[: len(slowest) // 2 * 2].reshape(-1, 2).max(1)
        size *= 2
    listed = [np.stack([start, end - start, np.full(len(start), period)], 1) for period, (start, end) in runs.items()]
    listed = np.concatenate([np.zeros((0, 3), int), *listed])
    return listed[np.lexsort((listed[:, 2], listed[:, 0]))]


def _least_period(size: int) -> int:
    """From this period on, every run holds a whole block of ``size`` words and its repeat one period on.

    A stretch of ``2 * size - 1`` words holds a whole block wherever it starts.
    """
    return -(-(2 * size - 1) // (MIN_REPEATS - 1))


def _outside(seeds: np.ndarray, until: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The ``seeds`` whose stretch up to ``until`` isn't inside one of the runs of one period."""
    within = np.searchsorted(start, seeds, "right") - 1
    return seeds[(within < 0) | (end[within] < until)]


def _extend(
    words: np.ndarray, seeds: np.ndarray, size: int, period: int, runs: dict[int, tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs around ``seeds``, blocks that come again after ``period`` words.

    A block and its repeat inside a run whose period divides this one belong to that run.
    """
    for shorter, (start, end) in runs.items():
        if period % shorter == 0:
            seeds = _outside(seeds, seeds + size + period, start, end)
    if not len(seeds):
        return seeds, seeds
    breaks = np.concatenate([[-1], np.flatnonzero(words[period:] != words[:-period]), [len(words) - period]])
    gaps = np.unique(np.searchsorted(breaks, seeds))
    start, end = breaks[gaps - 1] + 1, breaks[gaps] + period
    long = end - start >= max(MIN_WORDS, MIN_REPEATS * period)
    return start[long], end[long]


def _batches(texts: Sequence[str]) -> Iterator[list[str]]:
    """The texts in groups of about ``BATCH_CHARS`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= BATCH_CHARS:
            yield group
            group, size = [], 0
    yield group


def _describe(texts: Sequence[str]) -> Iterator[tuple[list[dict], str]]:
    """Runs of every text, and its words without those that only repeat a run's first period."""
    split = [WORDS.findall(text) for text in texts]
    ends = np.cumsum([0, *map(len, split)])
    words = np.array([word for found in split for word in found], object)
    codes, distinct = pd.factorize(words)
    text_of = np.repeat(np.arange(len(split)), np.diff(ends))
    runs = find_runs(codes + text_of * len(distinct))
    # Every run adds one where its repeats begin and takes it away where they end.
    depth = np.zeros(len(words) + 1, int)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(depth)[:-1] == 0
    first = np.searchsorted(runs[:, 0], ends)
    for text, found in enumerate(split):
        own = runs[first[text] : first[text + 1]] - [ends[text], 0, 0]
        left = found if not len(own) else words[ends[text] : ends[text + 1]][kept[ends[text] : ends[text + 1]]]
        yield [dict(zip(("start", "length", "period"), map(int, run), strict=True)) for run in own], " ".join(left)


def periodic_runs(text: Column) -> Column:
    """A struct of ``runs`` (``start``, ``length`` and ``period`` in words, by start, then period) and ``collapsed``: the
    text's words, joined by blanks, without those that a run holds after its first period."""
    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        found = [described for group in _batches(texts.fillna("")) for described in _describe(group)]
        return pd.DataFrame(found, columns=["runs", "collapsed"])

    return search(text)
