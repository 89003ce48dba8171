"""Pack token sequences of any length into training sequences of a fixed one.

Texts longer than a sequence are cut into full sequences and a rest. Only the histogram of piece lengths, with at
most one entry for every length, decides where pieces go: lengths are placed longest first, each into the sequences that hold
the fewest tokens so far, or into new ones where it doesn't fit. Sequences with the same pattern of lengths are kept as one
entry with a count, so planning takes the same work for any number of documents. Pieces then find their sequence by their
rank among pieces of the same length.

NULL and empty texts are a single end token. Repeated rows are packed one by one. An empty table gives an empty result.
Texts are encoded some millions of characters at a time, a longer text by itself.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence
from heapq import heappop, heappush
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staffgate.llm.positions import with_positions
from staffgate.runtime import materialize

CAPACITY = 2048
END_TOKEN = 1
REMEMBERED_WORDS = 100_000
# More characters at once have fewer distinct words for their length, but take more memory.
CHARACTERS_AT_ONCE = 1 << 24
WORDS_AT_ONCE = 1 << 20
GROUP = 200


class WordCodec(dict):
    """Ids of texts as little-endian 32-bit numbers, and of the odd words met so far.

    For tokenizers that lower-case texts, drop blanks, part letters from other characters and mark the last piece of a word
    by ``</w>``. Texts repeat most of their words, so each distinct word of the given texts is encoded once. Plain words go to
    a faster encoder with the same vocabulary, in which control characters stand for the mark and for the next word; words with
    other characters go to the tokenizer itself.
    """

    LETTER = r"[A-Za-zÀ-ÖØ-öø-ÿ]"
    # Not the apostrophe, which can belong to a word's ending, nor what control strings start with.
    SIGN = r"[!-&(-/:;=-@\[-`{-~]"
    PLAIN = rf"^(?:{LETTER}+{SIGN}*|{SIGN}+) $"
    AFTER_LETTER = re.compile(rf"(?<={LETTER}){SIGN}")
    END, NEXT = "\x01", "\x02"

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Byte-level vocabularies write the bytes that don't print as the characters from 256 on.
        printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [byte for byte in range(256) if byte not in printed]
        byte_of = {chr(byte): byte for byte in printed} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
        ranks = {}
        for piece, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
            letters = piece.removesuffix("</w>")
            if all(letter in byte_of for letter in letters):
                ranks[bytes(map(byte_of.get, letters)) + self.END.encode() * (letters != piece)] = rank
        self.next_word = ranks.setdefault(self.NEXT.encode(), max(ranks.values()) + 1)
        pattern = f"[^{self.END}{self.NEXT}]+{self.END}|{self.NEXT}"
        self.plain = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> np.ndarray:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4")
        return ids

    def encode(self, texts: Sequence[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        # A blank closes every word, also the last one of a text.
        joined = " ".join([*texts, ""]).encode().replace(b"\n", b" ")
        bounds = np.append(0, np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" ")) + 1)
        words = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(joined)).dictionary_encode()
        ids, starts, lengths = self._encode_distinct(words.dictionary)
        numbers, begin = words.indices.to_numpy(), 0
        for text in texts:
            end = begin + text.count(" ") + text.count("\n") + 1
            parts = []
            for at in range(begin, end, WORDS_AT_ONCE):
                part = numbers[at : min(at + WORDS_AT_ONCE, end)]
                sizes = lengths[part]
                places = np.repeat(starts[part] - np.cumsum(sizes) + sizes, sizes)
                parts.append(ids[places + np.arange(len(places))].tobytes())
            yield b"".join(parts)
            begin = end

    def _encode_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words in one array, and where each word's ids start in it and how many they are."""
        is_plain = pc.match_substring_regex(words, self.PLAIN)
        plain = "".join(words.filter(is_plain).to_numpy(zero_copy_only=False)).lower()
        marked = self.AFTER_LETTER.sub(rf"{self.END}\g<0>", plain).replace(" ", self.END + self.NEXT)
        ids = np.array(self.plain.encode_ordinary(marked), "<u4")
        ends = np.flatnonzero(ids == self.next_word)
        odd = [self[word[:-1]] for word in words.filter(pc.invert(is_plain)).to_numpy(zero_copy_only=False)]
        odd_sizes = np.array([len(found) for found in odd], np.int64)

        chosen = is_plain.to_numpy(zero_copy_only=False)
        starts, lengths = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        starts[chosen] = np.append(0, ends + 1)[:-1]
        lengths[chosen] = ends - starts[chosen]
        starts[~chosen] = len(ids) + np.cumsum(odd_sizes) - odd_sizes
        lengths[~chosen] = odd_sizes
        return np.concatenate([ids, *odd]), starts, lengths


def _portions(texts: Iterable[str | None], characters: int = CHARACTERS_AT_ONCE) -> Iterator[list[str]]:
    """Consecutive texts, NULL as empty, in lists that end once they hold so many characters."""
    portion, held = [], 0
    for text in texts:
        portion.append(text or "")
        held += len(portion[-1])
        if held >= characters:
            yield portion
            portion, held = [], 0
    if portion:
        yield portion


def pieces(text: Column, path: str | None = None, capacity: int = CAPACITY, end_token: int = END_TOKEN) -> Column:
    """A text's tokens, closed by ``end_token``, in pieces of at most ``capacity``: ``start``, ``length`` and ``ids``.

    ``ids`` are little-endian 32-bit numbers. ``path`` names the tokenizer's file.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def cut_ids(ids: bytes) -> list[dict]:
        parts = ((at // 4, ids[at : at + 4 * capacity]) for at in range(0, len(ids), 4 * capacity))
        return [{"start": start, "length": len(part) // 4, "ids": part} for start, part in parts]

    @F.pandas_udf("array<struct<start: long, length: long, ids: binary>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec, end = WordCodec(path), struct.pack("<I", end_token)
        for texts in batches:
            for portion in _portions(texts):
                encoded = codec.encode(portion)
                while group := [cut_ids(ids + end) for ids in islice(encoded, GROUP)]:
                    yield pd.Series(group, dtype=object)

    return cut(text)


class Placement(NamedTuple):
    """Pieces of one length with ranks from ``rank`` on go to the sequences from ``sequence`` on, at ``offset``."""

    length: int
    rank: int
    sequence: int
    offset: int


def plan(histogram: Mapping[int, int], capacity: int = CAPACITY) -> list[Placement]:
    """Where the pieces of every length go, given the number of pieces of each length."""
    patterns: list[tuple[int, int, int]] = []  # tokens held, first sequence, number of sequences
    placed, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if patterns and patterns[0][0] + length <= capacity:
                held, first, count = heappop(patterns)
            else:
                held, first, count = 0, sequences, max(1, left // (capacity // length))
                sequences += count
            taken = min(left, count)
            if taken < count:
                heappush(patterns, (held, first + taken, count - taken))
            placed.append(Placement(length, rank, first, held))
            heappush(patterns, (held + length, first, taken))
            rank, left = rank + taken, left - taken
    return placed


def pack(rows: DataFrame, key: Sequence[str], length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """``rows`` with ``sequence_id`` and ``offset``, the place of each row's ``length`` tokens in the packed sequences.

    ``length`` is between 1 and ``capacity``; ``key`` names the columns that identify a row. Sequences are numbered from 0,
    and their offsets leave no gap. Columns of the two new names are replaced.
    """
    kept = [column for column in rows.columns if column not in ("sequence_id", "offset")]
    order = F.xxhash64(*[F.col(f"`{column}`") for column in key])
    rows = materialize(rows.select(
        F.col(f"`{length}`").cast("long").alias("size"), order.alias("order"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
    ), "pieces")
    sizes = rows.groupBy("size").agg(F.count("*").alias("of_size"))
    placed = plan(dict(map(tuple, sizes.collect())), capacity)
    # Length and rank make one number, so that a piece finds its placement in a single sorted list.
    starts = np.array([(place.length << 48) + place.rank for place in placed], np.int64)
    sorting = np.argsort(starts)
    table = rows.sparkSession.sparkContext.broadcast((starts[sorting], np.array(placed, np.int64).reshape(-1, 4)[sorting]))

    @F.pandas_udf("sequence_id long, offset long")
    def find(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        starts, placements = table.value
        found = placements[np.searchsorted(starts, (lengths.to_numpy() << 48) + ranks.to_numpy(), "right") - 1]
        return pd.DataFrame({"sequence_id": found[:, 2] + ranks.to_numpy() - found[:, 1], "offset": found[:, 3]})

    # Neither the buckets of a length nor the rows of a bucket grow faster than the square root of its rows.
    buckets = F.floor(F.sqrt("of_size") / 8) + 1
    # One row for each of at most ``capacity`` lengths. Joined in any other way, all rows of a length would meet in one task.
    spread = rows.join(F.broadcast(sizes), "size").withColumn("bucket", F.pmod("order", buckets))
    ranked = with_positions(spread, "size", "bucket", ["order", *[F.col(f"row.`{column}`") for column in key]])
    return ranked.select("row", find("size", "position").alias("place")).select("row.*", "place.*")
