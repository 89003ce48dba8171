"""Byte-level BPE encoding and decoding with forced boundaries.

Texts are split into pieces (words, numbers, punctuation, blanks) as the vocabulary's tokenizer does.
A piece is then cut wherever two neighbouring bytes occur side by side in no token: no merge can
ever span such a place, so the fragments are encoded on their own and their ids joined. Words and
fragments repeat, and so each task remembers the ids of those it has seen lately.

Decoding joins the bytes of the tokens, so it gives back every encoded text. NULL texts are encoded
as empty ones, to no ids; NULL ids are decoded to the empty text, unknown ids to nothing.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How the vocabulary's tokenizer splits texts before it merges bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space with the word that follows it: no piece reaches across the end of a word.
SPACED_WORDS = "[{0}]*[^{0}]+|[{0}]+".format(r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000")
REMEMBERED = 200_000
LONG = 48


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def _packed(ids: Iterable[int]) -> bytes:
    """Ids as 32-bit integers: remembered words take a fraction of the memory of lists."""
    return array("i", ids).tobytes()


class Codec:
    """Encodes and decodes with the vocabulary, merges and special tokens of a tokenizer file's text."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        letters = _byte_letters()
        ids = parsed["model"]["vocab"]
        self.token_bytes = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        ranks = {token: i for i, token in self.token_bytes.items()}
        # The pattern takes each fragment as one piece, so that this only merges bytes.
        self.merge = tiktoken.Encoding("fragments", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.special = {x["content"]: x["id"] for x in parsed["added_tokens"]}
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}
        inside = {pair for token in self.token_bytes.values() for pair in zip(token, token[1:], strict=False)}
        self.apart = {(a, b) for a in range(256) for b in range(256)} - inside
        self.words = re.compile(SPACED_WORDS)
        self.pieces = regex.compile(PIECES)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known = _Remembered(self._encode_word)

    def encode(self, text: str) -> np.ndarray:
        if self.specials and any(token in text for token in self.special):
            packed = b"".join(_packed([self.special[x]]) if x in self.special else self._ordinary(x) for x in self.specials.split(text))
        else:
            packed = self._ordinary(text)
        return np.frombuffer(packed, np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join([self.token_bytes.get(i, b"") for i in ids]).decode("utf-8", "replace")

    def _ordinary(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, self.words.findall(text)))

    def _encode_word(self, word: str) -> bytes:
        fragments = chain.from_iterable(map(self._fragments, self.pieces.findall(word)))
        return _packed(chain.from_iterable(map(self.merge, fragments)))

    def _fragments(self, piece: str) -> list[str]:
        """``piece`` cut between characters wherever no token joins the bytes on both sides."""
        raw = piece.encode()
        cuts = [i for i, pair in enumerate(zip(raw, raw[1:], strict=False), 1) if pair in self.apart and raw[i] & 0xC0 != 0x80]
        return [raw[a:b].decode() for a, b in zip([0, *cuts], [*cuts, len(raw)], strict=True)] if cuts else [piece]


class _Remembered(dict):
    """Results by argument; the older half goes when there are many, and long arguments are not kept."""

    def __init__(self, work):
        self.work, self.older = work, {}

    def __missing__(self, key):
        result = self.older.get(key)
        if result is None:
            result = self.work(key)
        if len(key) <= LONG:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[key] = result
        return result


class SharedCodec:
    """A codec that every task builds once from a broadcast copy of the tokenizer file (about 1.5 MB)."""

    _built: dict[int, Codec] = {}

    def __init__(self, spark: SparkSession, path: str | None = None):
        with open(path or vocabulary_path(), encoding="utf-8") as file:
            self.definition = spark.sparkContext.broadcast(file.read())

    def get(self) -> Codec:
        definition = self.definition.value
        if id(definition) not in self._built:
            self._built.clear()
            self._built[id(definition)] = Codec(definition)
        return self._built[id(definition)]


def _encoded(texts: pa.Array, codec: Codec) -> pa.ListArray:
    ids = [codec.encode(one.as_py()) for one in texts]
    offsets = np.array([*accumulate(map(len, ids), initial=0)], np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *ids]))


def _decoded(lists: pa.Array, codec: Codec) -> pa.Array:
    return pa.array((codec.decode(one.values.to_numpy(zero_copy_only=False).tolist()) for one in lists), pa.string(), size=len(lists))


def encode(text: Column, codec: SharedCodec) -> Column:
    """Token ids of a text column, as an array of integers."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _encoded(texts, codec.get())

    return ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, codec: SharedCodec) -> Column:
    """The text of an array of token ids."""

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        return _decoded(lists, codec.get())

    return text(F.coalesce(ids, F.array().cast("array<int>")))


def round_trip(text: Column, codec: SharedCodec) -> Column:
    """A struct of a text's token ids, ``ids``, and the text decoded from these, ``decoded``.

    Does what ``decode`` of ``encode`` does, but in one Python process a task, not two.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def both(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, codec.get())
        return pa.StructArray.from_arrays([ids, _decoded(ids, codec.get())], names=["ids", "decoded"])

    return both(F.coalesce(text, F.lit("")))
