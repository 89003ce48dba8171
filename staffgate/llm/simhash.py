"""Near-duplicate documents by SimHash fingerprints, compared around the anchors of a covering code.

A fingerprint has 64 bits, each set if more than half of the document's word shingles have it
set in their hash. Two documents are linked if their fingerprints differ in at most
``max_distance`` bits; groups are what links connect.

To find all links without comparing all pairs, the 64 bits are cut into three blocks. If two
fingerprints differ in at most d bits, one block differs in at most d // 3. The anchors of a
block are the 4,096 code words of the binary Golay code, whose covering radius is three: every
block value has exactly one anchor, its home, within three bits. So a block value is sent to every
anchor within three plus d // 3 bits, and meets each close value at that one's home. Exact copies
share one fingerprint, which is sent once.

NULL and blank texts have fingerprint zero and are linked like any other. Rows that share a
document id are one document; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, combinations, pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgate.llm.components import connected_components
from staffgate.runtime import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# The binary Golay code: 23 bits, of which 12 are free, with this generator polynomial.
GOLAY_BITS, GOLAY_POLYNOMIAL, GOLAY_RADIUS = 23, 0b101011100011, 3
BLOCKS = ((0, 21), (21, 21), (42, 22))
STRETCH = 1 << 16


def fingerprint(raw: bytes, width: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a text in UTF-8, ignoring the case of A-Z."""
    words = raw.lower().split()
    if not words:
        return 0
    text = b" ".join(words)
    starts = list(accumulate((len(word) + 1 for word in words), initial=0))
    count = max(1, len(words) - width + 1)
    ends = starts[width:] if len(words) >= width else starts[-1:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, count, STRETCH):
        pairs = zip(starts[at : at + STRETCH], ends[at : at + STRETCH], strict=False)
        hashes = np.array([digest(text[a : b - 1], HASH_SEED) for a, b in pairs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(text: str = "text", width: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda raw: fingerprint(raw, width)).astype("int64")

    return of(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def _remainder(word: int) -> int:
    for bit in range(GOLAY_BITS - 1, 10, -1):
        if word >> bit & 1:
            word ^= GOLAY_POLYNOMIAL << bit - 11
    return word


@cache
def _ways_to_anchors(radius: int) -> np.ndarray:
    """For each remainder, the bit patterns of at most ``radius`` bits that lead to a code word, nearest first, filled up with -1."""
    of_bit = [_remainder(1 << bit) for bit in range(GOLAY_BITS)]
    ways = defaultdict(list)
    for weight in range(radius + 1):
        for bits in combinations(range(GOLAY_BITS), weight):
            remainder = 0
            for bit in bits:
                remainder ^= of_bit[bit]
            ways[remainder].append(sum(1 << bit for bit in bits))
    table = np.full((1 << 11, max(map(len, ways.values()))), -1, np.int64)
    for remainder, patterns in ways.items():
        table[remainder, : len(patterns)] = patterns
    return table


def anchors(values: np.ndarray, radius: int) -> np.ndarray:
    """The code words within ``radius`` bits of each 23-bit value, its home first, filled up with -1."""
    remainders = np.zeros(len(values), np.int64)
    for bit in range(GOLAY_BITS):
        remainders ^= (values >> bit & 1) * _remainder(1 << bit)
    ways = _ways_to_anchors(radius)[remainders]
    return np.where(ways < 0, -1, values[:, None] ^ ways)


def _sent_to_anchors(max_distance: int):
    radius = GOLAY_RADIUS + max_distance // len(BLOCKS)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = batch["fingerprint"].to_numpy()
            for block, (shift, width) in enumerate(BLOCKS):
                found = anchors(codes >> shift & (1 << width) - 1, radius)
                rows, places = np.nonzero(found >= 0)
                anchor = block << GOLAY_BITS | found[rows, places]
                yield pd.DataFrame({"anchor": anchor, "fingerprint": codes[rows], "at_home": places == 0})

    return send


def _links_at_anchors(max_distance: int):
    """Walks through rows sorted by anchor and links the fingerprints that meet at each."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        codes, home = rows["fingerprint"].to_numpy().view("uint64"), rows["at_home"].to_numpy()
        bounds = [0, *np.flatnonzero(np.diff(rows["anchor"])) + 1, len(rows)]
        pairs = [pair for a, b in pairwise(bounds) for pair in spanning_links(codes[a:b], codes[a:b][home[a:b]], max_distance)]
        return pd.DataFrame(np.array(pairs, "uint64").reshape(-1, 2).view("int64"), columns=["a", "b"])

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_anchor = []
        for batch in batches:
            last = batch["anchor"] == batch["anchor"].iloc[-1] if len(batch) else []
            if len(batch) and (not last.iloc[0] or open_anchor and open_anchor[-1]["anchor"].iloc[-1] != batch["anchor"].iloc[0]):
                yield links(pd.concat([*open_anchor, batch[~last]]))
                open_anchor = []
            open_anchor.append(batch[last] if len(batch) else batch)
        if open_anchor:
            yield links(pd.concat(open_anchor))

    return walk


def spanning_links(codes: np.ndarray, starts: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect all codes reachable from ``starts``, one for each code reached.

    A code leaves the search when it is reached, so crowds of close codes are soon settled and
    never give all their pairs.
    """
    links, rest = [], codes
    step = max(1, (1 << 22) // max(1, len(codes)))
    for at in range(0, len(starts), step):
        some = starts[at : at + step]
        crowded = (np.bitwise_count(some[:, None] ^ codes) <= max_distance).sum(1) > 1
        for start in some[crowded]:
            if not (rest == start).any():
                continue
            rest, reached = rest[rest != start], [start]
            while reached:
                close = np.bitwise_count(rest ^ reached.pop()) <= max_distance
                if close.any():
                    found, rest = rest[close], rest[~close]
                    reached.extend(found)
                    links.extend((one, start) for one in found)
    return links


def close_fingerprints(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``-``b`` that connect every two fingerprints at most ``max_distance`` bits apart."""
    sent = distinct.select("fingerprint").mapInPandas(_sent_to_anchors(max_distance), "anchor long, fingerprint long, at_home boolean")
    return sent.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_links_at_anchors(max_distance), "a long, b long")


def near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", width: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Each document's id, ``fingerprint`` and ``component_id``, the smallest id of its group."""
    marked = materialize(docs.select(F.col(doc_id), fingerprints(text, width).alias("fingerprint")), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id"))
    groups = connected_components(close_fingerprints(distinct, max_distance))
    placed = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    placed = placed.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(doc_id, "fingerprint", "component_id")
