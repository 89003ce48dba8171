"""Nearest neighbours by inner product with an adaptive scan of the dimensions.

Vectors get one more component, so that the largest inner product becomes the smallest distance, and
are turned by a random rotation, which makes any few columns tell about the whole distance. They
are filed under the nearest of some centres. A query visits the lists of its nearest centres.
In each it adds up distances one block of columns at a time and abandons candidates whose partial
distance, by a hypothesis test, is too large for the best found so far. Those that remain are
ranked by their exact inner product in double precision, ties by the smaller id.

A task searches one shard of the vectors for one block of queries, all of these at once. Both have
a bounded size, so no crowded list and no common vector ends up whole in one task.

Vectors that are NULL, zero, of another length than most, or hold a NULL or non-finite component
take no part. Equal query vectors are searched once. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffgate.runtime import materialize

SAMPLE_ROWS = 20_000
BLOCK = 16
CONFIDENCE = 2.1
# About the most vectors and queries in a task, rows all queries look at first, and pairs compared at a time.
SHARD_ROWS, QUERY_ROWS = 60_000, 1000
FIRST_LOOK = 1000
PAIRS = 1 << 17
# Picking out a pair's columns takes about ten times as long as its part of a matrix product.
PICKED_SHARE = 0.1
PROBED_SHARE = 0.85
SEED = 5


class Space:
    """Centres and rotation, learned from a bounded sample of vectors."""

    def __init__(self, sample: np.ndarray, longest: float, lists: int):
        rng = np.random.default_rng(SEED)
        self.longest = longest
        self.rotation = np.linalg.qr(rng.normal(size=(sample.shape[1] + 1,) * 2))[0]
        turned = self.place(sample)
        self.centres = turned[rng.choice(len(turned), min(lists, len(turned)), replace=False)]
        for _ in range(8):
            nearest = self.nearest(turned, 1)[:, 0]
            sums = np.zeros_like(self.centres)
            np.add.at(sums, nearest, turned)
            sizes = np.bincount(nearest, minlength=len(self.centres))[:, None]
            self.centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), self.centres)

    def place(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Rotated vectors; the added component makes all candidates equally long."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(1), 0))
        return np.column_stack([vectors, rest]) @ self.rotation

    def nearest(self, turned: np.ndarray, count: int) -> np.ndarray:
        distances = (self.centres**2).sum(1) - 2 * turned @ self.centres.T
        return np.argsort(distances, axis=1, kind="stable")[:, :count]


def near_pairs(asked: np.ndarray, turned: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of ``asked`` and ``turned`` that may be within the query's limit, the others abandoned early.

    While many pairs remain, one matrix product adds a block of columns for all of them, which costs less than picking
    out each pair's columns. The few that remain are followed one by one.
    """
    width = turned.shape[1]

    def bound(seen: int) -> np.ndarray:
        slack = 1 if seen == width else (1 + CONFIDENCE / math.sqrt(seen)) ** 2
        return limits * slack * seen / width

    seen, near, partial = 0, np.ones((len(asked), len(turned)), bool), np.zeros((len(asked), len(turned)))
    while seen < width and near.mean() > PICKED_SHARE:
        at, seen = seen, min(seen + BLOCK, width)
        one, other = asked[:, at:seen], turned[:, at:seen]
        partial += (one**2).sum(1)[:, None] + (other**2).sum(1) - 2 * one @ other.T
        near &= partial <= bound(seen)[:, None]
    queries, rows = np.nonzero(near)
    partial = partial[queries, rows]
    while seen < width:
        at, seen = seen, min(seen + BLOCK, width)
        partial += ((turned[rows, at:seen] - asked[queries, at:seen]) ** 2).sum(1)
        keep = partial <= bound(seen)[queries]
        queries, rows, partial = queries[keep], rows[keep], partial[keep]
    return queries, rows


def search(space: Space, asked: np.ndarray, ids: np.ndarray, vectors: np.ndarray, wanted: int, probed_share: float) -> tuple:
    """Each query's ``wanted`` best vectors: positions in ``asked`` and ``vectors``, and inner products.

    Some rows from all over are compared with every query first, which gives limits to start from.
    """
    turned, aims = space.place(vectors), space.place(asked, query=True)
    home = space.nearest(turned, 1)[:, 0]
    home[:: max(1, len(home) // FIRST_LOOK)] = -1
    visits = np.zeros((len(asked), len(space.centres)), bool)
    np.put_along_axis(visits, space.nearest(aims, math.ceil(len(space.centres) * probed_share)), True, 1)
    farthest, limits = (asked**2).sum(1) + space.longest**2, np.full(len(asked), np.inf)
    best = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    for filed in np.unique(home):
        members, guests = np.flatnonzero(home == filed), np.flatnonzero(visits[:, filed] | (filed < 0))
        step = max(1, PAIRS // max(1, len(guests)))
        for at in range(0, len(members) if len(guests) else 0, step):
            some = members[at : at + step]
            queries, rows = near_pairs(aims[guests], turned[some], limits[guests])
            queries, rows = guests[queries], some[rows]
            found = queries, rows, (vectors[rows] * asked[queries]).sum(1)
            queries, rows, scores = map(np.concatenate, zip(best, found, strict=True))
            order = np.lexsort((ids[rows], -scores, queries))
            queries, rows, scores = queries[order], rows[order], scores[order]
            place = np.arange(len(order)) - np.searchsorted(queries, queries)
            last, kept = place == wanted - 1, place < wanted
            limits[queries[last]] = (farthest[queries[last]] - 2 * scores[last]) + 1e-9 * farthest[queries[last]]
            best = queries[kept], rows[kept], scores[kept]
    return best


def _search(space, wanted: int, probed_share: float):
    def of_shard(key, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, names = rows["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        asked, vectors = (np.stack(side["vector"]).astype(float) for side in (queries, rows))
        places, found, scores = search(space.value, asked, ids, vectors, wanted, probed_share)
        return pd.DataFrame({"query_id": names[places], "vec_id": ids[found], "score": scores})

    return of_shard


def usable(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Ids and vectors that have a direction and only finite components."""
    parts = F.col(embedding).cast("array<double>")
    finite = F.forall(parts, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.select(F.col(vec_id).alias("vec_id"), parts.alias("vector")).where(finite & F.exists("vector", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, is_query, count: int = 20, probed_share: float = PROBED_SHARE) -> DataFrame:
    """The ``count`` nearest other vectors of every vector that meets the condition ``is_query``."""
    spark = vectors.sparkSession
    rows = materialize(usable(vectors), "vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    total, longest, width = rows.agg(F.count("*"), F.max(norm), F.mode(F.size("vector"))).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == width)
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toPandas()
    lists = max(1, math.isqrt(total) // 8)
    space = spark.sparkContext.broadcast(Space(np.stack(drawn["vector"]), longest, lists))

    asked = rows.where(is_query)
    distinct = materialize(asked.groupBy("vector").agg(F.min("vec_id").alias("query_id")), "queries")
    shards, blocks = 1 + total // SHARD_ROWS, 1 + distinct.count() // QUERY_ROWS
    part = lambda key, count: F.pmod(F.xxhash64(key), F.lit(count).cast("long"))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    sent = distinct.withColumn("block", part("query_id", blocks)).withColumn("shard", every(shards))
    filed = rows.withColumn("shard", part("vec_id", shards)).withColumn("block", every(blocks))
    pairs = sent.groupBy("block", "shard").cogroup(filed.groupBy("block", "shard"))
    found = pairs.applyInPandas(_search(space, count + 1, probed_share), "query_id long, vec_id long, score double")
    order = lambda key: Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("rank", F.row_number().over(order("query_id"))).where(F.col("rank") <= count + 1).drop("rank")
    members = asked.join(distinct, "vector").select(F.col("vec_id").alias("member"), "query_id")
    others = members.join(best, "query_id").where("member <> vec_id").withColumn("rank", F.row_number().over(order("member")))
    return others.where(F.col("rank") <= count).select(F.col("member").alias("query_id"), "rank", "vec_id", "score")
