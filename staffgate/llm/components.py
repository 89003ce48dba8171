"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgate.runtime import materialize


def _with_least(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least.withColumn("least", F.least("a", "least")), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's smallest node, for every node of links ``a``-``b``.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows. Each component ends as a star around its
    smallest node after a number of rounds that grows with the logarithm of its size. Every
    round is written to the shared work folder. Links of a node to itself are ignored.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        outward = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        inward = _with_least(outward.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
        to_least = inward.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))))
        links = materialize(to_least.select("col.a", "col.b").where("a <> b").distinct(), "links")
        last, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == last:
            break
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(members.select("component", "component").distinct())
