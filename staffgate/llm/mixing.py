"""Mix sources to target weights by systematic sampling.

Every source gets a target share of all words. A document's expected number of copies is
its source's target over its source's size; adding these up along the source, from one
random offset, a document is taken once for every whole number the running sum crosses.
Documents are lined up by size, so the words taken stay within about two of the
longest documents of the target.

The running sum never needs a source in one task: documents fall into bins by size class and
hash, bins get their starting ranks from counts, and rows are only ranked inside their bin.

A NULL source is a source of its own, ranked last. Empty documents add no words. Repeated rows
count as documents of their own, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffgate.runtime import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3


def share_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (one row each, with ``source`` and ``source_size``) with the words to take as ``target``.

    Sources in code-point order take the weights in turn. Targets share out the sum of all
    sizes by weight but stop at ``max_repeats`` times the source's size, and what lies above
    goes to the others. That ends at one common level of words per unit of weight, found by
    going through the sources in the order in which they reach their limit.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*map(F.lit, weights))[place % len(weights)]
    limited = sources.withColumn("_weight", weight).withColumn("_most", F.lit(float(max_repeats)) * F.col("source_size"))
    fills_at = F.col("_most") / F.col("_weight")
    everything = Window.orderBy("_fills_at", "source").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    onwards = Window.orderBy("_fills_at", "source").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = Window.orderBy("_fills_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    levels = limited.withColumn("_fills_at", fills_at).withColumn("_level", left / F.sum("_weight").over(onwards))
    common = F.max(F.when(F.col("_level") <= F.col("_fills_at"), F.col("_level"))).over(everything)
    return levels.select(*sources.columns, F.least(F.col("_most"), F.coalesce(common, F.lit(0.0)) * F.col("_weight")).alias("target"))


def take(
    docs: DataFrame, size: str = "size", source: str = "source", doc_id: str = "doc_id",
    weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 11,
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, the number of times to take each document.

    Columns of these names are replaced.
    ``docs`` is read twice, so ``size`` should be cheap to read again. Equal inputs and seeds
    give equal mixes.
    """
    slices = 1 + math.isqrt(docs.count()) // 4
    order = F.xxhash64(F.lit(seed), F.col(doc_id))
    bin_keys = ["_source", "_class", "_slice"]
    binned = docs.withColumns({
        "_source": F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")),
        "_class": F.floor(4 * F.log2(F.col(size) + 1)).cast("int"),
        "_slice": F.pmod(order, F.lit(slices)).cast("int"),
    })
    bins = materialize(
        binned.groupBy(*bin_keys).agg(F.count("*").alias("_rows"), F.sum(size).alias("_size"), F.first(source).alias("source")),
        "mix-bins",
    )
    totals = bins.groupBy("_source").agg(F.first("source").alias("source"), F.sum("_size").alias("source_size"))
    targets = share_targets(totals, weights, max_repeats).drop("source")
    earlier = Window.partitionBy("_source").orderBy("_class", "_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = bins.select(*bin_keys, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")).join(targets, "_source")
    in_bin = Window.partitionBy(*bin_keys).orderBy(size, order, doc_id)
    ranked = binned.withColumn("_rank", F.row_number().over(in_bin)).join(starts, bin_keys)
    others = [docs[c] for c in docs.columns if c not in ("source_size", "target", "copies")]
    return ranked.select(*others, starts["source_size"], starts["target"], _crossings(starts, seed).alias("copies"))


def _crossings(starts: DataFrame, seed: int) -> Column:
    """Whole numbers crossed by the running sum of expected copies at this document."""
    expected = F.when(starts["source_size"] > 0, starts["target"] / starts["source_size"]).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("_source")), F.lit(1024)) / 1024
    place = F.col("_start") + F.col("_rank")
    crossed = F.floor(offset + place * expected) - F.floor(offset + (place - 1) * expected)
    return F.least(crossed, F.ceil(expected)).cast("long")
