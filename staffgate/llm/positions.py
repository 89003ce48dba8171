"""Positions of rows inside large groups, without a task that reads a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_positions(rows: DataFrame, group: str, bucket: str, order: list[str | Column]) -> DataFrame:
    """``rows`` with ``position``, their place from 0 in their group, and ``group_size``.

    Rows count by ``bucket``, then by ``order``. Only a bucket of a group is ever sorted in one task;
    the buckets' starting positions come from their counts. Neither ``group`` nor ``bucket`` may hold NULL.
    """
    whole = Window.partitionBy(group)
    earlier = F.sum("_rows").over(whole.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.groupBy(group, bucket).agg(F.count("*").alias("_rows")).select(
        group, bucket, F.coalesce(earlier, F.lit(0)).alias("_start"), F.sum("_rows").over(whole).alias("group_size"),
    )
    place = F.row_number().over(Window.partitionBy(group, bucket).orderBy(*order)) - 1
    placed = rows.withColumn("_place", place).join(starts, [group, bucket])
    return placed.withColumn("position", F.col("_start") + F.col("_place")).drop("_start", "_place")
