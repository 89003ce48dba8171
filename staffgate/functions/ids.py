"""Fresh surrogate ids for inserted rows, allocated in parallel.

Rows are spread over ``buckets`` by a hash of their key, numbered inside their
bucket in key order, and given ``max(existing id) + 1 + (n - 1) * buckets +
bucket``. Ids are unique, above every existing id and reproducible for the
same input, with no single-partition window and no dependence on how Spark
happens to partition the data; like database auto-increment values they may
leave gaps. The existing maximum is a scalar subquery, so nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Fixed, so that a rerun under other Spark settings gives the same ids.
BUCKETS = 1024


def assign_ids(
    rows: DataFrame,
    order_by: list[str | Column],
    existing_ids: DataFrame,
    id_col: str = "id",
    buckets: int = BUCKETS,
) -> DataFrame:
    """Add ``id_col`` with fresh ids above the greatest id in ``existing_ids``.

    ``order_by`` should identify each row, so that reruns give the same ids.
    """
    start = existing_ids.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    numbered = rows.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets))).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys))
    )
    return numbered.withColumn(
        id_col, (start + 1 + (F.col("_rn") - 1) * F.lit(buckets) + F.col("_bucket")).cast("long")
    ).drop("_bucket", "_rn")


def ordered_ids(rows: DataFrame, bucket: Column, order_by: list[str | Column], existing_ids: DataFrame) -> DataFrame:
    """Add ``id`` above the greatest existing id, without gaps and ascending by ``bucket``, then ``order_by``.

    ``bucket`` splits the rows into small ordered groups, such as the minutes of a log; only these are sorted.
    """
    start = existing_ids.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()
    rows = rows.withColumn("_bucket", bucket)
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select("_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_by))
    numbered = rows.withColumn("_place", place).join(starts, "_bucket")
    return numbered.withColumn("id", start + F.col("_start") + F.col("_place")).drop("_bucket", "_start", "_place")
