"""Read source tables from, and stage changes into, relational databases over JDBC.

Reads are split into parallel range queries on a numeric key, so a large HR
table is pulled by many tasks instead of one connection; a failed read raises
instead of yielding an empty table. Writes go to a staging table in parallel,
and a single statement run by the database (for example ``INSERT ... SELECT
... ON DUPLICATE KEY UPDATE``) then merges the staging table into the target in
one transaction, so the target never holds half a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staffgate.sources.tables import SourceError


def read_source(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A table or parenthesised query as a DataFrame with the documented column names and types.

    With ``partition_column`` and its bounds, Spark issues ``num_partitions`` range queries in
    parallel. Columns are cast to ``schema`` so downstream plans never depend on driver type
    mappings, and a missing documented column fails the read.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism))
        )
    try:
        df = reader.load()
    except Exception as exc:  # the JDBC source raises driver-specific error types
        raise SourceError(f"source table {table} cannot be read: {exc}") from exc
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise SourceError(f"source table {table} lacks documented columns {missing}")
    return df.select(*[df[present[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema.fields])


def stage_changes(df: DataFrame, url: str, staging_table: str, properties: dict[str, str]) -> int:
    """Write ``df`` to ``staging_table`` (replacing it) in parallel and return the row count.

    The caller then runs one merge statement inside the database; the row count lets it
    check that the merge saw the whole batch.
    """
    staged = df.cache()
    try:
        count = staged.count()
        writer = staged.write.format("jdbc").option("url", url).option("dbtable", staging_table).mode("overwrite")
        for key, value in properties.items():
            writer = writer.option(key, value)
        writer.option("truncate", "true").save()
        return count
    finally:
        staged.unpersist()
