"""Read the input tables of a data folder with their documented schemas.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Reads use
explicit schemas, so no job infers types from data, and ``checked`` reads
compare the stored footer schema with the documented one and fail with the
table's name instead of yielding an empty or partly NULL table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staffgate.sources import schemas


class SourceError(RuntimeError):
    """A source table is missing, unreadable, or lacks a documented column."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_table(spark: SparkSession, base: str, name: str, schema: StructType) -> None:
    """Fail unless the stored table has every documented column with a compatible type."""
    path = table_path(base, name)
    try:
        stored = spark.read.parquet(path).schema
    except Exception as exc:  # the reader raises several analysis and IO error types
        raise SourceError(f"source table {name} cannot be read at {path}: {exc}") from exc
    found = {f.name: f.dataType for f in stored.fields}
    for field in schema.fields:
        if field.name not in found:
            raise SourceError(f"source table {name} lacks documented column {field.name}")
        if found[field.name].typeName() != field.dataType.typeName():
            stored_type = found[field.name].simpleString()
            raise SourceError(
                f"source table {name} column {field.name} is {stored_type}, "
                f"expected {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, base: str, name: str, checked: bool = False) -> DataFrame:
    schema = schemas.ALL_TABLES[name]
    if checked:
        check_table(spark, base, name, schema)
    return spark.read.schema(schema).parquet(table_path(base, name))


class Tables:
    """Lazy accessors for every table of one data folder."""

    def __init__(self, spark: SparkSession, base: str, checked: bool = False):
        self.spark = spark
        self.base = base
        self.checked = checked

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name, self.checked)

    @cached_property
    def hr_person(self) -> DataFrame:
        return self._read("hr_person")

    @cached_property
    def hr_contract(self) -> DataFrame:
        return self._read("hr_contract")

    @cached_property
    def hr_assignment(self) -> DataFrame:
        return self._read("hr_assignment")

    @cached_property
    def hr_department(self) -> DataFrame:
        return self._read("hr_department")

    @cached_property
    def hr_job_title(self) -> DataFrame:
        return self._read("hr_job_title")

    @cached_property
    def hr_company(self) -> DataFrame:
        return self._read("hr_company")

    @cached_property
    def hr_branch(self) -> DataFrame:
        return self._read("hr_branch")

    @cached_property
    def dir_users(self) -> DataFrame:
        return self._read("dir_users")

    @cached_property
    def dir_departments(self) -> DataFrame:
        return self._read("dir_departments")

    @cached_property
    def dir_positions(self) -> DataFrame:
        return self._read("dir_positions")

    @cached_property
    def dir_units(self) -> DataFrame:
        return self._read("dir_units")

    @cached_property
    def auth_tokens(self) -> DataFrame:
        return self._read("auth_tokens")

    @cached_property
    def api_requests(self) -> DataFrame:
        return self._read("api_requests")

    @cached_property
    def day_requests(self) -> DataFrame:
        return self._read("day_requests")


def load_hr_extracts(spark: SparkSession, base: str) -> DataFrame:
    """Check and read the seven HR tables; one row per table with its row count.

    Any missing or unreadable table, or one lacking a documented column, raises
    ``SourceError`` naming it. Each count is a partial aggregate, and the
    seven one-row results form a single Spark job.
    """
    from pyspark.sql import functions as F

    counts = None
    for name in schemas.HR_TABLES:
        df = read_table(spark, base, name, checked=True)
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts
