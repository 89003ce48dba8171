"""Drop rows that can't match any key before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = 2**23


def likely_in(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``rows`` without nearly all of those whose ``column`` isn't in the column of the same name of ``keys``.

    Keys are broadcast as hashes below ``MARKS``, so that table stays small however many or long the keys are.
    A few other rows remain: callers still join by the column itself.
    """
    mark = F.pmod(F.xxhash64(column), F.lit(MARKS))
    marks = keys.select(mark.alias("_mark")).distinct()
    return rows.join(F.broadcast(marks), mark == F.col("_mark"), "left_semi")
