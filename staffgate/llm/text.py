"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but the six ASCII white-space characters.
BLANKS = r"[\x20\x09-\x0D]+"


def whole(text: str = "text") -> Column:
    """The text column with NULL read as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` worked out once however often ``body`` uses it.

    Spark's common-subexpression elimination does not reach into lambdas, so an
    array that is indexed inside ``transform`` or ``filter`` must be bound first.
    """
    return F.transform(F.array(value), body)[0]
