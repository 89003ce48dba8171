"""Timestamp literals without zone, independent of the session and process time zones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal holding exactly the wall-clock value given."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def micros(ts: Column) -> Column:
    """Microseconds from 1970 to a timestamp without zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), ts)


def from_micros(us: Column) -> Column:
    """The timestamp without zone that lies ``us`` microseconds after 1970."""
    return F.timestamp_add("MICROSECOND", us, F.expr(_EPOCH))
