"""Logins per five-minute window, computed continuously from the request log.

Rows logged more than the allowed delay after they happened are late and left
out. The watermark trails the newest event time by that delay, so windows are
emitted once, in append mode, when the watermark passes their end; repeated
log lines are dropped within the watermark. Because the log arrives in logging
order, a row that is not late is never behind the watermark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staffgate.functions.timestamps import ntz
from staffgate.operators.requests import LATE_AFTER_SECONDS, is_late
from staffgate.streaming.common import request_stream, to_instant, to_ntz

WINDOW = "5 minutes"


def _prepare(rows: DataFrame, delay_seconds: int) -> DataFrame:
    return rows.where((F.col("kind") == "login") & ~is_late(delay_seconds)).withColumn("_ts", to_instant(F.col("at")))


def _windows(rows: DataFrame, window: str) -> DataFrame:
    counts = rows.groupBy(F.window("_ts", window).alias("w")).agg(F.count(F.lit(1)).alias("logins"))
    return counts.select(
        to_ntz(F.col("w.start")).alias("window_start"), to_ntz(F.col("w.end")).alias("window_end"), "logins"
    )


def start(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    pattern: str | None = None,
    delay_seconds: int = LATE_AFTER_SECONDS,
    window: str = WINDOW,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the continuous count, appending closed windows to the Parquet folder ``sink``."""
    rows = _prepare(request_stream(spark, source, pattern, files_per_batch), delay_seconds)
    rows = rows.withWatermark("_ts", f"{delay_seconds} seconds").dropDuplicatesWithinWatermark(["seq"])
    writer = (
        _windows(rows, window)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def watermark_of(query: StreamingQuery) -> dt.datetime | None:
    """The query's last event-time watermark as a UTC timestamp without zone."""
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    if not mark:
        return None
    return dt.datetime.fromisoformat(mark.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)


def open_windows(
    log: DataFrame, after: dt.datetime | None, delay_seconds: int = LATE_AFTER_SECONDS, window: str = WINDOW
) -> DataFrame:
    """Counts of the windows the stream has not closed yet (ending after ``after``), from the log."""
    rows = _prepare(log, delay_seconds).dropDuplicates(["seq"])
    out = _windows(rows, window)
    if after is not None:
        out = out.where(F.col("window_end") > ntz(after))
    return out
