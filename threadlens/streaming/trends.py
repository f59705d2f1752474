"""Daily flagged-comment counts over the comment stream, with an event-time watermark.

Windows are UTC days of ``created_utc``. A record more than ``delay`` older
than the latest event time seen may be dropped, which bounds the state to a few
open days. Closed windows are appended to a Parquet dataset; the file sink and
checkpoint make a restart neither lose nor repeat a window.

A finite log ends with its last windows still open. ``close_marks`` is an
optional stream of end-of-log marks (rows with an ``event_time``): a mark moves
the watermark forward without being counted, which closes and emits every open
window. A mark also makes everything older than it, less the delay, too late to count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.time import broker_seconds, utc_day
from threadlens.operators.keywords import comment_is_flagged

# Event times a timestamp can hold (years 0001 to 9999).
_FIRST, _LAST = -62_135_596_800, 253_402_300_799

# How far behind the latest event a record may be and still count.
LATENESS_DAYS = 2
LATENESS = f"{LATENESS_DAYS} days"


def event_time(seconds: F.Column) -> F.Column:
    return F.when(seconds.between(_FIRST, _LAST), F.timestamp_seconds(seconds))


def keyword_trend_stream(
    comments: DataFrame,
    terms: Sequence[str],
    delay: str = LATENESS,
    close_marks: DataFrame | None = None,
    turkish: bool = False,
) -> DataFrame:
    """Per closed UTC day: total comments and flagged comments.

    ``comments`` is a decoded comment stream. Columns: bucket, total, flagged.
    """
    rows = comments.select(
        event_time(F.col("created_utc")).alias("event_time"),
        comment_is_flagged(terms, turkish).alias("hit"),
        F.lit(False).alias("mark"),
    )
    if close_marks is not None:
        rows = rows.unionByName(
            close_marks.select("event_time", F.lit(False).alias("hit"), F.lit(True).alias("mark"))
        )
    return (
        rows.where(F.col("event_time").isNotNull())
        .withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 day").alias("w"))
        .agg(F.count_if(~F.col("mark")).alias("total"), F.count_if("hit").alias("flagged"))
        .where("total > 0")  # marks only move the watermark
        .select(utc_day(broker_seconds(F.col("w.start"))).alias("bucket"), "total", "flagged")
    )
