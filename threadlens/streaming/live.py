"""Publish fetched posts and comments as keyed messages, live or from history.

A landing folder receives raw fetched records. The live side keeps the chosen forums'
records created strictly after the history point ``as_of``; the history side covers
everything up to and including it. Messages go to a folder that Spark's file sink writes, so
each record is published exactly once across restarts, and the folder can be followed as a
stream of its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from threadlens.operators.publish import as_binary, record_messages
from threadlens.operators.selection import filter_after, filter_forums
from threadlens.sources.raw import normalize_comments, normalize_posts
from threadlens.streaming.sinks import UNTIL_DONE, append_parquet


def live_posts(raw_posts: DataFrame, forums: Sequence[str], as_of: int) -> DataFrame:
    """Normalised posts of the chosen forums created after ``as_of``."""
    return filter_after(filter_forums(normalize_posts(raw_posts), forums), as_of)


def live_comments(raw_comments: DataFrame, forums: Sequence[str], as_of: int) -> DataFrame:
    """Normalised comments of the chosen forums created after ``as_of``.

    Unlike the backfill, the comment's post need not be recent.
    """
    return filter_after(filter_forums(normalize_comments(raw_comments), forums), as_of)


def publish_stream(
    records: DataFrame,
    fields: Sequence[str],
    topic: str,
    path: str,
    checkpoint: str,
    name: str,
    trigger: Mapping[str, object] = UNTIL_DONE,
) -> StreamingQuery:
    """Publish a stream of records to the message folder ``path``, keyed by id."""
    return append_parquet(as_binary(record_messages(records, fields), topic), path, checkpoint, name, trigger)
