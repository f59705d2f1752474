"""Decode broker messages into flat records, and quarantine the ones that fail.

A message log has ``key, value, topic, partition, offset, timestamp`` columns;
the value is one UTF-8 JSON object. Decoding never drops a message: a value
that is not an object gives a row of nulls, as a streaming archive would store
it. These functions work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadlens.functions.json import KIND_OBJECT, decode_object, value_kind
from threadlens.schemas import COMMENT_SCHEMA, INTERACTION_SCHEMA, POST_SCHEMA

# Message columns kept next to the decoded fields when a job needs arrival order.
ORDER_COLUMNS = ("timestamp", "partition", "offset")


def decode_messages(
    messages: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """One flat row per message with the fields of ``schema``.

    ``keep`` names message columns (such as ``timestamp``) to carry along.
    """
    keep = list(keep)
    # Filters on a field don't pass below ``inline``; they would decode the message again for each condition.
    return messages.select(*keep, F.inline(F.array(decode_object(F.col("value"), schema))))


def decode_posts(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode post messages into the nine-field post record."""
    return decode_messages(messages, POST_SCHEMA, keep)


def decode_comments(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode comment messages into the eight-field comment record."""
    return decode_messages(messages, COMMENT_SCHEMA, keep)


def decode_interactions(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode interaction messages into reply edges; the message key is ignored."""
    return decode_messages(messages, INTERACTION_SCHEMA, keep)


def with_value_kind(messages: DataFrame) -> DataFrame:
    """Add ``kind``: "object" or the reason the value is not a JSON object."""
    return messages.withColumn("kind", value_kind(F.col("value")))


def rejected_messages(*logs: DataFrame) -> DataFrame:
    """The messages whose value is not a JSON object, with the reason.

    Columns: topic, partition, offset, key (UTF-8 text, null when absent), reason.
    """
    parts = [
        log.select(
            "topic",
            "partition",
            "offset",
            F.col("key").cast("string").alias("key"),
            value_kind(F.col("value")).alias("reason"),
        ).where(F.col("reason") != KIND_OBJECT)
        for log in logs
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
