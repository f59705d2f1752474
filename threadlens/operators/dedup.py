"""Reduce repeated records to one row per id.

Message logs repeat records (resends after restarts, repeated fetches with a
newer score). Reduction is an aggregation, not a window: ``max_by``/``min_by``
combine map-side, so even an id repeated across a third of the log is reduced
inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("timestamp", "partition", "offset")


def _pick(records: DataFrame, fields: Sequence[str], order: Sequence[str], latest: bool) -> DataFrame:
    value = F.struct(*[F.col(f) for f in fields])
    key = F.struct(*[F.col(c) for c in order])
    chosen = F.max_by(value, key) if latest else F.min_by(value, key)
    return (
        records.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(chosen.alias("_row"))
        .select(*[F.col(f"_row.{f}").alias(f) for f in fields])
    )


def latest_per_id(
    records: DataFrame, fields: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """The most recently logged row of each non-null id (latest by ``order``)."""
    return _pick(records, fields, order, latest=True)


def first_per_id(
    records: DataFrame, fields: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """The first logged row of each non-null id (earliest by ``order``)."""
    return _pick(records, fields, order, latest=False)
