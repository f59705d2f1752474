"""Streaming sinks and runners.

Archives are append-only Parquet folders written by Spark's file sink, whose
commit log together with the query checkpoint stores every input batch exactly
once across restarts. Where one micro-batch feeds several outputs, a
``foreachBatch`` writer puts each batch in its own ``batch_id=<n>`` folder and
overwrites it on replay, so a batch retried after a failure replaces its own
earlier output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch_id"

# Runs until the input is exhausted, then stops: replays of a finite log.
UNTIL_DONE: Mapping[str, object] = {"availableNow": True}


def append_parquet(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    name: str | None = None,
    trigger: Mapping[str, object] = UNTIL_DONE,
    partition_by: Iterable[str] = (),
) -> StreamingQuery:
    """Start an append-only Parquet archive of ``stream``."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**dict(trigger))
    )
    if name:
        writer = writer.queryName(name)
    partition_by = list(partition_by)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start()


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH_COLUMN}={batch_id}"


def write_batch(frame: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a replayed attempt."""
    frame.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def open_batches(spark: SparkSession, path: str, schema: str | StructType) -> None:
    """Make a folder of batches readable before its first batch, by an empty one.

    Batches are numbered from 0; the empty one has number -1. Writing it again changes nothing.
    """
    write_batch(spark.createDataFrame([], schema), path, -1)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    trigger: Mapping[str, object] = UNTIL_DONE,
) -> StreamingQuery:
    """Start a query that hands every micro-batch to ``handler``."""
    writer = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**dict(trigger))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for every query to end.

    The first failure is raised as soon as it happens; the other queries are stopped
    then, so that the job can be restarted on the same checkpoints.
    """
    queries = list(queries)
    waiting = queries
    try:
        while waiting:
            waiting = [query for query in waiting if not query.awaitTermination(0.2)]
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written batch by batch, without the batch column."""
    frame = spark.read.parquet(path)
    return frame.drop(BATCH_COLUMN) if BATCH_COLUMN in frame.columns else frame
