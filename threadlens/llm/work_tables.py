"""Helpers for tables that an operator makes on its way to a result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.session import new_work_dir

#: A bitmap has so many bits for each key it holds, and no more than the second number (32 MB).
BITS_PER_KEY, MOST_BITS = 64, 1 << 28
#: Bits of one value of ``bitmap_construct_agg``.
BITMAP_BITS = 1 << 15

#: Tables of up to so many short rows are sent to every executor; longer ones are shuffled.
BROADCAST_ROWS = 200_000

#: Bytes of the batches in which texts go to Python workers.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def short_batches(spark: SparkSession) -> None:
    """Let texts go to Python workers in short batches, unless the session has a setting of its own.

    Ten thousand texts, the usual batch, are tens of megabytes. Executor and worker hold several
    batches at once, outside the heap, and keep much of that memory for later jobs.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def small(frame: DataFrame, rows: int | None = None) -> DataFrame:
    """Mark a table for broadcast if its number of rows allows that.

    ``rows`` is a bound on that number where one is known; otherwise the table, which should
    be a written one, is counted.
    """
    return F.broadcast(frame) if (frame.count() if rows is None else rows) <= BROADCAST_ROWS else frame


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This computes it once and cuts its lineage; a lost executor costs no recomputation.
    """
    path = new_work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def attach(rows: DataFrame, extra: DataFrame, key: str) -> DataFrame:
    """``rows`` left-joined with ``extra``, a written table that knows few of their keys.

    Only rows whose key is likely in ``extra`` are shuffled, so long rows mostly stay where
    they are. A bitmap of hashed keys tells; a key it lets through in vain costs a move and
    changes nothing. ``key`` holds 64-bit hashes, none null, each once in ``extra``.
    """
    n_maps = min(extra.count() * BITS_PER_KEY, MOST_BITS) // BITMAP_BITS + 1
    slot = F.pmod(F.col(key), F.lit(n_maps * BITMAP_BITS))
    number, bit = F.floor(slot / BITMAP_BITS), slot % BITMAP_BITS
    maps = extra.groupBy(number.alias("__map")).agg(F.bitmap_construct_agg(bit).alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    marked = rows.withColumn("__map", number).join(F.broadcast(maps), "__map", "left").withColumn("__likely", likely).drop("__map", "__bits")
    moved = marked.where("__likely").drop("__likely").join(extra, key, "left")
    return moved.unionByName(marked.where("not __likely").drop("__likely"), allowMissingColumns=True)


def look_up(rows: DataFrame, unique: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``unique``, which groups them or others by ``key`` (never null).

    One key may hold a large part of all rows. Adaptive execution splits such a key only if
    both sides are shuffled for the join itself, so the key is wrapped: the shuffle that
    ``unique`` was grouped by does not serve for that.
    """
    wrapped = F.struct(F.col(key)).alias("__key")
    return rows.withColumn("__key", wrapped).join(unique.withColumn("__key", wrapped).drop(key), "__key").drop("__key")
