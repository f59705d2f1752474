"""Reply edges as a stream: resolve each comment's parent as records arrive.

Parents may be of any age and may arrive after their replies, so what was seen is kept in
three stores of Parquet files, one folder for each micro-batch:

- ``parents``: the parents that the batch brought, one author for each;
- ``replies``: the batch's comments, as keys to their parents;
- ``waiting``: those of them whose parent had no known author yet.

A comment's edge is written by the batch that brings the comment, or else by the batch that
first brings an author for its parent: exactly once, and never changed afterwards. Each batch
sends the keys it needs to the stores and reads only their key columns; no earlier row is
written or sorted again. A batch that is repeated after a failure replaces its own folders and
reads only those of earlier batches, so it gives the same edges again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadlens.operators.edges import KIND_COMMENT, KIND_POST, is_real_name, with_parent_key
from threadlens.operators.publish import as_binary, edge_messages
from threadlens.schemas import INTERACTION_SCHEMA
from threadlens.session import cut_lineage
from threadlens.streaming.sinks import BATCH_COLUMN, UNTIL_DONE, for_each_batch, open_batches, write_batch

_KEY = ["kind", "key"]
_PARENTS = "kind string, key string, author string"
_REPLIES = "kind string, key string, src string, ts long, post_id string"


def parents_of(posts: DataFrame | None = None, comments: DataFrame | None = None) -> DataFrame:
    """``kind, key, author`` of posts and comments as possible parents; works on streams too."""
    kinds = [(KIND_POST, posts), (KIND_COMMENT, comments)]
    parts = [frame.select(F.lit(kind).alias("kind"), F.col("id").alias("key"), "author") for kind, frame in kinds if frame is not None]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _named(parents: DataFrame) -> DataFrame:
    """One row for each parent that has a real author: the greatest name, as in ``parent_authors``."""
    named = parents.where(F.col("key").isNotNull() & is_real_name(F.col("author")))
    return named.groupBy(*_KEY).agg(F.max("author").alias("author"))


def _edges(replies: DataFrame, parents: DataFrame) -> DataFrame:
    found = replies.join(parents, _KEY)
    return found.select("src", F.col("author").alias("dst"), F.lit(1).alias("weight"), "ts", "post_id")


def _feed(comments: DataFrame, parents: DataFrame) -> DataFrame:
    """Comments and parents as rows of one stream, so that a batch sees both."""
    replies = with_parent_key(comments).select(
        F.lit(False).alias("is_parent"), F.col("parent_kind").alias("kind"), F.col("parent_key").alias("key"),
        "author", F.col("created_utc").alias("ts"), "post_id",
    )
    nothing: list[Column] = [F.lit(None).cast("long").alias("ts"), F.lit(None).cast("string").alias("post_id")]
    return parents.select(F.lit(True).alias("is_parent"), *_KEY, "author", *nothing).unionByName(replies)


def follow_reply_edges(
    spark: SparkSession,
    comments: DataFrame,
    parents: DataFrame,
    out_dir: str,
    checkpoint: str,
    archive: DataFrame | None = None,
    topic: str | None = None,
    trigger: Mapping[str, object] = UNTIL_DONE,
) -> StreamingQuery:
    """Write one edge for each comment row whose parent has a real author.

    ``comments`` is a stream of comment records and ``parents`` one of :func:`parents_of`.
    ``archive`` holds parents stored earlier, in the same columns. The edges (``src, dst,
    weight, ts, post_id``) are under ``out_dir/edges``, read by
    :func:`threadlens.streaming.sinks.read_batches`. With a ``topic`` they are also published
    as keyed messages under ``out_dir/messages``.

    A batch takes in its parents before it looks up its comments. Once all input is read
    the edges equal those of ``operators.edges.reply_edges``, unless a parent gets a greater
    author name only after edges to it were written.
    """
    for name, schema in (("parents", _PARENTS), ("replies", _REPLIES), ("waiting", _REPLIES), ("edges", INTERACTION_SCHEMA)):
        open_batches(spark, f"{out_dir}/{name}", schema)

    def stored(name: str) -> DataFrame:
        return spark.read.parquet(f"{out_dir}/{name}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(_named(batch.where("is_parent")), f"{out_dir}/parents", batch_id)
            replies = batch.where("not is_parent").withColumnRenamed("author", "src")
            write_batch(replies.select(*_KEY, "src", "ts", "post_id"), f"{out_dir}/replies", batch_id)
        finally:
            batch.unpersist()

        # From here on the caller's session reads stored rows, so that adaptive execution can split hot parents.
        earlier, own = F.col(BATCH_COLUMN) < batch_id, F.col(BATCH_COLUMN) == batch_id
        replies, new = stored("replies").where(own).drop(BATCH_COLUMN), stored("parents").where(own).drop(BATCH_COLUMN)
        before = stored("parents").where(earlier).drop(BATCH_COLUMN)
        if archive is not None:
            before = before.unionByName(archive.where(is_real_name(F.col("author"))))
        wanted = replies.select(*_KEY).distinct()
        known = cut_lineage(_named(before.unionByName(new).join(wanted, _KEY, "left_semi")))
        write_batch(replies.join(known, _KEY, "left_anti"), f"{out_dir}/waiting", batch_id)
        first_named = new.join(before.join(new, _KEY, "left_semi"), _KEY, "left_anti")
        late = _edges(stored("waiting").where(earlier).drop(BATCH_COLUMN), first_named)
        write_batch(_edges(replies, known).unionByName(late), f"{out_dir}/edges", batch_id)
        if topic:
            written = stored("edges").where(own).drop(BATCH_COLUMN)
            write_batch(as_binary(edge_messages(written), topic), f"{out_dir}/messages", batch_id)

    return for_each_batch(_feed(comments, parents), handle, checkpoint, "reply_edges", trigger)
