"""Thread structure: the depth of every comment and the top-level comment above it.

Chains of replies can be of any length, so depth is found by pointer jumping:
each round, every unresolved comment jumps to its pointer's pointer, doubling
the distance it covers. A chain of length L resolves in about log2(L) rounds,
each one join of the unresolved comments against the current state. A chain
that reaches an unknown comment gives null; a loop is recognised once a jump
would cover more comments than exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.edges import is_real_name, replies_to_comment
from threadlens.schemas import COMMENT_PREFIX
from threadlens.session import RoundKeeper, cut_lineage, ensure_reliable_checkpoints

_PENDING, _DONE, _BROKEN = "pending", "done", "broken"


def thread_depth(comments: DataFrame) -> DataFrame:
    """Depth (1 for top level) and root comment id of every distinct comment id.

    Rows of one id are merged first, taking the smallest non-null parent_id and
    post_id. Columns: id, post_id, depth, root_id.
    """
    spark = comments.sparkSession
    ensure_reliable_checkpoints(spark)
    nodes = (
        comments.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("parent_id").alias("parent_id"), F.min("post_id").alias("post_id"))
    )
    top = ~replies_to_comment()
    state = nodes.select(
        "id",
        "post_id",
        F.when(top, F.lit(None).cast("string"))
        .otherwise(F.substr(F.col("parent_id"), F.lit(len(COMMENT_PREFIX) + 1)))
        .alias("up"),
        F.lit(1).cast("bigint").alias("hops"),
        F.when(top, F.lit(1).cast("bigint")).alias("depth"),
        F.when(top, F.col("id")).alias("root_id"),
        F.when(top, F.lit(_DONE)).otherwise(F.lit(_PENDING)).alias("status"),
    ).transform(cut_lineage)
    sizes = state.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == _PENDING).alias("pending")
    ).first()
    total, pending_rows = sizes["total"], sizes["pending"]

    keeper = RoundKeeper(spark)
    while pending_rows:
        settled = state.where(F.col("status") != _PENDING)
        pending = state.where(F.col("status") == _PENDING)
        target = state.select(
            F.col("id").alias("up"),
            F.col("up").alias("t_up"),
            F.col("hops").alias("t_hops"),
            F.col("depth").alias("t_depth"),
            F.col("root_id").alias("t_root"),
            F.col("status").alias("t_status"),
        )
        joined = pending.join(target, "up", "left")
        found = F.col("t_status").isNotNull()
        status = (
            F.when(~found | (F.col("t_status") == _BROKEN), F.lit(_BROKEN))
            .when(F.col("t_status") == _DONE, F.lit(_DONE))
            .when(F.col("hops") + F.col("t_hops") > F.lit(total), F.lit(_BROKEN))
            .otherwise(F.lit(_PENDING))
        )
        stepped = joined.select(
            "id",
            "post_id",
            F.when(status == _PENDING, F.col("t_up")).alias("up"),
            F.when(status == _PENDING, F.col("hops") + F.col("t_hops"))
            .otherwise(F.col("hops"))
            .alias("hops"),
            F.when(status == _DONE, F.col("hops") + F.col("t_depth")).alias("depth"),
            F.when(status == _DONE, F.col("t_root")).alias("root_id"),
            status.alias("status"),
        )
        state, pending_rows = keeper.keep(
            settled.unionByName(stepped), probe=lambda kept: kept.where(F.col("status") == _PENDING)
        )
    state = keeper.finish(state)
    return state.select("id", "post_id", F.col("depth").cast("int").alias("depth"), "root_id")


def thread_summary(depths: DataFrame, comments: DataFrame) -> DataFrame:
    """Size, depth and participants of the reply tree under every top-level comment.

    ``depths`` is the output of :func:`thread_depth`; comments whose chain is
    broken (no root) belong to no tree. An id's author is the smallest real
    author among its rows (null, empty and the missing-author marker are not
    participants). A top-level comment with no replies is a tree of one.

    Columns: root_id, post_id (the root's), comments (the root included),
    max_depth (1 when nobody replied), participants (distinct real authors),
    first_utc and last_utc (creation times of the earliest and latest comment).
    The per-tree aggregation is map-side combined, so a tree that holds a
    large share of all comments does not gather its raw rows in one task.
    """
    people = (
        comments.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min(F.when(is_real_name(F.col("author")), F.col("author"))).alias("author"),
            F.min("created_utc").alias("created_utc"),
        )
    )
    members = depths.where(F.col("root_id").isNotNull()).join(people, "id", "left")
    return members.groupBy("root_id").agg(
        F.min_by("post_id", "depth").alias("post_id"),
        F.count(F.lit(1)).alias("comments"),
        F.max("depth").alias("max_depth"),
        F.count_distinct("author").alias("participants"),
        F.min("created_utc").alias("first_utc"),
        F.max("created_utc").alias("last_utc"),
    )
