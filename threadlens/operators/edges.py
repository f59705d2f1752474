"""Reply edges: who replied to whom.

Each comment points at its parent: a comment when ``parent_id`` starts with
``t1_``, otherwise the post it belongs to. The edge runs from the commenter to
the parent's author. Parent lookups are one equi-join against a table holding
one author per (kind, id), so repeated parent records never multiply edges.
The parent table is built with a map-side-combined aggregation, and a hot
parent (a pinned megathread) is a skewed key on the comment side only, which
adaptive execution splits. It can do so only if both sides are shuffled for the
join itself, so kind and id are joined as one value: the parents' own grouping
does not serve for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.schemas import COMMENT_PREFIX, MISSING_AUTHOR

KIND_POST = "post"
KIND_COMMENT = "comment"


def is_real_name(name: Column) -> Column:
    """True for a name other than null, empty and the missing-author marker."""
    return name.isNotNull() & (name != "") & (name != MISSING_AUTHOR)


def filter_edge_targets(edges: DataFrame) -> DataFrame:
    """Drop edges whose target is null, empty or the missing-author marker.

    Sources are not tested: edges from "None" and self-replies stay.
    """
    return edges.where(is_real_name(F.col("dst")))


def parent_authors(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """One author per (kind, id) for parent lookups.

    The author is the greatest real name among the id's rows; failing that the
    marker "None" if some row carries it, else null. Columns: kind, id, author.
    """
    keyed = posts.select(F.lit(KIND_POST).alias("kind"), "id", "author").unionByName(
        comments.select(F.lit(KIND_COMMENT).alias("kind"), "id", "author")
    )
    return (
        keyed.where(F.col("id").isNotNull())
        .groupBy("kind", "id")
        .agg(
            F.max(F.when(F.col("author") != MISSING_AUTHOR, F.col("author"))).alias("_real"),
            F.bool_or(F.col("author") == MISSING_AUTHOR).alias("_marker"),
        )
        .select(
            "kind",
            "id",
            F.coalesce("_real", F.when(F.col("_marker"), F.lit(MISSING_AUTHOR))).alias("author"),
        )
    )


def replies_to_comment() -> Column:
    """True when ``parent_id`` names a comment (starts with the literal ``t1_``)."""
    return F.coalesce(F.col("parent_id").startswith(COMMENT_PREFIX), F.lit(False))


def with_parent_key(comments: DataFrame) -> DataFrame:
    """Add ``parent_kind`` and ``parent_key``: the record a comment replies to."""
    to_comment = replies_to_comment()
    return comments.withColumn(
        "parent_kind", F.when(to_comment, F.lit(KIND_COMMENT)).otherwise(F.lit(KIND_POST))
    ).withColumn(
        "parent_key",
        F.when(to_comment, F.substr(F.col("parent_id"), F.lit(len(COMMENT_PREFIX) + 1))).otherwise(
            F.col("post_id")
        ),
    )


def _lookup(comments: DataFrame, parents: DataFrame, how: str) -> DataFrame:
    def reference(kind: str, key: str) -> Column:
        return F.concat(F.col(kind), F.lit(" "), F.col(key)).alias("parent_reference")

    lookup = parents.select(reference("kind", "id"), F.col("author").alias("parent_author"), F.lit(True).alias("parent_found"))
    keyed = with_parent_key(comments)
    return keyed.select("*", reference("parent_kind", "parent_key")).join(lookup, "parent_reference", how)


def join_parent_comment(comments: DataFrame, parents: DataFrame) -> DataFrame:
    """For each reply to a known comment: id, parent_id and the parent's author."""
    replies = comments.where(replies_to_comment())
    return _lookup(replies, parents, "inner").select("id", "parent_id", "parent_author")


def join_parent_post(comments: DataFrame, parents: DataFrame) -> DataFrame:
    """For each top-level comment on a known post: id, post_id and the post's author."""
    top_level = comments.where(~replies_to_comment())
    return _lookup(top_level, parents, "inner").select(
        "id", "post_id", F.col("parent_author").alias("post_author")
    )


def with_parent_author(comments: DataFrame, parents: DataFrame) -> DataFrame:
    """The comments whose parent resolves to a real name, with that ``parent_author``."""
    return _lookup(comments, parents, "inner").where(is_real_name(F.col("parent_author"))).select(*comments.columns, "parent_author")


def reply_edges(comments: DataFrame, parents: DataFrame) -> DataFrame:
    """One directed edge per comment whose parent author resolves to a real name.

    A failed lookup gives no edge (there is no fallback from a missing comment
    to the post). Columns: src, dst, weight (1), ts, post_id. Repeated comment
    rows give repeated edges; parallel edges are not merged.
    """
    return (
        with_parent_author(comments, parents)
        .select(
            F.col("author").alias("src"),
            F.col("parent_author").alias("dst"),
            F.lit(1).cast("int").alias("weight"),
            F.col("created_utc").alias("ts"),
            "post_id",
        )
    )


def orphan_comments(comments: DataFrame, parents: DataFrame) -> DataFrame:
    """The comments that give no edge, with the reason.

    Reasons: "missing_parent_comment", "missing_post" (a null post id included)
    and "no_target_author" (the parent is known but has no real author).
    """
    looked_up = _lookup(comments.where(F.col("id").isNotNull()), parents, "left")
    reason = (
        F.when(
            F.col("parent_found").isNull(),
            F.when(F.col("parent_kind") == KIND_COMMENT, F.lit("missing_parent_comment")).otherwise(
                F.lit("missing_post")
            ),
        ).when(~is_real_name(F.col("parent_author")), F.lit("no_target_author"))
    )
    return (
        looked_up.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("id", "parent_id", "post_id", "reason")
    )
