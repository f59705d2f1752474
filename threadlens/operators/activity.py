"""Activity over time and per user, post and community.

All reports here are single-pass aggregations. Counts, sums, minima and
maxima combine map-side, so hot keys (a busy day, a megathread, a user who
receives a large share of replies) are reduced inside each task before the
shuffle. Days are UTC calendar days computed from epoch seconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.time import broker_seconds, utc_day
from threadlens.operators.edges import filter_edge_targets
from threadlens.operators.keywords import comment_is_flagged, post_is_flagged
from threadlens.schemas import MISSING_AUTHOR

LATE_AFTER_SECONDS = 86_400


def _known_author():
    return F.when(F.col("author") != MISSING_AUTHOR, F.col("author"))


def keyword_trend(
    posts: DataFrame, comments: DataFrame, terms: Sequence[str], turkish: bool = False
) -> DataFrame:
    """Per UTC day: posts plus comments, how many match the lexicon, and the share."""
    tagged = posts.select("created_utc", post_is_flagged(terms, turkish).alias("hit")).unionByName(
        comments.select("created_utc", comment_is_flagged(terms, turkish).alias("hit"))
    )
    return (
        tagged.where(F.col("created_utc").isNotNull())
        .groupBy(utc_day(F.col("created_utc")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("total"), F.count_if("hit").alias("flagged"))
        .withColumn("share", (F.col("flagged") / F.col("total")).cast("double"))
    )


def daily_activity(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per forum and UTC day: posts, comments and distinct real authors."""
    rows = posts.select("subreddit", "created_utc", "author", F.lit(True).alias("is_post")).unionByName(
        comments.select("subreddit", "created_utc", "author", F.lit(False).alias("is_post"))
    )
    return (
        rows.where(F.col("subreddit").isNotNull() & F.col("created_utc").isNotNull())
        .groupBy("subreddit", utc_day(F.col("created_utc")).alias("day"))
        .agg(
            F.count_if("is_post").alias("posts"),
            F.count_if(~F.col("is_post")).alias("comments"),
            F.count_distinct(_known_author()).alias("authors"),
        )
    )


def interaction_trend(edges: DataFrame) -> DataFrame:
    """Per UTC day of reply edges: edges, distinct sources and distinct targets."""
    return (
        filter_edge_targets(edges)
        .where(F.col("ts").isNotNull())
        .groupBy(utc_day(F.col("ts")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("edges"),
            F.count_distinct("src").alias("sources"),
            F.count_distinct("dst").alias("targets"),
        )
    )


def user_activity(posts: DataFrame, comments: DataFrame, edges: DataFrame) -> DataFrame:
    """Per user: posts, comments, replies sent and received, first and last time seen."""
    kept = filter_edge_targets(edges)
    rows = (
        posts.select(F.col("author").alias("user"), F.lit("post").alias("k"), F.col("created_utc").alias("t"))
        .unionByName(comments.select(F.col("author").alias("user"), F.lit("comment").alias("k"), F.col("created_utc").alias("t")))
        .unionByName(kept.select(F.col("src").alias("user"), F.lit("sent").alias("k"), F.col("ts").alias("t")))
        .unionByName(kept.select(F.col("dst").alias("user"), F.lit("received").alias("k"), F.col("ts").alias("t")))
    )
    return (
        rows.where(F.col("user").isNotNull() & (F.col("user") != MISSING_AUTHOR))
        .groupBy("user")
        .agg(
            F.count_if(F.col("k") == "post").alias("posts"),
            F.count_if(F.col("k") == "comment").alias("comments"),
            F.count_if(F.col("k") == "sent").alias("replies_sent"),
            F.count_if(F.col("k") == "received").alias("replies_received"),
            F.min("t").alias("first_seen"),
            F.max("t").alias("last_seen"),
        )
    )


def post_engagement(
    posts: DataFrame, comments: DataFrame, terms: Sequence[str], turkish: bool = False
) -> DataFrame:
    """Per post: comments, distinct real commenters, flagged comments, last comment time.

    ``posts`` holds one row per id. Comments are aggregated per post id first,
    then joined, so a megathread is reduced map-side before the join.
    """
    per_post = (
        comments.groupBy(F.col("post_id").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("comments"),
            F.count_distinct(_known_author()).alias("commenters"),
            F.count_if(comment_is_flagged(terms, turkish)).alias("flagged_comments"),
            F.max("created_utc").alias("last_comment_utc"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return posts.select("id", "subreddit").join(per_post, "id", "left").select(
        "id",
        "subreddit",
        F.coalesce("comments", zero).alias("comments"),
        F.coalesce("commenters", zero).alias("commenters"),
        F.coalesce("flagged_comments", zero).alias("flagged_comments"),
        "last_comment_utc",
    )


def community_flag_share(
    comments: DataFrame, labels: DataFrame, terms: Sequence[str], turkish: bool = False
) -> DataFrame:
    """Per community: its members' comments, how many match the lexicon, the share.

    Comments are counted per author before the join with the communities.
    """
    per_author = comments.groupBy("author").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(comment_is_flagged(terms, turkish)).alias("flagged"),
    )
    members = labels.select(F.col("id").alias("author"), "community")
    return (
        per_author.join(members, "author")
        .groupBy("community")
        .agg(F.sum("comments").alias("comments"), F.sum("flagged").alias("flagged"))
        .withColumn("share", (F.col("flagged") / F.col("comments")).cast("double"))
    )


def late_arrivals(logs: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Per topic and UTC day of broker time: messages, timed, late and the largest delay.

    ``logs`` pairs each decoded log (with its ``topic`` and ``timestamp``) with
    the name of its event-time column. Delay is broker time in whole seconds
    minus event time; a record is late when the delay exceeds one day.
    """
    parts = [
        log.select("topic", "timestamp", F.col(event).alias("event_time")) for log, event in logs
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    delay = broker_seconds(F.col("timestamp")) - F.col("event_time")
    return (
        rows.withColumn("delay", delay)
        .groupBy("topic", utc_day(broker_seconds(F.col("timestamp"))).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count("event_time").alias("timed"),
            F.count_if(F.col("delay") > LATE_AFTER_SECONDS).alias("late"),
            F.max("delay").alias("max_delay"),
        )
    )


def approx_daily_users(comments: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct commenting authors per UTC day (HyperLogLog++), missing authors aside."""
    return (
        comments.where(F.col("created_utc").isNotNull() & (F.col("author") != MISSING_AUTHOR))
        .groupBy(utc_day(F.col("created_utc")).alias("day"))
        .agg(F.approx_count_distinct("author", relative_error).alias("users"))
    )


def score_quantiles(comments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per forum: exact row count and approximate 50th, 90th and 99th score percentiles."""
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return (
        comments.where(F.col("subreddit").isNotNull() & F.col("score").isNotNull())
        .groupBy("subreddit")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "subreddit",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def heavy_reply_targets(edges: DataFrame, share: float = 0.01) -> DataFrame:
    """Targets that receive at least ``share`` of all kept reply edges, with counts.

    Counts are exact: a map-side-combined count per target, compared with the
    total as a scalar subquery, so nothing is collected and the report holds at
    most ``1 / share`` rows.
    """
    kept = filter_edge_targets(edges)
    total = kept.select(F.count(F.lit(1))).scalar()
    return (
        kept.groupBy("dst")
        .agg(F.count(F.lit(1)).alias("edges"))
        .where(F.col("edges") >= F.lit(share) * total)
    )
