"""Streaming jobs over a data folder, run to the end of the available input.

Each job reads the folder's tables as file streams, runs its Structured
Streaming query with an ``availableNow`` trigger into a fresh folder of the
shared checkpoint folder (or ``out_dir``), waits for it to finish, and returns
the stored dataset. Run again with the same ``out_dir`` a job resumes from its
checkpoint and stores nothing twice. In a deployment the same library
functions run against Kafka sources with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.time import SECONDS_PER_DAY, broker_seconds, next_utc_day
from threadlens.plans.settings import BACKFILL, COMMENTS_TOPIC, INTERACTIONS_TOPIC, POSTS_TOPIC, BackfillSettings
from threadlens.schemas import COMMENT_FIELDS, POST_FIELDS
from threadlens.session import new_work_dir
from threadlens.operators.keywords import flag_comments, flag_posts
from threadlens.sources.messages import ORDER_COLUMNS, decode_comments, decode_interactions, decode_posts
from threadlens.sources.raw import normalize_comments, normalize_posts
from threadlens.sources.tables import read_lexicon, read_table, stream_table
from threadlens.streaming import archive, dedup, edges, live, progress, trends
from threadlens.streaming.sinks import append_parquet, await_all, read_batches

def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or new_work_dir(spark, name)


def _archive_one(spark: SparkSession, data_dir: str, log: str, name: str, out_dir: str | None) -> DataFrame:
    base = _out(spark, f"{name}-stream", out_dir)
    messages = stream_table(spark, data_dir, log)
    decoders = {"posts": decode_posts, "comments": decode_comments, "interactions": decode_interactions}
    decoded = decoders[name](messages)
    await_all([archive.archive_stream(decoded, f"{base}/data", f"{base}/checkpoints", name)])
    return spark.read.parquet(f"{base}/data/{name}")


def post_archive_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive every post message, decoded, as an append-only dataset."""
    return _archive_one(spark, data_dir, "post_messages", "posts", out_dir)


def comment_archive_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive every comment message, decoded, as an append-only dataset."""
    return _archive_one(spark, data_dir, "comment_messages", "comments", out_dir)


def interaction_archive_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive every interaction message, decoded, as an append-only dataset."""
    return _archive_one(spark, data_dir, "interaction_messages", "interactions", out_dir)


def _run_app(spark: SparkSession, data_dir: str, out_dir: str | None) -> str:
    base = _out(spark, "forum-streams", out_dir)
    queries = archive.start_forum_streams(
        stream_table(spark, data_dir, "post_messages"),
        stream_table(spark, data_dir, "comment_messages"),
        stream_table(spark, data_dir, "interaction_messages"),
        read_lexicon(spark, data_dir),
        f"{base}/data",
        f"{base}/checkpoints",
    )
    await_all(queries.values())
    return base


def flagged_posts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream posts through keyword flagging into the flagged-posts dataset."""
    base = _out(spark, "flagged-posts-stream", out_dir)
    posts = decode_posts(stream_table(spark, data_dir, "post_messages"))
    flagged = flag_posts(posts, read_lexicon(spark, data_dir))
    await_all([archive.archive_stream(flagged, f"{base}/data", f"{base}/checkpoints", "flagged_posts")])
    return spark.read.parquet(f"{base}/data/flagged_posts")


def flagged_comments_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream comments through keyword flagging into the flagged-comments dataset."""
    base = _out(spark, "flagged-comments-stream", out_dir)
    comments = decode_comments(stream_table(spark, data_dir, "comment_messages"))
    flagged = flag_comments(comments, read_lexicon(spark, data_dir))
    await_all([archive.archive_stream(flagged, f"{base}/data", f"{base}/checkpoints", "flagged_comments")])
    return spark.read.parquet(f"{base}/data/flagged_comments")


def forum_stream_app(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the five archive and flagging streams together; rows stored per dataset."""
    base = _run_app(spark, data_dir, out_dir)
    parts = [
        spark.read.parquet(f"{base}/data/{name}")
        .groupBy()
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("dataset"), "row_count")
        for name in archive.DATASETS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stream_progress(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the five streams with running totals; each one's last report.

    Every report, with its time, is in the ``reports`` table of the output folder.
    """
    base = _out(spark, "stream-progress", out_dir)
    queries = archive.start_forum_streams(
        stream_table(spark, data_dir, "post_messages"),
        stream_table(spark, data_dir, "comment_messages"),
        stream_table(spark, data_dir, "interaction_messages"),
        read_lexicon(spark, data_dir),
        f"{base}/data",
        f"{base}/checkpoints",
        count=True,
    )
    return progress.last_totals(progress.await_with_reports(spark, queries, f"{base}/reports"))


def live_posts(
    spark: SparkSession, data_dir: str, settings: BackfillSettings = BACKFILL, out_dir: str | None = None
) -> DataFrame:
    """Follow fetched posts after the history point and publish them; the records published."""
    base = _out(spark, "live-posts", out_dir)
    records = live.live_posts(stream_table(spark, data_dir, "raw_posts"), settings.forums, settings.as_of)
    await_all([live.publish_stream(records, POST_FIELDS, POSTS_TOPIC, f"{base}/messages", f"{base}/checkpoint", "live_posts")])
    return decode_posts(spark.read.parquet(f"{base}/messages"))


def live_comments(
    spark: SparkSession, data_dir: str, settings: BackfillSettings = BACKFILL, out_dir: str | None = None
) -> DataFrame:
    """Follow fetched comments after the history point; publish them and their reply edges.

    Parents are all comments and posts fetched so far, of whatever forum and age. Returns the
    comments published; the edges are under ``edges`` and ``edges/messages`` in the output folder.
    """
    base = _out(spark, "live-comments", out_dir)
    fetched = stream_table(spark, data_dir, "raw_comments")
    records = live.live_comments(fetched, settings.forums, settings.as_of)
    parents = edges.parents_of(normalize_posts(stream_table(spark, data_dir, "raw_posts")), normalize_comments(fetched))
    await_all([
        live.publish_stream(records, COMMENT_FIELDS, COMMENTS_TOPIC, f"{base}/messages", f"{base}/checkpoints/comments", "live_comments"),
        edges.follow_reply_edges(spark, records, parents, f"{base}/edges", f"{base}/checkpoints/edges", topic=INTERACTIONS_TOPIC),
    ])
    return decode_comments(spark.read.parquet(f"{base}/messages"))


def live_reply_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, archive: DataFrame | None = None
) -> DataFrame:
    """Resolve reply edges continuously from the comment and post logs.

    ``archive`` adds parents stored earlier, as rows of ``streaming.edges.parents_of``.
    """
    base = _out(spark, "live-edges", out_dir)
    comments = decode_comments(stream_table(spark, data_dir, "comment_messages"))
    parents = edges.parents_of(decode_posts(stream_table(spark, data_dir, "post_messages")), comments)
    await_all([edges.follow_reply_edges(spark, comments, parents, base, f"{base}/checkpoint", archive)])
    return read_batches(spark, f"{base}/edges")


def comment_dedup_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the first logged record of every comment id as the stream arrives."""
    base = _out(spark, "comment-dedup", out_dir)
    comments = decode_comments(stream_table(spark, data_dir, "comment_messages"), ORDER_COLUMNS)
    await_all([dedup.dedup_comment_stream(spark, comments, f"{base}/data", f"{base}/checkpoint")])
    return read_batches(spark, f"{base}/data").select(*COMMENT_FIELDS)


def keyword_trend_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily flagged-comment counts over the comment stream, closed at the end of the log.

    The stream first runs over the whole log; an end-of-log mark, just late enough to
    close the last day, is then added to the job's mark folder and the query resumes from
    its checkpoint, which appends the days still open. Later days can follow in new files.
    """
    base = _out(spark, "keyword-trend-stream", out_dir)
    marks_dir = f"{base}/marks"
    mark_schema = "event_time timestamp"
    spark.createDataFrame([], mark_schema).write.mode("append").parquet(marks_dir)
    terms = read_lexicon(spark, data_dir)

    def run() -> None:
        comments = decode_comments(stream_table(spark, data_dir, "comment_messages"))
        marks = spark.readStream.schema(mark_schema).parquet(marks_dir)
        trend = trends.keyword_trend_stream(comments, terms, close_marks=marks)
        await_all([append_parquet(trend, f"{base}/data", f"{base}/checkpoint", "keyword_trend")])

    run()
    log = decode_comments(read_table(spark, data_dir, "comment_messages"))
    last = log.select(F.max(trends.event_time(F.col("created_utc"))).alias("last"))
    closed = next_utc_day(broker_seconds(F.col("last"))) + trends.LATENESS_DAYS * SECONDS_PER_DAY + 1
    last.select(F.timestamp_seconds(closed).alias("event_time")).write.mode("append").parquet(marks_dir)
    run()
    return spark.read.parquet(f"{base}/data")
