"""The whole ingestion in one run: history, live feed, reply edges and archives.

Every step is a stream with its own checkpoint, and each hands over to the next through a
folder of messages or records:

1. history: the chosen forums' posts and threads inside the look-back are published;
2. live feed: posts and comments created after the history point are published;
3. reply edges: each published comment is matched with its parent's author among everything
   fetched, of whatever forum and age, and the edge is published;
4. archives: the three message logs are stored, flagged posts and comments apart.

A run processes what has arrived and ends; the next run with the same output folder goes on
from there. Steps run one after another, so a step reads only what the one before it completed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators.publish import as_binary, record_messages
from threadlens.operators.selection import filter_forums, filter_window, select_backfill_comments
from threadlens.plans.settings import BACKFILL, COMMENTS_TOPIC, INTERACTIONS_TOPIC, POSTS_TOPIC, BackfillSettings
from threadlens.schemas import COMMENT_FIELDS, POST_FIELDS
from threadlens.session import cut_lineage, new_work_dir
from threadlens.sources.messages import decode_comments
from threadlens.sources.raw import flatten_threads, normalize_comments, normalize_posts
from threadlens.sources.tables import read_lexicon, read_table, stream_folder, stream_table
from threadlens.streaming import archive, edges, live
from threadlens.streaming.sinks import await_all, for_each_batch, open_batches, write_batch

_MESSAGES = "key binary, value binary, topic string"
_PARENTS = "kind string, key string, author string"


def _publish_history(spark: SparkSession, data_dir: str, settings: BackfillSettings, base: str) -> None:
    """Publish the history of posts and comments; keep every fetched thread comment as a possible parent."""
    window = (settings.cutoff, settings.as_of)
    posts = filter_window(filter_forums(normalize_posts(stream_table(spark, data_dir, "raw_posts")), settings.forums), *window)
    fetched_posts = normalize_posts(read_table(spark, data_dir, "raw_posts"))
    open_batches(spark, f"{base}/messages/comments-history", _MESSAGES)
    open_batches(spark, f"{base}/thread-parents", _PARENTS)

    def expand(batch: DataFrame, batch_id: int) -> None:
        flat = cut_lineage(flatten_threads(batch))
        write_batch(edges.parents_of(comments=flat), f"{base}/thread-parents", batch_id)
        chosen = select_backfill_comments(flat, fetched_posts, settings.forums, *window)
        write_batch(as_binary(record_messages(chosen, COMMENT_FIELDS), COMMENTS_TOPIC), f"{base}/messages/comments-history", batch_id)

    await_all([
        live.publish_stream(posts, POST_FIELDS, POSTS_TOPIC, f"{base}/messages/posts-history", f"{base}/checkpoints/posts-history", "posts_history"),
        for_each_batch(stream_table(spark, data_dir, "raw_threads"), expand, f"{base}/checkpoints/comments-history", "comments_history"),
    ])


def _publish_live(spark: SparkSession, data_dir: str, settings: BackfillSettings, base: str) -> None:
    posts = live.live_posts(stream_table(spark, data_dir, "raw_posts"), settings.forums, settings.as_of)
    comments = live.live_comments(stream_table(spark, data_dir, "raw_comments"), settings.forums, settings.as_of)
    await_all([
        live.publish_stream(posts, POST_FIELDS, POSTS_TOPIC, f"{base}/messages/posts-live", f"{base}/checkpoints/posts-live", "posts_live"),
        live.publish_stream(comments, COMMENT_FIELDS, COMMENTS_TOPIC, f"{base}/messages/comments-live", f"{base}/checkpoints/comments-live", "comments_live"),
    ])


def _message_log(spark: SparkSession, base: str, kind: str) -> DataFrame:
    """The history and the live messages of one kind, as one stream."""
    history, feed = (stream_folder(spark, f"{base}/messages/{kind}-{phase}", _MESSAGES) for phase in ("history", "live"))
    columns = ("key", "value", "topic")
    return history.select(*columns).unionByName(feed.select(*columns))


def ingest(spark: SparkSession, data_dir: str, settings: BackfillSettings = BACKFILL, out_dir: str | None = None) -> str:
    """Run all steps over the fetched records of ``data_dir``; returns the output folder.

    The archives are under ``archive/<dataset>`` for the names in ``streaming.archive.DATASETS``.
    """
    base = out_dir or new_work_dir(spark, "forum-ingest")
    _publish_history(spark, data_dir, settings, base)
    _publish_live(spark, data_dir, settings, base)

    parents = edges.parents_of(
        normalize_posts(stream_table(spark, data_dir, "raw_posts")), normalize_comments(stream_table(spark, data_dir, "raw_comments"))
    ).unionByName(stream_folder(spark, f"{base}/thread-parents", _PARENTS).select("kind", "key", "author"))
    comments = decode_comments(_message_log(spark, base, "comments"))
    await_all([edges.follow_reply_edges(spark, comments, parents, f"{base}/edges", f"{base}/checkpoints/edges", topic=INTERACTIONS_TOPIC)])

    queries = archive.start_forum_streams(
        _message_log(spark, base, "posts"),
        _message_log(spark, base, "comments"),
        stream_folder(spark, f"{base}/edges/messages", _MESSAGES),
        read_lexicon(spark, data_dir),
        f"{base}/archive",
        f"{base}/checkpoints/archive",
    )
    await_all(queries.values())
    return base


def phase_summary(datasets: dict[str, DataFrame], as_of: int) -> DataFrame:
    """Rows, people and time range of each dataset before and after the history point.

    Columns: dataset, phase (``history`` or ``live``), row_count, people (different authors, or
    people replied to), first_utc, last_utc. Every dataset has both rows, with zeros and nulls
    where it holds nothing.
    """
    parts = []
    for name, frame in datasets.items():
        person, time = ("dst", "ts") if name == "interactions" else ("author", "created_utc")
        live_side = F.col(time) > as_of
        rows = frame.select(F.lit(name).alias("dataset"), F.when(live_side, "live").otherwise("history").alias("phase"), F.col(person).alias("person"), F.col(time).alias("time"))
        parts.append(rows)
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    found = rows.groupBy("dataset", "phase").agg(
        F.count("*").alias("row_count"), F.countDistinct("person").alias("people"), F.min("time").alias("first_utc"), F.max("time").alias("last_utc")
    )
    spark = rows.sparkSession
    every = spark.createDataFrame([(name, phase) for name in datasets for phase in ("history", "live")], "dataset string, phase string")
    return every.join(found, ["dataset", "phase"], "left").fillna(0, ["row_count", "people"])


def forum_ingest_app(
    spark: SparkSession, data_dir: str, settings: BackfillSettings = BACKFILL, out_dir: str | None = None
) -> DataFrame:
    """Ingest everything fetched and summarise the archives by dataset and phase."""
    base = ingest(spark, data_dir, settings, out_dir)
    return phase_summary({name: spark.read.parquet(f"{base}/archive/{name}") for name in archive.DATASETS}, settings.as_of)
