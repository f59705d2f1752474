"""Batch jobs over a data folder of forum tables.

Each job takes a Spark session and the folder holding the tables
(``<name>.parquet``), runs one report or transform with the standard settings
of :mod:`threadlens.plans.settings`, and returns a DataFrame. Jobs that keep a
dataset (a quarantine, a deduplicated table, published messages, user metrics,
scores) write it under a fresh folder of the shared checkpoint folder, or under
``out_dir`` when given, and return the stored rows read back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.time import utc_week_start
from threadlens.operators import activity, dedup, edges, graph, keywords, publish, reports
from threadlens.operators import selection, sentiment, sentiment_model as learned, terms, text_labels, threads
from threadlens.plans.settings import (
    BACKFILL,
    COMMENTS_TOPIC,
    GRAPH_ROUNDS,
    INTERACTIONS_TOPIC,
    NEWEST_POSTS,
    POSTS_TOPIC,
    REPORT_FORUMS,
    BackfillSettings,
)
from threadlens.schemas import COMMENT_FIELDS, POST_FIELDS
from threadlens.session import cut_lineage, new_work_dir
from threadlens.sources import messages, raw
from threadlens.sources.tables import read_lexicon, read_table


# ----------------------------------------------------------------------------- inputs


def _post_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_messages")


def _comment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_messages")


def _interaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interaction_messages")


def _posts(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    return messages.decode_posts(_post_log(spark, data_dir), keep)


def _comments(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    return messages.decode_comments(_comment_log(spark, data_dir), keep)


def _interactions(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    return messages.decode_interactions(_interaction_log(spark, data_dir), keep)


def _raw_posts(spark: SparkSession, data_dir: str, first: int | None = None, last: int | None = None) -> DataFrame:
    return raw.normalize_posts(raw.created_between(read_table(spark, data_dir, "raw_posts"), first, last))


def _raw_comments(spark: SparkSession, data_dir: str, first: int | None = None) -> DataFrame:
    return raw.normalize_comments(raw.created_between(read_table(spark, data_dir, "raw_comments"), first))


def _terms(spark: SparkSession, data_dir: str) -> list[str]:
    return read_lexicon(spark, data_dir)


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or new_work_dir(spark, name)


def _store(frame: DataFrame, path: str) -> DataFrame:
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.parquet(path)


# ----------------------------------------------------------------------------- decoding


def decode_post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post message decoded into the nine-field post record."""
    return _posts(spark, data_dir)


def decode_comment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment message decoded into the eight-field comment record."""
    return _comments(spark, data_dir)


def decode_interaction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every interaction message decoded into a reply edge."""
    return _interactions(spark, data_dir)


def rejected_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine the messages of all three logs whose value is not a JSON object."""
    rejected = messages.rejected_messages(
        _post_log(spark, data_dir), _comment_log(spark, data_dir), _interaction_log(spark, data_dir)
    )
    return _store(rejected, _out(spark, "quarantine", out_dir))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, decodable objects and distinct keys per message log."""
    return reports.ingest_counts(
        [
            (_post_log(spark, data_dir), "posts"),
            (_comment_log(spark, data_dir), "comments"),
            (_interaction_log(spark, data_dir), "interactions"),
        ]
    )


# ----------------------------------------------------------------------------- the dump


def normalize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fetched posts flattened into the post record."""
    return _raw_posts(spark, data_dir)


def normalize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fetched comments flattened into the comment record."""
    return _raw_comments(spark, data_dir)


def flatten_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment of every fetched reply tree, at any depth, as one row."""
    return raw.flatten_threads(read_table(spark, data_dir, "raw_threads"))


def publish_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalised posts as keyed JSON messages, written to a post message folder."""
    path = _out(spark, "post-messages", out_dir)
    publish.write_messages(publish.record_messages(_raw_posts(spark, data_dir)), path, POSTS_TOPIC, "overwrite")
    return spark.read.parquet(path).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


def publish_edges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reply edges as keyed JSON messages, written to an interaction message folder."""
    path = _out(spark, "interaction-messages", out_dir)
    publish.write_messages(
        publish.edge_messages(_reply_edges(spark, data_dir)), path, INTERACTIONS_TOPIC, "overwrite"
    )
    return spark.read.parquet(path).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


# ----------------------------------------------------------------------------- dedup


def dedup_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Overwrite a posts table holding the most recently logged row of each post id."""
    latest = dedup.latest_per_id(_posts(spark, data_dir, messages.ORDER_COLUMNS), POST_FIELDS)
    return _store(latest, _out(spark, "posts-current", out_dir))


def dedup_comments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Overwrite a comments table holding the most recently logged row of each comment id."""
    latest = dedup.latest_per_id(_comments(spark, data_dir, messages.ORDER_COLUMNS), COMMENT_FIELDS)
    return _store(latest, _out(spark, "comments-current", out_dir))


# ----------------------------------------------------------------------------- selection and backfill


def newest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest posts of all forums together."""
    return selection.newest_posts(_raw_posts(spark, data_dir), NEWEST_POSTS)


def filter_forums(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts of the report forums."""
    return selection.filter_forums(_raw_posts(spark, data_dir), REPORT_FORUMS)


def filter_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comments created at or after the look-back cutoff."""
    return selection.filter_lookback(_raw_comments(spark, data_dir, BACKFILL.cutoff), BACKFILL.cutoff)


def semi_join_recent_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comments whose post is inside the look-back."""
    return selection.semi_join_recent_posts(
        _raw_comments(spark, data_dir), _raw_posts(spark, data_dir, BACKFILL.cutoff), BACKFILL.cutoff
    )


def _backfill_posts(spark: SparkSession, data_dir: str, settings: BackfillSettings) -> DataFrame:
    return selection.select_backfill_posts(
        _raw_posts(spark, data_dir, settings.cutoff, settings.as_of), settings.forums, settings.cutoff, settings.as_of, settings.max_posts
    )


def _thread_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.flatten_threads(read_table(spark, data_dir, "raw_threads"))


def _backfill_comments(
    spark: SparkSession, data_dir: str, settings: BackfillSettings, flat: DataFrame
) -> DataFrame:
    return selection.select_backfill_comments(
        flat, _raw_posts(spark, data_dir, settings.cutoff, settings.as_of), settings.forums, settings.cutoff, settings.as_of
    )


def post_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: BackfillSettings = BACKFILL,
    out_dir: str | None = None,
) -> DataFrame:
    """Select and publish the historical posts, and record the run's summary.

    Writes ``posts`` (the selection), ``messages`` (keyed by id) and ``summary``
    under the output folder; returns the selected posts.
    """
    out = _out(spark, "post-backfill", out_dir)
    chosen = _store(_backfill_posts(spark, data_dir, settings), f"{out}/posts")
    publish.write_messages(publish.record_messages(chosen), f"{out}/messages", POSTS_TOPIC, "overwrite")
    summary = reports.run_summary("posts", chosen, reports.unreadable_posts(read_table(spark, data_dir, "raw_posts")))
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    return chosen


def comment_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: BackfillSettings = BACKFILL,
    out_dir: str | None = None,
) -> DataFrame:
    """Select and publish the historical comments with their reply edges.

    Parents for the edges resolve among all flattened comments and all posts.
    Writes ``comments``, ``messages``, ``edge_messages`` and ``summary`` under
    the output folder; returns the selected comments.
    """
    out = _out(spark, "comment-backfill", out_dir)
    flat = _thread_comments(spark, data_dir)
    chosen = _store(_backfill_comments(spark, data_dir, settings, flat), f"{out}/comments")
    publish.write_messages(
        publish.record_messages(chosen, COMMENT_FIELDS), f"{out}/messages", COMMENTS_TOPIC, "overwrite"
    )
    parents = edges.parent_authors(
        _raw_posts(spark, data_dir), flat.select("id", raw.author_or_marker(F.col("author")).alias("author"))
    )
    publish.write_messages(
        publish.edge_messages(edges.reply_edges(chosen, parents)),
        f"{out}/edge_messages",
        INTERACTIONS_TOPIC,
        "overwrite",
    )
    summary = reports.run_summary(
        "comments", chosen, reports.unreadable_threads(read_table(spark, data_dir, "raw_threads"))
    )
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    return chosen


def backfill_summary(spark: SparkSession, data_dir: str, settings: BackfillSettings = BACKFILL) -> DataFrame:
    """Rows selected, unreadable input rows and time range of both backfills."""
    flat = _thread_comments(spark, data_dir)
    return reports.backfill_summary(
        _backfill_posts(spark, data_dir, settings),
        _backfill_comments(spark, data_dir, settings, flat),
        read_table(spark, data_dir, "raw_posts"),
        read_table(spark, data_dir, "raw_threads"),
    )


def live_posts_batch(spark: SparkSession, data_dir: str, settings: BackfillSettings = BACKFILL) -> DataFrame:
    """The live side of the post feed over a static folder: after ``as_of`` only."""
    return selection.filter_after(selection.filter_forums(_raw_posts(spark, data_dir, settings.as_of), settings.forums), settings.as_of)


def union_history_live(spark: SparkSession, data_dir: str, settings: BackfillSettings = BACKFILL) -> DataFrame:
    """Historical and live posts together, duplicates kept, as the shared post log holds them."""
    return selection.union_history_live(
        _backfill_posts(spark, data_dir, settings), live_posts_batch(spark, data_dir, settings)
    )


# ----------------------------------------------------------------------------- flagging


def flag_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded posts that mention a watch-list term, with the matches."""
    return keywords.flag_posts(_posts(spark, data_dir), _terms(spark, data_dir))


def flag_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded comments that mention a watch-list term, with the matches."""
    return keywords.flag_comments(_comments(spark, data_dir), _terms(spark, data_dir))


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watch-list term: matches and matching records among posts and comments."""
    terms = _terms(spark, data_dir)
    return keywords.keyword_counts(
        keywords.flag_posts(_posts(spark, data_dir), terms),
        keywords.flag_comments(_comments(spark, data_dir), terms),
        read_table(spark, data_dir, "watch_terms"),
    )


def flagged_by_forum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per forum and kind: records, flagged records and their share."""
    return keywords.flagged_by_forum(_posts(spark, data_dir), _comments(spark, data_dir), _terms(spark, data_dir))


def flagged_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: flagged posts and comments, matches and first flagged time."""
    terms = _terms(spark, data_dir)
    return keywords.flagged_authors(
        keywords.flag_posts(_posts(spark, data_dir), terms),
        keywords.flag_comments(_comments(spark, data_dir), terms),
    )


# ----------------------------------------------------------------------------- reply edges


def filter_edge_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded interaction edges whose target is a real name."""
    return edges.filter_edge_targets(_interactions(spark, data_dir))


def _parents(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges.parent_authors(_posts(spark, data_dir), _comments(spark, data_dir))


def parent_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One author per post id and per comment id."""
    return _parents(spark, data_dir)


def join_parent_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies to comments with the parent comment's author."""
    return edges.join_parent_comment(_comments(spark, data_dir), _parents(spark, data_dir))


def join_parent_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level comments with their post's author."""
    return edges.join_parent_post(_comments(spark, data_dir), _parents(spark, data_dir))


def _reply_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges.reply_edges(_comments(spark, data_dir), _parents(spark, data_dir))


def reply_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One who-replied-to-whom edge per archived comment whose parent resolves."""
    return _reply_edges(spark, data_dir)


def orphan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comments that give no reply edge, with the reason."""
    return edges.orphan_comments(_comments(spark, data_dir), _parents(spark, data_dir))


# ----------------------------------------------------------------------------- graph


def _graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.interaction_graph(_interactions(spark, data_dir))


def interaction_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted user network from the interaction log."""
    return _graph(spark, data_dir)


def reply_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted user network built from archived comments and posts."""
    return graph.interaction_graph(_reply_edges(spark, data_dir))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of every user in the reply network."""
    return graph.pagerank(_graph(spark, data_dir), GRAPH_ROUNDS)


def communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-propagation community of every user in the reply network."""
    return graph.communities(_graph(spark, data_dir), GRAPH_ROUNDS)


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    # Both algorithms read the same network: aggregate it and number its users once.
    numbered, users = graph.number_users(_graph(spark, data_dir))
    numbered = numbered.transform(cut_lineage)
    metrics = graph.user_metrics(graph.pagerank(numbered, GRAPH_ROUNDS), graph.communities(numbered, GRAPH_ROUNDS))
    return graph.name_users(metrics, users, "id", "community")


def user_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Overwrite the user-metrics dataset: rank and community per user."""
    return _store(_metrics(spark, data_dir), _out(spark, "user-metrics", out_dir))


def top_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred highest-ranked users with their community."""
    return graph.top_influencers(_metrics(spark, data_dir), 100)


def community_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and internal and boundary reply weight per community."""
    g = _graph(spark, data_dir).transform(cut_lineage)
    return graph.community_sizes(graph.communities(g, GRAPH_ROUNDS), g)


def community_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose reply weight crosses community boundaries, most crossing weight first."""
    g = _graph(spark, data_dir).transform(cut_lineage)
    return graph.community_bridges(graph.communities(g, GRAPH_ROUNDS), g)


def reciprocal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of users who reply to each other."""
    return graph.reciprocal_pairs(_graph(spark, data_dir))


def weekly_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank computed separately on each UTC week's reply network."""
    timed = edges.filter_edge_targets(_interactions(spark, data_dir)).where(F.col("ts").isNotNull())
    weekly = timed.withColumn("week_start", utc_week_start(F.col("ts")))
    return graph.pagerank(graph.interaction_graph(weekly, ["week_start"]), GRAPH_ROUNDS, by=["week_start"])


def thread_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and top-level ancestor of every archived comment."""
    return threads.thread_depth(_comments(spark, data_dir))


def thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, depth and participants of the reply tree under every archived top-level comment."""
    comments = _comments(spark, data_dir)
    return threads.thread_summary(threads.thread_depth(comments), comments)


# ----------------------------------------------------------------------------- sentiment


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.sentiment_scores(_comments(spark, data_dir), read_table(spark, data_dir, "polarity_words"))


def sentiment_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every archived comment with the polarity word list and store the scores."""
    return _store(_scores(spark, data_dir), _out(spark, "sentiment", out_dir))


def sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: scored comments, mean score and label counts."""
    return sentiment.sentiment_trend(_scores(spark, data_dir))


def user_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: scored comments, mean score and label counts."""
    return sentiment.user_sentiment(_scores(spark, data_dir))


def community_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community: scored comments, mean score and label counts."""
    return sentiment.community_sentiment(
        _scores(spark, data_dir), graph.communities(_graph(spark, data_dir), GRAPH_ROUNDS)
    )


def community_flag_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community: comments and the share that match the watch list."""
    return activity.community_flag_share(
        _comments(spark, data_dir),
        graph.communities(_graph(spark, data_dir), GRAPH_ROUNDS),
        _terms(spark, data_dir),
    )


def sentiment_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train a sentiment classifier on rated comments and label every fetched comment.

    Writes ``predictions`` (id, sentiment, confidence), ``held_out`` (accuracy
    and per-label recall on the held-out rated comments) and ``model`` under
    the output folder; returns the stored predictions.
    """
    out = _out(spark, "sentiment-model", out_dir)
    bodies = learned.comment_bodies(read_table(spark, data_dir, "raw_comments")).transform(cut_lineage)
    labels = learned.true_labels(read_table(spark, data_dir, "comment_ratings"))
    model = learned.train(bodies, labels)
    model.write().overwrite().save(f"{out}/model")
    predictions = _store(learned.predict(model, bodies), f"{out}/predictions")
    learned.held_out_report(predictions, labels).write.mode("overwrite").parquet(f"{out}/held_out")
    return predictions


def sentiment_model_quality(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out accuracy and per-label recall of the learned sentiment classifier.

    Trains and applies the classifier as ``sentiment_model`` does, then scores
    its predictions on the rated comments kept out of training.
    """
    predictions = sentiment_model(spark, data_dir, out_dir)
    labels = learned.true_labels(read_table(spark, data_dir, "comment_ratings"))
    return learned.held_out_report(predictions, labels)


def rated_comment_model(spark: SparkSession, data_dir: str) -> Callable[[], text_labels.LabelTexts]:
    """A sentiment model taught by every rated comment of a data folder."""
    labels = learned.true_labels(read_table(spark, data_dir, "comment_ratings"))
    bodies = learned.comment_bodies(read_table(spark, data_dir, "raw_comments"))
    settings = learned.ModelSettings()
    return text_labels.word_model(learned.fit(bodies.join(labels, "id"), settings), settings.prefix)


def model_sentiment(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], text_labels.LabelTexts] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Label every current post and comment with the caller's sentiment model and store the labels.

    Any model of ``operators.text_labels`` will do; by default one is learned from the ratings.
    Columns: kind, id, sentiment, confidence.
    """
    posts = _current_posts(spark, data_dir).select(F.lit("post").alias("kind"), "id", keywords.post_text().alias("text"))
    comments = _current_comments(spark, data_dir).where("body is not null").select(F.lit("comment").alias("kind"), "id", F.col("body").alias("text"))
    labelled = text_labels.label_texts(posts.unionByName(comments), load_model or rated_comment_model(spark, data_dir))
    return _store(labelled.drop("text"), _out(spark, "model-sentiment", out_dir))


# ----------------------------------------------------------------------------- watched terms


def _current_posts(spark: SparkSession, data_dir: str, fields: Sequence[str] = POST_FIELDS) -> DataFrame:
    return dedup.latest_per_id(_posts(spark, data_dir, messages.ORDER_COLUMNS), fields)


def _current_comments(spark: SparkSession, data_dir: str, fields: Sequence[str] = COMMENT_FIELDS) -> DataFrame:
    return dedup.latest_per_id(_comments(spark, data_dir, messages.ORDER_COLUMNS), fields)


def term_diffusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who first used each watched term after replying to someone who already had."""
    uses = terms.term_uses(flag_posts(spark, data_dir), flag_comments(spark, data_dir))
    return terms.term_diffusion(uses, reply_edges(spark, data_dir))


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words typical of flagged records that the watch list misses, with their log-odds."""
    posts, comments = _current_posts(spark, data_dir, ["title", "selftext"]), _current_comments(spark, data_dir, ["body"])
    return terms.lexicon_candidates(posts, comments, _terms(spark, data_dir))


def term_sentiment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per week and watched term: flagged records and their tone; stores every flagged record with its score."""
    watched, columns = _terms(spark, data_dir), ["kind", "id", "created_utc", "text", "detected_keywords"]
    posts = keywords.flag_posts(_current_posts(spark, data_dir), watched).withColumn("kind", F.lit("post"))
    comments = keywords.flag_comments(_current_comments(spark, data_dir), watched)
    comments = comments.withColumn("kind", F.lit("comment")).withColumn("text", F.col("body"))
    flagged = posts.select(*columns).unionByName(comments.select(*columns))
    scored = sentiment.with_sentiment(flagged, F.col("text"), read_table(spark, data_dir, "polarity_words"))
    return terms.term_sentiment(_store(scored, f"{_out(spark, 'term-sentiment', out_dir)}/flagged"))


def term_echo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watched term: whether its users reply to each other more than chance would have it."""
    uses = terms.term_uses(flag_posts(spark, data_dir), flag_comments(spark, data_dir))
    return terms.term_echo(uses, _graph(spark, data_dir), read_table(spark, data_dir, "watch_terms"))


# ----------------------------------------------------------------------------- activity


def keyword_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: posts plus comments, flagged records and their share."""
    return activity.keyword_trend(_posts(spark, data_dir), _comments(spark, data_dir), _terms(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per forum and day: posts, comments and active authors."""
    return activity.daily_activity(_posts(spark, data_dir), _comments(spark, data_dir))


def interaction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: reply edges, distinct repliers and distinct targets."""
    return activity.interaction_trend(_interactions(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: posts, comments, replies sent and received, first and last seen."""
    return activity.user_activity(
        _posts(spark, data_dir), _comments(spark, data_dir), _interactions(spark, data_dir)
    )


def post_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current post: comments, commenters, flagged comments, last comment time."""
    current = dedup.latest_per_id(_posts(spark, data_dir, messages.ORDER_COLUMNS), POST_FIELDS)
    return activity.post_engagement(current, _comments(spark, data_dir), _terms(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log and broker day: messages, timed, late records and the largest delay."""
    keep = ("topic", "timestamp")
    return activity.late_arrivals(
        [
            (_posts(spark, data_dir, keep), "created_utc"),
            (_comments(spark, data_dir, keep), "created_utc"),
            (_interactions(spark, data_dir, keep), "ts"),
        ]
    )


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct commenting users per day."""
    return activity.approx_daily_users(_comments(spark, data_dir))


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate comment-score percentiles per forum."""
    return activity.score_quantiles(_comments(spark, data_dir))


def heavy_reply_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users receiving at least one percent of all reply edges."""
    return activity.heavy_reply_targets(_interactions(spark, data_dir))


def storage_stats(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Files and mebibytes of each archive dataset.

    With no ``archive_dir`` the three logs are first archived, with the two
    flagged datasets, into a fresh folder, as the streaming archive lays them out.
    """
    if archive_dir is None:
        archive_dir = new_work_dir(spark, "archive")
        terms = _terms(spark, data_dir)
        posts, comments = _posts(spark, data_dir), _comments(spark, data_dir)
        posts.write.parquet(f"{archive_dir}/posts")
        comments.write.parquet(f"{archive_dir}/comments")
        _interactions(spark, data_dir).write.parquet(f"{archive_dir}/interactions")
        keywords.flag_posts(posts, terms).write.parquet(f"{archive_dir}/flagged_posts")
        keywords.flag_comments(comments, terms).write.parquet(f"{archive_dir}/flagged_comments")
    names = ["posts", "comments", "interactions", "flagged_posts", "flagged_comments"]
    return reports.storage_stats(spark, {n: f"{archive_dir}/{n}" for n in names})
