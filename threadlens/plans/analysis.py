"""Analysis jobs that bring influence, communities, watched terms and tone together.

Like the jobs of :mod:`threadlens.plans.batch`, each takes a Spark session and a folder of
forum tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.time import utc_week_start
from threadlens.operators import community_lines, discussions, graph, profiles, terms
from threadlens.plans import batch
from threadlens.plans.settings import GRAPH_ROUNDS
from threadlens.session import new_work_dir
from threadlens.sources.tables import read_lexicon, read_table


def community_dialogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and tone of the replies from each community to each other one and within it."""
    return discussions.community_dialogue(
        batch.dedup_comments(spark, data_dir),
        batch.parent_authors(spark, data_dir),
        batch.communities(spark, data_dir),
        read_table(spark, data_dir, "polarity_words"),
    )


def raided_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: regulars, outsiders and newcomers among its commenters, and their tone."""
    return discussions.raided_posts(
        batch.dedup_posts(spark, data_dir), batch.dedup_comments(spark, data_dir), read_table(spark, data_dir, "polarity_words")
    )


def community_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly reply communities: which go on, which are new, and how many members are newcomers."""
    timed = batch.filter_edge_targets(spark, data_dir).withColumn("week_start", utc_week_start(F.col("ts")))
    weekly = graph.interaction_graph(timed.where("week_start is not null"), ["week_start"])
    return community_lines.community_evolution(graph.communities(weekly, GRAPH_ROUNDS, by=["week_start"]))


def forum_analysis_app(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole analysis in one run, ending in one profile per user.

    Writes under the output folder ``user_metrics`` (influence and community), ``flagged``
    (every flagged post and comment with its matches and tone), ``term_sentiment`` (flagged
    content over time) and ``users``; returns the stored users: user, pagerank, community,
    records, flagged, mean_score, flagged_mean_score.
    """
    out = out_dir or new_work_dir(spark, "forum-analysis")

    def store(frame: DataFrame, name: str) -> DataFrame:
        frame.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    metrics = batch.user_metrics(spark, data_dir, f"{out}/user_metrics")
    records = profiles.scored_records(
        batch.dedup_posts(spark, data_dir, f"{out}/posts"),
        batch.dedup_comments(spark, data_dir, f"{out}/comments"),
        read_lexicon(spark, data_dir),
        read_table(spark, data_dir, "polarity_words"),
    )
    records = store(records, "records")
    flagged = store(records.where("size(detected_keywords) > 0"), "flagged")
    store(terms.term_sentiment(flagged), "term_sentiment")
    return store(profiles.user_profiles(metrics, records), "users")
