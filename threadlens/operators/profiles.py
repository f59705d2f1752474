"""One profile per user: influence, community, flagged content and tone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import all_matches, contains_any, fold_case, lexicon_pattern
from threadlens.operators.edges import is_real_name
from threadlens.operators.keywords import post_text
from threadlens.operators.sentiment import with_sentiment


def scored_records(posts: DataFrame, comments: DataFrame, terms: Sequence[str], polarity_words: DataFrame) -> DataFrame:
    """Posts and comments as one table, with the watched terms and the tone of each.

    Columns: kind, id, author, created_utc, text, detected_keywords (empty if none),
    sentiment_score and sentiment. A comment without a body has no text and no tone.
    """
    columns = ["id", "author", "created_utc"]
    records = posts.select(F.lit("post").alias("kind"), *columns, post_text().alias("text")).unionByName(
        comments.select(F.lit("comment").alias("kind"), *columns, F.col("body").alias("text"))
    )
    pattern, folded = lexicon_pattern(terms), fold_case(F.col("text"))
    found = F.when(contains_any(folded, pattern), all_matches(folded, pattern)).otherwise(F.array().cast("array<string>"))
    scored = with_sentiment(records, F.col("text"), polarity_words).withColumn("detected_keywords", found)
    has_text = F.col("text").isNotNull()
    return scored.select(
        "kind", *columns, "text", "detected_keywords",
        F.when(has_text, F.col("sentiment_score")).alias("sentiment_score"),
        F.when(has_text, F.col("sentiment")).alias("sentiment"),
    )


def user_profiles(metrics: DataFrame, records: DataFrame) -> DataFrame:
    """Everyone who wrote something or takes part in the reply network, once each.

    ``metrics`` has ``id, pagerank, community``; both are null for users outside the network.
    ``records`` is :func:`scored_records`. Means are null where there is nothing to average.
    """
    flagged = F.size("detected_keywords") > 0
    written = records.groupBy(F.col("author").alias("user")).agg(
        F.count("*").alias("records"),
        F.count_if(flagged).alias("flagged"),
        F.avg("sentiment_score").alias("mean_score"),
        F.avg(F.when(flagged, F.col("sentiment_score"))).alias("flagged_mean_score"),
    )
    joined = metrics.withColumnRenamed("id", "user").join(written, "user", "full").where(is_real_name(F.col("user")))
    return joined.fillna(0, ["records", "flagged"]).select(
        "user", "pagerank", "community", "records", "flagged", "mean_score", "flagged_mean_score"
    )
