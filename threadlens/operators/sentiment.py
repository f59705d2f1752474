"""Lexicon sentiment: score comments with the caller's polarity word list.

Text is lower-cased and cut into maximal runs of Unicode letters. ``pos`` and
``neg`` count tokens equal to a +1 or -1 word; the score is
``(pos - neg) / (pos + neg)`` (0 with no hits) and its sign gives the label.
The word list becomes part of the plan, so scoring is a lookup per token with no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import fold_case, letter_tokens
from threadlens.functions.time import utc_day

LABELS = ("positive", "neutral", "negative")


def _label(score: Column) -> Column:
    return (
        F.when(score > 0, F.lit("positive"))
        .when(score < 0, F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )


def _score(pos: Column, neg: Column) -> Column:
    total = pos + neg
    return F.when(total == 0, F.lit(0.0)).otherwise(((pos - neg) / total).cast("double"))


def with_sentiment(records: DataFrame, text: Column, polarity_words: DataFrame) -> DataFrame:
    """Add ``sentiment_score`` and ``sentiment`` of a text column to every row.

    The word list is the caller's own and becomes part of the plan, as two hashed sets.
    """
    words = polarity_words.where("word is not null").select("word", "polarity").collect()
    tokens = letter_tokens(fold_case(text))

    def hits(wanted: list[str]) -> Column:
        return F.size(F.filter(tokens, lambda token: token.isin(wanted)))

    counted = records.withColumn("_pos", hits([w.word for w in words if w.polarity > 0])).withColumn(
        "_neg", hits([w.word for w in words if w.polarity < 0])
    )
    score = _score(F.col("_pos"), F.col("_neg"))
    return counted.withColumn("sentiment_score", score).withColumn("sentiment", _label(F.col("sentiment_score"))).drop("_pos", "_neg")


def sentiment_scores(comments: DataFrame, polarity_words: DataFrame) -> DataFrame:
    """Score every comment with a non-null id and body; duplicates kept.

    Columns: id, post_id, author, created_utc, sentiment_score, sentiment.
    """
    rows = comments.where(F.col("id").isNotNull() & F.col("body").isNotNull())
    scored = with_sentiment(rows, F.col("body"), polarity_words)
    return scored.select("id", "post_id", "author", "created_utc", "sentiment_score", "sentiment")


def _label_counts(labels: tuple = LABELS) -> list:
    return [F.count_if(F.col("sentiment") == lab).alias(lab) for lab in labels]


def sentiment_trend(scores: DataFrame) -> DataFrame:
    """Per UTC day: scored comments, mean score and the count of each label."""
    return (
        scores.where(F.col("created_utc").isNotNull())
        .groupBy(utc_day(F.col("created_utc")).alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("sentiment_score").alias("mean_score"),
            *_label_counts(),
        )
    )


def user_sentiment(scores: DataFrame) -> DataFrame:
    """Per author ("None" included, null left out): n, mean score, label counts."""
    return (
        scores.where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("sentiment_score").alias("mean_score"),
            *_label_counts(("positive", "negative")),
        )
    )


def community_sentiment(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Per community: scored comments of its members, mean score, label counts.

    Comments are counted per author first (a map-side-combined aggregation), so
    the join with communities carries one row per author, not per comment.
    """
    per_author = scores.groupBy("author").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("sentiment_score").alias("total"),
        *_label_counts(("positive", "negative")),
    )
    members = labels.select(F.col("id").alias("author"), "community")
    return (
        per_author.join(members, "author")
        .groupBy("community")
        .agg(
            F.sum("n").alias("n"),
            (F.sum("total") / F.sum("n")).alias("mean_score"),
            F.sum("positive").alias("positive"),
            F.sum("negative").alias("negative"),
        )
    )
