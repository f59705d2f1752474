"""Keyword flagging: which posts and comments mention the caller's terms.

Matching is by plain substring on case-folded text, with no word boundaries:
inflected forms and longer words that contain a term both match. At one
position the first listed term wins and matches never overlap, so the order of
the lexicon matters and is never changed. The whole lexicon compiles to one
regex literal, so flagging runs inside Spark's generated code with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import all_matches, contains_any, fold_case, lexicon_pattern
from threadlens.functions.time import utc_text

FLAG_COLUMN = "is_match"


def post_text() -> Column:
    """Title and body joined by one space; a null part is skipped."""
    return F.concat_ws(" ", F.col("title"), F.col("selftext"))


def post_is_flagged(terms: Sequence[str], turkish: bool = False) -> Column:
    """True when a post's title or body holds a lexicon term."""
    return contains_any(fold_case(post_text(), turkish), lexicon_pattern(terms))


def comment_is_flagged(terms: Sequence[str], turkish: bool = False) -> Column:
    """True when a comment body holds a lexicon term; false for a null body."""
    hit = contains_any(fold_case(F.col("body"), turkish), lexicon_pattern(terms))
    return F.coalesce(hit, F.lit(False))


def flag_posts(
    posts: DataFrame,
    terms: Sequence[str],
    flag_column: str = FLAG_COLUMN,
    turkish: bool = False,
) -> DataFrame:
    """Keep the posts whose title or body mentions a term, with the matches.

    Adds ``text`` (original case), the flag (always true), ``detected_keywords``
    (every match in text order, repeats kept) and ``created_at`` (UTC text).
    Matches are extracted only for rows that pass the filter.
    """
    pattern = lexicon_pattern(terms)
    with_text = posts.withColumn("text", post_text())
    folded = fold_case(F.col("text"), turkish)
    return (
        with_text.where(contains_any(folded, pattern))
        .withColumn(flag_column, F.lit(True))
        .withColumn("detected_keywords", all_matches(folded, pattern))
        .withColumn("created_at", utc_text(F.col("created_utc")))
    )


def flag_comments(
    comments: DataFrame,
    terms: Sequence[str],
    flag_column: str = FLAG_COLUMN,
    turkish: bool = False,
) -> DataFrame:
    """Keep the comments whose body mentions a term, with the matches.

    A null body is never kept. Adds the flag, ``detected_keywords`` and
    ``created_at``; there is no ``text`` column.
    """
    pattern = lexicon_pattern(terms)
    folded = fold_case(F.col("body"), turkish)
    return (
        comments.where(contains_any(folded, pattern))
        .withColumn(flag_column, F.lit(True))
        .withColumn("detected_keywords", all_matches(folded, pattern))
        .withColumn("created_at", utc_text(F.col("created_utc")))
    )


def _term_tallies(flagged: DataFrame, matches: str, rows: str) -> DataFrame:
    kw = F.col("detected_keywords")
    per_term = F.transform(
        F.array_distinct(kw),
        lambda t: F.struct(t.alias("term"), F.size(F.filter(kw, lambda x: x == t)).alias("n")),
    )
    return (
        flagged.select(F.explode(per_term).alias("e"))
        .groupBy(F.col("e.term").alias("term"))
        .agg(F.sum("e.n").cast("bigint").alias(matches), F.count(F.lit(1)).alias(rows))
    )


def keyword_counts(
    flagged_posts: DataFrame, flagged_comments: DataFrame, watch_terms: DataFrame
) -> DataFrame:
    """Per lexicon term: matches and matching records among posts and comments.

    Every term of the watch list appears, with zeros when it never matched.
    Columns: position, term, post_matches, comment_matches, posts, comments.
    """
    post_tally = _term_tallies(flagged_posts, "post_matches", "posts")
    comment_tally = _term_tallies(flagged_comments, "comment_matches", "comments")
    zero = F.lit(0).cast("bigint")
    return (
        watch_terms.select("position", "term")
        .join(post_tally, "term", "left")
        .join(comment_tally, "term", "left")
        .select(
            "position",
            "term",
            F.coalesce("post_matches", zero).alias("post_matches"),
            F.coalesce("comment_matches", zero).alias("comment_matches"),
            F.coalesce("posts", zero).alias("posts"),
            F.coalesce("comments", zero).alias("comments"),
        )
    )


def flagged_by_forum(
    posts: DataFrame, comments: DataFrame, terms: Sequence[str], turkish: bool = False
) -> DataFrame:
    """Per forum and record kind: rows, flagged rows and their share."""
    tagged = posts.select(
        "subreddit", F.lit("posts").alias("kind"), post_is_flagged(terms, turkish).alias("hit")
    ).unionByName(
        comments.select(
            "subreddit", F.lit("comments").alias("kind"), comment_is_flagged(terms, turkish).alias("hit")
        )
    )
    return (
        tagged.where(F.col("subreddit").isNotNull())
        .groupBy("subreddit", "kind")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if("hit").alias("flagged"))
        .withColumn("share", (F.col("flagged") / F.col("records")).cast("double"))
    )


def flagged_authors(flagged_posts: DataFrame, flagged_comments: DataFrame) -> DataFrame:
    """Per author with a flagged record: flagged posts, comments, matches, first time.

    The marker "None" counts as one author; a null author is left out.
    """
    rows = flagged_posts.select(
        "author", F.lit(True).alias("is_post"), "detected_keywords", "created_utc"
    ).unionByName(
        flagged_comments.select("author", F.lit(False).alias("is_post"), "detected_keywords", "created_utc")
    )
    return (
        rows.where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(
            F.count_if("is_post").alias("flagged_posts"),
            F.count_if(~F.col("is_post")).alias("flagged_comments"),
            F.sum(F.size("detected_keywords")).cast("bigint").alias("matches"),
            F.min("created_utc").alias("first_flagged_utc"),
        )
    )
