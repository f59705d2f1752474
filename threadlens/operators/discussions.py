"""Who talks with whom: replies between communities, and posts that draw in outsiders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.time import SECONDS_PER_DAY
from threadlens.operators.edges import is_real_name, with_parent_author
from threadlens.operators.sentiment import LABELS, with_sentiment
from threadlens.session import cut_lineage


def community_dialogue(comments: DataFrame, parents: DataFrame, labels: DataFrame, polarity_words: DataFrame) -> DataFrame:
    """Replies from each community to each other one and within it, with their tone.

    ``comments`` holds one row per id, ``parents`` is ``edges.parent_authors`` and ``labels``
    gives the community of each user. Self-replies and users without a community don't count.
    Columns: from_community, to_community, replies, mean_score, positive, neutral, negative.

    Bodies are scored before anything moves, and replies are summed per pair of users before
    communities are looked up.
    """
    scored = with_sentiment(comments.where("body is not null"), F.col("body"), polarity_words).drop("body")
    counts = [F.count("*").alias("replies"), F.sum("sentiment_score").alias("total")]
    counts += [F.count_if(F.col("sentiment") == label).alias(label) for label in LABELS]
    pairs = with_parent_author(scored, parents).where("author <> parent_author").groupBy("author", "parent_author").agg(*counts)
    labels = cut_lineage(labels.select("id", "community"))
    senders = labels.toDF("author", "from_community")
    targets = labels.toDF("parent_author", "to_community")
    summed = ["replies", "total", *LABELS]
    between = pairs.join(senders, "author").join(targets, "parent_author").groupBy("from_community", "to_community")
    return between.agg(*[F.sum(name).alias(name) for name in summed]).select(
        "from_community", "to_community", "replies", (F.col("total") / F.col("replies")).alias("mean_score"), *LABELS
    )


def home_forums(records: DataFrame, asked: DataFrame) -> DataFrame:
    """The forum in which each user had written most before a given time.

    ``records`` has ``author, subreddit, created_utc``, ``asked`` has ``author, at``. Returns
    each distinct ``author, at`` of ``asked`` with ``home``: null if the user had written
    nothing; ties go to the smallest name.

    A user's count in a forum never falls, so the home at a time is the highest count that any
    forum reached before it. Counts are carried from day to day and then followed within each
    day, so the records of a very busy user spread over as many tasks as there are days.
    """

    def day(seconds: str) -> Column:
        return F.floor(F.col(seconds) / SECONDS_PER_DAY).alias("day")

    def reached(count: Column) -> Column:
        return F.struct((-count).alias("fewer"), F.col("subreddit").alias("home"))

    known = records.where("author is not null and subreddit is not null and created_utc is not null")
    moments = cut_lineage(known.groupBy("author", "subreddit", "created_utc", day("created_utc")).agg(F.count("*").alias("n")))
    asked = cut_lineage(asked.select("author", "at", day("at")).distinct())

    def earlier(*keys: str, by: str):
        return Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)

    # Per user and day: counts at the day's start, and the best forum of all days before.
    days = moments.groupBy("author", "subreddit", "day").agg(F.sum("n").alias("n"))
    days = days.withColumn("before", F.coalesce(F.sum("n").over(earlier("author", "subreddit", by="day")), F.lit(0)))
    best = days.select("author", "day", reached(F.col("before") + F.col("n")).alias("best"))
    best = best.unionByName(asked.select("author", "day"), allowMissingColumns=True).groupBy("author", "day").agg(F.min("best").alias("best"))
    best = best.select("author", "day", F.min("best").over(earlier("author", by="day")).alias("start"))

    # Within a day: each second's counts, and the best forum of all seconds before.
    so_far = Window.partitionBy("author", "day", "subreddit").orderBy("created_utc").rowsBetween(Window.unboundedPreceding, 0)
    within = moments.join(days.drop("n"), ["author", "subreddit", "day"])
    within = within.select("author", "day", F.col("created_utc").alias("at"), reached(F.col("before") + F.sum("n").over(so_far)).alias("best"))
    within = within.unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    within = within.groupBy("author", "day", "at").agg(F.min("best").alias("best"), F.first("asked", ignorenulls=True).alias("asked"))
    within = within.withColumn("today", F.min("best").over(earlier("author", "day", by="at"))).where("asked")
    return within.join(best, ["author", "day"]).select("author", "at", F.least("start", "today")["home"].alias("home"))


def raided_posts(posts: DataFrame, comments: DataFrame, polarity_words: DataFrame) -> DataFrame:
    """Per post: how many of its commenters were regulars of the forum, outsiders or newcomers.

    Takes current records, one for each id. A commenter's home is the forum in which they had
    written most before the post was made: the post's own makes a regular, another one an
    outsider, none a newcomer. ``regular_score`` and ``outsider_score`` average the sentiment
    of what each group wrote under the post; null if nothing. Posts without a time, a forum or
    commenters give no row.
    """
    scored = with_sentiment(comments, F.col("body"), polarity_words).where(is_real_name(F.col("author")))
    score = F.when(F.col("body").isNotNull(), F.col("sentiment_score")).alias("score")
    comments = cut_lineage(scored.select("post_id", "author", "subreddit", "created_utc", score))
    placed = cut_lineage(posts.select("id", "author", "subreddit", "created_utc"))

    commenters = comments.groupBy(F.col("post_id").alias("id"), "author").agg(F.count("score").alias("scored"), F.sum("score").alias("total"))
    made = placed.where("created_utc is not null and subreddit is not null").select("id", "subreddit", F.col("created_utc").alias("at"))
    visits = cut_lineage(commenters.join(made, "id"))
    columns = ["author", "subreddit", "created_utc"]
    written = placed.where(is_real_name(F.col("author"))).select(columns).unionByName(comments.select(columns))
    visits = visits.join(home_forums(written, visits.select("author", "at")), ["author", "at"])

    regular, outsider = F.col("home") == F.col("subreddit"), F.col("home") != F.col("subreddit")

    def mean(group: Column) -> Column:
        return F.try_divide(F.sum(F.when(group, F.col("total"))), F.sum(F.when(group, F.col("scored"))))

    return visits.groupBy("id", "subreddit").agg(
        F.count_if(regular).alias("regulars"),
        F.count_if(outsider).alias("outsiders"),
        F.count_if(F.col("home").isNull()).alias("newcomers"),
        mean(regular).alias("regular_score"),
        mean(outsider).alias("outsider_score"),
    )
