"""How watched terms are used: who passes them on, in what tone, among whom, beside which words.

The inputs are flagged posts and comments as ``operators.keywords`` gives them, with their
``detected_keywords``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import contains_any, fold_case, letter_tokens, lexicon_pattern
from threadlens.functions.time import utc_week_start
from threadlens.operators.edges import is_real_name
from threadlens.operators.keywords import post_text
from threadlens.session import cut_lineage


def term_uses(flagged_posts: DataFrame, flagged_comments: DataFrame) -> DataFrame:
    """``term, user, first_utc``: when each user first used each term; null if never at a known time."""
    columns = ["author", "created_utc", "detected_keywords"]
    flagged = flagged_posts.select(*columns).unionByName(flagged_comments.select(*columns)).where("author is not null")
    uses = flagged.select(F.explode(F.array_distinct("detected_keywords")).alias("term"), F.col("author").alias("user"), "created_utc")
    return uses.groupBy("term", "user").agg(F.min("created_utc").alias("first_utc"))


def term_diffusion(uses: DataFrame, edges: DataFrame) -> DataFrame:
    """Who first used a term after replying to someone who already had.

    ``uses`` is :func:`term_uses`, ``edges`` reply edges. One row per term, adopter and source
    where the adopter replied to the source after the source's first use and no later than the
    adopter's own. Columns: term, adopter, source, source_first_utc, first_reply_utc,
    adopter_first_utc.

    Each user's first uses travel as one list, at most as long as the lexicon. They are
    written first, so that adaptive execution can split the replies to a very popular user.
    """
    first = F.collect_list(F.struct("term", "first_utc")).alias("uses")
    users = cut_lineage(uses.where(is_real_name(F.col("user")) & F.col("first_utc").isNotNull()).groupBy("user").agg(first))
    replies = edges.select(F.col("src").alias("adopter"), F.col("dst").alias("source"), "ts").where("ts is not null").distinct()
    adopters = users.select(F.col("user").alias("adopter"), F.col("uses").alias("adopted"))
    sources = users.select(F.col("user").alias("source"), F.col("uses").alias("known"))
    both = replies.join(adopters, "adopter").where(F.exists("adopted", lambda use: use["first_utc"] >= F.col("ts"))).join(sources, "source")
    adopted = both.select("adopter", "source", "ts", "known", F.explode("adopted").alias("own")).where("own.first_utc >= ts")
    heard = adopted.withColumn("heard", F.filter("known", lambda use: (use["term"] == F.col("own.term")) & (use["first_utc"] < F.col("ts"))))
    return (
        heard.where(F.size("heard") > 0)
        .groupBy(F.col("own.term").alias("term"), "adopter", "source")
        .agg(
            F.min(F.col("heard")[0]["first_utc"]).alias("source_first_utc"),
            F.min("ts").alias("first_reply_utc"),
            F.min("own.first_utc").alias("adopter_first_utc"),
        )
    )


def lexicon_candidates(posts: DataFrame, comments: DataFrame, terms: Sequence[str]) -> DataFrame:
    """How typical each word is of flagged posts and comments, leaving out words with a watched term.

    Takes current records, one for each id. ``flagged_records`` and ``other_records`` count the
    records that hold the word; ``log_odds`` compares its odds among flagged and other records
    (half a record added to every count), and ``z`` divides that by its standard error: the
    higher, the more typical. Every word is kept, however rare.
    """
    pattern = lexicon_pattern(terms)
    texts = posts.select(post_text().alias("text")).unionByName(comments.select(F.col("body").alias("text"))).where("text is not null")
    folded = fold_case(F.col("text"))
    # The empty word stands for the record itself, so one pass counts the words and the records.
    words = F.array_append(F.array_distinct(letter_tokens(folded)), F.lit(""))
    # Both are columns of the record before its words become rows; else every word would search the whole text again.
    records = texts.select(contains_any(folded, pattern).alias("flagged"), words.alias("words"))
    counts = records.select("flagged", F.explode("words").alias("word")).groupBy("word")
    counts = cut_lineage(counts.agg(F.count_if("flagged").alias("flagged_records"), F.count_if(~F.col("flagged")).alias("other_records")))
    _, flagged, others = counts.where("word = ''").first() or ("", 0, 0)

    p, r = F.col("flagged_records") + 0.5, F.col("other_records") + 0.5
    q, s = F.lit(flagged + 1.0) - p, F.lit(others + 1.0) - r
    log_odds = F.log(p * s / (q * r))
    error = F.sqrt(1 / p + 1 / q + 1 / r + 1 / s)
    unwatched = counts.where((F.col("word") != "") & ~contains_any(F.col("word"), pattern))
    return unwatched.select("*", log_odds.alias("log_odds"), (log_odds / error).alias("z"))


def term_sentiment(flagged: DataFrame) -> DataFrame:
    """Per UTC week and term: flagged records, their mean score and the count of each label.

    ``flagged`` has ``created_utc, detected_keywords, sentiment_score, sentiment``; a record
    counts once for each of its terms.
    """
    uses = flagged.where("created_utc is not null").withColumn("term", F.explode(F.array_distinct("detected_keywords")))
    labels: list[Column] = [F.count_if(F.col("sentiment") == label).alias(label) for label in ("positive", "neutral", "negative")]
    return uses.groupBy(utc_week_start(F.col("created_utc")).alias("week_start"), "term").agg(
        F.count("*").alias("records"), F.avg("sentiment_score").alias("mean_score"), *labels
    )


def term_echo(uses: DataFrame, graph: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """Whether the users of each term reply to each other more than chance would have it.

    ``graph`` has ``src, dst, weight``. ``sent`` and ``received`` sum the weights of the edges
    from and to the term's users, ``within`` those between them. ``expected`` is what would fall
    within if replies ignored the term, and ``ratio`` compares the two: above 1 is an echo.
    """
    graph = cut_lineage(graph.select("src", "dst", "weight"))
    uses = cut_lineage(uses.select("term", "user"))
    ends = graph.select(F.col("src").alias("user"), F.col("weight").alias("sent"), F.lit(0).cast("long").alias("received"))
    ends = ends.unionByName(graph.select(F.col("dst").alias("user"), F.lit(0).cast("long").alias("sent"), F.col("weight").alias("received")))
    ends = ends.groupBy("user").agg(F.sum("sent").alias("sent"), F.sum("received").alias("received"))
    totals = uses.join(ends, "user").groupBy("term").agg(F.count("*").alias("users"), F.sum("sent").alias("sent"), F.sum("received").alias("received"))
    sources = uses.groupBy(F.col("user").alias("src")).agg(F.collect_list("term").alias("used"))
    targets = sources.select(F.col("src").alias("dst"), F.col("used").alias("heard"))
    inner = graph.join(sources, "src").join(targets, "dst").select("weight", F.explode(F.array_intersect("used", "heard")).alias("term"))
    inner = inner.groupBy("term").agg(F.sum("weight").alias("within"))
    weight = graph.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    expected = F.when(F.lit(weight == 0), F.lit(0.0)).otherwise(F.col("sent") * F.col("received").cast("double") / F.lit(float(weight or 1)))
    joined = watch_terms.select("position", "term").join(totals, "term", "left").join(inner, "term", "left")
    return (
        joined.fillna(0, ["users", "sent", "received", "within"])
        .withColumn("expected", expected)
        .select("position", "term", "users", "sent", "received", "within", "expected", F.when(F.col("expected") != 0, F.col("within") / F.col("expected")).alias("ratio"))
    )
