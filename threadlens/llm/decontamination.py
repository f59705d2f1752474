r"""Finding benchmark passages in training documents through a positional inverted index.

A benchmark item is cut into windows of consecutive words. For each window the terms that
are rarest in the training documents stand for it: only their postings (term, document,
position) are stored. A posting, less the term's offset in the window, says where the
window would start; a start on which all of these terms agree is a candidate, and its words
are then compared one by one. Where words differ, or most of the rare terms imply starts a
few words apart, as words were put in, left out or replaced, the passage is a near match.

All work is done by Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.llm.work_tables import attach, small, stored
from threadlens.sources.tables import read_table

#: Words in a window; a shorter item is one window.
WINDOW = 10
#: Terms that stand for a window.
RAREST = 3
#: Words by which the starts that rare terms imply may differ in a near match.
SLACK = 3
#: Everything but ASCII digits and letters and non-ASCII characters parts words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def cut_windows(benchmark: DataFrame) -> DataFrame:
    """``item, window, length, phrase, terms``: all different windows of each item.

    ``phrase`` is the window's text with single spaces. Terms are folded further than the
    phrase (``É`` to ``é``), which finds more candidates and costs no match.
    """
    split = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words(ascii_lower(F.col("text"))).alias("words"))
    last = F.greatest(F.size("words") - WINDOW, F.lit(0))
    cut = split.where(F.size("words") > 0).select("item", F.explode(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, WINDOW))).alias("words"))
    phrase = F.array_join("words", " ")
    distinct = cut.select("item", phrase.alias("phrase"), "words").distinct()
    return distinct.select(
        "item", F.xxhash64("item", "phrase").alias("window"), F.size("words").alias("length"), "phrase", F.transform("words", F.lower).alias("terms")
    )


def rare_terms(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """``term, offset, window, item, length, phrase, needed``: the rarest terms of each window.

    Rarity is the number of times that all ``texts`` use the term; ties go by the term.
    """
    placed = windows.select("*", F.posexplode("terms").alias("offset", "term"))
    terms = placed.select("term").distinct()
    uses = texts.select(F.explode(words(F.col("text"))).alias("term")).select(F.lower("term").alias("term")).join(small(terms, windows.count() * WINDOW), "term")
    ranked = placed.join(uses.groupBy("term").count(), "term", "left").groupBy("window", "item", "length", "phrase")
    use = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "term", "offset")
    rarest = ranked.agg(F.slice(F.sort_array(F.collect_list(use)), 1, RAREST).alias("rarest"))
    return rarest.select("*", F.size("rarest").alias("needed"), F.explode("rarest").alias("use")).select(
        "use.term", "use.offset", "window", "item", "length", "phrase", "needed"
    )


def postings(texts: DataFrame, rare: DataFrame) -> DataFrame:
    """The positional index of the terms in ``rare``: ``term, document, position``."""
    placed = texts.select("document", F.posexplode(words(F.col("text"))).alias("position", "term"))
    placed = placed.withColumn("term", F.lower("term"))  # word by word, as a letter's lower case can depend on what follows
    terms = small(rare.select("term").distinct(), rare.count())
    return placed.join(terms, "term").select("term", "document", "position")


def likely_starts(index: DataFrame, rare: DataFrame) -> DataFrame:
    """``document, window, start, spread``: where rare terms of a window stand about as they do in it.

    Either all of them imply the same start, or more than half of them imply starts that
    differ by ``spread`` words, ``SLACK`` at most; the smallest is then given. A start is left
    out if all terms agree on another one so close to it.
    """
    terms = rare.select("term", "offset", "window", "needed")
    # Dealing out postings by document is enough for the windows, and they are far fewer than their starts.
    starts = index.repartition("document").join(small(terms), "term").select("document", "window", "needed", "offset", "position", (F.col("position") - F.col("offset")).alias("start"))
    in_order = Window.partitionBy("document", "window").orderBy("start")
    here, ahead, around = in_order.rangeBetween(0, 0), in_order.rangeBetween(0, SLACK), in_order.rangeBetween(-SLACK, SLACK)

    # Most terms stand alone, which two neighbours tell at less cost than counting.
    gaps = starts.select("*", (F.col("start") - F.lag("start").over(in_order)).alias("before"), (F.lead("start").over(in_order) - F.col("start")).alias("after"))
    close = gaps.where((F.col("needed") == 1) | (F.col("before") <= SLACK) | (F.col("after") <= SLACK))
    found = F.least(F.size(F.collect_set("offset").over(ahead)), F.size(F.collect_set("position").over(ahead)))
    counted = close.select(
        "document", "window", "start",
        (F.count("*").over(here) == F.col("needed")).alias("agreed"),
        (2 * found > F.col("needed")).alias("most"),
        (F.max("start").over(ahead) - F.col("start")).alias("spread"),
    )
    judged = counted.withColumn("agreed_near", F.max("agreed").over(around)).where("agreed or (most and not agreed_near)")
    return judged.select("document", "window", "start", F.when(F.col("agreed"), 0).otherwise(F.col("spread")).alias("spread")).distinct()


def find_candidates(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``document, found``: where each of ``texts`` (``document, text``) may hold a window."""
    windows = stored(cut_windows(benchmark), "windows")
    rare = stored(rare_terms(windows, texts), "rare-terms")
    index = stored(postings(texts, rare).distinct(), "postings")
    starts = likely_starts(index, rare).join(small(windows.select("window", "item", "length", "phrase")), "window")
    return stored(starts.groupBy("document").agg(F.collect_list(F.struct("start", "spread", "length", "phrase", "item")).alias("found")), "candidates")


def is_exact(candidate: Column, text_words: Column) -> Column:
    """Whether a text has the words of a candidate's window just where it says."""
    there = F.slice(text_words, F.greatest(candidate["start"], F.lit(0)) + 1, candidate["length"])
    return (candidate["start"] >= 0) & (ascii_lower(F.array_join(there, " ")) == candidate["phrase"])


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each row of ``documents``, what it holds of ``benchmark`` (``item_id, text``).

    Returns ``doc_id``; ``n_words``; ``hits``, the exact matches as ``start, length, item``
    in words; ``near``, the near matches in the same form. Texts without words, null ones too,
    hold nothing; so do items. Repeated items count once,
    repeated documents are reported each, and an empty benchmark finds nothing.
    """
    # Documents that share a hash share candidates, which are compared word by word anyway.
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("document"))
    texts = attach(texts, find_candidates(texts, benchmark), "document").withColumn("words", words("text"))

    def checked(candidate: Column) -> Column:
        start = F.greatest(candidate["start"], F.lit(0))
        end = F.least(candidate["start"] + candidate["length"] + candidate["spread"], F.size("words"))
        return F.struct(is_exact(candidate, F.col("words")).alias("exact"), start.alias("start"), (end - start).alias("length"), candidate["item"].alias("item"))

    def places(exact: bool) -> Column:
        chosen = F.filter("checked", lambda c: c["exact"] == exact)
        return F.coalesce(F.transform(chosen, lambda c: F.struct(c["start"], c["length"], c["item"])), F.array())

    return texts.select("doc_id", F.size("words").cast("long").alias("n_words"), F.transform("found", checked).alias("checked")).select(
        "doc_id", "n_words", places(True).alias("hits"), F.array_sort(F.array_distinct(places(False))).alias("near")
    )


def summarise(passages: DataFrame) -> DataFrame:
    """Hit words and items of each document, from the result of :func:`find_passages`.

    ``n_near_items`` counts the items with near matches only; ``near`` lists all near matches.
    """
    places = F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1)))
    items = F.sort_array(F.array_distinct("hits.item"))
    hit = F.size(F.array_distinct(places)).cast("long")
    return passages.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.size(F.array_except("near.item", "hits.item")).cast("long").alias("n_near_items"),
        "near",
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no window of ``benchmark``, with all their columns."""
    texts = documents.select(F.struct(*documents.columns).alias("row"), F.xxhash64("doc_id", "text").alias("document"))
    candidates = find_candidates(texts.select("document", "row.text"), benchmark)
    held = F.exists("found", lambda c: is_exact(c, words(F.col("row.text"))))
    return attach(texts, candidates, "document").where(~F.coalesce(held, F.lit(False))).select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all ``documents`` hold of the ``benchmark`` of a data folder."""
    return summarise(find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")))
