"""Keyword flagging against a plain Python scan, on built rows and on a sample."""

from __future__ import annotations

import os

from threadlens.operators import keywords
from threadlens.plans import batch
from threadlens.sources.tables import read_lexicon


def scan(text: str, terms: list[str]) -> list[str]:
    """Leftmost match, first-listed term at a position, continue after it."""
    found, i = [], 0
    while i < len(text):
        for term in terms:
            if text.startswith(term, i):
                found.append(term)
                i += len(term)
                break
        else:
            i += 1
    return found


def java_lower(text: str) -> str:
    # Python's str.lower maps dotted capital I to "i" plus U+0307, as Java's default does.
    return text.lower()


COMMENT_SCHEMA = "id string, parent_id string, post_id string, author string, created_utc long, body string, score int, subreddit string"


def test_order_and_overlap_rules(spark):
    terms = ["lumorik", "lumor", "ndar", "öndar", "iravel"]
    rows = [
        ("1", None, "p", "a", 0, "LUMORIK and lumor and lumorik", 1, "s"),
        ("2", None, "p", "a", 0, "öndar", 1, "s"),
        ("3", None, "p", "a", 0, "İRAVEL is not matched, IRAVEL is", 1, "s"),
        ("4", None, "p", "a", None, "nothing here", 1, "s"),
        ("5", None, "p", "a", 0, None, 1, "s"),
        ("6", None, "p", "a", 0, "lumorikndar", 1, "s"),
        ("6", None, "p", "a", 0, "lumorikndar", 1, "s"),
    ]
    frame = spark.createDataFrame(rows, COMMENT_SCHEMA)
    got = sorted((r.id, list(r.detected_keywords)) for r in keywords.flag_comments(frame, terms).collect())
    want = sorted(
        (r[0], scan(java_lower(r[5]), terms)) for r in rows if r[5] and scan(java_lower(r[5]), terms)
    )
    assert got == want
    assert ("2", ["öndar"]) in got
    assert ("3", ["iravel"]) in got
    assert got.count(("6", ["lumorik", "ndar"])) == 2


def test_flag_posts_matches_scan_on_sample(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    terms = read_lexicon(spark, data_dir)
    flagged = batch.flag_posts(spark, data_dir)
    for row in flagged.collect():
        assert list(row.detected_keywords) == scan(java_lower(row.text), terms)
    posts = batch.decode_post_messages(spark, data_dir).collect()
    expected = sum(
        1 for p in posts if scan(java_lower(" ".join(x for x in (p.title, p.selftext) if x is not None)), terms)
    )
    assert flagged.count() == expected


def test_keyword_counts_add_up(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    counts = {r.term: r for r in batch.keyword_counts(spark, data_dir).collect()}
    posts = batch.flag_posts(spark, data_dir).collect()
    comments = batch.flag_comments(spark, data_dir).collect()
    for term, row in counts.items():
        assert row.post_matches == sum(list(p.detected_keywords).count(term) for p in posts)
        assert row.comments == sum(1 for c in comments if term in c.detected_keywords)
    assert len(counts) == len(read_lexicon(spark, data_dir))
