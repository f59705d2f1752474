"""Community, discussion and profile jobs against plain Python versions."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest

from threadlens.operators import community_lines, discussions
from threadlens.plans import analysis, batch
from threadlens.sources.tables import read_lexicon, read_table

LETTERS = re.compile(r"[^\W\d_]+")
NOBODY = (None, "", "None")


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(data_root, request):
    return os.path.join(data_root, request.param)


def scorer(spark, data_dir):
    polarity = {r.word: r.polarity for r in read_table(spark, data_dir, "polarity_words").collect()}

    def score(text):
        hits = [polarity[w] for w in LETTERS.findall(text.lower()) if w in polarity]
        return sum(hits) / len(hits) if hits else 0.0

    return score


def mean(values):
    return pytest.approx(sum(values) / len(values)) if values else None


def test_community_dialogue(spark, data_dir):
    score = scorer(spark, data_dir)
    author = {(r.kind, r.id): r.author for r in batch.parent_authors(spark, data_dir).collect()}
    community = {r.id: r.community for r in batch.communities(spark, data_dir).collect()}
    scores = defaultdict(list)
    for c in batch.dedup_comments(spark, data_dir).collect():
        to_comment = (c.parent_id or "").startswith("t1_")
        target = author.get(("comment", c.parent_id[3:]) if to_comment else ("post", c.post_id))
        if c.body is not None and target not in (*NOBODY, c.author) and c.author in community and target in community:
            scores[community[c.author], community[target]].append(score(c.body))
    found = {(r.from_community, r.to_community): r for r in analysis.community_dialogue(spark, data_dir).collect()}
    assert set(found) == set(scores) and scores
    for pair, values in scores.items():
        row = found[pair]
        signs = [sum(v > 0 for v in values), sum(v == 0 for v in values), sum(v < 0 for v in values)]
        assert [row.replies, row.positive, row.neutral, row.negative] == [len(values), *signs]
        assert row.mean_score == mean(values)


def home_before(records, author, at):
    forums = Counter(s for a, s, t in records if a == author and s is not None and t is not None and t < at)
    return min(forums, key=lambda s: (-forums[s], s)) if forums else None


def test_raided_posts(spark, data_dir):
    score = scorer(spark, data_dir)
    posts, comments = batch.dedup_posts(spark, data_dir).collect(), batch.dedup_comments(spark, data_dir).collect()
    records = [(r.author, r.subreddit, r.created_utc) for r in posts + comments]
    under = defaultdict(lambda: defaultdict(list))
    for c in comments:
        if c.author not in NOBODY:
            under[c.post_id][c.author].extend([score(c.body)] if c.body is not None else [])
    expected = {}
    for p in posts:
        if p.created_utc is None or p.subreddit is None or p.id not in under:
            continue
        groups = defaultdict(list)
        for author, scores in under[p.id].items():
            home = home_before(records, author, p.created_utc)
            groups[home and home == p.subreddit].append(scores)
        pooled = {g: [s for scores in lists for s in scores] for g, lists in groups.items()}
        counts = [len(groups[True]), len(groups[False]), len(groups[None])]
        expected[p.id] = (p.subreddit, *counts, mean(pooled.get(True)), mean(pooled.get(False)))
    found = analysis.raided_posts(spark, data_dir).collect()
    assert len(found) == len(expected) > 0
    assert {r.id: tuple(r)[1:] for r in found} == expected


def test_home_forums_follow_counts_across_and_within_days(spark):
    day = 86_400
    records = [("ann", "b", 10), ("ann", "a", 20), ("ann", "a", 20), ("ann", "b", day + 5), ("ann", "b", 3 * day), ("ann", None, 1), ("bob", "c", None), ("ann", "c", -5)]
    asked = [(a, t) for a in ("ann", "bob", "cy") for t in (-9, -5, -4, 10, 11, 20, 21, day, day + 5, day + 6, 2 * day, 3 * day, 3 * day + 1, 9 * day)]
    found = discussions.home_forums(
        spark.createDataFrame(records, "author string, subreddit string, created_utc long"),
        spark.createDataFrame(asked + asked[:3], "author string, at long"),
    ).collect()
    assert len(found) == len(asked)
    assert {(r.author, r.at): r.home for r in found} == {(a, t): home_before(records, a, t) for a, t in asked}


def brute_evolution(rows):
    weeks, seen, lines, out = defaultdict(lambda: defaultdict(set)), set(), {}, {}
    for week, user, community in rows:
        weeks[week][community].add(user)
    for week in sorted(weeks):
        last = week - dt.timedelta(7)
        now, before = weeks[week], weeks.get(last, {})

        def best(members, others):
            shared = [(-len(members & them), label) for label, them in others.items() if members & them]
            return min(shared)[1] if shared else None

        for label, members in now.items():
            previous = best(members, before)
            if previous is not None and best(before[previous], now) != label:
                previous = None
            shared = len(members & before[previous]) if previous is not None else 0
            lines[week, label] = lines[last, previous] if previous is not None else (week, label)
            out[week, label] = (len(members), len(members - seen), previous, shared, *lines[week, label])
        seen |= set().union(*now.values())
    return out


def test_community_evolution_of_a_long_line(spark):
    monday = dt.date(2024, 1, 1)
    rows = []
    for week in range(11):  # a core that goes on under changing labels, and a rest that splits off
        start = monday + dt.timedelta(7 * week)
        if week != 7:
            rows += [(start, user, f"core{week % 3}") for user in "abcd"[week % 2 :]]
        rows += [(start, f"u{week // 2}{i}", f"side{i % (1 + week % 2)}") for i in range(4)]
    found = community_lines.community_evolution(spark.createDataFrame(rows, "week_start date, id string, community string")).collect()
    expected = brute_evolution(rows)
    assert {(r.week_start, r.community): tuple(r)[2:] for r in found} == expected and len(found) == len(expected)
    assert expected[monday + dt.timedelta(42), "core0"][4:] == (monday, "core0")


def test_community_evolution(spark, data_dir):
    weekly = {(r.week_start, r.id) for r in batch.weekly_pagerank(spark, data_dir).collect() if r.week_start}
    found = analysis.community_evolution(spark, data_dir).collect()
    members, newcomers = Counter(), Counter()
    for r in found:
        members[r.week_start] += r.members
        newcomers[r.week_start] += r.newcomers
    assert members == Counter(week for week, _ in weekly)
    debuts = {}
    for week, user in sorted(weekly):
        debuts.setdefault(user, week)
    assert +newcomers == Counter(debuts.values())
    lines = Counter((r.week_start, r.origin_week, r.origin) for r in found)
    assert set(lines.values()) <= {1}


def test_forum_analysis_app(spark, data_dir, tmp_path):
    score, terms = scorer(spark, data_dir), read_lexicon(spark, data_dir)
    texts = defaultdict(list)
    for p in batch.dedup_posts(spark, data_dir).collect():
        texts[p.author].append(" ".join(t for t in (p.title, p.selftext) if t is not None))
    for c in batch.dedup_comments(spark, data_dir).collect():
        texts[c.author].append(c.body)
    metrics = {r.id: (pytest.approx(r.pagerank), r.community) for r in batch.user_metrics(spark, data_dir).collect()}
    expected = {}
    for user in (set(texts) | set(metrics)) - set(NOBODY):
        known = [t for t in texts.get(user, []) if t is not None]
        flagged = [t for t in known if any(term in t.lower() for term in terms)]
        tone = mean([score(t) for t in known]), mean([score(t) for t in flagged])
        expected[user] = (*metrics.get(user, (None, None)), len(texts.get(user, [])), len(flagged), *tone)
    found = analysis.forum_analysis_app(spark, data_dir, str(tmp_path)).collect()
    assert {r.user: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
    trend = spark.read.parquet(f"{tmp_path}/term_sentiment")
    same = batch.term_sentiment(spark, data_dir)
    keys = ["week_start", "term", "records", "positive", "neutral", "negative"]
    assert sorted(trend.select(keys).collect()) == sorted(same.select(keys).collect())
    assert spark.read.parquet(f"{tmp_path}/flagged").count() == sum(r.flagged for r in found) + sum(
        t is not None and any(term in t.lower() for term in terms) for name in NOBODY for t in texts.get(name, [])
    )
