"""Reports, backfills and published messages against plain Python versions.

The Python side starts from rows that other tests already compare with reference SQL:
decoded messages, normalised records, flagged records and reply edges.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import pytest

from threadlens.operators import activity, graph, sentiment
from threadlens.plans import batch, streams
from threadlens.plans.settings import BACKFILL
from threadlens.sources.tables import read_lexicon, read_table

DAY = 86_400


@pytest.fixture(params=["sf0.001", "odd"], scope="module")
def data_dir(data_root, request):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def ranks_and_communities(spark, data_dir):
    """Both results on the network of a sample, worked out once."""
    return batch.pagerank(spark, data_dir), batch.communities(spark, data_dir)


def table(frame):
    """Rows as a multiset; sums of doubles may differ in their last digits."""
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in frame.collect())


def utc_day(seconds):
    return dt.date(1970, 1, 1) + dt.timedelta(days=seconds // DAY)


def test_messages_hold_their_records(spark, data_dir):
    for messages, records, key in [
        (batch.publish_records(spark, data_dir), batch.normalize_posts(spark, data_dir), lambda r: r["id"]),
        (batch.publish_edges(spark, data_dir), batch.reply_edges(spark, data_dir), lambda r: f"{r['src']}|{r['dst']}|{r['ts']}"),
    ]:
        found = [(m.key, json.loads(m.value)) for m in messages.collect()]
        assert all(list(value) == records.columns for _, value in found)
        assert all(k == key(value) for k, value in found if None not in value.values())
        assert Counter(tuple(value.values()) for _, value in found) == table(records)


def chosen_posts(spark, data_dir, first, last):
    rows = batch.normalize_posts(spark, data_dir).collect()
    return [r for r in rows if r.subreddit in BACKFILL.forums and r.created_utc is not None and first <= r.created_utc <= last]


def test_backfills_and_live_posts(spark, data_dir):
    recent = chosen_posts(spark, data_dir, BACKFILL.cutoff, BACKFILL.as_of)
    live = chosen_posts(spark, data_dir, BACKFILL.as_of + 1, math.inf)
    assert len(recent) <= BACKFILL.max_posts
    assert table(batch.post_backfill(spark, data_dir)) == Counter(map(tuple, recent))
    assert table(streams.live_posts(spark, data_dir)) == Counter(map(tuple, live))
    assert table(batch.union_history_live(spark, data_dir)) == Counter(map(tuple, recent + live))

    ids = {r.id for r in recent}
    comments = Counter()
    for c in batch.flatten_threads(spark, data_dir).collect():
        if c.post_id in ids and c.created_utc is not None and math.isfinite(c.created_utc) and BACKFILL.cutoff <= int(c.created_utc) <= BACKFILL.as_of:
            comments[c.id, c.parent_id, c.post_id, "None" if c.author is None else c.author, int(c.created_utc), c.body, c.score, c.subreddit] += 1
    assert table(batch.comment_backfill(spark, data_dir)) == comments

    def readable(text):
        try:
            found = json.loads(text)
        except (TypeError, ValueError):
            return False
        return isinstance(found, list) and all(isinstance(c, dict) for c in found)

    times = [r.created_utc for r in read_table(spark, data_dir, "raw_posts").select("created_utc").collect()]
    threads = [r.replies for r in read_table(spark, data_dir, "raw_threads").select("replies").collect()]
    summary = {r.kind: tuple(r)[1:] for r in batch.backfill_summary(spark, data_dir).collect()}
    for kind, made, rejected in [
        ("posts", [r.created_utc for r in recent], sum(t is None or not math.isfinite(t) for t in times)),
        ("comments", [c[4] for c in comments.elements()], sum(not readable(t) for t in threads)),
    ]:
        assert summary[kind] == (len(made), rejected, min(made, default=None), max(made, default=None))


def test_newest_posts_fill_a_short_backfill(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    settings = type(BACKFILL)(max_posts=7)
    recent = chosen_posts(spark, data_dir, BACKFILL.cutoff, BACKFILL.as_of)
    newest = sorted(recent, key=lambda r: (-r.created_utc, r.id))[:7]
    assert len(recent) > 7 and table(batch.post_backfill(spark, data_dir, settings)) == Counter(map(tuple, newest))


def test_live_comments(spark, data_dir):
    rows = batch.normalize_comments(spark, data_dir).collect()
    live = [r for r in rows if r.subreddit in BACKFILL.forums and r.created_utc is not None and r.created_utc > BACKFILL.as_of]
    assert table(streams.live_comments(spark, data_dir)) == Counter(map(tuple, live))


def test_flagged_authors(spark, data_dir):
    posts, comments = batch.flag_posts(spark, data_dir).collect(), batch.flag_comments(spark, data_dir).collect()
    expected = Counter()
    for author in {r.author for r in posts + comments} - {None}:
        own = [[r for r in rows if r.author == author] for rows in (posts, comments)]
        both = own[0] + own[1]
        first = min((r.created_utc for r in both if r.created_utc is not None), default=None)
        expected[author, len(own[0]), len(own[1]), sum(len(r.detected_keywords) for r in both), first] += 1
    assert table(batch.flagged_authors(spark, data_dir)) == expected


def test_late_arrivals(spark, data_dir):
    delays = defaultdict(list)
    for name, decode, time in [
        ("post_messages", batch.messages.decode_posts, "created_utc"),
        ("comment_messages", batch.messages.decode_comments, "created_utc"),
        ("interaction_messages", batch.messages.decode_interactions, "ts"),
    ]:
        for r in decode(read_table(spark, data_dir, name).selectExpr("*", "unix_micros(timestamp) div 1000000 as sent"), ("topic", "sent")).collect():
            delays[r.topic, utc_day(r.sent)].append(None if r[time] is None else r.sent - r[time])
    expected = Counter()
    for (topic, day), found in delays.items():
        timed = [d for d in found if d is not None]
        expected[topic, day, len(found), len(timed), sum(d > DAY for d in timed), max(timed, default=None)] += 1
    assert table(batch.late_arrivals(spark, data_dir)) == expected


def tone(groups, labels):
    """Per group of scored comments: its size, mean score and the count of each of ``labels``."""
    return Counter(
        (key, len(rows), round(math.fsum(r.sentiment_score for r in rows) / len(rows), 9), *(sum(r.sentiment == label for r in rows) for label in labels))
        for key, rows in groups.items()
    )


def test_sentiment_by_day_author_and_community(spark, data_dir, ranks_and_communities):
    members = ranks_and_communities[1]
    community = dict(members.collect())
    days, authors, groups = defaultdict(list), defaultdict(list), defaultdict(list)
    scores = batch.sentiment_scores(spark, data_dir)
    for r in scores.collect():
        if r.created_utc is not None:
            days[utc_day(r.created_utc)].append(r)
        if r.author is not None:
            authors[r.author].append(r)
        if r.author in community:
            groups[community[r.author]].append(r)
    assert table(batch.sentiment_trend(spark, data_dir)) == tone(days, ["positive", "neutral", "negative"])
    assert table(batch.user_sentiment(spark, data_dir)) == tone(authors, ["positive", "negative"])
    assert table(sentiment.community_sentiment(scores, members)) == tone(groups, ["positive", "negative"])


def test_reports_on_communities(spark, data_dir, ranks_and_communities):
    members = ranks_and_communities[1]
    community = dict(members.collect())
    network = batch.interaction_graph(spark, data_dir)
    sizes, inside, across = Counter(community.values()), Counter(), Counter()
    for r in network.collect():
        ends = {community[r.src], community[r.dst]}
        for end in ends:
            (inside if len(ends) == 1 else across)[end] += r.weight
    assert table(graph.community_sizes(members, network)) == Counter((c, n, inside[c], across[c]) for c, n in sizes.items())

    decoded = batch.decode_comment_messages(spark, data_dir)
    comments, flagged = (
        Counter(community[r.author] for r in rows.collect() if r.author in community)
        for rows in (decoded, batch.flag_comments(spark, data_dir))
    )
    expected = Counter((c, n, flagged[c], round(flagged[c] / n, 9)) for c, n in comments.items())
    assert table(activity.community_flag_share(decoded, members, read_lexicon(spark, data_dir))) == expected


def test_user_metrics_and_top_influencers(ranks_and_communities):
    ranks, community = (dict(frame.collect()) for frame in ranks_and_communities)
    metrics = graph.user_metrics(*ranks_and_communities)
    rows = metrics.collect()
    assert metrics.columns == ["id", "pagerank", "community"]
    assert sorted(map(tuple, rows)) == sorted((name, rank, community[name]) for name, rank in ranks.items())
    best = sorted(rows, key=lambda r: (-r.pagerank, r.id))[:100]
    top = sorted(graph.top_influencers(metrics, 100).collect(), key=lambda r: r["rank"])
    assert [tuple(r) for r in top] == [(n, *r) for n, r in enumerate(best, 1)]


def test_reply_graph_and_its_heavy_targets(spark, data_dir):
    weights = Counter()
    for r in batch.reply_edges(spark, data_dir).collect():
        if r.src not in (None, "None") and r.src != r.dst:
            weights[r.src, r.dst] += r.weight
    assert table(batch.reply_graph(spark, data_dir)) == Counter((*pair, weight) for pair, weight in weights.items())

    exact = Counter(r.dst for r in batch.filter_edge_targets(spark, data_dir).collect())
    total = exact.total()
    found = {r.dst: r.edges for r in batch.heavy_reply_targets(spark, data_dir).collect()}
    assert {name for name, n in exact.items() if n >= 0.01 * total} <= set(found)
    assert all(exact[name] >= 0.005 * total and abs(n - exact[name]) <= 0.001 * total for name, n in found.items())


def test_score_quantiles(spark, data_dir):
    scores = defaultdict(list)
    for r in batch.decode_comment_messages(spark, data_dir).collect():
        if r.subreddit is not None and r.score is not None:
            scores[r.subreddit].append(r.score)
    rows = {r.subreddit: r for r in batch.score_quantiles(spark, data_dir).collect()}
    assert {name: r.n for name, r in rows.items()} == {name: len(own) for name, own in scores.items()}
    for name, own in scores.items():
        for share, value in zip((0.5, 0.9, 0.99), rows[name][2:]):
            assert value in own
            assert sum(s < value for s in own) / len(own) <= share + 0.01 and sum(s <= value for s in own) / len(own) >= share - 0.01


def test_storage_stats_count_files_and_bytes(spark, tmp_path):
    spark.range(1000).repartition(3).write.parquet(str(tmp_path / "posts"))
    sizes = [f.stat().st_size for f in (tmp_path / "posts").glob("part-*")]
    rows = batch.storage_stats(spark, "", str(tmp_path)).collect()
    assert len(rows) == 1 and rows[0][:2] == ("posts", 3)
    assert math.isclose(rows[0][2], sum(sizes) / 2**20, abs_tol=0.01)
