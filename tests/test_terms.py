"""Reports on watched terms and caller-supplied models against plain Python versions."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from threadlens.operators import terms, text_labels
from threadlens.plans import batch
from threadlens.sources.tables import read_lexicon, read_table

LETTERS = re.compile(r"[^\W\d_]+")


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(data_root, request):
    return os.path.join(data_root, request.param)


def flagged_rows(spark, data_dir):
    return batch.flag_posts(spark, data_dir).collect() + batch.flag_comments(spark, data_dir).collect()


def test_term_diffusion(spark, data_dir):
    first = defaultdict(dict)
    for row in flagged_rows(spark, data_dir):
        for term in set(row.detected_keywords):
            if row.author not in (None, "", "None") and row.created_utc is not None:
                first[row.author][term] = min(row.created_utc, first[row.author].get(term, row.created_utc))
    expected = {}
    for edge in batch.reply_edges(spark, data_dir).collect():
        for term, own in first.get(edge.src, {}).items():
            source = first.get(edge.dst, {}).get(term)
            if edge.ts is not None and source is not None and source < edge.ts <= own:
                key = (term, edge.src, edge.dst)
                expected[key] = (source, min(edge.ts, expected.get(key, (0, edge.ts))[1]), own)
    found = batch.term_diffusion(spark, data_dir).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected and len(found) == len(expected)


def test_lexicon_candidates(spark, data_dir):
    terms = read_lexicon(spark, data_dir)
    texts = [" ".join(t for t in (r.title, r.selftext) if t is not None) for r in batch.dedup_posts(spark, data_dir).collect()]
    texts += [r.body for r in batch.dedup_comments(spark, data_dir).collect() if r.body is not None]
    counts, records = {True: Counter(), False: Counter()}, Counter()
    for text in (t.lower() for t in texts):
        flagged = any(t in text for t in terms)
        records[flagged] += 1
        counts[flagged].update(w for w in set(LETTERS.findall(text)) if not any(t in w for t in terms))
    found = {r.word: r for r in batch.lexicon_candidates(spark, data_dir).collect()}
    assert set(found) == set(counts[True]) | set(counts[False])
    for word, row in found.items():
        a, b = counts[True][word], counts[False][word]
        assert (row.flagged_records, row.other_records) == (a, b)
        p, q, r, s = a + 0.5, records[True] - a + 0.5, b + 0.5, records[False] - b + 0.5
        odds = math.log(p * s / (q * r))
        assert row.log_odds == pytest.approx(odds) and row.z == pytest.approx(odds / math.sqrt(1 / p + 1 / q + 1 / r + 1 / s))


def test_texts_are_searched_once_and_not_for_each_word(spark, monkeypatch):
    plans = []  # the records are made up for the test
    monkeypatch.setattr(terms, "cut_lineage", lambda frame: plans.append(frame._jdf.queryExecution().optimizedPlan().toString()) or frame)
    posts = spark.createDataFrame([("a lumo b", None), ("b c", "")], "title string, selftext string")
    found = terms.lexicon_candidates(posts, spark.createDataFrame([("xlumo c",)], "body string"), ["lumo"]).collect()
    assert {r.word: (r.flagged_records, r.other_records) for r in found} == {"a": (1, 0), "b": (1, 1), "c": (1, 1)}
    above, _, below = plans[0].partition("Generate explode")
    assert "RLIKE" in below and "RLIKE" not in above


def test_term_echo(spark, data_dir):
    users = defaultdict(set)
    for row in flagged_rows(spark, data_dir):
        for term in row.detected_keywords:
            users[term].add(row.author)
    graph = batch.interaction_graph(spark, data_dir).collect()
    vertices, total = {v for e in graph for v in (e.src, e.dst)}, sum(e.weight for e in graph)
    found = batch.term_echo(spark, data_dir).collect()
    assert len(found) == read_table(spark, data_dir, "watch_terms").count()
    for row in found:
        own = users[row.term] & vertices
        sent, received = (sum(e.weight for e in graph if e[end] in own) for end in ("src", "dst"))
        within = sum(e.weight for e in graph if e.src in own and e.dst in own)
        assert (row.users, row.sent, row.received, row.within) == (len(own), sent, received, within)
        expected = sent * received / total
        assert row.expected == pytest.approx(expected) and row.ratio == (pytest.approx(within / expected) if expected else None)


def test_term_sentiment(spark, data_dir, tmp_path):
    words = {r.word: r.polarity for r in read_table(spark, data_dir, "polarity_words").collect()}
    found = batch.term_sentiment(spark, data_dir, str(tmp_path / "terms")).collect()
    flagged = spark.read.parquet(str(tmp_path / "terms" / "flagged")).collect()
    assert len({(r.kind, r.id) for r in flagged}) == len(flagged)
    records, scores = Counter(), Counter()
    for row in flagged:
        polarity = [words.get(w, 0) for w in LETTERS.findall(row.text.lower())]
        hits = sum(map(abs, polarity))
        assert row.sentiment_score == pytest.approx(sum(polarity) / hits if hits else 0.0)
        if row.created_utc is not None:
            day = row.created_utc // 86_400
            for term in set(row.detected_keywords):
                records[day - (day + 3) % 7, term] += 1
                scores[day - (day + 3) % 7, term] += row.sentiment_score
    epoch = dt.date(1970, 1, 1)
    assert {((r.week_start - epoch).days, r.term): r.records for r in found} == records
    for row in found:
        assert row.positive + row.neutral + row.negative == row.records
        assert row.mean_score == pytest.approx(scores[(row.week_start - epoch).days, row.term] / row.records)


def test_any_model_can_label_texts(spark):
    def load():  # made up for the test: long texts are "long"
        def label(texts):
            sizes = np.array([len(t) for t in texts])
            return np.where(sizes > 3, "long", "short"), np.minimum(sizes / 10, 1)

        return label

    records = spark.createDataFrame([(i, "x" * i) for i in range(50)], "id long, text string")
    found = text_labels.label_texts(records, load, batch_size=7).collect()
    assert {r.id: (r.sentiment, r.confidence) for r in found} == {i: ("long" if i > 3 else "short", min(i / 10, 1)) for i in range(50)}


def test_learned_model_agrees_with_clear_word_lists(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.01")
    found = {(r.kind, r.id): r for r in batch.model_sentiment(spark, data_dir, out_dir=str(tmp_path / "labels")).collect()}
    words = {r.word: r.polarity for r in read_table(spark, data_dir, "polarity_words").collect()}
    clear = defaultdict(list)
    for row in batch.dedup_comments(spark, data_dir).collect():
        if row.body is not None:
            hits = Counter(words.get(w) for w in LETTERS.findall(row.body.lower()))
            for label, side in (("positive", 1), ("negative", -1)):
                if hits[side] >= 2 and not hits[-side]:
                    clear[label].append(found["comment", row.id].sentiment == label)
    assert {label: np.mean(right) >= 0.5 for label, right in clear.items()} == {"positive": True, "negative": True}
    assert all(0 <= r.confidence <= 1 and r.sentiment in ("negative", "neutral", "positive") for r in found.values())
