"""Lexicon sentiment scores against a Python count, and the learned classifier's held-out quality."""

from __future__ import annotations

import os
import re

import pytest

from threadlens.operators import sentiment
from threadlens.plans import batch

COMMENT_SCHEMA = "id string, parent_id string, post_id string, author string, created_utc long, body string, score int, subreddit string"
LETTERS = re.compile(r"[^\W\d_]+")


def brute_score(body, words):
    tokens = LETTERS.findall(body.lower())
    pos = sum(1 for t in tokens if words.get(t) == 1)
    neg = sum(1 for t in tokens if words.get(t) == -1)
    score = 0.0 if pos + neg == 0 else (pos - neg) / (pos + neg)
    return score, "positive" if score > 0 else "negative" if score < 0 else "neutral"


def test_scores_match_token_count(spark):
    words = {"glim": 1, "glimly": 1, "vrek": -1, "snod": -1}
    bodies = {
        "1": "GLIM glim, vrek!",
        "2": "glimvrek glim2vrek",
        "3": "nothing at all",
        "4": "snod-snod glimly",
        "5": "",
    }
    rows = [(k, None, "p", "a", 0, v, 1, "s") for k, v in bodies.items()] + [("6", None, "p", "a", 0, None, 1, "s")]
    comments = spark.createDataFrame(rows, COMMENT_SCHEMA)
    lexicon = spark.createDataFrame(list(words.items()), "word string, polarity int")
    got = {r.id: (r.sentiment_score, r.sentiment) for r in sentiment.sentiment_scores(comments, lexicon).collect()}
    assert set(got) == set(bodies)
    for key, body in bodies.items():
        score, label = brute_score(body, words)
        assert got[key][0] == pytest.approx(score) and got[key][1] == label


def test_classifier_held_out_quality(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.01")
    out = str(tmp_path / "model")
    predictions = batch.sentiment_model(spark, data_dir, out)
    report = {r.metric: r.value for r in spark.read.parquet(f"{out}/held_out").collect()}
    assert report["accuracy"] >= 0.70
    for label in ("negative", "neutral", "positive"):
        assert report[f"recall_{label}"] >= 0.50
    assert predictions.count() == predictions.select("id").distinct().count()
    assert predictions.where("confidence < 0 or confidence > 1").count() == 0
