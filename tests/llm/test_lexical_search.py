"""Ranked search against a plain scorer. All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from threadlens.llm import lexical_search

DOCUMENTS = "doc_id long, text string, score string, rank int"
QUERIES = "item_id long, text string, query int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain(documents, queries, k):
    counts = [(row[0], Counter(terms(row[1]))) for row in documents]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    result = []
    for item_id, text, *_ in queries:
        scored = []
        for doc_id, c in counts:
            m = 10 + 90 * sum(c.values()) * n // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c
            )
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id or 0, doc_id))
        result += [(item_id, rank, row[3], -row[0]) for rank, row in enumerate(sorted(scored)[:k], 1)]
    return sorted(result, key=str)


def rows_of():
    draw = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["ΟΔΟΣ", "été", "İ", "a_b", "3,5"]
    documents = [(i, " ".join(draw.choices(words, range(len(words), 0, -1), k=draw.randint(1, 40))), "c", 1) for i in range(500)]
    documents += [(1000 + i, "W1 w2; w3", "c", 1) for i in range(60)]  # ties
    documents += [(None, "w1 w2 w3", None, None), (None, None, None, None), (7, "", None, None), (9, "w5 w5", "c", 1), (9, "w5 w5", "c", 1), (10, "w7 " * 200_000, "c", 1)]
    queries = [(i, " ".join(draw.choices(words, k=draw.randint(1, 20))), 1) for i in range(30)]
    return documents, [*queries, (50, "w1 W2 w3", 1), (51, None, None), (52, "unheard-of", 1), (None, "w5", 1)]


@pytest.mark.parametrize("block", [512, 17])
def test_ranks_match_a_plain_scorer(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", block)
    documents, queries = rows_of()
    found = lexical_search.search(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(queries, QUERIES), 10).collect()
    assert sorted([(r.item_id, r.rank, r.doc_id, r.score) for r in found], key=str) == plain(documents, queries, 10)


def test_small_tiles_keep_all_candidates(monkeypatch):
    draw = random.Random(2)
    queries = lexical_search.read_queries([(i, " ".join(f"w{draw.randint(0, 40)}" for _ in range(9))) for i in range(12)])
    n_terms = len(queries.vocabulary)
    lists = [draw.sample(range(n_terms), draw.randint(1, 4)) for _ in range(400)]
    batch = pa.record_batch(
        {"doc_id": draw.sample(range(400), 400), "terms": pa.array(lists, pa.list_(pa.int32())), "counts": pa.array([[1] * len(x) for x in lists], pa.list_(pa.int32())), "discount": [100] * 400}
    )
    tops = []
    for tiles in ((1024, 2048), (16, 9)):
        monkeypatch.setattr(lexical_search, "DOCUMENT_TILE", tiles[0])
        monkeypatch.setattr(lexical_search, "TERM_TILE", tiles[1])
        found = pa.Table.from_batches(lexical_search._best(queries, np.arange(n_terms) % 3 + 1, 5)(iter([batch]))).to_pylist()
        tops.append([sorted((-r["score"], r["doc_id"]) for r in found if r["query"] == q)[:5] for q in range(12)])
    assert tops[0] == tops[1] and all(len(t) == 5 for t in tops[0])


def test_empty_tables(spark):
    documents, queries = spark.createDataFrame([(1, "a", None, None)], DOCUMENTS), spark.createDataFrame([(1, "a", None)], QUERIES)
    assert lexical_search.search(documents.limit(0), queries).count() == 0
    assert lexical_search.search(documents, queries.limit(0)).count() == 0
