"""Removal of repeated lines against a plain count. All texts are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from threadlens.llm import line_dedup

SCHEMA = "doc_id long, text string, row string, lines int"


def plain(rows, min_docs, min_chars=1, keep_first=False):
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))

    where = defaultdict(set)
    for at, (doc_id, text, *_) in enumerate(rows):
        for number, line in enumerate((text or "").split("\n")):
            if len(key(line)) >= min_chars:
                where[key(line)].add((doc_id is not None, doc_id or 0, at, number))
    repeated = {k for k, places in where.items() if len({p[2] for p in places}) >= min_docs}
    spared = {min(where[k])[2:] for k in repeated} if keep_first else set()
    result = []
    for at, (doc_id, text, *_) in enumerate(rows):
        lines = (text or "").split("\n")
        kept = [line for number, line in enumerate(lines) if key(line) not in repeated or (at, number) in spared]
        result.append((str(doc_id), "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(result)


def rows_of(n=300):
    draw = random.Random(9)
    shared = ["Subscribe now!", " subscribe NOW!\t", "İstanbul", "ΟΔΟΣ", "", "  ", "x", " x", "terms of use"]
    rows = [(i, "\n".join(draw.choice(shared) if draw.random() < 0.2 else f"line {draw.random()}" for _ in range(draw.randint(1, 6))), "c", 1) for i in range(n)]
    long = "\n".join(f"row {i}" for i in range(40_000))
    return [*rows, (None, None, None, None), (7, "", None, None), (None, "x", None, None), (8, "x\nx\nx", "c", 1), (8, "x\nx\nx", "c", 1), (n, long, "c", 1), (n + 1, long, "c", 1), (n + 2, "w" * 500_000, "c", 1)]


@pytest.mark.parametrize("settings", [(10, 1, False), (2, 3, False), (2, 1, True)])
def test_repeated_lines_go(spark, settings):
    rows = rows_of()
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA), *settings).collect()
    assert sorted((str(r.doc_id), r.text, r.n_lines, r.n_dropped) for r in found) == plain(rows, *settings)


def test_full_filters_and_rare_keys_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "MAX_TWICE_BITS", 64)
    monkeypatch.setattr(line_dedup, "PIECE_LINES", 100)
    monkeypatch.setattr(line_dedup, "HOT_KEYS", 5)
    rows = rows_of()[:-3]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA), 3).collect()
    assert sorted((str(r.doc_id), r.text, r.n_lines, r.n_dropped) for r in found) == plain(rows, 3)


def test_the_filter_spares_most_single_lines(spark):
    texts = [(i, f"single {i}\nshared {i // 2}", None, None) for i in range(4000)]
    bits = line_dedup.repeated_filter(spark.createDataFrame(texts, SCHEMA))
    def held(line):
        (key,) = line_dedup.line_keys(line.encode())
        value = np.frombuffer(key[:8], np.int64)
        return bool(line_dedup._holds(bits[int(value[0] % len(bits))], value.view(np.uint64))[0])

    assert all(held(f"shared {i}") for i in range(2000))
    assert sum(held(f"single {i}") for i in range(4000)) < 200


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
