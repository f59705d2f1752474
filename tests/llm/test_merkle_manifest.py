"""The Merkle manifest against a plain recursive version. All rows are made up for the test."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from threadlens.llm import merkle_manifest as mm

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, place int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], row[1])])


def tree(nodes):
    """The root of ``nodes`` and the siblings that each needs, in order."""
    proofs, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for first in range(0, len(nodes), 8):
            for own in range(first, min(first + 8, len(nodes))):
                for i in spans[own]:
                    proofs[i] += nodes[first:own] + nodes[own + 1 : first + 8]
        spans = [sum(spans[i : i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def expected(rows):
    """``doc_id, leaf, subroot, root, siblings`` of every row."""
    def name(row):
        return (row[2] is not None, (row[2] or "").encode())

    groups = [
        sorted(((r[0] is not None, r[0] or 0, leaf(r), r[0]) for r in group)) for _, group in groupby(sorted(rows, key=name), key=name)
    ]
    below = [tree([r[2] for r in group]) for group in groups]
    root, above = tree([subroot for subroot, _ in below])
    return sorted(
        (str(r[3]), r[2], subroot, root, h(*own, *outer))
        for group, (subroot, proofs), outer in zip(groups, below, above)
        for r, own in zip(group, proofs)
    )


def rows_of(n, seed=3):
    draw = random.Random(seed)
    rows = [(i, draw.choice(["Some Text", "ΟΔΟΣ", "", None, "a\nb"]), draw.choice(["en", "en", "en", "de", "Ünlü", "", None]), "web", i % 3, "x", 1) for i in range(n)]
    return [*rows, (None, "no id", "en", None, None, None, None), (4, "again", "en", "web", 1, "x", 1), (4, "again", "en", "web", 1, "x", 1), (2**60 + 1, "B" * 300_000, "fr", None, 3, "x", 1)]


@pytest.mark.parametrize("height", [1, 4])
def test_manifest_matches_a_plain_tree(spark, height):
    rows = rows_of(600)
    found = mm.manifest(spark.createDataFrame(rows, SCHEMA), height=height).collect()
    siblings = [h(r.proof.replace("*", "").replace(" ", "")) for r in found]
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, s) for r, s in zip(found, siblings)) == expected(rows)
    assert all(r.folded_root == r.root == mm.fold(r.leaf, r.proof) for r in found)


def test_changed_rows_do_not_verify(spark):
    table = spark.createDataFrame(rows_of(40), SCHEMA)
    found = mm.manifest(table, received={"text": F.upper("text")}).collect()
    changed = {str(r[0]) for r in rows_of(40) if r[1] and r[1].upper() != r[1]}
    assert changed and {str(r.doc_id) for r in found if r.folded_root != r.root} == changed


def test_small_tables(spark):
    assert mm.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    (only,) = mm.manifest(spark.createDataFrame([(1, "one", "en", None, None, None, None)], SCHEMA)).collect()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.proof == ""


def test_groups_beyond_one_run(spark):
    rows = [(i, "t", f"l{i % 20}", None, None, None, None) for i in range(50)]
    found = mm.manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.root) for r in found) == [(e[0], e[3]) for e in expected(rows)]
