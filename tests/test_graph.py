"""PageRank and label propagation: the stated laws and a brute-force check."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from threadlens.operators import graph
from threadlens.plans import batch

GRAPH_SCHEMA = "src string, dst string, weight long"


def brute_pagerank(edges, rounds=10):
    vertices = sorted({v for s, d, _ in edges for v in (s, d)})
    out = defaultdict(float)
    for s, _, w in edges:
        out[s] += w
    rank = {v: 1.0 for v in vertices}
    n = len(vertices)
    for _ in range(rounds):
        dangling = sum(rank[v] for v in vertices if out[v] == 0)
        incoming = defaultdict(float)
        for s, d, w in edges:
            incoming[d] += rank[s] * w / out[s]
        rank = {v: 0.15 + 0.85 * (incoming[v] + dangling / n) for v in vertices}
    return rank


def brute_labels(edges, rounds=10):
    weight = defaultdict(float)
    for s, d, w in edges:
        weight[(s, d)] += w
        weight[(d, s)] += w
    neighbours = defaultdict(dict)
    for (a, b), w in weight.items():
        neighbours[a][b] = w
    label = {v: v for v in neighbours}
    for _ in range(rounds):
        nxt = {}
        for v, nbrs in neighbours.items():
            score = defaultdict(float)
            for u, w in nbrs.items():
                score[label[u]] += w
            score[label[v]] += min(nbrs.values())
            best = max(score.values())
            nxt[v] = min(lab for lab, s in score.items() if s == best)
        label = nxt
    return label


def ranks(spark, edges):
    frame = spark.createDataFrame(edges, GRAPH_SCHEMA)
    return {r.id: r.pagerank for r in graph.pagerank(frame, 10).collect()}


def labels(spark, edges):
    frame = spark.createDataFrame(edges, GRAPH_SCHEMA)
    return {r.id: r.community for r in graph.communities(frame, 10).collect()}


def test_pagerank_laws(spark):
    cycle = ranks(spark, [("a", "b", 1), ("b", "c", 1), ("c", "a", 1)])
    assert cycle == pytest.approx({"a": 1.0, "b": 1.0, "c": 1.0})
    one = graph.pagerank(spark.createDataFrame([("a", "b", 1)], GRAPH_SCHEMA), 1)
    assert {r.id: r.pagerank for r in one.collect()} == pytest.approx({"a": 0.575, "b": 1.425})


def test_pagerank_matches_brute_force(spark):
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "d", 1), ("e", "a", 5), ("d", "b", 1), ("f", "a", 1)]
    got = ranks(spark, edges)
    assert got == pytest.approx(brute_pagerank(edges))
    assert sum(got.values()) == pytest.approx(len(got))


def test_label_propagation_laws(spark):
    assert labels(spark, [("a", "b", 1), ("b", "a", 1)]) == {"a": "a", "b": "a"}
    assert set(labels(spark, [("a", "z", 1), ("b", "z", 1), ("c", "z", 1)]).values()) == {"a"}
    triangles = [("a", "b", 1), ("b", "c", 1), ("c", "a", 1), ("d", "e", 1), ("e", "f", 1), ("f", "d", 1)]
    got = labels(spark, triangles)
    assert {got[v] for v in "abc"} == {"a"} and {got[v] for v in "def"} == {"d"}


def test_sample_graph_matches_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    edges = [(r.src, r.dst, r.weight) for r in batch.interaction_graph(spark, data_dir).collect()]
    got_ranks = {r.id: r.pagerank for r in batch.pagerank(spark, data_dir).collect()}
    assert got_ranks == pytest.approx(brute_pagerank(edges))
    got_labels = {r.id: r.community for r in batch.communities(spark, data_dir).collect()}
    assert got_labels == brute_labels(edges)


def test_weekly_ranks_sum_to_vertex_count(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    weekly = batch.weekly_pagerank(spark, data_dir).groupBy("week_start").agg({"pagerank": "sum", "id": "count"})
    for row in weekly.collect():
        assert row["sum(pagerank)"] == pytest.approx(row["count(id)"])


def test_hot_vertex_split_gives_same_results(spark):
    # One sender and one receiver hold most of the edges; a threshold of 3 makes them hot.
    edges = [("hub", f"u{i}", i % 3 + 1) for i in range(12)] + [(f"u{i}", "sink", 1) for i in range(10)]
    edges += [("u1", "u2", 2), ("u2", "hub", 1), ("sink", "u3", 1)]
    frame = spark.createDataFrame(edges, GRAPH_SCHEMA)
    split_ranks = {r.id: r.pagerank for r in graph.pagerank(frame, 10, hot_edges=3).collect()}
    assert split_ranks == pytest.approx(brute_pagerank(edges))
    split_labels = {r.id: r.community for r in graph.communities(frame, 10, hot_edges=3).collect()}
    assert split_labels == brute_labels(edges)


def test_rounds_leave_edges_in_place(spark):
    edges = graph._in_place(spark.createDataFrame([("a", "b", 1), ("b", "c", 1)], GRAPH_SCHEMA), ["src"])
    ranks = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "src string, rank double")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # small tables are joined like large ones
    try:
        joined = graph._join_split(edges, None, None, ranks, ["src"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 2 and plan.count("ENSURE_REQUIREMENTS") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        edges.unpersist()


def brute_bridges(labels, edges):
    weight = defaultdict(int)
    for s, d, w in edges:
        weight[(s, d)] += w
        weight[(d, s)] += w
    out = {}
    for user in {a for a, _ in weight}:
        if user not in labels:
            continue
        pairs = [(b, w) for (a, b), w in weight.items() if a == user and b in labels]
        total = sum(w for _, w in pairs)
        crossing = [(b, w) for b, w in pairs if labels[b] != labels[user]]
        cross = sum(w for _, w in crossing)
        if pairs and cross > 0:
            reached = {labels[b] for b, _ in crossing}
            out[user] = (labels[user], total, cross, cross / total, len(reached))
    return out


def test_community_bridges_match_brute_force(spark):
    edges = [("a", "b", 3), ("b", "a", 1), ("b", "c", 2), ("c", "d", 5), ("d", "e", 1), ("e", "c", 4)]
    edges += [("a", "x", 7)]  # x has no community row: its edges are left out
    labels = {"a": "a", "b": "a", "c": "c", "d": "c", "e": "e"}
    frame = spark.createDataFrame(edges, GRAPH_SCHEMA)
    label_frame = spark.createDataFrame(sorted(labels.items()), "id string, community string")
    result = graph.community_bridges(label_frame, frame).collect()
    got = {r.id: (r.community, r.total_weight, r.crossing_weight, r.crossing_share, r.other_communities) for r in result}
    assert got == brute_bridges(labels, edges)
    order = [(-r.crossing_weight, r.id) for r in result]
    assert order == sorted(order)


def test_sample_community_bridges_match_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    g = batch.interaction_graph(spark, data_dir)
    labels = graph.communities(g, 10)
    got = {
        r.id: (r.community, r.total_weight, r.crossing_weight, round(r.crossing_share, 9), r.other_communities)
        for r in graph.community_bridges(labels, g).collect()
    }
    label_map = {r.id: r.community for r in labels.collect()}
    edges = [(r.src, r.dst, r.weight) for r in g.collect()]
    want = {k: (*v[:3], round(v[3], 9), v[4]) for k, v in brute_bridges(label_map, edges).items()}
    assert got == want


def test_user_numbers_keep_the_order_of_names(spark):
    names = ["b", "B", "a", "ä", "", "aa", "z"]  # made up for the test
    edges = spark.createDataFrame([(a, b, 1) for a in names for b in names if a != b], "src string, dst string, weight long")
    numbered, users = graph.number_users(edges)
    assert [r.name for r in users.orderBy("number").collect()] == sorted(names, key=str.encode)
    assert dict(numbered.dtypes) == {"src": "bigint", "dst": "bigint", "weight": "bigint"}
    named = graph.name_users(numbered.select("src", "dst", "weight"), users, "src", "dst")
    assert sorted(named.collect()) == sorted(edges.collect())
