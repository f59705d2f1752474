"""Thread depth and reply-tree flattening on built rows with loops, gaps and deep chains."""

from __future__ import annotations

import json

import pytest

from threadlens.operators import threads

COMMENT_SCHEMA = "id string, parent_id string, post_id string, author string, created_utc long, body string, score int, subreddit string"


def brute_depth(rows):
    parent = {}
    post = {}
    for cid, pid, post_id in rows:
        if cid is None:
            continue
        if pid is not None:
            parent[cid] = min(parent.get(cid) or pid, pid)
        else:
            parent.setdefault(cid, None)
        if post_id is not None:
            post[cid] = min(post.get(cid) or post_id, post_id)
    out = {}
    for cid in parent:
        seen, node, depth = set(), cid, 1
        while True:
            pid = parent.get(node)
            if pid is None or not pid.startswith("t1_"):
                out[cid] = (post.get(cid), depth, node)
                break
            nxt = pid[3:]
            if nxt not in parent or nxt in seen:
                out[cid] = (post.get(cid), None, None)
                break
            seen.add(node)
            node, depth = nxt, depth + 1
    return out


def test_depth_against_brute_force(spark):
    rows = [("c0", "t3_p", "p")]
    rows += [(f"c{i}", f"t1_c{i - 1}", "p") for i in range(1, 40)]
    rows += [("x1", "t1_x2", "p"), ("x2", "t1_x1", "p")]  # a loop
    rows += [("y1", "t1_gone", "p"), ("y2", "t1_y1", "p")]  # an unknown ancestor
    rows += [("z", None, "q"), ("z", "t3_q", "q"), (None, "t1_c0", "p")]  # merged rows, null id
    frame = spark.createDataFrame([(c, p, q, "a", 0, "b", 1, "s") for c, p, q in rows], COMMENT_SCHEMA)
    got = {r.id: (r.post_id, r.depth, r.root_id) for r in threads.thread_depth(frame).collect()}
    assert got == brute_depth(rows)
    assert got["c39"] == ("p", 40, "c0")
    assert got["x1"] == ("p", None, None) and got["y2"] == ("p", None, None)


def brute_flatten(threads_rows):
    """(post_id, id, depth) of every comment, walking each reply tree in Python."""
    out = []

    def walk(post_id, replies, depth):
        if not isinstance(replies, list) or any(not isinstance(c, (dict, type(None))) for c in replies):
            return
        for c in replies:
            if c is not None:
                out.append((post_id, c.get("id"), depth))
                walk(post_id, c.get("replies"), depth + 1)

    for post_id, text in threads_rows:
        try:
            tree = json.loads(text) if text is not None else None
        except ValueError:
            continue
        walk(post_id, tree, 1)
    return sorted(out, key=repr)


def brute_summary(rows):
    depth = brute_depth([(c, p, q) for c, p, q, _, _ in rows])
    author, created = {}, {}
    for cid, _, _, name, utc in rows:
        if cid is None:
            continue
        created[cid] = min(created.get(cid, utc), utc)
        if name not in (None, "", "None"):
            author[cid] = min(author.get(cid, name), name)
    trees = {}
    for cid, (post_id, d, root) in depth.items():
        if root is None:
            continue
        trees.setdefault(root, []).append((cid, post_id, d))
    out = {}
    for root, members in trees.items():
        root_post = [p for c, p, d in members if d == 1][0]
        utcs = [created[c] for c, _, _ in members]
        people = {author[c] for c, _, _ in members if c in author}
        out[root] = (root_post, len(members), max(d for _, _, d in members), len(people), min(utcs), max(utcs))
    return out


def test_thread_summary_against_brute_force(spark):
    rows = [("r", "t3_p", "p", "ann", 10), ("a", "t1_r", "p", "bob", 12), ("b", "t1_a", "p", "ann", 15)]
    rows += [("c", "t1_r", "p", "None", 11), ("d", "t1_c", "p", None, 30), ("e", "t1_d", "p", "", 9)]
    rows += [("lone", "t3_q", "q", "cat", 5)]  # a top-level comment nobody answered
    rows += [("x1", "t1_x2", "p", "dan", 1), ("x2", "t1_x1", "p", "eve", 2)]  # a loop: no tree
    rows += [("a", "t1_r", "p", "abe", 14)]  # a repeated id: smallest author, earliest time
    frame = spark.createDataFrame([(c, p, q, n, t, "b", 1, "s") for c, p, q, n, t in rows], COMMENT_SCHEMA)
    result = threads.thread_summary(threads.thread_depth(frame), frame).collect()
    got = {r.root_id: (r.post_id, r.comments, r.max_depth, r.participants, r.first_utc, r.last_utc) for r in result}
    assert got == brute_summary(rows)
    assert got["r"] == ("p", 6, 4, 2, 9, 30)
    assert got["lone"] == ("q", 1, 1, 1, 5, 5)
