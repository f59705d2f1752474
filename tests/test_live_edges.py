"""Live reply edges and the ingestion run equal the batch jobs. All records are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

from threadlens.operators.edges import parent_authors, reply_edges
from threadlens.plans import ingest
from threadlens.schemas import COMMENT_SCHEMA, INTERACTION_FIELDS
from threadlens.sources.tables import  stream_folder
from threadlens.operators.keywords import flag_comments, flag_posts
from threadlens.streaming import edges, live
from threadlens.streaming.sinks import await_all, read_batches

PARENT_SCHEMA = "id string, author string"


def rows(frame):
    return Counter(tuple(r) for r in frame.collect())


def comment(name, parent, author, ts):
    return (name, parent, "p1", author, ts, "made up", 0, "forum")


def test_edges_meet_parents_of_any_batch(spark, tmp_path):
    batches = [
        # A parent in the archive, one in the same batch, one that comes later, one that never comes.
        ([comment("c1", "t3_p1", "ann", 1), comment("c2", "t1_c1", "bob", 2), comment("c3", "t1_c9", "cid", 3), comment("c4", "t1_gone", "dan", 4)], []),
        # The late parent under two names, a parent of an earlier batch, and the late parent's own later reply.
        ([comment("c9", "t1_c2", "eve", 5), comment("c9", "t1_c2", "fay", 5), comment("c5", "t1_c9", None, 6)], [("p2", "None")]),
        # The late parent again: its edges are not repeated.
        ([comment("c9", "t1_c2", "eve", 5), comment("c6", "t3_p1", "gil", 7)], [("p2", "hal")]),
    ]
    archive = spark.createDataFrame([("p1", "old"), ("p1", "")], PARENT_SCHEMA)
    comments_dir, posts_dir, out = (str(tmp_path / name) for name in ("comments", "posts", "out"))
    for comments, posts in batches:
        spark.createDataFrame(comments, COMMENT_SCHEMA).coalesce(1).write.mode("append").parquet(comments_dir)
        spark.createDataFrame(posts, PARENT_SCHEMA).coalesce(1).write.mode("append").parquet(posts_dir)
        stream = stream_folder(spark, comments_dir, COMMENT_SCHEMA)
        parents = edges.parents_of(stream_folder(spark, posts_dir, spark.read.parquet(posts_dir).schema), stream)
        await_all([edges.follow_reply_edges(spark, stream, parents, out, f"{out}/checkpoint", edges.parents_of(archive))])
    found = read_batches(spark, f"{out}/edges").select(*INTERACTION_FIELDS)
    posts = spark.read.parquet(posts_dir).unionByName(archive)
    every = spark.read.parquet(comments_dir)
    expected = reply_edges(every, parent_authors(posts, every.select("id", "author"))).select(*INTERACTION_FIELDS)
    assert rows(found) == rows(expected) and sum(rows(found).values()) == 8


def test_summary_shows_every_dataset_and_phase(spark):
    nothing = spark.createDataFrame([], COMMENT_SCHEMA)
    one = spark.createDataFrame([comment("c1", "t3_p1", None, 5), comment("c2", "t3_p1", "ann", 9)], COMMENT_SCHEMA)
    found = rows(ingest.phase_summary({"comments": one, "posts": nothing}, 8))
    assert found == Counter([("comments", "history", 1, 0, 5, 5), ("comments", "live", 1, 1, 9, 9), ("posts", "history", 0, 0, None, None), ("posts", "live", 0, 0, None, None)])
