"""Compaction, progress reports and row comparison. All records are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from threadlens.plans import batch, streams
from threadlens.sources.tables import stream_folder
from threadlens.streaming.sinks import append_parquet, await_all

SCHEMA = "id long, words array<string>, note string"


def rows(frame):
    return Counter(map(str, frame.collect()))


def feed(spark, tmp_path, numbers):
    """Let a stream store some more rows, in files of their own."""
    landing, base = str(tmp_path / "landing"), str(tmp_path / "sink")
    for n in numbers:
        spark.createDataFrame([(n, ["a", None], None), (None, None, None)], SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    await_all([append_parquet(stream_folder(spark, landing, spark.read.parquet(landing).schema, 1), base, f"{base}-checkpoint")])
    return landing, base


def test_progress_reports_agree_with_the_logs(spark, data_root, tmp_path):
    data_dir, out = os.path.join(data_root, "odd"), str(tmp_path / "progress")
    last = {r.dataset: r for r in streams.stream_progress(spark, data_dir, out).collect()}
    decoded = {r[0].removeprefix("forum_"): r for r in batch.ingest_counts(spark, data_dir).collect()}
    stored = {name: spark.read.parquet(f"{out}/data/{name}").count() for name in last}
    assert {name: r.stored for name, r in last.items()} == stored
    for name in ("posts", "comments", "interactions"):
        assert last[name].messages - last[name].rejected == decoded[name].decoded and last[name].messages == stored[name]
    assert all(r.reports >= 2 for r in last.values())
    again = {r.dataset: r for r in streams.stream_progress(spark, data_dir, out).collect()}
    assert all(again[n][c] == last[n][c] for n in last for c in ("messages", "rejected", "stored"))  # totals go on
