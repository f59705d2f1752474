"""Streaming jobs agree with their batch counterparts and resume without repeating output."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from threadlens.operators.activity import approx_daily_users
from threadlens.plans import batch, streams
from threadlens.streaming.sinks import await_all, for_each_batch


def rows(frame):
    return Counter(tuple(r) for r in frame.collect())


def test_archive_equals_batch_decode(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    out = str(tmp_path / "archive")
    archived = streams.interaction_archive_stream(spark, data_dir, out)
    assert rows(archived.select("src", "dst", "weight", "ts", "post_id")) == rows(
        batch.decode_interaction_messages(spark, data_dir)
    )
    again = streams.interaction_archive_stream(spark, data_dir, out)
    assert again.count() == archived.count()


def test_flagged_stream_equals_batch(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    streamed = streams.flagged_comments_stream(spark, data_dir, str(tmp_path / "flagged"))
    expected = batch.flag_comments(spark, data_dir)
    cols = ["id", "body", "created_at"]
    assert rows(streamed.select(cols)) == rows(expected.select(cols))


def test_dedup_stream_keeps_one_row_per_id(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    kept = streams.comment_dedup_stream(spark, data_dir, str(tmp_path / "dedup"))
    ids = batch.decode_comment_messages(spark, data_dir).where("id is not null").select("id").distinct().count()
    assert kept.count() == ids
    assert kept.select("id").distinct().count() == ids


def test_live_reply_edges_equal_batch_edges(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    streamed = streams.live_reply_edges(spark, data_dir, str(tmp_path / "edges"))
    cols = ["src", "dst", "weight", "ts", "post_id"]
    assert rows(streamed.select(cols)) == rows(batch.reply_edges(spark, data_dir).select(cols))


def test_first_failure_ends_the_wait(spark, tmp_path):
    def fail(batch, batch_id):
        raise ValueError("broken sink")

    ticks = spark.readStream.format("rate").load()
    endless = {"processingTime": "1 second"}
    healthy = for_each_batch(ticks, lambda batch, batch_id: None, str(tmp_path / "healthy"), trigger=endless)
    broken = for_each_batch(ticks, fail, str(tmp_path / "broken"), trigger=endless)
    with pytest.raises(StreamingQueryException, match="broken sink"):
        await_all([healthy, broken])
    assert not healthy.isActive


def test_daily_users_leave_out_missing_authors_only(spark):
    rows = [("ann", 0), ("ann", 5), ("", 9), ("None", 9), (None, 9), ("bo", None)]
    found = approx_daily_users(spark.createDataFrame(rows, "author string, created_utc long")).collect()
    assert [row["users"] for row in found] == [2]


def test_trend_stream_closes_the_last_day_west_of_utc(spark, tmp_path):
    # Made-up comments; the last is one hour into its UTC day.
    seconds = [20_000 * 86_400 + 50_000, 20_001 * 86_400 + 3_600]
    rows = [(json.dumps({"id": f"c{n}", "body": "made up", "created_utc": s}),) for n, s in enumerate(seconds)]
    log = spark.createDataFrame(rows, "value string")
    columns = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "comment_messages.parquet")).schema
    log = log.select(*[(F.col("value") if c.name == "value" else F.lit(None)).cast(c.dataType).alias(c.name) for c in columns])
    log.write.parquet(str(tmp_path / "comment_messages.parquet"))
    terms = spark.createDataFrame([(1, "made")], "position int, term string")
    terms.write.parquet(str(tmp_path / "watch_terms.parquet"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = streams.keyword_trend_stream(spark, str(tmp_path), str(tmp_path / "trend")).select(F.unix_date("bucket"), "total").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(tuple, found)) == [(20_000, 1), (20_001, 1)]
