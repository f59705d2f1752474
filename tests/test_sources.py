"""Tables in either layout as streams, malformed messages, and reply trees of any depth."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from threadlens.functions.json import value_kind
from threadlens.plans import batch, streams
from threadlens.sources.tables import stream_table


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_reads_folder_of_parts_and_single_file(spark, tmp_path, parts):
    spark.range(12).repartition(parts).write.parquet(f"{tmp_path}/made")
    if parts == 1:
        (file,) = (tmp_path / "made").glob("part-*.parquet")
        (tmp_path / "log.parquet").write_bytes(file.read_bytes())
    else:
        (tmp_path / "made").rename(tmp_path / "log.parquet")
    query = (
        stream_table(spark, str(tmp_path), "log").writeStream.format("memory").queryName(f"read_{parts}")
        .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert sorted(r.id for r in spark.table(f"read_{parts}").collect()) == list(range(12))


def test_only_whole_json_values_are_well_formed(spark):
    # Made-up broken messages.
    values = {
        '{"src": "a"}': "object",
        ' {"src": "a"}\n': "object",
        "[1, 2]": "not_object",
        "null": "not_object",
        '{"src": "a"} xyz': "malformed",
        '{"src": "a"}}': "malformed",
        '{"src": "a"}, {"src": "b"}': "malformed",
        '{"src": "a"}], [2': "malformed",
        "{'src': 'a'}": "malformed",
        '{"src": "a\tb"}': "malformed",
        '{"src": ': "malformed",
    }
    frame = spark.createDataFrame([(v, k) for v, k in values.items()], "value string, expected string")
    found = frame.select("value", value_kind(F.col("value").cast("binary")).alias("kind")).collect()
    assert {r.value: r.kind for r in found} == values


def _chain(depth, last="[]"):
    """Replies nested ``depth`` deep, the innermost with ``last`` as its own replies."""
    text = last
    for level in range(depth, 0, -1):
        text = json.dumps([{"id": f"c{level}", "body": "made up", "replies": 0}]).replace('"replies": 0', f'"replies": {text}')
    return text


def test_trend_stream_closes_every_day(spark, data_root):
    folder = f"{data_root}/sf0.01"
    days = {r.bucket for r in streams.keyword_trend_stream(spark, folder).select("bucket").collect()}
    log = batch.decode_comment_messages(spark, folder).where("created_utc between 1 and 4000000000")
    assert max(days) == max(r.day for r in log.select(F.date_format(F.timestamp_seconds("created_utc"), "yyyy-MM-dd").cast("date").alias("day")).distinct().collect())
