"""Message decoding and quarantine on built messages with malformed and mistyped values."""

from __future__ import annotations

from threadlens.sources import messages

LOG_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def log(spark, values):
    rows = [
        (None if v is None else b"k", None if v is None else v.encode("utf-8") if isinstance(v, str) else v,
         "forum_interactions", 0, i, None, 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_edge_decoding_rules(spark):
    values = [
        '{"src": "a", "dst": "b", "weight": 1, "ts": 5, "post_id": "p"}',
        '{"src": 12, "dst": "b\\u00e9", "weight": "2", "ts": 1.5, "extra": true}',
        '{"src": "a", "weight": 99999999999}',
        '{"src": null, "dst": "None"}',
        "[1, 2]",
        '{"src": "a", "dst": ',
        "",
        None,
        b"\xff\xfe",
    ]
    decoded = messages.decode_interactions(log(spark, values), ("offset",)).orderBy("offset").drop("offset")
    got = [tuple(r) for r in decoded.collect()]
    assert got[0] == ("a", "b", 1, 5, "p")
    assert got[1] == ("12", "bé", None, None, None)
    assert got[2] == ("a", None, None, None, None)
    assert got[3] == (None, "None", None, None, None)
    assert all(row == (None,) * 5 for row in got[4:])
    assert len(got) == len(values)


def test_rejection_reasons(spark):
    values = ['{"a": 1}', '{"a": "x", "b": [}', "[1]", '"text"', "", None, b"\xff{}", '{"a": 1']
    reasons = {r.offset: r.reason for r in messages.rejected_messages(log(spark, values)).collect()}
    assert reasons == {1: "malformed", 2: "not_object", 3: "not_object", 4: "empty", 5: "null", 6: "malformed", 7: "malformed"}


def test_conditions_on_fields_do_not_decode_again(spark):
    log = spark.createDataFrame([(b'{"src": "a", "dst": "b", "weight": 1}',), (b"[]",), (None,)], "value binary")  # made up for the test
    edges = messages.decode_interactions(log)
    assert edges.count() == 3
    kept = edges.where("src <> 'x' and dst <> 'y' and weight > 0 and src <> dst")
    assert kept.select("src", "dst").collect() == [("a", "b")]
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 2  # the record, and whether it is whole
