"""Row-set comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "post_messages",
    "comment_messages",
    "interaction_messages",
    "raw_posts",
    "raw_comments",
    "raw_threads",
    "watch_terms",
    "polarity_words",
    "comment_ratings",
)


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    return value


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    rows = cursor.fetchall()
    con.close()
    return names, rows


def as_multiset(names: list[str], rows: list[tuple], order: list[str]) -> Counter:
    index = [names.index(n) for n in order]
    return Counter(tuple(_norm(row[i]) for i in index) for row in rows)


def compare(frame, sql: str, data_dir: str) -> str | None:
    """None when the Spark frame and the SQL return the same rows, else a short report."""
    spark_names = frame.columns
    spark_rows = [tuple(r) for r in frame.collect()]
    sql_names, sql_rows = duckdb_rows(sql, data_dir)
    if sorted(spark_names) != sorted(sql_names):
        return f"columns differ: spark {spark_names} sql {sql_names}"
    left = as_multiset(spark_names, spark_rows, spark_names)
    right = as_multiset(sql_names, sql_rows, spark_names)
    if left == right:
        return None
    only_spark = list((left - right).elements())[:5]
    only_sql = list((right - left).elements())[:5]
    return (
        f"spark rows {sum(left.values())}, sql rows {sum(right.values())}; "
        f"only in spark {only_spark}; only in sql {only_sql}"
    )
