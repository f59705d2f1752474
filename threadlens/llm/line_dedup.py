"""Removal of lines that many documents repeat, found with two Bloom filters.

Most lines of a corpus occur once and need not move. A first pass notes line hashes in a
filter of those seen once; a hash found there again enters a second filter of those seen
twice. Only lines that the second filter knows are suspects: their digests are shuffled,
counted exactly and matched to the documents. A false suspect costs a shuffled digest and
changes no result.

The first filter lives in pieces, one for each task. The second is sent to every executor,
so its size is bounded; where a corpus has more repeated lines than that serves well, more
lines are suspected in vain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.byte_arrays import mix
from threadlens.llm.work_tables import stored
from threadlens.session import new_work_dir
from threadlens.sources.tables import read_table

SPACES = b" \t\n\v\f\r"
#: Line hashes that one task notes in its piece of the first filter.
PIECE_LINES = 1 << 20
#: Filter positions for each line hash, and positions set by each.
SLOTS, PROBES = 12, 4
#: Largest size of the second filter, in bits (32 MB).
MAX_TWICE_BITS = 1 << 28
#: Keys in more than this share of suspects are matched by broadcast, so there are at most as many.
HOT_KEYS = 10_000


def line_keys(text: bytes, min_chars: int = 1) -> dict[bytes, list[int]]:
    """Digest of each different line of a text, with the numbers of its lines.

    White space around a line and the case of ASCII letters don't count. Lines of fewer than
    ``min_chars`` characters are left out.
    """
    keys: dict[bytes, list[int]] = {}
    for number, line in enumerate(text.split(b"\n")):
        line = line.strip(SPACES).lower()
        if len(line) >= min_chars and len(line.decode()) >= min_chars:
            keys.setdefault(line, []).append(number)
    return {hashlib.sha256(line).digest(): numbers for line, numbers in keys.items()}


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for text in batch.column("text").cast(pa.large_binary()):
        yield text.as_py() or b""


def _probes(hashes: np.ndarray, slots: int) -> Iterator[np.ndarray]:
    for i in range(1, PROBES + 1):
        yield (mix(hashes + np.uint64(i)) % np.uint64(slots)).astype(np.int64)


def _holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether a packed filter may hold each hash."""
    found = np.ones(len(hashes), bool)
    for at in _probes(hashes, len(bits) * 8):
        found &= (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
    return found


def _hashes_of(min_chars: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = b"".join(key[:8] for text in _texts(batch) for key in line_keys(text, min_chars))
            hashes, counts = np.unique(np.frombuffer(heads, np.int64), return_counts=True)
            twice = np.repeat(hashes, np.minimum(counts, 2))  # more than two say no more than two
            yield pa.RecordBatch.from_arrays([pa.array(twice)], ["hash"])

    return run


def _seen_twice(twice_slots: int) -> Callable:
    """Read one piece's hashes through its two filters and return the second."""

    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(PIECE_LINES * SLOTS, bool), np.zeros(twice_slots, bool)
        for batch in batches:
            hashes, counts = np.unique(batch.column("hash").to_numpy().view(np.uint64), return_counts=True)
            before = np.ones(len(hashes), bool)
            for at in _probes(hashes, len(once)):
                before &= once[at]
            for at in _probes(hashes, len(once)):
                once[at] = True
            for at in _probes(hashes[before | (counts > 1)], twice_slots):
                twice[at] = True
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int64()), pa.array([np.packbits(twice).tobytes()])], ["piece", "bits"])

    return run


def repeated_filter(documents: DataFrame, min_chars: int = 1) -> np.ndarray:
    """Packed filters, one row for each piece, of lines that may be in two documents or more."""
    hashes = stored(documents.select("text").mapInArrow(_hashes_of(min_chars), "hash long"), "line-hashes")
    total = hashes.count()
    pieces = total // PIECE_LINES + 1
    slots = max(64, min(SLOTS * total, MAX_TWICE_BITS) // pieces // 8 * 8)
    piece = F.pmod("hash", F.lit(pieces)).alias("piece")
    found = hashes.select(piece, "hash").groupBy("piece").applyInArrow(_seen_twice(slots), "piece long, bits binary")
    bits = np.zeros((pieces, slots // 8), np.uint8)
    for row in found.toLocalIterator():  # MAX_TWICE_BITS bits in all
        bits[row.piece] = np.frombuffer(row.bits, np.uint8)
    return bits


def _marked(documents: DataFrame, bits: np.ndarray, min_chars: int) -> DataFrame:
    """Every document with its number of lines and its suspect lines, written once."""
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(bits)
    lines = pa.list_(pa.struct([("key", pa.binary()), ("lines", pa.list_(pa.int32()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = shared.value
        for batch in batches:
            counts, suspects = [], []
            for text in _texts(batch):
                keys = line_keys(text, min_chars)
                hashes = np.frombuffer(b"".join(key[:8] for key in keys), np.int64)
                piece, hashes = hashes % len(twice), hashes.view(np.uint64)
                held = np.zeros(len(hashes), bool)
                for p in np.unique(piece):
                    held[piece == p] = _holds(twice[p], hashes[piece == p])
                counts.append(text.count(b"\n") + 1)
                suspects.append([{"key": key, "lines": numbers} for (key, numbers), h in zip(keys.items(), held) if h])
            found = [pa.array(counts, pa.int64()), pa.array(suspects, lines), pa.array([bool(s) for s in suspects])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, "n_lines", "suspects", "suspect"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, f"doc_id {kind}, text string, n_lines long, suspects array<struct<key:binary,lines:array<int>>>, suspect boolean"
    )
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    path = new_work_dir(spark, "marked-lines")
    rows.write.partitionBy("suspect").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for text, numbers in zip(_texts(batch), batch.column("dropped").to_pylist()):
            gone = set(numbers)
            kept.append(b"\n".join(line for i, line in enumerate(text.split(b"\n")) if i not in gone))
        columns = dict(zip(batch.schema.names, batch.columns)) | {"text": pa.array(kept, pa.binary()).cast(pa.string())}
        yield pa.RecordBatch.from_arrays([columns[c] for c in ("doc_id", "text", "n_lines", "n_dropped")], ["doc_id", "text", "n_lines", "n_dropped"])


def drop_repeated_lines(documents: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Remove lines that occur in at least ``min_docs`` documents.

    Returns ``doc_id, text, n_lines, n_dropped`` for every row; ``n_lines`` counts before
    removal. Lines are compared without white space at their ends and with ASCII letters in
    lower case; those of fewer than ``min_chars`` characters always stay. ``keep_first``
    spares a line's first occurrence, in the document with the smallest ``doc_id`` (a null
    one first). A null text is an empty one, which has one empty line. Repeated rows are
    documents of their own. Other columns are ignored. An empty table gives an empty result.
    """
    marked = _marked(documents, repeated_filter(documents, min_chars), min_chars)
    suspects = marked.where("suspect").select("row", "doc_id", F.explode("suspects").alias("line")).select("row", "doc_id", "line.*")
    counts = suspects.groupBy("key").agg(F.count("*").alias("n_docs"), F.min(F.struct("doc_id", "row")).alias("first"))
    repeated = stored(counts.where(F.col("n_docs") >= min_docs).select("key", "n_docs", F.col("first.row").alias("first")), "repeated-lines")

    # Lines of very many documents would meet in one task; there are few of them, so they go to the documents.
    hot = F.col("n_docs") * HOT_KEYS > (repeated.agg(F.sum("n_docs")).first()[0] or 0)
    known = suspects.drop("doc_id").join(F.broadcast(repeated.where(hot).drop("n_docs")), "key", "left")
    others = known.where("first is null").drop("first").join(repeated.where(~hot).drop("n_docs"), "key")
    found = known.where("first is not null").unionByName(others)
    if keep_first:
        found = found.withColumn("lines", F.when(F.col("first") == F.col("row"), F.expr("slice(lines, 2, size(lines))")).otherwise(F.col("lines")))
    dropped = found.groupBy("row").agg(F.flatten(F.collect_list("lines")).alias("dropped"))

    touched = marked.where("suspect").select("row", "doc_id", "text", "n_lines").join(dropped, "row", "left")
    touched = touched.withColumn("dropped", F.coalesce("dropped", F.expr("cast(array() as array<int>)")))
    touched = touched.withColumn("n_dropped", F.size("dropped").cast("long"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    touched = touched.mapInArrow(_without_lines, f"doc_id {kind}, text string, n_lines long, n_dropped long")
    untouched = marked.where("not suspect").select("doc_id", "text", "n_lines", F.lit(0).cast("long").alias("n_dropped"))
    return untouched.unionByName(touched)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_sha256`` for every document of a data folder.

    Lines found in ten documents or more are dropped everywhere; the digest is that of the
    text that is left.
    """
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
