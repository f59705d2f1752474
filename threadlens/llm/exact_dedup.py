"""Exact deduplication of documents by content-defined chunk recipes.

A text is cut where its own bytes say so, so equal passages give equal chunks wherever
they stand. Each chunk becomes a short identifier, checked against a cryptographic digest
of its bytes, and a document becomes the ordered list of its chunk identifiers. Documents
are equal when these lists are equal. Text is read once and never shuffled: only digests
move, so one very long document costs no more than its list.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.byte_arrays import BYTE_CODES, span_hashes, text_slices
from threadlens.llm.work_tables import look_up
from threadlens.session import new_work_dir
from threadlens.sources.tables import read_table

#: A cut depends on this many bytes before it.
WINDOW = 16
#: One position in so many is a cut, on average.
MEAN_CHUNK = 2048
#: Stretches without a cut (one repeated character, say) are cut at this stride.
MAX_CHUNK = 65_536


def chunk_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the chunks of a slice of texts; no chunk spans two texts."""
    rolled = BYTE_CODES[data].astype(np.uint32)
    for shift in (1, 2, 4, 8):
        shifted = rolled[:-shift] << np.uint32(shift)
        rolled[shift:] += shifted
    cuts = np.flatnonzero((rolled >> np.uint32(8)) % np.uint32(MEAN_CHUNK) == 0) + 1
    row = np.searchsorted(offsets, cuts, "right") - 1
    cuts = cuts[cuts - offsets[row] >= WINDOW]  # the window lies within the text
    cuts = np.union1d(cuts, offsets)
    extra = [np.arange(cuts[i] + MAX_CHUNK, cuts[i + 1], MAX_CHUNK) for i in np.flatnonzero(np.diff(cuts) > MAX_CHUNK)]
    cuts = np.union1d(cuts, np.concatenate(extra)) if extra else cuts
    return cuts[:-1], cuts[1:]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            raw, offsets = part.data.tobytes(), part.offsets
            starts, ends = chunk_bounds(part.data, offsets)
            strong = [hashlib.blake2b(raw[a:b], digest_size=24).digest() for a, b in zip(starts.tolist(), ends.tolist())]
            firsts = pa.array(np.searchsorted(starts, offsets), pa.int32())
            ids = span_hashes(part.data, starts, ends).view(np.int64)
            chunks = pa.StructArray.from_arrays([pa.array(ids), pa.array(strong, pa.binary())], ["id", "digest"])
            whole = [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            rows = batch.slice(part.first, part.last - part.first)
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), rows.column("doc_id"), pa.array(whole, pa.string()), pa.ListArray.from_arrays(firsts, chunks)],
                ["row", "doc_id", "text_sha256", "chunks"],
            )


def cut_documents(documents: DataFrame) -> DataFrame:
    """``row, doc_id, text_sha256, chunks`` for every document; a null text has no chunks."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        _cut, f"row long, doc_id {kind}, text_sha256 string, chunks array<struct<id:long,digest:binary>>"
    )


def recipes(cut: DataFrame) -> DataFrame:
    """``row, recipe``: each document's ordered list of verified chunk identifiers.

    An identifier stands for one content only: where two contents share a 64-bit hash,
    their place among the digests of that hash tells them apart.
    """
    chunks = cut.select("row", F.posexplode("chunks").alias("place", "chunk")).select("row", "place", "chunk.*")
    contents = chunks.groupBy("id").agg(F.sort_array(F.collect_set("digest")).alias("digests"))
    verified = look_up(chunks, contents, "id").select(
        "row", F.struct("place", "id", F.array_position("digests", F.col("digest")).alias("content")).alias("step")
    )
    steps = verified.groupBy("row").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return steps.select("row", F.transform("steps", lambda s: F.struct(s["id"], s["content"])).alias("recipe"))


def deduplicate(documents: DataFrame) -> DataFrame:
    """Group equal texts; of each group the row with the largest ``doc_id`` stays.

    Returns one row for each input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``. Null and empty texts are equal to one another. Of repeated rows with
    the same ``doc_id`` exactly one is kept; a null ``doc_id`` ranks lowest. Other columns
    are ignored. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "chunks")
    cut_documents(documents).write.parquet(path)
    cut = spark.read.parquet(path)
    rows = cut.select("row", "doc_id", "text_sha256").join(recipes(cut), "row", "left")
    rows = rows.withColumn("recipe", F.coalesce("recipe", F.expr("cast(array() as array<struct<id:long,content:long>>)")))
    groups = rows.groupBy("recipe").agg(F.max(F.struct("doc_id", "row")).alias("stays"), F.count("*").alias("group_size"))
    return look_up(rows, groups, "recipe").select(
        "doc_id",
        F.col("stays.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among the ``documents`` of a data folder."""
    return deduplicate(read_table(spark, data_dir, "documents"))
