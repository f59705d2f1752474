"""Documents as compressed files of token ids, and back.

Texts are tokenized, joined in the order of their ids and written as a table of blocks.
A block holds whole documents, is coded by itself and carries checksums, so that a reader
can start at any block and tell a damaged one. Spark writes the files, which makes each of
them complete or absent when executors are lost.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadlens.llm.byte_arrays import LOWER, span_hashes, text_slices, word_spans
from threadlens.llm.token_codec import decode, encode
from threadlens.llm.work_tables import short_batches
from threadlens.session import new_work_dir
from threadlens.sources.tables import read_table

#: Ids in a block, unless a single document has more.
BLOCK_IDS = 1 << 20
#: Ends each document.
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
#: Pieces of words whose ids a worker remembers; beyond that it forgets the older half.
MOST_PIECES = 500_000

#: Kinds of bytes: 1 for letters, 2 for digits, 3 for punctuation; 0 stands for all that may
#: belong together with its neighbours (contractions, special tokens, letters beyond ASCII).
_KINDS = np.zeros(256, np.uint8)
_KINDS[33:127] = 3
_KINDS[48:58] = 2
_KINDS[65:91] = _KINDS[97:123] = 1
_KINDS[[ord("'"), ord("|")]] = 0


class Pieces:
    """The 16-bit ids of the pieces that a worker has met, in arrays sorted by the pieces' hashes.

    ``ids`` has the end of a text first and then the ids of each piece, older pieces before newer ones.
    """

    def __init__(self) -> None:
        self.hashes, self.firsts, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.ids = np.array([END_ID], np.uint16)

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        """The positions of those ``hashes`` that are not known."""
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        return np.flatnonzero(~known)

    def add(self, hashes: np.ndarray, spelled: list[list[int]]) -> None:
        """Remember different pieces that are all new."""
        lengths = np.fromiter(map(len, spelled), np.int32, len(spelled))
        firsts = (len(self.ids) + np.cumsum(lengths) - lengths).astype(np.int32)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(spelled), np.uint16, lengths.sum())])
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.firsts, self.lengths = np.insert(self.firsts, at, firsts[order]), np.insert(self.lengths, at, lengths[order])

    def forget_older_half(self) -> None:
        cut = int(np.median(self.firsts))
        kept = self.firsts >= cut
        cut = int(self.firsts[kept].min())
        self.hashes, self.firsts, self.lengths = self.hashes[kept], self.firsts[kept] - np.int32(cut - 1), self.lengths[kept]
        self.ids = np.concatenate([self.ids[:1], self.ids[cut:]])


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> tuple[Tokenizer, Pieces]:
    """The tokenizer of a worker and the pieces it has met."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path), Pieces()


def _spell(tokenizer: Tokenizer, pieces: list[str]) -> Iterator[list[int]]:
    """The ids of each piece. Lower-case ASCII words are as the model wants them and go straight to it."""
    plain = [p.isascii() and p.isalpha() and p.islower() for p in pieces]
    others = iter(tokenizer.encode_batch_fast([p for p, direct in zip(pieces, plain) if not direct], add_special_tokens=False))
    model = tokenizer.model
    for piece, direct in zip(pieces, plain):
        yield [token.id for token in model.tokenize(piece)] if direct else next(others).ids


def _cuts(data: np.ndarray) -> np.ndarray:
    """Where the tokenizer splits words at any rate: around digits, and between letters and punctuation."""
    kinds = _KINDS[data]
    before, after = kinds[:-1], kinds[1:]
    return np.flatnonzero((before > 0) & (after > 0) & ((before != after) | (after == 2))) + 1


def tokenize(column: pa.Array, path: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of a text column: first row, ids of all its texts, end of each text's ids.

    The tokenizer must drop white space and keep letters, each digit and punctuation apart, as
    ``word_bpe_49k.json`` does: the ids of a text are then those of such pieces, and each
    different piece is tokenized once.
    """
    tokenizer, known = _tokenizer(path)
    for part in text_slices(column):
        raw = part.data.tobytes()
        # Case makes no difference to the ids, unless lowering it would make up a special token.
        data = part.data if b"<|" in raw else LOWER[part.data]
        starts, ends, rows = word_spans(data, part.offsets, _cuts(data))
        codes, unique = pd.factorize(span_hashes(data, starts, ends))
        if len(known.hashes) > MOST_PIECES:
            known.forget_older_half()
        new = known.missing(unique)
        if len(new):
            at = np.full(len(unique), -1)
            at[codes[::-1]] = np.arange(len(codes))[::-1]  # where each piece stands first
            raw = data.tobytes()
            pieces = [raw[a:b].decode() for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist())]
            known.add(unique[new], list(_spell(tokenizer, pieces)))
        slots = np.searchsorted(known.hashes, unique)
        firsts, lengths = np.append(known.firsts[slots], 0).astype(np.int64), np.append(known.lengths[slots], 1).astype(np.int64)
        n_rows = part.last - part.first
        words = np.insert(codes, np.searchsorted(rows, np.arange(n_rows), "right"), len(unique))
        size = lengths[words]
        stops = np.cumsum(size)
        ids = known.ids[np.repeat(firsts[words] - stops + size, size) + np.arange(stops[-1])]
        yield part.first, ids, stops[np.flatnonzero(words == len(unique))]


def _write(path: str, block_ids: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        docs, lengths, ids, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            joined = np.concatenate(ids)
            lists = [pa.array([0, n], pa.int32()) for n in (sum(map(len, docs)), sum(map(len, lengths)))]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([before], pa.int64()),
                    pa.array([len(joined)], pa.int64()),
                    pa.ListArray.from_arrays(lists[0], pa.concat_arrays(docs)),
                    pa.ListArray.from_arrays(lists[1], pa.array(np.concatenate(lengths))),
                    pa.array([encode(joined)], pa.binary()),
                ],
                ["part", "before", "n_tokens", "doc_ids", "lengths", "ids"],
            )

        for batch in batches:
            for first, found, stops in tokenize(batch.column("text"), path):
                begin, done = 0, 0
                while done < len(stops):
                    # Whole documents, as many as the block still has room for, at least one.
                    upto = max(int(np.searchsorted(stops, begin + block_ids - held, "right")), done + (held == 0))
                    if upto > done:
                        docs.append(batch.column("doc_id").slice(first + done, upto - done))
                        lengths.append(np.diff(stops[done:upto], prepend=begin))
                        ids.append(found[begin : stops[upto - 1]])
                        held += int(stops[upto - 1]) - begin
                        begin, done = int(stops[upto - 1]), upto
                    if done < len(stops):
                        yield block()
                        before, docs, lengths, ids, held = before + held, [], [], [], 0
        if held:
            yield block()

    return run


def write_tokens(documents: DataFrame, path: str, tokenizer_path: str, block_ids: int = BLOCK_IDS) -> None:
    """Write ``documents`` (``doc_id, text``) to ``path`` as blocks in ascending ``doc_id`` order.

    A null text is an empty one: its only id is the end. A null ``doc_id`` comes first, and
    repeated ones stand next to each other. Other columns are ignored.
    """
    short_batches(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()
    keys = [F.col("doc_id"), F.xxhash64("text")]
    ordered = documents.select("doc_id", "text").repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.mapInArrow(
        _write(tokenizer_path, block_ids),
        f"part int, before long, n_tokens long, doc_ids array<{kind}>, lengths array<long>, ids binary",
    ).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            lengths = row.column("lengths").flatten().to_numpy()
            raw = decode(row.column("ids")[0].as_py()).astype("<u4")
            stops = np.cumsum(lengths)
            sums = [zlib.crc32(raw[a:b]) for a, b in zip((stops - lengths).tolist(), stops.tolist())]
            start = row.column("before")[0].as_py() + stops - lengths
            part = np.full(len(lengths), row.column("part")[0].as_py(), np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), row.column("doc_ids").flatten(), pa.array(start), pa.array(lengths), pa.array(sums, pa.int64())],
                ["part", "doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """What the files at ``path`` hold of each document, from decoding every block.

    Returns ``doc_id``; ``start``, the number of ids of all documents before it;
    ``n_tokens``; and ``ids_crc32``, the checksum of its ids as little-endian 32-bit numbers.
    """
    blocks = spark.read.parquet(path)
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    documents = blocks.mapInArrow(_read, f"part int, doc_id {kind}, start long, n_tokens long, ids_crc32 long")
    # One row for each written file, not for each block or document.
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))
    return documents.join(F.broadcast(firsts), "part").select("doc_id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def encode_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write documents to new token files in the shared folder and digest what these hold."""
    path = new_work_dir(documents.sparkSession, "tokens")
    write_tokens(documents, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_digests(documents.sparkSession, path)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all ``documents``, read back."""
    return encode_documents(read_table(spark, data_dir, "documents"))
