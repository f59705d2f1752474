"""Language-model scores of documents by prediction by partial matching over bytes.

The model is a trie of byte contexts with the counts of what followed them in the training
documents. A byte is predicted from its longest known context; when it never followed that
context, the model escapes to the next shorter one, leaving out the bytes it has just ruled
out. A document's score is the log-probability of its bytes and its end: the negated
length, in digits, of the code that the model would give it.

The trie grows with the corpus, so no machine holds it whole. Documents are dealt into
blocks of a bounded size. A block hands in each context (and word) it holds once, with its
count; prices are worked out for each sub-trie by itself; and every block gets back the
prices of what it holds, and no others. A unigram word model with add-one smoothing is
scored alongside as a baseline.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.byte_arrays import LOWER, TextSlice, span_hashes, text_slices, word_counts, word_spans
from threadlens.session import new_work_dir
from threadlens.sources.tables import read_table

#: Longest context, in bytes.
ORDER = 4
#: Bytes that never occur in UTF-8 stand for "before the text" and "end of the text".
BEFORE, END = 0xFE, 0xFF
#: Bytes of text in a block.
BLOCK_BYTES = 16 << 20
#: Sub-tries are priced in bundles of about this many nodes.
BUNDLE_NODES = 100_000
#: Keys below zero are word hashes, the others contexts with the byte that follows.
WORD = np.int64(-(2**63))
END_OF_WORDS = int(WORD)


def context_keys(part: TextSlice) -> np.ndarray:
    """Each byte and each end of the texts, as the lowest byte of a number with its context above."""
    rows, lengths = len(part.offsets) - 1, np.diff(part.offsets)
    row = np.repeat(np.arange(rows), lengths)
    padded = np.full(len(part.data) + rows * (ORDER + 1), BEFORE, np.int64)
    padded[np.arange(len(part.data)) + row * (ORDER + 1) + ORDER] = part.data
    padded[part.offsets[1:] + np.arange(1, rows + 1) * (ORDER + 1) - 1] = END
    keys = padded[ORDER:].copy()
    for back in range(1, ORDER + 1):
        keys |= padded[ORDER - back : -back] << np.int64(8 * back)
    return keys[(keys & 255) != BEFORE]


def word_keys(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Keys and row numbers of the lower-cased words of the texts."""
    data = LOWER[part.data]
    starts, ends, rows = word_spans(data, part.offsets)
    return span_hashes(data, starts, ends).view(np.int64) | WORD, rows


def _count(documents: pa.Table) -> pa.Table:
    """Each key of a block once, with its number of occurrences in training documents."""
    keys, counts = [np.array([END_OF_WORDS])], [np.array([0])]
    for batch in documents.to_batches():
        learn = ~batch.column("held_out").to_numpy(zero_copy_only=False)
        counts[0] += learn.sum()
        for part in text_slices(batch.column("text")):
            trains = learn[part.first : part.last]
            words, rows = word_keys(part)
            for found, weights in (
                (context_keys(part), np.repeat(trains, np.diff(part.offsets) + 1)),
                (words, trains[rows]),
            ):
                codes, unique = pd.factorize(found)
                keys.append(unique)
                counts.append(np.bincount(codes, weights, len(unique)).astype(np.int64))
    codes, unique = pd.factorize(np.concatenate(keys))
    totals = np.bincount(codes, np.concatenate(counts), len(unique)).astype(np.int64)
    block = np.full(len(unique), documents.column("block")[0].as_py(), np.int64)
    return pa.table({"block": block, "key": unique, "n": totals})


def code_prices(keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of the model's probability of each key's last byte after its context.

    ``keys`` and ``counts`` hold whole sub-tries: all keys of the corpus that share their
    last two context bytes. ``pairs[a, b]`` counts byte b after byte a in the corpus. An
    escape from a context with n occurrences of m different bytes has probability m / (n + m).
    """
    last, before = keys & 255, (keys >> 8) & 255
    price, unknown = np.zeros(len(keys)), np.ones(len(keys), bool)

    def code(count: np.ndarray, total: np.ndarray, kinds: np.ndarray) -> None:
        """Price the keys that this order knows; the others pay for an escape, if one was possible."""
        weight = np.maximum(total + kinds, 1)
        known, escapes = unknown & (count > 0), unknown & (count == 0) & (kinds > 0)
        price[known] += np.log10(count[known] / weight[known])
        price[escapes] += np.log10(kinds[escapes] / weight[escapes])
        unknown[known] = False

    ruled_out, longer = np.zeros(len(keys)), None
    for order in range(ORDER, 0, -1):
        if order > 1:
            suffix = keys & ((1 << 8 * (order + 1)) - 1)
            _, first, node = np.unique(suffix, return_index=True, return_inverse=True)
            node_count = np.bincount(node, counts)
            _, context = np.unique(suffix[first] >> 8, return_inverse=True)
            count = node_count[node]
            total = np.bincount(context, node_count)[context][node]
            kinds = np.bincount(context, node_count > 0)[context][node]
        else:
            count, total, kinds = pairs[before, last], pairs.sum(1)[before], (pairs > 0).sum(1)[before]
        if longer:  # occurrences here of the bytes that the longer context has ruled out
            firsts, contexts, seen, nodes = longer
            total = total - np.bincount(contexts, np.where(seen, count[firsts], 0))[contexts][nodes]
        code(count, total, kinds - ruled_out)
        ruled_out = kinds
        longer = (first, context, node_count > 0, node) if order > 1 else None
    singles = pairs.sum(0)
    code(singles[last], singles.sum() - ((pairs > 0) @ singles)[before], (singles > 0).sum() - ruled_out)
    price[unknown] -= np.log10(256 - (singles > 0).sum())
    return price


def _price(pairs: np.ndarray):
    def price(nodes: pa.Table) -> pa.Table:
        keys, counts = nodes.column("key").to_numpy(), nodes.column("n").to_numpy()
        return pa.table({"key": keys, "value": code_prices(keys, counts, pairs)})

    return price


def _score(train_tokens: int, vocabulary: int):
    def score(documents: pa.Table, prices: pa.Table) -> pa.Table:
        order = np.argsort(prices.column("key").to_numpy())
        keys, values = prices.column("key").to_numpy()[order], prices.column("value").to_numpy()[order]
        scored = []
        for batch in documents.to_batches():
            for part in text_slices(batch.column("text")):
                n = part.last - part.first
                codes, unique = pd.factorize(context_keys(part))
                bits = values[np.searchsorted(keys, unique)][codes]
                starts = part.offsets[:-1] + np.arange(n)
                words, rows = word_keys(part)
                words, rows = np.r_[words, np.full(n, WORD)], np.r_[rows, np.arange(n)]
                codes, unique = pd.factorize(words)
                seen = values[np.searchsorted(keys, unique)][codes]
                base = np.log10((seen + 1) / (train_tokens + vocabulary + 1))
                kept = batch.slice(part.first, n)
                scored.append(
                    pa.table(
                        {
                            "doc_id": kept.column("doc_id"),
                            "held_out": kept.column("held_out"),
                            "n_tokens": word_counts(rows, n),
                            "n_known": np.bincount(rows, seen > 0, n).astype(np.int64),
                            "train_tokens": np.full(n, train_tokens, np.int64),
                            "base_score": np.bincount(rows, base, n),
                            "score": np.add.reduceat(bits, starts),
                            "n_bytes": np.diff(part.offsets),
                        }
                    )
                )
        return pa.concat_tables(scored)

    return score


def score_documents(documents: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Learn from the documents outside ``held_out`` and score every document.

    Returns for each row: ``doc_id``; ``held_out``; ``n_tokens``, its words and one end;
    ``n_known``, those that training documents have; ``train_tokens``, the number of tokens
    learned from; ``base_score`` and ``score``, log10 probabilities under the word model and
    the byte model; ``n_bytes``. A null text is an empty one: its only token is the end.
    A null ``held_out`` counts as false. Repeated rows are scored, and learned from, each.
    With no documents to learn from, every byte has the same probability.
    """
    spark = documents.sparkSession
    dealt = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = dealt.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    counts_path, totals_path, prices_path = (new_work_dir(spark, name) for name in ("contexts", "trie", "prices"))
    dealt.groupBy("block").applyInArrow(_count, "block long, key long, n long").write.parquet(counts_path)
    held = spark.read.parquet(counts_path)
    held.groupBy("key").agg(F.sum("n").alias("n")).write.parquet(totals_path)
    totals = spark.read.parquet(totals_path)
    words, nodes = totals.where("key < 0"), totals.where("key >= 0")

    known = words.where("n > 0").agg(F.sum("n"), F.count("*")).first()
    # At most 65,536 rows: one for each pair of byte values.
    pairs, size = np.zeros((256, 256), np.int64), 0
    pair = F.expr("shiftright(key, 8) & 65535")  # the last two context bytes: the root of a sub-trie
    for row in nodes.groupBy(F.expr("key & 65535").alias("pair")).agg(F.sum("n").alias("n"), F.count("*").alias("size")).collect():
        pairs[row["pair"] >> 8, row["pair"] & 255] = row["n"]
        size += row["size"]
    bundle = F.pmod(F.xxhash64(pair), F.lit(size // BUNDLE_NODES + 1))
    priced = nodes.groupBy(bundle).applyInArrow(_price(pairs), "key long, value double")
    priced.unionByName(words.select("key", F.col("n").cast("double").alias("value"))).write.parquet(prices_path)

    prices = held.select("block", "key").join(spark.read.parquet(prices_path), "key")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return (
        dealt.groupBy("block")
        .cogroup(prices.groupBy("block"))
        .applyInArrow(
            _score(known[0] or 0, known[1]),
            f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double, n_bytes long",
        )
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents``; one in seven, by its id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, data_dir, "documents"), held_out)
