"""Ranked search of a corpus for many query texts at once, by dense matrix products.

The terms of the queries form a compact vocabulary. One pass over the documents keeps the
counts of these terms only. Scoring multiplies tiles of two matrices, term weights by query
and term impacts by document, with the BLAS library behind NumPy. All entries are whole
numbers and a tile covers so few terms that its partial sums stay below 2**53, where
float64 is exact; the partial sums are added as 64-bit integers. Scores are therefore the
same however the work is dealt, and equal scores are true ties.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.llm.work_tables import stored
from threadlens.sources.tables import read_table

#: ASCII letters and digits, and everything beyond ASCII, in lower-cased UTF-8.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")

#: Repeats of a term in a document matter less the more there are: half the impact at 0.8 for mean length.
SATURATION = 8
#: How far (in percent) a document's length lowers its impacts.
LENGTH_SHARE = 90
#: Impacts are below this: a whole number for 1.0.
UNIT = 1_000_000

#: Queries searched together, documents of a tile, and terms of a tile. A weight is below
#: 2**16 and an impact at most UNIT < 2**20, so sums over 2**11 terms stay below 2**47.
QUERY_BLOCK, DOCUMENT_TILE, TERM_TILE = 512, 1024, 2048


class Queries(NamedTuple):
    """A block of queries: entry i says that query ``query[i]`` has vocabulary term ``term[i]``."""

    ids: list
    vocabulary: dict[bytes, int]
    query: np.ndarray
    term: np.ndarray


def terms_of(text: str | None) -> list[bytes]:
    return TERM.findall((text or "").encode().lower())


def read_queries(rows: list[tuple]) -> Queries:
    vocabulary: dict[bytes, int] = {}
    entries = [(i, vocabulary.setdefault(t, len(vocabulary))) for i, (_, text) in enumerate(rows) for t in dict.fromkeys(terms_of(text))]
    query, term = np.array(entries, np.int64).reshape(-1, 2).T
    return Queries([row[0] for row in rows], vocabulary, query, term)


def _count_terms(vocabulary: dict[bytes, int]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, terms, counts = [], [0], [], []
            for text in batch.column("text").cast(pa.large_binary()):
                found = TERM.findall((text.as_py() or b"").lower())
                known = [(vocabulary[t], n) for t, n in Counter(found).items() if t in vocabulary]
                lengths.append(len(found))
                terms.extend(t for t, _ in known)
                counts.extend(n for _, n in known)
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists], ["doc_id", "length", "terms", "counts"])

    return run


def impacts(counts: np.ndarray, discount: np.ndarray) -> np.ndarray:
    """Whole-number impact of terms by their counts in documents of a given length discount."""
    return UNIT * 1000 * counts // (1000 * counts + SATURATION * discount)


def tile_scores(queries: Queries, weights: np.ndarray, rows: np.ndarray, terms: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """Scores of a tile's documents (columns) for each query (rows)."""
    scores = np.zeros((len(queries.ids), n_rows), np.int64)
    for first in range(0, len(weights), TERM_TILE):
        width = min(TERM_TILE, len(weights) - first)
        by_query, by_document = np.zeros((len(queries.ids), width)), np.zeros((width, n_rows))
        own = (queries.term >= first) & (queries.term < first + width)
        by_query[queries.query[own], queries.term[own] - first] = weights[queries.term[own]]
        own = (terms >= first) & (terms < first + width)
        by_document[terms[own] - first, rows[own]] = values[own]
        scores += (by_query @ by_document).astype(np.int64)
    return scores


def _best(queries: Queries, weights: np.ndarray, k: int) -> Callable:
    """Candidates for the top k: in each tile, the best k whose scores can still matter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.ones((len(queries.ids), k), np.int64)  # the k best scores so far; a score of 0 never counts
        for batch in batches:
            for first in range(0, batch.num_rows, DOCUMENT_TILE):
                tile = batch.slice(first, DOCUMENT_TILE)
                tile = tile.take(pc.sort_indices(tile, [("doc_id", "ascending")], null_placement="at_start"))
                lists, discount = tile.column("terms"), tile.column("discount").to_numpy()
                rows = np.repeat(np.arange(len(tile)), lists.value_lengths().to_numpy())
                counts = tile.column("counts").flatten().to_numpy().astype(np.int64)
                scores = tile_scores(queries, weights, rows, lists.flatten().to_numpy(), impacts(counts, discount[rows]), len(tile))
                order = np.argsort(-scores, axis=1, kind="stable")[:, :k]  # equal scores stay in order of doc_id
                top = np.take_along_axis(scores, order, 1)
                query, place = np.nonzero(top >= best[:, -1:])
                best = -np.sort(-np.concatenate([best, top], axis=1), axis=1)[:, :k]
                columns = [pa.array(query, pa.int32()), tile.column("doc_id").take(pa.array(order[query, place])), pa.array(top[query, place])]
                yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return run


def _search_block(documents: DataFrame, queries: Queries, k: int) -> DataFrame:
    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()
    counted = documents.select("doc_id", "text").mapInArrow(
        _count_terms(queries.vocabulary), f"doc_id {kind}, length long, terms array<int>, counts array<int>"
    )
    counted = stored(counted, "term-counts")
    n, total = counted.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(queries.vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each query term
        weights[row["term"]] = math.floor(1000 * math.log((2 * n + 2) / (2 * row["count"] + 1)))
    discount = F.expr(f"{100 - LENGTH_SHARE} + ({LENGTH_SHARE} * length * {n}L) div {max(total, 1)}L").alias("discount")
    found = counted.where("size(terms) > 0").select("doc_id", "terms", "counts", discount)
    found = found.mapInArrow(_best(queries, weights, k), f"query int, doc_id {kind}, score long")
    first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, q) for i, q in enumerate(queries.ids)], "query int, item_id string")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query: ``item_id, rank, doc_id, score``.

    ``queries`` has ``item_id, text``. A document's score sums, over the query's different
    terms, a weight that is higher for rarer terms times an impact that grows with the
    term's count and falls with the document's length. Documents without any term of the
    query are not returned. Equal scores rank by ``doc_id``, a null one first; repeated rows
    of documents and queries are ranked each. A null text has no terms. Other columns are
    ignored. Queries are searched in blocks, so any number of them can be asked.
    """
    kind = queries.schema["item_id"].dataType
    numbered = stored(queries.select(F.col("item_id").cast("string").alias("item_id"), "text").withColumn("at", F.monotonically_increasing_id()), "queries")
    results, block = [], []
    for row in numbered.orderBy("at").toLocalIterator():
        block.append((row.item_id, row.text))
        if len(block) == QUERY_BLOCK:
            results.append(_search_block(documents, read_queries(block), k))
            block = []
    if block or not results:
        results.append(_search_block(documents, read_queries(block), k))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.withColumn("item_id", F.col("item_id").cast(kind))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each ``benchmark`` item, to look for leaks beyond exact passages."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
