"""Document quality by naive-Bayes-scaled support vectors over n-gram indicators.

A text is described by which short byte sequences it has, which shows shouting, symbol
noise and table debris in any language, and by how often a word pair is the same word
twice and how long the text is, both in steps. Each indicator is scaled by its log-count ratio
between good and poor texts, the naive Bayes evidence, and a linear classifier with hinge
loss is fitted on the scaled indicators by dual coordinate descent. The fit uses a bounded
sample of labelled rows; scoring is one pass over the documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.byte_arrays import SHORT_SLICE_BYTES, TextSlice, mix, span_hashes, text_slices, word_spans
from threadlens.llm.work_tables import short_batches
from threadlens.sources.tables import read_table

#: The most labelled documents that a fit uses, drawn evenly by the hash of their ids.
SAMPLE_ROWS = 8_000
#: N-grams of one to three bytes are hashed to so many features.
BUCKETS = 1 << 18
#: After these come 16 steps of the share of repeated words and 32 of the length.
FEATURES = BUCKETS + 48
#: Documents scored at least this high are good.
THRESHOLD = 0.7


class Model(NamedTuple):
    """``weights`` per indicator; a score is ``1 / (1 + exp(-(slope * margin + intercept)))``."""

    weights: np.ndarray
    bias: float
    slope: float
    intercept: float


def indicators(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and numbers of the distinct features of each text of a slice."""
    n_rows = len(part.offsets) - 1
    row = np.repeat(np.arange(n_rows), np.diff(part.offsets))
    data, found = part.data.astype(np.int64), []
    grams = data + (1 << 24)
    for n in (1, 2, 3):
        if n > 1:
            grams = (grams[:-1] & 0xFFFFFF) << 8 | data[n - 1 :] | n << 32
        inside = row[: len(grams)] == row[n - 1 :]
        found.append(pd.unique(row[: len(grams)][inside] << 40 | grams[inside]))
    keys = np.concatenate(found)
    buckets = (mix((keys & ((1 << 40) - 1)).astype(np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)

    starts, ends, rows = word_spans(part.data, part.offsets)
    words = span_hashes(part.data, starts, ends)
    again = rows[1:][(words[1:] == words[:-1]) & (rows[1:] == rows[:-1])]
    share = np.bincount(again, minlength=n_rows) / np.maximum(np.bincount(rows, minlength=n_rows), 1)
    steps = np.ceil(share * 15).astype(np.int64)
    lengths = np.log2(np.diff(part.offsets) + 1).astype(np.int64)
    every = np.arange(n_rows)
    return np.concatenate([keys >> 40, every, every]), np.concatenate([buckets, BUCKETS + steps, BUCKETS + 16 + np.minimum(lengths, 31)])


def feature_values(features: np.ndarray, n_features: np.ndarray | int) -> np.ndarray:
    """N-grams share out a unit length among them; the other features weigh one each."""
    return np.where(features < BUCKETS, 1 / np.sqrt(n_features), 1.0)


def margins(part: TextSlice, weights: np.ndarray, bias: float) -> np.ndarray:
    rows, features = indicators(part)
    n = len(part.offsets) - 1
    values = feature_values(features, np.bincount(rows, minlength=n)[rows])
    return np.bincount(rows, weights[features] * values, n) + bias


def _fit_hinge(texts: list[np.ndarray], ratio: np.ndarray, signs: np.ndarray, cost: float = 1.0, epochs: int = 20) -> tuple[np.ndarray, float]:
    """Weights of a linear classifier with hinge loss, by dual coordinate descent.

    The cost of an error is shared out evenly between the two classes.
    """
    weights, bias, alpha = np.zeros(len(ratio)), 0.0, np.zeros(len(texts))
    scaled = [ratio[x] * feature_values(x, len(x)) for x in texts]
    norms = np.array([x @ x + 1 for x in scaled])
    good = (signs > 0).mean()
    most = np.where(signs > 0, 0.5 / good, 0.5 / (1 - good)) * cost
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(texts)):
            gradient = signs[i] * (weights[texts[i]] @ scaled[i] + bias) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), most[i])
            if step := (new - alpha[i]) * signs[i]:
                weights[texts[i]] += step * scaled[i]
                bias += step
                alpha[i] = new
    return weights * ratio, bias


def fit(texts: list[np.ndarray], labels: np.ndarray) -> Model:
    """Fit on the feature numbers of each text; label 1 is good.

    A quarter of the texts is set aside to turn margins into probabilities. With one class
    only, every text gets the share of good labels (0.5 without labels).
    """
    good = np.asarray(labels) == 1
    if len(texts) < 8 or good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.zeros(FEATURES), 0.0, 0.0, float(np.log(share / (1 - share))))
    counts = [np.bincount(np.concatenate([x for x, g in zip(texts, good) if g == side]), minlength=FEATURES) + 1.0 for side in (True, False)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    aside = np.arange(len(texts)) % 4 == 3
    signs = np.where(good, 1.0, -1.0)
    weights, bias = _fit_hinge([x for x, a in zip(texts, aside) if not a], ratio, signs[~aside])
    margin = np.array([weights[x] @ feature_values(x, len(x)) + bias for x, a in zip(texts, aside) if a])
    slope, intercept, target = 1.0, 0.0, good[aside]
    for _ in range(50):  # Newton steps for a logistic curve, with a little weight decay
        p = 1 / (1 + np.exp(-(slope * margin + intercept)))
        x = np.stack([margin, np.ones_like(margin)])
        change = np.linalg.solve((x * (p * (1 - p))) @ x.T + np.eye(2) * 0.1, x @ (p - target) + 0.1 * np.array([slope - 1, intercept]))
        slope, intercept = np.clip([slope - change[0], intercept - change[1]], -20, 20)
    return Model(weights.astype(np.float32), bias, float(slope), float(intercept))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text"), SHORT_SLICE_BYTES):
            rows, features = indicators(part)
            rows, features = np.divmod(np.unique(rows * FEATURES + features), FEATURES)
            ends = np.searchsorted(rows, np.arange(part.last - part.first + 1))
            found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(features, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(part.first, len(found)), found], ["label", "features"])


def fit_documents(labelled: DataFrame) -> Model:
    """Fit on rows ``text, label`` that are already bounded in number."""
    short_batches(labelled.sparkSession)
    table = labelled.select(F.col("label").cast("int").alias("label"), "text").mapInArrow(_describe, "label int, features array<int>").toArrow()
    return fit([x.values.to_numpy() for x in table.column("features")], table.column("label").to_numpy())


def score(text: Column, model: Model) -> Column:
    """The score (0 to 1) of a text column. Only texts go to Python workers, and only scores return."""

    def run(texts: pa.Array) -> pa.Array:
        parts = [margins(part, model.weights, model.bias) for part in text_slices(texts, SHORT_SLICE_BYTES)]
        margin = np.concatenate(parts) if parts else np.zeros(0)
        return pa.array(1 / (1 + np.exp(-(model.slope * margin + model.intercept))))

    return F.arrow_udf(run, "double")(text)


def labelled_sample(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text, label`` of at most ``sample_rows`` labelled ids; ids with two labels are left out."""
    one = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("other"))
    drawn = one.where("label = other").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).select("doc_id", "label")
    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    return texts.dropDuplicates(["doc_id"]).select("text", "label")


def held_out_ids(doc_id: Column) -> Column:
    """A fixed quarter of the ids, kept from training to measure the classifier."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def train(spark: SparkSession, documents: DataFrame, data_dir: str) -> Model:
    """The quality model that the ``labels`` of a data folder teach, without the held-out ids."""
    labels = read_table(spark, data_dir, "labels").where(~held_out_ids(F.col("doc_id")))
    return fit_documents(labelled_sample(documents, labels.select("doc_id", F.col("quality").alias("label"))))


def keep_good(documents: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``documents`` that score at least ``threshold``, with their columns unchanged."""
    short_batches(documents.sparkSession)
    return documents.where(score(F.col("text"), model) >= threshold)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    Null and empty texts are scored alike, by their length alone. ``predicted`` is 1 for
    scores of at least 0.7. Repeated rows are scored each.
    """
    documents = read_table(spark, data_dir, "documents")
    scored = documents.select("doc_id", score(F.col("text"), train(spark, documents, data_dir)).alias("score"))
    return scored.select(
        "doc_id", held_out_ids(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
