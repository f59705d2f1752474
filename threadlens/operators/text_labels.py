"""Label texts with any model that the caller supplies.

A model is a function without arguments that returns the actual labelling function, which
takes an array of texts and returns their labels and confidences. The outer function runs once
in each Python worker, so a large model is loaded there once, from a path that every executor
reaches, and then labels whole batches.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

#: Takes an array of texts; returns an array of labels and one of confidences.
LabelTexts = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

BATCH_SIZE = 1_000

_FOUND = StructType([StructField("label", StringType()), StructField("confidence", DoubleType())])


def label_texts(records: DataFrame, load_model: Callable[[], LabelTexts], batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add ``sentiment`` and ``confidence`` to rows with a non-null ``text``."""

    def make_predict() -> Callable:
        label = load_model()

        def predict(texts: np.ndarray) -> dict[str, np.ndarray]:
            labels, confidences = label(texts)
            return {"label": np.asarray(labels, object), "confidence": np.asarray(confidences, float)}

        return predict

    labelled = predict_batch_udf(make_predict, return_type=_FOUND, batch_size=batch_size)
    found = records.withColumn("_found", labelled(F.col("text")))
    return found.select(*records.columns, F.col("_found.label").alias("sentiment"), F.col("_found.confidence").alias("confidence"))


def word_model(fitted: PipelineModel, prefix: int) -> Callable[[], LabelTexts]:
    """The classifier of ``operators.sentiment_model`` as a model for :func:`label_texts`.

    Only the terms it selected are sent to the workers, with their weights.
    """
    _, _, counts, index, select, regression = fitted.stages
    terms = {counts.vocabulary[at]: place for place, at in enumerate(sorted(select.selectedFeatures))}
    weights, bias = regression.coefficientMatrix.toArray().T, regression.interceptVector.toArray()
    names = np.array(index.labels)

    def load() -> LabelTexts:
        letters = re.compile(r"[^\W\d_]+")

        def label(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            margins = np.tile(bias, (len(texts), 1))
            for row, text in enumerate(texts):
                words = set(letters.findall(text.lower()))
                words |= {f"{prefix}:{word[:prefix]}" for word in words if len(word) >= prefix}
                margins[row] += weights[[terms[word] for word in words if word in terms]].sum(axis=0)
            odds = np.exp(margins - margins.max(axis=1, keepdims=True))
            shares = odds / odds.sum(axis=1, keepdims=True)
            return names[shares.argmax(axis=1)], shares.max(axis=1)

        return label

    return load
