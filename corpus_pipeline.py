"""From raw documents to token files for training a language model.

Five stages, each over all that the one before it kept: poor texts go, one of each group of
similar texts stays, texts with benchmark passages go, languages are mixed to their target
shares, and the rest is written as compressed token files. Every stage's result is written
to the shared folder, so a run that loses executors repeats one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.llm import decontamination, jaccard_join, mixing, quality_classifier, token_files
from threadlens.llm.work_tables import stored
from threadlens.sources.tables import read_table


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier taught by ``labels`` finds good."""
    return quality_classifier.keep_good(docs, quality_classifier.train(spark, docs, data_dir))


def different_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return jaccard_join.keep_one(docs)


def clean_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of ``benchmark``."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mixed_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, those of scarce languages more than once."""
    return mixing.mix_documents(docs, mixing.LANGUAGE_SHARES)


def token_output(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the corpus, and what they hold of each document."""
    return token_files.encode_documents(docs)


STAGES = [
    ("quality", good_texts),
    ("near duplicates", different_texts),
    ("decontamination", clean_texts),
    ("mixing", mixed_texts),
    ("token output", token_output),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
