"""Readers for the forum tables, in batch and as streams.

Each table is a Parquet dataset named ``<name>.parquet`` inside a data folder
(a single file or a folder of parts). Message logs can also come from Kafka,
with the same ``key, value, topic, partition, offset, timestamp`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The watch list and the polarity list are small, caller-maintained lists. They
# are read to the driver to build one regex or one map literal; this bound keeps
# that read safe.
MAX_LIST_ENTRIES = 100_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one forum table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table of a data folder as a file stream, be it one file or a folder of parts.

    The path is written as a pattern because a file stream takes a plain path for a folder.
    Continuous feeds land in their own folder and are read with :func:`stream_folder`.
    """
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{data_dir.rstrip('/')}/{{{name}.parquet}}")


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a landing folder of Parquet files as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """Subscribe to a Kafka topic; the columns match the message-log tables.

    Starts from the earliest offset by default so that a new query does not
    miss messages published before it started.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def ordered_terms(watch_terms: DataFrame) -> list[str]:
    """The caller's lexicon: terms ordered by position, as a Python list."""
    rows = (
        watch_terms.where(F.col("term").isNotNull())
        .orderBy("position")
        .select("term")
        .limit(MAX_LIST_ENTRIES + 1)
        .collect()
    )
    if len(rows) > MAX_LIST_ENTRIES:
        raise ValueError(f"the watch list holds more than {MAX_LIST_ENTRIES} terms")
    return [r.term for r in rows]


def read_lexicon(spark: SparkSession, data_dir: str) -> list[str]:
    """The ordered watch list stored in a data folder."""
    return ordered_terms(read_table(spark, data_dir, "watch_terms"))
