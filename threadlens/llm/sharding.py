"""Stable placement of documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size. The
shards take turns, each claiming its next free slot, until the table is full. All shards
get the same number of slots to within one, and when a shard is added or removed, few
slots change hands. Placing a document is then one hash and one array lookup.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.sources.tables import read_table

#: A prime, some hundred times the number of shards, so that shares differ by under 1%.
TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{n:03d}" for n in range(128))


def _number(text: str, limit: int) -> int:
    return int.from_bytes(hashlib.sha256(text.encode()).digest()[:8], "big") % limit


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard number that owns each slot.

    The table depends on the set of names, not on their order. ``size`` must be a prime
    above the number of shards: then every preference order visits all slots.
    """
    names = sorted(set(shards))
    if not names or len(names) != len(shards):
        raise ValueError("shards need distinct names, one at least")
    if size <= len(names) or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime above the number of shards")
    at = [_number(f"offset {name}", size) for name in names]
    step = [_number(f"skip {name}", size - 1) + 1 for name in names]
    owner, free = [-1] * size, size
    while True:
        for shard in range(len(names)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            owner[at[shard]] = shard
            free -= 1
            if not free:
                return owner


def place(documents: DataFrame, key: Column, shards: list[str] = SHARDS, size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, by the hash of ``key``.

    Rows with equal keys share a shard, null keys too. Columns of those names are
    replaced; all others stay. The table travels with the plan as one constant array.
    """
    owners = F.split(F.lit(",".join(map(str, lookup_table(list(shards), size)))), ",").cast("array<int>")
    slot = F.pmod(F.xxhash64(key), F.lit(size)).cast("int")
    placed = documents.withColumn("slot", slot)
    return placed.withColumn("shard", F.get(F.lit(sorted(shards)), F.get(owners, F.col("slot"))))


def write_shards(documents: DataFrame, path: str, key: Column, shards: list[str] = SHARDS, files_per_shard: int = 1) -> None:
    """Write documents into one folder for each shard (``shard=<name>``).

    Rows are spread by slot, so that a shard of any size is written by several tasks.
    """
    placed = place(documents, key, shards)
    placed.repartition(len(shards) * files_per_shard, "shard", F.col("slot") % files_per_shard).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every row of ``documents``: ``doc_id, slot, shard``."""
    documents = read_table(spark, data_dir, "documents")
    return place(documents.select("doc_id"), F.col("doc_id"))
