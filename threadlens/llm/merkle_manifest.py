"""Merkle manifest of a table: one digest for all of it, and a proof for each row.

Rows are digested into leaves and every group of rows gets a tree of fixed fan-out over its
leaves in key order; the groups' roots are the leaves of one more tree. Work is dealt by
superblock, a stretch of consecutive leaves whose subtree fits one task. Going up, each
superblock is reduced to its root, and these roots form the next, much shorter level.
Coming down, the leaves of a superblock meet the digests outside it that their proofs need,
and one task finishes its subtree, joins the proofs and folds them. No task holds more than
a superblock and no step depends on the size of a group.

A proof is text with one word for each level, from the leaf up: the digests of the nodes
hashed together, with ``*`` where the proven node's own digest goes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.llm.work_tables import stored
from threadlens.sources.tables import read_table

#: So many consecutive nodes are hashed into one.
FANOUT = 8
#: Levels that one task reduces: a superblock has FANOUT ** BLOCK_LEVELS leaves at most.
BLOCK_LEVELS = 4

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of values written as byte length, colon and value, or ``-`` for a null."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(leaf: str, proof: str) -> str:
    """The root that a leaf and its proof lead to."""
    for step in proof.split():
        leaf = digest(step.replace("*", leaf))
    return leaf


def subtree(leaves: list[str], size: int, height: int) -> list[list[str]]:
    """Levels of a superblock's subtree, leaves first, in a tree of ``size`` leaves."""
    levels = [leaves]
    while size > 1 and len(levels) <= height:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
        size = -(-size // FANOUT)
    return levels


def subtree_proofs(levels: list[list[str]], outer: str) -> list[str]:
    """The proof of each leaf of a subtree, given that of its root."""
    proofs = [outer]
    for level in reversed(levels[:-1]):
        below = []
        for i, _ in enumerate(level):
            first = i - i % FANOUT
            run = level[first : first + FANOUT]
            run[i - first] = "*"
            below.append(f"{''.join(run)} {proofs[i // FANOUT]}".rstrip())
        proofs = below
    return proofs


def _placed(nodes: DataFrame) -> DataFrame:
    """Add to ``tree, key, digest, ...`` each node's ``place`` in its tree and the tree's ``size``.

    Nodes are sorted across the cluster by ranges of tree and key, so a large tree is spread over many
    tasks. Only one row for each range and tree is summed up to number them.
    """
    ordered = nodes.repartitionByRange("tree", "key", "digest").sortWithinPartitions("tree", "key", "digest")
    ordered = stored(ordered.withColumn("at", F.monotonically_increasing_id()), "ordered-nodes")
    ordered = ordered.withColumn("part", F.shiftright("at", 33))
    parts = ordered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ordered.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _reduce(height: int) -> Callable:
    def run(superblock: pd.DataFrame) -> pd.DataFrame:
        nodes, block = superblock.sort_values("place"), FANOUT**height
        tree, place, size = nodes["tree"].iat[0], int(nodes["place"].iat[0]), int(nodes["size"].iat[0])
        root = subtree(nodes["digest"].tolist(), size, height)[-1][0]
        return pd.DataFrame({"tree": [tree], "place": [place // block], "size": [-(-size // block)], "digest": [root]})

    return run


def _prove(height: int) -> Callable:
    def run(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        """Finish one superblock: reduce it, join its nodes' proofs and fold the digests received."""
        nodes = nodes.sort_values("place")
        levels = subtree(nodes["digest"].tolist(), int(nodes["size"].iat[0]), height)
        nodes["proof"] = subtree_proofs(levels, outer["proof"].iat[0])
        nodes["subroot"], nodes["root"] = outer["subroot"].iat[0], outer["root"].iat[0]
        nodes["folded_root"] = [fold(r, p) if r else None for r, p in zip(nodes["received"], nodes["proof"])]
        return nodes[["key", "tree", "place", "digest", "proof", "subroot", "root", "folded_root"]]

    return run


def _levels(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` and the shorter levels above them, up to one node for each tree."""
    levels = [nodes]
    while levels[-1].where("size > 1").take(1):
        blocks = levels[-1].select("tree", "place", "size", "digest").groupBy("tree", F.expr(f"place div {FANOUT**height}"))
        levels.append(stored(blocks.applyInPandas(_reduce(height), "tree string, place long, size long, digest string"), "subtree-roots"))
    return levels


def _proven(levels: list[DataFrame], tops: DataFrame, height: int) -> DataFrame:
    """Proofs of the lowest level; ``tops`` has ``tree, proof, subroot, root`` of each tree's root."""
    outer = tops.withColumn("place", F.lit(0).cast("long"))
    for depth, level in reversed(list(enumerate(levels[:-1] or levels))):
        if depth:
            level = level.withColumn("key", F.lit("")).withColumn("received", F.lit(""))
        level = level.select("tree", "place", "size", "digest", "key", "received", F.expr(f"place div {FANOUT**height}").alias("block"))
        superblocks = level.groupBy("tree", "block").cogroup(outer.select("tree", "place", "proof", "subroot", "root").groupBy("tree", "place"))
        outer = superblocks.applyInPandas(
            _prove(height), "key string, tree string, place long, digest string, proof string, subroot string, root string, folded_root string"
        )
    return outer


def manifest(
    documents: DataFrame,
    columns: Sequence[str] = COLUMNS,
    group: str = "lang",
    key: str = "doc_id",
    received: Mapping[str, Column] | None = None,
    height: int = BLOCK_LEVELS,
) -> DataFrame:
    """Digest a table and prove each row's place in it.

    Returns one row for each input row: the key column, ``leaf`` (digest of ``columns``),
    ``subroot`` (of the row's group), ``root`` (of the table), ``proof``, and
    ``folded_root``, the root that the row as received leads to. ``received`` gives the
    columns whose values differ on the receiving side; without it rows are as they were. The
    received row is authentic if ``folded_root`` equals ``root``.

    Groups are ordered by name, the null group first. Rows of a group are ordered by key,
    nulls first, then by leaf; repeated rows are leaves of their own. Keys are numbers or
    text. Columns not named are ignored. A task works on ``height`` levels at a time. An empty table gives an empty result.
    """
    found = {c: F.col(c) for c in columns}
    leaves = documents.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"),
        row_digest(list(found.values())).alias("digest"),
        row_digest(list((found | dict(received)).values())).alias("received") if received else F.lit(None).cast("string").alias("received"),
    )
    leaves = _placed(stored(leaves, "leaves")).withColumn("received", F.coalesce("received", "digest"))
    leaves = leaves.withColumn("key", F.col("key").cast("string"))
    levels = _levels(leaves, height)

    groups = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.lit("").alias("received"))
    group_levels = _levels(_placed(groups), height)
    root = group_levels[-1].select(F.lit("").alias("tree"), F.lit("").alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    tops = _proven(group_levels, root, height).select(F.col("key").alias("tree"), "proof", F.col("digest").alias("subroot"), "root")

    kind = documents.schema[key].dataType
    proven = _proven(levels, tops, height)
    return proven.select(F.col("key").cast(kind).alias(key), F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of ``documents`` by language, checked against a copy with changed texts.

    In the copy, a third of the documents (chosen by a checksum of ``doc_id``) have their
    ASCII capitals lower-cased. Returns ``doc_id, leaf, subroot, root, proof_sha256,
    folded_root, verified``; a text without capitals is unchanged and verifies.
    """
    documents = read_table(spark, data_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", capitals, capitals.lower()))
    proven = manifest(documents, received={"text": F.coalesce(changed, F.col("text"))})
    siblings = F.replace(F.replace("proof", F.lit("*"), F.lit("")), F.lit(" "), F.lit(""))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
