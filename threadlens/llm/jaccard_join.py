"""Similarity join of documents on the Jaccard similarity of their word shingles.

Two documents link when their shingle sets overlap enough; linked documents form
components. The join finds every link between different texts, without comparing all pairs:

1. Equal sets collapse into one.
2. Sets that can't link to any other are dropped. Two similar sets share several of their
   smallest shingle hashes, so a set whose smallest hashes hardly occur elsewhere is alone;
   so is one with too many shingles of its own.
3. The rest falls into clusters of sets that share a rare shingle, as all linked sets do.
4. Each cluster is searched through inverted lists, with the overlap that a link requires:
   short lists are merged and counted, and only sets with enough occurrences there are
   looked up in the long lists by binary search, or by merging these too where most of
   their sets are looked up. Clusters too large for one task are split into shards; each
   shard is searched, and each pair of shards for links between the two.

Hashes of 64 bits stand for words, shingles, sets and texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.byte_arrays import LOWER, SHORT_SLICE_BYTES, mix, span_hashes, text_slices, word_spans
from threadlens.llm.components import components
from threadlens.llm.work_tables import short_batches, small, stored
from threadlens.sources.tables import read_table

#: Sets searched in one task, at most about twice as many.
TASK_SETS = 2_000
#: Cost of a binary search against that of merging one entry; sets the number of long lists.
PROBE_COST = 0.1
#: Long lists are merged when they have fewer entries than this for each binary search saved.
MERGED_PER_PROBE = 10
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a column.

    A text with fewer than ``words`` words, but not none, is one shingle.
    """
    for part in text_slices(column, SHORT_SLICE_BYTES):
        data = LOWER[part.data]
        starts, ends, rows = word_spans(data, part.offsets)
        hashed = span_hashes(data, starts, ends)
        bounds = np.searchsorted(rows, np.arange(part.last - part.first + 1)).tolist()
        rolled = np.zeros(max(len(hashed) - words + 1, 0), np.uint64)
        for i in range(words):
            rolled = rolled * _STEP + hashed[i : i + len(rolled)]
        rolled = mix(rolled)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= words:
                yield np.unique(rolled[a : b - words + 1].view(np.int64))
            else:
                whole = np.array([b - a] if b > a else [], np.uint64)
                for value in hashed[a:b]:
                    whole = mix(whole * _STEP + value)
                yield whole.view(np.int64)


def set_hash(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles.view(np.uint64)).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def required(size: int, percent: int) -> int:
    """The smallest overlap with any set that links to a set of this size."""
    return -(-percent * size // 100)


def _outline(words: int, percent: int):
    """Of each document its set's hash and size, and the smallest shingle hashes of the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, sizes, marks = [], [], []
            for found in shingle_sets(batch.column("text"), words):
                n = len(found)
                sizes.append(n)
                hashes.append(set_hash(found) if n else None)
                marks.append(found[: n - required(n, percent) + 1 + n // 20])
            kept = ["doc_id", "document", "wording"]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(hashes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(marks, pa.list_(pa.int64()))],
                [*kept, "set", "size", "marks"],
            )

    return run


def _spell(words: int):
    """The whole sets of documents that have the set hash given with them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = zip(batch.column("set").to_pylist(), batch.column("texts").to_pylist())
            found = [(h, n, x) for (h, n), x in zip(given, shingle_sets(batch.column("text"), words)) if len(x) and set_hash(x) == h]
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)], ["set", "texts", "shingles"])

    return run


def search(
    sizes: np.ndarray, owners: np.ndarray, shingles: np.ndarray, percent: int, texts: np.ndarray, sides: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The component of each set, and how many texts of other sets it links to.

    Sets are given as set numbers and shingles, in order of size; ``texts`` says how many
    texts share each. If ``sides`` has zeros and ones, only sets of different sides link.

    Every set looks for partners among the larger ones. With t common shingles required, a
    partner missing from all short lists can't reach t through fewer than t long lists.
    """
    n, two_sided = len(sizes), int(sides.min() != sides.max())
    lists_of = np.unique(shingles, return_inverse=True)[1]
    if two_sided:
        lists_of = 2 * lists_of + sides[owners]
    listed = owners[np.lexsort((owners, lists_of))]
    ends = np.cumsum(np.bincount(lists_of, minlength=lists_of.max() + 2))
    heads = np.r_[0, ends[:-1]]
    by_set = np.split(lists_of[np.argsort(owners, kind="stable")], np.cumsum(sizes)[:-1])

    def merged(lists: np.ndarray) -> np.ndarray:
        parts = [listed[a:b] for a, b in zip(heads[lists].tolist(), ends[lists].tolist())]
        return np.bincount(np.concatenate(parts), minlength=n)

    component, links = np.arange(n), np.zeros(n, np.int64)
    for i in range(n):
        heads[by_set[i]] += 1  # the set leaves its lists, so they hold only later ones
        lists = by_set[i] ^ two_sided
        lengths = ends[lists] - heads[lists]
        # The partner is no smaller, so the union has the size of both less the overlap.
        least = -(-2 * percent * int(sizes[i]) // (100 + percent))
        if np.count_nonzero(lengths) < least:
            continue
        order = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        lists, lengths = lists[order], lengths[order]
        n_long = min(least - 1, int(least / (PROBE_COST * np.log2(lengths[-1]) + 1)))
        n_short = len(lists) - n_long
        counts = merged(lists[:n_short])
        partners = np.flatnonzero(counts >= least - n_long)
        if not len(partners):
            continue
        if n_long and lengths[n_short:].sum() < MERGED_PER_PROBE * n_long * len(partners):
            overlap = (counts + merged(lists[n_short:]))[partners]
        else:
            overlap = counts[partners]
            for x in lists[n_short:]:
                members = listed[heads[x] : ends[x]]
                at = np.searchsorted(members, partners)
                overlap = overlap + (members[np.minimum(at, len(members) - 1)] == partners)
        linked = partners[100 * overlap >= percent * (sizes[i] + sizes[partners] - overlap)]
        if len(linked):
            links[i] += texts[linked].sum()
            links[linked] += texts[i]
            joined = np.unique(component[np.r_[i, linked]])
            if len(joined) > 1:
                component[np.isin(component, joined)] = joined[0]
    return component, links


def _search_task(percent: int):
    def run(table: pa.Table) -> pa.Table:
        sets = table.column("shingles").combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        order = np.argsort(sizes, kind="stable")
        sets, sizes = sets.take(pa.array(order)), sizes[order].astype(np.int64)
        ids, texts, sides = (table.column(name).to_numpy()[order] for name in ("set", "texts", "side"))
        found, links = search(sizes, np.repeat(np.arange(len(ids)), sizes), sets.flatten().to_numpy(), percent, texts, sides)
        return pa.table({"a": ids, "b": ids[found], "links": links})

    return run


def link_sets(members: DataFrame, percent: int, task_sets: int = TASK_SETS) -> DataFrame:
    """``node, component, links`` of sets (``set, texts, shingles``) that may link; lone sets may be missing.

    ``links`` counts the texts of other sets that a set links to; ``texts`` share a set.
    """
    shingles = members.select("set", F.explode("shingles").alias("shingle"))
    uses = shingles.groupBy("shingle").agg(F.count("*").alias("uses")).where("uses > 1")
    shared = shingles.join(uses, "shingle").groupBy("set").agg(F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("shared"))
    needed = F.ceil(F.size("shingles") * percent / 100)
    # The rarest shingles, as many as a linked set can't all lack; unshared ones come first.
    rare = F.slice("shared", 1, (F.size("shared") - needed + 1).cast("int"))
    able = members.join(shared, "set").where(F.size("shared") >= needed).select("set", "texts", "shingles", rare["shingle"].alias("rare"))
    able = stored(able, "similar-sets")

    rare = able.select("set", F.explode("rare").alias("shingle"))
    heads = rare.groupBy("shingle").agg(F.min("set").alias("head"))
    clusters = stored(components(rare.join(heads, "shingle").select(F.col("set").alias("a"), F.col("head").alias("b"))), "clusters")
    sizes = clusters.groupBy("component").agg(F.count("*").alias("sets")).where("sets > 1")
    total, largest = sizes.agg(F.coalesce(F.sum("sets"), F.lit(0)), F.coalesce(F.max("sets"), F.lit(0))).first()
    bundles = total // task_sets + 1

    placed = able.join(clusters.join(sizes, "component").withColumnRenamed("node", "set"), "set")
    shards = F.ceil(F.col("sets") / task_sets).cast("int")
    mine = F.pmod(F.xxhash64("set"), shards)
    # A pair of shards is searched for links between them; those within a shard are found once, in its own task.
    pairs = F.transform(
        F.sequence(F.lit(0), shards - 1),
        lambda other: F.struct(F.least(mine, other).alias("x"), F.greatest(mine, other).alias("y"), (mine > other).cast("long").alias("side")),
    )
    # Small clusters share a task; sets of different clusters have no rare shingle in common.
    group = F.when(F.col("sets") > task_sets, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(bundles)))
    tasks = placed.select((F.col("sets") > task_sets).alias("split"), group.alias("task"), F.explode(pairs).alias("pair"), "set", "texts", "shingles")
    tasks = tasks.select("split", "task", "pair.*", "set", "texts", "shingles")
    found = tasks.groupBy("split", "task", "x", "y").applyInArrow(_search_task(percent), "a long, b long, links long")
    # Tasks name whole components, unless a cluster was split among them.
    if largest <= task_sets:
        return found.toDF("node", "component", "links")
    found = stored(found, "found-links")
    return components(found).join(found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node")


def join_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for every row of ``documents``.

    Documents link when ``100 * intersection >= percent * union`` of their shingles of
    ``words`` lower-cased words. ``component_id`` is the smallest ``doc_id`` reachable by
    links, itself included. ``n_links`` counts the different texts that a document's text
    links to, but not copies of itself. Texts without words, null ones too, have no shingles
    and link to nothing. Repeated rows are reported each; a null ``doc_id`` never names a component
    that has another. Other columns are ignored.
    """
    return _joined(documents, words, percent).drop("document", "keeper")


def _joined(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The result of :func:`join_documents` with two more columns.

    ``document`` is a hash of the row's id and text, ``keeper`` that of the row that stands
    for its component.
    """
    short_batches(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("document"), F.xxhash64("text").alias("wording"))
    columns = f"doc_id {kind}, document long, wording long, set long, size long, marks array<long>"
    outlines = stored(texts.mapInArrow(_outline(words, percent), columns), "outlines")
    worded = outlines.where("size > 0").groupBy("set")
    outlined = worded.agg(F.first("size").alias("size"), F.first("marks").alias("marks"))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "document"))).alias("first")
    sets = stored(worded.agg(first, F.min("document").alias("document"), F.count_distinct("wording").alias("texts")), "sets")

    # Linked sets share at least as many marks as the smaller of them has beyond its first ones.
    marks = outlined.select("set", "size", F.explode("marks").alias("mark"))
    common = marks.groupBy("mark").agg(F.count("*").alias("uses")).where("uses > 1").select("mark")
    seen = marks.join(common, "mark").groupBy("set").agg(F.count("*").alias("seen"), F.first("size").alias("size"))
    least = F.floor(F.ceil(F.col("size") * percent / 100) / 20) + 1
    maybe = stored(seen.where(F.col("seen") >= least).select("set").join(sets.select("set", "document", "texts"), "set"), "candidates")

    spelled = texts.join(small(maybe), "document").select("set", "texts", "text").mapInArrow(_spell(words), "set long, texts long, shingles array<long>")
    linked = link_sets(stored(spelled.dropDuplicates(["set"]), "spelled-sets"), percent)

    grouped = sets.join(linked.withColumnRenamed("node", "set"), "set", "left")
    n_links = F.col("texts") - 1 + F.coalesce("links", F.lit(0))
    grouped = stored(grouped.select("set", "first", F.coalesce("component", "set").alias("component"), n_links.alias("n_links")), "components")
    smallest = grouped.groupBy("component").agg(F.min("first").alias("smallest"))
    named = grouped.join(smallest, "component").select("set", F.col("smallest.doc_id").alias("component_id"), F.col("smallest.document").alias("keeper"), "n_links")
    return outlines.join(named, "set", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "document", "keeper"
    )


def keep_one(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Of each component of similar documents the one with the smallest ``doc_id``, with all columns.

    If that id has several texts in the component, one of them stays. Texts without words
    stay. Of rows that repeat a ``doc_id`` and its text one stays; rows without a ``doc_id``
    stay all.
    """
    joined = _joined(documents, words, percent).where("doc_id is not null").groupBy(F.col("document").alias("__document"))
    other = F.coalesce(F.col("keeper") != F.col("document"), F.lit(False))
    marked = joined.agg(F.max(other).alias("__drop"), (F.count("*") > 1).alias("__repeated"))
    marked = stored(marked.where("__drop or __repeated"), "similar-documents")
    kept = documents.join(small(marked), F.xxhash64("doc_id", "text") == F.col("__document"), "left").where("not coalesce(__drop, false)")
    if not marked.where("__repeated and not __drop").isEmpty():
        once = kept.where("__repeated").dropDuplicates(["doc_id", "text"])
        kept = kept.where("not coalesce(__repeated, false)").unionByName(once)
    return kept.select(*documents.columns)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components and links of ``documents`` that share 85 % of their four-word shingles."""
    return join_documents(read_table(spark, data_dir, "documents"), words=4, percent=85)
