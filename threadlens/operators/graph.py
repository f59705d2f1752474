"""The user reply network: influence (PageRank) and communities (label propagation).

Both algorithms run a fixed number of synchronous rounds as joins and
aggregations over an edge table; nothing is collected to the driver. The edge
table and vertex table are checkpointed once and reused, and each round's
result is checkpointed to the shared checkpoint folder, so lineage stays one
round long and a lost executor only repeats the current round. Vote and rank
sums are map-side-combined aggregations, so a user who receives a large share
of all replies does not funnel raw edges into one task.

The edge table is co-partitioned with the vertex table by source vertex, so a
round shuffles only vertex-sized data. A user who *sends* a large share of all
edges would make that one partition huge, so such "hot" vertices are split
off: their edges are spread by target and joined with a broadcast of just the
hot vertices' ranks or labels. The hot set is found by an aggregation and its
size is checked before anything is broadcast.

Both functions accept grouping columns (``by``) and then run one independent
computation per group in the same jobs, which is how per-week ranks are built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from threadlens.operators.edges import filter_edge_targets
from threadlens.schemas import MISSING_AUTHOR
from threadlens.session import RoundKeeper, cut_lineage, ensure_reliable_checkpoints

_GROUP = "_group"

# A vertex with more edges than this on the joining side is treated as hot.
HOT_EDGES = 1_000_000
# The hot set is broadcast every round only if it has at most this many
# vertices (each an id and a number). It holds at most edges / HOT_EDGES
# vertices, so this bound is reached only above 10^11 edges; beyond it the
# plain shuffled join is used and adaptive execution splits skewed partitions.
MAX_HOT_VERTICES = 200_000


def interaction_graph(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The weighted user network from reply edges.

    Keeps edges with a real target and a source other than null and "None",
    drops self-loops and null weights, and sums weights per ordered pair.
    Columns: ``*by``, src, dst, weight (bigint).
    """
    by = list(by)
    return (
        filter_edge_targets(edges)
        .where(
            F.col("src").isNotNull()
            & (F.col("src") != MISSING_AUTHOR)
            & (F.col("src") != F.col("dst"))
            & F.col("weight").isNotNull()
        )
        .groupBy(*by, "src", "dst")
        .agg(F.sum("weight").cast("bigint").alias("weight"))
    )


def _hot_keys(degrees: DataFrame, keys: Sequence[str], degree: str, threshold: int) -> DataFrame | None:
    """The keys whose ``degree`` exceeds ``threshold``, if a broadcastable few.

    ``degrees`` is a checkpointed per-vertex table. Returns a checkpointed frame
    of the hot keys, or None when there are none or too many to broadcast.
    """
    hot = degrees.where(F.col(degree) > threshold).select(*keys)
    n = hot.count()
    if n == 0 or n > MAX_HOT_VERTICES:
        return None
    return hot.transform(cut_lineage)


def _in_place(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Checkpoint rows, then partition, sort and cache them by ``keys``.

    Joins on the keys then move the other side only. A checkpoint alone forgets how its rows
    were partitioned, so it comes first; a lost executor's share is read from it again.
    """
    partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = frame.transform(cut_lineage).repartition(partitions, *keys).sortWithinPartitions(*keys)
    placed.persist(StorageLevel.MEMORY_AND_DISK).count()  # later plans know the partitioning only of computed rows
    return placed


def _split_hot(
    frame: DataFrame, keys: Sequence[str], spread: Sequence[str], hot: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Split the rows of hot keys from the rest.

    Returns (cold rows partitioned by ``keys``, hot rows partitioned by
    ``spread``), both cached in place; the second is None when no key is hot.
    """
    keys = list(keys)
    if hot is None:
        return _in_place(frame, keys), None
    marked = frame.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), keys, "left")
    cold = _in_place(marked.where(F.col("_hot").isNull()).drop("_hot"), keys)
    return cold, _in_place(marked.where(F.col("_hot")).drop("_hot"), spread)


def _release(*frames: DataFrame | None) -> None:
    for frame in frames:
        if frame is not None:
            frame.unpersist()


def _join_split(
    cold: DataFrame,
    hot_rows: DataFrame | None,
    hot: DataFrame | None,
    values: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Join both parts of a split edge table with per-vertex values on ``keys``."""
    joined = cold.join(values, list(keys))
    if hot_rows is None:
        return joined
    hot_values = values.join(F.broadcast(hot), list(keys), "left_semi")
    return joined.unionByName(hot_rows.join(F.broadcast(hot_values), list(keys)))


def _grouped(graph: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    by = list(by)
    if by:
        return graph, by
    return graph.withColumn(_GROUP, F.lit(0)), [_GROUP]


def number_users(graph: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The graph with a number for each user, and the users: ``number, name``.

    Numbers are in the order of the names, so ties go the same way. Rounds over them move and
    compare far less than over names.
    """
    graph = graph.transform(cut_lineage)
    names = graph.select(F.col("src").alias("name")).union(graph.select("dst")).distinct().orderBy("name")
    users = names.select(F.monotonically_increasing_id().alias("number"), "name").transform(cut_lineage)
    numbered = graph
    for end in ("src", "dst"):
        numbered = numbered.join(users.withColumnRenamed("name", end), end).drop(end).withColumnRenamed("number", end)
    return numbered, users


def name_users(rows: DataFrame, users: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with names in place of the numbers in ``columns``."""
    order = rows.columns
    for column in columns:
        rows = rows.join(users.withColumnRenamed("number", column), column).drop(column).withColumnRenamed("name", column)
    return rows.select(*order)


def _has_names(graph: DataFrame) -> bool:
    return isinstance(graph.schema["src"].dataType, StringType)


def pagerank(
    graph: DataFrame,
    rounds: int = 10,
    damping: float = 0.85,
    by: Sequence[str] = (),
    hot_edges: int = HOT_EDGES,
) -> DataFrame:
    """Weighted PageRank with ranks starting at 1 and summing to the vertex count.

    Each round: ``r'(v) = (1 - d) + d * (sum_u r(u) * w(u,v) / out(u) + D / N)``
    where ``out(u)`` is u's outgoing weight, ``D`` the rank held by vertices with
    no outgoing edge and ``N`` the vertex count of the group.
    Columns: ``*by``, id, pagerank.
    """
    if _has_names(graph):
        numbered, users = number_users(graph)
        return name_users(pagerank(numbered, rounds, damping, by, hot_edges), users, "id")
    spark = graph.sparkSession
    ensure_reliable_checkpoints(spark)
    requested = list(by)
    g, by = _grouped(graph, requested)
    # Out-weights, edge shares and the vertex list all read the edges: build
    # them once rather than decoding and aggregating the log three times.
    g = g.select(*by, "src", "dst", F.col("weight").cast("double").alias("w")).transform(cut_lineage)

    out = (
        g.groupBy(*by, "src")
        .agg(F.sum("w").alias("out"), F.count(F.lit(1)).alias("edges"))
        .transform(cut_lineage)
    )
    share = g.join(out, [*by, "src"]).select(*by, "src", "dst", (F.col("w") / F.col("out")).alias("share"))
    hot = _hot_keys(out, [*by, "src"], "edges", hot_edges)
    cold, hot_rows = _split_hot(share, [*by, "src"], [*by, "dst"], hot)
    ids = g.select(*by, F.col("src").alias("id")).unionByName(g.select(*by, F.col("dst").alias("id")))
    vertices = (
        ids.distinct()
        .join(out.select(*by, F.col("src").alias("id"), F.lit(False).alias("dangling")), [*by, "id"], "left")
        .select(*by, "id", F.coalesce("dangling", F.lit(True)).alias("dangling"))
        .repartition(*by, "id")
        .transform(cut_lineage)
    )
    sizes = vertices.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).transform(cut_lineage)

    ranks = vertices.withColumn("rank", F.lit(1.0))
    keeper = RoundKeeper(spark)
    for step in range(int(rounds)):
        sender_ranks = ranks.select(*by, F.col("id").alias("src"), "rank")
        incoming = (
            _join_split(cold, hot_rows, hot, sender_ranks, [*by, "src"])
            .groupBy(*by, F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("incoming"))
        )
        held = ranks.where("dangling").groupBy(*by).agg(F.sum("rank").alias("held"))
        # One row per group (one in total, or one per week): a proven small side.
        spread = F.broadcast(
            sizes.join(held, by, "left").select(
                *by, (F.coalesce("held", F.lit(0.0)) / F.col("n")).alias("spread")
            )
        )
        ranks = (
            ranks.select(*by, "id", "dangling")
            .join(incoming, [*by, "id"], "left")
            .join(spread, by)
            .select(
                *by,
                "id",
                "dangling",
                (
                    F.lit(1.0 - damping)
                    + F.lit(damping) * (F.coalesce("incoming", F.lit(0.0)) + F.col("spread"))
                ).alias("rank"),
            )
        )
        ranks, _ = keeper.keep(ranks, final=step == int(rounds) - 1)
    _release(cold, hot_rows)
    return ranks.select(*requested, "id", F.col("rank").alias("pagerank"))


def undirected(graph: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Both directions' weights added: one row per (a, b) with W(a,b) = W(b,a)."""
    by = list(by)
    return (
        graph.select(*by, F.col("src").alias("a"), F.col("dst").alias("b"), "weight")
        .unionByName(graph.select(*by, F.col("dst").alias("a"), F.col("src").alias("b"), "weight"))
        .groupBy(*by, "a", "b")
        .agg(F.sum("weight").alias("w"))
    )


def communities(
    graph: DataFrame, rounds: int = 10, by: Sequence[str] = (), hot_edges: int = HOT_EDGES
) -> DataFrame:
    """Deterministic weighted label propagation.

    Every vertex starts with its own id as label. In each synchronous round a
    vertex scores each label by the undirected weight of the neighbours holding
    it, plus its lightest incident weight for its own current label (a flat
    self-vote would make two mutual repliers swap labels forever). The best
    score wins; ties go to the smallest label. Columns: ``*by``, id, community.
    """
    if _has_names(graph):
        numbered, users = number_users(graph)
        return name_users(communities(numbered, rounds, by, hot_edges), users, "id", "community")
    spark = graph.sparkSession
    ensure_reliable_checkpoints(spark)
    by = list(by)
    adjacency = undirected(graph, by).transform(cut_lineage)
    # The adjacency holds both directions, so a vertex's row count as "b"
    # equals its count as "a", the side the rounds join on.
    start = (
        adjacency.groupBy(*by, F.col("b").alias("id"))
        .agg(F.min("w").alias("self_w"), F.count(F.lit(1)).alias("edges"))
        .transform(cut_lineage)
    )
    hot = _hot_keys(start.withColumnRenamed("id", "a"), [*by, "a"], "edges", hot_edges)
    cold, hot_rows = _split_hot(adjacency, [*by, "a"], [*by, "b"], hot)
    labels = start.select(*by, "id", "self_w", F.col("id").alias("label"))
    keeper = RoundKeeper(spark)
    for step in range(int(rounds)):
        neighbour_labels = labels.select(*by, F.col("id").alias("a"), "label")
        from_neighbours = _join_split(cold, hot_rows, hot, neighbour_labels, [*by, "a"]).select(
            *by, F.col("b").alias("id"), "label", F.col("w").alias("score")
        )
        own = labels.select(*by, "id", "label", F.col("self_w").alias("score"))
        best = (
            from_neighbours.unionByName(own)
            .groupBy(*by, "id", "label")
            .agg(F.sum("score").alias("score"))
            .groupBy(*by, "id")
            .agg(F.min(F.struct((-F.col("score")).alias("neg"), F.col("label"))).alias("m"))
        )
        labels, _ = keeper.keep(
            labels.select(*by, "id", "self_w").join(
                best.select(*by, "id", F.col("m.label").alias("label")), [*by, "id"]
            ),
            final=step == int(rounds) - 1,
        )
    _release(cold, hot_rows)
    return labels.select(*by, "id", F.col("label").alias("community"))


def user_metrics(ranks: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per vertex: id, pagerank and community."""
    return ranks.join(labels, "id").select("id", "pagerank", "community")


def top_influencers(metrics: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` highest-ranked users with rank 1, 2, ... and their community."""
    order = [F.col("pagerank").desc(), F.col("id").asc()]
    top = metrics.orderBy(*order).limit(int(n))
    # At most n rows reach this window, so one partition is fine.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "id", "pagerank", "community"
    )


def community_sizes(labels: DataFrame, graph: DataFrame) -> DataFrame:
    """Per community: members, weight inside it and weight crossing its boundary.

    A crossing edge counts for both communities it touches.
    """
    src_c = labels.select(F.col("id").alias("src"), F.col("community").alias("cs"))
    dst_c = labels.select(F.col("id").alias("dst"), F.col("community").alias("cd"))
    tagged = graph.join(src_c, "src").join(dst_c, "dst")
    same = F.col("cs") == F.col("cd")
    zero = F.lit(0).cast("bigint")
    sides = tagged.select(
        F.col("cs").alias("community"),
        F.when(same, F.col("weight")).otherwise(zero).alias("internal"),
        F.when(same, zero).otherwise(F.col("weight")).alias("boundary"),
    ).unionByName(
        tagged.where(~same).select(
            F.col("cd").alias("community"), zero.alias("internal"), F.col("weight").alias("boundary")
        )
    )
    weights = sides.groupBy("community").agg(
        F.sum("internal").alias("internal_weight"), F.sum("boundary").alias("boundary_weight")
    )
    members = labels.groupBy("community").agg(F.count(F.lit(1)).alias("members"))
    return members.join(weights, "community", "left").select(
        "community",
        "members",
        F.coalesce("internal_weight", zero).alias("internal_weight"),
        F.coalesce("boundary_weight", zero).alias("boundary_weight"),
    )


def reciprocal_pairs(graph: DataFrame) -> DataFrame:
    """Pairs who reply to each other: user_a < user_b, with each direction's weight."""
    forward = graph.select(
        F.col("src").alias("user_a"), F.col("dst").alias("user_b"), F.col("weight").alias("weight_ab")
    )
    backward = graph.select(
        F.col("dst").alias("user_a"), F.col("src").alias("user_b"), F.col("weight").alias("weight_ba")
    )
    return (
        forward.where(F.col("user_a") < F.col("user_b"))
        .join(backward, ["user_a", "user_b"])
        .select("user_a", "user_b", "weight_ab", "weight_ba")
    )


def community_bridges(labels: DataFrame, graph: DataFrame) -> DataFrame:
    """Users whose reply weight reaches into communities other than their own.

    A user's weight is the undirected weight of every reply sent or received;
    it crosses a boundary when the other user's community differs. Only users
    with some crossing weight are returned, the largest crossing weight first
    (ties by id). Columns: id, community, total_weight, crossing_weight,
    crossing_share, other_communities (distinct communities reached besides
    the user's own).

    The adjacency is aggregated per pair before the label joins, so the joins
    carry one row per pair. A user adjacent to a large share of all users puts
    many rows under one join key; the label side holds one row per user, so
    adaptive execution can split that partition of the adjacency side.
    """
    own = labels.select(F.col("id").alias("a"), F.col("community").alias("ca"))
    other = labels.select(F.col("id").alias("b"), F.col("community").alias("cb"))
    tagged = undirected(graph).join(own, "a").join(other, "b")
    crossing = F.col("ca") != F.col("cb")
    per_user = tagged.groupBy("a", "ca").agg(
        F.sum("w").alias("total_weight"),
        F.sum(F.when(crossing, F.col("w")).otherwise(F.lit(0))).alias("crossing_weight"),
        F.count_distinct(F.when(crossing, F.col("cb"))).alias("other_communities"),
    )
    return (
        per_user.where(F.col("crossing_weight") > 0)
        .select(
            F.col("a").alias("id"),
            F.col("ca").alias("community"),
            F.col("total_weight").cast("bigint").alias("total_weight"),
            F.col("crossing_weight").cast("bigint").alias("crossing_weight"),
            (F.col("crossing_weight") / F.col("total_weight")).alias("crossing_share"),
            "other_communities",
        )
        .orderBy(F.col("crossing_weight").desc(), F.col("id").asc())
    )
