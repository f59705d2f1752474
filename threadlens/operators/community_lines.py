"""Follow communities from week to week: which go on, which are new, who joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.session import cut_lineage


def _continued(members: DataFrame) -> DataFrame:
    """``week_start, community, previous, shared``: communities that go on from the week before.

    Two communities of adjacent weeks belong together if each shares more members with the
    other than with any other one; ties go to the smallest label.
    """
    before = members.select(F.date_add("week_start", 7).alias("week_start"), "id", F.col("community").alias("previous"))
    shared = cut_lineage(members.join(before, ["week_start", "id"]).groupBy("week_start", "community", "previous").agg(F.count("*").alias("shared")))

    def best(of: str, among: str) -> DataFrame:
        return shared.groupBy("week_start", of).agg(F.min_by(among, F.struct(-F.col("shared"), F.col(among))).alias(among))

    mutual = best("community", "previous").join(best("previous", "community"), ["week_start", "community", "previous"])
    return shared.join(mutual, ["week_start", "community", "previous"])


def _origins(communities: DataFrame) -> DataFrame:
    """Add ``origin_week`` and ``origin``: the new community where each one's line began.

    Each community first points at the one it continues. Every pass then takes over where that
    one points, which doubles the distance, so even a line of a thousand weeks needs ten passes.
    """
    goes_on = F.col("previous").isNotNull()
    lines = communities.select(
        "week_start",
        "community",
        F.when(goes_on, F.date_sub("week_start", 7)).otherwise(F.col("week_start")).alias("origin_week"),
        F.coalesce("previous", "community").alias("origin"),
    ).transform(cut_lineage)
    while True:
        further = lines.toDF("origin_week", "origin", "further_week", "further")
        moved = lines.join(further, ["origin_week", "origin"]).withColumn("moved", F.col("further_week") != F.col("origin_week"))
        moved = cut_lineage(moved.select("week_start", "community", F.col("further_week").alias("origin_week"), F.col("further").alias("origin"), "moved"))
        lines = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return communities.join(lines, ["week_start", "community"])


def community_evolution(members: DataFrame) -> DataFrame:
    """Each week's communities with the ones they continue.

    ``members`` has ``week_start, id, community``, each user once a week. Returns one row per
    week and community: ``members`` and ``newcomers`` (users seen in no earlier week), the label
    ``previous`` of the community it continues with the number of ``shared`` members (null and 0
    for a new one), and ``origin_week, origin``, the new community where its line began.
    """
    members = cut_lineage(members.select("week_start", "id", "community"))
    debuts = members.groupBy("id").agg(F.min(F.struct("week_start", "community")).alias("debut")).select("debut.*")
    newcomers = debuts.groupBy("week_start", "community").agg(F.count("*").alias("newcomers"))
    sizes = members.groupBy("week_start", "community").agg(F.count("*").alias("members"))
    keys = ["week_start", "community"]
    weekly = sizes.join(newcomers, keys, "left").join(_continued(members), keys, "left").fillna(0, ["newcomers", "shared"])
    return _origins(cut_lineage(weekly)).select(
        "week_start", "community", "members", "newcomers", "previous", "shared", "origin_week", "origin"
    )
