"""Graph algorithms over a bipartite membership table (member, group).

Two members are linked when they share a group (two people credited on one
title).  The algorithms walk the member-group incidence directly, so they
never list the pairs within a group: a group of m members costs m rows, not
m squared.  Every iteration is materialized in the shared checkpoint folder,
which keeps lineage short and lets a lost executor recompute one step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import materialize, stage_folder


def memberships(df: DataFrame, member: str, group: str) -> DataFrame:
    """Distinct non-NULL ``(member, group)`` pairs as columns ``m, g``."""
    return (
        df.select(F.col(member).alias("m"), F.col(group).alias("g"))
        .where(F.col("m").isNotNull() & F.col("g").isNotNull())
        .distinct()
    )


def connected_components(df: DataFrame, member: str, group: str) -> DataFrame:
    """Components of the member graph: ``member, component, size``.

    ``component`` is the smallest member (binary order) of the component; a
    member that shares no group with another is its own component.

    Each group becomes a star around its smallest member, then labels shrink
    by taking the smallest label among neighbours and by pointer jumping (a
    member adopts its label's label) until nothing changes.
    """
    inc = materialize(memberships(df, member, group))
    centers = inc.groupBy("g").agg(F.min("m").alias("c"))
    star = inc.join(centers, "g").where(F.col("m") != F.col("c")).select("m", "c").distinct()
    edges = materialize(
        star.select(F.col("m").alias("u"), F.col("c").alias("v"))
        .unionByName(star.select(F.col("c").alias("u"), F.col("m").alias("v")))
    )
    labels = materialize(
        inc.select("m").distinct().join(
            edges.groupBy(F.col("u").alias("m")).agg(F.min("v").alias("nb")), "m", "left"
        ).select("m", F.least(F.col("m"), F.coalesce("nb", "m")).alias("label"))
    )
    # Labels only get smaller, so the loop ends.
    while True:
        nb = (
            edges.join(labels.select(F.col("m").alias("v"), F.col("label").alias("lv")), "v")
            .groupBy(F.col("u").alias("m"))
            .agg(F.min("lv").alias("nb"))
        )
        step = labels.join(nb, "m", "left").select(
            "m", F.least("label", F.coalesce("nb", "label")).alias("label")
        )
        jumped = step.join(
            step.select(F.col("m").alias("label"), F.col("label").alias("ll")), "label", "left"
        ).select("m", F.least("label", F.coalesce("ll", "label")).alias("label"))
        nxt = materialize(jumped)
        changed = (
            nxt.join(labels.select("m", F.col("label").alias("old")), "m")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = nxt
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label").select(
        F.col("m").alias(member), F.col("label").alias("component"), "size"
    )


def shortest_distances(df: DataFrame, member: str, group: str, source: str) -> DataFrame:
    """Breadth-first search from ``source``: ``member, distance`` for every reachable member.

    One step goes from a member to the groups it is in, then to their other
    members.  The source has distance 0; unreachable members are absent.
    Each level's members and groups are stored in a folder of their own in the
    shared checkpoint folder.  A level can only meet the groups of the level
    before it and its own members again, so it is compared with these alone.
    The incidence is stored anew without the groups that were reached once they
    are half of all: large levels are few, and what follows them reads little.
    """
    spark = df.sparkSession
    inc = materialize(memberships(df, member, group))
    # An estimate is enough to choose when to store the incidence anew.
    left, used = inc.agg(F.approx_count_distinct("g")).first()[0], 0
    base = stage_folder(spark)

    def stored(rows: DataFrame, kind: str, level: int) -> DataFrame:
        path = f"{base}/{kind}/d={level}"
        rows.write.parquet(path)
        return spark.read.parquet(path)

    frontier = stored(inc.where(F.col("m") == F.lit(source)).select("m").distinct(), "members", 0)
    before = spark.createDataFrame([], "g string")
    level = 0
    # Each level only adds members and groups not seen before, so the loop ends.
    while not frontier.isEmpty():
        groups = stored(
            frontier.join(inc, "m").select("g").distinct().join(before, "g", "left_anti"), "groups", level)
        found = groups.join(inc, "g").select("m").distinct()
        level += 1
        frontier = stored(found.join(frontier, "m", "left_anti"), "members", level)
        before = groups
        used += groups.count()
        if 2 * used >= left:
            inc = materialize(inc.join(spark.read.parquet(f"{base}/groups").select("g"), "g", "left_anti"))
            left, used = left - used, 0
    return spark.read.parquet(f"{base}/members").select(
        F.col("m").alias(member), F.col("d").cast("int").alias("distance")
    )


def centrality(df: DataFrame, member: str, group: str, damping: float = 0.85, error: float = 0.01) -> DataFrame:
    """PageRank of the members of the graph that links members and groups: ``member, groups, score``.

    The scores of all members and groups add up to 1.  Each score is within the
    relative ``error`` of the exact one: a member's ``base`` is the part of its
    score that comes from at most one link.  If no member's score changes by more
    than ``e`` times its base, all scores are within ``e`` of the solution, so the
    loop stops there.  Group scores follow from member scores, which leaves a
    system with real eigenvalues between ``1 - damping^2`` and 1.  Chebyshev's
    steps solve it in about six passes, however many links a member has.
    Members and groups are numbered first, so the passes exchange numbers only.
    """
    named = materialize(memberships(df, member, group))
    groups = materialize(named.groupBy("g").agg(F.count("*").alias("size")).withColumn("v", F.monotonically_increasing_id()))
    sized = materialize(named.join(groups, "g").select("m", "v", "size"))
    members = materialize(sized.groupBy("m").agg(
        F.count("*").alias("links"), (F.lit(1.0) + F.lit(damping) * F.sum(1 / F.col("size"))).alias("base"),
    ).withColumn("u", F.monotonically_increasing_id()))
    inc = materialize(sized.join(members, "m").select("u", "v"))
    edges = inc.count()
    nodes = members.count() + groups.count()
    # Scores are in units of (1 - damping) / nodes.  They start in proportion to the links.
    start = F.lit(1.0) + F.col("links") * (damping / (1 - damping) * nodes / max(2 * edges, 1))
    state = members.select("u", "links", "base", start.alias("score"), F.lit(0.0).alias("step"))
    middle, radius = 1 - damping**2 / 2, damping**2 / 2
    weight = radius / middle
    first = True
    while True:
        # Every link of a group has a share, so their count is the group's size.
        sent = inc.join(state.select("u", (F.col("score") / F.col("links")).alias("share")), "u").groupBy("v").agg(
            ((F.lit(1.0) + F.lit(damping) * F.sum("share")) / F.count("*")).alias("sent"))
        received = inc.join(sent, "v").groupBy("u").agg(F.sum("sent").alias("sent"))
        change = F.lit(1.0) + F.lit(damping) * F.col("sent") - F.col("score")
        if first:
            step, first = change / middle, False
        else:
            after = 1 / (2 * middle / radius - weight)
            step, weight = F.lit(after * weight) * F.col("step") + F.lit(2 * after / radius) * change, after
        state = materialize(state.join(received, "u").select(
            "u", "links", "base", "score", change.alias("change"), step.alias("step")))
        if (state.agg(F.max(F.abs("change") / F.col("base"))).first()[0] or 0.0) <= error / 2:
            return members.select("m", "u").join(state, "u").select(
                F.col("m").alias(member), F.col("links").alias("groups"),
                (F.col("score") * ((1 - damping) / max(nodes, 1))).alias("score"))
        state = state.select("u", "links", "base", (F.col("score") + F.col("step")).alias("score"), "step")
