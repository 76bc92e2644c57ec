"""Pairs of members that share at least ``t`` groups (an exact set-overlap join).

Groups of up to ``SMALL_GROUP`` members are listed pair by pair and the pairs
counted, which takes a bounded number of rows per member.  Listing every pair
inside a larger group costs the square of its size, so one huge group would
dominate.  Prefix filtering avoids that: order the large groups from rare to
frequent, and call a member's *prefix* its large groups without the ``t - 1``
most frequent ones.  Two members sharing at least ``t`` large groups always
share a group of both prefixes (the ``t`` shared groups cannot all sit among
either member's last ``t - 1``).  Pairs to look up in the large groups
therefore come only from prefix members of a group and from the small groups.
Each is verified by counting its shared large groups exactly, walking the
groups of its member with fewer of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.graph import memberships
from reelhouse.session import materialize

SMALL_GROUP = 32


def _drop_last_groups(inc: DataFrame, count: int) -> DataFrame:
    """Remove each member's ``count`` last groups in the (frequency, group) order.

    Each step takes a per-member maximum (combined map-side) and an anti join,
    so no member's groups are ever collected in one place.
    """
    remaining = inc
    for _ in range(count):
        last = remaining.groupBy("m").agg(F.max(F.struct("f", "g")).alias("o")).select(
            "m", F.col("o.g").alias("g")
        )
        remaining = remaining.join(last, ["m", "g"], "left_anti")
    return remaining


def _pairs(inc: DataFrame) -> DataFrame:
    """Every pair ``a < b`` of members of a group, once for each group they share."""
    a = inc.select(F.col("m").alias("a"), "g")
    b = inc.select(F.col("m").alias("b"), "g")
    return a.join(b, "g").where(F.col("a") < F.col("b")).select("a", "b")


def _shared_by(candidates: DataFrame, inc: DataFrame) -> DataFrame:
    """``a, b, shared``: the groups of ``inc`` that candidate pairs share; pairs without any are left out."""
    degree = inc.groupBy("m").agg(F.count("*").alias("d"))
    da = degree.select(F.col("m").alias("a"), F.col("d").alias("da"))
    db = degree.select(F.col("m").alias("b"), F.col("d").alias("db"))
    a_walks = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    # Pairs with a member that is in no group of ``inc`` drop out here.
    oriented = candidates.join(da, "a").join(db, "b").select(
        "a", "b",
        F.when(a_walks, F.col("a")).otherwise(F.col("b")).alias("walk"),
        F.when(a_walks, F.col("b")).otherwise(F.col("a")).alias("other"),
    )
    walked = oriented.join(inc.select(F.col("m").alias("walk"), "g"), "walk")
    shared_rows = walked.join(
        inc.select(F.col("m").alias("other"), "g"), ["other", "g"], "left_semi"
    )
    return shared_rows.groupBy("a", "b").agg(F.count("*").alias("shared"))


def pairs_sharing(df: DataFrame, member: str, group: str, min_shared: int) -> DataFrame:
    """Unordered member pairs sharing at least ``min_shared`` distinct groups.

    Returns ``<member>_a, <member>_b, shared`` with ``a < b`` in binary order.
    """
    t = min_shared
    inc = memberships(df, member, group)
    # Only members with t groups can qualify, and only groups with two such members count.
    active = inc.groupBy("m").agg(F.count("*").alias("n")).where(F.col("n") >= t)
    inc = inc.join(active.select("m"), "m", "left_semi")
    freq = inc.groupBy("g").agg(F.count("*").alias("f")).where(F.col("f") >= 2)
    inc = materialize(inc.join(freq, "g").select("m", "g", "f"))

    large = inc.where(F.col("f") > SMALL_GROUP)
    counted = _pairs(inc.where(F.col("f") <= SMALL_GROUP)).groupBy("a", "b").agg(F.count("*").alias("shared"))
    if not large.isEmpty():
        large, counted = materialize(large), materialize(counted)
        candidates = _pairs(_drop_last_groups(large, t - 1)).union(counted.select("a", "b")).distinct()
        counted = counted.unionByName(_shared_by(candidates, large)).groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    return counted.where(F.col("shared") >= t).select(
        F.col("a").alias(f"{member}_a"), F.col("b").alias(f"{member}_b"),
        F.col("shared").cast("long").alias("shared"),
    )
