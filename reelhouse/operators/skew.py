"""Joins that stay balanced when one key holds a large share of the rows.

Sort-merge joins send every row of a key to one task.  Adaptive execution can
split a skewed partition of an inner join, but not the non-preserved side of
an outer join.  :func:`skew_safe_left_join` therefore joins on ``(key, salt)``:
the rows of hot keys on the skewed side are spread over several salts, and the
matching rows of the other side are repeated once per salt.

Hot keys are found by counting rows per key (map-side combined).  A key is
hot when it holds more than twice an average partition, so there are at most
half as many hot keys as partitions: that bounds the broadcast table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def hot_keys(
    df: DataFrame, key: str, rows_per_task: int | None = None, partitions: int | None = None
) -> DataFrame:
    """Keys holding more than two tasks' worth of rows, each with a salt count.

    ``rows_per_task`` defaults to the rows of an average shuffle partition.
    Returns ``_hot_key, _salts`` (salts >= 2); its size is bounded by the
    partition count, so it may be broadcast.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_hot_key")).count()
    if rows_per_task is None:
        total = df.count()
        rows_per_task = max(1, math.ceil(total / (partitions or _partitions(df))))
    hot = counts.where(F.col("count") > 2 * rows_per_task)
    return hot.select(
        "_hot_key",
        F.ceil(F.col("count") / F.lit(rows_per_task)).cast("int").alias("_salts"),
    )


def skew_safe_left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    rows_per_task: int | None = None,
) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key`` that tolerates hot keys in ``right``.

    Every left row is paired with every right row of an equal, non-NULL key,
    or kept once with NULL right columns when there is none.  Result columns:
    the left columns, then the right columns.
    """
    hot = F.broadcast(hot_keys(right, right_key, rows_per_task))
    # Spread the hot keys' right rows over their salts; other rows take salt 0.
    r = right.join(hot, F.col(right_key) == F.col("_hot_key"), "left")
    r = r.select(
        *[F.col(f"`{c}`") for c in right.columns],
        F.when(
            F.col("_salts").isNotNull(),
            F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in right.columns]), F.col("_salts")),
        ).otherwise(F.lit(0)).cast("int").alias("_salt_r"),
        F.lit(True).alias("_found"),
    )
    # Repeat the hot keys' left rows once per salt.
    lft = left.join(hot, F.col(left_key) == F.col("_hot_key"), "left")
    lft = lft.select(
        *[F.col(f"`{c}`") for c in left.columns],
        F.col("_salts").isNotNull().alias("_hot"),
        F.explode(
            F.when(F.col("_salts").isNotNull(), F.sequence(F.lit(0), F.col("_salts") - 1))
            .otherwise(F.array(F.lit(0)))
        ).alias("_salt_l"),
    )
    joined = lft.join(r, (F.col(left_key) == F.col(right_key)) & (F.col("_salt_l") == F.col("_salt_r")), "left")
    # A hot key has right rows, so a copy of its left row that found none at its salt is spare.
    return joined.where(~F.col("_hot") | F.col("_found").isNotNull()).select(
        *[F.col(f"`{c}`") for c in [*left.columns, *right.columns]])
