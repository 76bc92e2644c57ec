"""Dense surrogate keys for vocabularies of any size.

A global ``dense_rank`` window runs in a single task.  Here the distinct
values are range-partitioned and sorted in parallel, each partition numbers
its rows locally, and a per-partition offset (one row per partition, so its
size is bounded by the partition count) turns local numbers into global keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import materialize


def surrogate_keys(df: DataFrame, col: str, key_col: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` numbered 1..N without gaps, ascending.

    Strings order by their UTF-8 bytes (binary order).  The same values always
    get the same keys; a new value renumbers the values after it.
    Returns ``col, key_col`` with an ``int`` key.
    """
    values = df.select(F.col(col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    ranged = values.repartitionByRange(F.col("_v").asc()).sortWithinPartitions("_v")
    # Within a partition, monotonically_increasing_id counts rows in sorted order.
    local = materialize(
        ranged.select(
            "_v",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    counts = local.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    keyed = local.join(F.broadcast(offsets), "_part")
    return keyed.select(
        F.col("_v").alias(col),
        (F.col("_before") + (F.col("_pos") - F.col("_first")) + 1).cast("int").alias(key_col),
    )
