"""Values that hold a large share of a table's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str, share: float) -> DataFrame:
    """Values of ``col`` on at least ``share`` of all rows, with exact counts: ``item, count``.

    Rows are counted before the shuffle, so a very frequent value costs one row per task.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("item")).count()
    return counts.where(F.col("count") >= F.lit(share * df.count()))
