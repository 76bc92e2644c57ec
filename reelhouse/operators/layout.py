"""Physical layout of tables: clustering rows by a sort key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_rows(
    df: DataFrame, sort_cols: Sequence[str], tiebreak: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Range-partition by a nullable sort key and sort each partition by it.

    Each output file then covers a narrow key range, so Parquet min/max
    statistics let range scans skip files.  NULL keys sort first and are kept.
    ``tiebreak`` columns extend the range key: a single sort-key value holding
    a large share of the rows is then split over several tasks (and files)
    instead of landing in one.  Without ``partitions`` adaptive execution
    sizes the ranges from the data.
    """
    keys = [F.col(c).asc_nulls_first() for c in [*sort_cols, *tiebreak]]
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)
