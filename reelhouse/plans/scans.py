"""Filtered scans of serving tables.

Predicates are plain column expressions, so Catalyst pushes those on
partition columns into partition pruning and the rest into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_scan(table: DataFrame, predicate: Column, columns: Sequence[str]) -> DataFrame:
    """Rows of ``table`` matching ``predicate``, projected to ``columns``.

    A NULL in a tested column does not match.
    """
    return table.where(predicate).select(*columns)


def well_rated_2000s_movies(min_rating: float = 7.0) -> Column:
    """Movies (exact type) started 2000-2009 with a rating of at least ``min_rating``."""
    return (
        (F.col("titleType") == F.lit("movie"))
        & F.col("startYear").between(2000, 2009)
        & (F.col("averageRating") >= F.lit(min_rating))
    )
