"""Rows of a vector table that can be worked with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column, below: float = float("inf")) -> Column:
    """Whether a vector is there and all its components are numbers of magnitude under ``below``."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < below))


def usable(table: DataFrame, row_id: str, vector: str, below: float = float("inf"),
           multiple_of: int = 1) -> tuple[DataFrame, int]:
    """Rows with finite vectors of one length, and that length (0 for none).

    The length is that of the smallest id's vector, among lengths that are a
    positive multiple of ``multiple_of``; vectors of other lengths can't be
    compared with it and are left out.
    """
    good = table.where(is_finite(F.col(vector), below)).where(
        (F.size(vector) > 0) & (F.size(vector) % multiple_of == 0))
    first = good.select(F.col(row_id).alias("id"), F.size(vector).alias("length")).orderBy(
        F.col("id").asc_nulls_last(), "length").first()
    length = first["length"] if first else 0
    return good.where(F.size(vector) == length), length
