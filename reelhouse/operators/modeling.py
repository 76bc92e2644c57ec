"""Star-schema building blocks: generators, key lookups and fact joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension joins by broadcast only below this many rows; above it the join
# shuffles (and adaptive execution may still broadcast it at run time).
MAX_BROADCAST_ROWS = 2_000_000


def explode_list(
    df: DataFrame, col: str, alias: str, outer: bool = False, position: str | None = None
) -> DataFrame:
    """One row per array element, replacing ``col`` by ``alias`` in place.

    NULL and empty arrays give no row, or one row with NULL when ``outer``.
    With ``position`` the element's 1-based place is added before it.
    """
    out = []
    for c in df.columns:
        if c != col:
            out.append(F.col(f"`{c}`"))
            continue
        if position:
            gen = F.posexplode_outer(c) if outer else F.posexplode(c)
            out.append(gen.alias("_pos0", alias))
        else:
            out.append((F.explode_outer(c) if outer else F.explode(c)).alias(alias))
    exploded = df.select(*out)
    if position:
        cols = []
        for c in exploded.columns:
            if c == "_pos0":
                cols.append((F.col("_pos0") + 1).cast("int").alias(position))
            else:
                cols.append(F.col(f"`{c}`"))
        exploded = exploded.select(*cols)
    return exploded


def explode_product(
    df: DataFrame, keep: Sequence[str], first: tuple[str, str], second: tuple[str, str]
) -> DataFrame:
    """Per row, the Cartesian product of two arrays: one row per pair of elements.

    ``first`` and ``second`` are ``(array column, alias)``.  A row where either
    array is NULL or empty gives no row; repeats and empty tokens are kept.
    """
    (a, a_alias), (b, b_alias) = first, second
    step = df.select(*keep, F.explode(a).alias(a_alias), F.col(b))
    return step.select(*keep, a_alias, F.explode(b).alias(b_alias))


def broadcast_if_small(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast when it holds at most ``max_rows`` rows.

    The count is the size check that bounds what goes to every executor;
    a larger dimension is joined by shuffling instead.
    """
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def lookup_key(
    fact: DataFrame, dim: DataFrame, value_col: str, dim_col: str, key_col: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Swap ``value_col`` for the dimension's surrogate key ``key_col``.

    Values match exactly; unmatched rows stay with a NULL key.  The key takes
    the place of the value column.
    """
    d = dim.select(F.col(dim_col).alias("_lk_value"), F.col(key_col).alias("_lk_key"))
    d = broadcast_if_small(d, max_broadcast_rows)
    joined = fact.join(d, F.col(value_col) == F.col("_lk_value"), "left")
    return joined.select(
        *[F.col("_lk_key").alias(key_col) if c == value_col else F.col(f"`{c}`") for c in fact.columns]
    )


def attach_measures(df: DataFrame, measures: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left join of optional measures: rows without a measure stay with NULLs,
    measures without a row go."""
    return df.join(measures, on, "left")


def join_bridges(people: DataFrame, titles: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Many-to-many join of two bridges keeping every title-side row.

    Each ``titles`` row pairs with every ``people`` row whose ``left_on``
    equals its ``right_on``, or stays once with NULL people columns; people
    rows naming no title drop out.  Hot titles are salted (see
    :func:`reelhouse.operators.skew.skew_safe_left_join`), because adaptive
    execution cannot split the non-preserved side of an outer join.
    Columns: the title columns, then the people columns.
    """
    from reelhouse.operators.skew import skew_safe_left_join

    return skew_safe_left_join(titles, people, right_on, left_on)


def denormalize(fact: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner join to add dimension attributes; the join key appears once, first."""
    return fact.join(dim, on, "inner")


def distinct_values(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Distinct values of ``cols`` (partial aggregation before the shuffle)."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    return df.select(*cols).distinct()
