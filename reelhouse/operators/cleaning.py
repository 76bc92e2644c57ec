"""Projection, null handling, typing, validation rules and deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.parsing import (
    nulls_last_key,
    split_list,
    strict_float,
    strict_float_or_fail,
    strict_int,
    strict_int_or_fail,
)


def project(df: DataFrame, columns: Sequence[str] | Mapping[str, str | Column]) -> DataFrame:
    """Select, order and rename columns: a list of names, or ``{output: source}``."""
    if isinstance(columns, Mapping):
        return df.select(
            *[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()]
        )
    return df.select(*columns)


def null_sentinels(df: DataFrame, tokens: Sequence[str] = ("\\N",)) -> DataFrame:
    """Turn string cells that equal one of ``tokens`` exactly into NULL.

    Only whole cells match: ``a\\Nb`` is left as it is.  Non-string columns
    pass through.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            out.append(F.when(~c.isin(*tokens), c).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def _cast(df: DataFrame, cols: Sequence[str], on_error: str, lenient, strict) -> DataFrame:
    if on_error not in ("fail", "null"):
        raise ValueError("on_error must be 'fail' or 'null'")
    wanted = set(cols)
    missing = wanted - set(df.columns)
    if missing:
        raise ValueError(f"columns not found: {sorted(missing)}")
    return df.select(*[
        (
            (lenient(F.col(c)) if on_error == "null" else strict(F.col(c), c)).alias(c)
            if c in wanted else F.col(c)
        )
        for c in df.columns
    ])


def cast_int(df: DataFrame, cols: Sequence[str], on_error: str = "fail") -> DataFrame:
    """Cast text columns to 32-bit integers.

    ``on_error="fail"`` stops the job on the first present value that is not
    a plain integer in range, whatever the session's ANSI mode; ``"null"``
    turns such values into NULL.
    """
    return _cast(df, cols, on_error, strict_int, strict_int_or_fail)


def cast_float(df: DataFrame, cols: Sequence[str], on_error: str = "fail") -> DataFrame:
    """Cast text columns to 32-bit floats; ``on_error`` as in :func:`cast_int`."""
    return _cast(df, cols, on_error, strict_float, strict_float_or_fail)


def split_lists(df: DataFrame, cols: Sequence[str], sep: str = ",") -> DataFrame:
    """Split text columns into arrays at every ``sep``, in place (see :func:`split_list`)."""
    wanted = set(cols)
    return df.select(*[
        split_list(F.col(f"`{c}`"), sep).alias(c) if c in wanted else F.col(f"`{c}`")
        for c in df.columns
    ])


def filter_nonblank(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose value is neither NULL nor the empty string (no trimming)."""
    c = F.col(col)
    return df.where(c.isNotNull() & (c != ""))


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Drop columns by name (every copy of a name goes)."""
    return df.drop(*cols)


def conform_schema(df: DataFrame, schema: T.StructType, on_error: str = "fail") -> DataFrame:
    """Fit ``df`` to a declared schema: select by name in declared order, drop extras, cast.

    Text becomes a number only when it is a plain number; otherwise the job
    fails (``on_error="fail"``) or the value becomes NULL (``"null"``).  A
    missing column, or a type that cannot be converted, fails at once, before
    anything is written.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for f in schema.fields:
        if f.name not in have:
            raise ValueError(f"column {f.name!r} is missing; cannot conform to the schema")
        src, dst = have[f.name], f.dataType
        c = F.col(f"`{f.name}`")
        if src == dst:
            out.append(c)
        elif isinstance(src, T.StringType) and isinstance(dst, T.IntegerType):
            fn = strict_int if on_error == "null" else (lambda x: strict_int_or_fail(x, f.name))
            out.append(fn(c).alias(f.name))
        elif isinstance(src, T.StringType) and isinstance(dst, T.FloatType):
            fn = strict_float if on_error == "null" else (lambda x: strict_float_or_fail(x, f.name))
            out.append(fn(c).alias(f.name))
        elif isinstance(src, T.NumericType) and isinstance(dst, (T.NumericType, T.StringType)):
            out.append(c.cast(dst).alias(f.name))
        elif isinstance(src, T.NullType):
            out.append(c.cast(dst).alias(f.name))
        else:
            raise ValueError(f"column {f.name!r}: cannot convert {src} to {dst}")
    return df.select(*out)


def rule_reasons(rules: Sequence[tuple[str, Column]]) -> Column:
    """Names of the broken rules, in the given order; a rule whose test is NULL is broken."""
    return F.array_compact(
        F.array(*[F.when(~F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in rules])
    )


def split_invalid(
    df: DataFrame, rules: Sequence[tuple[str, Column]], reasons_col: str = "reasons"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected); rejected rows carry the names of the rules they break.

    Valid plus rejected is the input: every row lands in exactly one of them.
    """
    marked = df.withColumn(reasons_col, rule_reasons(rules))
    valid = marked.where(F.size(reasons_col) == 0).drop(reasons_col)
    rejected = marked.where(F.size(reasons_col) > 0)
    return valid, rejected


def _ranked(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> dict[str, str]:
    """The columns that choose a key's row, most important first, with their fields' names."""
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    return {c: f"k{i}" for i, c in enumerate([*order_by, *rest])}


def _unpacked(best: DataFrame, columns: Sequence[str], ranked: Mapping[str, str]) -> DataFrame:
    """The chosen rows: every other column's value is taken from the field that ranked it."""
    return best.select(*[F.col(f"_best.{ranked[c]}.v").alias(c) if c in ranked else F.col(f"`{c}`") for c in columns])


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()) -> DataFrame:
    """One row per key: the first row in ascending order of ``order_by``, then of the
    remaining non-key columns in stored order, NULL after every value.

    Comparing every column makes the order total, so the choice is repeatable
    and exact repeats collapse to one row.  This is an aggregation (``min`` of
    an ordered struct), not a window: it combines map-side, so a key holding a
    third of all rows is reduced before the shuffle instead of being sorted in
    one task.
    """
    ranked = _ranked(df, keys, order_by)
    best = df.groupBy(*keys).agg(F.min(F.struct(*[
        nulls_last_key(F.col(f"`{c}`")).alias(k) for c, k in ranked.items()])).alias("_best"))
    return _unpacked(best, df.columns, ranked)


def deduplicate_max(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest values of ``order_by`` (NULL smallest),
    remaining ties broken by the largest values of the other columns."""
    ranked = _ranked(df, keys, order_by)
    best = df.groupBy(*keys).agg(F.max(F.struct(*[
        F.struct(F.col(f"`{c}`").isNotNull().alias("p"), F.col(f"`{c}`").alias("v")).alias(k)
        for c, k in ranked.items()])).alias("_best"))
    return _unpacked(best, df.columns, ranked)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace named columns computed from expressions (business rules)."""
    return df.withColumns(dict(exprs))
