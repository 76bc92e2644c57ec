"""Silver layer: typed tables.  One projection per table, so no shuffle.

Integers and floats convert only from plain numbers; lists split at every
comma, keeping order, repeats, spaces and empty tokens.  Row counts equal
bronze: nothing is filtered or deduplicated here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from reelhouse.functions.parsing import (
    split_list,
    strict_float,
    strict_float_or_fail,
    strict_int,
    strict_int_or_fail,
)
from reelhouse.schemas import LIST_COLUMNS, SILVER_SCHEMAS, SOURCE_TABLES, TYPED_COLUMNS
from reelhouse.sources.catalog import Lake, read_layer_table, summary_frame, write_layer_table

_LENIENT = {"int": strict_int, "float": strict_float}
_STRICT = {"int": strict_int_or_fail, "float": strict_float_or_fail}


def typed_column(table: str, column: str, value: Column, on_error: str = "null") -> Column:
    """The silver expression of one bronze column."""
    kind = TYPED_COLUMNS[table].get(column)
    if kind is not None:
        return _LENIENT[kind](value) if on_error == "null" else _STRICT[kind](value, column)
    if column in LIST_COLUMNS[table]:
        return split_list(value)
    return value


def silver_table(table: str, bronze: DataFrame, on_error: str = "null") -> DataFrame:
    """Type one bronze table; ``on_error="fail"`` stops on the first value that does not convert."""
    return bronze.select(*[
        typed_column(table, f.name, F.col(f.name), on_error).alias(f.name)
        for f in SILVER_SCHEMAS[table].fields
    ])


def silver_title_basics(bronze: DataFrame, on_error: str = "null") -> DataFrame:
    """Integer flag and years, genres split into a list, runtime kept as text."""
    return silver_table("title_basics", bronze, on_error)


def silver_title_ratings(bronze: DataFrame, on_error: str = "null") -> DataFrame:
    """Rating as a 32-bit float, vote count as an integer."""
    return silver_table("title_ratings", bronze, on_error)


def silver_name_basics(bronze: DataFrame, on_error: str = "null") -> DataFrame:
    """Integer birth and death years; profession and known-for lists as arrays."""
    return silver_table("name_basics", bronze, on_error)


def silver_title_principals(bronze: DataFrame, on_error: str = "null") -> DataFrame:
    """Integer ordering; the character list stays unparsed text."""
    return silver_table("title_principals", bronze, on_error)


def silver_title_akas(bronze: DataFrame, on_error: str = "null") -> DataFrame:
    """Integer ordering and original flag; types and attributes as arrays."""
    return silver_table("title_akas", bronze, on_error)


def failed_cast_flags(table: str, bronze: DataFrame) -> list[tuple[str, Column]]:
    """Per typed column: a test that is true when a present value does not convert."""
    return [
        (c, F.col(c).isNotNull() & _LENIENT[kind](F.col(c)).isNull())
        for c, kind in TYPED_COLUMNS[table].items()
    ]


def silver_load(spark: SparkSession, lake: Lake, on_error: str = "null",
                tables: Sequence[str] = SOURCE_TABLES) -> DataFrame:
    """Read the bronze ``tables`` through the catalog and write their silver tables.

    Returns ``table_name, rows, failed_casts``: failed casts are present bronze
    values in typed columns that became NULL.  Both are measured on the bronze
    rows as they stream into the write, in the same pass.
    """
    report = []
    for name in tables:
        bronze = read_layer_table(spark, lake, "bronze", name)
        failed = sum((test.cast("long") for _, test in failed_cast_flags(name, bronze)), F.lit(0))
        observation = Observation()
        measured_input = bronze.observe(
            observation,
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(failed), F.lit(0)).cast("long").alias("failed_casts"),
        )
        write_layer_table(silver_table(name, measured_input, on_error), lake, "silver", name)
        m = observation.get
        report.append((name, m["rows"], m["failed_casts"]))
    return summary_frame(spark, report, "table_name string, rows bigint, failed_casts bigint")
