"""Serving layer: gold tables published in declared schemas, sorted for range scans.

Publishing never leaves a reader with an empty or partial table.  Each
serving table has two storage slots; a run conforms and checks every schema
first, writes the inactive slots, and only then points each table's view at
its new slot.  A failed run leaves every view on its old slot.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators.cleaning import conform_schema
from reelhouse.operators.layout import cluster_rows
from reelhouse.schemas import SERVING_SPECS, ServingSpec
from reelhouse.sources.catalog import (
    Lake,
    activate_slot,
    by_partition_folder,
    check_schema,
    read_layer_table,
    row_count,
    stage_slot,
    summary_frame,
)


def conform_for_serving(df: DataFrame, spec: ServingSpec) -> DataFrame:
    """Fit a gold table to its serving schema and check it.

    Columns are selected by name; text that must become an integer converts
    when it is a plain integer and is NULL otherwise (``n/a``, ``90 min``).
    A missing or unconvertible column fails here, before anything is written.
    """
    conformed = conform_schema(df, spec.schema, on_error="null")
    check_schema(conformed, spec.schema, f"serving table {spec.name}")
    return conformed


def laid_out(df: DataFrame, spec: ServingSpec) -> DataFrame:
    """Rows ordered for the serving table: range-clustered and sorted by the sort key.

    Partitioned tables are grouped by partition folder, one sorted file each.
    """
    if spec.partition_by:
        return by_partition_folder(df, spec.partition_by, spec.tiebreak)
    return cluster_rows(df, spec.sort_by, spec.tiebreak)


def publish_tables(
    spark: SparkSession, lake: Lake, tables: Mapping[str, DataFrame]
) -> dict[str, tuple[str, int]]:
    """Publish several serving tables all-or-nothing.

    Every schema is conformed and checked before any write; all slots are
    written before any view moves.  Returns each table's active slot and its
    row count (measured while writing).
    """
    specs = [SERVING_SPECS[n] for n in tables]
    ready = {s.name: laid_out(conform_for_serving(tables[s.name], s), s) for s in specs}
    staged = {
        s.name: stage_slot(ready[s.name], lake, "serving", s.name, s.partition_by, row_count())
        for s in specs
    }
    for s in specs:
        activate_slot(spark, lake, "serving", s.name, staged[s.name][0], [f.name for f in s.schema.fields])
    return {n: (slot, measured["rows"]) for n, (slot, measured) in staged.items()}


def publish_table(df: DataFrame, spec: ServingSpec, lake: Lake) -> DataFrame:
    """Replace one serving table (schema checked first) and return it as published."""
    publish_tables(df.sparkSession, lake, {spec.name: df})
    return read_serving(df.sparkSession, lake, spec.name)


def read_serving(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    return read_layer_table(spark, lake, "serving", name)


def serving_load(spark: SparkSession, lake: Lake, names: Sequence[str] | None = None) -> DataFrame:
    """Publish the gold tables as serving tables; returns ``table_name, rows``."""
    names = list(names or SERVING_SPECS)
    gold = {n: read_layer_table(spark, lake, "gold", SERVING_SPECS[n].source) for n in names}
    published = publish_tables(spark, lake, gold)
    return summary_frame(
        spark, [(n, published[n][1]) for n in names], "table_name string, rows bigint"
    )
