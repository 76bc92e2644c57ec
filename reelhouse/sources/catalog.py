"""Catalog tables of the lake: layers, reads, writes and publishing.

A :class:`Lake` is a root URI plus a namespace prefix.  Each layer (bronze,
silver, gold, serving) is one catalog namespace and one folder under the
root.  Table names are always qualified; no ``USE`` is left behind.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.observation import Observation

from reelhouse.session import lake_root, session_settings

COALESCE_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"


@dataclass(frozen=True)
class Lake:
    """Where the layers of one catalogue live: a root URI and a namespace prefix."""

    root: str
    prefix: str = ""

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.namespace(layer)}`.`{name}`"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    @staticmethod
    def for_sources(spark: SparkSession, source_root: str) -> "Lake":
        """The lake that the jobs build from the sources under ``source_root``.

        Different source folders get different lakes, so catalogues built from
        them never overwrite each other.
        """
        base = re.sub(r"[^0-9A-Za-z]+", "_", source_root.rstrip("/").split("/")[-1]).strip("_")
        digest = hashlib.sha1(source_root.encode()).hexdigest()[:8]
        slug = f"{base}_{digest}".lower()
        return Lake(f"{lake_root(spark)}/{slug}", f"rh_{slug}_")


def ensure_namespace(spark: SparkSession, lake: Lake, layer: str) -> None:
    """Create the layer's namespace if it does not exist, located under the lake root."""
    ns = lake.namespace(layer)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{ns}` LOCATION '{lake.root}/{layer}/_namespace'"
    )


def table_exists(spark: SparkSession, lake: Lake, layer: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{lake.namespace(layer)}.{name}")


def read_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Scan a catalog table by qualified name (types come from the catalog)."""
    return spark.table(f"`{namespace}`.`{name}`")


def read_layer_table(spark: SparkSession, lake: Lake, layer: str, name: str) -> DataFrame:
    return spark.table(lake.qualified(layer, name))


def row_count() -> dict[str, Column]:
    """The metric of a written table's row count."""
    return {"rows": F.count(F.lit(1))}


def write_layer_table(
    df: DataFrame,
    lake: Lake,
    layer: str,
    name: str,
    partition_cols: Sequence[str] = (),
    path: str | None = None,
    metrics: Mapping[str, Column] | None = None,
) -> dict[str, Any]:
    """Replace a table of a layer, all of its partitions included.

    ``metrics`` are aggregates over the written rows (such as a row count).
    They are observed during the write, so the table isn't read again for them,
    and returned by name.
    """
    spark = df.sparkSession
    ensure_namespace(spark, lake, layer)
    observation = Observation()
    if metrics:
        df = df.observe(observation, *[e.alias(k) for k, e in metrics.items()])
    settings = {"spark.sql.sources.partitionOverwriteMode": "static"}
    if partition_cols:
        # Every task writes a file to each partition folder it holds rows of, so small
        # shuffle partitions must not be merged; large ones are still split.
        settings[COALESCE_SETTING] = "false"
    with session_settings(spark, settings):
        df.write.saveAsTable(
            lake.qualified(layer, name), format="parquet", mode="overwrite",
            partitionBy=list(partition_cols) or None, path=path or lake.path(layer, name))
    return dict(observation.get) if metrics else {}


def by_partition_folder(df: DataFrame, cols: Sequence[str], sort_cols: Sequence[str] = ()) -> DataFrame:
    """Rows grouped for a write partitioned by ``cols``, each file sorted.

    A rebalance shuffle sends each partition folder's rows to one task, so a
    folder gets one file, and adaptive execution splits a folder holding a
    large share of the rows over several tasks.  No sampling pass is needed.
    """
    return df.hint("rebalance", *cols).sortWithinPartitions(*cols, *sort_cols)


def write_partitioned(
    df: DataFrame, lake: Lake, layer: str, name: str, cols: Sequence[str],
    sort_cols: Sequence[str] = (), metrics: Mapping[str, Column] | None = None,
) -> dict[str, Any]:
    """Replace a layer's table, stored in a folder for each value of ``cols``."""
    return write_layer_table(by_partition_folder(df, cols, sort_cols), lake, layer, name, cols, metrics=metrics)


def promote_table(
    spark: SparkSession, lake: Lake, name: str, source: str, target: str,
    metrics: Mapping[str, Column] | None = None,
) -> dict[str, Any]:
    """Copy a table unchanged from layer ``source`` to layer ``target``."""
    return write_layer_table(read_layer_table(spark, lake, source, name), lake, target, name, metrics=metrics)


def query_layer(spark: SparkSession, namespace: str, sql: str) -> DataFrame:
    """Run SQL with unqualified names resolved in ``namespace``.

    The session's current database is restored afterwards; the returned plan
    is already resolved, so it keeps pointing at the layer's tables.
    """
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(namespace)
    try:
        result = spark.sql(sql)
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return result


def check_schema(df: DataFrame, schema: T.StructType, what: str) -> None:
    """Fail unless ``df`` has exactly the declared column names and types, in order."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in schema.fields]
    if got != want:
        raise ValueError(f"{what}: schema {got} does not match the declared {want}")


def _properties(spark: SparkSession, table: str) -> dict[str, str]:
    if not spark.catalog.tableExists(table):
        return {}
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def _slot_of(spark: SparkSession, view: str) -> str | None:
    return _properties(spark, view).get("reelhouse.slot")


def record_sources(spark: SparkSession, lake: Lake, layer: str, names: Iterable[str], versions: Mapping[str, str]) -> None:
    """Note at tables of a layer which versions of their sources they were built from.

    Replacing a table or a published view drops its notes, so they never outlive its rows.
    """
    notes = ", ".join(f"'reelhouse.source.{source}' = '{version}'" for source, version in versions.items())
    for table in (lake.qualified(layer, name) for name in names):
        kind = "VIEW" if _slot_of(spark, table) else "TABLE"
        spark.sql(f"ALTER {kind} {table} SET TBLPROPERTIES ({notes})")


def built_from(spark: SparkSession, lake: Lake, layer: str, names: Iterable[str], versions: Mapping[str, str]) -> bool:
    """Whether all tables ``names`` exist and were built from these versions of the sources."""
    notes = {f"reelhouse.source.{source}": version for source, version in versions.items()}
    return all(notes.items() <= _properties(spark, lake.qualified(layer, name)).items() for name in names)


def stage_slot(
    df: DataFrame,
    lake: Lake,
    layer: str,
    name: str,
    partition_cols: Sequence[str] = (),
    metrics: Mapping[str, Column] | None = None,
) -> tuple[str, dict[str, Any]]:
    """Write ``df`` to the inactive slot of a published table and return that slot.

    Published tables have two storage slots, ``a`` and ``b``.  Readers go
    through a view that points at the active slot, so writing the other slot
    never disturbs them.  Call :func:`activate_slot` once every table of a
    run is staged.  Returns the slot and the write's ``metrics``.
    """
    spark = df.sparkSession
    view = lake.qualified(layer, name)
    slot = "b" if _slot_of(spark, view) == "a" else "a"
    target = f"{name}__{slot}"
    measured = write_layer_table(
        df, lake, layer, target, partition_cols, lake.path(layer, f"{name}/slot={slot}"), metrics)
    return slot, measured


def activate_slot(
    spark: SparkSession, lake: Lake, layer: str, name: str, slot: str, columns: Sequence[str]
) -> None:
    """Point the published view at ``slot``: one catalog operation, so readers see
    either the old or the new table, never a partial one."""
    view = lake.qualified(layer, name)
    cols = ", ".join(f"`{c}`" for c in columns)
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('reelhouse.slot' = '{slot}') "
        f"AS SELECT {cols} FROM {lake.qualified(layer, f'{name}__{slot}')}"
    )


def summary_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small report DataFrame from measured values (one row per written table)."""
    return spark.createDataFrame(rows, schema)
