"""Full refresh of a contiguous range of layers, restartable after a stop.

Each layer is rebuilt from the stored layer before it.  A small marker per
layer records completion: a layer is marked incomplete before it is rebuilt
and complete after its last table is written.  A stopped run restarts from
the first incomplete layer and ends in the same state as an uninterrupted
run; serving tables are swapped atomically, so they are never partial.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans import bronze, gold, serving, silver
from reelhouse.schemas import LAYERS
from reelhouse.sources.catalog import Lake, summary_frame


def _marker(lake: Lake, layer: str) -> str:
    return f"{lake.root}/_state/{layer}"


def mark(spark: SparkSession, lake: Lake, layer: str, complete: bool) -> None:
    """Record whether a layer is complete."""
    spark.createDataFrame([(layer, complete)], "layer string, complete boolean").coalesce(1).write.mode(
        "overwrite"
    ).parquet(_marker(lake, layer))


def is_complete(spark: SparkSession, lake: Lake, layer: str) -> bool:
    try:
        rows = spark.read.parquet(_marker(lake, layer)).collect()
    except AnalysisException:
        return False
    return bool(rows) and bool(rows[0]["complete"])


def first_incomplete(spark: SparkSession, lake: Lake) -> str | None:
    """The layer a stopped refresh should restart from, or None when all are complete."""
    for layer in LAYERS:
        if not is_complete(spark, lake, layer):
            return layer
    return None


def refresh_layers(
    spark: SparkSession,
    lake: Lake,
    sources: Mapping[str, DataFrame] | None = None,
    start: str = "bronze",
    end: str = "serving",
) -> DataFrame:
    """Rebuild layers ``start`` through ``end`` in order; returns layer, table_name, rows.

    ``sources`` (the delivered tables) are needed only when starting at
    bronze.  Starting later requires the layer before ``start`` to be complete.
    """
    i, j = LAYERS.index(start), LAYERS.index(end)
    if i > j:
        raise ValueError(f"start layer {start} comes after end layer {end}")
    if i > 0 and not is_complete(spark, lake, LAYERS[i - 1]):
        raise RuntimeError(f"layer {LAYERS[i - 1]} is incomplete; restart from it")
    if i == 0 and sources is None:
        raise ValueError("the bronze layer needs the delivered sources")
    # Whatever follows the start is stale from the first write on, also beyond ``end``.
    for layer in LAYERS[i:]:
        mark(spark, lake, layer, False)
    report = []
    for layer in LAYERS[i: j + 1]:
        if layer == "bronze":
            written = bronze.bronze_load(spark, sources, lake)
        elif layer == "silver":
            written = silver.silver_load(spark, lake)
        elif layer == "gold":
            written = gold.gold_load(spark, lake)
        else:
            written = serving.serving_load(spark, lake)
        mark(spark, lake, layer, True)
        # One row per written table: a report of at most a few dozen rows.
        report += [(layer, r["table_name"], r["rows"]) for r in written.collect()]
    return summary_frame(spark, report, "layer string, table_name string, rows bigint")
