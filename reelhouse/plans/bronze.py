"""Bronze layer: the delivered sources as all-string tables, missing values as NULL."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.parsing import MISSING_MARKER
from reelhouse.operators.cleaning import null_sentinels
from reelhouse.schemas import SOURCE_COLUMNS, source_file_name
from reelhouse.sources.catalog import Lake, read_layer_table, summary_frame, write_layer_table
from reelhouse.sources.delimited import read_table_file

# Cells that mean "missing": the delivery's marker, and an empty field.
MISSING_TOKENS = (MISSING_MARKER, "")


def bronze_table(source: DataFrame) -> DataFrame:
    """A cell that is exactly the missing marker or empty becomes NULL; all else is kept
    byte for byte (no trimming, no case change)."""
    return null_sentinels(source, MISSING_TOKENS)


def null_cells(df: DataFrame):
    """Aggregate: NULL cells over all columns of ``df``."""
    per_row = sum((F.col(f"`{c}`").isNull().cast("long") for c in df.columns), F.lit(0))
    return F.coalesce(F.sum(per_row), F.lit(0)).cast("long")


def bronze_load(spark: SparkSession, sources: Mapping[str, DataFrame], lake: Lake) -> DataFrame:
    """Write one bronze table per source, replacing earlier contents.

    Returns ``table_name, rows, null_cells``, measured while each table is
    written.
    """
    report = []
    for name, source in sources.items():
        table = bronze_table(source)
        measured = write_layer_table(
            table, lake, "bronze", name,
            metrics={"rows": F.count(F.lit(1)), "null_cells": null_cells(table)},
        )
        report.append((name, measured["rows"], measured["null_cells"]))
    return summary_frame(spark, report, "table_name string, rows bigint, null_cells bigint")


def bronze_load_files(spark: SparkSession, folder: str, lake: Lake) -> DataFrame:
    """Write the bronze tables from the tab-separated files of ``folder``, such as ``title.basics.tsv``.

    Every header is checked before the first table is written.  Lines with a
    wrong number of fields go to the table ``load_rejects`` (``table_name, line``).
    Returns ``table_name, rows, null_cells, bad_lines``.
    """
    read = {t: read_table_file(spark, f"{folder}/{source_file_name(t)}", c) for t, c in SOURCE_COLUMNS.items()}
    bad = reduce(DataFrame.union, [
        df.where("bad_line IS NOT NULL").select(F.lit(t).alias("table_name"), F.col("bad_line").alias("line"))
        for t, df in read.items()])
    write_layer_table(bad, lake, "bronze", "load_rejects")
    rejects = read_layer_table(spark, lake, "bronze", "load_rejects").groupBy("table_name").agg(
        F.count("*").alias("bad_lines"))
    good = {t: df.where("bad_line IS NULL").drop("bad_line") for t, df in read.items()}
    return bronze_load(spark, good, lake).join(rejects, "table_name", "left").select(
        "table_name", "rows", "null_cells", F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"))
