"""The film-catalogue sources as delivered: five all-string tables.

Each source is stored as a Parquet table ``<root>/<name>.parquet`` whose
columns are the delivered text.  Only the declared columns are read, in their
declared order, so the scan prunes anything else.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.schemas import DETAIL_COLUMNS, SOURCE_COLUMNS


def source_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One delivered source with its declared columns, all cast to string."""
    df = spark.read.parquet(source_path(root, table))
    return df.select(*[F.col(c).cast("string").alias(c) for c in (SOURCE_COLUMNS | DETAIL_COLUMNS)[table]])


def source_versions(spark: SparkSession, root: str, tables: Iterable[str]) -> dict[str, str]:
    """For each source a text that changes when one of its files is added, replaced or removed.

    Only the files' names, sizes and times are listed; nothing in them is read.
    """
    files = reduce(DataFrame.unionByName, [
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source_path(root, t))
        .select(F.lit(t).alias("source"), F.xxhash64("path", "length", "modificationTime").alias("file"))
        for t in tables])
    # One row per source.
    rows = files.groupBy("source").agg(F.count("*").alias("n"), F.sum(F.col("file").cast("decimal(38,0)")).alias("sum"))
    return {r["source"]: f"{r['n']}:{r['sum']}" for r in rows.collect()}


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The raw lines of delivered files: path, received_at, line_no, line."""
    return spark.read.parquet(source_path(root, "delivery_lines")).select(
        "path", "received_at", "line_no", "line"
    )
