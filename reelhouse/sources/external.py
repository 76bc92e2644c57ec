"""Loading serving tables into another catalog, such as an analytical database.

The target is a namespace of any Spark catalog: a JDBC catalog, a vendor's
connector, or the session's own catalog.  Columns are matched by name.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.catalog import Lake

TARGET_CONF = "reelhouse.serving.target"
SESSION_CATALOG = "spark_catalog"


def target_namespace(spark: SparkSession, lake: Lake) -> str:
    """``catalog.namespace`` from the session's settings, by default one beside the lake's layers."""
    return spark.conf.get(TARGET_CONF, None) or f"{SESSION_CATALOG}.{lake.namespace('external')}"


def load_external(df: DataFrame, target: str, replace: bool = False) -> None:
    """Append ``df`` to the table ``catalog.namespace.name``, matching columns by name.

    With ``replace`` the table is first recreated, empty, from ``df``'s schema.  A
    column that the target lacks, or a type that it cannot hold, fails the load
    instead of shifting values.
    """
    spark = df.sparkSession
    if replace:
        catalog, name = target.split(".", 1)
        empty = spark.createDataFrame([], df.schema)
        if catalog == SESSION_CATALOG:
            empty.write.mode("overwrite").saveAsTable(name)
        else:
            empty.writeTo(target).createOrReplace()
    spark.sql(f"INSERT INTO {target} BY NAME SELECT * FROM {{rows}}", rows=df)


def fingerprint(df: DataFrame) -> Row:
    """Row count and checksum, equal for tables with the same rows in any order of rows and columns."""
    code = F.xxhash64(*[F.col(c) for c in sorted(df.columns)])
    return df.agg(F.count("*"), F.sum(code.cast("decimal(38,0)")), F.bit_xor(F.xxhash64(code))).first()


def load_serving_tables(tables: Mapping[str, DataFrame], namespace: str) -> None:
    """Recreate and load several tables in ``catalog.namespace``; fails if a target's rows then differ."""
    spark = next(iter(tables.values())).sparkSession
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    for name, df in tables.items():
        load_external(df, f"{namespace}.{name}", replace=True)
        if fingerprint(spark.table(f"{namespace}.{name}")) != fingerprint(df):
            raise RuntimeError(f"{namespace}.{name} doesn't hold the rows that were loaded")


def column_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: ``rows``, ``filled`` (not NULL) and ``distinct_values``."""
    spark = next(iter(tables.values())).sparkSession
    values = reduce(DataFrame.union, [
        df.select([F.col(c).cast("string").alias(c) for c in df.columns]).unpivot(
            [], df.columns, "column_name", "value").select(F.lit(name).alias("table_name"), "column_name", "value")
        for name, df in tables.items()])
    # Equal values are counted before they are shuffled.
    found = values.groupBy("table_name", "column_name", "value").count().groupBy("table_name", "column_name").agg(
        F.sum("count").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("count"))).alias("filled"),
        F.count("value").alias("distinct_values"))
    declared = spark.createDataFrame(
        [(name, c) for name, df in tables.items() for c in df.columns], "table_name string, column_name string")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "filled", "distinct_values")]
    return declared.join(found, ["table_name", "column_name"], "left").select("table_name", "column_name", *counts)
