"""Continuous loading of delivered files.

Delivered files land in a folder as Parquet files of raw lines
(``path, received_at, line_no, line``).  A landing file holds one or more
delivered files whole, so a delivered file always arrives in one micro-batch.
A file-source stream picks them up; each micro-batch is handled by
``foreachBatch`` with ordinary batch operators.

Exactly-once results come from idempotent writes rather than from the sink:

* the per-source bronze tables, the rejects table and the file manifest are
  partitioned by the delivered file, and every micro-batch overwrites just
  the partitions of its own files (dynamic partition overwrite); replaying a
  batch after a failure, or offering a file again, rewrites the same rows;
* the ratings of each file are stored in the same way, and the latest rating
  of a title is the row with the greatest ``(received_at, path, line_no)`` of
  all files.  No write touches what an earlier file delivered, so a run that
  stops in the middle loses nothing.

The tables can also be read by name (:func:`register_tables`).

Progress lives in the stream's checkpoint folder, so a restart resumes where
the last committed batch ended.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.parsing import missing_to_null, strict_float, strict_int
from reelhouse.schemas import SOURCE_COLUMNS, source_file_name, source_of_file
from reelhouse.sources.catalog import Lake, ensure_namespace
from reelhouse.sources.deliveries import line_reasons, utc_date, validate_deliveries

DELIVERY_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

_SOURCES = {source_of_file(source_file_name(t)): t for t in SOURCE_COLUMNS}


def delivered_table_path(lake: Lake, table: str) -> str:
    return lake.path("bronze", f"delivered_{table}")


def _delivered_schema(table: str) -> T.StructType:
    fields = [T.StructField(c, T.StringType(), True) for c in SOURCE_COLUMNS[table]]
    return T.StructType(fields + [
        T.StructField("line_no", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("delivery", T.StringType(), True),
    ])


REJECTS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
    T.StructField("reasons", T.ArrayType(T.StringType()), True),
    T.StructField("delivery", T.StringType(), True),
])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("source", T.StringType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("arrival_date", T.DateType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("loaded_lines", T.LongType(), True),
    T.StructField("quarantined_lines", T.LongType(), True),
    T.StructField("delivery", T.StringType(), True),
])

LATEST_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType(), True),
    T.StructField("averageRating", T.FloatType(), True),
    T.StructField("numVotes", T.IntegerType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("path", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
])

# The namespace beside the layers in which the tables have their names.
DELIVERIES = "deliveries"


def _overwrite_partitions(df: DataFrame, path: str, partition: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(partition)
        .parquet(path)
    )


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def land(lines: DataFrame, landing: str) -> None:
    """Write delivered lines to ``landing``, but for files that are there already.

    One distributed job writes every delivered file whole into one landing file,
    and a landing file appears as a whole.  So whatever a stopped run has left
    is complete, and the next run adds the rest.
    """
    there = _read_or_empty(lines.sparkSession, landing, DELIVERY_SCHEMA).select("path").distinct()
    lines.join(there, "path", "left_anti").select(*DELIVERY_SCHEMA.names).repartition("path").write.mode(
        "append").parquet(landing)


def load_delivered_lines(batch: DataFrame, lake: Lake) -> None:
    """Load one micro-batch of delivered lines (whole files) into the lake.

    Loadable data lines go to their source's bronze table under the declared
    column names; lines breaking a loading rule go to the rejects table with
    their reasons; every ``.tsv`` file gets a manifest row.  Each write
    replaces only the partitions of the files in the batch.
    """
    batch = batch.persist()
    try:
        marked = line_reasons(batch).withColumn("delivery", F.col("path")).persist()
        fields = F.transform(F.split("text", "\t", -1), missing_to_null)
        for source, table in _SOURCES.items():
            cols = SOURCE_COLUMNS[table]
            loadable = marked.where((F.col("source") == source) & (F.size("reasons") == 0))
            rows = loadable.select(
                *[fields[i].alias(c) for i, c in enumerate(cols)],
                "line_no", "received_at", "delivery",
            )
            _overwrite_partitions(rows, delivered_table_path(lake, table), "delivery")
        rejects = marked.where(F.size("reasons") > 0).select(
            "path", "line_no", "line", "reasons", "delivery"
        )
        _overwrite_partitions(rejects, lake.path("bronze", "delivered_rejects"), "delivery")
        files = validate_deliveries(batch).join(
            batch.groupBy("path").agg(F.min("received_at").alias("received_at")), "path"
        )
        counts = marked.groupBy("path").agg(
            F.count(F.when(F.size("reasons") == 0, 1)).alias("loaded_lines"),
            F.count(F.when(F.size("reasons") > 0, 1)).alias("quarantined_lines"),
        )
        manifest = files.join(counts, "path", "left").select(
            "source", "received_at", utc_date(F.col("received_at")).alias("arrival_date"),
            "status",
            F.coalesce("loaded_lines", F.lit(0)).cast("long").alias("loaded_lines"),
            F.coalesce("quarantined_lines", F.lit(0)).cast("long").alias("quarantined_lines"),
            F.col("path").alias("delivery"),
        )
        _overwrite_partitions(manifest, lake.path("bronze", "delivered_files"), "delivery")
        marked.unpersist()
    finally:
        batch.unpersist()


def _file_stream(spark: SparkSession, landing: str, max_files: int) -> DataFrame:
    return (
        spark.readStream.schema(DELIVERY_SCHEMA)
        .option("maxFilesPerTrigger", max_files)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
        .select("path", "received_at", "line_no", "line")
    )


def ingest_deliveries(
    spark: SparkSession, landing: str, lake: Lake, checkpoint: str, max_files_per_trigger: int = 16
) -> None:
    """Load every file now in ``landing`` (not loaded before) and stop.

    Run it again, or on a schedule, as files keep arriving; a stopped run
    resumes from its checkpoint without losing or repeating lines.
    """
    query = (
        _file_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, _batch_id: load_delivered_lines(df, lake))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def delivered_table(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    """A per-source bronze table built by the stream (declared columns plus lineage)."""
    return _read_or_empty(spark, delivered_table_path(lake, table), _delivered_schema(table))


def delivered_rejects(spark: SparkSession, lake: Lake) -> DataFrame:
    return _read_or_empty(spark, lake.path("bronze", "delivered_rejects"), REJECTS_SCHEMA)


def delivered_files(spark: SparkSession, lake: Lake) -> DataFrame:
    return _read_or_empty(spark, lake.path("bronze", "delivered_files"), MANIFEST_SCHEMA)


def ingest_summary(spark: SparkSession, lake: Lake) -> DataFrame:
    """Per source and UTC arrival date: files, loaded lines and quarantined lines."""
    return delivered_files(spark, lake).groupBy("source", "arrival_date").agg(
        F.count("*").alias("files"),
        F.sum("loaded_lines").cast("long").alias("loaded_lines"),
        F.sum("quarantined_lines").cast("long").alias("quarantined_lines"),
    )


def _latest(df: DataFrame, *keys: str) -> DataFrame:
    """Per key, the row with the greatest (received_at, path, line_no)."""
    rest = [c for c in LATEST_SCHEMA.names if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct("received_at", "path", "line_no")).alias("b"))
    return best.select(*keys, *[f"b.{c}" for c in rest]).select(*LATEST_SCHEMA.names)


def rating_updates(batch: DataFrame) -> DataFrame:
    """Loadable lines of accepted rating files, typed as silver ratings."""
    marked = line_reasons(batch).where(
        (F.col("source") == "title.ratings") & (F.size("reasons") == 0)
    )
    f = F.transform(F.split("text", "\t", -1), missing_to_null)
    return marked.select(
        f[0].alias("tconst"),
        strict_float(f[1]).alias("averageRating"),
        strict_int(f[2]).alias("numVotes"),
        "received_at", "path", "line_no",
    ).where(F.col("tconst").isNotNull())


def rating_lines_path(lake: Lake) -> str:
    return lake.path("silver", "delivered_ratings")


def store_ratings(batch: DataFrame, lake: Lake) -> None:
    """Store the last rating of each title in each file of a micro-batch, replacing just these files' rows."""
    rows = _latest(rating_updates(batch), "tconst", "path")
    _overwrite_partitions(rows.withColumn("delivery", F.col("path")), rating_lines_path(lake), "delivery")


def stream_latest_ratings(
    spark: SparkSession, landing: str, lake: Lake, checkpoint: str, max_files_per_trigger: int = 16
) -> None:
    """Keep the latest delivered rating per title, adding every file now in ``landing``."""
    query = (
        _file_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, _batch_id: store_ratings(df, lake))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_ratings(spark: SparkSession, lake: Lake) -> DataFrame:
    """The latest-rating table: tconst, averageRating, numVotes, received_at."""
    return _latest(_read_or_empty(spark, rating_lines_path(lake), LATEST_SCHEMA), "tconst").select(
        "tconst", "averageRating", "numVotes", "received_at")


def merge_ratings(base: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per tconst of either input; an update replaces the base values.

    ``base`` and ``updates`` hold one row per tconst.  ``source`` tells where
    the values came from (``delivery`` or ``base``).
    """
    u = updates.select(
        "tconst", F.col("averageRating").alias("u_rating"), F.col("numVotes").alias("u_votes"),
        F.lit(True).alias("_updated"),
    )
    joined = base.select("tconst", "averageRating", "numVotes").join(u, "tconst", "full")
    updated = F.coalesce(F.col("_updated"), F.lit(False))
    return joined.select(
        "tconst",
        F.when(updated, F.col("u_rating")).otherwise(F.col("averageRating")).alias("averageRating"),
        F.when(updated, F.col("u_votes")).otherwise(F.col("numVotes")).alias("numVotes"),
        F.when(updated, F.lit("delivery")).otherwise(F.lit("base")).alias("source"),
    )


def register_tables(spark: SparkSession, lake: Lake) -> dict[str, list[str]]:
    """Give the streams' tables names in the namespace ``deliveries``; returns each one's columns.

    The names are the sources', ``rejects`` and ``latest_ratings``.  Tables are
    declared over the folders that the streams write to, also before the first
    row arrives.  Call this again after later batches, or refresh the tables, to
    see the new rows in a session that has read them before.
    """
    ensure_namespace(spark, lake, DELIVERIES)
    strings = {t: T.StructType([T.StructField(c, T.StringType()) for c in cols]) for t, cols in SOURCE_COLUMNS.items()}
    folders = {t: (schema, delivered_table_path(lake, t)) for t, schema in strings.items()}
    folders["rejects"] = T.StructType(REJECTS_SCHEMA.fields[:-1]), lake.path("bronze", "delivered_rejects")
    folders["rating_lines"] = LATEST_SCHEMA, rating_lines_path(lake)
    for name, (schema, path) in folders.items():
        table = lake.qualified(DELIVERIES, name)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
                  f"OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    spark.sql(f"""
        CREATE OR REPLACE VIEW {lake.qualified(DELIVERIES, "latest_ratings")} AS
        SELECT tconst, best.averageRating, best.numVotes, best.received_at FROM (
            SELECT tconst, max_by(struct(averageRating, numVotes, received_at), struct(received_at, path, line_no)) AS best
            FROM {lake.qualified(DELIVERIES, "rating_lines")} GROUP BY tconst)""")
    names = [*strings, "rejects", "latest_ratings"]
    return {name: spark.table(lake.qualified(DELIVERIES, name)).columns for name in names}
