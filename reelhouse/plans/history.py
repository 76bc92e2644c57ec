"""Deliveries over time: merging them into the stored layers, and the history of titles."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.parsing import missing_to_null
from reelhouse.operators.modeling import MAX_BROADCAST_ROWS
from reelhouse.plans import refresh
from reelhouse.plans.silver import typed_column
from reelhouse.schemas import SOURCE_COLUMNS, source_file_name, source_of_file
from reelhouse.session import materialize
from reelhouse.sources.catalog import Lake, read_layer_table, row_count, summary_frame, write_layer_table
from reelhouse.sources.deliveries import line_reasons

KEYS = {
    "title_basics": ("tconst",),
    "title_ratings": ("tconst",),
    "name_basics": ("nconst",),
    "title_principals": ("tconst", "ordering"),
    "title_akas": ("titleId", "ordering"),
}

ARRIVAL = ("received_at", "path", "line_no")


def loadable_lines(deliveries: DataFrame) -> DataFrame:
    """The delivered lines that break no loading rule: ``received_at, path, line_no, source, text``."""
    return line_reasons(deliveries).where(F.size("reasons") == 0).select(*ARRIVAL, "source", "text")


def typed_rows(lines: DataFrame, table: str) -> DataFrame:
    """The rows of one source among loadable lines in its silver types, with ``received_at, path, line_no``."""
    own = lines.where(F.col("source") == source_of_file(source_file_name(table)))
    fields = F.split("text", "\\t", -1)
    cells = own.select(*ARRIVAL, *[missing_to_null(fields[i]).alias(c) for i, c in enumerate(SOURCE_COLUMNS[table])])
    return cells.select(*ARRIVAL, *[typed_column(table, c, F.col(c)).alias(c) for c in SOURCE_COLUMNS[table]])


def delivered_rows(deliveries: DataFrame, table: str) -> DataFrame:
    """The loadable delivered lines of a source in its silver types, with ``received_at, path, line_no``."""
    return typed_rows(loadable_lines(deliveries), table)


def latest_rows(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The row of each key that was delivered last, without its arrival; rows with a NULL key are left out."""
    rest = [c for c in rows.columns if c not in keys and c not in ARRIVAL]
    return rows.dropna(subset=list(keys)).groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.struct(*ARRIVAL)).alias("row")).select(*keys, *[f"row.{c}" for c in rest])


def merged(stored: DataFrame, updates: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``stored`` with all rows of a key replaced by its row in ``updates``; new keys are added.

    ``updates`` is read twice and counted, so it should be stored.  The stored rows
    are far more: they stay where they are, or at least needn't be sorted.
    """
    replaced = updates.select(*keys)
    small = replaced.count() <= MAX_BROADCAST_ROWS
    return stored.join(replaced.hint("broadcast" if small else "shuffle_hash"), list(keys), "left_anti").select(
        *stored.columns).union(updates.select(*stored.columns))


def apply_deliveries(spark: SparkSession, lake: Lake, deliveries: DataFrame) -> DataFrame:
    """Merge delivered lines into the stored silver tables and rebuild gold and serving from them.

    Each merged table is written to a folder of its own while the old one is
    read, and the catalog then points to it: readers see the old or the new
    table, and a stopped run can be repeated.  Returns ``layer, table_name, rows``.
    """
    report = []
    refresh.mark(spark, lake, "silver", False)
    lines = materialize(loadable_lines(deliveries))
    for table, keys in KEYS.items():
        updates = materialize(latest_rows(typed_rows(lines, table), keys))
        version = f"{table}_{uuid.uuid4().hex}"
        written = write_layer_table(
            merged(read_layer_table(spark, lake, "silver", table), updates, keys), lake, "silver", version,
            path=lake.path("silver", f"_merged/{version}"), metrics=row_count())
        spark.sql(f"ALTER TABLE {lake.qualified('silver', table)} SET LOCATION '{lake.path('silver', f'_merged/{version}')}'")
        spark.sql(f"DROP TABLE {lake.qualified('silver', version)}")  # an external table: its files stay
        spark.catalog.refreshTable(lake.qualified("silver", table))
        report.append(("silver", table, written["rows"]))
    refresh.mark(spark, lake, "silver", True)
    later = refresh.refresh_layers(spark, lake, start="gold")
    return summary_frame(spark, report, "layer string, table_name string, rows bigint").union(later)


def title_versions(opening: DataFrame, delivered: DataFrame) -> DataFrame:
    """Every version of each title with the period in which it was the current one.

    ``opening`` has one row per title, valid from NULL on.  Of ``delivered``
    lines with one arrival time the last one counts.  Neighbouring states that
    are equal in all columns are one version; NULL equals NULL.
    """
    columns = [c for c in opening.columns if c != "tconst"]
    state = F.struct(*columns)
    later = delivered.where("tconst IS NOT NULL").groupBy("tconst", "received_at").agg(
        F.max_by(state, F.struct("path", "line_no")).alias("state"))
    states = opening.select("tconst", F.lit(None).cast("timestamp").alias("received_at"), state.alias("state")).union(later)
    by_time = Window.partitionBy("tconst").orderBy(F.col("received_at").asc_nulls_first())
    changed = states.select(
        "*", F.lag("state").over(by_time).alias("before"), F.row_number().over(by_time).alias("n")).where(
        (F.col("n") == 1) | ~F.col("state").eqNullSafe(F.col("before")))
    return changed.select(
        "tconst", F.row_number().over(by_time).alias("version"), *[f"state.{c}" for c in columns],
        F.col("received_at").alias("valid_from"), F.lead("received_at").over(by_time).alias("valid_to"))
