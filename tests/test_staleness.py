"""Stored layers are built again only when their sources have changed."""

from __future__ import annotations

import os
import shutil

import pytest

from reelhouse import jobs
from reelhouse.schemas import SOURCE_TABLES
from reelhouse.sources.catalog import Lake, read_layer_table


@pytest.fixture
def sources(small_dir, tmp_path):
    for table in SOURCE_TABLES:
        # Without its mode: the given tables may be read-only, and these copies are written to.
        shutil.copyfile(os.path.join(small_dir, f"{table}.parquet"), tmp_path / f"{table}.parquet")
    return str(tmp_path)


def _files(spark, root, layer, table):
    """The stored files with their times, and so also whether they were written again."""
    stored = read_layer_table(spark, Lake.for_sources(spark, root), layer, table)
    return {tuple(r) for r in stored.select("_metadata.file_path", "_metadata.file_modification_time").distinct().collect()}


def _halve(spark, root, table):
    path = os.path.join(root, f"{table}.parquet")
    half = spark.read.parquet(path).toPandas().iloc[::2]
    half.to_parquet(path)
    return len(half)


def test_filtered_scan_publishes_the_fact_once_per_version_of_its_sources(spark, sources):
    # The published view hides file columns, so the slots behind it are looked at.
    def stored():
        return {s: _files(spark, sources, "serving", f"fact_final__{s}") for s in "ab"
                if spark.catalog.tableExists(f"{Lake.for_sources(spark, sources).namespace('serving')}.fact_final__{s}")}

    first = sorted(map(tuple, jobs.filter_scan_fact(spark, sources).collect()))
    before = stored()
    assert sorted(map(tuple, jobs.filter_scan_fact(spark, sources).collect())) == first and stored() == before
    _halve(spark, sources, "title_akas")
    jobs.filter_scan_fact(spark, sources)
    assert stored() == before
    _halve(spark, sources, "title_ratings")
    assert jobs.filter_scan_fact(spark, sources).count() < len(first) and stored() != before


def test_layer_statements_load_the_layer_once_per_version_of_the_sources(spark, sources):
    count = "SELECT COUNT(*) FROM title_akas"
    jobs.query_layer(spark, sources, count)
    before = _files(spark, sources, "silver", "title_akas")
    jobs.query_layer(spark, sources, "SELECT 1 FROM title_basics")
    assert _files(spark, sources, "silver", "title_akas") == before
    # A table that another job has replaced is not taken for current.
    jobs.silver_title_akas(spark, sources)
    replaced = _files(spark, sources, "silver", "title_akas")
    jobs.query_layer(spark, sources, count)
    assert _files(spark, sources, "silver", "title_akas") != replaced
    left = _halve(spark, sources, "title_akas")
    assert jobs.query_layer(spark, sources, count).first()[0] == left
