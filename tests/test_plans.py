"""Physical plans: broadcasts, pruning, pushdown and staying in the JVM."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.operators.modeling import lookup_key
from reelhouse.plans import serving
from reelhouse.sources.catalog import Lake


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_typing_is_one_projection_without_python_or_shuffle(spark, small_dir):
    for table, df in jobs.silver_tables(spark, small_dir).items():
        plan = _plan(df)
        assert "Exchange" not in plan, table
        assert "PythonUDF" not in plan and "EvalPython" not in plan, table


def test_lookup_key_broadcasts_a_small_dimension(spark):
    fact = spark.range(1000).select(F.concat(F.lit("g"), (F.col("id") % 5).cast("string")).alias("v"))
    dim = spark.createDataFrame([(f"g{i}", i) for i in range(5)], "v string, key int")
    assert "BroadcastHashJoin" in _plan(lookup_key(fact, dim, "v", "v", "key"))


def test_source_scan_prunes_columns(spark, small_dir):
    df = jobs.silver_tables(spark, small_dir)["title_basics"].select("tconst", "startYear")
    plan = _plan(df)
    assert "ReadSchema: struct<tconst:string,startYear:string>" in plan


def test_filter_scan_prunes_partitions_and_pushes_filters(spark, small_dir):
    jobs.filter_scan_fact(spark, small_dir)
    lake = Lake.for_sources(spark, small_dir)
    fact = serving.read_serving(spark, lake, "fact_final")
    from reelhouse.plans.scans import filter_scan, well_rated_2000s_movies

    df = filter_scan(fact, well_rated_2000s_movies(), ["tconst", "averageRating"])
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(titleType" in plan
    assert "PushedFilters: [IsNotNull(averageRating), GreaterThanOrEqual(averageRating,7.0)]" in plan
    files_all = fact.select(F.input_file_name()).distinct().count()
    files_read = fact.where(well_rated_2000s_movies()).select(F.input_file_name()).distinct().count()
    assert files_read < files_all
    assert os.path.isdir(small_dir)


def test_wide_fact_reads_stored_bridges(spark, small_dir):
    plan = _plan(jobs.gold_tables(spark, small_dir, "fact_final")["fact_final"])
    # The join reads each bridge several times; neither is built from its sources again.
    assert "averageRating:float" in plan and "people_known_for_title:string" in plan
    assert "averageRating:string" not in plan and "knownForTitles:string" not in plan
