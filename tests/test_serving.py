"""Publishing is all-or-nothing, and a stopped refresh restarts cleanly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import refresh, serving
from reelhouse.schemas import SERVING_SPECS, SOURCE_TABLES
from reelhouse.sources.catalog import Lake
from reelhouse.sources.film import read_source


def test_failed_publish_leaves_the_old_table_readable(spark, scratch):
    lake = Lake(f"{scratch}/lake-publish", "pub_")
    good = spark.createDataFrame([("Drama", 1), ("Action", 2)], "genre string, genre_id int")
    serving.publish_tables(spark, lake, {"dim_genres": good})
    before = sorted(map(tuple, serving.read_serving(spark, lake, "dim_genres").collect()))
    # A missing column is caught by the schema check, before anything is written.
    with pytest.raises(ValueError):
        serving.publish_tables(spark, lake, {"dim_genres": good.drop("genre_id")})
    # A value failing at run time stops the run before the view moves.
    bad = good.withColumn("genre_id", F.when(F.col("genre") == "Drama", F.raise_error("boom")).otherwise(F.col("genre_id")))
    with pytest.raises(Exception):
        serving.publish_tables(spark, lake, {"dim_genres": bad})
    after = sorted(map(tuple, serving.read_serving(spark, lake, "dim_genres").collect()))
    assert before == after


def test_republish_swaps_slots_and_replaces_rows(spark, scratch):
    lake = Lake(f"{scratch}/lake-swap", "swap_")
    first = spark.createDataFrame([("a", 1)], "profession string, profession_id int")
    second = spark.createDataFrame([("b", 1), ("c", 2)], "profession string, profession_id int")
    s1 = serving.publish_tables(spark, lake, {"dim_professions": first})["dim_professions"]
    s2 = serving.publish_tables(spark, lake, {"dim_professions": second})["dim_professions"]
    assert s1 != s2
    assert sorted(map(tuple, serving.read_serving(spark, lake, "dim_professions").collect())) == [("b", 1), ("c", 2)]


def test_stopped_refresh_restarts_from_first_incomplete_layer(spark, scratch, small_dir):
    lake = Lake(f"{scratch}/lake-refresh", "ref_")
    sources = {t: read_source(spark, small_dir, t) for t in SOURCE_TABLES}
    full = sorted(map(tuple, refresh.refresh_layers(spark, lake, sources).collect()))
    assert refresh.first_incomplete(spark, lake) is None
    # Pretend a run stopped inside the gold layer.
    refresh.mark(spark, lake, "gold", False)
    assert refresh.first_incomplete(spark, lake) == "gold"
    with pytest.raises(RuntimeError):
        refresh.refresh_layers(spark, lake, start="serving")
    resumed = refresh.refresh_layers(spark, lake, start="gold")
    again = sorted(map(tuple, resumed.collect()))
    assert again == [r for r in full if r[0] in ("gold", "serving")]
    assert len(full) == 5 + 5 + 9 + 7
    served = serving.read_serving(spark, lake, "fact_final")
    assert [f.name for f in served.schema.fields] == [f.name for f in SERVING_SPECS["fact_final"].schema.fields]


def test_second_refresh_writes_identical_tables(spark, scratch, small_dir):
    from collections import Counter

    from reelhouse.sources.catalog import read_layer_table

    lake = Lake(f"{scratch}/lake-rerun", "rerun_")
    sources = {t: read_source(spark, small_dir, t) for t in SOURCE_TABLES}
    tables = [("silver", "title_basics"), ("gold", "dim_genres"), ("gold", "dim_professions"),
              ("gold", "fact_people_related"), ("gold", "fact_final"), ("serving", "fact_final")]

    def snapshot():
        return {
            (layer, name): Counter(
                tuple(tuple(v) if isinstance(v, list) else v for v in r)
                for r in read_layer_table(spark, lake, layer, name).collect()
            )
            for layer, name in tables
        }

    refresh.refresh_layers(spark, lake, sources)
    first = snapshot()
    refresh.refresh_layers(spark, lake, sources)
    assert snapshot() == first
