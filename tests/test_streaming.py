"""Streams over landing files survive restarts and files offered twice."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reelhouse.sources.catalog import Lake, query_layer
from reelhouse.streaming import deliveries as streams

# Made-up deliveries of ratings: the same title rated twice, one late file.
FILES = [
    ("landing/2025-03-01/batch-1/title.ratings.tsv", dt.datetime(2025, 3, 1, 8),
     ["tconst\taverageRating\tnumVotes", "tt0000001\t7.0\t10", "tt0000002\t5.0\t3", "bad line"]),
    ("landing/2025-03-02/batch-2/title.ratings.tsv", dt.datetime(2025, 3, 2, 8),
     ["tconst\taverageRating\tnumVotes", "tt0000001\t8.0\t12"]),
    ("landing/2025-02-01/batch-3/title.ratings.tsv", dt.datetime(2025, 2, 20, 8),
     ["tconst\taverageRating\tnumVotes", "tt0000001\t1.0\t99", "tt0000003\t6.0\t1"]),
    ("landing/2025-03-02/batch-2/_SUCCESS", dt.datetime(2025, 3, 2, 8), [""]),
]


def _land(spark, landing, i):
    path, t, lines = FILES[i]
    rows = [(path, t, n + 1, line) for n, line in enumerate(lines)]
    spark.createDataFrame(rows, streams.DELIVERY_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{landing}/{i:03d}"
    )


def test_ingest_and_latest_ratings_survive_restart(spark, scratch):
    lake = Lake(f"{scratch}/lake-stream", "stream_")
    landing = f"{lake.root}/landing"
    _land(spark, landing, 0)
    _land(spark, landing, 2)
    streams.ingest_deliveries(spark, landing, lake, f"{lake.root}/_streams/ingest")
    streams.stream_latest_ratings(spark, landing, lake, f"{lake.root}/_streams/latest")
    # Restart with a new file, and the first file offered again under another name.
    _land(spark, landing, 1)
    _land(spark, landing, 3)
    rows = [(FILES[0][0], FILES[0][1], n + 1, line) for n, line in enumerate(FILES[0][2])]
    spark.createDataFrame(rows, streams.DELIVERY_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{landing}/again"
    )
    streams.ingest_deliveries(spark, landing, lake, f"{lake.root}/_streams/ingest")
    streams.stream_latest_ratings(spark, landing, lake, f"{lake.root}/_streams/latest")

    loaded = streams.delivered_table(spark, lake, "title_ratings")
    assert loaded.count() == 5
    assert streams.delivered_rejects(spark, lake).count() == 1
    summary = {(r.source, str(r.arrival_date)): (r.files, r.loaded_lines, r.quarantined_lines)
               for r in streams.ingest_summary(spark, lake).collect()}
    assert summary == {
        ("title.ratings", "2025-03-01"): (1, 2, 1),
        ("title.ratings", "2025-03-02"): (1, 1, 0),
        ("title.ratings", "2025-02-20"): (1, 2, 0),
    }
    latest = {r.tconst: (r.averageRating, r.numVotes) for r in streams.latest_ratings(spark, lake).collect()}
    assert latest == {"tt0000001": (8.0, 12), "tt0000002": (5.0, 3), "tt0000003": (6.0, 1)}


def _lines(spark, *files):
    return spark.createDataFrame(
        [(path, t, n + 1, line) for path, t, lines in files for n, line in enumerate(lines)], streams.DELIVERY_SCHEMA)


def _latest(spark, lake):
    return {r.tconst: r.numVotes for r in streams.latest_ratings(spark, lake).collect()}


def test_a_stopped_landing_is_completed(spark, scratch):
    landing = f"{scratch}/landing-stopped"
    streams.land(_lines(spark, *FILES[:2]), landing)
    # What a stopped run leaves: files that it published, and an unfinished one that readers don't see.
    os.makedirs(f"{landing}/_temporary/0")
    for _ in range(2):
        streams.land(_lines(spark, *FILES), landing)
        assert spark.read.schema(streams.DELIVERY_SCHEMA).parquet(landing).count() == sum(len(f[2]) for f in FILES)


def test_a_run_that_stops_while_storing_ratings_loses_none(spark, scratch, monkeypatch):
    lake = Lake(f"{scratch}/lake-stop", "stop_")
    landing, checkpoint = f"{lake.root}/landing", f"{lake.root}/_streams/latest"
    streams.land(_lines(spark, FILES[0]), landing)
    streams.stream_latest_ratings(spark, landing, lake, checkpoint)
    assert _latest(spark, lake) == {"tt0000001": 10, "tt0000002": 3}
    write = streams._overwrite_partitions

    def stopped(df, path, partition):
        write(df.limit(1), path, partition)
        raise RuntimeError("stopped")

    streams.land(_lines(spark, *FILES), landing)
    with monkeypatch.context() as patch:
        patch.setattr(streams, "_overwrite_partitions", stopped)
        with pytest.raises(Exception):
            streams.stream_latest_ratings(spark, landing, lake, checkpoint)
    assert _latest(spark, lake)["tt0000002"] == 3
    streams.stream_latest_ratings(spark, landing, lake, checkpoint)
    assert _latest(spark, lake) == {"tt0000001": 12, "tt0000002": 3, "tt0000003": 1}


def test_tables_by_name_show_later_rows(spark, scratch):
    lake = Lake(f"{scratch}/lake-names", "names_")
    landing = f"{lake.root}/landing"
    count = lambda name: query_layer(spark, lake.namespace(streams.DELIVERIES), f"SELECT * FROM {name}").count()
    names = streams.register_tables(spark, lake)
    assert len(names) == 7 and all(count(n) == 0 for n in names)
    for files, found in ((FILES[:1], [2, 1, 2]), (FILES, [5, 1, 3])):
        streams.land(_lines(spark, *files), landing)
        streams.ingest_deliveries(spark, landing, lake, f"{lake.root}/_streams/ingest")
        streams.stream_latest_ratings(spark, landing, lake, f"{lake.root}/_streams/latest")
        streams.register_tables(spark, lake)
        assert [count(n) for n in ("title_ratings", "rejects", "latest_ratings")] == found


def test_merge_ratings(spark):
    base = spark.createDataFrame([("t1", 5.0, 10), ("t2", 6.0, 20)], "tconst string, averageRating float, numVotes int")
    upd = spark.createDataFrame([("t2", 7.0, 25), ("t3", 8.0, None)], "tconst string, averageRating float, numVotes int")
    got = sorted(map(tuple, streams.merge_ratings(base, upd).collect()))
    assert got == [("t1", 5.0, 10, "base"), ("t2", 7.0, 25, "delivery"), ("t3", 8.0, None, "delivery")]
    twice = sorted(map(tuple, streams.merge_ratings(base, upd).collect()))
    assert twice == got
    assert streams.merge_ratings(base, upd).where(F.col("source") == "delivery").count() == 2
