"""Queries without reference SQL, checked against exact answers or round trips."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans import quality


def test_distinct_people_estimates_within_five_percent(spark, small_dir):
    g = jobs.gold_tables(spark, small_dir, "fact_final", "dim_genres")
    fact = g["fact_final"].where(F.col("genre_id").isNotNull() & F.col("nconst").isNotNull())
    exact = {
        r.genre: (r.rows, r.people)
        for r in fact.join(g["dim_genres"], "genre_id").groupBy("genre").agg(
            F.count("*").alias("rows"), F.count_distinct("nconst").alias("people")
        ).collect()
    }
    got = {r.genre: (r.rows, r.people_estimate) for r in jobs.approx_distinct_people_per_genre(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for genre, (rows, people) in exact.items():
        assert got[genre][0] == rows
        assert abs(got[genre][1] - people) <= 0.05 * people


def test_runtime_quantiles_are_ranked_within_one_percent(spark, small_dir):
    titles = jobs.dedup_titles(spark, small_dir)
    derived = quality.derive_title_columns(titles).join(titles.select("tconst", "titleType"), "tconst")
    groups = defaultdict(list)
    for r in derived.where(F.col("runtime").isNotNull()).select("titleType", "runtime").collect():
        groups[r.titleType].append(r.runtime)
    got = {r.titleType: r for r in jobs.approx_runtime_quantiles_by_type(spark, small_dir).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].n == n
        slack = max(1.0, 0.01 * n)
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90), (0.99, got[key].p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (key, q, v)
            assert min(abs(r - q * n) for r in ranks) <= slack, (key, q, v)


def test_heavy_credit_people_meet_the_share_bounds(spark, small_dir):
    credits = jobs.silver_tables(spark, small_dir)["title_principals"]
    counts = Counter(r.nconst for r in credits.select("nconst").collect())
    n = sum(counts.values())
    got = {r.nconst: r.credits_estimate for r in jobs.approx_heavy_credit_people(spark, small_dir).collect()}
    for person, c in counts.items():
        if c >= 0.01 * n:
            assert person in got
        if c < 0.009 * n:
            assert person not in got
    for person, est in got.items():
        assert abs(est - counts[person]) <= 0.001 * n


def test_query_layer_runs_sql_in_the_layer(spark, small_dir):
    got = sorted(map(tuple, jobs.query_layer(spark, small_dir).collect()), key=str)
    silver = jobs.silver_tables(spark, small_dir)["title_basics"]
    want = sorted(
        map(tuple, silver.groupBy("titleType").agg(F.count("*"), F.count("startYear")).collect()), key=str
    )
    assert got == want
    assert spark.catalog.currentDatabase() == "default"


def test_cluster_rows_keeps_rows_and_separates_key_ranges(spark, small_dir):
    report = jobs.cluster_rows(spark, small_dir).collect()
    titles = jobs.silver_tables(spark, small_dir)["title_basics"]
    assert sum(r.rows for r in report) == titles.count()
    # Files cover disjoint (titleType, startYear) ranges, apart from shared boundary keys.
    ranges = sorted(
        ((r.min_titleType or "", r.min_startYear or -math.inf), (r.max_titleType or "", r.max_startYear or -math.inf))
        for r in report
    )
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2 or lo1 == lo2
