"""Generic operators checked against brute-force versions on small inputs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.cleaning import deduplicate, deduplicate_max, split_invalid
from reelhouse.operators.graph import connected_components, shortest_distances
from reelhouse.operators.keys import surrogate_keys
from reelhouse.operators.modeling import explode_list, explode_product, lookup_key
from reelhouse.operators.frequent import heavy_hitters
from reelhouse.operators.skew import hot_keys, skew_safe_left_join
from reelhouse.plans.bronze import bronze_table
from reelhouse.plans.silver import silver_table
from reelhouse.sources.film import read_source


def test_surrogate_keys_are_dense_binary_order_across_partitions(spark):
    rnd = random.Random(7)
    words = ["é", "Z", "a", "ab", "B", " x", "", "日本", "zz"] + [f"w{rnd.randint(0, 500)}" for _ in range(2000)]
    df = spark.createDataFrame([(w,) for w in words] + [(None,)], "v string").repartition(13)
    got = {r.v: r.k for r in surrogate_keys(df, "v", "k").collect()}
    expected = {w: i + 1 for i, w in enumerate(sorted(set(words), key=lambda s: s.encode()))}
    assert got == expected


def test_deduplicate_keeps_first_with_nulls_last(spark):
    rows = [("k1", "b", 2), ("k1", "a", None), ("k1", "a", 1), ("k1", None, 0), ("k2", None, 5), ("k2", None, 5)]
    df = spark.createDataFrame(rows, "key string, s string, n int")
    got = sorted(map(tuple, deduplicate(df, ["key"]).collect()))
    assert got == [("k1", "a", 1), ("k2", None, 5)]


def test_deduplicate_max_prefers_most_votes_then_rating(spark):
    rows = [("t", 5.0, 10), ("t", 7.0, 10), ("t", 9.0, None), ("u", None, 3), ("u", 1.0, 3)]
    df = spark.createDataFrame(rows, "tconst string, averageRating double, numVotes int")
    got = sorted(map(tuple, deduplicate_max(df, ["tconst"], ["numVotes", "averageRating"]).collect()))
    assert got == [("t", 7.0, 10), ("u", 1.0, 3)]


def test_skew_safe_left_join_equals_plain_left_join(spark):
    rnd = random.Random(3)
    left = [(f"k{rnd.randint(0, 30)}", i) for i in range(200)] + [(None, -1), ("lonely", -2)]
    right = [("k1", j) for j in range(300)] + [(f"k{rnd.randint(0, 30)}", 1000 + j) for j in range(100)]
    l_df = spark.createDataFrame(left, "lk string, a int")
    r_df = spark.createDataFrame(right, "rk string, b int")
    # A small task size makes k1 hot, so the salted path is exercised.
    assert hot_keys(r_df, "rk", rows_per_task=20).where(F.col("_hot_key") == "k1").count() == 1
    got = Counter(map(tuple, skew_safe_left_join(l_df, r_df, "lk", "rk", rows_per_task=20).collect()))
    want = Counter(map(tuple, l_df.join(r_df, F.col("lk") == F.col("rk"), "left").collect()))
    assert got == want


def test_skew_safe_left_join_reads_the_left_side_once(spark):
    left = spark.range(7).select(F.col("id").alias("lk"))
    right = spark.createDataFrame([(1, "x"), (1, "y"), (9, "z")], "rk long, b string")
    plan = skew_safe_left_join(left, right, "lk", "rk")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Range (0, 7") == 1


def test_lookup_key_keeps_unmatched_rows(spark):
    fact = spark.createDataFrame([("a", 1), ("", 2), ("zz", 3)], "v string, x int")
    dim = spark.createDataFrame([("a", 10)], "v string, key int")
    got = sorted(map(tuple, lookup_key(fact, dim, "v", "v", "key").collect()), key=str)
    assert got == sorted([(10, 1), (None, 2), (None, 3)], key=str)


def test_explode_product_multiplies(spark):
    df = spark.createDataFrame([("p", ["a", "b"], ["x", "y", "z"]), ("q", None, ["x"])],
                               "id string, l1 array<string>, l2 array<string>")
    assert explode_product(df, ["id"], ("l1", "a"), ("l2", "b")).count() == 6


def test_explode_outer_with_positions(spark):
    df = spark.createDataFrame([("t1", ["a", "", "a"]), ("t2", None)], "id string, g array<string>")
    got = sorted(map(tuple, explode_list(df, "g", "genre", outer=True, position="pos").collect()), key=str)
    assert got == sorted([("t1", 1, "a"), ("t1", 2, ""), ("t1", 3, "a"), ("t2", None, None)], key=str)


def test_split_invalid_partitions_the_input(spark):
    df = spark.createDataFrame([(1,), (5,), (None,)], "x int")
    valid, rejected = split_invalid(df, [("small", F.col("x") < 3)])
    assert valid.count() + rejected.count() == 3
    assert [r.reasons for r in rejected.orderBy("x").collect()] == [["small"], ["small"]]


def test_heavy_hitters_are_exact(spark):
    rnd = random.Random(11)
    items = ["hot"] * 600 + ["warm"] * 150 + [f"c{rnd.randint(0, 3000)}" for _ in range(9250)]
    df = spark.createDataFrame([(i,) for i in items], "nconst string").repartition(7)
    heavy = {r.item: r["count"] for r in heavy_hitters(df, "nconst", 0.01).collect()}
    assert heavy == {i: n for i, n in Counter(items).items() if n >= 0.01 * len(items)}


def _brute_components(pairs):
    members = defaultdict(set)
    for m, g in pairs:
        members[g].add(m)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m, _ in pairs:
        find(m)
    for ms in members.values():
        ms = sorted(ms)
        for other in ms[1:]:
            ra, rb = find(ms[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for m in parent:
        groups[find(m)].append(m)
    return {m: (min(ms), len(ms)) for ms in groups.values() for m in ms}


def _brute_distances(pairs, source):
    by_m, by_g = defaultdict(set), defaultdict(set)
    for m, g in pairs:
        by_m[m].add(g)
        by_g[g].add(m)
    if source not in by_m:
        return {}
    dist, frontier = {source: 0}, [source]
    while frontier:
        nxt = []
        for m in frontier:
            for g in by_m[m]:
                for o in by_g[g]:
                    if o not in dist:
                        dist[o] = dist[m] + 1
                        nxt.append(o)
        frontier = nxt
    return dist


def test_graph_algorithms_on_a_made_up_chain(spark):
    # A long chain (a1 - a2 - ... - a30) plus a separate pair and a loner.
    pairs = [(f"a{i:02d}", f"t{i}") for i in range(1, 30)] + [(f"a{i + 1:02d}", f"t{i}") for i in range(1, 30)]
    pairs += [("b1", "u"), ("b2", "u"), ("c1", "v")]
    df = spark.createDataFrame(pairs, "nconst string, tconst string")
    got = {r.nconst: (r.component, r.size) for r in connected_components(df, "nconst", "tconst").collect()}
    assert got == _brute_components(pairs)
    dist = {r.nconst: r.distance for r in shortest_distances(df, "nconst", "tconst", "a05").collect()}
    assert dist == _brute_distances(pairs, "a05")


def test_graph_algorithms_on_delivered_credits(spark, small_dir):
    credits = silver_table("title_principals", bronze_table(read_source(spark, small_dir, "title_principals")))
    pairs = [(r.nconst, r.tconst) for r in credits.select("nconst", "tconst").distinct().collect()
             if r.nconst is not None and r.tconst is not None]
    got = {r.nconst: (r.component, r.size) for r in connected_components(credits, "nconst", "tconst").collect()}
    assert got == _brute_components(pairs)
    source = "nm0000042"
    dist = {r.nconst: r.distance for r in shortest_distances(credits, "nconst", "tconst", source).collect()}
    assert dist == _brute_distances(pairs, source)


def _brute_pairs(pairs, t):
    by_m = defaultdict(set)
    for m, g in pairs:
        by_m[m].add(g)
    out = {}
    names = sorted(by_m)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            n = len(by_m[a] & by_m[b])
            if n >= t:
                out[(a, b)] = n
    return out


def test_pairs_sharing_matches_brute_force_with_a_huge_group(spark):
    from reelhouse.operators.overlap import pairs_sharing

    rnd = random.Random(5)
    # Made-up memberships: random small groups, plus one group holding everyone.
    people = [f"p{i:03d}" for i in range(120)]
    pairs = {(p, "everyone") for p in people}
    for g in range(300):
        for p in rnd.sample(people[:40], rnd.randint(2, 5)):
            pairs.add((p, f"g{g}"))
    pairs = sorted(pairs)
    df = spark.createDataFrame(pairs, "nconst string, tconst string")
    for t in (2, 3, 4):
        got = {(r.nconst_a, r.nconst_b): r.shared for r in pairs_sharing(df, "nconst", "tconst", t).collect()}
        assert got == _brute_pairs(pairs, t)


def test_wide_fact_with_a_hot_title_equals_plain_joins(spark):
    from reelhouse.plans import gold
    from reelhouse.session import session_settings

    # Made-up bridges: one title linked from most people-bridge rows.
    people = [(f"nm{i:07d}", "tt0000042", i % 3) for i in range(400)]
    people += [(f"nm{i:07d}", f"tt{i % 9:07d}", None) for i in range(60)] + [("nm0000001", "tt9999999", 1)]
    p_df = spark.createDataFrame(people, "nconst string, people_known_for_title string, profession_id int")
    titles = [(f"tt{i:07d}", "movie", f"T{i}", f"O{i}", 0, None, "90", "movie", 2000 + i % 3) for i in range(12)]
    titles += [("tt0000042", "short", "Hot", "Hot", 0, None, "5", "short", None)]
    d_df = spark.createDataFrame(
        [(t[0], t[7], t[2], t[3], t[4], t[8], t[5], t[6]) for t in titles],
        "tconst string, titleType string, primaryTitle string, originalTitle string, isAdult int, "
        "startYear int, endYear int, runtimeMinutes string",
    )
    t_df = spark.createDataFrame(
        [(t[0], g, 7.0, 10) for t in titles for g in (1, None)],
        "tconst string, genre_id int, averageRating float, numVotes int",
    )
    # Many shuffle partitions make the hot title exceed two tasks' worth of rows.
    with session_settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        got = Counter(map(tuple, gold.fact_final(p_df, t_df, d_df).collect()))
    plain = p_df.join(t_df, F.col("people_known_for_title") == F.col("tconst"), "right").join(
        d_df.drop("primaryTitle").withColumnRenamed("tconst", "d_tconst")
        .join(d_df.select(F.col("tconst").alias("d_tconst"), "primaryTitle"), "d_tconst"),
        F.col("tconst") == F.col("d_tconst"),
    ).select(*gold.FACT_FINAL_COLUMNS)
    assert got == Counter(map(tuple, plain.collect()))
    assert sum(n for row, n in got.items() if row[0] == "tt0000042") == 400 * 2


def test_distances_leave_reached_groups_out_of_later_steps(spark, monkeypatch):
    from reelhouse.operators import graph

    # Made-up credits: a crowd around one person, and a chain that starts there.
    pairs = [("hub", f"t{i}") for i in range(40)] + [(f"p{i}", f"t{i}") for i in range(40)]
    pairs += [(f"c{i}", f"u{i}") for i in range(6)] + [(f"c{i + 1}", f"u{i}") for i in range(6)] + [("c0", "t0")]
    stored, materialize = [], graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df: stored.append(materialize(df)) or stored[-1])
    df = spark.createDataFrame(pairs, "nconst string, tconst string")
    dist = {r.nconst: r.distance for r in graph.shortest_distances(df, "nconst", "tconst", "hub").collect()}
    assert dist == _brute_distances(pairs, "hub")
    assert stored[1].count() == 12


def test_pairs_in_small_groups_are_counted_without_looking_them_up(spark, monkeypatch):
    from reelhouse.operators import overlap

    monkeypatch.setattr(overlap, "_drop_last_groups", lambda *_: pytest.fail("small groups need no prefixes"))
    rnd = random.Random(7)
    pairs = sorted({(f"p{rnd.randrange(12)}", f"g{g}") for g in range(60) for _ in range(4)})
    df = spark.createDataFrame(pairs, "nconst string, tconst string")
    got = {(r.nconst_a, r.nconst_b): r.shared for r in overlap.pairs_sharing(df, "nconst", "tconst", 3).collect()}
    assert got == _brute_pairs(pairs, 3)
