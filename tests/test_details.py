"""Episodes, crew, credits, deliveries and network scores on hand-sized tables made up for the tests."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.operators import graph
from reelhouse.plans import details, history
from reelhouse.plans.bronze import bronze_load
from reelhouse.plans.refresh import is_complete
from reelhouse.plans.silver import silver_load
from reelhouse.schemas import GOLD_TABLES, SERVING_SPECS, SOURCE_COLUMNS
from reelhouse.session import session_settings
from reelhouse.sources import external
from reelhouse.sources.catalog import Lake, read_layer_table

RATED = ("tconst string, primaryTitle string, titleType string, startYear int, runtimeMinutes int, "
         "genres array<string>, averageRating float, numVotes int")
EPISODES = "tconst string, parentTconst string, seasonNumber int, episodeNumber int"
CREW = "tconst string, directors array<string>, writers array<string>"
RATINGS = "tconst string, averageRating float, numVotes int"


@pytest.fixture(scope="module")
def titles(spark):
    return spark.createDataFrame([
        ("s", "Series", "tvSeries", 2000, None, None, None, None), ("e1", "One", "tvEpisode", 2001, 20, None, 8.0, 10),
        ("e2", "Two", "tvEpisode", None, 20, ["Drama"], 6.0, 30), ("m", "Film", "movie", 1990, 90, None, 5.0, None)], RATED)


@pytest.fixture(scope="module")
def crew(spark):
    return spark.createDataFrame([
        ("e1", ["a ", "", "b", "a"], None), ("e1", ["a ", "", "b", "a"], None), ("e2", ["a"], ["a", "c"]), ("m", ["c"], None),
        ("gone", ["d"], None)], CREW)


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*(order or df.columns[:2])).collect()]


def test_title_record_holds_episode_crew_and_sorted_credits(spark, titles, crew):
    episodes = spark.createDataFrame([("e1", "s", 1, 2), ("e1", "s", 1, 2), ("e2", "lost", None, 1), ("gone", "s", 1, 1)], EPISODES)
    credits = spark.createDataFrame(
        [("e1", None, "a", "self"), ("e1", 2, "x", "actor"), ("e1", 1, "a", "actor"), ("gone", 1, "a", "actor")],
        "tconst string, ordering int, nconst string, category string")
    people = spark.createDataFrame([("a", "Ann")], "nconst string, primaryName string")
    got = {r.tconst: r for r in details.title_foundation(titles, episodes, crew, credits, people).collect()}
    assert sorted(got) == ["e1", "e2", "m", "s"]
    assert tuple(got["e1"])[8:] == ("s", "Series", 1, 2, ["a", "b"], [],
                                    [(1, "a", "actor", "Ann"), (2, "x", "actor", None), (None, "a", "self", "Ann")])
    assert tuple(got["e2"])[8:] == ("lost", None, None, 1, ["a"], ["a", "c"], [])
    assert tuple(got["s"])[8:] == (None, None, None, None, [], [], [])


def test_seasons(spark, titles):
    episodes = spark.createDataFrame([
        ("e1", "s", 1, 1), ("e2", "s", 1, 4), ("e3", "s", 1, 4), ("e4", "s", 3, 0), ("e5", "s", 4, 1), ("e6", "s", None, None),
        ("e6", "s", None, None), ("e7", None, 1, 1), ("e8", "lost", 2, 2)], EPISODES)
    ratings = spark.createDataFrame([
        ("e1", 8.0, 10), ("e2", 6.0, 30), ("e3", 8.0, 10), ("e4", 9.0, None), ("e5", 5.0, 0), ("e6", 7.0, 1)], RATINGS)
    assert _rows(details.season_ratings(titles, ratings, episodes)) == [
        ("lost", 2, None, 1, 1, None, None, None, None),
        ("s", None, "Series", 1, 0, 1, 7.0, "e6", None),
        ("s", 1, "Series", 3, 2, 50, 6.8, "e1", None),
        ("s", 3, "Series", 1, 0, None, None, None, 6.8),
        ("s", 4, "Series", 1, 0, 0, None, "e5", None)]


def test_crew_and_credits_name_the_same_people(spark, crew):
    credits = spark.createDataFrame(
        [("e1", "a", "DIRECTOR"), ("e1", "a", "director"), ("e1", "z", "Writer"), ("e2", "c", "actor"), ("e2", None, "writer"),
         ("e2", "a", "writer")], "tconst string, nconst string, category string")
    got = details.crew_credit_reconciliation(crew, credits)
    assert _rows(got, "tconst", "role", "nconst") == [
        ("e1", "director", "a", "both"), ("e1", "director", "b", "crew"), ("e1", "writer", "z", "credits"),
        ("e2", "director", "a", "crew"), ("e2", "writer", "a", "both"), ("e2", "writer", "c", "crew"),
        ("gone", "director", "d", "crew"), ("m", "director", "c", "crew")]


def test_directors(spark, titles, crew):
    people = spark.createDataFrame([("a", "Ann")], "nconst string, primaryName string")
    assert _rows(details.director_filmography(titles, crew, people)) == [
        ("a", "Ann", 2, 1, 2001, 2001, 40, 6.5), ("b", None, 1, 0, 2001, 2001, 10, 8.0), ("c", None, 1, 0, 1990, 1990, None, None)]


def test_character_lists_follow_the_json_grammar(spark):
    texts = [
        '["A"]', ' [ "A" ,\n"B\\"\\u00e9\\\\" , ""]\t', "[]", " [ ] ", None, '["A"', '["A",]', '["A" "B"]', '[,"A"]', '["A"]x', '"A"',
        '["Herself",\\u00e9"]', '["a", "]', '["a\tb"]', '["a\\x"]', "['A']", "[1]", "[null]", '[["A"]]', '["A","B"],["C"]', "", "[e]",
        '["\x01"]', "[\x01]", '["\\ud83d\\ude00"]', "[" + ",".join(['"\\n\\""'] * 20_000) + "]", '["a\\"]', '[\\""a"]', "[ ]"]
    credits = spark.createDataFrame([(str(i), i, "n", t) for i, t in enumerate(texts)],
                                    "tconst string, ordering int, nconst string, characters string")
    played, rejects = details.character_credits(credits)
    good, bad = {}, set()
    for i, text in enumerate(texts):
        try:
            value = json.loads(text) if text is not None else []
            assert isinstance(value, list) and all(isinstance(x, str) for x in value)
            good[i] = value
        except (ValueError, AssertionError):
            bad.add(i)
    got = {}
    for r in played.orderBy("ordering", "position").collect():
        got.setdefault(r.ordering, []).append(r.character)
        assert r.position == len(got[r.ordering])
    assert got == {i: v for i, v in good.items() if v}
    assert {r.ordering for r in rejects.collect()} == bad


def test_centrality_solves_its_equation(spark):
    rnd = np.random.default_rng(3)
    pairs = {(f"n{int(a)}", f"t{int(b)}") for a, b in zip(rnd.zipf(1.4, 900) % 150, rnd.integers(0, 200, 900))}
    pairs |= {("alone", "t-alone"), ("t1", "t1")}
    rows = spark.createDataFrame(sorted(pairs) * 2 + [("n1", None), (None, "t1")], "nconst string, tconst string")
    nodes = {k: i for i, k in enumerate(sorted({("n", a) for a, _ in pairs} | {("t", b) for _, b in pairs}))}
    links = np.zeros((len(nodes), len(nodes)))
    for a, b in pairs:
        links[nodes["n", a], nodes["t", b]] = links[nodes["t", b], nodes["n", a]] = 1
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * links / links.sum(0), np.full(len(nodes), 0.15 / len(nodes)))
    got = {r.nconst: r for r in graph.centrality(rows, "nconst", "tconst").collect()}
    assert got.keys() == {a for a, _ in pairs}
    for person, r in got.items():
        assert r.groups == sum(a == person for a, _ in pairs)
        assert r.score == pytest.approx(exact[nodes["n", person]], rel=0.01)
    assert graph.centrality(rows.limit(0), "nconst", "tconst").count() == 0


def test_centrality_exchanges_numbers_for_names(spark, monkeypatch):
    stored, materialize = [], graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df: stored.append(df.dtypes) or materialize(df))
    graph.centrality(spark.createDataFrame([("a", "t"), ("b", "t")], "n string, t string"), "n", "t")
    passes = [columns for columns in stored if "score" in dict(columns)]
    assert passes and all(kind != "string" for columns in passes for _, kind in columns)


HEADER = "\t".join(SOURCE_COLUMNS["title_basics"])
DAY = [datetime(2025, 1, d) for d in range(1, 9)]


def _delivery(spark, *lines):
    """Delivered title files of one line each: ``(day, name, line)``."""
    rows = []
    for day, name, line in lines:
        path = f"landing/{day:%Y-%m-%d}/batch-{name}/title.basics.tsv"
        rows += [(path, day, 1, HEADER), (path, day, 2, line)]
    return spark.createDataFrame(rows, "path string, received_at timestamp, line_no bigint, line string")


def _title(tconst, year):
    return f"{tconst}\tmovie\tFilm\tFilm\t0\t{year}\t\\N\t90\tDrama,"


def test_versions_of_titles(spark):
    opening = history.delivered_rows(_delivery(spark, (DAY[0], 1, _title("a", 1990))), "title_basics").drop(*history.ARRIVAL)
    lines = [(DAY[1], 1, _title("a", 1990)), (DAY[2], 1, _title("a", 5)), (DAY[2], 2, _title("a", 1991)), (DAY[3], 1, _title("a", 1991)),
             (DAY[4], 1, _title("a", 1990)), (DAY[5], 1, _title("a", "\\N")), (DAY[6], 1, _title("a", "\\N")),
             (DAY[3], 3, _title("b", 2000)), (DAY[4], 4, _title("b", 2001) + "\textra"), (DAY[4], 5, _title("\\N", 2001))]
    got = history.title_versions(opening, history.delivered_rows(_delivery(spark, *reversed(lines)), "title_basics"))
    assert _rows(got.select("tconst", "version", "startYear", "valid_from", "valid_to")) == [
        ("a", 1, 1990, None, DAY[2]), ("a", 2, 1991, DAY[2], DAY[4]), ("a", 3, 1990, DAY[4], DAY[5]), ("a", 4, None, DAY[5], None),
        ("b", 1, 2000, DAY[3], None)]


def test_deliveries_replace_the_rows_of_their_keys(spark, scratch):
    lake = Lake(os.path.join(scratch, "merge-lake"), "merge_")
    sources = {t: spark.createDataFrame([], ", ".join(f"`{c}` string" for c in cols)) for t, cols in SOURCE_COLUMNS.items()}
    cells = [tuple(_title(t, y).split("\t")) for t, y in (("a", 1990), ("a", 1991), ("b", 1992), ("b", 1992))]
    sources["title_basics"] = spark.createDataFrame(cells, sources["title_basics"].schema)
    bronze_load(spark, sources, lake)
    silver_load(spark, lake)
    delivered = _delivery(spark, (DAY[2], 1, _title("a", 2001)), (DAY[1], 9, _title("a", 2002)), (DAY[1], 1, _title("c", 2003)))
    reports = []
    for _ in range(2):  # applying the same lines again changes nothing
        reports.append(_rows(history.apply_deliveries(spark, lake, delivered)))
        stored = read_layer_table(spark, lake, "silver", "title_basics")
        assert _rows(stored.select("tconst", "startYear")) == [("a", 2001), ("b", 1992), ("b", 1992), ("c", 2003)]
        assert read_layer_table(spark, lake, "gold", "dim_titles").count() == 4
        assert read_layer_table(spark, lake, "bronze", "title_basics").where("startYear = '2001'").isEmpty()
    assert reports[0] == reports[1] and len(reports[0]) == 5 + len(GOLD_TABLES) + len(SERVING_SPECS)
    assert ("serving", "dim_titles", 4) in reports[0] and is_complete(spark, lake, "serving")


@pytest.mark.parametrize("most", [history.MAX_BROADCAST_ROWS, 1])
def test_a_merge_neither_sorts_nor_regroups_many_stored_rows(spark, monkeypatch, most):
    monkeypatch.setattr(history, "MAX_BROADCAST_ROWS", most)
    stored = spark.createDataFrame([("a", 1, "old"), ("a", 1, "older"), ("a", 2, "kept"), ("b", None, "kept")] * 2, "k string, n int, v string")
    updates = spark.createDataFrame([("a", 1, "new"), ("c", 1, "new")], stored.schema)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):  # as if both sides were large
        got = history.merged(stored, updates, ("k", "n"))
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert Counter(map(tuple, got.collect())) == {
            ("a", 2, "kept"): 2, ("b", None, "kept"): 2, ("a", 1, "new"): 1, ("c", 1, "new"): 1}
    assert "SortMergeJoin" not in plan and ("hashpartitioning" in plan) == (most == 1)


def test_deliveries_are_parsed_once_for_all_tables(spark, scratch, monkeypatch):
    lake = Lake(os.path.join(scratch, "parse-lake"), "parse_")
    bronze_load(spark, {t: spark.createDataFrame([], ", ".join(f"`{c}` string" for c in cols)) for t, cols in SOURCE_COLUMNS.items()}, lake)
    silver_load(spark, lake)
    parsed, line_reasons = [], history.line_reasons
    monkeypatch.setattr(history, "line_reasons", lambda lines: parsed.append(1) or line_reasons(lines))
    monkeypatch.setattr(history.refresh, "refresh_layers", lambda spark, lake, start: history.summary_frame(
        spark, [], "layer string, table_name string, rows bigint"))
    report = _rows(history.apply_deliveries(spark, lake, _delivery(spark, (DAY[1], 1, _title("a", 2001)))))
    assert ("silver", "title_basics", 1) in report and len(parsed) == 1


def test_external_load_matches_columns_by_name(spark, scratch):
    rows = spark.createDataFrame([(1, "x", None), (1, "x", None), (2, "X", 1.5)], "a int, b string, c double")
    namespace = "spark_catalog.external_test"
    for _ in range(2):  # a second load doesn't double the rows
        external.load_serving_tables({"t": rows, "none": rows.limit(0)}, namespace)
    external.load_external(rows.select("c", "b", "a").limit(1), f"{namespace}.t")
    assert spark.table(f"{namespace}.t").where("a = 1 AND b = 'x'").count() == 3
    report = external.column_report({n: spark.table(f"{namespace}.{n}") for n in ("t", "none")})
    assert _rows(report) == [("none", "a", 0, 0, 0), ("none", "b", 0, 0, 0), ("none", "c", 0, 0, 0),
                             ("t", "a", 4, 4, 2), ("t", "b", 4, 4, 2), ("t", "c", 4, 1, 1)]
    with pytest.raises(Exception):
        external.load_external(rows.withColumnRenamed("a", "z"), f"{namespace}.t")
    assert external.fingerprint(rows) == external.fingerprint(rows.select("c", "a", "b").orderBy(F.desc("a")))
    assert external.fingerprint(rows) != external.fingerprint(rows.distinct())
