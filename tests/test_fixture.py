"""A hand-sized catalogue through every layer, with results worked out by hand.

All rows are made up for the test.  ``|`` separates fields, as tabs would.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import analytics, bronze, gold, quality, silver
from reelhouse.schemas import SOURCE_COLUMNS

ROWS = {
    "title_basics": """
tt1|movie|Alpha|Alpha|0|1999|\\N|100|Drama,Comedy
tt2|tvSeries|Beta|Bêta|0|2005|2008|45|Drama
tt3|short|Gamma|Gamma|0|\\N|\\N|\\N|Action,
tt4|movie|Delta|Delta|1|2010|\\N|90|\\N
tt5|movie|"Open|Epsilon|0|1999|\\N|n/a|Comedy""",
    "title_ratings": """
tt1|8.0|100
tt2|6.5|10
tt4|5.0|7
tt9|9.9|1""",
    "name_basics": """
nm1|Ann|1970|\\N|actor,writer|tt1,tt2
nm2|Bo|\\N|\\N|director|tt1,tt9
nm3|Cy|1950|2020|\\N|tt2
nm4|Di|1980|\\N|editor|\\N
nm5|Ed|1990|\\N|actor,|tt4""",
    "title_principals": """
tt1|1|nm1|actor|\\N|["Hero"]
tt1|2|nm2|director|\\N|\\N
tt1|2|nm2|director|\\N|\\N
tt2|1|nm9|writer|created by|\\N""",
    "title_akas": """
tt1|1|Alpha|\\N|\\N|original|\\N|1
tt1|2|Alfa|ES|es|dvd,tv|short title|0""",
}


@pytest.fixture(scope="module")
def layers(spark):
    sources = {
        t: spark.createDataFrame(
            [tuple(line.split("|")) for line in text.strip().splitlines()],
            ", ".join(f"`{c}` string" for c in SOURCE_COLUMNS[t]),
        )
        for t, text in ROWS.items()
    }
    s = {t: silver.silver_table(t, bronze.bronze_table(df)) for t, df in sources.items()}
    return s, gold.gold_tables(s)


def test_dimensions(layers):
    _, g = layers
    assert g["dim_titles"].count() == 5 and g["dim_peoples"].count() == 5
    assert sorted(map(tuple, g["dim_genres"].collect())) == [("Action", 1), ("Comedy", 2), ("Drama", 3)]
    assert sorted(map(tuple, g["dim_professions"].collect())) == [
        ("actor", 1), ("director", 2), ("editor", 3), ("writer", 4)
    ]


def test_people_bridge_is_a_per_person_product(layers):
    _, g = layers
    rows = g["fact_people_related"].collect()
    per = {}
    for r in rows:
        per[r.nconst] = per.get(r.nconst, 0) + 1
    assert len(rows) == 8 and per == {"nm1": 4, "nm2": 2, "nm5": 2}
    assert sum(1 for r in rows if r.nconst == "nm5" and r.profession_id is None) == 1


def test_title_bridge(layers):
    _, g = layers
    rows = g["fact_title_related"].collect()
    per = {}
    for r in rows:
        per[r.tconst] = per.get(r.tconst, 0) + 1
    assert len(rows) == 6 and per == {"tt1": 2, "tt2": 1, "tt3": 2, "tt5": 1}


def test_wide_fact_fan_out_and_partitions(layers):
    _, g = layers
    rows = g["fact_final"].collect()
    per = {}
    for r in rows:
        per[r.tconst] = per.get(r.tconst, 0) + 1
    assert len(rows) == 11 and per == {"tt1": 6, "tt2": 2, "tt3": 2, "tt5": 1}
    assert all(r.nconst is None for r in rows if r.tconst in ("tt3", "tt5"))
    assert {(r.titleType, r.startYear) for r in rows} == {("movie", 1999), ("tvSeries", 2005), ("short", None)}


def test_flagship_counts_each_title_once(layers):
    _, g = layers
    got = {
        r.genre: (r.titles, r.votes, None if r.weighted_rating is None else round(r.weighted_rating, 6))
        for r in analytics.rating_summary_by_genre(g["fact_title_related"], g["dim_genres"]).collect()
    }
    assert got == {"Comedy": (2, 100, 8.0), "Drama": (2, 110, 7.863636), "Action": (1, None, None)}
    naive = g["fact_final"].where(F.col("genre_id") == 3).agg(F.sum("numVotes")).first()[0]
    assert naive == 320


def test_quoted_title_is_kept_as_text(layers):
    s, _ = layers
    row = s["title_basics"].where(F.col("tconst") == "tt5").first()
    assert row.primaryTitle == '"Open' and row.originalTitle == "Epsilon" and row.runtimeMinutes == "n/a"


def test_dedup_principals_collapses_exact_repeat(layers):
    s, _ = layers
    assert quality.dedup_principals(s["title_principals"]).count() == 3
