"""Gold layer: a star schema of dimensions, bridge facts and a wide fact.

Value dimensions (genres, professions) take dense keys in binary order of
their tokens; facts swap tokens for those keys.  Keys are recomputed on every
run, so dimensions and facts are always built together.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.cleaning import filter_nonblank, project
from reelhouse.operators.keys import surrogate_keys
from reelhouse.operators.modeling import (
    denormalize,
    explode_list,
    explode_product,
    join_bridges,
    lookup_key,
)
from reelhouse.operators.skew import skew_safe_left_join
from reelhouse.schemas import FACT_FINAL_PARTITIONS, GOLD_SCHEMAS
from reelhouse.session import materialize
from reelhouse.sources.catalog import (
    Lake,
    promote_table,
    read_layer_table,
    row_count,
    summary_frame,
    write_layer_table,
    write_partitioned,
)

DIM_TITLE_COLUMNS = [f.name for f in GOLD_SCHEMAS["dim_titles"].fields]
FACT_FINAL_COLUMNS = [f.name for f in GOLD_SCHEMAS["fact_final"].fields]


def dim_titles(titles: DataFrame) -> DataFrame:
    """Every typed title row without its genre list (repeats stay)."""
    return project(titles, DIM_TITLE_COLUMNS)


def value_dimension(df: DataFrame, list_col: str, value: str, key: str) -> DataFrame:
    """Distinct non-empty tokens of a list column, keyed 1..N in binary order."""
    tokens = filter_nonblank(explode_list(df.select(list_col), list_col, value), value)
    return surrogate_keys(tokens, value, key)


def dim_genres(titles: DataFrame) -> DataFrame:
    """Each distinct genre token (no trimming or case folding) with ``genre_id``."""
    return value_dimension(titles, "genres", "genre", "genre_id")


def dim_peoples(names: DataFrame) -> DataFrame:
    """Every typed person row without the profession and known-for lists."""
    return project(names, [f.name for f in GOLD_SCHEMAS["dim_peoples"].fields])


def dim_professions(names: DataFrame) -> DataFrame:
    """Each distinct profession token with ``profession_id``; people without
    known-for titles contribute too."""
    return value_dimension(names, "primaryProfession", "profession", "profession_id")


def fact_people_related(names: DataFrame, professions: DataFrame) -> DataFrame:
    """Person x profession x known-for title: the product of the two lists per person.

    Known-for ids are not checked; an empty profession token gets a NULL key.
    """
    pairs = explode_product(
        names.where(F.col("primaryProfession").isNotNull() & F.col("knownForTitles").isNotNull()),
        ["nconst"],
        ("primaryProfession", "profession"),
        ("knownForTitles", "people_known_for_title"),
    )
    keyed = lookup_key(pairs, professions, "profession", "profession", "profession_id")
    return keyed.select("nconst", "people_known_for_title", "profession_id")


def fact_title_related(titles: DataFrame, genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Title x genre token, with the title's rating on each row.

    Ratings are joined at title grain, before the genre lists are exploded,
    so the join shuffles one row per title instead of one per token.  Titles
    without genres have no rows; ratings naming no title are dropped; repeated
    rating rows multiply the title's rows.
    """
    with_genres = titles.where(F.size("genres") > 0).select("tconst", "genres")
    rated = skew_safe_left_join(
        with_genres,
        ratings.select(F.col("tconst").alias("_r_tconst"), "averageRating", "numVotes"),
        "tconst",
        "_r_tconst",
    ).drop("_r_tconst")
    exploded = explode_list(rated, "genres", "genre")
    keyed = lookup_key(exploded, genres, "genre", "genre", "genre_id")
    return keyed.select("tconst", "genre_id", "averageRating", "numVotes")


def rated_title_versions(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """The wide fact's titles without its genres and people: each version with each rating.

    Enough for summaries that count a title once, as people only repeat its rows.
    """
    in_fact = titles.where(F.size("genres") > 0).select("tconst").distinct()
    return (
        titles.select("tconst", "titleType", "startYear").join(in_fact, "tconst")
        .join(ratings.select("tconst", "averageRating", "numVotes"), "tconst", "left")
    )


def fact_final(people_fact: DataFrame, title_fact: DataFrame, titles_dim: DataFrame) -> DataFrame:
    """The wide fact: title bridge x matching people bridge rows x title rows.

    A title has ``bridge rows x max(1, people rows) x title rows`` rows; people
    rows naming no bridge title drop out.  The title dimension is joined
    first (title grain), then the people fan-out, which is where a popular
    title multiplies rows; that join is salted for hot titles.
    """
    with_titles = denormalize(
        title_fact,
        titles_dim.select(
            "tconst", "primaryTitle", "originalTitle", "isAdult", "endYear",
            "runtimeMinutes", "titleType", "startYear",
        ),
        "tconst",
    )
    joined = join_bridges(
        people_fact.select("people_known_for_title", "nconst", "profession_id"),
        with_titles,
        "people_known_for_title",
        "tconst",
    )
    return joined.select(*FACT_FINAL_COLUMNS)


def gold_tables(silver: Mapping[str, DataFrame], names: Iterable[str] = tuple(GOLD_SCHEMAS)) -> dict[str, DataFrame]:
    """The gold tables ``names`` over the silver tables; only these and what they need are planned.

    Value dimensions are stored while their keys are assigned.  The wide fact
    reads each bridge several times, so both are stored before it.
    """
    titles, people = silver["title_basics"], silver["name_basics"]
    built: dict[str, DataFrame] = {}

    def table(name: str) -> DataFrame:
        if name not in built:
            built[name] = plans[name]()
        return built[name]

    def stored(name: str) -> DataFrame:
        built[name] = materialize(table(name))
        return built[name]

    plans = {
        "dim_titles": lambda: dim_titles(titles),
        "dim_genres": lambda: dim_genres(titles),
        "dim_peoples": lambda: dim_peoples(people),
        "dim_professions": lambda: dim_professions(people),
        "fact_people_related": lambda: fact_people_related(people, table("dim_professions")),
        "fact_title_related": lambda: fact_title_related(titles, table("dim_genres"), silver["title_ratings"]),
        "fact_final": lambda: fact_final(
            stored("fact_people_related"), stored("fact_title_related"), table("dim_titles")),
        "title_akas": lambda: silver["title_akas"],
        "title_principals": lambda: silver["title_principals"],
    }
    # The wide fact comes first, so that bridges asked for beside it are the stored ones.
    for name in sorted(names, key=lambda n: n != "fact_final"):
        table(name)
    return {name: built[name] for name in names}


def write_fact_final(df: DataFrame, lake: Lake) -> dict:
    """Store the wide fact partitioned by title type and start year, replacing all
    earlier partitions; NULL values form their own partition.  Returns its row count."""
    return write_partitioned(
        df, lake, "gold", "fact_final", FACT_FINAL_PARTITIONS, sort_cols=["tconst"], metrics=row_count())


def read_fact_final(spark: SparkSession, lake: Lake) -> DataFrame:
    """The stored wide fact through the catalog, in declared column order and types."""
    return read_layer_table(spark, lake, "gold", "fact_final").select(*FACT_FINAL_COLUMNS)


def gold_load(spark: SparkSession, lake: Lake) -> DataFrame:
    """Build and write the nine gold tables from the stored silver layer.

    Dimensions are written first and read back, so every fact of the run uses
    exactly the stored keys and no dimension is computed twice.
    Returns ``table_name, rows``, counted while writing.
    """
    silver = {n: read_layer_table(spark, lake, "silver", n) for n in
              ("title_basics", "title_ratings", "name_basics", "title_principals", "title_akas")}
    titles, names = silver["title_basics"], silver["name_basics"]
    rows: dict[str, int] = {}

    def put(df: DataFrame, name: str) -> None:
        rows[name] = write_layer_table(df, lake, "gold", name, metrics=row_count())["rows"]

    put(dim_titles(titles), "dim_titles")
    put(dim_genres(titles), "dim_genres")
    put(dim_peoples(names), "dim_peoples")
    put(dim_professions(names), "dim_professions")
    genres = read_layer_table(spark, lake, "gold", "dim_genres")
    professions = read_layer_table(spark, lake, "gold", "dim_professions")
    put(fact_people_related(names, professions), "fact_people_related")
    put(fact_title_related(titles, genres, silver["title_ratings"]), "fact_title_related")
    rows["fact_final"] = write_fact_final(
        fact_final(
            read_layer_table(spark, lake, "gold", "fact_people_related"),
            read_layer_table(spark, lake, "gold", "fact_title_related"),
            read_layer_table(spark, lake, "gold", "dim_titles"),
        ),
        lake,
    )["rows"]
    rows.update(gold_passthrough(spark, lake))
    return summary_frame(spark, [(n, rows[n]) for n in GOLD_SCHEMAS], "table_name string, rows bigint")


PASSTHROUGH_TABLES = ("title_akas", "title_principals")


def gold_passthrough(spark: SparkSession, lake: Lake) -> dict[str, int]:
    """Copy the typed alternate titles and credits to gold unchanged (no fact uses them).
    Returns each copy's row count."""
    return {
        name: promote_table(spark, lake, name, "silver", "gold", row_count())["rows"]
        for name in PASSTHROUGH_TABLES
    }
