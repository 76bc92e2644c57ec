"""Declared tables of the film catalogue: sources, silver, gold and serving.

Each table is declared once here and used for reading, validation and
publishing.  Only this module, the layer jobs and the serving specs know the
film tables; the operators are generic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
FL = T.FloatType()
ARR = T.ArrayType(T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Source columns in delivered order; every source column is a string.
SOURCE_COLUMNS: dict[str, tuple[str, ...]] = {
    "title_basics": (
        "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
        "startYear", "endYear", "runtimeMinutes", "genres",
    ),
    "title_ratings": ("tconst", "averageRating", "numVotes"),
    "name_basics": (
        "nconst", "primaryName", "birthYear", "deathYear",
        "primaryProfession", "knownForTitles",
    ),
    "title_principals": ("tconst", "ordering", "nconst", "category", "job", "characters"),
    "title_akas": (
        "titleId", "ordering", "title", "region", "language", "types",
        "attributes", "isOriginalTitle",
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_COLUMNS)

# Sources that add episodes and crew to the titles.  They are loaded by a job of their own.
DETAIL_COLUMNS: dict[str, tuple[str, ...]] = {
    "title_episode": ("tconst", "parentTconst", "seasonNumber", "episodeNumber"),
    "title_crew": ("tconst", "directors", "writers"),
}


def source_file_name(table: str) -> str:
    """Delivered file name of a source table: ``title_basics`` -> ``title.basics.tsv``."""
    return table.replace("_", ".") + ".tsv"


def source_of_file(file_name: str) -> str:
    """Source name of a delivered file: ``title.basics.tsv`` -> ``title.basics``."""
    return file_name[: -len(".tsv")] if file_name.endswith(".tsv") else file_name


def bronze_schema(table: str) -> T.StructType:
    return _schema(*((c, S) for c in SOURCE_COLUMNS[table]))


SILVER_SCHEMAS: dict[str, T.StructType] = {
    "title_basics": _schema(
        ("tconst", S), ("titleType", S), ("primaryTitle", S), ("originalTitle", S),
        ("isAdult", I), ("startYear", I), ("endYear", I), ("runtimeMinutes", S),
        ("genres", ARR),
    ),
    "title_ratings": _schema(("tconst", S), ("averageRating", FL), ("numVotes", I)),
    "name_basics": _schema(
        ("nconst", S), ("primaryName", S), ("birthYear", I), ("deathYear", I),
        ("primaryProfession", ARR), ("knownForTitles", ARR),
    ),
    "title_principals": _schema(
        ("tconst", S), ("ordering", I), ("nconst", S), ("category", S), ("job", S),
        ("characters", S),
    ),
    "title_akas": _schema(
        ("titleId", S), ("ordering", I), ("title", S), ("region", S), ("language", S),
        ("types", ARR), ("attributes", ARR), ("isOriginalTitle", I),
    ),
    "title_episode": _schema(
        ("tconst", S), ("parentTconst", S), ("seasonNumber", I), ("episodeNumber", I),
    ),
    "title_crew": _schema(("tconst", S), ("directors", ARR), ("writers", ARR)),
}

# Typed columns of each silver table and their conversions ("int" or "float").
TYPED_COLUMNS: dict[str, dict[str, str]] = {
    "title_basics": {"isAdult": "int", "startYear": "int", "endYear": "int"},
    "title_ratings": {"averageRating": "float", "numVotes": "int"},
    "name_basics": {"birthYear": "int", "deathYear": "int"},
    "title_principals": {"ordering": "int"},
    "title_akas": {"ordering": "int", "isOriginalTitle": "int"},
    "title_episode": {"seasonNumber": "int", "episodeNumber": "int"},
    "title_crew": {},
}

# Comma-separated list columns of each silver table.
LIST_COLUMNS: dict[str, tuple[str, ...]] = {
    "title_basics": ("genres",),
    "title_ratings": (),
    "name_basics": ("primaryProfession", "knownForTitles"),
    "title_principals": (),
    "title_akas": ("types", "attributes"),
    "title_episode": (),
    "title_crew": ("directors", "writers"),
}

GOLD_SCHEMAS: dict[str, T.StructType] = {
    "dim_titles": _schema(
        ("tconst", S), ("titleType", S), ("primaryTitle", S), ("originalTitle", S),
        ("isAdult", I), ("startYear", I), ("endYear", I), ("runtimeMinutes", S),
    ),
    "dim_genres": _schema(("genre", S), ("genre_id", I)),
    "dim_peoples": _schema(("nconst", S), ("primaryName", S), ("birthYear", I), ("deathYear", I)),
    "dim_professions": _schema(("profession", S), ("profession_id", I)),
    "fact_people_related": _schema(
        ("nconst", S), ("people_known_for_title", S), ("profession_id", I)
    ),
    "fact_title_related": _schema(
        ("tconst", S), ("genre_id", I), ("averageRating", FL), ("numVotes", I)
    ),
    "fact_final": _schema(
        ("tconst", S), ("nconst", S), ("profession_id", I), ("genre_id", I),
        ("averageRating", FL), ("numVotes", I), ("primaryTitle", S), ("originalTitle", S),
        ("isAdult", I), ("endYear", I), ("runtimeMinutes", S), ("titleType", S),
        ("startYear", I),
    ),
    "title_akas": SILVER_SCHEMAS["title_akas"],
    "title_principals": SILVER_SCHEMAS["title_principals"],
}

GOLD_TABLES: tuple[str, ...] = tuple(GOLD_SCHEMAS)
FACT_FINAL_PARTITIONS: tuple[str, ...] = ("titleType", "startYear")


@dataclass(frozen=True)
class ServingSpec:
    """A serving table: its gold source, declared schema, sort key and partitions."""

    name: str
    source: str
    schema: T.StructType
    sort_by: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    # Extra range keys that split a heavy sort-key value over several files.
    tiebreak: tuple[str, ...] = ()


SERVING_SPECS: dict[str, ServingSpec] = {
    s.name: s
    for s in (
        ServingSpec("dim_genres", "dim_genres", GOLD_SCHEMAS["dim_genres"], ("genre_id",)),
        ServingSpec(
            "dim_peoples", "dim_peoples", GOLD_SCHEMAS["dim_peoples"], ("birthYear",),
            tiebreak=("nconst",),
        ),
        ServingSpec(
            "dim_professions", "dim_professions", GOLD_SCHEMAS["dim_professions"],
            ("profession_id",),
        ),
        ServingSpec(
            "dim_titles", "dim_titles",
            _schema(
                ("tconst", S), ("titleType", S), ("originalTitle", S), ("isAdult", I),
                ("startYear", I), ("endYear", I), ("runtimeMinutes", I),
            ),
            ("titleType", "startYear"), ("titleType", "startYear"), ("tconst",),
        ),
        ServingSpec(
            "fact_final", "fact_final",
            _schema(*[
                (f.name, I if f.name == "runtimeMinutes" else f.dataType)
                for f in GOLD_SCHEMAS["fact_final"].fields
            ]),
            ("titleType", "startYear"), ("titleType", "startYear"), ("tconst",),
        ),
        ServingSpec(
            "fact_people_related", "fact_people_related",
            GOLD_SCHEMAS["fact_people_related"], ("nconst",),
            tiebreak=("people_known_for_title", "profession_id"),
        ),
        ServingSpec(
            "fact_title_related", "fact_title_related",
            GOLD_SCHEMAS["fact_title_related"], ("tconst",), tiebreak=("genre_id",),
        ),
    )
}

LAYERS: tuple[str, ...] = ("bronze", "silver", "gold", "serving")
