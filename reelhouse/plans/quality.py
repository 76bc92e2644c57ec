"""Data quality: deduplication, validation rules, cast failures, references and audits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.parsing import strict_int
from reelhouse.operators.cleaning import deduplicate, deduplicate_max, rule_reasons
from reelhouse.plans.analytics import decade
from reelhouse.plans.silver import failed_cast_flags
from reelhouse.schemas import SOURCE_COLUMNS, SOURCE_TABLES, TYPED_COLUMNS


def dedup_titles(titles: DataFrame) -> DataFrame:
    """One typed title row per tconst: the first in stored column order, NULL last."""
    return deduplicate(titles, ["tconst"])


def dedup_people(names: DataFrame) -> DataFrame:
    """One typed person row per nconst: the first in stored column order, NULL last."""
    return deduplicate(names, ["nconst"])


def dedup_principals(credits: DataFrame) -> DataFrame:
    """One credit per (tconst, ordering): first by nconst, category, job, characters."""
    return deduplicate(credits, ["tconst", "ordering"], ["nconst", "category", "job", "characters"])


def dedup_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per tconst: the snapshot with the most votes, then the higher rating
    (NULL smallest).  Votes only grow, so this is the newest snapshot."""
    return deduplicate_max(ratings, ["tconst"], ["numVotes", "averageRating"])


def title_rules() -> list[tuple[str, Column]]:
    """Validation rules of typed title rows, in reporting order."""
    c = F.col
    return [
        ("tconst_format", c("tconst").rlike(r"^tt[0-9]{7,}\z")),
        ("adult_flag", c("isAdult").isin(0, 1)),
        ("title_present", c("primaryTitle").isNotNull()),
        (
            "year_order",
            c("startYear").isNull() | c("endYear").isNull() | (c("endYear") >= c("startYear")),
        ),
    ]


def split_invalid_titles(titles: DataFrame) -> DataFrame:
    """Typed title rows with the names of the rules they break (empty when valid)."""
    return titles.select(
        "tconst", "isAdult", "startYear", "endYear", rule_reasons(title_rules()).alias("reasons")
    )


def rating_rules(known: Column) -> list[tuple[str, Column]]:
    """Validation rules of typed rating rows; ``known`` tells whether the title exists."""
    c = F.col
    return [
        ("rating_range", (c("averageRating") >= 1.0) & (c("averageRating") <= 10.0)),
        ("votes_positive", c("numVotes") >= 1),
        ("title_known", known),
    ]


def split_invalid_ratings(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Typed rating rows with the names of the rules they break (empty when valid)."""
    known = titles.select(F.col("tconst").alias("_known")).distinct()
    marked = ratings.join(known, F.col("tconst") == F.col("_known"), "left")
    return marked.select(
        "tconst", "averageRating", "numVotes",
        rule_reasons(rating_rules(F.col("_known").isNotNull())).alias("reasons"),
    )


def derive_title_columns(titles: DataFrame) -> DataFrame:
    """Decade, integer runtime, series flag, distinct genre count and years running."""
    genres = F.filter("genres", lambda x: x != F.lit(""))
    return titles.select(
        "tconst",
        decade(F.col("startYear")).alias("decade"),
        strict_int(F.col("runtimeMinutes")).alias("runtime"),
        F.coalesce(F.col("titleType").isin("tvSeries", "tvMiniSeries"), F.lit(False)).alias("is_series"),
        F.when(genres.isNull(), 0).otherwise(F.size(F.array_distinct(genres))).cast("int").alias("genre_count"),
        F.try_subtract("endYear", "startYear").cast("int").alias("years_running"),
    )


def cast_failure_report(spark: SparkSession, bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Per typed column: present values that failed to convert, distinct such values,
    and the smallest one in binary order.

    Only failing values are shuffled: each table is filtered to them first.
    """
    parts = []
    for table in SOURCE_TABLES:
        df = bronze[table]
        for column, test in failed_cast_flags(table, df):
            parts.append(
                df.where(test).select(
                    F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(column).alias("value"),
                )
            )
    failed = parts[0]
    for p in parts[1:]:
        failed = failed.unionByName(p)
    per_value = failed.groupBy("table_name", "column_name", "value").agg(F.count("*").alias("n"))
    stats = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("failed"), F.count("*").alias("distinct_failed"), F.min("value").alias("sample")
    )
    declared = spark.createDataFrame(
        [(t, c) for t in SOURCE_TABLES for c in TYPED_COLUMNS[t]], "table_name string, column_name string"
    )
    return declared.join(stats, ["table_name", "column_name"], "left").select(
        "table_name", "column_name",
        F.coalesce("failed", F.lit(0)).cast("long").alias("failed"),
        F.coalesce("distinct_failed", F.lit(0)).cast("long").alias("distinct_failed"),
        "sample",
    )


def _reference_counts(name: str, refs: DataFrame, targets: DataFrame) -> DataFrame:
    """``refs(id)`` occurrences against ``targets(id)``: references, dangling, distinct dangling."""
    refs = refs.where(F.col("id").isNotNull() & (F.col("id") != ""))
    per_id = refs.groupBy("id").agg(F.count("*").alias("n"))
    known = targets.select("id").distinct()
    marked = per_id.join(known.withColumn("_k", F.lit(1)), "id", "left")
    return marked.agg(
        F.lit(name).alias("relation"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("references"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("dangling"),
        F.count(F.when(F.col("_k").isNull(), 1)).cast("long").alias("distinct_dangling"),
    )


def dangling_references(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Per relation: references, references to ids no target row has, distinct such ids.

    References are counted per id first, so each relation joins one row per
    distinct id against the targets.
    """
    titles = silver["title_basics"].select(F.col("tconst").alias("id"))
    people = silver["name_basics"].select(F.col("nconst").alias("id"))
    p = silver["title_principals"]
    parts = [
        _reference_counts("ratings_title", silver["title_ratings"].select(F.col("tconst").alias("id")), titles),
        _reference_counts("principals_title", p.select(F.col("tconst").alias("id")), titles),
        _reference_counts("principals_person", p.select(F.col("nconst").alias("id")), people),
        _reference_counts(
            "known_for_title",
            silver["name_basics"].select(F.explode("knownForTitles").alias("id")),
            titles,
        ),
        _reference_counts("akas_title", silver["title_akas"].select(F.col("titleId").alias("id")), titles),
    ]
    out = parts[0]
    for q in parts[1:]:
        out = out.unionByName(q)
    return out


def list_token_audit(titles: DataFrame, names: DataFrame) -> DataFrame:
    """Genre and profession tokens that are empty, badly spaced or case variants.

    Tokens are counted per distinct value first; the case-variant test then
    compares distinct tokens that share a trimmed, lower-cased form.
    """
    tokens = titles.select(F.lit("genres").alias("list_name"), F.explode("genres").alias("token")).unionByName(
        names.select(F.lit("professions").alias("list_name"), F.explode("primaryProfession").alias("token"))
    )
    counts = tokens.groupBy("list_name", "token").agg(F.count("*").alias("occurrences"))
    keyed = counts.withColumn("folded", F.lower(F.trim(F.col("token"))))
    forms = keyed.groupBy("list_name", "folded").agg(F.count("*").alias("forms"))
    marked = keyed.join(forms, ["list_name", "folded"], "left")
    issues = F.array_compact(F.array(
        F.when(F.col("token") == "", F.lit("empty")),
        F.when(F.col("token") != F.trim(F.col("token")), F.lit("spaces")),
        F.when(F.col("forms") > 1, F.lit("case_variant")),
    ))
    out = marked.select("list_name", "token", F.col("occurrences").cast("long").alias("occurrences"),
                        issues.alias("issues"))
    return out.where(F.size("issues") > 0)


# Key columns of each source, for repeat and conflict counts.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "title_basics": ("tconst",),
    "title_ratings": ("tconst",),
    "name_basics": ("nconst",),
    "title_principals": ("tconst", "ordering"),
    "title_akas": ("titleId", "ordering"),
}


def duplicate_report(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Per source: rows, exact repeated rows, and keys having two or more distinct rows.

    One aggregation to distinct rows (with a count) feeds both figures.
    """
    parts = []
    for table in SOURCE_TABLES:
        df = bronze[table]
        cols = list(SOURCE_COLUMNS[table])
        distinct_rows = df.groupBy(*cols).agg(F.count("*").alias("n"))
        per_key = distinct_rows.groupBy(*SOURCE_KEYS[table]).agg(
            F.count("*").alias("forms"), F.sum("n").alias("n")
        )
        parts.append(per_key.agg(
            F.lit(table).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            (F.coalesce(F.sum("n"), F.lit(0)) - F.coalesce(F.sum("forms"), F.lit(0))).cast("long").alias("repeat_rows"),
            F.count(F.when(F.col("forms") >= 2, 1)).cast("long").alias("conflicting_keys"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def title_credit_gaps(credits: DataFrame) -> DataFrame:
    """Per credited title: credit rows, distinct positions, the highest position, positions
    1..highest with no credit, positions held by two or more credits, and credits without
    a position.

    Counted per (title, position) first, so a title with many credits is reduced
    map-side before its own aggregation.
    """
    per_position = credits.groupBy("tconst", "ordering").agg(F.count("*").alias("n"))
    valid = F.col("ordering").isNotNull()
    out = per_position.groupBy("tconst").agg(
        F.sum("n").alias("credits"),
        F.count(F.when(valid, 1)).alias("positions"),
        F.max("ordering").alias("max_position"),
        F.count(F.when(valid & (F.col("ordering") >= 1), 1)).alias("_in_range"),
        F.count(F.when(valid & (F.col("n") >= 2), 1)).alias("repeated_positions"),
        F.coalesce(F.sum(F.when(~valid, F.col("n"))), F.lit(0)).alias("null_positions"),
    )
    missing = F.greatest(F.coalesce(F.col("max_position"), F.lit(0)), F.lit(0)) - F.col("_in_range")
    return out.select(
        "tconst",
        F.col("credits").cast("long").alias("credits"),
        F.col("positions").cast("long").alias("positions"),
        "max_position",
        missing.cast("long").alias("missing_positions"),
        F.col("repeated_positions").cast("long").alias("repeated_positions"),
        F.col("null_positions").cast("long").alias("null_positions"),
    )
