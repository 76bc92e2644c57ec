"""Episodes, crew and credits around the titles: one record per title, seasons, directors and role checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.cleaning import deduplicate

CREDIT = "struct<ordering:int,nconst:string,category:string,primaryName:string>"

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def tokens(ids: str) -> Column:
    """The distinct ids of a list, trimmed of spaces, in order of first appearance; empty ones don't count."""
    found = F.array_distinct(F.filter(F.transform(ids, lambda x: F.trim(x)), lambda x: x != ""))
    return F.coalesce(found, F.array().cast("array<string>"))


def crew_of_titles(crew: DataFrame) -> DataFrame:
    """One row per title: tconst, directors, writers."""
    return deduplicate(crew, ["tconst"]).select(
        "tconst", tokens("directors").alias("directors"), tokens("writers").alias("writers"))


def title_foundation(titles: DataFrame, episodes: DataFrame, crew: DataFrame, credits: DataFrame,
                     people: DataFrame) -> DataFrame:
    """One record per rated title with its episode, crew and credits.

    ``credits`` and ``people`` hold one row per position and per person.  Names
    are attached to credits before these are gathered, so only the finished list
    of a title is held in one place.
    """
    series = titles.select(F.col("tconst").alias("parentTconst"), F.col("primaryTitle").alias("series_title"))
    placed = deduplicate(episodes, ["tconst"]).join(series, "parentTconst", "left")
    entry = F.struct("ordering", "nconst", "category", "primaryName").cast(CREDIT)
    named = credits.join(people.select("nconst", "primaryName"), "nconst", "left").groupBy("tconst").agg(
        F.array_sort(F.collect_list(F.struct(F.isnull("ordering"), "ordering", entry.alias("credit")))).alias("all"))
    none = F.array().cast("array<string>")
    return titles.join(placed, "tconst", "left").join(crew_of_titles(crew), "tconst", "left").join(
        named, "tconst", "left").select(
        *titles.columns, "parentTconst", "series_title", "seasonNumber", "episodeNumber",
        F.coalesce("directors", none).alias("directors"), F.coalesce("writers", none).alias("writers"),
        F.coalesce("all.credit", F.array().cast(f"array<{CREDIT}>")).alias("credits"))


def _rating_sums() -> tuple[Column, Column]:
    """Votes, and rating times votes, over the rows that have both."""
    both = F.col("averageRating").isNotNull() & F.col("numVotes").isNotNull()
    return (F.sum(F.when(both, F.col("numVotes").cast("bigint"))),
            F.sum(F.when(both, F.col("averageRating").cast("double") * F.col("numVotes"))))


def season_ratings(titles: DataFrame, ratings: DataFrame, episodes: DataFrame) -> DataFrame:
    """Per series and season: episodes, missing episode numbers, votes, rating and best episode.

    A season without a number is one of its own, with no season before it.  Rows
    are first summed per episode number, so a series with very many episodes is
    reduced before its seasons are put together.
    """
    votes, points = _rating_sums()
    rated = F.col("averageRating").isNotNull() & F.col("numVotes").isNotNull()
    best = F.min(F.when(rated, F.struct(
        (-F.col("averageRating")).alias("r"), (-F.col("numVotes").cast("bigint")).alias("v"), "tconst")))
    season = ["parentTconst", "seasonNumber"]
    numbers = deduplicate(episodes, ["tconst"]).where("parentTconst IS NOT NULL").join(ratings, "tconst", "left").groupBy(
        *season, "episodeNumber").agg(
        F.count("*").alias("episodes"), votes.alias("votes"), points.alias("points"), best.alias("best"))
    positive = F.when(F.col("episodeNumber") > 0, F.col("episodeNumber"))
    seasons = numbers.groupBy(*season).agg(
        F.sum("episodes").alias("episodes"),
        F.coalesce(F.max(positive) - F.count(positive), F.lit(0)).cast("bigint").alias("missing_episodes"),
        F.sum("votes").alias("votes"), F.sum("points").alias("points"), F.min("best").alias("best"),
    ).withColumn("weighted_rating", F.when(F.col("votes") != 0, F.col("points") / F.col("votes")))
    before = F.lag("weighted_rating").over(
        Window.partitionBy("parentTconst").orderBy(F.col("seasonNumber").asc_nulls_last()))
    series = titles.select(F.col("tconst").alias("parentTconst"), F.col("primaryTitle").alias("series_title"))
    return seasons.withColumn("previous_rating", F.when(F.col("seasonNumber").isNotNull(), before)).join(
        series, "parentTconst", "left").select(
        *season, "series_title", "episodes", "missing_episodes", "votes", "weighted_rating",
        F.col("best.tconst").alias("best_episode"), "previous_rating")


def crew_credit_reconciliation(crew: DataFrame, credits: DataFrame) -> DataFrame:
    """Who is named as a title's director or writer, and by which source: tconst, role, nconst, found_in."""
    listed = crew.select("tconst", F.explode(F.create_map(
        F.lit("director"), tokens("directors"), F.lit("writer"), tokens("writers"))).alias("role", "ids")).select(
        "tconst", "role", F.explode("ids").alias("nconst"), F.lit(True).alias("in_crew"))
    role = F.translate("category", _CAPITALS, _SMALL)
    credited = credits.where(role.isin("director", "writer")).select(
        "tconst", role.alias("role"), "nconst", F.lit(False).alias("in_crew"))
    named = listed.union(credited).dropna().groupBy("tconst", "role", "nconst").agg(
        F.bool_or("in_crew").alias("crew"), F.bool_and("in_crew").alias("only_crew"))
    return named.select("tconst", "role", "nconst", F.when(F.col("only_crew"), "crew").when(
        F.col("crew"), "both").otherwise("credits").alias("found_in"))


def director_filmography(titles: DataFrame, crew: DataFrame, people: DataFrame) -> DataFrame:
    """Per director of a rated title: titles, titles also written, active years, votes and weighted rating."""
    votes, points = _rating_sums()
    directed = titles.join(crew_of_titles(crew), "tconst").select(
        F.explode("directors").alias("nconst"), "writers", "startYear", "averageRating", "numVotes")
    found = directed.groupBy("nconst").agg(
        F.count("*").alias("titles"), F.count_if(F.array_contains("writers", F.col("nconst"))).alias("also_written"),
        F.min("startYear").alias("first_year"), F.max("startYear").alias("last_year"),
        votes.alias("votes"), points.alias("points"))
    return found.join(people.select("nconst", "primaryName"), "nconst", "left").select(
        "nconst", "primaryName", "titles", "also_written", "first_year", "last_year", "votes",
        F.when(F.col("votes") != 0, F.col("points") / F.col("votes")).alias("weighted_rating"))


def is_list_of_strings(text: Column) -> Column:
    """Whether a text is, as a whole, a JSON array of strings.

    Escapes and then strings are replaced by one character each, and what is
    left must be the bare frame of an array.  No pattern repeats a group, so the
    length of a list doesn't matter.
    """
    no_escapes = F.regexp_replace(text, r'\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4})', "e")
    frame = F.translate(F.regexp_replace(no_escapes, r'"[^"\\\x00-\x1F]*+"', "\x01"), " \t\n\r", "")
    items = F.greatest((F.length(frame) - 3) / 2, F.lit(0)).cast("int")
    return ~text.contains("\x01") & ((frame == "[]") | (frame == F.concat(F.lit("[\x01"), F.repeat(F.lit(",\x01"), items), F.lit("]"))))


def character_credits(credits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per played character, and the credits whose character list is malformed."""
    listed = credits.where("characters IS NOT NULL")
    good = is_list_of_strings(F.col("characters"))
    played = listed.where(good).select(
        "tconst", "ordering", "nconst",
        F.posexplode(F.from_json("characters", "array<string>")).alias("place", "character")).select(
        "tconst", "ordering", "nconst", (F.col("place") + 1).alias("position"), "character")
    return played, listed.where(~good)
