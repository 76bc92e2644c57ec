"""Analytics over the star schema: summaries, rankings and relationships.

Every summary removes the fact's fan-out before aggregating: a title repeats
on many rows of the wide fact (one per linked person), so its votes are
counted once per group by first taking distinct title tuples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.modeling import broadcast_if_small
from reelhouse.functions.parsing import strict_int
from reelhouse.operators.overlap import pairs_sharing


def _weighted(rating: Column, votes: Column) -> tuple[Column, Column]:
    both = rating.isNotNull() & votes.isNotNull()
    return (
        F.when(both, rating.cast("double") * votes.cast("double")),
        F.when(both, votes.cast("double")),
    )


def rating_summary(fact: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Titles, votes and vote-weighted rating per group, each title counted once.

    Works on distinct ``(group, tconst, averageRating, numVotes)`` tuples, so
    fan-out rows and repeated tokens count once.  ``votes`` is NULL when all
    votes are NULL; ``weighted_rating`` uses tuples with both values and is
    NULL when there are none or their votes sum to 0.  Each step is
    pre-aggregated before its shuffle, so a title repeated on a third of the
    rows collapses map-side.
    """
    g = list(group_cols)
    tuples = fact.select(*g, "tconst", "averageRating", "numVotes").distinct()
    num, den = _weighted(F.col("averageRating"), F.col("numVotes"))
    per_title = tuples.groupBy(*g, "tconst").agg(
        F.sum("numVotes").alias("v"), F.sum(num).alias("wn"), F.sum(den).alias("wd")
    )
    out = per_title.groupBy(*g).agg(
        F.count("*").alias("titles"),
        F.sum("v").cast("long").alias("votes"),
        F.sum("wn").alias("wn"),
        F.sum("wd").alias("wd"),
    )
    return out.select(
        *g, "titles", "votes",
        F.when(F.col("wd") != 0, F.col("wn") / F.col("wd")).alias("weighted_rating"),
    )


def rating_summary_by_genre(title_fact: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre name; bridge rows with a NULL genre key are left out."""
    named = title_fact.where(F.col("genre_id").isNotNull()).join(
        broadcast_if_small(genres.select("genre_id", "genre")), "genre_id"
    )
    return rating_summary(named, ["genre"])


def rating_summary_by_profession(people: DataFrame, rated: DataFrame, professions: DataFrame) -> DataFrame:
    """Per profession: distinct people, titles, votes and weighted rating of the titles they are known for.

    ``people`` is the bridge from people to titles, ``rated`` has every title
    with genres and its ratings.  Votes and ratings count each title once per
    profession, so the bridge is reduced to distinct pairs before each join and
    a popular title doesn't multiply rows.
    """
    named = people.where(F.col("profession_id").isNotNull()).join(
        broadcast_if_small(professions.select("profession_id", "profession")), "profession_id"
    ).select("profession", "nconst", F.col("people_known_for_title").alias("tconst"))
    summary = rating_summary(
        named.select("profession", "tconst").distinct().join(
            rated.select("tconst", "averageRating", "numVotes").distinct(), "tconst"), ["profession"])
    known = named.join(rated.select("tconst").distinct(), "tconst", "left_semi")
    count = known.select("profession", "nconst").distinct().groupBy("profession").agg(F.count("nconst").alias("people"))
    return summary.join(count, "profession", "left").select(
        "profession", F.coalesce("people", F.lit(0)).cast("long").alias("people"),
        "titles", "votes", "weighted_rating",
    )


def rating_summary_by_type_year(fact: DataFrame) -> DataFrame:
    """Per title type and start year (NULLs are their own groups)."""
    return rating_summary(fact, ["titleType", "startYear"])


def rated_titles(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per title with its rating; unrated titles keep NULL rating and votes.

    Both inputs hold one row per title id.
    """
    return titles.join(ratings, "tconst", "left").select(
        "tconst", "primaryTitle", "titleType", "startYear",
        strict_int(F.col("runtimeMinutes")).alias("runtimeMinutes"),
        "genres", "averageRating", "numVotes",
    )


def title_credits(
    credits: DataFrame, titles: DataFrame, ratings: DataFrame, people: DataFrame
) -> DataFrame:
    """One row per credit of a known title, with title, rating and person attributes.

    ``titles``, ``ratings`` and ``people`` hold one row per id.  Ratings are
    attached at title grain before the credits fan out.
    """
    title_side = titles.select("tconst", "primaryTitle", "titleType", "startYear").join(
        ratings.select("tconst", "averageRating", "numVotes"), "tconst", "left"
    )
    with_titles = credits.select("tconst", "ordering", "nconst", "category", "job").join(
        title_side, "tconst", "inner"
    )
    return with_titles.join(people.select("nconst", "primaryName"), "nconst", "left").select(
        "tconst", "ordering", "nconst", "category", "job", "primaryTitle", "titleType",
        "startYear", "averageRating", "numVotes", "primaryName",
    )


def top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, group_cols: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Top ``k`` rows overall, or per group, under a total order, with 1-based ranks.

    Overall, each partition keeps its own top ``k`` before a single merge;
    per group, the window's group limit is applied before the shuffle too.
    """
    if not group_cols:
        top = df.orderBy(*order_by).limit(k)
        return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    w = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k_titles(rated: DataFrame, k: int = 100) -> DataFrame:
    """Most-voted titles: votes desc, rating desc (NULL last), tconst asc."""
    order = [F.desc("numVotes"), F.desc_nulls_last("averageRating"), F.asc("tconst")]
    top = top_k(rated.where(F.col("numVotes").isNotNull()), order, k)
    return top.select(
        F.col("rank").cast("int").alias("rank"), "tconst", "primaryTitle", "numVotes",
        "averageRating",
    )


def title_genres(rated: DataFrame) -> DataFrame:
    """Each title with each distinct non-empty genre token of its list."""
    tokens = F.array_distinct(F.filter("genres", lambda x: x != F.lit("")))
    return rated.select("*", F.explode(tokens).alias("genre"))


def top_k_titles_per_genre(rated: DataFrame, k: int = 10, min_votes: int = 1000) -> DataFrame:
    """Best-rated titles per genre among titles with at least ``min_votes`` votes."""
    eligible = rated.where((F.col("numVotes") >= min_votes) & F.col("averageRating").isNotNull())
    order = [F.desc("averageRating"), F.desc("numVotes"), F.asc("tconst")]
    top = top_k(title_genres(eligible), order, k, ["genre"])
    return top.select(
        "genre", F.col("rank").cast("int").alias("rank"), "tconst", "averageRating", "numVotes"
    )


def top_people_by_credits(credits: DataFrame, people: DataFrame, k: int = 100) -> DataFrame:
    """People credited on the most distinct titles; dangling ids take part."""
    per_person = (
        credits.select("nconst", "tconst").where(F.col("nconst").isNotNull()).distinct()
        .groupBy("nconst").agg(F.count("*").alias("credits"))
    )
    top = top_k(per_person, [F.desc("credits"), F.asc("nconst")], k)
    # At most k people, one row each: a bounded broadcast.
    top_people = people.select("nconst", "primaryName").join(
        F.broadcast(top.select("nconst")), "nconst", "left_semi"
    )
    named = top.join(F.broadcast(top_people), "nconst", "left")
    return named.select(
        F.col("rank").cast("int").alias("rank"), "nconst", "primaryName",
        F.col("credits").cast("long").alias("credits"),
    )


def fact_final_fanout(
    fact: DataFrame, title_fact: DataFrame, people_fact: DataFrame, titles_dim: DataFrame
) -> DataFrame:
    """Per title of the wide fact: its rows and the bridge, people and title rows behind them."""
    f = fact.groupBy("tconst").agg(
        F.count("*").alias("fact_rows"), F.sum("numVotes").cast("long").alias("vote_sum")
    )
    b = title_fact.groupBy("tconst").agg(F.count("*").alias("bridge_rows"))
    p = people_fact.groupBy(F.col("people_known_for_title").alias("tconst")).agg(
        F.count("*").alias("people_rows")
    )
    t = titles_dim.groupBy("tconst").agg(F.count("*").alias("title_rows"))
    out = f.join(b, "tconst", "left").join(p, "tconst", "left").join(t, "tconst", "left")
    return out.select(
        "tconst", "fact_rows",
        F.coalesce("bridge_rows", F.lit(0)).cast("long").alias("bridge_rows"),
        F.coalesce("people_rows", F.lit(0)).cast("long").alias("people_rows"),
        F.coalesce("title_rows", F.lit(0)).cast("long").alias("title_rows"),
        "vote_sum",
    )


def decade(year: Column) -> Column:
    """The year rounded down to a multiple of ten (1999 gives 1990)."""
    return (F.floor(year / 10) * 10).try_cast("int")


def genre_decade_trend(rated: DataFrame) -> DataFrame:
    """Per genre and decade: titles, rated titles, votes and weighted rating."""
    rows = title_genres(rated.where(F.col("startYear").isNotNull())).withColumn(
        "decade", decade(F.col("startYear"))
    )
    num, den = _weighted(F.col("averageRating"), F.col("numVotes"))
    out = rows.groupBy("genre", "decade").agg(
        F.count("*").alias("titles"),
        F.count("numVotes").alias("rated"),
        F.sum("numVotes").cast("long").alias("votes"),
        F.sum(num).alias("wn"),
        F.sum(den).alias("wd"),
    )
    return out.select(
        "genre", "decade", "titles", "rated", "votes",
        F.when(F.col("wd") != 0, F.col("wn") / F.col("wd")).alias("weighted_rating"),
    )


def people_career_span(credits: DataFrame, titles: DataFrame) -> DataFrame:
    """Per credited person: distinct titles, first and last start year, sorted categories."""
    c = credits.where(F.col("nconst").isNotNull())
    per_title = c.select("nconst", "tconst").distinct()
    years = per_title.join(titles.select("tconst", "startYear"), "tconst", "left")
    spans = years.groupBy("nconst").agg(
        F.count("*").alias("titles"),
        F.min("startYear").alias("first_year"),
        F.max("startYear").alias("last_year"),
    )
    cats = (
        c.select("nconst", "category").where(F.col("category").isNotNull()).distinct()
        .groupBy("nconst").agg(F.sort_array(F.collect_list("category")).alias("categories"))
    )
    return spans.join(cats, "nconst", "left").select(
        "nconst", F.col("titles").cast("long").alias("titles"), "first_year", "last_year",
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
    )


def co_credit_pairs(credits: DataFrame, min_shared: int = 3) -> DataFrame:
    """Unordered pairs of people credited together on at least ``min_shared`` titles.

    An exact set-overlap join with prefix filtering (see
    :mod:`reelhouse.operators.overlap`): pairs inside a title are only formed
    among people for whom it is one of their rarer titles, so a title with a
    huge cast is not expanded into all its pairs.
    """
    pairs = pairs_sharing(credits, "nconst", "tconst", min_shared)
    return pairs.select("nconst_a", "nconst_b", "shared")


def akas_region_summary(akas: DataFrame) -> DataFrame:
    """Per region (NULL its own group): rows, titles, languages and original-flag rows."""
    return akas.groupBy("region").agg(
        F.count("*").alias("akas"),
        F.count_distinct("titleId").alias("titles"),
        F.count_distinct("language").alias("languages"),
        F.count(F.when(F.col("isOriginalTitle") == 1, 1)).alias("originals"),
    )


def category_mix_by_type(credits: DataFrame, titles: DataFrame) -> DataFrame:
    """Per title type and credit category: credits and distinct people."""
    joined = credits.select("tconst", "category", "nconst").join(
        titles.select("tconst", "titleType"), "tconst", "inner"
    )
    return joined.groupBy("titleType", "category").agg(
        F.count("*").alias("credits"), F.count_distinct("nconst").alias("people")
    )


def runtime_stats_by_type(derived: DataFrame, titles: DataFrame) -> DataFrame:
    """Per title type: titles, titles with a runtime, min, max and mean runtime."""
    joined = derived.select("tconst", "runtime").join(
        titles.select("tconst", "titleType"), "tconst", "inner"
    )
    return joined.groupBy("titleType").agg(
        F.count("*").alias("titles"),
        F.count("runtime").alias("with_runtime"),
        F.min("runtime").alias("min_runtime"),
        F.max("runtime").alias("max_runtime"),
        F.avg("runtime").alias("mean_runtime"),
    )


def titles_without_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Titles whose id appears in no rating row (exact match)."""
    return titles.join(ratings.select("tconst"), "tconst", "left_anti").select(
        "tconst", "titleType", "startYear"
    )


def people_without_credits(people: DataFrame, credits: DataFrame) -> DataFrame:
    """People whose id appears in no credit row (exact match)."""
    return people.join(credits.select("nconst"), "nconst", "left_anti").select(
        "nconst", "primaryName"
    )


def known_for_resolution(people: DataFrame, titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per person with a known-for list: listed, resolved and rated known-for titles."""
    listed_people = people.where(F.col("knownForTitles").isNotNull())
    tokens = listed_people.select(
        "nconst",
        F.explode(F.array_distinct(F.filter("knownForTitles", lambda x: x != F.lit("")))).alias("tconst"),
    )
    status = titles.select("tconst").join(
        ratings.select("tconst", F.lit(1).alias("_rated")), "tconst", "left"
    )
    resolved = tokens.join(status, "tconst", "inner").groupBy("nconst").agg(
        F.count("*").alias("resolved"), F.count("_rated").alias("rated")
    )
    listed = tokens.groupBy("nconst").agg(F.count("*").alias("listed"))
    return listed_people.select("nconst").join(listed, "nconst", "left").join(
        resolved, "nconst", "left"
    ).select(
        "nconst",
        F.coalesce("listed", F.lit(0)).cast("int").alias("listed"),
        F.coalesce("resolved", F.lit(0)).cast("int").alias("resolved"),
        F.coalesce("rated", F.lit(0)).cast("int").alias("rated"),
    )
