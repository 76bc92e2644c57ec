"""Runnable jobs: one function per query, each taking ``(spark, source_root)``.

``source_root`` is the folder holding the delivered tables as Parquet
(``title_basics.parquet``, ..., ``delivery_lines.parquet``).  Jobs that write
tables put them in the lake that :meth:`Lake.for_sources` derives from the
session's shared folder; they return the written table as read back through
the catalog.  Jobs that only compute return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import graph, frequent
from reelhouse.operators.keys import surrogate_keys
from reelhouse.operators.layout import cluster_rows as _cluster_rows
from reelhouse.operators.modeling import broadcast_if_small, explode_list
from reelhouse.plans import analytics, bronze, details, gold, history, quality, scans, serving, silver
from reelhouse.plans.refresh import refresh_layers as _refresh_layers
from reelhouse.schemas import DETAIL_COLUMNS, GOLD_SCHEMAS, SERVING_SPECS, SOURCE_TABLES
from reelhouse.sources import catalog, deliveries, external
from reelhouse.sources.catalog import Lake, read_layer_table, write_layer_table
from reelhouse.sources.film import read_deliveries, read_source, source_versions


# ---------------------------------------------------------------- shared inputs

def bronze_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The sources under the bronze rule, as lazy plans."""
    return {t: bronze.bronze_table(read_source(spark, root, t)) for t in SOURCE_TABLES}


def silver_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The typed (silver) tables, as lazy plans over the sources."""
    return {t: silver.silver_table(t, df) for t, df in bronze_tables(spark, root).items()}


def gold_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """The named gold tables over the sources."""
    return gold.gold_tables(silver_tables(spark, root), names)


def _lake(spark: SparkSession, root: str) -> Lake:
    return Lake.for_sources(spark, root)


def _written(spark: SparkSession, lake: Lake, layer: str, name: str, df: DataFrame) -> DataFrame:
    write_layer_table(df, lake, layer, name)
    return read_layer_table(spark, lake, layer, name)


# ---------------------------------------------------------------- bronze and silver

def bronze_load(spark: SparkSession, root: str) -> DataFrame:
    """Write the five bronze tables; returns table_name, rows, null_cells."""
    sources = {t: read_source(spark, root, t) for t in SOURCE_TABLES}
    return bronze.bronze_load(spark, sources, _lake(spark, root))


def _silver_job(table: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        df = silver.silver_table(table, bronze.bronze_table(read_source(spark, root, table)))
        return _written(spark, _lake(spark, root), "silver", table, df)

    job.__name__ = f"silver_{table}"
    job.__doc__ = f"Type the bronze {table} and write the silver table."
    return job


silver_title_basics = _silver_job("title_basics")
silver_title_ratings = _silver_job("title_ratings")
silver_name_basics = _silver_job("name_basics")
silver_title_principals = _silver_job("title_principals")
silver_title_akas = _silver_job("title_akas")


def silver_load(spark: SparkSession, root: str) -> DataFrame:
    """Refresh bronze, then type it into the silver layer; returns table_name, rows, failed_casts."""
    lake = _lake(spark, root)
    bronze_load(spark, root)
    return silver.silver_load(spark, lake)


def cast_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Per typed column: present values that failed to convert."""
    return quality.cast_failure_report(spark, bronze_tables(spark, root))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per source: rows, exact repeats and conflicting keys."""
    return quality.duplicate_report(bronze_tables(spark, root))


# ---------------------------------------------------------------- gold

def _gold_job(table: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return _written(spark, _lake(spark, root), "gold", table, gold_tables(spark, root, table)[table])

    job.__name__ = f"gold_{table}"
    job.__doc__ = f"Build the gold {table} table from the sources and write it."
    return job


gold_dim_titles = _gold_job("dim_titles")
gold_dim_genres = _gold_job("dim_genres")
gold_dim_peoples = _gold_job("dim_peoples")
gold_dim_professions = _gold_job("dim_professions")
gold_fact_people_related = _gold_job("fact_people_related")
gold_fact_title_related = _gold_job("fact_title_related")
gold_title_akas = _gold_job("title_akas")
gold_title_principals = _gold_job("title_principals")


def gold_fact_final(spark: SparkSession, root: str) -> DataFrame:
    """Build the wide fact and store it partitioned by titleType, startYear."""
    lake = _lake(spark, root)
    gold.write_fact_final(gold_tables(spark, root, "fact_final")["fact_final"], lake)
    return gold.read_fact_final(spark, lake)


def gold_load(spark: SparkSession, root: str) -> DataFrame:
    """Refresh bronze and silver, then write the nine gold tables; returns table_name, rows."""
    lake = _lake(spark, root)
    silver_load(spark, root)
    return gold.gold_load(spark, lake)


def fact_final_partition_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Rows per stored partition of the wide fact, read back with declared types."""
    stored = gold_fact_final(spark, root)
    return stored.groupBy("titleType", "startYear").agg(F.count("*").alias("rows"))


# ---------------------------------------------------------------- serving

def _serve_job(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        spec = SERVING_SPECS[name]
        g = gold_tables(spark, root, spec.source)
        published = serving.publish_table(g[spec.source], spec, _lake(spark, root))
        return published.select(*[f.name for f in spec.schema.fields])

    job.__name__ = f"serve_{name}"
    job.__doc__ = f"Publish the gold {name} table as a serving table."
    return job


serve_dim_genres = _serve_job("dim_genres")
serve_dim_peoples = _serve_job("dim_peoples")
serve_dim_professions = _serve_job("dim_professions")
serve_dim_titles = _serve_job("dim_titles")
serve_fact_final = _serve_job("fact_final")
serve_fact_people_related = _serve_job("fact_people_related")
serve_fact_title_related = _serve_job("fact_title_related")


def serving_load(spark: SparkSession, root: str) -> DataFrame:
    """Refresh bronze, silver and gold, then publish the seven serving tables."""
    gold_load(spark, root)
    return serving.serving_load(spark, _lake(spark, root))


def refresh_layers(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every layer from bronze to serving; returns layer, table_name, rows."""
    sources = {t: read_source(spark, root, t) for t in SOURCE_TABLES}
    return _refresh_layers(spark, _lake(spark, root), sources)


def conform_serving_schema(spark: SparkSession, root: str) -> DataFrame:
    """Typed title rows fitted to the serving title schema (runtime as an integer)."""
    spec = SERVING_SPECS["dim_titles"]
    return serving.conform_for_serving(silver_tables(spark, root)["title_basics"], spec)


FACT_SOURCES = ("title_basics", "title_ratings", "name_basics")


def filter_scan_fact(spark: SparkSession, root: str) -> DataFrame:
    """Well-rated movies of the 2000s from the served wide fact, pruning partitions.

    The fact is published first if it is missing or its sources have changed.
    """
    lake = _lake(spark, root)
    versions = source_versions(spark, root, FACT_SOURCES)
    if not catalog.built_from(spark, lake, "serving", ["fact_final"], versions):
        serving.publish_tables(spark, lake, gold_tables(spark, root, "fact_final"))
        catalog.record_sources(spark, lake, "serving", ["fact_final"], versions)
    return scans.filter_scan(
        serving.read_serving(spark, lake, "fact_final"),
        scans.well_rated_2000s_movies(),
        ["tconst", "nconst", "genre_id", "startYear", "averageRating", "numVotes"],
    )


def cluster_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write the title dimension clustered by (titleType, startYear) and report each
    file's rows and key range, showing that files cover narrow ranges."""
    lake = _lake(spark, root)
    titles = gold.dim_titles(silver_tables(spark, root)["title_basics"])
    stored = _written(spark, lake, "gold", "dim_titles_clustered",
                      _cluster_rows(titles, ["titleType", "startYear"], ["tconst"]))
    return stored.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
        F.count("*").alias("rows"),
        F.min("titleType").alias("min_titleType"), F.max("titleType").alias("max_titleType"),
        F.min("startYear").alias("min_startYear"), F.max("startYear").alias("max_startYear"),
    )


DEFAULT_LAYER_SQL = (
    "SELECT titleType, COUNT(*) AS titles, COUNT(startYear) AS dated "
    "FROM title_basics GROUP BY titleType"
)


def query_layer(spark: SparkSession, root: str, sql: str = DEFAULT_LAYER_SQL,
                layer: str = "silver") -> DataFrame:
    """Run SQL against one stored layer, resolving names in its namespace.

    The layer is loaded first if a table is missing or the sources have changed.
    """
    lake = _lake(spark, root)
    load, tables = {
        "bronze": (bronze_load, SOURCE_TABLES), "silver": (silver_load, SOURCE_TABLES),
        "gold": (gold_load, GOLD_SCHEMAS), "serving": (serving_load, SERVING_SPECS),
    }[layer]
    versions = source_versions(spark, root, SOURCE_TABLES)
    if not catalog.built_from(spark, lake, layer, tables, versions):
        load(spark, root)
        catalog.record_sources(spark, lake, layer, tables, versions)
    return catalog.query_layer(spark, lake.namespace(layer), sql)


# ---------------------------------------------------------------- cleaning and rules

def _dedup(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    s = silver_tables(spark, root)
    return {
        "titles": quality.dedup_titles(s["title_basics"]),
        "ratings": quality.dedup_ratings(s["title_ratings"]),
        "people": quality.dedup_people(s["name_basics"]),
        "principals": quality.dedup_principals(s["title_principals"]),
    }


def dedup_titles(spark: SparkSession, root: str) -> DataFrame:
    """One typed title row per tconst, chosen by a total order."""
    return quality.dedup_titles(silver_tables(spark, root)["title_basics"])


def dedup_ratings(spark: SparkSession, root: str) -> DataFrame:
    """One rating per tconst: the snapshot with the most votes."""
    return quality.dedup_ratings(silver_tables(spark, root)["title_ratings"])


def dedup_people(spark: SparkSession, root: str) -> DataFrame:
    """One typed person row per nconst, chosen by a total order."""
    return quality.dedup_people(silver_tables(spark, root)["name_basics"])


def dedup_principals(spark: SparkSession, root: str) -> DataFrame:
    """One credit per (tconst, ordering), chosen by a total order."""
    return quality.dedup_principals(silver_tables(spark, root)["title_principals"])


def derive_title_columns(spark: SparkSession, root: str) -> DataFrame:
    """Derived columns per deduplicated title."""
    return quality.derive_title_columns(dedup_titles(spark, root))


def split_invalid_titles(spark: SparkSession, root: str) -> DataFrame:
    """Typed titles with broken rules; valid and rejected rows are written apart."""
    lake = _lake(spark, root)
    marked = quality.split_invalid_titles(silver_tables(spark, root)["title_basics"])
    stored = _written(spark, lake, "silver", "title_basics_checked", marked)
    write_layer_table(stored.where(F.size("reasons") == 0).drop("reasons"), lake, "silver",
                      "title_basics_valid")
    write_layer_table(stored.where(F.size("reasons") > 0), lake, "silver", "title_basics_rejected")
    return stored


def split_invalid_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Typed ratings with broken rules; valid and rejected rows are written apart."""
    lake = _lake(spark, root)
    s = silver_tables(spark, root)
    marked = quality.split_invalid_ratings(s["title_ratings"], s["title_basics"])
    stored = _written(spark, lake, "silver", "title_ratings_checked", marked)
    write_layer_table(stored.where(F.size("reasons") == 0).drop("reasons"), lake, "silver",
                      "title_ratings_valid")
    write_layer_table(stored.where(F.size("reasons") > 0), lake, "silver", "title_ratings_rejected")
    return stored


def title_credit_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per credited title: missing, repeated and absent credit positions."""
    return quality.title_credit_gaps(silver_tables(spark, root)["title_principals"])


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """References to ids that no title or person row carries, per relation."""
    return quality.dangling_references(silver_tables(spark, root))


def list_token_audit(spark: SparkSession, root: str) -> DataFrame:
    """Genre and profession tokens that are empty, badly spaced or case variants."""
    s = silver_tables(spark, root)
    return quality.list_token_audit(s["title_basics"], s["name_basics"])


def explode_genres_outer(spark: SparkSession, root: str) -> DataFrame:
    """One row per title and genre token; titles without genres keep one NULL row."""
    titles = silver_tables(spark, root)["title_basics"].select("tconst", "genres")
    return explode_list(titles, "genres", "genre", outer=True, position="position")


def surrogate_keys_people(spark: SparkSession, root: str) -> DataFrame:
    """Dense keys 1..N for every credited person id, in binary order."""
    return surrogate_keys(silver_tables(spark, root)["title_principals"], "nconst", "person_key")


# ---------------------------------------------------------------- analytics

def rating_summary_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Titles, votes and vote-weighted rating per genre, each title counted once."""
    s = silver_tables(spark, root)
    genres = gold.dim_genres(s["title_basics"])
    title_fact = gold.fact_title_related(s["title_basics"], genres, s["title_ratings"])
    return analytics.rating_summary_by_genre(title_fact, genres)


def rating_summary_by_profession(spark: SparkSession, root: str) -> DataFrame:
    """People, titles, votes and weighted rating per profession."""
    s = silver_tables(spark, root)
    g = gold.gold_tables(s, ["dim_professions", "fact_people_related"])
    return analytics.rating_summary_by_profession(
        g["fact_people_related"], gold.rated_title_versions(s["title_basics"], s["title_ratings"]), g["dim_professions"])


def rating_summary_by_type_year(spark: SparkSession, root: str) -> DataFrame:
    """Titles, votes and weighted rating per title type and start year."""
    s = silver_tables(spark, root)
    return analytics.rating_summary_by_type_year(
        gold.rated_title_versions(s["title_basics"], s["title_ratings"]))


def rated_titles(spark: SparkSession, root: str) -> DataFrame:
    """One row per deduplicated title with its rating and votes."""
    d = _dedup(spark, root)
    return analytics.rated_titles(d["titles"], d["ratings"])


def title_credits(spark: SparkSession, root: str) -> DataFrame:
    """One row per credit of a known title, with title, rating and person."""
    d = _dedup(spark, root)
    credits = silver_tables(spark, root)["title_principals"]
    return analytics.title_credits(credits, d["titles"], d["ratings"], d["people"])


def top_k_titles(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most-voted titles."""
    return analytics.top_k_titles(rated_titles(spark, root), 100)


def top_k_titles_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """The 10 best-rated titles per genre among titles with at least 1,000 votes."""
    return analytics.top_k_titles_per_genre(rated_titles(spark, root), 10, 1000)


def top_people_by_credits(spark: SparkSession, root: str) -> DataFrame:
    """The 100 people credited on the most distinct titles."""
    credits = silver_tables(spark, root)["title_principals"]
    return analytics.top_people_by_credits(credits, _dedup(spark, root)["people"], 100)


def fact_final_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Each wide-fact title's rows explained by bridge, people and title rows."""
    g = gold_tables(spark, root, "fact_final", "fact_title_related", "fact_people_related", "dim_titles")
    return analytics.fact_final_fanout(
        g["fact_final"], g["fact_title_related"], g["fact_people_related"], g["dim_titles"]
    )


def genre_decade_trend(spark: SparkSession, root: str) -> DataFrame:
    """Titles, rated titles, votes and weighted rating per genre and decade."""
    return analytics.genre_decade_trend(rated_titles(spark, root))


def people_career_span(spark: SparkSession, root: str) -> DataFrame:
    """Per credited person: titles, first and last start year, categories."""
    credits = silver_tables(spark, root)["title_principals"]
    return analytics.people_career_span(credits, dedup_titles(spark, root))


def co_credit_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of people credited together on at least three titles."""
    return analytics.co_credit_pairs(silver_tables(spark, root)["title_principals"], 3)


def akas_region_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per region: alternate titles, titles, languages and originals."""
    return analytics.akas_region_summary(silver_tables(spark, root)["title_akas"])


def category_mix_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Credits and distinct people per title type and credit category."""
    d = _dedup(spark, root)
    return analytics.category_mix_by_type(d["principals"], d["titles"])


def runtime_stats_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Titles, titles with a runtime, and runtime min, max and mean per title type."""
    titles = dedup_titles(spark, root)
    return analytics.runtime_stats_by_type(quality.derive_title_columns(titles), titles)


def titles_without_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Titles that have no rating row."""
    return analytics.titles_without_ratings(
        dedup_titles(spark, root), silver_tables(spark, root)["title_ratings"]
    )


def people_without_credits(spark: SparkSession, root: str) -> DataFrame:
    """People who appear in no credit row."""
    return analytics.people_without_credits(
        dedup_people(spark, root), silver_tables(spark, root)["title_principals"]
    )


def known_for_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Per person: known-for titles listed, resolved to a title, and rated."""
    d = _dedup(spark, root)
    return analytics.known_for_resolution(d["people"], d["titles"], d["ratings"])


# ---------------------------------------------------------------- estimates and graphs

def approx_distinct_people_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """Rows and estimated distinct people per genre of the wide fact (HyperLogLog++)."""
    g = gold_tables(spark, root, "fact_final", "dim_genres")
    fact = g["fact_final"].where(F.col("genre_id").isNotNull() & F.col("nconst").isNotNull())
    named = fact.join(broadcast_if_small(g["dim_genres"]), "genre_id")
    return named.groupBy("genre").agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct("nconst", 0.01).alias("people_estimate"),
    )


def approx_runtime_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile runtime per title type."""
    titles = dedup_titles(spark, root)
    runtimes = quality.derive_title_columns(titles).select("tconst", "runtime").where(
        F.col("runtime").isNotNull()
    ).join(titles.select("tconst", "titleType"), "tconst")
    q = F.percentile_approx("runtime", [0.5, 0.9, 0.99], 10_000)
    return runtimes.groupBy("titleType").agg(F.count("*").alias("n"), q.alias("q")).select(
        "titleType", "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_heavy_credit_people(spark: SparkSession, root: str) -> DataFrame:
    """People holding at least 1% of all credit rows (exact counts)."""
    credits = silver_tables(spark, root)["title_principals"]
    heavy = frequent.heavy_hitters(credits, "nconst", share=0.01)
    return heavy.select(F.col("item").alias("nconst"), F.col("count").alias("credits_estimate"))


def collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the co-credit graph."""
    credits = silver_tables(spark, root)["title_principals"]
    return graph.connected_components(credits, "nconst", "tconst")


COLLABORATION_SOURCE = "nm0000042"


def collaboration_distance(spark: SparkSession, root: str,
                           source: str = COLLABORATION_SOURCE) -> DataFrame:
    """Fewest co-credit steps from ``source`` to every reachable person."""
    credits = silver_tables(spark, root)["title_principals"]
    return graph.shortest_distances(credits, "nconst", "tconst", source)


# ---------------------------------------------------------------- deliveries

def source_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Delivered ``*.tsv`` files with line and byte counts; fails when there are none."""
    return deliveries.source_manifest(read_deliveries(spark, root), "*.tsv")


def parse_delivery_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of the delivered source files, split at tabs."""
    return deliveries.parse_delivery_lines(read_deliveries(spark, root))


def validate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Header check and wrong-field-count lines per delivered file."""
    return deliveries.validate_deliveries(read_deliveries(spark, root))


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Unloadable delivered lines with their reasons, written to a rejects table."""
    rejects = deliveries.quarantine_bad_lines(read_deliveries(spark, root))
    return _written(spark, _lake(spark, root), "bronze", "delivery_rejects", rejects)


def late_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Files that arrived after the date in their path."""
    return deliveries.late_delivery_report(read_deliveries(spark, root))


def read_delimited_quoted(spark: SparkSession, root: str) -> DataFrame:
    """Delivered data lines parsed with double-quote quoting on."""
    return deliveries.read_delimited_quoted(read_deliveries(spark, root))


# ---------------------------------------------------------------- episodes, crew and credits

def episode_crew_load(spark: SparkSession, root: str) -> DataFrame:
    """Load episodes and crew through bronze into silver; returns table_name, rows, failed_casts."""
    lake = _lake(spark, root)
    bronze.bronze_load(spark, {t: read_source(spark, root, t) for t in DETAIL_COLUMNS}, lake)
    return silver.silver_load(spark, lake, tables=list(DETAIL_COLUMNS))


def _detail(spark: SparkSession, root: str, table: str) -> DataFrame:
    return silver.silver_table(table, bronze.bronze_table(read_source(spark, root, table)))


def title_foundation(spark: SparkSession, root: str) -> DataFrame:
    """One record per title with rating, episode, crew and credits, written as a silver table."""
    d = _dedup(spark, root)
    records = details.title_foundation(
        analytics.rated_titles(d["titles"], d["ratings"]), _detail(spark, root, "title_episode"),
        _detail(spark, root, "title_crew"), d["principals"], d["people"])
    return _written(spark, _lake(spark, root), "silver", "title_foundation", records)


def season_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Episodes, missing episodes, votes and rating of every season of every series."""
    d = _dedup(spark, root)
    return details.season_ratings(d["titles"], d["ratings"], _detail(spark, root, "title_episode"))


def crew_credit_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Directors and writers named by the crew source, by the credits, or by both."""
    return details.crew_credit_reconciliation(
        _detail(spark, root, "title_crew"), silver_tables(spark, root)["title_principals"])


def director_filmography(spark: SparkSession, root: str) -> DataFrame:
    """Titles, active years and weighted rating of every director."""
    return details.director_filmography(
        rated_titles(spark, root), _detail(spark, root, "title_crew"), dedup_people(spark, root))


def character_credits(spark: SparkSession, root: str) -> DataFrame:
    """One row per played character; credits with malformed lists are written to a rejects table."""
    played, rejects = details.character_credits(dedup_principals(spark, root))
    write_layer_table(rejects, _lake(spark, root), "silver", "character_rejects")
    return played


def people_centrality(spark: SparkSession, root: str) -> DataFrame:
    """How central each credited person is in the network of titles and people."""
    ranked = graph.centrality(silver_tables(spark, root)["title_principals"], "nconst", "tconst")
    return ranked.withColumnRenamed("groups", "titles")


# ---------------------------------------------------------------- deliveries into the layers

def apply_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Load the layers up to silver, merge all deliveries into silver and rebuild gold and serving."""
    lake = _lake(spark, root)
    _refresh_layers(spark, lake, {t: read_source(spark, root, t) for t in SOURCE_TABLES}, end="silver")
    return history.apply_deliveries(spark, lake, read_deliveries(spark, root))


def title_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every title through all deliveries, written as a silver table."""
    versions = history.title_versions(
        dedup_titles(spark, root), history.delivered_rows(read_deliveries(spark, root), "title_basics"))
    return _written(spark, _lake(spark, root), "silver", "title_versions", versions)


EXTERNAL_TABLES = ("dim_genres", "dim_peoples", "dim_professions", "dim_titles", "fact_final")


def load_external_serving_check(spark: SparkSession, root: str) -> DataFrame:
    """Publish five serving tables, load them into the target catalog and report what it then holds."""
    lake = _lake(spark, root)
    serving.publish_tables(spark, lake, gold_tables(spark, root, *EXTERNAL_TABLES))
    target = external.target_namespace(spark, lake)
    external.load_serving_tables({t: serving.read_serving(spark, lake, t) for t in EXTERNAL_TABLES}, target)
    return external.column_report({t: spark.table(f"{target}.{t}") for t in EXTERNAL_TABLES})
