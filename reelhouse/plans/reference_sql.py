"""Reference SQL (DuckDB dialect) that states what each query returns.

Each constant is a standalone statement over the delivered tables registered
as views under their own names (``title_basics``, ..., ``delivery_lines``).
The tests run them in DuckDB and compare with the Spark jobs; the Spark jobs
never use them.  Shared steps (the bronze rule, silver typing, deduplication
and the gold tables) are common table expressions composed below.
"""

from __future__ import annotations

from reelhouse.schemas import LIST_COLUMNS, SOURCE_COLUMNS, TYPED_COLUMNS


def _bronze_cte(table: str) -> str:
    cols = ", ".join(
        f"CASE WHEN \"{c}\" IN ('', '\\N') THEN NULL ELSE \"{c}\" END AS \"{c}\""
        for c in SOURCE_COLUMNS[table]
    )
    return f"b_{table} AS (SELECT {cols} FROM {table})"


def _int(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') "
        f"THEN TRY_CAST(trim({c}) AS INTEGER) END"
    )


def _float(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST(trim({c}) AS FLOAT) END"
    )


def _silver_expr(table: str, c: str) -> str:
    kind = TYPED_COLUMNS[table].get(c)
    q = f'"{c}"'
    if kind == "int":
        return _int(q)
    if kind == "float":
        return _float(q)
    if c in LIST_COLUMNS[table]:
        return f"string_split({q}, ',')"
    return q


def _silver_cte(table: str) -> str:
    cols = ", ".join(f"{_silver_expr(table, c)} AS \"{c}\"" for c in SOURCE_COLUMNS[table])
    return f"s_{table} AS (SELECT {cols} FROM b_{table})"


def _failed_flag(table: str, c: str) -> str:
    kind = TYPED_COLUMNS[table][c]
    conv = _int(f'"{c}"') if kind == "int" else _float(f'"{c}"')
    return f'("{c}" IS NOT NULL AND ({conv}) IS NULL)'


_TABLES = tuple(SOURCE_COLUMNS)

# Bronze and silver views of every source, as common table expressions.
LAYER_CTES = ",\n".join([_bronze_cte(t) for t in _TABLES] + [_silver_cte(t) for t in _TABLES])

# Deduplicated titles, people, credits and ratings.
DEDUP_CTES = """
d_titles AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY
      titleType ASC NULLS LAST, primaryTitle ASC NULLS LAST, originalTitle ASC NULLS LAST,
      isAdult ASC NULLS LAST, startYear ASC NULLS LAST, endYear ASC NULLS LAST,
      runtimeMinutes ASC NULLS LAST, genres ASC NULLS LAST) AS rn
    FROM s_title_basics) WHERE rn = 1),
d_people AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY nconst ORDER BY
      primaryName ASC NULLS LAST, birthYear ASC NULLS LAST, deathYear ASC NULLS LAST,
      primaryProfession ASC NULLS LAST, knownForTitles ASC NULLS LAST) AS rn
    FROM s_name_basics) WHERE rn = 1),
d_principals AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst, ordering ORDER BY
      nconst ASC NULLS LAST, category ASC NULLS LAST, job ASC NULLS LAST,
      characters ASC NULLS LAST) AS rn
    FROM s_title_principals) WHERE rn = 1),
d_ratings AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY
      numVotes DESC NULLS LAST, averageRating DESC NULLS LAST) AS rn
    FROM s_title_ratings) WHERE rn = 1),
rated AS (
  SELECT t.tconst, t.primaryTitle, t.titleType, t.startYear,
    """ + _int("t.runtimeMinutes") + """ AS runtimeMinutes, t.genres,
    r.averageRating, r.numVotes
  FROM d_titles t LEFT JOIN d_ratings r USING (tconst))"""

# The gold star schema.
GOLD_CTES = """
g_dim_titles AS (
  SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear,
         runtimeMinutes FROM s_title_basics),
g_dim_genres AS (
  SELECT genre, CAST(dense_rank() OVER (ORDER BY genre) AS INTEGER) AS genre_id
  FROM (SELECT DISTINCT unnest(genres) AS genre FROM s_title_basics)
  WHERE genre IS NOT NULL AND genre <> ''),
g_dim_peoples AS (SELECT nconst, primaryName, birthYear, deathYear FROM s_name_basics),
g_dim_professions AS (
  SELECT profession, CAST(dense_rank() OVER (ORDER BY profession) AS INTEGER) AS profession_id
  FROM (SELECT DISTINCT unnest(primaryProfession) AS profession FROM s_name_basics)
  WHERE profession IS NOT NULL AND profession <> ''),
people_pairs AS (
  SELECT nconst, p.profession, k.title AS people_known_for_title
  FROM s_name_basics,
       LATERAL (SELECT unnest(primaryProfession) AS profession) p,
       LATERAL (SELECT unnest(knownForTitles) AS title) k),
g_fact_people_related AS (
  SELECT pp.nconst, pp.people_known_for_title, d.profession_id
  FROM people_pairs pp LEFT JOIN g_dim_professions d ON pp.profession = d.profession),
title_tokens AS (
  SELECT tconst, unnest(genres) AS genre FROM s_title_basics),
g_fact_title_related AS (
  SELECT tt.tconst, d.genre_id, r.averageRating, r.numVotes
  FROM title_tokens tt
  LEFT JOIN g_dim_genres d ON tt.genre = d.genre
  LEFT JOIN s_title_ratings r ON tt.tconst = r.tconst),
g_fact_final AS (
  SELECT t.tconst, p.nconst, p.profession_id, t.genre_id, t.averageRating, t.numVotes,
         d.primaryTitle, d.originalTitle, d.isAdult, d.endYear, d.runtimeMinutes,
         d.titleType, d.startYear
  FROM g_fact_title_related t
  LEFT JOIN g_fact_people_related p ON p.people_known_for_title = t.tconst
  JOIN g_dim_titles d ON d.tconst = t.tconst)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts if p.strip())


_BASE = _with(LAYER_CTES)
_DEDUP = _with(LAYER_CTES, DEDUP_CTES)
_GOLD = _with(LAYER_CTES, GOLD_CTES)
_ALL = _with(LAYER_CTES, DEDUP_CTES, GOLD_CTES)


def _null_cells(table: str) -> str:
    parts = " + ".join(f'CAST("{c}" IS NULL AS BIGINT)' for c in SOURCE_COLUMNS[table])
    return (
        f"SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(coalesce(sum({parts}), 0) AS BIGINT) AS null_cells FROM b_{table}"
    )


BRONZE_LOAD = _BASE + "\n" + "\nUNION ALL\n".join(_null_cells(t) for t in _TABLES)

SILVER_TITLE_BASICS = _BASE + "\nSELECT * FROM s_title_basics"
SILVER_TITLE_RATINGS = _BASE + "\nSELECT * FROM s_title_ratings"
SILVER_NAME_BASICS = _BASE + "\nSELECT * FROM s_name_basics"
SILVER_TITLE_PRINCIPALS = _BASE + "\nSELECT * FROM s_title_principals"
SILVER_TITLE_AKAS = _BASE + "\nSELECT * FROM s_title_akas"


def _failed_casts(table: str) -> str:
    flags = " + ".join(f"CAST({_failed_flag(table, c)} AS BIGINT)" for c in TYPED_COLUMNS[table])
    return (
        f"SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(coalesce(sum({flags}), 0) AS BIGINT) AS failed_casts FROM b_{table}"
    )


SILVER_LOAD = _BASE + "\n" + "\nUNION ALL\n".join(_failed_casts(t) for t in _TABLES)


def _cast_failures(table: str, c: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"CAST(count(\"{c}\") AS BIGINT) AS failed, "
        f"CAST(count(DISTINCT \"{c}\") AS BIGINT) AS distinct_failed, min(\"{c}\") AS sample "
        f"FROM b_{table} WHERE {_failed_flag(table, c)}"
    )


CAST_FAILURE_REPORT = _BASE + "\n" + "\nUNION ALL\n".join(
    _cast_failures(t, c) for t in _TABLES for c in TYPED_COLUMNS[t]
)

GOLD_DIM_TITLES = _GOLD + "\nSELECT * FROM g_dim_titles"
GOLD_DIM_GENRES = _GOLD + "\nSELECT * FROM g_dim_genres"
GOLD_DIM_PEOPLES = _GOLD + "\nSELECT * FROM g_dim_peoples"
GOLD_DIM_PROFESSIONS = _GOLD + "\nSELECT * FROM g_dim_professions"
GOLD_FACT_PEOPLE_RELATED = _GOLD + "\nSELECT * FROM g_fact_people_related"
GOLD_FACT_TITLE_RELATED = _GOLD + "\nSELECT * FROM g_fact_title_related"
GOLD_FACT_FINAL = _GOLD + "\nSELECT * FROM g_fact_final"
GOLD_TITLE_AKAS = _BASE + "\nSELECT * FROM s_title_akas"
GOLD_TITLE_PRINCIPALS = _BASE + "\nSELECT * FROM s_title_principals"

_GOLD_NAMES = (
    "dim_titles", "dim_genres", "dim_peoples", "dim_professions", "fact_people_related",
    "fact_title_related", "fact_final",
)


def _count(name: str, source: str) -> str:
    return f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {source}"


GOLD_LOAD = _GOLD + "\n" + "\nUNION ALL\n".join(
    [_count(n, f"g_{n}") for n in _GOLD_NAMES]
    + [_count("title_akas", "s_title_akas"), _count("title_principals", "s_title_principals")]
)

FACT_FINAL_PARTITION_ROUNDTRIP = _GOLD + """
SELECT titleType, startYear, CAST(count(*) AS BIGINT) AS rows
FROM g_fact_final GROUP BY titleType, startYear"""

SERVE_DIM_GENRES = GOLD_DIM_GENRES
SERVE_DIM_PEOPLES = GOLD_DIM_PEOPLES
SERVE_DIM_PROFESSIONS = GOLD_DIM_PROFESSIONS
SERVE_FACT_PEOPLE_RELATED = GOLD_FACT_PEOPLE_RELATED
SERVE_FACT_TITLE_RELATED = GOLD_FACT_TITLE_RELATED
SERVE_DIM_TITLES = _GOLD + """
SELECT tconst, titleType, originalTitle, isAdult, startYear, endYear,
       """ + _int("runtimeMinutes") + """ AS runtimeMinutes
FROM g_dim_titles"""
CONFORM_SERVING_SCHEMA = SERVE_DIM_TITLES
SERVE_FACT_FINAL = _GOLD + """
SELECT tconst, nconst, profession_id, genre_id, averageRating, numVotes, primaryTitle,
       originalTitle, isAdult, endYear, """ + _int("runtimeMinutes") + """ AS runtimeMinutes,
       titleType, startYear
FROM g_fact_final"""

SERVING_LOAD = _GOLD + "\n" + "\nUNION ALL\n".join(_count(n, f"g_{n}") for n in _GOLD_NAMES)


def _layer(layer: str, name: str, source: str) -> str:
    return (
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, "
        f"CAST(count(*) AS BIGINT) AS rows FROM {source}"
    )


REFRESH_LAYERS = _GOLD + "\n" + "\nUNION ALL\n".join(
    [_layer("bronze", t, f"b_{t}") for t in _TABLES]
    + [_layer("silver", t, f"s_{t}") for t in _TABLES]
    + [_layer("gold", n, f"g_{n}") for n in _GOLD_NAMES]
    + [_layer("gold", "title_akas", "s_title_akas"),
       _layer("gold", "title_principals", "s_title_principals")]
    + [_layer("serving", n, f"g_{n}") for n in _GOLD_NAMES]
)

FILTER_SCAN_FACT = _GOLD + """
SELECT tconst, nconst, genre_id, startYear, averageRating, numVotes
FROM g_fact_final
WHERE titleType = 'movie' AND startYear BETWEEN 2000 AND 2009 AND averageRating >= 7.0"""


def _summary(source: str, groups: str) -> str:
    return f"""
SELECT {groups}, CAST(count(DISTINCT tconst) AS BIGINT) AS titles,
       CAST(sum(numVotes) AS BIGINT) AS votes,
       CASE WHEN sum(CASE WHEN averageRating IS NOT NULL AND numVotes IS NOT NULL
                          THEN CAST(numVotes AS DOUBLE) END) <> 0
            THEN sum(CASE WHEN averageRating IS NOT NULL AND numVotes IS NOT NULL
                          THEN CAST(averageRating AS DOUBLE) * numVotes END)
                 / sum(CASE WHEN averageRating IS NOT NULL AND numVotes IS NOT NULL
                            THEN CAST(numVotes AS DOUBLE) END)
       END AS weighted_rating
FROM (SELECT DISTINCT {groups}, tconst, averageRating, numVotes FROM {source})
GROUP BY {groups}"""


RATING_SUMMARY_BY_GENRE = _GOLD + _summary(
    "(SELECT g.genre, f.* FROM g_fact_title_related f JOIN g_dim_genres g USING (genre_id))",
    "genre",
)

RATING_SUMMARY_BY_TYPE_YEAR = _GOLD + _summary("g_fact_final", "titleType, startYear")

RATING_SUMMARY_BY_PROFESSION = _GOLD + """,
named AS (SELECT p.profession, f.* FROM g_fact_final f JOIN g_dim_professions p USING (profession_id)),
s AS (""" + _summary("named", "profession") + """),
pe AS (SELECT profession, CAST(count(DISTINCT nconst) AS BIGINT) AS people FROM named GROUP BY profession)
SELECT s.profession, coalesce(pe.people, 0) AS people, s.titles, s.votes, s.weighted_rating
FROM s LEFT JOIN pe USING (profession)"""

RATED_TITLES = _DEDUP + "\nSELECT * FROM rated"

TITLE_CREDITS = _DEDUP + """
SELECT c.tconst, c.ordering, c.nconst, c.category, c.job, t.primaryTitle, t.titleType,
       t.startYear, r.averageRating, r.numVotes, p.primaryName
FROM s_title_principals c
JOIN d_titles t ON t.tconst = c.tconst
LEFT JOIN d_ratings r ON r.tconst = c.tconst
LEFT JOIN d_people p ON p.nconst = c.nconst"""

TOP_K_TITLES = _DEDUP + """
SELECT CAST(row_number() OVER (ORDER BY numVotes DESC, averageRating DESC NULLS LAST, tconst) AS INTEGER) AS rank,
       tconst, primaryTitle, numVotes, averageRating
FROM rated WHERE numVotes IS NOT NULL
ORDER BY rank LIMIT 100"""

TOP_K_TITLES_PER_GENRE = _DEDUP + """,
tg AS (
  SELECT DISTINCT g.genre, r.tconst, r.averageRating, r.numVotes
  FROM rated r, LATERAL (SELECT unnest(r.genres) AS genre) g
  WHERE r.numVotes >= 1000 AND r.averageRating IS NOT NULL AND g.genre <> ''),
ranked AS (
  SELECT genre, CAST(row_number() OVER (PARTITION BY genre
         ORDER BY averageRating DESC, numVotes DESC, tconst) AS INTEGER) AS rank,
         tconst, averageRating, numVotes FROM tg)
SELECT * FROM ranked WHERE rank <= 10"""

TOP_PEOPLE_BY_CREDITS = _DEDUP + """,
per AS (SELECT nconst, CAST(count(DISTINCT tconst) AS BIGINT) AS credits
        FROM s_title_principals WHERE nconst IS NOT NULL GROUP BY nconst),
top AS (SELECT CAST(row_number() OVER (ORDER BY credits DESC, nconst) AS INTEGER) AS rank,
               nconst, credits FROM per ORDER BY rank LIMIT 100)
SELECT top.rank, top.nconst, p.primaryName, top.credits
FROM top LEFT JOIN d_people p USING (nconst)"""

FACT_FINAL_FANOUT = _GOLD + """,
f AS (SELECT tconst, count(*) AS fact_rows, CAST(sum(numVotes) AS BIGINT) AS vote_sum
      FROM g_fact_final GROUP BY tconst),
b AS (SELECT tconst, count(*) AS bridge_rows FROM g_fact_title_related GROUP BY tconst),
p AS (SELECT people_known_for_title AS tconst, count(*) AS people_rows
      FROM g_fact_people_related GROUP BY 1),
t AS (SELECT tconst, count(*) AS title_rows FROM g_dim_titles GROUP BY tconst)
SELECT f.tconst, CAST(f.fact_rows AS BIGINT) AS fact_rows,
       CAST(coalesce(b.bridge_rows, 0) AS BIGINT) AS bridge_rows,
       CAST(coalesce(p.people_rows, 0) AS BIGINT) AS people_rows,
       CAST(coalesce(t.title_rows, 0) AS BIGINT) AS title_rows, f.vote_sum
FROM f LEFT JOIN b USING (tconst) LEFT JOIN p USING (tconst) LEFT JOIN t USING (tconst)"""

GENRE_DECADE_TREND = _DEDUP + """,
tg AS (
  SELECT DISTINCT g.genre, CAST(floor(r.startYear / 10) * 10 AS INTEGER) AS decade,
         r.tconst, r.averageRating, r.numVotes
  FROM rated r, LATERAL (SELECT unnest(r.genres) AS genre) g
  WHERE r.startYear IS NOT NULL AND g.genre <> '')
SELECT genre, decade, CAST(count(*) AS BIGINT) AS titles,
       CAST(count(numVotes) AS BIGINT) AS rated, CAST(sum(numVotes) AS BIGINT) AS votes,
       CASE WHEN sum(CASE WHEN averageRating IS NOT NULL AND numVotes IS NOT NULL
                          THEN CAST(numVotes AS DOUBLE) END) <> 0
            THEN sum(CASE WHEN averageRating IS NOT NULL AND numVotes IS NOT NULL
                          THEN CAST(averageRating AS DOUBLE) * numVotes END)
               / sum(CASE WHEN averageRating IS NOT NULL AND numVotes IS NOT NULL
                          THEN CAST(numVotes AS DOUBLE) END) END AS weighted_rating
FROM tg GROUP BY genre, decade"""

PEOPLE_CAREER_SPAN = _DEDUP + """,
c AS (SELECT * FROM s_title_principals WHERE nconst IS NOT NULL),
spans AS (
  SELECT c.nconst, CAST(count(DISTINCT c.tconst) AS BIGINT) AS titles,
         min(t.startYear) AS first_year, max(t.startYear) AS last_year
  FROM c LEFT JOIN d_titles t USING (tconst) GROUP BY c.nconst),
cats AS (
  SELECT nconst, list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)) AS categories
  FROM c GROUP BY nconst)
SELECT spans.nconst, titles, first_year, last_year, coalesce(categories, []) AS categories
FROM spans LEFT JOIN cats USING (nconst)"""

CO_CREDIT_PAIRS = _BASE + """,
inc AS (SELECT DISTINCT tconst, nconst FROM s_title_principals WHERE nconst IS NOT NULL)
SELECT a.nconst AS nconst_a, b.nconst AS nconst_b, CAST(count(*) AS BIGINT) AS shared
FROM inc a JOIN inc b ON a.tconst = b.tconst AND a.nconst < b.nconst
GROUP BY 1, 2 HAVING count(*) >= 3"""

AKAS_REGION_SUMMARY = _BASE + """
SELECT region, CAST(count(*) AS BIGINT) AS akas, CAST(count(DISTINCT titleId) AS BIGINT) AS titles,
       CAST(count(DISTINCT language) AS BIGINT) AS languages,
       CAST(count(*) FILTER (WHERE isOriginalTitle = 1) AS BIGINT) AS originals
FROM s_title_akas GROUP BY region"""

CATEGORY_MIX_BY_TYPE = _DEDUP + """
SELECT t.titleType, c.category, CAST(count(*) AS BIGINT) AS credits,
       CAST(count(DISTINCT c.nconst) AS BIGINT) AS people
FROM d_principals c JOIN d_titles t USING (tconst)
GROUP BY t.titleType, c.category"""

DERIVE_TITLE_COLUMNS = _DEDUP + """
SELECT tconst, CAST(floor(startYear / 10) * 10 AS INTEGER) AS decade,
       """ + _int("runtimeMinutes") + """ AS runtime,
       coalesce(titleType IN ('tvSeries', 'tvMiniSeries'), false) AS is_series,
       CAST(coalesce(len(list_distinct(list_filter(genres, lambda x: x <> ''))), 0) AS INTEGER) AS genre_count,
       endYear - startYear AS years_running
FROM d_titles"""

RUNTIME_STATS_BY_TYPE = _DEDUP + """
SELECT titleType, CAST(count(*) AS BIGINT) AS titles, CAST(count(rt) AS BIGINT) AS with_runtime,
       min(rt) AS min_runtime, max(rt) AS max_runtime, avg(rt) AS mean_runtime
FROM (SELECT titleType, """ + _int("runtimeMinutes") + """ AS rt FROM d_titles)
GROUP BY titleType"""

TITLES_WITHOUT_RATINGS = _DEDUP + """
SELECT tconst, titleType, startYear FROM d_titles
WHERE tconst NOT IN (SELECT tconst FROM s_title_ratings WHERE tconst IS NOT NULL)"""

PEOPLE_WITHOUT_CREDITS = _DEDUP + """
SELECT nconst, primaryName FROM d_people
WHERE nconst NOT IN (SELECT nconst FROM s_title_principals WHERE nconst IS NOT NULL)"""

KNOWN_FOR_RESOLUTION = _DEDUP + """,
tok AS (SELECT DISTINCT p.nconst, k.t AS tconst
        FROM d_people p, LATERAL (SELECT unnest(p.knownForTitles) AS t) k
        WHERE p.knownForTitles IS NOT NULL AND k.t <> '')
SELECT p.nconst,
       CAST(count(tok.tconst) AS INTEGER) AS listed,
       CAST(count(t.tconst) AS INTEGER) AS resolved,
       CAST(count(r.tconst) AS INTEGER) AS rated
FROM d_people p
LEFT JOIN tok ON tok.nconst = p.nconst
LEFT JOIN d_titles t ON t.tconst = tok.tconst
LEFT JOIN d_ratings r ON r.tconst = t.tconst
WHERE p.knownForTitles IS NOT NULL
GROUP BY p.nconst"""

DEDUP_TITLES = _DEDUP + "\nSELECT * FROM d_titles"
DEDUP_PEOPLE = _DEDUP + "\nSELECT * FROM d_people"
DEDUP_PRINCIPALS = _DEDUP + "\nSELECT * FROM d_principals"
DEDUP_RATINGS = _DEDUP + "\nSELECT * FROM d_ratings"

SPLIT_INVALID_TITLES = _BASE + """
SELECT tconst, isAdult, startYear, endYear,
  list_filter([
    CASE WHEN coalesce(regexp_full_match(tconst, 'tt[0-9]{7,}'), false) THEN NULL ELSE 'tconst_format' END,
    CASE WHEN coalesce(isAdult IN (0, 1), false) THEN NULL ELSE 'adult_flag' END,
    CASE WHEN primaryTitle IS NOT NULL THEN NULL ELSE 'title_present' END,
    CASE WHEN startYear IS NULL OR endYear IS NULL OR endYear >= startYear THEN NULL ELSE 'year_order' END
  ], lambda x: x IS NOT NULL) AS reasons
FROM s_title_basics"""

SPLIT_INVALID_RATINGS = _BASE + """
SELECT r.tconst, r.averageRating, r.numVotes,
  list_filter([
    CASE WHEN coalesce(r.averageRating BETWEEN 1.0 AND 10.0, false) THEN NULL ELSE 'rating_range' END,
    CASE WHEN coalesce(r.numVotes >= 1, false) THEN NULL ELSE 'votes_positive' END,
    CASE WHEN r.tconst IN (SELECT tconst FROM s_title_basics) THEN NULL ELSE 'title_known' END
  ], lambda x: x IS NOT NULL) AS reasons
FROM s_title_ratings r"""


def _refs(relation: str, refs: str, targets: str) -> str:
    return f"""
SELECT '{relation}' AS relation, CAST(count(*) AS BIGINT) AS "references",
       CAST(count(*) FILTER (WHERE id NOT IN (SELECT id FROM {targets})) AS BIGINT) AS dangling,
       CAST(count(DISTINCT id) FILTER (WHERE id NOT IN (SELECT id FROM {targets})) AS BIGINT)
         AS distinct_dangling
FROM (SELECT id FROM {refs}) WHERE id IS NOT NULL AND id <> ''"""


DANGLING_REFERENCES = _BASE + """,
titles AS (SELECT DISTINCT tconst AS id FROM s_title_basics WHERE tconst IS NOT NULL),
people AS (SELECT DISTINCT nconst AS id FROM s_name_basics WHERE nconst IS NOT NULL),
r_ratings AS (SELECT tconst AS id FROM s_title_ratings),
r_ptitle AS (SELECT tconst AS id FROM s_title_principals),
r_pperson AS (SELECT nconst AS id FROM s_title_principals),
r_known AS (SELECT unnest(knownForTitles) AS id FROM s_name_basics),
r_akas AS (SELECT titleId AS id FROM s_title_akas)
""" + "\nUNION ALL\n".join([
    _refs("ratings_title", "r_ratings", "titles"),
    _refs("principals_title", "r_ptitle", "titles"),
    _refs("principals_person", "r_pperson", "people"),
    _refs("known_for_title", "r_known", "titles"),
    _refs("akas_title", "r_akas", "titles"),
])

LIST_TOKEN_AUDIT = _BASE + """,
tokens AS (
  SELECT 'genres' AS list_name, unnest(genres) AS token FROM s_title_basics
  UNION ALL
  SELECT 'professions', unnest(primaryProfession) FROM s_name_basics),
counts AS (SELECT list_name, token, CAST(count(*) AS BIGINT) AS occurrences
           FROM tokens GROUP BY list_name, token),
forms AS (SELECT list_name, lower(trim(token)) AS folded, count(*) AS n
          FROM counts GROUP BY 1, 2),
marked AS (
  SELECT c.list_name, c.token, c.occurrences,
    list_filter([
      CASE WHEN c.token = '' THEN 'empty' END,
      CASE WHEN c.token <> trim(c.token) THEN 'spaces' END,
      CASE WHEN f.n > 1 THEN 'case_variant' END], lambda x: x IS NOT NULL) AS issues
  FROM counts c JOIN forms f ON f.list_name = c.list_name AND f.folded = lower(trim(c.token)))
SELECT * FROM marked WHERE len(issues) > 0"""

_KEYS = {
    "title_basics": "tconst",
    "title_ratings": "tconst",
    "name_basics": "nconst",
    "title_principals": "tconst, ordering",
    "title_akas": "titleId, ordering",
}


def _duplicates(table: str) -> str:
    cols = ", ".join(f'"{c}"' for c in SOURCE_COLUMNS[table])
    return f"""
SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM b_{table})) AS BIGINT) AS repeat_rows,
  CAST((SELECT count(*) FROM (
      SELECT {_KEYS[table]} FROM (SELECT DISTINCT {cols} FROM b_{table})
      GROUP BY {_KEYS[table]} HAVING count(*) >= 2)) AS BIGINT) AS conflicting_keys
FROM b_{table}"""


DUPLICATE_REPORT = _BASE + "\n" + "\nUNION ALL\n".join(_duplicates(t) for t in _TABLES)

EXPLODE_GENRES_OUTER = _BASE + """
SELECT tconst, CAST(g.pos AS INTEGER) AS position, g.genre
FROM s_title_basics t,
  LATERAL (SELECT unnest(t.genres) AS genre, generate_subscripts(t.genres, 1) AS pos) g
UNION ALL
SELECT tconst, NULL, NULL FROM s_title_basics WHERE genres IS NULL OR len(genres) = 0"""

SURROGATE_KEYS_PEOPLE = _BASE + """
SELECT nconst, CAST(dense_rank() OVER (ORDER BY nconst) AS INTEGER) AS person_key
FROM (SELECT DISTINCT nconst FROM s_title_principals WHERE nconst IS NOT NULL)"""

# ------------------------------------------------------------------ deliveries

_EXPECTED = (
    "CASE source WHEN 'title.basics' THEN 9 WHEN 'title.ratings' THEN 3 "
    "WHEN 'name.basics' THEN 6 WHEN 'title.principals' THEN 6 WHEN 'title.akas' THEN 8 END"
)
_HEADER = "CASE source " + " ".join(
    f"WHEN '{t.replace('_', '.')}' THEN '" + "\t".join(cols) + "'"
    for t, cols in SOURCE_COLUMNS.items()
) + " END"

_LINES = """
files AS (
  SELECT *, regexp_extract(path, '[^/]*$') AS fname FROM delivery_lines),
tsv AS (
  SELECT path, received_at, line_no, line,
         regexp_replace(fname, '\\.tsv$', '') AS source,
         CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS text
  FROM files WHERE suffix(fname, '.tsv')),
data AS (SELECT * FROM tsv WHERE line_no > 1 AND text <> '')"""

SOURCE_MANIFEST = """
SELECT path, regexp_extract(path, '[^/]*$') AS file_name, min(received_at) AS received_at,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes
FROM delivery_lines WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), '.*\\.tsv')
GROUP BY path"""

PARSE_DELIVERY_LINES = "WITH " + _LINES.strip() + """
SELECT path, line_no, source,
       list_transform(string_split(text, chr(9)), lambda f: CASE WHEN f IN ('', '\\N') THEN NULL ELSE f END) AS fields,
       CAST(len(string_split(text, chr(9))) AS INTEGER) AS n_fields,
       CAST(""" + _EXPECTED + """ AS INTEGER) AS expected
FROM data"""

_VALIDATE = """
validated AS (
  SELECT path, source,
    coalesce(max(CASE WHEN line_no = 1 THEN regexp_replace(text, '^' || chr(65279), '') END)
             = max(""" + _HEADER + """), false) AS header_ok,
    CAST(count(*) FILTER (WHERE line_no > 1 AND text <> '') AS BIGINT) AS data_lines,
    CAST(count(*) FILTER (WHERE line_no > 1 AND text <> ''
         AND len(string_split(text, chr(9))) <> """ + _EXPECTED + """) AS BIGINT) AS bad_lines,
    CAST(count(*) FILTER (WHERE line_no > 1 AND text = '') AS BIGINT) AS empty_lines
  FROM tsv GROUP BY path, source)"""

VALIDATE_DELIVERIES = "WITH " + _LINES.strip() + "," + _VALIDATE + """
SELECT path, source, header_ok, data_lines, bad_lines, empty_lines,
       CASE WHEN header_ok THEN 'accepted' ELSE 'rejected' END AS status
FROM validated"""

QUARANTINE_BAD_LINES = "WITH " + _LINES.strip() + "," + _VALIDATE + """,
marked AS (
  SELECT d.path, d.line_no, d.line,
    list_filter([
      CASE WHEN NOT v.header_ok THEN 'bad_header' END,
      CASE WHEN len(string_split(d.text, chr(9))) <> """ + _EXPECTED.replace("source", "d.source") + """
           THEN 'field_count' END,
      CASE WHEN len(list_filter(string_split(d.text, chr(9)),
                lambda f: starts_with(f, '"') AND length(f) - length(replace(f, '"', '')) = 1)) > 0
           THEN 'open_quote' END], lambda x: x IS NOT NULL) AS reasons
  FROM data d JOIN validated v USING (path))
SELECT * FROM marked WHERE len(reasons) > 0"""

LATE_DELIVERY_REPORT = """
WITH f AS (
  SELECT path, min(received_at) AS received_at,
         TRY_CAST(split_part(path, '/', 2) AS DATE) AS path_date
  FROM delivery_lines GROUP BY path)
SELECT path, path_date, received_at,
       CAST(date_diff('day', path_date, CAST(timezone('UTC', received_at) AS DATE)) AS INTEGER) AS days_late
FROM f
WHERE date_diff('day', path_date, CAST(timezone('UTC', received_at) AS DATE)) >= 1"""

TITLE_CREDIT_GAPS = _BASE + """,
per AS (SELECT tconst, ordering, count(*) AS n FROM s_title_principals GROUP BY tconst, ordering)
SELECT tconst, CAST(sum(n) AS BIGINT) AS credits,
       CAST(count(ordering) AS BIGINT) AS positions,
       max(ordering) AS max_position,
       CAST(greatest(coalesce(max(ordering), 0), 0)
            - count(*) FILTER (WHERE ordering >= 1) AS BIGINT) AS missing_positions,
       CAST(count(*) FILTER (WHERE ordering IS NOT NULL AND n >= 2) AS BIGINT) AS repeated_positions,
       CAST(coalesce(sum(n) FILTER (WHERE ordering IS NULL), 0) AS BIGINT) AS null_positions
FROM per GROUP BY tconst"""
