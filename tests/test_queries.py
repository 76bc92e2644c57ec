"""Every job against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from reelhouse import jobs
from reelhouse.plans import reference_sql as ref
from tests.comparison import diff, duck_connection

CASES = {
    "bronze_load": (jobs.bronze_load, ref.BRONZE_LOAD),
    "silver_title_basics": (jobs.silver_title_basics, ref.SILVER_TITLE_BASICS),
    "silver_title_ratings": (jobs.silver_title_ratings, ref.SILVER_TITLE_RATINGS),
    "silver_name_basics": (jobs.silver_name_basics, ref.SILVER_NAME_BASICS),
    "silver_title_principals": (jobs.silver_title_principals, ref.SILVER_TITLE_PRINCIPALS),
    "silver_title_akas": (jobs.silver_title_akas, ref.SILVER_TITLE_AKAS),
    "silver_load": (jobs.silver_load, ref.SILVER_LOAD),
    "cast_failure_report": (jobs.cast_failure_report, ref.CAST_FAILURE_REPORT),
    "gold_dim_titles": (jobs.gold_dim_titles, ref.GOLD_DIM_TITLES),
    "gold_dim_genres": (jobs.gold_dim_genres, ref.GOLD_DIM_GENRES),
    "gold_dim_peoples": (jobs.gold_dim_peoples, ref.GOLD_DIM_PEOPLES),
    "gold_dim_professions": (jobs.gold_dim_professions, ref.GOLD_DIM_PROFESSIONS),
    "gold_fact_people_related": (jobs.gold_fact_people_related, ref.GOLD_FACT_PEOPLE_RELATED),
    "gold_fact_title_related": (jobs.gold_fact_title_related, ref.GOLD_FACT_TITLE_RELATED),
    "gold_fact_final": (jobs.gold_fact_final, ref.GOLD_FACT_FINAL),
    "gold_title_akas": (jobs.gold_title_akas, ref.GOLD_TITLE_AKAS),
    "gold_title_principals": (jobs.gold_title_principals, ref.GOLD_TITLE_PRINCIPALS),
    "gold_load": (jobs.gold_load, ref.GOLD_LOAD),
    "fact_final_partition_roundtrip": (jobs.fact_final_partition_roundtrip, ref.FACT_FINAL_PARTITION_ROUNDTRIP),
    "serve_dim_genres": (jobs.serve_dim_genres, ref.SERVE_DIM_GENRES),
    "serve_dim_peoples": (jobs.serve_dim_peoples, ref.SERVE_DIM_PEOPLES),
    "serve_dim_professions": (jobs.serve_dim_professions, ref.SERVE_DIM_PROFESSIONS),
    "serve_dim_titles": (jobs.serve_dim_titles, ref.SERVE_DIM_TITLES),
    "serve_fact_final": (jobs.serve_fact_final, ref.SERVE_FACT_FINAL),
    "serve_fact_people_related": (jobs.serve_fact_people_related, ref.SERVE_FACT_PEOPLE_RELATED),
    "serve_fact_title_related": (jobs.serve_fact_title_related, ref.SERVE_FACT_TITLE_RELATED),
    "serving_load": (jobs.serving_load, ref.SERVING_LOAD),
    "refresh_layers": (jobs.refresh_layers, ref.REFRESH_LAYERS),
    "conform_serving_schema": (jobs.conform_serving_schema, ref.CONFORM_SERVING_SCHEMA),
    "filter_scan_fact": (jobs.filter_scan_fact, ref.FILTER_SCAN_FACT),
    "rating_summary_by_genre": (jobs.rating_summary_by_genre, ref.RATING_SUMMARY_BY_GENRE),
    "rating_summary_by_profession": (jobs.rating_summary_by_profession, ref.RATING_SUMMARY_BY_PROFESSION),
    "rating_summary_by_type_year": (jobs.rating_summary_by_type_year, ref.RATING_SUMMARY_BY_TYPE_YEAR),
    "rated_titles": (jobs.rated_titles, ref.RATED_TITLES),
    "title_credits": (jobs.title_credits, ref.TITLE_CREDITS),
    "top_k_titles": (jobs.top_k_titles, ref.TOP_K_TITLES),
    "top_k_titles_per_genre": (jobs.top_k_titles_per_genre, ref.TOP_K_TITLES_PER_GENRE),
    "top_people_by_credits": (jobs.top_people_by_credits, ref.TOP_PEOPLE_BY_CREDITS),
    "fact_final_fanout": (jobs.fact_final_fanout, ref.FACT_FINAL_FANOUT),
    "genre_decade_trend": (jobs.genre_decade_trend, ref.GENRE_DECADE_TREND),
    "people_career_span": (jobs.people_career_span, ref.PEOPLE_CAREER_SPAN),
    "co_credit_pairs": (jobs.co_credit_pairs, ref.CO_CREDIT_PAIRS),
    "akas_region_summary": (jobs.akas_region_summary, ref.AKAS_REGION_SUMMARY),
    "category_mix_by_type": (jobs.category_mix_by_type, ref.CATEGORY_MIX_BY_TYPE),
    "derive_title_columns": (jobs.derive_title_columns, ref.DERIVE_TITLE_COLUMNS),
    "runtime_stats_by_type": (jobs.runtime_stats_by_type, ref.RUNTIME_STATS_BY_TYPE),
    "titles_without_ratings": (jobs.titles_without_ratings, ref.TITLES_WITHOUT_RATINGS),
    "people_without_credits": (jobs.people_without_credits, ref.PEOPLE_WITHOUT_CREDITS),
    "known_for_resolution": (jobs.known_for_resolution, ref.KNOWN_FOR_RESOLUTION),
    "dedup_titles": (jobs.dedup_titles, ref.DEDUP_TITLES),
    "dedup_people": (jobs.dedup_people, ref.DEDUP_PEOPLE),
    "dedup_principals": (jobs.dedup_principals, ref.DEDUP_PRINCIPALS),
    "dedup_ratings": (jobs.dedup_ratings, ref.DEDUP_RATINGS),
    "split_invalid_titles": (jobs.split_invalid_titles, ref.SPLIT_INVALID_TITLES),
    "split_invalid_ratings": (jobs.split_invalid_ratings, ref.SPLIT_INVALID_RATINGS),
    "dangling_references": (jobs.dangling_references, ref.DANGLING_REFERENCES),
    "list_token_audit": (jobs.list_token_audit, ref.LIST_TOKEN_AUDIT),
    "duplicate_report": (jobs.duplicate_report, ref.DUPLICATE_REPORT),
    "explode_genres_outer": (jobs.explode_genres_outer, ref.EXPLODE_GENRES_OUTER),
    "surrogate_keys_people": (jobs.surrogate_keys_people, ref.SURROGATE_KEYS_PEOPLE),
    "source_manifest": (jobs.source_manifest, ref.SOURCE_MANIFEST),
    "parse_delivery_lines": (jobs.parse_delivery_lines, ref.PARSE_DELIVERY_LINES),
    "validate_deliveries": (jobs.validate_deliveries, ref.VALIDATE_DELIVERIES),
    "quarantine_bad_lines": (jobs.quarantine_bad_lines, ref.QUARANTINE_BAD_LINES),
    "late_delivery_report": (jobs.late_delivery_report, ref.LATE_DELIVERY_REPORT),
    "title_credit_gaps": (jobs.title_credit_gaps, ref.TITLE_CREDIT_GAPS),
}

# Folders checked: the smallest scale, and a copy with nulls and repeats when present.
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    problem = diff(job(spark, root), duck_connection(root), sql)
    assert problem is None, problem
