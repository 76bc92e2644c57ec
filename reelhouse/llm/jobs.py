"""Jobs on the corpus tables, each ``job(spark, source_root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import (
    decontamination, licenses, mixing, neighbours, ppm, quality, repeats, simhash, suffixes, tokens, url_lists,
    vector_codes,
)

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file() -> str:
    """The tokenizer of the token files, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def judge_quality(spark: SparkSession, source_root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_report(_table(spark, source_root, "documents"))


def mix_sources(spark: SparkSession, source_root: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from every document."""
    return mixing.mix_report(_table(spark, source_root, "documents"))


def find_contaminated(spark: SparkSession, source_root: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and the similarity."""
    return decontamination.contaminated(
        _table(spark, source_root, "documents"), _table(spark, source_root, "benchmark"))


def scan_licenses(spark: SparkSession, source_root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.license_report(_table(spark, source_root, "documents"))


def find_near_duplicates(spark: SparkSession, source_root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.duplicate_report(_table(spark, source_root, "documents"))


def write_token_files(spark: SparkSession, source_root: str) -> DataFrame:
    """Encode all documents to token files and report each document's place in them."""
    return tokens.token_report(_table(spark, source_root, "documents"), tokenizer_file())


def remove_repeated_passages(spark: SparkSession, source_root: str) -> DataFrame:
    """Words that are left of every document without passages that stand earlier."""
    return repeats.deduplicated(_table(spark, source_root, "documents"))


def score_documents(spark: SparkSession, source_root: str) -> DataFrame:
    """Probability of every document under a byte-context model learned from six sevenths of them."""
    return ppm.scored(_table(spark, source_root, "documents"))


def remove_repeated_bytes(spark: SparkSession, source_root: str) -> DataFrame:
    """Bytes that are left of every document without long strings that stand more than once."""
    return suffixes.without_repeats(_table(spark, source_root, "documents"))


def filter_urls(spark: SparkSession, source_root: str) -> DataFrame:
    """Every page capture with the block lists that its address was on when it was fetched."""
    return url_lists.judged_captures(
        _table(spark, source_root, "page_captures"), _table(spark, source_root, "url_list_changes"))


def compress_vectors(spark: SparkSession, source_root: str) -> DataFrame:
    """Sixteen-byte code of every vector, with the error that the codes make."""
    return vector_codes.compressed(_table(spark, source_root, "embeddings"))


QUERY_STEP = 50


def find_neighbours(spark: SparkSession, source_root: str) -> DataFrame:
    """The nearest vectors to every vector whose id is divisible by 50."""
    vectors = _table(spark, source_root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
