"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, source_root)`` and gets the rows that the stage
before it kept; all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm import decontamination, mixing, quality, simhash, tokens
from reelhouse.llm.jobs import tokenizer_file
from reelhouse.session import stage_folder


def keep_good(spark: SparkSession, docs: DataFrame, source_root: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality.good_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{source_root}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, source_root: str) -> DataFrame:
    """Mix the sources to their target weights; a document taken twice stands twice."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, source_root: str) -> DataFrame:
    """Write the token files and return each document's place in them."""
    return tokens.token_report(docs, tokenizer_file())


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("source_mix", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, source_root: str) -> DataFrame:
    """Apply all stages to ``documents``, each one's rows stored as Parquet for the next."""
    docs = spark.read.parquet(f"{source_root}/documents.parquet")
    for _, stage in STAGES:
        path = stage_folder(spark)
        stage(spark, docs, source_root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
