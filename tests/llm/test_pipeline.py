"""The corpus pipeline from documents to token files, stage by stage and on odd tables."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelhouse.llm import jobs

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _prose(seed, n):
    """Invented prose of n words, which no quality rule rejects."""
    rnd = random.Random(seed)
    words = ["the", "of", "and", "to", "that", "with", "have", "be"]
    words += ["".join(rnd.choices("abcdefghij", k=rnd.randint(3, 8))) for _ in range(n)]
    return "\n".join(" ".join(rnd.choices(words, k=12)) + "." for _ in range(n // 12))


ITEM = " ".join(_prose(99, 48).split()[:30])
CLEAN = {i: _prose(i, 240) for i in range(1, 13)}
ROWS = [(i, text, "en", f"s{i % 3}", len(text)) for i, text in CLEAN.items()] + [
    (20, CLEAN[1], "en", "s1", 0),                                  # an exact copy
    (21, CLEAN[2] + " end", "en", "s1", 0),                         # a near copy
    (22, _prose(22, 240) + "\n" + ITEM, "en", "s1", 0),             # holds a benchmark passage
    (23, "buy now " * 100, "en", "s2", 0), (24, "", "en", "s2", 0), (25, None, None, None, None),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(ROWS, SCHEMA).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def _ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def test_each_stage_removes_what_it_is_for(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    good = corpus_pipeline.keep_good(spark, docs, root)
    assert _ids(good) == [*CLEAN, 20, 21, 22]
    distinct = corpus_pipeline.keep_one_of_each(spark, good, root)
    assert _ids(distinct) == [*CLEAN, 22]
    clean = corpus_pipeline.drop_contaminated(spark, distinct, root)
    assert _ids(clean) == [*CLEAN]
    assert {d.schema.simpleString() for d in (good, distinct, clean)} == {docs.schema.simpleString()}
    assert {r.doc_id: r.text for r in clean.collect()} == CLEAN
    mixed = Counter(_ids(corpus_pipeline.mix(spark, clean, root)))
    assert mixed.keys() <= CLEAN.keys() and max(mixed.values()) <= 2


def test_the_whole_run_encodes_what_the_stages_keep(spark, root):
    found = corpus_pipeline.run(spark, root).orderBy("start").collect()
    assert {r.doc_id for r in found} <= CLEAN.keys() and len(found) > len(CLEAN)
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]


def _odd_tables(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    long_text = "\n".join(_prose(i, 2400) for i in range(60))
    return {
        "empty": docs.where("false"),
        "only missing values": docs.where("doc_id = 25").withColumn("doc_id", F.lit(None).cast("bigint")),
        # The added names are those that the operators use for columns of their own.
        "repeated rows, a very long text and clashing columns": docs.unionByName(docs).unionByName(
            spark.createDataFrame([(30, long_text, "en", "s1", 0)], SCHEMA)
        ).select("*", *[F.lit(1).alias(c) for c in (
            "id", "key", "row", "words", "w", "fp", "size", "finish", "chunk", "kept", "item_id", "start", "part")]),
    }


@pytest.mark.parametrize("case", [
    "empty", "only missing values", "repeated rows, a very long text and clashing columns"])
def test_odd_tables_pass_through_every_stage_and_operator(spark, root, tmp_path, case):
    docs = _odd_tables(spark)[case]
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, root)
        assert name == "token_files" or result.columns == docs.columns
        result.write.format("noop").mode("overwrite").save()
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    distinct_ids = docs.select("doc_id").distinct().count()
    for job in (jobs.judge_quality, jobs.scan_licenses, jobs.find_near_duplicates, jobs.write_token_files,
                jobs.mix_sources, jobs.remove_repeated_passages, jobs.score_documents, jobs.remove_repeated_bytes):
        assert len(set(_ids_or_none(job(spark, str(tmp_path))))) == distinct_ids, job.__name__


def _ids_or_none(df):
    return [r["doc_id"] for r in df.select("doc_id").collect()]
