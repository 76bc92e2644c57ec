"""Delivered files: discovery, parsing rules, quarantine law and the text readers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reelhouse.plans.bronze import bronze_load_files
from reelhouse.schemas import SOURCE_COLUMNS, source_file_name
from reelhouse.sources import deliveries
from reelhouse.sources.catalog import Lake, read_layer_table
from reelhouse.sources.delimited import read_table_file
from reelhouse.sources.film import read_deliveries

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)

# Made-up delivered lines: a good file, one with a swapped header, and a marker file.
LINES = [
    ("landing/2025-03-01/batch-1/title.ratings.tsv", T0, 1, "tconst\taverageRating\tnumVotes"),
    ("landing/2025-03-01/batch-1/title.ratings.tsv", T0, 2, "tt0000001\t7.5\t10\r"),
    ("landing/2025-03-01/batch-1/title.ratings.tsv", T0, 3, "tt0000002\t\\N"),
    ("landing/2025-03-01/batch-1/title.ratings.tsv", T0, 4, ""),
    ("landing/2025-03-01/batch-1/title.ratings.tsv", T0, 5, '"tt0000003\t6.1\t5'),
    ("landing/2025-02-20/batch-2/title.ratings.tsv", T0, 1, "﻿tconst\tnumVotes\taverageRating"),
    ("landing/2025-02-20/batch-2/title.ratings.tsv", T0, 2, "tt0000004\t5\t6.0"),
    ("landing/2025-03-01/batch-1/_SUCCESS", T0, 1, ""),
]


@pytest.fixture(scope="module")
def delivered(spark):
    return spark.createDataFrame(LINES, "path string, received_at timestamp, line_no long, line string")


def test_manifest_counts_lines_and_bytes(delivered):
    rows = {r.path: r for r in deliveries.source_manifest(delivered).collect()}
    assert set(rows) == {LINES[0][0], LINES[5][0]}
    good = rows[LINES[0][0]]
    assert good.lines == 5
    assert good.bytes == sum(len(l[3].encode()) + 1 for l in LINES[:5])


def test_manifest_fails_without_source_files(delivered):
    with pytest.raises(FileNotFoundError):
        deliveries.source_manifest(delivered, "*.csv")


def test_parse_validate_and_quarantine(delivered):
    parsed = {r.line_no: r for r in deliveries.parse_delivery_lines(delivered).where(
        F.col("path") == LINES[0][0]).collect()}
    assert sorted(parsed) == [2, 3, 5]
    assert parsed[2].fields == ["tt0000001", "7.5", "10"] and parsed[3].fields == ["tt0000002", None]
    files = {r.path: r for r in deliveries.validate_deliveries(delivered).collect()}
    assert files[LINES[0][0]].header_ok and files[LINES[0][0]].bad_lines == 1
    assert files[LINES[0][0]].empty_lines == 1 and files[LINES[0][0]].data_lines == 3
    assert not files[LINES[5][0]].header_ok and files[LINES[5][0]].status == "rejected"
    bad = {(r.path, r.line_no): r.reasons for r in deliveries.quarantine_bad_lines(delivered).collect()}
    assert bad == {
        (LINES[0][0], 3): ["field_count"],
        (LINES[0][0], 5): ["open_quote"],
        (LINES[5][0], 2): ["bad_header"],
    }
    total = deliveries.data_lines(delivered).count()
    loadable = deliveries.line_reasons(delivered).where(F.size("reasons") == 0).count()
    assert loadable + len(bad) == total


def test_late_files(delivered):
    late = {r.path: r.days_late for r in deliveries.late_delivery_report(delivered).collect()}
    assert late == {LINES[5][0]: 9}


def test_quoted_read_swallows_tabs(delivered):
    rows = {r.line_no: r.fields for r in deliveries.read_delimited_quoted(delivered).where(
        F.col("path") == LINES[0][0]).collect()}
    assert rows[5][1:] == [None, None]
    assert rows[2] == ["tt0000001", "7.5", "10"]


def test_quarantine_holds_for_delivered_table(spark, small_dir):
    lines = read_deliveries(spark, small_dir)
    marked = deliveries.line_reasons(lines)
    assert marked.count() == deliveries.data_lines(lines).count()


RATINGS = SOURCE_COLUMNS["title_ratings"]


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_bad_lines_are_the_same_whichever_columns_are_read(spark, scratch):
    # Made-up file: good lines, one with an open quote, and lines with too few, too many and no fields.
    path = _write(os.path.join(scratch, "tsv", "title.ratings.tsv"), (
        "tconst\taverageRating\tnumVotes\r\ntt0000001\t7.5\t\\N\r\ntt0000002\t6.0\n"
        "\"tt0000003\t\t5\ntt0000004\t6.1\t5\t\n\ntconst\taverageRating\tnumVotes\n\t\t\n"))
    read = read_table_file(spark, path, RATINGS)
    good = read.where("bad_line IS NULL").drop("bad_line").collect()
    assert sorted(map(tuple, good), key=str) == sorted(
        [("tt0000001", "7.5", None), ('"tt0000003', None, "5"), RATINGS, (None, None, None)], key=str)
    bad = ["", "tt0000002\t6.0", "tt0000004\t6.1\t5\t"]
    for columns in (["bad_line"], ["tconst", "bad_line"], read.columns):
        assert sorted(r.bad_line for r in read.select(*columns).where("bad_line IS NOT NULL").collect()) == bad


def test_file_manifest(spark, scratch):
    from reelhouse.sources.delimited import source_manifest_files

    folder = os.path.join(scratch, "manifest")
    os.makedirs(os.path.join(folder, "batch-1"), exist_ok=True)
    # Made-up delivery: one source file and a marker file.
    content = "tconst\taverageRating\tnumVotes\ntt0000001\t7.5\t10\n"
    with open(os.path.join(folder, "batch-1", "title.ratings.tsv"), "w", encoding="utf-8") as f:
        f.write(content)
    with open(os.path.join(folder, "batch-1", "_SUCCESS"), "w", encoding="utf-8") as f:
        f.write("")
    rows = source_manifest_files(spark, folder).collect()
    assert [(r.file_name, r.lines, r.bytes) for r in rows] == [("title.ratings.tsv", 2, len(content.encode()))]
    with pytest.raises(FileNotFoundError):
        source_manifest_files(spark, folder, "*.csv")


def test_quoted_lines_match_the_csv_reader_on_written_files(spark, small_dir, scratch):
    """Round trip: each delivered file written out as text and read by Spark's CSV
    reader with quoting on gives the same records as parsing its lines in place."""
    from collections import Counter

    lines = read_deliveries(spark, small_dir)
    parsed = deliveries.read_delimited_quoted(lines)
    files = [r.path for r in lines.select("path").distinct().collect() if r.path.endswith(".tsv")]
    folder = os.path.join(scratch, "roundtrip")
    by_name = {source_file_name(t): t for t in SOURCE_COLUMNS}
    for path in files:
        rows = lines.where(F.col("path") == path).orderBy("line_no").collect()
        local = os.path.join(folder, path.replace("/", "_"))
        os.makedirs(folder, exist_ok=True)
        with open(local, "w", encoding="utf-8", newline="") as f:
            for r in rows:
                f.write(r.line.removesuffix("\r") + "\n")
        table = by_name[path.rsplit("/", 1)[-1]]
        schema = ", ".join(f"`{c}` string" for c in SOURCE_COLUMNS[table])
        read = (
            spark.read.schema(schema).option("sep", "\t").option("quote", '"')
            .option("header", True).option("mode", "PERMISSIVE").csv(local)
            .replace("\\N", None)
        )
        want = Counter(tuple(r) for r in read.collect())
        got = Counter(tuple(r.fields) for r in parsed.where(F.col("path") == path).collect())
        assert got == want, path


def test_every_file_must_start_with_the_header(spark, scratch):
    folder = os.path.join(scratch, "two-files")
    # Made-up files: a good one, and one that has the header only on its second line.
    _write(os.path.join(folder, "a.tsv"), "tconst\taverageRating\tnumVotes\ntt0000001\t7.0\t3\n")
    assert read_table_file(spark, folder, RATINGS).count() == 1
    _write(os.path.join(folder, "b.tsv"), "tconst\tnumVotes\taverageRating\ntconst\taverageRating\tnumVotes\n")
    with pytest.raises(ValueError, match="b.tsv"):
        read_table_file(spark, folder, RATINGS)


def test_bronze_tables_from_files(spark, scratch):
    folder = os.path.join(scratch, "files")
    lake = Lake(os.path.join(scratch, "files-lake"), "files_")
    # Made-up files: the ratings have a short line, the other sources only their header.
    for table, columns in SOURCE_COLUMNS.items():
        rows = "tt1\t5.0\t\\N\ntt1\t5.0\t\\N\ntt2\n" if table == "title_ratings" else ""
        _write(os.path.join(folder, source_file_name(table)), "\t".join(columns) + "\n" + rows)
    report = {r.table_name: tuple(r)[1:] for r in bronze_load_files(spark, folder, lake).collect()}
    assert report == {t: (2, 2, 1) if t == "title_ratings" else (0, 0, 0) for t in SOURCE_COLUMNS}
    assert [tuple(r) for r in read_layer_table(spark, lake, "bronze", "load_rejects").collect()] == [("title_ratings", "tt2")]
    assert read_layer_table(spark, lake, "bronze", "title_ratings").count() == 2
