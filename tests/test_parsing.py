"""Parsing rules: missing markers, strict numbers and list splitting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.parsing import (
    missing_to_null,
    split_list,
    strict_float,
    strict_int,
    strict_int_or_fail,
)
from reelhouse.operators.cleaning import cast_int, conform_schema, null_sentinels
from reelhouse.schemas import SERVING_SPECS


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_marker_and_empty_become_null(spark):
    got = _one(spark, ["\\N", "", "a\\Nb", " ", None, "x"], missing_to_null)
    assert got == [None, None, "a\\Nb", " ", None, "x"]


def test_strict_int_accepts_only_plain_integers(spark):
    values = [" 1999", "+5", "-1", "007", "2010.0", "19xx", "20O5", "3000000000", "1e3", "", None]
    assert _one(spark, values, strict_int) == [1999, 5, -1, 7, None, None, None, None, None, None, None]


def test_strict_float_accepts_plain_decimals(spark):
    values = ["7.5", " 6.1", "10", "7,5", "NaN", "1e3", "11.2", "-4.0"]
    got = _one(spark, values, strict_float)
    assert got[:3] == pytest.approx([7.5, 6.1, 10.0])
    assert got[3:6] == [None, None, None]
    assert got[6:] == pytest.approx([11.2, -4.0])


def test_split_keeps_order_repeats_spaces_and_empty_tokens(spark):
    got = _one(spark, ["Drama,Comedy", "Action,", ",a, b,a", None], split_list)
    assert got == [["Drama", "Comedy"], ["Action", ""], ["", "a", " b", "a"], None]


def test_strict_cast_fails_on_bad_value_whatever_ansi(spark):
    df = spark.createDataFrame([("1",), ("abc",)], "v string")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("false", "true"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            with pytest.raises(Exception, match="cannot convert"):
                df.select(strict_int_or_fail(F.col("v"), "v")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_cast_int_null_mode(spark):
    df = spark.createDataFrame([("1", "x"), ("1.5", "y"), (None, "z")], "a string, b string")
    assert [r.a for r in cast_int(df, ["a"], on_error="null").collect()] == [1, None, None]


def test_null_sentinels_only_whole_cells(spark):
    df = spark.createDataFrame([("\\N", "a\\Nb", 1)], "a string, b string, c int")
    row = null_sentinels(df).collect()[0]
    assert (row.a, row.b, row.c) == (None, "a\\Nb", 1)


def test_conform_schema_rejects_missing_column(spark):
    df = spark.createDataFrame([("tt1",)], "tconst string")
    with pytest.raises(ValueError, match="missing"):
        conform_schema(df, SERVING_SPECS["dim_titles"].schema)


def test_a_line_break_is_no_part_of_a_number_or_id(spark):
    df = spark.createDataFrame([("12\r",), ("12\n",), ("12",)], "x string")
    got = df.select(strict_int(F.col("x")).alias("i"), strict_float(F.col("x")).alias("d")).collect()
    assert [(r.i, r.d) for r in got] == [(None, None), (None, None), (12, 12.0)]
