"""Rule-based quality filter: measures of a text held against a table of thresholds.

The table is compiled into one Spark projection, so judging a corpus is a
single scan without a shuffle.  A NULL or empty text has all counts 0 and is
rejected as too short.  Every row is judged by itself: repeated rows get equal
verdicts, and other columns of the input, whatever their names, are untouched.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.text import once, words

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "be", "this", "was",
    "le", "la", "les", "de", "des", "et", "un", "une", "du", "que", "dans",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "ein", "nicht",
    "el", "los", "las", "en", "y", "se", "del", "por", "con", "para",
)


class Rule(NamedTuple):
    """A text passes when ``numerator / denominator`` lies within [low, high]."""

    name: str
    numerator: str
    denominator: str | None = None
    low: float | None = None
    high: float | None = None


BASE_RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repeated_phrases", "n_repeat_words", "n_words", high=0.5),
)

RULES = BASE_RULES + (
    Rule("word_length", "word_chars", "n_words", low=2, high=15),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.3),
    Rule("stop_words", "n_stop_words", low=2),
)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (the input row as a struct) and the counts that the rules use.

    ``n_repeat_words`` counts words inside three-word windows that stand twice
    or more in the text; windows are compared by 64-bit hash.  ``n_dup_lines``
    counts lines with a word that equal an earlier line.
    """
    source = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        F.struct("*").alias("row"),
        once(words(F.col(text))).alias("w"),
        F.filter(F.split(source, "\n"), lambda x: x.rlike(r"[^ \t-\r]")).alias("lines"),
        (F.length(source) - F.length(F.regexp_replace(source, f"[{SYMBOLS}]", "")))
        .cast("long").alias("n_symbols"),
    )
    windows = split.withColumn(
        "s",
        once(F.sort_array(F.slice(
            F.transform("w", lambda x, i: F.struct(
                F.xxhash64(x, F.get("w", i + 1), F.get("w", i + 2)).alias("h"), i.alias("i"))),
            1, F.greatest(F.size("w") - 2, F.lit(0)),
        ))),
    )
    repeated = F.filter("s", lambda x, i: F.coalesce(
        (F.get("s", i - 1)["h"] == x["h"]) | (F.get("s", i + 1)["h"] == x["h"]),
        F.get("s", i - 1)["h"] == x["h"],
        F.get("s", i + 1)["h"] == x["h"],
        F.lit(False),
    ))
    covered = F.array_distinct(F.flatten(
        F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    return windows.select(
        "row",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"),
        F.size(F.filter("w", lambda x: F.lower(x).isin(*STOP_WORDS)))
        .cast("long").alias("n_stop_words"),
    )


def broken(rule: Rule) -> Column:
    """Whether a measured row breaks ``rule``; a ratio is compared without dividing."""
    value = F.col(rule.numerator)
    unit = F.col(rule.denominator) if rule.denominator else F.lit(1)
    outside = F.lit(False)
    if rule.low is not None:
        outside = outside | (value < unit * F.lit(rule.low))
    if rule.high is not None:
        outside = outside | (value > unit * F.lit(rule.high))
    return outside


def judged(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The measured rows with ``broken_rules``, the names of the rules that each breaks."""
    names = F.array_compact(F.array(*[F.when(broken(r), F.lit(r.name)) for r in rules]))
    return measured(docs, text).withColumn("broken_rules", names)


def good_documents(
    docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """The input rows that break no rule, with their columns unchanged."""
    return judged(docs, text, rules).where(F.size("broken_rules") == 0).select("row.*")


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, whether a base rule rejects it, and the verdict."""
    base = [r.name for r in BASE_RULES]
    return judged(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.arrays_overlap("broken_rules", F.array(*map(F.lit, base))).alias("base_failed"),
        (F.size("broken_rules") == 0).alias("kept"),
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )
