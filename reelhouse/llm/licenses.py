"""License scan: text blocks that contain the words of a license notice.

The notices below are matched as sets of words by an exact similarity join.
Words are ordered by how often the whole corpus uses them.  A block that holds
the share ``CONTAINMENT`` of a notice's words holds one of its few rarest words
(prefix filter), is long enough (length filter), and has enough notice words
from its first common one on (positional filter); only such blocks are compared
in full.  Blocks are windows of twice the notice's length that start at every
multiple of the length, so a notice broken over several lines lies inside one.

Fixed phrases that name a license are also counted wherever their words stand
in a row.  Words are lower-cased runs of letters and digits.  A NULL or empty
text has no words and no labels.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.text import letter_words, once

CONTAINMENT = 0.8

PHRASES = (
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
)

# Label, words that only this license uses, notice.  Short notices share most of their words,
# so a block must also have all words that name the license.
NOTICES = (
    ("apache", "apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "gnu general public", "This work is licensed under the GNU General Public License, version 3"),
    ("mit", "mit", "Released under the MIT License"),
    ("creative-commons", "cc by", "Licensed under CC BY 4.0"),
    ("mit", "", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                "software and associated documentation files"),
    ("bsd", "", "Redistribution and use in source and binary forms, with or without modification, are "
                "permitted provided that the following conditions are met"),
    ("mpl", "mozilla", "This Source Code Form is subject to the terms of the Mozilla Public License"),
)


def _words(notice: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", notice.lower())


def _set_of_words(notice: str) -> list[str]:
    return sorted(set(_words(notice)))


def word_counts(tokens: DataFrame, notices: tuple[tuple[str, str, str], ...]) -> dict[str, int]:
    """How often the corpus uses each word of the notices: one entry per such word."""
    used = sorted({w for *_, notice in notices for w in _set_of_words(notice)})
    counted = tokens.select(F.explode(F.filter("w", lambda x: x.isin(*used))).alias("word"))
    return dict.fromkeys(used, 0) | {
        r["word"]: r["count"] for r in counted.groupBy("word").count().collect()}


def _containment(notice: list[str], names: list[str], rank: dict[str, int], span: int) -> Column:
    """Largest share of the notice's words in a block of column ``w``, 0 below CONTAINMENT."""
    ordered = sorted(notice, key=lambda word: (rank[word], word))
    least = math.ceil(CONTAINMENT * len(ordered) - 1e-9)
    missing = len(ordered) - least
    # The first common word is among the first missing + 1, the second among the first missing + 2.
    first, second = ordered[: missing + 1], ordered[: missing + 2]
    places = F.filter(F.transform("w", lambda x, i: F.when(x.isin(*first), i)), lambda i: i.isNotNull())
    starts = F.array_distinct(F.flatten(F.transform(places, lambda i: F.array(
        F.floor(i / span) * span, F.greatest(F.floor(i / span) - 1, F.lit(0)) * span))))

    def share(start: Column) -> Column:
        block = F.slice(F.col("w"), start.cast("int") + 1, 2 * span)
        fits = (F.size(block) >= least) & (
            F.size(F.array_intersect(_literals(second), block)) >= min(2, least))
        if names:
            fits &= F.size(F.array_intersect(_literals(names), block)) == len(names)
        return F.when(fits, F.size(F.array_intersect(_literals(ordered), block)) / F.lit(float(len(ordered))))

    shares = F.filter(F.transform(starts, share), lambda x: x >= CONTAINMENT - 1e-9)
    return F.when(F.arrays_overlap("w", _literals(first)), F.coalesce(F.array_max(shares), F.lit(0.0))
                  ).otherwise(F.lit(0.0))


def _literals(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def _phrase_at(phrase: str, i: Column) -> Column:
    """Whether the phrase's words stand in column ``w`` from place ``i`` on."""
    return reduce(Column.__and__, [
        F.coalesce(F.get("w", i + j) == word, F.lit(False)) for j, word in enumerate(phrase.split())])


def scan(docs: DataFrame, notices: tuple[tuple[str, str, str], ...] = NOTICES,
         phrases: tuple[tuple[str, str], ...] = PHRASES) -> DataFrame:
    """``row`` (the input row), its words' number, phrase places and license labels.

    ``places`` lists ``(start, label)`` of every phrase; ``found`` lists
    ``(share, label)`` of every notice that some block contains.  Each row is
    scanned by itself, so repeated rows get equal results.
    """
    tokens = docs.select(F.struct("*").alias("row"), once(letter_words(F.col("text"))).alias("w"))
    rank = word_counts(tokens, notices)
    last_words = sorted({phrase.split()[-1] for phrase, _ in phrases})
    start = F.transform("w", lambda x, i: reduce(
        lambda other, p: F.when(_phrase_at(p[0], i), F.struct(i.cast("long").alias("start"), F.lit(p[1]).alias("label"))
                                ).otherwise(other),
        phrases, F.lit(None).cast("struct<start:bigint,label:string>")))
    places = F.when(F.arrays_overlap("w", _literals(last_words)), F.filter(start, lambda x: x.isNotNull()))
    found = F.array(*[
        F.struct(_containment(_set_of_words(notice), _set_of_words(names), rank, len(_words(notice))).alias("share"),
                 F.lit(label).alias("label"))
        for label, names, notice in notices])
    return tokens.select(
        "row", F.size("w").cast("long").alias("n_words"),
        F.coalesce(places, F.array().cast("array<struct<start:bigint,label:string>>")).alias("places"),
        F.filter(found, lambda x: x["share"] > 0).alias("found"),
    )


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: phrase places, labels and a score from 0 (no license) to 1.

    The score is 1 where a phrase names a license, else the best notice's share.
    """
    named = F.array_sort(F.array_distinct(F.col("places.label")))
    every = F.array_sort(F.array_union("places.label", "found.label"))
    return scan(docs).select(
        "row.doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"), F.array_max("places.start").alias("last_word"),
        F.array_join(named, ",").alias("base_labels"), F.array_join(every, ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("found.share"), F.lit(0.0)))
        .alias("score"),
    )
