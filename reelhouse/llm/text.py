"""Words of a text as Spark expressions, shared by the operators on documents."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"


def once(value: Column) -> Column:
    """``value``, computed once per row.

    Spark may copy a column's expression into filters and lambdas that use it,
    and then split a text again for each of its words.  It never copies an
    expression that depends on the row's number.
    """
    return F.when(F.monotonically_increasing_id() >= 0, value)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space; empty for NULL."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.array_remove(F.split(trimmed, r"[ \t-\r]+"), "")


def letter_words(text: Column) -> Column:
    """Lower-cased runs of letters, digits and non-ASCII characters; empty for NULL."""
    lowered = ascii_lower(F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def shingle_hashes(tokens: Column, size: int) -> Column:
    """64-bit hashes of ``size`` consecutive tokens at every start; one of all if there are fewer.

    ``tokens`` must be a stored column, as each element looks at its successors.
    """
    hashes = F.transform(
        tokens,
        lambda token, i: F.xxhash64(token, *[F.get(tokens, i + j) for j in range(1, size)]),
    )
    starts = F.greatest(F.size(tokens) - (size - 1), F.least(F.size(tokens), F.lit(1)))
    return F.slice(hashes, 1, starts)
