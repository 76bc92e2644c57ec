"""Parsing rules for the delivered text, as JVM-side column expressions.

All of them stay inside whole-stage codegen: no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The delivered files mark a missing value with these two characters.
MISSING_MARKER = "\\N"

# An integer is an optional sign followed by ASCII digits (after trimming spaces).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal is an optional sign, ASCII digits, and optionally a dot and more digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: str | Column) -> Column:
    """NULL for a cell that is exactly the missing marker or empty; else the cell unchanged."""
    c = _col(c)
    return F.when(~c.isin("", MISSING_MARKER), c)


def _checked_cast(c: Column, pattern: str, to: str) -> Column:
    trimmed = F.trim(c)
    # try_cast returns NULL when the digits overflow the target type.
    return F.when(trimmed.rlike(pattern), trimmed.try_cast(to))


def strict_int(c: str | Column) -> Column:
    """32-bit integer when the trimmed text is a sign and digits in range, else NULL.

    Spark's own cast would also accept ``2010.0`` or ``1e3``; the pattern guard
    rejects them so that only plain integers convert.
    """
    return _checked_cast(_col(c), INTEGER_PATTERN, "int")


def strict_float(c: str | Column) -> Column:
    """32-bit float when the trimmed text is a plain decimal number, else NULL."""
    return _checked_cast(_col(c), DECIMAL_PATTERN, "float")


def _or_fail(c: Column, converted: Column, name: str, what: str) -> Column:
    message = F.concat(F.lit(f"cannot convert {name} to {what}: '"), c, F.lit("'"))
    return F.when(c.isNull(), F.lit(None).cast(what)).when(
        converted.isNotNull(), converted
    ).otherwise(F.raise_error(message).cast(what))


def strict_int_or_fail(c: str | Column, name: str = "value") -> Column:
    """Like :func:`strict_int`, but a present value that does not convert fails the job.

    The failure does not depend on the session's ANSI setting.
    """
    c = _col(c)
    return _or_fail(c, strict_int(c), name, "int")


def strict_float_or_fail(c: str | Column, name: str = "value") -> Column:
    """Like :func:`strict_float`, but a present value that does not convert fails the job."""
    c = _col(c)
    return _or_fail(c, strict_float(c), name, "float")


def split_list(c: str | Column, sep: str = ",") -> Column:
    """Split text at every separator, keeping order, repeats, spaces and empty tokens.

    NULL stays NULL.  ``F.split`` takes a regular expression, so the separator
    is escaped; the limit of -1 keeps trailing empty tokens.
    """
    return F.split(_col(c), re.escape(sep), -1)


def nulls_last_key(c: str | Column) -> Column:
    """A sortable struct that orders like ``c`` ascending, with NULL after every value.

    Used inside ``min``/``max`` aggregates, which compare structs field by field.
    """
    c = _col(c)
    return F.struct(c.isNull().alias("n"), c.alias("v"))
