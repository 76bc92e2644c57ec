"""Column expressions shared by every layer (parsing, splitting, ordering)."""

from reelhouse.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    missing_to_null,
    nulls_last_key,
    split_list,
    strict_float,
    strict_int,
    strict_int_or_fail,
    strict_float_or_fail,
)

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "missing_to_null",
    "nulls_last_key",
    "split_list",
    "strict_float",
    "strict_float_or_fail",
    "strict_int",
    "strict_int_or_fail",
]
