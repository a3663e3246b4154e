"""Column-level functions: cleaning, parsing, pricing and calendar helpers."""

from lakestrata.functions.cleaning import (
    cast_int_strict,
    clean_numeric,
    decimal_comma,
    line_total,
    normalize_code,
    normalize_key_alnum,
    normalize_upper,
    parse_date_dmy,
    parse_date_iso,
    percent_to_fraction,
    strict,
    strip_unit,
    trim_text,
    try_cast_int,
)
from lakestrata.functions.calendar import ntz_literal, quarter_of, weekday_name_upper

__all__ = [
    "cast_int_strict",
    "clean_numeric",
    "decimal_comma",
    "line_total",
    "normalize_code",
    "normalize_key_alnum",
    "normalize_upper",
    "ntz_literal",
    "parse_date_dmy",
    "parse_date_iso",
    "percent_to_fraction",
    "quarter_of",
    "strict",
    "strip_unit",
    "trim_text",
    "try_cast_int",
    "weekday_name_upper",
]
