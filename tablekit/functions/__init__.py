"""Column expressions: missing values, text tokens, numbers and bands."""

from tablekit.functions.bands import AGE_BAND_EDGES, AGE_BAND_LABELS, age_band, bucketize
from tablekit.functions.missing import any_missing, is_floating, is_missing, nan_to_null
from tablekit.functions.text import (
    NUMBER_PATTERN,
    is_number,
    parse_number,
    split_field,
    sum_numbers,
    tokenize,
)

__all__ = [
    "AGE_BAND_EDGES",
    "AGE_BAND_LABELS",
    "NUMBER_PATTERN",
    "age_band",
    "any_missing",
    "bucketize",
    "is_floating",
    "is_missing",
    "is_number",
    "nan_to_null",
    "parse_number",
    "split_field",
    "sum_numbers",
    "tokenize",
]
