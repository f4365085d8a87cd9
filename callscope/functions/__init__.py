"""Column expressions used throughout the package."""

from callscope.functions.columns import (
    CATEGORICAL,
    EDUCATION_LEVELS,
    INDICATORS,
    NUMERIC,
    PREDICTORS,
    bin_index,
    canonical_text,
    education_ordinal,
    is_decimal_text,
    is_integer_text,
    is_missing,
    label_from_outcome,
    usable_number,
)

__all__ = [
    "CATEGORICAL",
    "EDUCATION_LEVELS",
    "INDICATORS",
    "NUMERIC",
    "PREDICTORS",
    "bin_index",
    "canonical_text",
    "education_ordinal",
    "is_decimal_text",
    "is_integer_text",
    "is_missing",
    "label_from_outcome",
    "usable_number",
]
