"""Scalar column functions: parsing, labels, keys and dates."""

from cinelake.functions.scalars import (
    classify_keywords,
    first_token,
    format_label,
    half_up_pct,
    is_int_text,
    leading_int,
    platform_label,
    run_date,
    surrogate_key,
    to_int,
    utc_date,
)

__all__ = [
    "classify_keywords",
    "first_token",
    "format_label",
    "half_up_pct",
    "is_int_text",
    "leading_int",
    "platform_label",
    "run_date",
    "surrogate_key",
    "to_int",
    "utc_date",
]
