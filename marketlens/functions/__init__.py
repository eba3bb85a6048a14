"""Column-level helpers: every one returns a Spark ``Column`` built from
built-in functions, so they stay inside whole-stage code generation."""

from marketlens.functions.columns import (
    clamp,
    day_from_file_name,
    first_non_null,
    nps_class,
    null_safe_divide,
    round_half_even,
    safe_ratio,
    signed_power,
    strip_prefix,
    sum_or_zero,
    sum_or_zero,
    to_snake,
)

__all__ = [
    "clamp",
    "day_from_file_name",
    "first_non_null",
    "nps_class",
    "null_safe_divide",
    "round_half_even",
    "safe_ratio",
    "signed_power",
    "strip_prefix", "sum_or_zero",
    "sum_or_zero",
    "to_snake",
]
