"""Scalar column functions."""

from stockroom.functions.scalars import (
    NUMBER_PATTERN,
    clamp_min_zero,
    flag_as_int,
    is_number,
    strip_ws,
    text_flag,
    to_double,
    to_long,
)

__all__ = [
    "NUMBER_PATTERN",
    "clamp_min_zero",
    "flag_as_int",
    "is_number",
    "strip_ws",
    "text_flag",
    "to_double",
    "to_long",
]
