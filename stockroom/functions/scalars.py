"""Column functions used by the typed loads and the replay.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A readable number: optional sign, digits with an optional fraction (or a
#: bare fraction), optional exponent.  'nan', 'inf', '3:15', 'n/a', '12,50'
#: and '1e' do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

#: Leading or trailing white space in the Unicode sense.
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"

#: The only text that reads as a true flag.
TRUE_TEXT = ("True",)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space at both ends (CR included, unlike ``trim``)."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def is_number(c) -> Column:
    """True when the text reads as a number; false for null."""
    return F.coalesce(_col(c).rlike(NUMBER_PATTERN), F.lit(False))


def to_double(c) -> Column:
    """The number as double, null when absent or unreadable."""
    c = _col(c)
    return F.when(is_number(c), c.try_cast("double"))


def to_long(c) -> Column:
    """The number truncated toward zero, null when absent or unreadable."""
    c = _col(c)
    # Text is cut at the decimal point, since a cast to decimal would round.
    whole = F.regexp_replace(F.regexp_replace(c, r"\..*$", ""), r"^[+-]?$", "0")
    value = F.when(c.rlike("[eE]"), c.try_cast("double").try_cast("bigint")).otherwise(whole.try_cast("bigint"))
    return F.when(is_number(c), value)


def text_flag(c, true_values=TRUE_TEXT) -> Column:
    """True exactly for the listed texts; any other value or null is false."""
    return F.coalesce(_col(c).isin(*true_values), F.lit(False))


def clamp_min_zero(c) -> Column:
    """A value at or below zero becomes 0.0; null stays null."""
    c = _col(c)
    return F.when(c <= F.lit(0.0), F.lit(0.0)).otherwise(c)


def flag_as_int(c) -> Column:
    """Booleans as 0 or 1 for export."""
    return _col(c).cast("int")
