"""Small expression helpers for text columns."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def hash_share(key: Column, parts: int) -> Column:
    """CRC-32 of the key's text modulo ``parts``, for splits that never change."""
    return F.crc32(key.cast("string").cast("binary")) % parts


def most_frequent(counts: DataFrame, size: str, most: int) -> DataFrame:
    """The rows of the greatest ``size``, about ``most`` of them; read ``counts`` from storage.

    A quantile sets the least size, so no task and no driver ranks the rows.
    """
    rows = counts.count()
    share = max(0.0, 1 - most / max(1, rows))
    least = counts.agg(F.percentile_approx(size, share, F.lit(math.ceil(100 + 50 * rows / most)))).first()[0]
    return counts.filter(F.col(size) > least) if share else counts
