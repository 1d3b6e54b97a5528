"""Texts within a few edits of each other, without comparing all pairs.

A text cut into one part more than there may be edits keeps at least one part
whole.  So parts are matched first: those of the known texts against the pieces
of the others that lie near the same place, for every length within reach.
Only pairs that share a part are compared character by character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key(text: Column, length: Column, part: Column, shift: Column | int, parts: int) -> Column:
    """The piece of ``text`` where a known text of ``length`` has its part, moved by ``shift``; null outside."""
    start, end = (F.floor(length * p / parts).cast("int") + shift for p in (part, part + 1))
    inside = (length >= 0) & (start >= 0) & (end <= F.length(text))
    piece = F.substring(text, start + 1, end - start)
    return F.when(inside, F.struct(length.alias("length"), part.alias("part"), piece.alias("piece")))


def within_edits(texts: DataFrame, known: DataFrame, limit: int) -> DataFrame:
    """``text, other, edits`` for every text and known one at most ``limit`` edits apart.

    Both inputs have one column ``text`` of different, non-null values.
    Inserting, deleting or replacing one character is one edit.
    """
    text, parts = F.col("text"), F.sequence(F.lit(0), F.lit(limit))
    moves = F.array(*[F.lit(d) for d in range(-limit, limit + 1)])

    def near(more: Column) -> Column:
        length = F.length(text) + more
        return F.flatten(
            F.transform(parts, lambda part: F.transform(moves, lambda shift: _key(text, length, part, shift, limit + 1)))
        )

    pieces = F.array_distinct(F.flatten(F.transform(moves, near)))
    wanted = texts.select("text", F.explode(pieces).alias("key")).filter("key IS NOT NULL")
    own = F.transform(parts, lambda part: _key(text, F.length(text), part, 0, limit + 1))
    held = known.select(text.alias("other"), F.explode(own).alias("key"))
    pairs = wanted.join(held, "key").select("text", "other").distinct()
    return pairs.withColumn("edits", F.levenshtein("text", "other", limit)).filter("edits >= 0")
