"""Document fingerprints: bottom-k sketches of word shingles.

A text's fingerprint is the ``k`` smallest distinct 64-bit hashes of its word
shingles, in ascending order.  The fingerprint of several parts together is
the ``k`` smallest hashes of their fingerprints (:func:`merged`), so large
documents can be sketched part by part.  Two fingerprints estimate how much
the texts resemble each other, how much of one is contained in the other, and
how many distinct shingles each has.  With fewer than ``k`` distinct shingles
every estimate is exact.

Null and empty texts have an empty fingerprint.  Texts of one to four words
have one shingle, the whole word sequence.  Everything is a column expression,
so a fingerprint costs one pass over the text and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.text import let, words

SHINGLE_WORDS = 5
#: 128 hashes put the standard error of a resemblance of 0.5 at 0.044.
SKETCH_SIZE = 128


def shingle_hashes(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """One 64-bit hash per word shingle of the text, repeats included."""

    def of_words(h: Column) -> Column:
        window = F.transform(
            F.sequence(F.lit(0), F.size(h) - size),
            lambda i: F.xxhash64(*[h[i + j] for j in range(size)]),
        )
        whole = F.filter(F.array(F.xxhash64(h)), lambda _: F.size(h) > 0)
        return F.when(F.size(h) >= size, window).otherwise(whole)

    return let(F.transform(words(text), lambda w: F.xxhash64(w)), of_words)


def fingerprint(text: Column, k: int = SKETCH_SIZE, size: int = SHINGLE_WORDS) -> Column:
    return F.slice(F.sort_array(F.array_distinct(shingle_hashes(text, size))), 1, k)


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The fingerprint of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all shingles of both; 1.0 for two empty texts."""

    def of_union(union: Column) -> Column:
        common = F.size(F.array_intersect(union, F.array_intersect(a, b)))
        return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(common / F.size(union))

    return let(merged(a, b, k), of_union)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1.0 when ``a`` is empty."""
    top = F.lit((1 << 63) - 1)

    def reach(s: Column) -> Column:
        return F.when(F.size(s) >= k, F.array_max(s)).otherwise(top)

    def within(known: Column) -> Column:
        return F.when(F.size(known) == 0, F.lit(1.0)).otherwise(
            F.size(F.array_intersect(known, b)) / F.size(known)
        )

    return let(F.least(reach(a), reach(b)), lambda t: let(F.filter(a, lambda h: h <= t), within))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles."""
    share = (F.array_max(a).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def as_text(a: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def with_following(rows: DataFrame, key: str, ranges: int) -> DataFrame:
    """Deal rows out by key range so that each row's follower stands in its range.

    The follower is the row with the next smaller key; the smallest key is
    followed by the largest.  Adds ``range_no`` and ``guest``.  The largest row
    of every range stands in the range before it a second time, as a ``guest``
    at the end, so a window over (range_no; guest, key descending) sees every
    follower and no range holds more than its share of the table.
    Keys must be unique and not null.
    """
    cuts = rows.agg(
        F.percentile_approx(key, [i / ranges for i in range(1, ranges)] + [1.0], F.lit(100 * ranges)),
        F.max(key),
    ).first()
    bounds = sorted({*(cuts[0] or []), *([cuts[1]] if cuts[1] is not None else [])}) or [0]
    last = len(bounds) - 1
    tops = F.array(*[F.lit(b) for b in bounds])
    own = F.size(F.filter(tops, lambda b: b < F.col(key)))
    home = F.struct(own.alias("range_no"), F.lit(False).alias("guest"))
    visit = F.struct(
        F.when(own == last, 0).otherwise(own + 1).alias("range_no"), F.lit(True).alias("guest")
    )
    places = F.when(F.array_contains(tops, F.col(key)), F.array(home, visit)).otherwise(F.array(home))
    return rows.withColumn("place", F.explode(places)).select(*rows.columns, "place.*")


def fingerprint_edits(docs: DataFrame, ranges: int, k: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    The edited text has its last third (rounded down to code points) replaced
    by as much of the start of the following document, the one with the next
    smaller ``doc_id``; the last document is followed by the first.  Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``; the two ``near`` columns compare the document's
    fingerprint with the edited text's and the following document's.

    The texts are shuffled once, by range of ``doc_id``.
    """
    plain = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("range_no").orderBy("guest", F.desc("doc_id"))
    n, third = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), (n - third).cast("int")),
        F.substring("follower", F.lit(1), third),
    )
    return (
        with_following(plain, "doc_id", ranges)
        .withColumn("follower", F.lead("text").over(order))
        .select("doc_id", "range_no", "guest", "text", edited.alias("edited"))
        .select(
            "doc_id",
            "range_no",
            "guest",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            fingerprint(F.col("text"), k).alias("sketch"),
            fingerprint(F.col("edited"), k).alias("edited_sketch"),
        )
        .withColumn("next_sketch", F.lead("sketch").over(order))
        .filter("not guest")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            as_text(F.col("sketch")).alias("fingerprint"),
            as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
            resemblance(F.col("sketch"), F.col("edited_sketch"), k).alias("near_edited"),
            resemblance(F.col("sketch"), F.col("next_sketch"), k).alias("near_next"),
        )
    )
