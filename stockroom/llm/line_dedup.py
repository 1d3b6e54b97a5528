"""Line dedup: delete later copies of line runs that repeat across documents.

A document is a sequence of line IDs, 64-bit hashes of its lines without the
blank ones.  A line that occurs once in the table ends every repeated run, so
only runs of lines that all occur again go on, each also read backwards.

:func:`suffix_array` sorts all suffixes of these sequences by prefix doubling.
The place of a suffix by its first 2h lines follows from two places by h lines,
its own and that of the suffix h lines on.  One sort serves three doublings: it takes
the places of eight suffixes, each h lines after the one before.  The distinct rows of
places are sorted and numbered in ranges, so no task holds them all.  Neighbours in the sorted
order are then compared line by line (:func:`prefix_intervals`).  Where they share
the fewest lines that hold ``min_words`` words, they belong to one
longest-common-prefix interval: its members start a line run that repeats.  The
first member by document and line is the original, the others are later copies.
Windows read forwards and backwards together cover a run from end to end,
which makes the deleted lines those of the maximal repeated runs.

The first occurrence of every line in the table stays, because no window that
holds it has an earlier copy.  Null, empty and blank texts have no lines to
delete.  A run that repeats within a document is treated like one in another
document.  ``doc_id`` must be unique and not null; other columns pass through
whatever their names, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockroom.llm.text import let, words
from stockroom.operators.ids import with_dense_id
from stockroom.operators.scan import running_max_before
from stockroom.session import checkpoint_root

MIN_WORDS = 50
#: Sorted prefixes grow by this factor a round: three doublings.
GROWTH = 8


def _along() -> WindowSpec:
    return Window.partitionBy("doc_id", "run").orderBy("at")


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, run, at, no, words, line`` of the lines that may belong to a repeated run.

    ``no`` is the line's number in its text and ``at`` its place among those that
    are not blank.  Every run is there twice, the second time backwards and
    with line IDs of its own.
    """
    numbered = F.transform(
        _lines(F.col("text")),
        lambda line, i: F.struct(
            i.alias("no"), F.size(words(line)).alias("words"), F.xxhash64(line).alias("line")
        ),
    )
    # The outer form keeps Spark from cutting every text once more to see whether it has lines.
    lines = docs.select("doc_id", F.posexplode_outer(F.filter(numbered, lambda x: x["words"] > 0)).alias("at", "x"))
    lines = lines.filter("at is not null").select("doc_id", "at", "x.*").checkpoint()
    again = lines.groupBy("line").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1").select("line")
    run = F.col("at") - F.row_number().over(Window.partitionBy("doc_id").orderBy("at")) + 1
    whole = F.sum("words").over(Window.partitionBy("doc_id", "run"))
    runs = lines.join(again, "line").withColumn("run", run).withColumn("whole", whole).filter(F.col("whole") >= min_words)
    ways = F.array(
        F.struct("run", "at", "line"),
        F.struct((-1 - F.col("run")).alias("run"), (-F.col("at")).alias("at"), F.xxhash64("line").alias("line")),
    )
    return runs.select("doc_id", "no", "words", F.explode(ways).alias("x")).select("doc_id", "no", "words", "x.*")


def _in_order(keys: DataFrame) -> DataFrame:
    """``keys`` with ``place``, a number that grows in their order; stored, so that it never changes."""
    return keys.orderBy(*keys.columns).withColumn("place", F.monotonically_increasing_id()).checkpoint()


def suffix_array(lines: DataFrame) -> DataFrame:
    """``lines`` with ``place``: the place, from 1, of the suffix that starts there among all distinct suffixes.

    A sequence is the ``line`` IDs of one ``doc_id`` and ``run`` by ``at``.  Equal
    suffixes share a place.  Doubling ends when it tells no more suffixes
    apart, so the rounds grow with the logarithm of the longest repeated run.
    """
    order = _in_order(lines.select("line").distinct())
    placed, found, length = lines.join(order, "line"), order.count(), 1
    parts = [f"part{i}" for i in range(GROWTH)]
    while True:
        following = [F.lead("place", i * length, -1).over(_along()).alias(part) for i, part in enumerate(parts)]
        rows = placed.select(*lines.columns, *following).checkpoint()
        order = _in_order(rows.select(*parts).distinct())
        before, found = found, order.count()
        placed = rows.join(order, parts).drop(*parts)
        if found == before:
            dense = with_dense_id(order.select(F.col("place").alias("old")), ["old"], "place")
            return placed.withColumnRenamed("place", "old").join(dense, "old").drop("old")
        length *= GROWTH


def suffix_windows(suffixes: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, place, first, last, prefix``: the fewest lines of each suffix that hold ``min_words`` words.

    ``first`` and ``last`` are line numbers, ``prefix`` the line IDs.  Shorter suffixes are left out.
    """
    before = F.sum("words").over(_along().rowsBetween(Window.unboundedPreceding, 0)) - F.col("words")
    window = Window.partitionBy("doc_id", "run").orderBy("before").rangeBetween(0, min_words - 1)
    return (
        suffixes.withColumn("before", before)
        .withColumn("prefix", F.collect_list("line").over(window))
        .withColumn("end", F.last("no").over(window))
        .withColumn("size", F.sum("words").over(window))
        .filter(F.col("size") >= min_words)
        .select("doc_id", "place", F.least("no", "end").alias("first"), F.greatest("no", "end").alias("last"), "prefix")
    )


def prefix_intervals(windows: DataFrame) -> DataFrame:
    """``place, common, interval, original`` of every place in the suffix array that has a window.

    ``common`` counts the lines of the window that the suffix one place before
    starts with as well.  ``interval`` is the first place whose suffix starts with
    the whole window, ``original`` the first ``(doc_id, first)`` that does.
    """
    places = windows.groupBy("place").agg(
        F.min(F.struct("doc_id", "first")).alias("original"), F.min("prefix").alias("prefix")
    )
    preceding = places.select((F.col("place") + 1).alias("place"), F.col("prefix").alias("preceding"))
    same = F.transform("prefix", lambda x, i: F.coalesce(x == F.get("preceding", i), F.lit(False)))
    differs = F.array_position(same, F.lit(False))
    size = F.size("prefix")
    common = F.when(differs > 0, differs - 1).otherwise(size).cast("int")
    compared = places.join(preceding, "place", "left").select(
        F.col("place").alias("seq"), "original", common.alias("common"), F.when(common < size, F.col("place")).alias("opens")
    )
    known = running_max_before(compared.checkpoint(), "opens", "earlier").select(
        F.col("seq").alias("place"), "common", F.coalesce("opens", "earlier").alias("interval"), "original"
    )
    known = known.checkpoint()
    originals = known.groupBy("interval").agg(F.min("original").alias("original"))
    return known.drop("original").join(originals, "interval")


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, removed``: the 0-based numbers of the lines that are later copies.

    Only documents with such lines are returned.
    """
    checkpoint_root(docs.sparkSession)
    runs = repeated_runs(docs, min_words).checkpoint()
    windows = suffix_windows(suffix_array(runs), min_words).checkpoint()
    return (
        windows.join(prefix_intervals(windows), "place")
        .filter(F.struct("doc_id", "first") > F.col("original"))
        .select("doc_id", F.explode(F.sequence("first", "last")).alias("no"))
        .groupBy("doc_id")
        .agg(F.collect_set("no").alias("removed"))
    )


def delete_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut out of ``text``.

    Adds ``removed_lines`` (int), in place of a column of that name.  A document
    that consists of later copies alone is left with an empty text.
    """
    copies = later_copies(docs, min_words).alias("copies")
    removed = F.col("copies.removed")

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(F.transform(kept, lambda i: lines[i]), "\n")

    others = [F.col(f"docs.`{c}`") for c in docs.columns if c not in ("text", "removed_lines")]
    text = F.when(removed.isNull(), F.col("docs.text")).otherwise(let(_lines(F.col("docs.text")), rest))
    return docs.alias("docs").join(copies, F.col("docs.doc_id") == F.col("copies.doc_id"), "left").select(
        *others, text.alias("text"), F.coalesce(F.size(removed), F.lit(0)).alias("removed_lines")
    )
