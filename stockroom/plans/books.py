"""Books: the typed catalog table and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.scalars import is_number, to_double, to_long
from stockroom.operators.aggregates import frequency, stats, top_k, top_k_per_group
from stockroom.operators.ids import with_dense_id
from stockroom.operators.quarantine import (
    Loaded,
    optional_number,
    required_number,
    required_value,
    split_loaded,
)
from stockroom.schemas import BOOK_COLUMNS

#: Integer fields a book cannot be loaded without, in table column order.
REQUIRED_INTEGERS = ("pages", "published_year", "views")

#: Report defaults.
TOP_K = 35
PAGE_LIMIT = 200
TOP_PER_GENRE = 3


def load_books(raw: DataFrame, numbered: bool = True) -> Loaded:
    """Type book records; books missing an integer field go to quarantine.

    ``id`` is the 1-based dense rank of ``book_ref`` among loaded books; every
    other column is copied unchanged.  Reports that return no id pass
    ``numbered`` as false: ``id`` is then ``book_ref``, which has the same order.
    """
    checks = [required_value(f, F.col(f)) for f in REQUIRED_INTEGERS]
    good, bad = split_loaded(raw, checks, source="books", ref="book_ref")
    table = with_dense_id(good, ["book_ref"]) if numbered else good.withColumnRenamed("book_ref", "id")
    return Loaded(table.select(*BOOK_COLUMNS), bad)


def load_book_records(records: DataFrame) -> Loaded:
    """Type the records of book files as decoded, every field still text."""
    checks = [required_number(f, F.col(f), is_number(f)) for f in REQUIRED_INTEGERS]
    checks.append(optional_number("rating", F.col("rating"), is_number("rating")))
    good, bad = split_loaded(records, checks, source="book_files", ref="ref")
    typed = good.withColumns({f: to_long(f) for f in REQUIRED_INTEGERS} | {"rating": to_double("rating")})
    return Loaded(with_dense_id(typed, ["ref"]).select(*BOOK_COLUMNS), bad)


def most_viewed(books: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most viewed books, ties cut by id."""
    return top_k(books, [F.col("views").desc(), F.col("id").asc()], k).select(*BOOK_COLUMNS)


def rating_stats(books: DataFrame) -> DataFrame:
    """One row: sum, min, max and mean of the non-null ratings."""
    return stats(books, "rating")


def genre_frequency(books: DataFrame) -> DataFrame:
    """Books per genre, most frequent first, ties by genre descending, null last."""
    return frequency(books, "genre")


def long_top_rated(books: DataFrame, page_limit: int = PAGE_LIMIT, k: int = TOP_K) -> DataFrame:
    """The ``k`` best rated books with more than ``page_limit`` pages."""
    longer = books.filter(F.col("pages") > page_limit)
    return top_k(longer, [F.col("rating").desc_nulls_last(), F.col("id").asc()], k).select(
        *BOOK_COLUMNS
    )


def top_per_genre(books: DataFrame, k: int = TOP_PER_GENRE) -> DataFrame:
    """The ``k`` most viewed books of every genre, with their rank."""
    ranked = top_k_per_group(
        books.select("genre", "id", "title", "views"),
        ["genre"],
        [F.col("views").desc(), F.col("id").asc()],
        k,
        salt_of=F.xxhash64("id"),
    )
    return ranked.select("genre", F.col("rank").cast("int"), "id", "title", "views")
