"""Book jobs: each takes a session and the folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.jobs import loads
from stockroom.operators.components import title_author_components
from stockroom.operators.ids import with_rank
from stockroom.plans import books as bk
from stockroom.session import new_work_dir
from stockroom.sinks.json import write_json_records

REPORTS = ("books_most_viewed", "books_rating_stats", "books_genre_frequency", "books_long_top_rated")


def book_reports(table: DataFrame) -> dict[str, DataFrame]:
    return {
        "books_most_viewed": bk.most_viewed(table),
        "books_rating_stats": bk.rating_stats(table),
        "books_genre_frequency": bk.genre_frequency(table),
        "books_long_top_rated": bk.long_top_rated(table),
    }


def run_books(spark: SparkSession, source_dir: str, out_dir: str) -> dict[str, int]:
    """Write the typed books table, its quarantine and the four reports.

    The typed table is written first and the reports read it back, so they
    never recompute the load.  Returns rows written per report.
    """
    loaded = loads.books(spark, source_dir)
    loaded.table.write.mode("overwrite").parquet(f"{out_dir}/tables/books")
    loaded.quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine/books")
    table = spark.read.parquet(f"{out_dir}/tables/books")
    return {
        name: write_json_records(df, f"{out_dir}/reports/{name}")
        for name, df in book_reports(table).items()
    }


def books_catalog_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load books into the typed catalog table and write the four book reports."""
    out_dir = out_dir or new_work_dir(spark, "books_catalog")
    run_books(spark, source_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/tables/books")


def books_most_viewed(spark: SparkSession, source_dir: str, k: int = bk.TOP_K) -> DataFrame:
    books = loads.books(spark, source_dir, numbered=False).table
    return with_rank(bk.most_viewed(books, k), books)


def books_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return bk.rating_stats(loads.books(spark, source_dir, numbered=False).table)


def books_genre_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return bk.genre_frequency(loads.books(spark, source_dir, numbered=False).table)


def books_long_top_rated(
    spark: SparkSession, source_dir: str, page_limit: int = bk.PAGE_LIMIT, k: int = bk.TOP_K
) -> DataFrame:
    books = loads.books(spark, source_dir, numbered=False).table
    return with_rank(bk.long_top_rated(books, page_limit, k), books)


def books_top_per_genre(spark: SparkSession, source_dir: str, k: int = bk.TOP_PER_GENRE) -> DataFrame:
    return bk.top_per_genre(loads.books(spark, source_dir).table, k)


def books_title_author_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return title_author_components(loads.books(spark, source_dir).table)
