"""One entry point for the four catalog jobs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from stockroom.jobs import books, products, sales, songs
from stockroom.session import checkpoint_root, new_work_dir
from stockroom.tables import RAW_TABLES, require_tables


def run_catalog(spark: SparkSession, source_dir: str, out_dir: str) -> dict[str, int]:
    """Run the book, sales, song and product jobs into ``out_dir``.

    Every input table is opened first, so a missing one fails the run
    before anything is written.  The jobs are independent except that the
    sales reports join the written books table, so three driver threads
    submit them side by side (books then sales, songs, products) and Spark
    runs their stages concurrently.  Returns rows written per report.
    """
    require_tables(spark, source_dir, RAW_TABLES)
    checkpoint_root(spark)

    def books_then_sales() -> dict[str, int]:
        counts = books.run_books(spark, source_dir, out_dir)
        typed_books = spark.read.parquet(f"{out_dir}/tables/books")
        counts.update(sales.run_sales(spark, source_dir, out_dir, books=typed_books))
        return counts

    with ThreadPoolExecutor(max_workers=3) as pool:
        futures = [
            pool.submit(books_then_sales),
            pool.submit(songs.run_songs, spark, source_dir, out_dir),
            pool.submit(products.run_products, spark, source_dir, out_dir),
        ]
        counts: dict[str, int] = {}
        for f in futures:
            counts.update(f.result())
    return counts


def catalog_reports_run(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """``report, rows`` for each of the sixteen reports written by one run."""
    out_dir = out_dir or new_work_dir(spark, "catalog_run")
    counts = run_catalog(spark, source_dir, out_dir)
    return spark.createDataFrame(sorted(counts.items()), "report string, rows bigint")
