"""Sales jobs: typed sales and the reports over the title join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.jobs import loads
from stockroom.plans import sale_trends as st
from stockroom.plans import sales as sl
from stockroom.session import new_work_dir
from stockroom.sinks.json import write_json_records

REPORTS = (
    "sales_avg_price_by_genre",
    "sales_by_genre_place",
    "sales_of_most_viewed",
    "sales_total_by_author",
)


def sales_reports(books: DataFrame, sales: DataFrame) -> dict[str, DataFrame]:
    return {
        "sales_avg_price_by_genre": sl.avg_price_by_genre(books, sales),
        "sales_by_genre_place": sl.by_genre_place(books, sales),
        "sales_of_most_viewed": sl.sales_of_most_viewed(books, sales),
        "sales_total_by_author": sl.total_by_author(books, sales),
    }


def run_sales(spark: SparkSession, source_dir: str, out_dir: str, books: DataFrame | None = None) -> dict[str, int]:
    """Write the typed sales table, its quarantine and the four sales reports.

    ``books`` is the typed books table; it is loaded when not given.
    """
    loaded = loads.sales(spark, source_dir)
    loaded.table.write.mode("overwrite").parquet(f"{out_dir}/tables/sales")
    loaded.quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine/sales")
    sales = spark.read.parquet(f"{out_dir}/tables/sales")
    books = books if books is not None else loads.books(spark, source_dir).table
    return {
        name: write_json_records(df, f"{out_dir}/reports/{name}")
        for name, df in sales_reports(books, sales).items()
    }


def book_sales_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conform sales read as text, write them and the four sales reports."""
    out_dir = out_dir or new_work_dir(spark, "book_sales")
    run_sales(spark, source_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/tables/sales")


def _both(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return loads.books(spark, source_dir, False).table, loads.sales(spark, source_dir, False).table


def sales_avg_price_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    return sl.avg_price_by_genre(*_both(spark, source_dir))


def sales_by_genre_place(spark: SparkSession, source_dir: str) -> DataFrame:
    return sl.by_genre_place(*_both(spark, source_dir))


def sales_of_most_viewed(spark: SparkSession, source_dir: str, k: int = sl.MOST_VIEWED_K) -> DataFrame:
    return sl.sales_of_most_viewed(*_both(spark, source_dir), k)


def sales_total_by_author(spark: SparkSession, source_dir: str) -> DataFrame:
    return sl.total_by_author(*_both(spark, source_dir))


def books_without_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    books, sales = loads.books(spark, source_dir).table, loads.sales(spark, source_dir, numbered=False).table
    return sl.books_without_sales(books, sales)


def sales_orphan_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sl.orphan_titles(*_both(spark, source_dir))


def sales_title_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    return sl.title_fanout(*_both(spark, source_dir))


def sales_by_place(spark: SparkSession, source_dir: str) -> DataFrame:
    return sl.by_place(loads.sales(spark, source_dir, numbered=False).table)


def sales_price_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return sl.price_quantiles(loads.sales(spark, source_dir, numbered=False).table)


def book_sales_sample_by_place(
    spark: SparkSession, source_dir: str, fraction: float = sl.SAMPLE_FRACTION, seed: int = sl.SAMPLE_SEED
) -> DataFrame:
    return sl.sample_by_place(loads.sales(spark, source_dir, numbered=False).table, fraction, seed)


def sales_monthly_by_place(spark: SparkSession, source_dir: str) -> DataFrame:
    return sl.monthly_by_place(loads.sales(spark, source_dir, numbered=False).table)


def book_bestsellers_weekly(spark: SparkSession, source_dir: str, k: int = sl.BESTSELLERS_K) -> DataFrame:
    return sl.bestsellers_weekly(loads.sales(spark, source_dir, numbered=False).table, k)


def book_sales_title_repair(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every sale with the book title it means; returns the written table."""
    out_dir = out_dir or new_work_dir(spark, "title_repair")
    books, sales = loads.books(spark, source_dir, numbered=False).table, loads.sales(spark, source_dir).table
    sl.repair_titles(books, sales).write.mode("overwrite").parquet(f"{out_dir}/tables/sales_repaired")
    return spark.read.parquet(f"{out_dir}/tables/sales_repaired")


def book_sales_title_suggestions(
    spark: SparkSession, source_dir: str, limit: int = sl.SUGGESTION_EDITS
) -> DataFrame:
    return sl.title_suggestions(*_both(spark, source_dir), limit)


def book_sales_rolling_summary(
    spark: SparkSession, source_dir: str, days: int = st.WINDOW_DAYS, out_dir: str | None = None
) -> DataFrame:
    """Store one summary per day, then answer every window from the stored ones."""
    out_dir = out_dir or new_work_dir(spark, "sales_daily")
    st.daily_summaries(loads.sales(spark, source_dir, numbered=False).table).write.mode("overwrite").parquet(
        f"{out_dir}/tables/sales_daily"
    )
    return st.rolling_summary(spark.read.parquet(f"{out_dir}/tables/sales_daily"), days)


def book_sales_forecast_job(
    spark: SparkSession, source_dir: str, days: int = st.WINDOW_DAYS, out_dir: str | None = None
) -> DataFrame:
    """Write the forecast of every title and its error report; returns the written forecast."""
    out_dir = out_dir or new_work_dir(spark, "sales_forecast")
    forecast = st.forecast_titles(loads.sales(spark, source_dir, numbered=False).table, days)
    forecast.write.mode("overwrite").parquet(f"{out_dir}/tables/sales_forecast")
    written = spark.read.parquet(f"{out_dir}/tables/sales_forecast")
    write_json_records(st.forecast_error(written), f"{out_dir}/reports/sales_forecast_error")
    return written.drop("previous")
