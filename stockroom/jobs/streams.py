"""Streaming jobs: raw tables read as streams, state kept on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.jobs import loads
from stockroom.session import new_work_dir
from stockroom.streaming.hourly import hourly_counts_stream
from stockroom.streaming.replay_stream import replay_stream
from stockroom.streaming.sales_totals import author_totals_stream
from stockroom.tables import table_path

LATE_AFTER_HOURS = 6


def read_stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw table as a file stream, stored as one file or as a folder of part files.

    All files that are there make up one micro-batch: part files have no order
    of their own, so only together do they hold the rows in key order.
    """
    # Spark takes a stream's plain path for a folder; a pattern may name a file as well.
    path = table_path(source_dir, name)
    return spark.readStream.schema(loads.RAW_SCHEMAS[name]).parquet(f"{path[:-1]}[{path[-1]}]")


def products_replay_stream(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """The products after the change log, applied as it streams in."""
    work_dir = work_dir or new_work_dir(spark, "replay_stream")
    products = loads.products(spark, source_dir).table
    return replay_stream(
        spark,
        products,
        read_stream(spark, source_dir, "product_changes"),
        f"{work_dir}/state",
        f"{work_dir}/stream",
    )


def product_changes_hourly_stream(
    spark: SparkSession, source_dir: str, work_dir: str | None = None, hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Entries per UTC hour and method, late entries dropped."""
    work_dir = work_dir or new_work_dir(spark, "hourly_stream")
    return hourly_counts_stream(
        spark,
        read_stream(spark, source_dir, "product_changes"),
        f"{work_dir}/state",
        f"{work_dir}/stream",
        hours * 3600,
    )


def sales_author_totals_stream(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running sales totals per author as sale records stream in."""
    work_dir = work_dir or new_work_dir(spark, "author_totals_stream")
    books = loads.books(spark, source_dir).table
    return author_totals_stream(
        spark,
        books,
        read_stream(spark, source_dir, "book_sales"),
        f"{work_dir}/state",
        f"{work_dir}/stream",
    )
