"""Loads of the raw catalog tables into typed tables, shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators.quarantine import Loaded
from stockroom.operators.replay import replay
from stockroom.plans import books as bk
from stockroom.plans import products as pr
from stockroom.plans import sales as sl
from stockroom.plans import songs as sg
from stockroom.tables import table_path

#: Declared layouts of the raw tables.  Sales are read with every field as
#: text; a field a reader cannot fit fails the read instead of turning null.
RAW_SCHEMAS = {
    "books": (
        "book_ref bigint, title string, author string, genre string, pages bigint, "
        "published_year bigint, isbn string, rating double, views bigint"
    ),
    "book_sales": "sale_ref bigint, title string, price string, place string, date string",
    "song_blocks": "block_ref bigint, file string, body string",
    "song_packs": (
        "pack_ref bigint, file string, artist string, song string, duration_ms bigint, "
        "year bigint, tempo double, genre string, instrumentalness double, "
        "explicit boolean, loudness double"
    ),
    "product_blocks": "block_ref bigint, file string, body string",
    "product_changes": "seq bigint, name string, method string, param string, changed_at timestamp",
    "export_files": "file_ref bigint, file string, kind string, content binary",
}


def raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw table read with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(source_dir, name))


def books(spark: SparkSession, source_dir: str, numbered: bool = True) -> Loaded:
    return bk.load_books(raw(spark, source_dir, "books"), numbered)


def sales(spark: SparkSession, source_dir: str, numbered: bool = True) -> Loaded:
    return sl.load_sales(raw(spark, source_dir, "book_sales"), numbered)


@dataclass
class SongsLoad:
    parsed: DataFrame
    text: Loaded
    packs: Loaded
    combined: DataFrame

    @property
    def table(self) -> DataFrame:
        return sg.songs_table(self.combined)


def songs(spark: SparkSession, source_dir: str, numbered: bool = True) -> SongsLoad:
    parsed = sg.parse_song_blocks(raw(spark, source_dir, "song_blocks"))
    text = sg.conform_song_text(parsed)
    packs = sg.conform_song_packs(raw(spark, source_dir, "song_packs"))
    combined = sg.combine_songs(text.table, packs.table, numbered)
    return SongsLoad(parsed, text, packs, combined)


@dataclass
class ProductsLoad:
    parsed: DataFrame
    loaded: Loaded

    @property
    def table(self) -> DataFrame:
        return pr.snapshot(self.loaded.table)


def products(spark: SparkSession, source_dir: str, numbered: bool = True) -> ProductsLoad:
    parsed = pr.parse_product_blocks(raw(spark, source_dir, "product_blocks"))
    return ProductsLoad(parsed, pr.load_products(parsed, numbered))


def changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw(spark, source_dir, "product_changes")


def register_catalog_views(spark: SparkSession, source_dir: str) -> list[str]:
    """Register the typed tables as temporary views for SQL users.

    Views: ``books``, ``sales``, ``songs``, ``products`` (the snapshot) and
    ``products_replayed`` (after the change log).  Returns the view names.
    """
    snapshot = products(spark, source_dir).table
    views = {
        "books": books(spark, source_dir).table,
        "sales": sales(spark, source_dir).table,
        "songs": songs(spark, source_dir).table,
        "products": snapshot,
        "products_replayed": replay(snapshot, changes(spark, source_dir)),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
