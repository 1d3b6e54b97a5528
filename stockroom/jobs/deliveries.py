"""Loads of whole export files, as delivered, into the typed tables.

Each job reads the table of delivered files, writes the typed table, the
records that could not be typed and the files that did not decode below its
output folder, and returns the written table.  Files are taken in the order of
``file_ref``; their names do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.jobs import loads
from stockroom.operators.quarantine import Loaded
from stockroom.plans import books as bk
from stockroom.plans import products as pr
from stockroom.plans import sales as sl
from stockroom.plans import songs as sg
from stockroom.schemas import BOOK_COLUMNS, SALE_COLUMNS, SONG_FIELDS
from stockroom.session import new_work_dir
from stockroom.sources.files import decode_records, text_records, undecoded_text


def _files(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    return loads.raw(spark, source_dir, "export_files").filter(F.col("kind") == kind)


def _records(files: DataFrame, fields: list[str], format: str) -> tuple[DataFrame, DataFrame]:
    """The records, and the files that did not decode."""
    decoded = decode_records(files, fields, format)
    return (
        decoded.filter(F.col("problem").isNull()).drop("problem"),
        decoded.filter(F.col("problem").isNotNull()).select("file_ref", "file", "problem"),
    )


def _deliver(spark: SparkSession, name: str, loaded: Loaded, undecoded: DataFrame, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or new_work_dir(spark, f"{name}_files")
    undecoded.write.mode("overwrite").parquet(f"{out_dir}/undecoded/{name}")
    loaded.quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine/{name}")
    loaded.table.write.mode("overwrite").parquet(f"{out_dir}/tables/{name}")
    return spark.read.parquet(f"{out_dir}/tables/{name}")


def book_files_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed books of pickled files; nothing a pickle names is run or loaded."""
    records, undecoded = _records(_files(spark, source_dir, "books_pickle"), BOOK_COLUMNS[1:], "pickle")
    return _deliver(spark, "books", bk.load_book_records(records), undecoded, out_dir)


def sale_files_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed sales of JSON files."""
    records, undecoded = _records(_files(spark, source_dir, "sales_json"), SALE_COLUMNS[1:], "json")
    return _deliver(spark, "sales", sl.load_sale_records(records), undecoded, out_dir)


def song_files_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed songs of key/value text files, then those of packed files."""
    texts = _files(spark, source_dir, "songs_text")
    text = sg.conform_song_text(sg.parse_song_blocks(text_records(texts)))
    records, undecoded = _records(_files(spark, source_dir, "songs_msgpack"), SONG_FIELDS, "msgpack")
    packs = sg.conform_song_records(records)
    loaded = Loaded(
        sg.songs_table(sg.combine_songs(text.table, packs.table)),
        text.quarantine.unionByName(packs.quarantine),
    )
    return _deliver(spark, "songs", loaded, undecoded.unionByName(undecoded_text(texts)), out_dir)


def product_files_replay(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The products of key/value text files after the changes of the packed files."""
    texts = _files(spark, source_dir, "products_text")
    products = pr.load_products(pr.parse_product_blocks(text_records(texts)))
    records, undecoded = _records(
        _files(spark, source_dir, "changes_msgpack"), ["name", "method", "param"], "msgpack"
    )
    changes = records.select(F.col("ref").alias("seq"), "name", "method", "param")
    loaded = Loaded(pr.replayed(pr.snapshot(products.table), changes), products.quarantine)
    return _deliver(spark, "products", loaded, undecoded.unionByName(undecoded_text(texts)), out_dir)
