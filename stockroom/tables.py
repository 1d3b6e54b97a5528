"""Reading the raw catalog tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The six raw catalog tables, as their loads receive them.
RAW_TABLES = (
    "books",
    "book_sales",
    "song_blocks",
    "song_packs",
    "product_blocks",
    "product_changes",
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table, ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(source_dir, name))


def require_tables(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    """Open every named table, failing before any work if one is missing."""
    missing, found = [], {}
    for name in names:
        try:
            found[name] = read_table(spark, source_dir, name)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                missing.append(name)
            else:
                raise
    if missing:
        raise FileNotFoundError(f"missing input tables in {source_dir}: {', '.join(missing)}")
    return found
