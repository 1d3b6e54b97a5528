"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept, and its decisions
take effect: bad documents, repeated passages, near copies and secrets are gone
before the texts are packed.  Every stage but the last returns the columns of
``documents``; ``n_chars`` follows the text.  :func:`run` writes each stage's
result as Parquet below ``spark.checkpoint.dir`` and reads it back, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import line_dedup, packing, quality, secrets, simhash
from stockroom.llm.queries import tokenizer_file
from stockroom.session import new_work_dir
from stockroom.tables import read_table


def _counted(docs: DataFrame, like: DataFrame) -> DataFrame:
    """``docs`` in the columns of ``like``, with ``n_chars`` counted anew."""
    kind = dict(like.dtypes).get("n_chars")
    docs = docs.withColumn("n_chars", F.length("text").cast(kind)) if kind else docs
    return docs.select(*like.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, source_dir, "labels"))


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Delete later copies of repeated line runs, and documents that held nothing else."""
    rest = line_dedup.delete_repeated_lines(docs)
    return _counted(rest.filter("removed_lines = 0 or text rlike '[^\\\\s]'"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every group whose fingerprints are alike."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_bits=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace every secret by a mask."""
    return _counted(secrets.redact_secrets(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", delete_repeated_passages),
    ("SimHash near-dedup", drop_near_copies),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the packed pieces."""
    docs, out = read_table(spark, source_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
