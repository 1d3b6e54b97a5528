"""The operators applied to whole tables: documents, embeddings and pages.

Each function takes a session and the folder that holds the tables as
``<name>.parquet``, and returns one row per document, vector, page or piece.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import byte_bpe, embedding_dedup, fingerprints, hmm, line_dedup, manifest, packing, quality
from stockroom.llm import quality_rules, secrets, simhash, token_alignment, url_rules
from stockroom.llm.text import hash_share
from stockroom.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; ``held_out`` marks those whose labels were not learned from."""
    docs = read_table(spark, source_dir, "documents")
    labels = quality.learning_labels(read_table(spark, source_dir, "labels"))
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.select("doc_id", (hash_share(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited version, compared with each other."""
    docs = read_table(spark, source_dir, "documents")
    return fingerprints.fingerprint_edits(docs, int(spark.conf.get("spark.sql.shuffle.partitions")))


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of the text decoded from them."""
    docs = read_table(spark, source_dir, "documents")
    return byte_bpe.round_trip(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group and number of links of every vector."""
    return embedding_dedup.near_duplicates(read_table(spark, source_dir, "embeddings"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    return secrets.secret_report(read_table(spark, source_dir, "documents"))


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without later copies of line runs that repeat."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return line_dedup.delete_repeated_lines(docs)


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, source_dir, "documents"))
    fingerprint = F.lpad(F.lower(F.hex("simhash")), 16, "0")
    return found.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rule that decides on every page's URL, and its verdict."""
    return url_rules.judge_urls(read_table(spark, source_dir, "pages").select("page_id", "url")).drop("url")


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under a language model of the training documents."""
    docs = read_table(spark, source_dir, "documents")
    scored = hmm.score_texts(docs, hmm.training_texts(docs))
    return scored.withColumn("held_out", hash_share(F.col("doc_id"), 7) == 2)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document's token pieces in training sequences."""
    return packing.pack_documents(
        read_table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json")
    )


def aligned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    return token_alignment.alignment_report(
        read_table(spark, source_dir, "documents"),
        tokenizer_file("byte_bpe_50k.tiktoken"),
        tokenizer_file("piece_bpe_32k.model"),
    )


def document_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest digests and proof of every document, checked after some rows were altered.

    Every seventh document, by a hash of its key, is checked as if one had been
    added to its ``n_chars``; its proof must then fail.
    """
    docs = read_table(spark, source_dir, "documents")

    def leaf(n_chars: Column) -> Column:
        return manifest.row_digest(*[F.col(c) for c in ("doc_id", "source", "lang")], n_chars, F.col("text"))

    altered = hash_share(F.col("doc_id"), 7) == 0
    checked = F.when(altered, leaf(F.col("n_chars") + 1)).otherwise(leaf(F.col("n_chars")))
    leaves = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), checked.alias("checked"))
    proved = manifest.prove_rows(leaves, group="lang", key="doc_id", leaf="leaf")
    folded = proved.withColumn("folded_root", manifest.fold(F.col("checked"), F.col("steps")))
    return folded.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(manifest.siblings(F.col("steps")), ""), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule counts of every document, and whether it is worth keeping."""
    docs, labels = (read_table(spark, source_dir, name) for name in ("documents", "labels"))
    return quality_rules.judge(docs, quality_rules.fit_classifier(docs, quality_rules.learning_labels(labels)))
