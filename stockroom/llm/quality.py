"""Quality classifier: a factorisation machine over words, structure and metadata.

Every text becomes one sparse vector: its words hashed to ``HASHED_WORDS``
places and scaled to length one, statistics of its structure (symbols, digits,
capitals, repeated words, line and word lengths) and the character count from
its metadata.  The machine weighs each feature and, by a low-rank product, each
pair of features.  The sum over all pairs is half the difference of the squared
sum and the sum of squares, so scoring takes time linear in the words.

Labels are learned from a bounded sample, at most about ``max_rows`` rows
drawn by a hash of the key; all texts are scored whole.  Null and empty texts
have all-zero words and structure and get a score like any other text.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.text import hash_share, words

HASHED_WORDS = 1 << 12
FACTORS = 4
MAX_ROWS = 12_000
ACCEPT = 0.3

STATISTICS = ("symbols", "digits", "capitals", "repeats", "line_length", "word_length", "size", "known_size")


def _with_features(docs: DataFrame) -> DataFrame:
    """``doc_id, tokens`` and one column per statistic, each from 0 to about 1."""
    text, n = F.col("body"), F.greatest(F.length("body"), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / n

    known = F.coalesce(F.col("n_chars"), F.lit(0)) if "n_chars" in docs.columns else F.length("body")
    counted = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body"), known.alias("known"))
    counted = counted.select("doc_id", "body", "known", words(F.col("body")).alias("tokens"))
    tokens = F.greatest(F.size("tokens"), F.lit(1))
    return counted.select(
        "doc_id",
        "tokens",
        (5 * share(r"[^\p{L}\p{N}\s]")).alias("symbols"),
        (5 * share(r"\p{N}")).alias("digits"),
        (5 * share(r"\p{Lu}")).alias("capitals"),
        (1 - F.size(F.array_distinct("tokens")) / tokens).alias("repeats"),
        (F.log1p(n / (1 + F.regexp_count(text, F.lit("\n")))) / 10).alias("line_length"),
        (F.log1p(n / tokens) / 5).alias("word_length"),
        (F.log1p(n) / 15).alias("size"),
        (F.log1p(F.greatest("known", F.lit(0))) / 15).alias("known_size"),
    )


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> PipelineModel:
    """Learn from ``labels`` (``doc_id, quality``); rows without a label, a text or a match are left out."""
    known = labels.select(F.col("doc_id").alias("l_doc"), F.col("quality").cast("double").alias("label"))
    known = known.dropna().dropDuplicates(["l_doc"])
    share = min(1.0, max_rows / max(1, known.count()))
    drawn = known.filter(F.expr("pmod(xxhash64(l_doc), 1000000)") < int(share * 1_000_000))
    rows = _with_features(docs.join(drawn, F.col("doc_id") == F.col("l_doc"), "left_semi"))
    sample = rows.join(drawn, F.col("doc_id") == F.col("l_doc")).repartition(8, "doc_id").persist()
    steps = [
        HashingTF(numFeatures=HASHED_WORDS, inputCol="tokens", outputCol="counts"),
        Normalizer(inputCol="counts", outputCol="hashed"),
        VectorAssembler(inputCols=["hashed", *STATISTICS], outputCol="features"),
        FMClassifier(
            factorSize=FACTORS, maxIter=80, stepSize=0.05, regParam=1e-4, initStd=0.05, seed=7, solver="adamW"
        ),
    ]
    model = Pipeline(stages=steps).fit(sample)
    sample.unpersist()
    return model


def score_quality(docs: DataFrame, model: PipelineModel) -> DataFrame:
    """``doc_id, score, predicted`` for every document; ``predicted`` is 1 from ``ACCEPT`` on."""
    scored = model.transform(_with_features(docs)).select(
        "doc_id", vector_to_array("probability")[1].alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def learning_labels(labels: DataFrame) -> DataFrame:
    """The four fifths of the labels that may be learned from; the rest are held out."""
    return labels.filter(hash_share(F.col("doc_id"), 5) != 0)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts; without labels to learn from, it accepts all."""
    good = score_quality(docs, fit_quality(docs, learning_labels(labels))).filter("predicted = 1")
    return docs.join(good.select("doc_id"), "doc_id", "left_semi")
