"""Learning the explicit flag for packed songs whose files lack it.

A packed file without the field gets ``explicit = false`` at load.  This
job instead predicts the flag from tempo, loudness and genre with a
logistic regression trained on every song whose flag is known: text
records, and packed rows of files that carry the field.  Training and
scoring are Spark ML stages, so both run distributed; loudness that a file
lacks is treated as unknown (imputed), not as the load default 0.0.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["tempo", "loudness", "genre"]
#: Genre texts are hashed to so many places, however many there are.
GENRE_PLACES = 1 << 12
MAX_ITER = 30
REG_PARAM = 0.01
THRESHOLD = 0.5


def feature_frame(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.col("tempo").cast("double").alias("_tempo"),
        F.col("loudness").cast("double").alias("_loudness"),
        F.coalesce(F.col("genre"), F.lit("")).alias("_genre"),
    )


def explicit_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            Imputer(inputCols=["_tempo", "_loudness"], outputCols=["_tempo_f", "_loudness_f"]),
            FeatureHasher(inputCols=["_genre"], outputCol="_genre_v", numFeatures=GENRE_PLACES),
            VectorAssembler(inputCols=["_tempo_f", "_loudness_f", "_genre_v"], outputCol="features"),
            LogisticRegression(
                featuresCol="features", labelCol="label", maxIter=MAX_ITER, regParam=REG_PARAM
            ),
        ]
    )


def fit_explicit_model(known: DataFrame) -> PipelineModel:
    """Fit on rows with a known ``explicit`` flag."""
    train = feature_frame(known).withColumn("label", F.col("explicit").cast("double"))
    return explicit_pipeline().fit(train)


def predict_explicit(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``explicit_probability`` and the predicted ``explicit``."""
    scored = model.transform(feature_frame(rows))
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(
        *keep,
        prob.alias("explicit_probability"),
        (prob >= F.lit(THRESHOLD)).alias("explicit"),
    )


def held_out_accuracy(known: DataFrame, test_share: float = 0.2, seed: int = 7) -> tuple[float, float]:
    """(model accuracy, majority-class accuracy) on a hash-chosen held-out share."""
    u = (F.xxhash64(F.lit(seed), *[F.col(c) for c in known.columns]).bitwiseAND(F.lit(1023)) / 1024.0)
    flagged = known.withColumn("_test", u < F.lit(test_share))
    train = flagged.filter(~F.col("_test")).drop("_test")
    test = flagged.filter(F.col("_test")).drop("_test")
    model = fit_explicit_model(train)
    scored = model.transform(feature_frame(test).withColumn("label", F.col("explicit").cast("double")))
    acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)
    share_true = test.agg(F.avg(F.col("explicit").cast("double"))).first()[0] or 0.0
    return acc, max(share_true, 1 - share_true)


def known_and_missing(text_songs: DataFrame, packs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Songs with a known flag, and the loadable packed songs of files that lack the field.

    All rows of a file decide whether it has the field, also those that cannot be loaded.
    """
    presence = packs.groupBy("file").agg(F.bool_or(F.col("explicit").isNotNull()).alias("_has"))
    tagged = packs.join(presence, "file").filter("duration_ms is not null and year is not null")
    cols = ["tempo", "loudness", "genre", "explicit"]
    known = text_songs.select(*cols).unionByName(
        tagged.filter(F.col("_has") & F.col("explicit").isNotNull()).select(*cols)
    )
    missing = tagged.filter(~F.col("_has")).drop("_has")
    return known, missing
