"""Quality rules: counts of repetition and symbols, and a calibrated classifier.

Every text is measured by a few rules and scored by a logistic regression over
hashed words and hashed character n-grams.  The regression is learned from
labelled rows; a second, one-dimensional one, learned from other labelled rows,
turns its margin into a probability.  Texts are measured and scored whole, in
one pass over Arrow batches, and judged by fixed thresholds.

Labels are learned from a bounded sample, at most about ``max_rows`` rows drawn
by a hash of the key.  Without rows of both labels there is no classifier: the
probability is then null and the rules alone decide.  Null and empty texts have
no words and fail the rules.  Repeated rows each get their own result, an empty
table gives an empty one, and other columns of ``docs`` are ignored.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.text import hash_share

#: Places that words are hashed to, and as many again for character n-grams.
PLACES = 1 << 15
GRAM = 4
WINDOW = 8
MAX_ROWS = 12_000

#: Fixed thresholds of the verdict.
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
LEAST_PROBABILITY = 0.4

_SPACES, _SYMBOLS = (np.isin(np.arange(128), list(chars)) for chars in (b" \t\n\v\f\r", b"#*$%&|<>"))


@dataclass
class Classifier:
    """Weights by hashed place, and the line that calibrates their sum."""

    weights: np.ndarray
    intercept: float
    slope: float
    shift: float

    def probability(self, places: np.ndarray, values: np.ndarray) -> float:
        margin = self.slope * (self.weights[places] @ values + self.intercept) + self.shift
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, margin))))


def repeated_words(numbers: np.ndarray, window: int = WINDOW) -> int:
    """How many words lie in runs of ``window`` words, a power of two, that occur more than once.

    ``numbers`` stands for the words.  Neighbouring numbers are joined into one
    until each stands for a whole run, so runs are compared exactly.
    """
    if len(numbers) <= window:
        return 0
    step = 1
    while step < window:
        pairs = numbers[:-step] * (int(numbers.max()) + 1) + numbers[step:]
        numbers = np.unique(pairs, return_inverse=True)[1]
        step *= 2
    starts = np.flatnonzero(np.bincount(numbers)[numbers] > 1)
    return int(np.minimum(np.diff(starts), window).sum()) + window if len(starts) else 0


def _scaled(counts: np.ndarray) -> np.ndarray:
    damped = np.log1p(counts)
    return damped / max(1e-12, math.sqrt(damped @ damped))


def measure(text: str | None) -> tuple[tuple[int, int, int, int, int], np.ndarray, np.ndarray]:
    """The rules' counts, and the text as hashed places with their values.

    Counts: words, characters in words, symbols, lines with a word that equal an
    earlier line, and words in repeated runs.
    """
    text = text or ""
    words = text.encode().split()
    distinct = dict.fromkeys(words)
    numbers = dict(zip(distinct, range(len(distinct))))
    numbered = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    ascii_codes = np.minimum(codes, 127)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    counts = (
        len(words),
        len(codes) - int(_SPACES[ascii_codes].sum()),
        int(_SYMBOLS[ascii_codes].sum()),
        len(lines) - len(set(lines)),
        repeated_words(numbered),
    )
    word_places = np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct)) % PLACES
    grams = np.zeros(max(0, len(codes) - GRAM + 1), dtype=np.uint32)
    for i in range(GRAM):
        grams = grams * np.uint32(0x01000193) + codes[i : i + len(grams)]
    gram_counts = np.bincount((grams ^ (grams >> np.uint32(15))) % PLACES)
    gram_places = np.flatnonzero(gram_counts)
    word_counts = np.bincount(word_places, np.bincount(numbered, minlength=len(distinct))) if words else np.zeros(0)
    word_places = np.flatnonzero(word_counts)
    places = np.concatenate([word_places, gram_places + PLACES])
    return counts, places, np.concatenate([_scaled(word_counts[word_places]), _scaled(gram_counts[gram_places])])


def _labelled(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``key, label, features`` of at most about ``max_rows`` labelled texts."""
    known = labels.select(F.col("doc_id").alias("key"), F.col("quality").cast("double").alias("label"))
    known = known.dropna().dropDuplicates(["key"])
    share = min(1.0, max_rows / max(1, known.count()))
    drawn = known.filter(F.expr("pmod(xxhash64(key), 1000000)") < int(share * 1_000_000))
    texts = docs.select("doc_id", "text").join(drawn, F.col("doc_id") == F.col("key")).select("key", "label", "text")

    def features(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [measure(text.as_py())[1:] for text in part["text"]]
            places = pa.array([p for p, _ in found], pa.list_(pa.int32()))
            values = pa.array([v for _, v in found], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part["key"], part["label"], places, values], ["key", "label", "p", "v"])

    vector = F.udf(lambda p, v: Vectors.sparse(2 * PLACES, p, v), VectorUDT())
    rows = texts.mapInArrow(features, "key bigint, label double, p array<int>, v array<double>")
    return rows.select("key", "label", vector("p", "v").alias("features"))


def fit_classifier(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Classifier | None:
    """Learn from ``labels`` (``doc_id, quality``); null without rows of both labels.

    A quarter of the rows, by a hash of the key, only calibrates.
    """
    rows = _labelled(docs, labels, max_rows).withColumn("part", F.expr("pmod(xxhash64(key, 1), 4)")).persist()
    learned, calibrating = rows.filter("part > 0"), rows.filter("part = 0")
    if any(part.select("label").distinct().count() < 2 for part in (learned, calibrating)):
        rows.unpersist()
        return None
    model = LogisticRegression(regParam=1e-4, maxIter=60, standardization=False).fit(learned.select("label", "features"))
    weights, intercept = model.coefficients.toArray(), float(model.intercept)
    margins = F.udf(lambda x: Vectors.dense(float(x.values @ weights[x.indices]) + intercept), VectorUDT())
    line = LogisticRegression(regParam=1e-3).fit(calibrating.select("label", margins("features").alias("features")))
    rows.unpersist()
    return Classifier(weights, intercept, float(line.coefficients[0]), float(line.intercept))


SCORES = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, probability double"
)


def judge(docs: DataFrame, classifier: Classifier | None) -> DataFrame:
    """The counts, ``probability``, ``base_failed`` and ``kept`` of every text.

    ``base_failed`` marks texts that break a rule; ``kept`` is true for the
    others if their probability of being good reaches ``LEAST_PROBABILITY``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)
    names = [field.split()[0] for field in SCORES.split(", ")]

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in parts:
            rows = []
            for text in part["text"]:
                counts, places, values = measure(text.as_py())
                rows.append((*counts, model.probability(places, values) if model else None))
            columns = list(zip(*rows)) or [()] * 6
            arrays = [pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(columns[5], pa.float64())]
            yield pa.RecordBatch.from_arrays([part["doc_id"], *arrays], names)

    words = F.col("n_words")
    failed = (words < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * words)
    good = F.coalesce(F.col("probability") >= LEAST_PROBABILITY, F.lit(True))
    scored = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, SCORES)
    return scored.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & good)


def learning_labels(labels: DataFrame) -> DataFrame:
    """Four fifths of the labels; the rest stay unseen, to measure the classifier."""
    return labels.filter(hash_share(F.col("doc_id"), 5) != 0)
