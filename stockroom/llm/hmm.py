"""LM scoring with a hidden Markov model trained on the whole corpus.

A text is its words, with A-Z lower-cased, and one end token.  The model has a
few latent states.  Each emits the ``FREQUENT`` most frequent words by
themselves and all others by an ending class; within a class, words are as
likely as their smoothed corpus counts say.  So every text, unseen words
included, has a proper probability.

Baum-Welch training counts expected emissions and transitions in every
partition and sums them with Spark.  It starts from the corpus counts of the
words, made to differ a little between the states, and every round reads all
training texts.  These are kept as symbols, so that only the first step looks
words up.  Training cuts long texts into pieces, and each later piece begins with the
``LEAD`` tokens before it, which only bring the state over the cut: every token
and every move between tokens counts once, and a text has one start.  Scoring
runs the scaled forward recursion over each whole text and is exact.

Word counts cover all training texts.  Tasks hold the counts of the ``KEPT``
most frequent words; the rest of a text's words get theirs by a join, so no task
holds the whole vocabulary.  Null texts count as empty and consist of the end
token.  ``doc_id`` must be unique and not null.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.text import hash_share, most_frequent
from stockroom.session import checkpoint_root

STATES = 8
FREQUENT = 1 << 14
KEPT = 1 << 17
ENDINGS = 256
ROUNDS = 5
PIECE = 1024
LEAD = 32
#: The end token is the empty word, which no text can hold.
END = b""


@dataclass
class Vocabulary:
    """The kept words, most frequent first, and the totals of the training corpus."""

    index: dict[bytes, int]
    counts: np.ndarray
    symbols: np.ndarray  # what a state emits for the kept word
    within: np.ndarray  # log10 probability of the kept word given its symbol
    tokens: int
    distinct: int


@dataclass
class Model:
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # by symbol, then state


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def ending(word: bytes) -> int:
    return FREQUENT + zlib.crc32(word.decode()[-2:].encode()) % ENDINGS


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts; the end token is the empty word."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            n = pa.array(seen.values(), pa.int64())
            return pa.record_batch({"word": pa.array([w.decode() for w in seen], pa.string()), "n": n})

        seen: Counter = Counter()
        for part in parts:
            for text in part["text"]:
                seen.update(tokens(text.as_py()))
            if len(seen) > 300_000:
                yield counted()
                seen = Counter()
        yield counted()

    counted = docs.select("text").mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def read_vocabulary(counts: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """The kept words, and the log10 total of every ending class."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    kept = sorted(most_frequent(counts, "n", KEPT).collect(), key=lambda r: (-r.n, r.word))
    index = {r.word.encode(): i for i, r in enumerate(kept)}
    n = np.array([r.n for r in kept], dtype=np.int64)
    by_ending = F.crc32(F.right("word", F.lit(2)).cast("binary")) % ENDINGS
    mass = np.ones(ENDINGS)
    for e, words, number in counts.groupBy(by_ending).agg(F.sum("n"), F.count("n")).collect():
        mass[e] += words + number
    for word, i in index.items():
        if i < FREQUENT:
            mass[ending(word) - FREQUENT] -= n[i] + 1
    symbols = np.array([i if i < FREQUENT else ending(w) for w, i in index.items()], dtype=np.int64)
    within = np.zeros(len(n))
    within[FREQUENT:] = np.log10(n[FREQUENT:] + 1) - np.log10(mass[symbols[FREQUENT:] - FREQUENT])
    return Vocabulary(index, n, symbols, within, int(total), int(distinct)), np.log10(mass)


def _steps(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences from long to short, and how many of them reach each step."""
    order = np.argsort(-sizes, kind="stable")
    reach = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
    return order, reach


def log_likelihood(model: Model, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """log10 probability of each of the sequences that ``symbols`` holds one after the other."""
    order, reach = _steps(sizes)
    first = (np.cumsum(sizes) - sizes)[order]
    out, state, ones = np.zeros(len(sizes)), None, np.ones(len(model.start))
    for t, n in enumerate(reach):
        state = model.start if t == 0 else state[:n] @ model.moves
        state = state * model.emits[symbols[first[:n] + t]]
        scale = state @ ones
        out[:n] += np.log10(scale)
        state /= scale[:, None]
    result = np.empty(len(sizes))
    result[order] = out
    return result


def expected_counts(model: Model, symbols: np.ndarray, sizes: np.ndarray, leads: np.ndarray) -> np.ndarray:
    """Expected emissions by symbol, then moves by state, then starts, as rows of one table.

    The first ``leads`` symbols of each sequence set its state but are not counted.
    """
    order, reach = _steps(sizes)
    leads = leads[order]
    first = (np.cumsum(sizes) - sizes)[order]
    at = np.concatenate([[0], np.cumsum(reach)])
    seen = np.concatenate([symbols[first[:n] + t] for t, n in enumerate(reach)])
    emitted = model.emits[seen]  # each step is scaled once its likelihood is known
    forward, states = np.empty_like(emitted), len(model.start)
    ones, led = np.ones(states), leads.max(initial=0)
    for t, n in enumerate(reach):
        here = slice(at[t], at[t + 1])
        before = model.start if t == 0 else forward[at[t - 1] : at[t - 1] + n] @ model.moves
        emitted[here] /= ((before * emitted[here]) @ ones)[:, None]
        forward[here] = before * emitted[here]
    moves, back = np.zeros((states, states)), np.ones((0, states))
    gamma = forward  # becomes the posterior from the last step on
    for t in range(len(reach) - 1, -1, -1):
        here, n = slice(at[t], at[t + 1]), len(back)
        ahead = np.ones((reach[t], states))
        if n:
            after = slice(at[t + 1], at[t + 2])
            weighed = emitted[after] * back
            ahead[:n] = weighed @ model.moves.T
            if t + 1 < led:
                weighed *= leads[:n, None] <= t + 1
            moves += forward[at[t] : at[t] + n].T @ weighed
        gamma[here] *= ahead
        if t < led:
            gamma[here] *= leads[: reach[t], None] <= t
        back = ahead
    by_symbol = [np.bincount(seen, gamma[:, k], len(model.emits)) for k in range(states)]
    return np.vstack([np.array(by_symbol).T, moves * model.moves, gamma[: reach[0]].sum(axis=0)])


def coded_texts(docs: DataFrame, vocabulary) -> DataFrame:
    """``symbols``: those of every text, as little-endian unsigned 16-bit integers."""

    def code(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = vocabulary.value
        for part in parts:
            texts = map(tokens, part["text"])
            found = [_symbols(known, words, _places(known, words)).astype("<u2").tobytes() for words in texts]
            yield pd.DataFrame({"symbols": found})

    return docs.select("text").mapInPandas(code, "symbols binary")


def fitted(counts: np.ndarray) -> Model:
    """The model that the expected counts of all texts speak for."""
    states = counts.shape[1]
    emits, moves, start = np.split(counts, [-states - 1, -1])
    emits, moves, start = emits + 0.01, moves + 0.1, start[0] + 0.1
    return Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def improve(coded: DataFrame, model: Model) -> Model:
    """One Baum-Welch round over all texts of ``coded``."""
    states, shared = len(model.start), coded.sparkSession.sparkContext.broadcast(model)

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, total = shared.value, 0

        def add(held: list[np.ndarray]) -> np.ndarray:
            return expected_counts(model, np.concatenate(held), np.array([len(h) for h in held]), np.array(leads))

        held, leads, size = [], [], 0
        for part in parts:
            for text in part["symbols"]:
                found = np.frombuffer(text, "<u2")
                for at in range(0, len(found), PIECE):
                    leads.append(min(at, LEAD))
                    held.append(found[at - leads[-1] : at + PIECE])
                size += len(found)
                if size > 1_000_000:
                    total = total + add(held)
                    held, leads, size = [], [], 0
        if held:
            total = total + add(held)
        if not np.isscalar(total):
            rows = np.flatnonzero(total.any(axis=1))
            yield pd.DataFrame({"row": rows} | {f"s{k}": total[rows, k] for k in range(states)})

    names = [f"s{k}" for k in range(states)]
    summed = (
        coded.mapInPandas(count, "row int, " + ", ".join(f"{s} double" for s in names))
        .groupBy("row")
        .agg(*[F.sum(s).alias(s) for s in names])
        .collect()
    )  # one row per symbol and state at most
    table = np.zeros((len(model.emits) + states + 1, states))
    for row, *values in summed:
        table[row] = values
    return fitted(table)


def _places(known: Vocabulary, words: list[bytes]) -> np.ndarray:
    """The places of words among the kept ones; -1 for others."""
    return np.fromiter(map(known.index.get, words, repeat(-1)), np.int64, len(words))


def _symbols(known: Vocabulary, words: list[bytes], places: np.ndarray) -> np.ndarray:
    symbols = known.symbols[places] if len(known.symbols) else places.copy()
    for i in np.flatnonzero(places < 0):
        symbols[i] = ending(words[i])
    return symbols


def first_model(known: Vocabulary) -> Model:
    rng = np.random.default_rng(11)
    frequency = np.bincount(known.symbols, known.counts, FREQUENT + ENDINGS) + 0.5
    emits = frequency[:, None] * rng.gamma(2.0, size=(len(frequency), STATES))
    moves = np.eye(STATES) * 0.9 + 0.1 / STATES
    return Model(np.full(STATES, 1 / STATES), moves / moves.sum(axis=1), emits / emits.sum(axis=0))


def train(docs: DataFrame, known: Vocabulary, vocabulary) -> Model:
    """The model after ``ROUNDS`` rounds over all texts of ``docs``."""
    coded, model = coded_texts(docs, vocabulary).checkpoint(), first_model(known)
    for _ in range(ROUNDS):
        model = improve(coded, model)
    return model


SCORES = "doc_id bigint, n_tokens bigint, kept_known bigint, kept_base double, kept_score double, others array<string>"


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of independent words by add-one smoothing; ``n_known`` counts the tokens
    that the training texts hold.
    """
    checkpoint_root(docs.sparkSession)
    counts = word_counts(training).checkpoint()
    known, mass = read_vocabulary(counts)
    vocabulary = docs.sparkSession.sparkContext.broadcast(known)
    model = docs.sparkSession.sparkContext.broadcast(train(training, known, vocabulary))
    norm = math.log10(known.tokens + known.distinct + 1)

    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = vocabulary.value
        base, within = np.log10(np.append(known.counts, 0) + 1) - norm, np.append(known.within, 0.0)
        for part in parts:
            rows, held = [], []
            for doc_id, text in zip(part["doc_id"], part["text"]):
                words = tokens(text)
                places = _places(known, words)
                held.append(_symbols(known, words, places))
                kept = places[places >= 0]
                others = [words[i].decode() for i in np.flatnonzero(places < 0)]
                rows.append((doc_id, len(words), len(kept), base[kept].sum(), within[kept].sum(), others))
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in SCORES.split(", ")])
            if held:
                out["kept_score"] += log_likelihood(
                    model.value, np.concatenate(held), np.array([len(h) for h in held])
                )
            yield out

    scored = docs.select("doc_id", "text").mapInPandas(score, SCORES).checkpoint()
    masses = F.array(*[F.lit(float(m)) for m in mass])
    by_ending = (F.crc32(F.right("other", F.lit(2)).cast("binary")) % ENDINGS).cast("int")
    n = F.coalesce("n", F.lit(0))
    others = (
        scored.select(F.col("doc_id").alias("o_doc"), F.explode("others").alias("other"))
        .join(counts, F.col("other") == F.col("word"), "left")
        .groupBy("o_doc")
        .agg(
            F.count("n").alias("more_known"),
            F.sum(F.log10(n + 1) - norm).alias("more_base"),
            F.sum(F.log10(n + 1) - F.get(masses, by_ending)).alias("more_score"),
        )
    )
    zero = F.lit(0)
    return scored.join(others, F.col("doc_id") == F.col("o_doc"), "left").select(
        "doc_id",
        "n_tokens",
        (F.col("kept_known") + F.coalesce("more_known", zero)).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("kept_base") + F.coalesce("more_base", zero)).alias("base_score"),
        (F.col("kept_score") + F.coalesce("more_score", zero)).alias("score"),
    )


def training_texts(docs: DataFrame) -> DataFrame:
    """The six sevenths of the documents that the model learns from; the rest are held out."""
    return docs.filter(hash_share(F.col("doc_id"), 7) != 2)
