"""Near-duplicate operators against brute force on small rows made here."""

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F

from stockroom.llm import embedding_dedup, fingerprints, simhash


def _components(n, linked):
    label = list(range(n))
    for _ in range(n):
        label = [min(label[j] for j in range(n) if linked(i, j) or i == j) for i in range(n)]
    return label


def _bits(text, size=4):
    words = [w for w in text.translate({c: c + 32 for c in range(65, 91)}).replace("\t", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    rng = np.random.default_rng(3)
    long = [f"w{n}" for n in rng.integers(0, 9000, 600)]
    texts = [None, "", "  \t", "One", "one", "É b c d e", " ".join(long), " ".join(long).upper()]
    texts += [" ".join([*long[:k], "changed", *long[k + 1 :]]) for k in range(0, 600, 40)]
    texts += [" ".join(f"x{n}" for n in rng.integers(0, 9000, 50)) for _ in range(20)]
    rows = [(i, t, "a", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, simhash string, component_id int")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    bits = [_bits(t or "") for t in texts]
    assert [got[i].simhash % 2**64 for i in range(len(texts))] == bits
    want = _components(len(texts), lambda i, j: (bits[i] ^ bits[j]).bit_count() <= 4)
    assert [got[i].component_id for i in range(len(texts))] == want
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(want)


def test_golay_keys_meet_at_every_distance_up_to_four():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    b = a.copy()
    for i in range(len(b)):
        for bit in rng.choice(64, i % 5, replace=False):
            b[i] ^= np.uint64(1 << int(bit))
    assert all(set(x) & set(y) for x, y in zip(simhash.golay_keys(a), simhash.golay_keys(b)))


def test_crowded_buckets_are_compared_whole(spark):
    prints = pd.DataFrame({"unit": 1, "side": [0, 0, 1, 1], "simhash": [0, 1, 3, 2**40 - 1]})
    found = simhash._near_pairs(1)(prints)
    assert sorted(zip(found.a, found.b)) == [(3, 1)]


def test_embedding_groups(spark):
    rng = np.random.default_rng(9)
    centres = rng.standard_normal((12, 16))
    near = np.repeat(centres, 12, axis=0) + 0.12 * rng.standard_normal((144, 16))
    vectors = [v.tolist() for v in near] + [near[0].tolist(), (1e-30 * near[0]).tolist()]
    bad = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v, 1) for i, v in enumerate(vectors + bad)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, n_links int")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(df).collect()}
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= 0.9
    want = _components(len(x), lambda i, j: close[i, j])
    exact = sum(got[i].component_id == want[i] and got[i].n_links == close[i].sum() - 1 for i in range(len(x)))
    assert exact >= 0.97 * len(x)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(x), len(rows)))
    assert embedding_dedup.near_duplicates(df.limit(0)).count() == 0


def test_fingerprints_estimate_overlap(spark):
    words = [f"w{n}" for n in range(900)]
    texts = [None, "", "a b", "a b", " ".join(words[:600]), " ".join(words[300:]), " ".join(words)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    df = df.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("f"))
    pairs = df.alias("x").join(df.alias("y"), F.col("x.doc_id") <= F.col("y.doc_id")).select(
        F.col("x.doc_id").alias("i"),
        F.col("y.doc_id").alias("j"),
        fingerprints.resemblance(F.col("x.f"), F.col("y.f")).alias("likeness"),
        fingerprints.containment(F.col("x.f"), F.col("y.f")).alias("inside"),
        fingerprints.distinct_shingles(F.col("x.f")).alias("size"),
        (fingerprints.merged(F.col("x.f"), F.col("y.f")) == F.col("y.f")).alias("merges"),
    )
    got = {(r.i, r.j): r for r in pairs.collect()}
    assert got[0, 1].likeness == 1 and got[2, 3].likeness == 1 and got[1, 2].likeness == 0
    assert abs(got[4, 5].likeness - 296 / 896) < 0.15
    assert abs(got[4, 6].inside - 1) < 0.01 and got[4, 6].merges
    assert abs(got[6, 6].size / 896 - 1) < 0.3


def test_edits_take_the_following_document(spark):
    texts = {1: "abcdef", 5: None, 9: "éèàùâ" * 3, 12: "0123456789"}
    df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(df, 3).collect()}
    import hashlib

    order = sorted(texts, reverse=True)
    for at, i in enumerate(order):
        text, following = texts[i] or "", texts[order[(at + 1) % len(order)]] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert fingerprints.fingerprint_edits(df.limit(0), 3).count() == 0
