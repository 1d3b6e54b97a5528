"""SimHash near-dedup with Golay-code keys.

A text's fingerprint has 64 bits; a bit is set when it is set in more than half
of the XXH64 hashes (seed 42) of the text's word shingles.  Near copies have
fingerprints that differ in few bits.

All pairs of up to four differing bits are found without comparing all pairs.
A fingerprint is cut into three segments of at most 23 bits.  The binary Golay
code of length 23 has exactly one codeword within three bits of any segment,
and the codewords met when flipping up to one bit number one or six.  So two
segments that differ in one bit share the codeword of either, and two that
differ in two bits share one of their codewords.  By the pigeonhole principle
four differing bits leave either two segments with at most one each, or one
segment equal and two with two each.  Both cases give the two fingerprints a
common key of one segment's codeword with another's codeword or bits.
Fingerprints that share a key are compared bit by bit.

Texts with equal fingerprints are one row from there on, so a text copied a
million times costs one comparison.  Null texts count as empty; texts without
words have fingerprint zero and link like any other.  Texts with fewer words
than a shingle have one shingle, all their words.  ``doc_id`` must be unique
and not null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.buckets import connect, units
from stockroom.operators.components import connected_components
from stockroom.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

#: First bit and length of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011


def _remainder(values: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit polynomials by the generator: zero for codewords."""
    values = values.copy()
    for bit in range(22, 10, -1):
        values = np.where(values >> bit & 1, values ^ (GOLAY << (bit - 11)), values)
    return values


def _error_patterns() -> np.ndarray:
    """By remainder, the one pattern of up to three flipped bits that leaves it."""
    single = [0] + [1 << i for i in range(23)]
    flips = np.unique([a ^ b ^ c for a in single for b in single for c in single])
    table = np.zeros(1 << 11, dtype=np.int64)
    table[_remainder(flips)] = flips
    return table


def _codewords(segment: np.ndarray, bits: int, errors: np.ndarray) -> np.ndarray:
    """Per row the index of the nearest codeword, then those after flipping each bit."""
    flips = np.array([0] + [1 << i for i in range(bits)], dtype=np.int64)
    near = segment[:, None] ^ flips
    return (near ^ errors[_remainder(near)]) >> 11


def golay_keys(fingerprints: np.ndarray) -> list[np.ndarray]:
    """Distinct keys of every fingerprint (unsigned 64-bit)."""
    errors = _error_patterns()
    parts, nearest, around = [], [], []
    for first, bits in SEGMENTS:
        part = (fingerprints >> np.uint64(first) & np.uint64((1 << bits) - 1)).astype(np.int64)
        words = _codewords(part, bits, errors)
        parts.append(part)
        nearest.append(words[:, :1])
        around.append(words)
    columns = []
    for n, (a, b) in enumerate(((0, 1), (1, 2), (2, 0))):
        columns.append(around[a] << 12 | nearest[b] | 2 * n << 40)
        columns.append(nearest[a] << 12 | around[b] | 2 * n << 40)
        columns.append(parts[a][:, None] << 12 | around[b] | (2 * n + 1) << 40)
    keys = np.sort(np.concatenate(columns, axis=1), axis=1)
    fresh = np.concatenate([np.ones((len(keys), 1), bool), keys[:, 1:] != keys[:, :-1]], axis=1)
    return np.split(keys[fresh], np.cumsum(fresh.sum(axis=1))[:-1]) if len(keys) else []


def text_fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as a signed 64-bit integer."""
    from xxhash import xxh64_intdigest

    # Bytes are lower-cased and split by ASCII rules, whatever the language.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(e + 1 for e in ends)]
    spans = zip(starts, ends[min(shingle, len(words)) - 1 :])
    set_bits, total = np.zeros(64, dtype=np.int64), 0
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), dtype="<u8")
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, simhash``: the fingerprint of every document."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", simhash("text").alias("simhash"))


def _near_pairs(max_bits: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Each fingerprint of the cell with the least one it is linked to."""
        rows = rows.sort_values(["unit", "simhash"])
        unit, side = rows["unit"].to_numpy(), rows["side"].fillna(-1).to_numpy()
        prints = rows["simhash"].to_numpy().astype(np.int64)
        label, found, waiting = np.arange(len(rows)), [], 0
        at = np.arange(len(rows))
        for gap in range(1, len(rows)):
            at = at[at + gap < len(rows)]
            at = at[unit[at] == unit[at + gap]]
            if not len(at):
                break
            near = np.bitwise_count((prints[at] ^ prints[at + gap]).view(np.uint64)) <= max_bits
            near &= (side[at] == -1) | (side[at] != side[at + gap])
            found.append((at[near], at[near] + gap))
            waiting += int(near.sum())
            if waiting > 1_000_000:
                label, found, waiting = connect(label, *map(np.concatenate, zip(*found))), [], 0
        if found:
            label = connect(label, *map(np.concatenate, zip(*found)))
        moved = label != np.arange(len(rows))
        return pd.DataFrame({"a": prints[moved], "b": prints[label[moved]]})

    return compare


def near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, cell_rows: int = 50_000
) -> DataFrame:
    """``doc_id, simhash, component_id`` for every document.

    ``component_id`` is the least ``doc_id`` reachable through fingerprints
    that differ in at most ``max_bits`` bits (four at most).
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the keys find pairs of up to 4 differing bits")
    checkpoint_root(docs.sparkSession)
    prints = with_fingerprint(docs, shingle).checkpoint()
    distinct = prints.groupBy("simhash").agg(F.min("doc_id").alias("least_doc")).checkpoint()

    @F.pandas_udf("array<bigint>")
    def keys(simhash: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in simhash:
            yield pd.Series(golay_keys(s.to_numpy().astype(np.int64).view(np.uint64)), dtype=object)

    keyed = distinct.select("simhash", F.explode(keys("simhash")).alias("key"))
    cells = max(1, distinct.count() * 50 // cell_rows)
    # Most keys that are shared at all are shared by two fingerprints, the least and the greatest.
    shared = (
        keyed.groupBy(F.col("key").alias("of_bucket"))
        .agg(F.count(F.lit(1)).alias("size"), F.min("simhash").alias("a"), F.max("simhash").alias("b"))
        .filter((F.col("size") > 2) | ((F.col("size") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)))
        .checkpoint()
    )
    crowded = shared.filter("size > 2").select("of_bucket", "size")
    links = (
        units(keyed, crowded, "key", "simhash", cells)
        .select("cell", "unit", "side", "simhash")
        .groupBy("cell")
        .applyInPandas(_near_pairs(max_bits), "a bigint, b bigint")
        .unionByName(shared.filter("size = 2").select("a", "b"))
    )
    # Components of documents: each fingerprint stands for its least document.
    first = distinct.select(F.col("simhash").alias("a"), F.col("least_doc").alias("doc_a"))
    second = distinct.select(F.col("simhash").alias("b"), F.col("least_doc").alias("doc_b"))
    groups = connected_components(links.distinct().join(first, "a").join(second, "b"), "doc_a", "doc_b")
    group_of = distinct.join(groups, F.col("least_doc") == F.col("id"), "left").select(
        F.col("simhash").alias("of_simhash"), F.coalesce("component", "least_doc").alias("component_id")
    )
    return prints.join(group_of, F.col("simhash") == F.col("of_simhash")).drop("of_simhash")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of every group of near duplicates, the one with the least ``doc_id``."""
    kept = near_duplicates(docs, shingle, max_bits).filter("doc_id = component_id")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi")
