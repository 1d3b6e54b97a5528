"""Byte-level BPE encoding and decoding of text columns.

A text is cut into words by a split pattern and each word is encoded on its
own: its UTF-8 bytes are pieces, and the neighbouring pair whose joined bytes
have the lowest rank is merged, leftmost first, until no pair has a rank.

Texts come in batches.  The distinct words of a batch are encoded once and
their ids dealt to all places where the words stand, so that the time a text
takes depends little on the merges.  A task remembers words from batch to
batch, ``common`` of them at most, and encodes others again: what it holds is
bounded by ``common``, not by the vocabulary.  The ids are the same either way.

Decoding looks up the bytes of each id and joins them.  Null and empty texts
have no ids.  A word's time grows little faster than its length, also for
unbroken runs of many thousand letters.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

#: Splits texts the way the public 50k byte-level vocabularies expect.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
COMMON_WORDS = 1 << 18
#: Longer words are not remembered, which bounds the size of what is.
COMMON_WORD_BYTES = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: ranked merges over its bytes."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # By the place where a piece starts: where it ends (0 once merged), and where the one before starts.
    ends, before = list(range(1, size + 1)), list(range(-1, size))

    def pair(at: int) -> tuple[int, int, int, int] | None:
        middle = ends[at]
        rank = ranks.get(word[at : ends[middle]]) if middle < size else None
        return None if rank is None else (rank, at, middle, ends[middle])

    pairs = [p for p in map(pair, range(size)) if p]
    heapify(pairs)
    while pairs:
        _, at, middle, end = heappop(pairs)
        if ends[at] != middle or ends[middle] != end:
            continue  # one of the two has been merged since
        ends[at], ends[middle], before[end] = end, 0, at
        for changed in (before[at], at):
            if changed >= 0 and (new := pair(changed)):
                heappush(pairs, new)
    return [ranks[word[at:end]] for at, end in enumerate(ends) if end]


def text_words(text: Column, pattern: str = SPLIT) -> Column:
    # (?U) makes \s match all Unicode white space.
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"(?U){pattern}"), F.lit(0))


def _deal(lists: pa.ListArray, ids: list[list[int]], places: np.ndarray) -> pa.ListArray:
    """``lists`` with each element replaced by the ids at its place in ``ids``, joined per list."""
    sizes = np.array([len(i) for i in ids], np.int64)
    joined = np.array([i for word in ids for i in word], np.int32)
    taken = sizes[places]
    ends = np.concatenate([[0], np.cumsum(taken)])
    shift = (np.cumsum(sizes) - sizes)[places] - ends[:-1]
    bounds = lists.offsets.to_numpy()
    flat = joined[np.repeat(shift, taken) + np.arange(ends[-1])]
    return pa.ListArray.from_arrays(pa.array(ends[bounds - bounds[0]], pa.int32()), pa.array(flat, pa.int32()))


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT, common: int = COMMON_WORDS) -> DataFrame:
    """``doc_id, ids``: the token ids of every text."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encoded(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, known = shared.value, {}

        def ids(word: str) -> list[int]:
            if (found := known.get(word)) is None:
                code = word.encode()
                found = encode_word(code, ranks)
                if len(known) < common and len(code) <= COMMON_WORD_BYTES:
                    known[word] = found
            return found

        for part in parts:
            words = part["words"]
            distinct = words.flatten().dictionary_encode()
            found = [ids(w) for w in distinct.dictionary.to_pylist()]
            dealt = _deal(words, found, distinct.indices.to_numpy())
            yield pa.RecordBatch.from_arrays([part["doc_id"], dealt], ["doc_id", "ids"])

    schema = StructType([docs.schema["doc_id"], StructField("ids", ArrayType(IntegerType()))])
    return docs.select("doc_id", text_words(F.col("text"), pattern).alias("words")).mapInArrow(encoded, schema)


def _with_bytes(encoded: DataFrame, name: str, join: Callable[[pa.ListArray], pa.Array]) -> DataFrame:
    """``encoded`` with a binary column made from its ``ids``."""

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            yield pa.RecordBatch.from_arrays([*part.columns, join(part["ids"])], [*part.schema.names, name])

    return encoded.mapInArrow(add, StructType([*encoded.schema.fields, StructField(name, BinaryType())]))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for."""
    by_rank = {rank: piece for piece, rank in ranks.items()}
    pieces = encoded.sparkSession.sparkContext.broadcast([by_rank.get(i, b"") for i in range(max(by_rank) + 1)])

    def join(ids: pa.ListArray) -> pa.Array:
        bounds = ids.offsets.to_numpy()
        found = pa.array(pieces.value, pa.binary()).take(ids.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds - bounds[0]), found), b"")

    return _with_bytes(encoded, "decoded", join)


def pack_ids(encoded: DataFrame) -> DataFrame:
    """``encoded`` with ``packed``: its ``ids`` as little-endian unsigned 32-bit integers."""

    def join(ids: pa.ListArray) -> pa.Array:
        bounds, flat = ids.offsets.to_numpy(), ids.flatten().to_numpy().astype("<u4")
        ends = ((bounds - bounds[0]) * 4).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(flat)])

    return _with_bytes(encoded, "packed", join)


def round_trip(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: digests of the ids and of the text decoded from them."""
    ranks = read_ranks(ranks_file)
    return pack_ids(decode(encode(docs, ranks), ranks)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
