"""Best-fit packing of token sequences by a length-histogram plan.

Documents become token pieces of at most ``size`` tokens; only longer
documents are cut.  The plan is made from the histogram of piece lengths, at
most ``size`` numbers: lengths are placed from long to short, each into the
open sequences with the least room that still fits, many equal sequences at a
time.  Planning time and the plan's size depend on ``size`` alone, not on the
number of documents.  Pieces then take their planned places by a join on
their rank within their length.

A null text counts as empty.  Each document ends with ``end_id``, so an empty
text is one piece of one token.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import checkpoint_root

SIZE = 2048
END_ID = 0
#: Words whose ids a worker process remembers before it starts over, about 200 bytes each.
REMEMBERED_WORDS = 1_200_000

PIECES = "doc_id bigint, piece int, start bigint, length int, ids_crc32 bigint"


def plan_sequences(counts: dict[int, int], size: int = SIZE) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of every length.

    Returns runs ``(length, first_rank, last_rank, first_sequence, each, offset)``:
    the pieces of those ranks (from 0) fill consecutive sequences, ``each`` to
    a sequence, the first of them at ``offset``.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # left over: runs of (first sequence, how many)
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        open_rooms = sorted(r for r in room if r >= length and room[r])
        for free in [*open_rooms, size]:
            each = free // length
            while left and (free == size or room[free]):
                if free == size:
                    first, many = opened, -(-left // each)
                    opened += many
                else:
                    first, many = room[free].pop()
                full = min(many, left // each)
                if many > full:  # one sequence that is filled in part, the others stay open
                    rest = min(left - full * each, each)
                    if rest:
                        place = first + full
                        runs.append((length, rank + full * each, rank + full * each + rest - 1, place, rest, size - free))
                        room[free - rest * length].append((place, 1))
                    if many - full - bool(rest):
                        room[free].append((first + full + bool(rest), many - full - bool(rest)))
                else:
                    rest = 0
                if full:
                    runs.append((length, rank, rank + full * each - 1, first, each, size - free))
                    room[free - each * length].append((first, full))
                rank += full * each + rest
                left -= full * each + rest
    return runs


#: Closing punctuation after a letter, which word tokenizers take for a word of its own.
_CLOSING = re.compile(r"(?<=[a-z])([.,])(?= )")


def _simplified(text: str) -> str:
    return _CLOSING.sub(r" \1", text.encode().lower().decode())


@cache
def _tokenizer(path: str):
    """The tokenizer of a file, how to cut texts for it, and the ids of words it has met.

    The ids are kept from task to task.  A tokenizer that ignores case and cuts
    words from punctuation gets simplified texts, which have fewer different words.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    probe = "The end, Then. I "
    alike = tokenizer.encode(probe).ids == tokenizer.encode(_simplified(probe)).ids
    return tokenizer, _simplified if alike else str, {"": b""}


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = SIZE, end_id: int = END_ID) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document's token pieces.

    ``tokenizer_file`` is a file of the ``tokenizers`` library whose tokens
    never span white space.  Each worker process remembers the ids of words it has met.
    The file must be readable under this path wherever tasks run.
    """

    def pieces(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, simplify, known = _tokenizer(tokenizer_file)
        end = np.array([end_id], dtype="<u4").tobytes()
        for part in parts:
            out = []
            for doc_id, text in zip(part["doc_id"], part["text"]):
                words = simplify((text or "").replace("\n", " ") + " ").split(" ")
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                fresh = [w for w in dict.fromkeys(words) if w not in known]
                for at in range(0, len(fresh), 10_000):
                    batch = fresh[at : at + 10_000]
                    for word, e in zip(batch, tokenizer.encode_batch_fast(batch, add_special_tokens=False)):
                        known[word] = np.array(e.ids, dtype="<u4").tobytes()
                ids = b"".join([known[w] for w in words]) + end
                for n, at in enumerate(range(0, len(ids), 4 * size)):
                    piece = ids[at : at + 4 * size]
                    out.append((doc_id, n, at // 4, len(piece) // 4, zlib.crc32(piece)))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(pieces, PIECES)


def place_pieces(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; read ``pieces`` from storage, it is used twice.

    Pieces are ranked within (length, slice) and slices are put one after the
    other, so a length that most pieces have is ranked by many tasks.
    """
    spark = pieces.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = pieces.withColumn("slice", F.expr(f"pmod(xxhash64(doc_id, piece), {slices})").cast("int"))
    sizes = sliced.groupBy(F.col("length").alias("s_length"), F.col("slice").alias("s_slice")).count()
    earlier = Window.partitionBy("s_length").orderBy("s_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count")
    counts = {r.s_length: r.n for r in sizes.groupBy("s_length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_sequences(counts, size),
        "p_length int, first_rank bigint, last_rank bigint, first_sequence bigint, each int, p_offset int",
    )
    rank = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "piece"))
    nth = F.col("rank") - F.col("first_rank")
    return (
        sliced.withColumn("nth", rank - 1)
        .join(starts, (F.col("length") == F.col("s_length")) & (F.col("slice") == F.col("s_slice")))
        .withColumn("rank", F.col("nth") + F.col("before"))
        .join(
            F.broadcast(plan),
            (F.col("length") == F.col("p_length")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank")),
        )
        .select(
            *pieces.columns,
            (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
            (F.col("p_offset") + nth % F.col("each") * F.col("length")).cast("long").alias("offset"),
        )
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SIZE, end_id: int = END_ID) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset``: one row per token piece.

    ``start`` counts the document's tokens before the piece, ``offset`` the
    sequence's.  Sequences have no gaps and hold at most ``size`` tokens.
    """
    checkpoint_root(docs.sparkSession)
    placed = place_pieces(token_pieces(docs, tokenizer_file, size, end_id).checkpoint(), size)
    return placed.withColumn("length", F.col("length").cast("long"))
