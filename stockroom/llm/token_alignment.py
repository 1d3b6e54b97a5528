"""Alignment of two tokenizers over the same texts.

Tokens of both sides are byte ranges of one text.  For every token's start an
as-of merge, keyed by document, finds the other side's token that covers it; the
union of both directions is all overlapping pairs.  Where two overlapping tokens
end together the text can be cut: these cuts make the groups, the shortest runs
of tokens that stand for the same bytes on both sides, and the pairs are links.

How often an id pair is linked is counted over all texts.  Of two linked tokens
the shorter is the end of the longer one, so the number of different pairs is at
most the number of bytes in both vocabularies, whatever the size of the corpus.
That table is therefore sent to all tasks.

Texts that are null, empty, or not restored byte by byte by both tokenizers have
no tokens.  Repeated rows each get their own result, an empty table gives an
empty one, and other columns of ``docs`` are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.byte_bpe import SPLIT, read_ranks
from stockroom.session import new_work_dir

#: Characters of text that a task aligns at a time; a longer text is aligned by itself.
SLICE = 300_000
#: Texts whose links a task weighs at a time.
WEIGHED = 500

GROUPS = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, link_a array<int>, link_b array<int>"


class _Side:
    """The byte strings of a vocabulary, their sizes, and the ids as text before each separator."""

    def __init__(self, pieces: list[bytes], separators: tuple[str, str]):
        self.pieces = pieces
        self.sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        self.names = np.array([f"{i}{s}" for i in range(len(pieces)) for s in separators], dtype=object)


@cache
def _byte_side(ranks_file: str):
    import tiktoken

    ranks = read_ranks(ranks_file)
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    return encoding, _Side(pieces, (",", "|"))


@cache
def _piece_side(model_file: str):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        pieces.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    return model, _Side(pieces, (",", ";"))


def _tokens(ids: list[list[int]], side: _Side) -> pd.DataFrame:
    """One row per token: its document, id, and byte range; documents lie one after the other."""
    token = np.fromiter((i for one in ids for i in one), np.int64)
    end = np.cumsum(side.sizes[token])
    doc = np.repeat(np.arange(len(ids)), [len(one) for one in ids])
    return pd.DataFrame({"doc": doc, "start": end - side.sizes[token], "end": end, "id": token, "at": np.arange(len(token))})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of all pairs of tokens that share a byte."""
    keys = ["start", "doc"]
    b_of = pd.merge_asof(a[keys], b[[*keys, "at"]], on="start", by="doc")["at"].to_numpy()
    a_of = pd.merge_asof(b[keys], a[[*keys, "at"]], on="start", by="doc")["at"].to_numpy()
    later = a["start"].to_numpy()[a_of] < b["start"].to_numpy()  # the others were found from the first side
    return np.concatenate([a["at"], a_of[later]]), np.concatenate([b_of, b["at"][later]])


def _group_texts(a: pd.DataFrame, b: pd.DataFrame, cuts: np.ndarray, sides: tuple[_Side, _Side], docs: int) -> list[str]:
    """For each document its groups as ``a1,a2|b1;a3|b2,b3``."""
    part = np.concatenate([2 * np.searchsorted(cuts, a["end"]), 2 * np.searchsorted(cuts, b["end"]) + 1])
    order = np.argsort(part, kind="stable")
    last = np.append(np.diff(part[order]) > 0, True)
    tokens = np.concatenate([a["id"], b["id"] + len(sides[0].pieces)])[order]
    names = np.concatenate([s.names for s in sides])[2 * tokens + last].tolist()
    ends = np.cumsum(np.bincount(np.concatenate([a["doc"], b["doc"]]), minlength=docs)).tolist()
    return ["".join(names[start:end])[:-1] for start, end in zip([0, *ends], ends)]


def _aligned(texts: list[str], ranks_file: str, model_file: str) -> pa.RecordBatch:
    encoding, side_a = _byte_side(ranks_file)
    model, side_b = _piece_side(model_file)
    ids_a = [encoding.encode_ordinary(" " + text) if text else [] for text in texts]
    ids_b = model.encode(texts, num_threads=1)
    for n, text in enumerate(texts):
        whole = (" " + text).encode()
        restored = [b"".join(map(s.pieces.__getitem__, i[n])) for s, i in ((side_a, ids_a), (side_b, ids_b))]
        if not text or restored != [whole, whole]:
            ids_a[n], ids_b[n] = [], []
    a, b = _tokens(ids_a, side_a), _tokens(ids_b, side_b)
    at_a, at_b = overlaps(a, b)
    ends = a["end"].to_numpy()[at_a]
    together = np.flatnonzero(ends == b["end"].to_numpy()[at_b])
    together = together[np.argsort(ends[together], kind="stable")]
    at_a, at_b, cuts = at_a[together], at_b[together], ends[together]
    groups = np.bincount(a["doc"].to_numpy()[at_a], minlength=len(texts))
    offsets = pa.array(np.concatenate([[0], np.cumsum(groups)]), pa.int32())
    return pa.RecordBatch.from_arrays(
        [
            pa.array([len(i) for i in ids_a], pa.int64()),
            pa.array([len(i) for i in ids_b], pa.int64()),
            pa.array(groups, pa.int64()),
            pa.array(_group_texts(a, b, cuts, (side_a, side_b), len(texts)), pa.string()),
            pa.ListArray.from_arrays(offsets, pa.array(a["id"].to_numpy()[at_a], pa.int32())),
            pa.ListArray.from_arrays(offsets, pa.array(b["id"].to_numpy()[at_b], pa.int32())),
        ],
        ["n_a", "n_b", "n_groups", "groups", "link_a", "link_b"],
    )


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        if held and size + len(text) > SLICE:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def align_tokens(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups, link_a, link_b`` for every text.

    Side a is byte-level BPE by a rank file, of a space and the text; side b is a
    sentencepiece model that adds the space itself.  ``link_a`` and ``link_b``
    hold the ids of linked tokens, in order.  Both files must be readable under
    these paths wherever tasks run.
    """

    def align(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for part in parts:
            at = 0
            for texts in _slices(part["text"]):
                found = _aligned(texts, ranks_file, model_file)
                keys = part["doc_id"].slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([keys, *found.columns], ["doc_id", *found.schema.names])
                at += len(texts)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(align, GROUPS)


def pair_counts(aligned: DataFrame) -> pd.DataFrame:
    """``a, b, n, best``: how often each id pair is linked, and if that is the most for its ``b``."""
    pairs = aligned.select(F.inline(F.arrays_zip("link_a", "link_b"))).groupBy("link_a", "link_b")
    counts = pairs.agg(F.count("*").alias("n")).toArrow()
    found = pd.DataFrame({c: counts[n].to_numpy() for c, n in (("a", "link_a"), ("b", "link_b"), ("n", "n"))})
    found["best"] = found["n"] == found.groupby("b")["n"].transform("max")
    return found


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of the links; read it from storage.

    ``count_sum`` sums the counts of the text's linked id pairs, and ``n_best``
    tells how many of them are the most frequent pair of their ``b`` id.
    """
    counts = pair_counts(aligned)
    key = (counts["a"].to_numpy(np.int64) << 32) | counts["b"].to_numpy(np.int64)
    order = np.argsort(key)
    table = aligned.sparkSession.sparkContext.broadcast(
        (key[order], counts["n"].to_numpy(np.int64)[order], counts["best"].to_numpy(np.int64)[order])
    )
    others = [c for c in aligned.columns if not c.startswith("link_")]

    def weigh(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = table.value
        for part in (whole.slice(at, WEIGHED) for whole in parts for at in range(0, len(whole), WEIGHED)):
            a, b = part["link_a"], part["link_b"]
            linked = (a.flatten().to_numpy().astype(np.int64) << 32) | b.flatten().to_numpy()
            at = np.searchsorted(known, linked)
            ends = np.cumsum(a.value_lengths().to_numpy())
            sums = [np.concatenate([[0], np.cumsum(x[at])]) for x in (best, n)] if len(at) else [np.zeros(1, np.int64)] * 2
            weighed = [pa.array(np.diff(s[np.concatenate([[0], ends])]), pa.int64()) for s in sums]
            yield pa.RecordBatch.from_arrays([*[part[c] for c in others], *weighed], [*others, "n_best", "count_sum"])

    types = dict(aligned.dtypes)
    schema = ", ".join([f"{c} {types[c]}" for c in others] + ["n_best bigint", "count_sum bigint"])
    return aligned.select(*others, "link_a", "link_b").mapInArrow(weigh, schema)


def alignment_report(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """Per text the numbers of tokens, groups and links, the links' counts, and the digest of its groups."""
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "alignment")
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2("groups", 256))
    align_tokens(docs, ranks_file, model_file).withColumn("groups_sha256", digest).drop("groups").write.parquet(path)
    weighed = weigh_links(spark.read.parquet(path))
    return weighed.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )
