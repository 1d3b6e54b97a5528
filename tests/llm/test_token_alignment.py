"""Token alignment against every pair of tokens; texts are made up for the test."""

import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stockroom.llm import token_alignment

TEXTS = [
    None,
    "",
    " ",
    "The quick brown fox's 12345 jumps  over\n\n\tthe dog.",
    "The quick brown fox's 12345 jumps  over\n\n\tthe dog.",
    "<s> <|endoftext|> </s> <0x41> é ñandú 漢字 😀 Straße",
    "a lower one eighth block ▁ is not restored",
    "x" * 3000 + " " * 700 + "word " * 3000,
    " leading and trailing ",
]


def _files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def _byte_of():
    """The character that byte-level vocabularies print for each byte, backwards."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(hidden)}


def _expected():
    """Per text: token counts, groups and links, by comparing all token ends."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b, byte_of, found = SentencePieceProcessor(model_file=_files()[1]), _byte_of(), []
    for text in TEXTS:
        sides = []
        for side in "ab":
            if side == "a":
                ids = a.encode(" " + (text or ""), add_special_tokens=False).ids
                parts = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids]
            else:
                ids = b.encode(text or "")
                parts = [
                    bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                    for i in ids
                ]
            ends = [sum(map(len, parts[: n + 1])) for n in range(len(parts))] if len(parts) < 999 else _running(parts)
            sides.append((ids, ends, b"".join(parts)))
        if not text or any(s[2] != (" " + text).encode() for s in sides):
            found.append((0, 0, [], []))
            continue
        (ids_a, ends_a, _), (ids_b, ends_b, _) = sides
        links = [(ids_a[ends_a.index(e)], ids_b[ends_b.index(e)]) for e in sorted(set(ends_a) & set(ends_b))]
        groups, start = [], 0
        for cut in sorted(set(ends_a) & set(ends_b)):
            inside = [
                ",".join(str(i) for i, e in zip(ids, ends) if start < e <= cut) for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))
            ]
            groups.append("|".join(inside))
            start = cut
        found.append((len(ids_a), len(ids_b), groups, links))
    return found


def _running(parts):
    total, ends = 0, []
    for part in parts:
        total += len(part)
        ends.append(total)
    return ends


def test_groups_and_link_counts(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").selectExpr("*", "1 AS n_a", "text AS links")
    aligned = token_alignment.align_tokens(docs, *_files()).checkpoint()
    weighed = {r.doc_id: r for r in token_alignment.weigh_links(aligned).collect()}
    expected = _expected()
    counts = Counter(link for _, _, _, links in expected for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    assert len(weighed) == len(TEXTS)
    assert expected[6][0] == 0 and expected[5][0] > 0
    for doc_id, (n_a, n_b, groups, links) in enumerate(expected):
        r = weighed[doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.groups) == (n_a, n_b, len(groups), ";".join(groups))
        assert r.count_sum == sum(counts[link] for link in links)
        assert r.n_best == sum(counts[link] == most[link[1]] for link in links)


def test_overlaps_are_all_pairs_that_share_a_byte():
    a, b = (
        token_alignment._tokens(ids, token_alignment._Side([b"x", b"yy", b"zzz"], (",", ";")))
        for ids in ([[0, 1, 2], [2, 2]], [[2, 0, 1], [1, 1, 1]])
    )
    got = set(zip(*[x.tolist() for x in token_alignment.overlaps(a, b)]))
    want = {(x.at, y.at) for x in a.itertuples() for y in b.itertuples() if max(x.start, y.start) < min(x.end, y.end)}
    assert got == want


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_alignment.alignment_report(docs, *_files()).count() == 0
