"""Text operators against brute force, exact round trips and held-out rows.

Credentials in these texts are made up for the tests.
"""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from stockroom.llm import byte_bpe, hmm, line_dedup, packing, quality, secrets, url_rules
from stockroom.session import checkpoint_root

ODD = [
    (1, None),
    (2, ""),
    (3, " \n\t  a b    ñ’s I'll  DON'T 😀 漢字漢字\x1c\x00"),
    (4, "a" * 2000 + "!" * 500),
    (5, "The end, then. The end"),
    (6, "The end, then. The end"),
]


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def test_byte_bpe_matches_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(_docs(spark, ODD), ranks, common=3)
    for r in byte_bpe.decode(encoded, ranks).collect():
        text = dict(ODD)[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_byte_bpe_encodes_long_unbroken_runs(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    text = "".join(rng.choices("etaoinshrdlu", k=100_000))
    rows = byte_bpe.pack_ids(byte_bpe.encode(_docs(spark, [(1, text)]), ranks)).collect()
    assert rows[0].ids == library.encode_ordinary(text)
    assert bytes(rows[0].packed) == np.array(rows[0].ids, "<u4").tobytes()


def test_packing_places_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [*ODD, *[(10 + n, "word " * (n % 13)) for n in range(60)]]
    sequences, total = defaultdict(list), 0
    got = packing.pack_documents(_docs(spark, rows), path, size=16).collect()
    for r in got:
        ids = [*tokenizer.encode(dict(rows)[r.doc_id] or "", add_special_tokens=False).ids, 0]
        piece = ids[r.start : r.start + 16]
        assert (r.piece, r.length) == (r.start // 16, len(piece))
        assert r.ids_crc32 == zlib.crc32(np.array(piece, dtype="<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        total += r.length
    assert {r.doc_id for r in got} == {i for i, _ in rows}
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 16
    assert len(sequences) <= 1.1 * total / 16 + 1


def test_plan_fits_any_histogram():
    rng = random.Random(4)
    for _ in range(200):
        size = rng.choice([5, 20, 64])
        counts = Counter(rng.choices(range(1, size + 1), k=rng.choice([1, 7, 900])))
        filled, placed = Counter(), Counter()
        for length, first, last, sequence, each, _ in packing.plan_sequences(counts, size):
            for rank in range(first, last + 1):
                filled[sequence + (rank - first) // each] += length
                placed[length] += 1
        assert placed == counts and max(filled.values()) <= size


def test_line_runs_are_deleted_after_their_first_copy(spark):
    rng = random.Random(8)
    lines = [" ".join(f"w{rng.randrange(99)}" for _ in range(rng.choice([1, 3, 6, 12]))) for _ in range(12)] + ["", " "]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(30)))) for n in range(60)] + [(99, None)]
    got = {r.doc_id: r.text for r in line_dedup.delete_repeated_lines(_docs(spark, rows), min_words=10).collect()}
    first, windows, removed = {}, [], defaultdict(set)
    for doc, text in rows:
        numbered = [(n, line, len(line.split())) for n, line in enumerate((text or "").split("\n")) if line.split()]
        for a in range(len(numbered)):
            for b in range(a, len(numbered)):
                run = numbered[a : b + 1]
                if sum(x[2] for x in run) >= 10:
                    key = tuple(x[1] for x in run)
                    first.setdefault(key, (doc, a))
                    windows.append((key, doc, a, run[0][0], run[-1][0]))
    for key, doc, a, start, end in windows:
        if (doc, a) > first[key]:
            removed[doc] |= set(range(start, end + 1))
    for doc, text in rows:
        kept = [line for n, line in enumerate((text or "").split("\n")) if n not in removed[doc]]
        assert (got[doc] or "") == "\n".join(kept)
    assert line_dedup.delete_repeated_lines(_docs(spark, rows).limit(0)).count() == 0


def test_suffixes_are_sorted_and_compared_with_their_neighbours(spark):
    rng = random.Random(11)
    runs = [[rng.randrange(1, 4) for _ in range(rng.randrange(1, 14))] for _ in range(12)] + [[2] * 20, [2] * 20]
    rows = [(doc, 0, at, at, line, line) for doc, run in enumerate(runs) for at, line in enumerate(run)]
    lines = spark.createDataFrame(rows, "doc_id bigint, run int, at int, no int, words int, line bigint")
    array = line_dedup.suffix_array(lines).checkpoint()
    order = sorted({tuple(run[at:]) for run in runs for at in range(len(run))})
    got = {r.place: tuple(runs[r.doc_id][r.at :]) for r in array.collect()}
    assert got == {place: suffix for place, suffix in enumerate(order, 1)} and array.count() == len(rows)

    def window(suffix):
        return next((n for n in range(1, len(suffix) + 1) if sum(suffix[:n]) >= 9), None)

    def shared(a, b):
        return next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

    found = line_dedup.prefix_intervals(line_dedup.suffix_windows(array, 9)).collect()
    assert {r.place for r in found} == {p for p, suffix in got.items() if window(suffix)}
    for r in found:
        size, before = window(got[r.place]), got.get(r.place - 1, ())
        assert r.common == (min(size, shared(got[r.place], before)) if window(before) else 0)
        alike = [p for p, suffix in got.items() if suffix[:size] == got[r.place][:size]]
        assert r.interval == min(alike)
        starts = [(doc, at) for doc, run in enumerate(runs) for at in range(len(run)) if tuple(run[at : at + size]) == got[r.place][:size]]
        assert tuple(r.original) == min(starts)


def test_columns_named_like_those_of_the_operators_pass_through(spark):
    passage = " ".join(f"w{n}" for n in range(60))
    names = ["removed", "copy_doc_id", "cuts", "s_doc", "line", "place", "found", "a.b"]
    rows = [(n, f"{passage}\ntoken={'x' * 9} {n}", *range(len(names))) for n in (1, 2)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    rest = line_dedup.delete_repeated_lines(docs).orderBy("doc_id").collect()
    assert [r.removed_lines for r in rest] == [0, 1] and rest[1].text == rows[1][1].split("\n")[1]
    clean = secrets.redact_secrets(docs, mask="#").orderBy("doc_id").collect()
    assert clean[1].text == f"{passage}\n# 2"
    assert all([r[n] for n in names] == list(range(len(names))) for r in rest + clean)


def test_secrets_and_linked_parts(spark):
    key, access = "aB3/" * 10, "AKIA" + "Q7" * 8
    url = "https://store.example.net/v1"
    rows = [
        (1, None),
        (2, f"only {key} and {url}"),
        (3, f"é {access} with {key} at {url}"),
        (4, f"{access} {'far ' * 300}{key}"),
        (5, "token=token: abcdefgh PASSWORD = 'short' Api_Key:\"0123456789\" " + "ab12" * 9),
    ]
    spans = {r.doc_id: r.spans for r in secrets.secret_report(_docs(spark, rows)).collect()}
    assert spans[1] == spans[2] == ""
    assert [s.split(":")[0] for s in spans[3].split(",")] == ["access", "key", "endpoint"]
    assert spans[4] == "access:0:20"
    text = rows[4][1]
    where = re.search('Api_Key:"0123456789', text).span(), re.search("(ab12)+", text).span()
    assert spans[5] == "assign:%d:%d,hex:%d:%d" % (*where[0], *where[1])
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(_docs(spark, rows), mask="#").collect()}
    assert clean[1] is None and clean[2] == rows[1][1]
    assert clean[3] == "é # with # at #"


def test_url_rules(spark):
    urls = ["http://A.example.NET/en/1", "http://example.net/english", "http://example.net", "x", None, "a://b.org/fr/?q"]
    df = spark.createDataFrame([(u, 1) for u in urls], "url string, host int")
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(df).collect()]
    assert got == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.net", "/english", "net/", "block"),
        ("example.net", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("b.org", "/fr/", "org/fr/", "allow"),
    ]


def test_language_model_is_a_distribution_and_learns(spark):
    rng = np.random.default_rng(2)
    model = hmm.Model(rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), rng.dirichlet(np.ones(4), 3).T)
    pairs = np.array([[a, b] for a in range(4) for b in range(4)])
    assert abs((10 ** hmm.log_likelihood(model, pairs.ravel(), np.full(16, 2))).sum() - 1) < 1e-12

    languages = [[f"{p}{n}" for n in range(30)] for p in "ab"]
    rows = [(n, " ".join(rng.choice(languages[n % 2], 40))) for n in range(300)] + [(900, None), (901, "New new")]
    docs = _docs(spark, rows)
    got = {r.doc_id: r for r in hmm.score_texts(docs, docs.filter("doc_id < 200")).collect()}
    assert got[900].n_tokens == 1 and (got[901].n_tokens, got[901].n_known) == (3, 1)
    held_out = range(200, 300)
    assert sum(got[i].score for i in held_out) > sum(got[i].base_score for i in held_out) + 100


def test_language_model_learns_from_every_text_in_every_round(spark):
    checkpoint_root(spark)
    rng = random.Random(8)
    rows = [(n, " ".join(rng.choices("abcdefgh"[n % 3 :], k=rng.randrange(9)))) for n in range(4_500)]
    docs = _docs(spark, rows)
    known, _ = hmm.read_vocabulary(hmm.word_counts(docs))
    got = hmm.train(docs, known, spark.sparkContext.broadcast(known))
    texts = [known.symbols[[known.index[word] for word in hmm.tokens(text)]] for _, text in rows]
    symbols, sizes, model = np.concatenate(texts), np.array([len(t) for t in texts]), hmm.first_model(known)
    for _ in range(hmm.ROUNDS):
        model = hmm.fitted(hmm.expected_counts(model, symbols, sizes, np.zeros(len(sizes), int)))
    assert np.allclose(got.emits, model.emits) and np.allclose(got.moves, model.moves)


def test_counts_of_a_cut_text_are_those_of_the_whole():
    rng = np.random.default_rng(5)
    moves = np.array([[0.8, 0.1, 0.1], [0.2, 0.7, 0.1], [0.1, 0.2, 0.7]])
    model = hmm.Model(np.array([0.2, 0.5, 0.3]), moves, rng.dirichlet(np.ones(6), 3).T)
    text, cut, lead = rng.integers(0, 6, 400), 100, 40
    whole = hmm.expected_counts(model, text, np.array([400]), np.array([0]))
    starts = range(0, 400, cut)
    pieces = [text[max(0, at - lead) : at + cut] for at in starts]
    sizes, leads = np.array([len(p) for p in pieces]), np.array([min(at, lead) for at in starts])
    parts = hmm.expected_counts(model, np.concatenate(pieces), sizes, leads)
    assert np.allclose([parts[:6].sum(), parts[6:9].sum(), parts[9].sum()], [400, 399, 1])
    assert np.allclose(parts[:6].sum(axis=1), whole[:6].sum(axis=1)) and np.abs(parts - whole).max() < 2


def test_quality_on_held_out_rows(spark):
    rng = random.Random(6)
    good = lambda: " ".join(rng.choice(["river", "stone", "walks", "over", "green"]) for _ in range(60))
    junk = lambda: " ".join(rng.choice(["$$$", "win!!", "click###", "river"]) for _ in range(60))
    rows = [(n, good() if n % 3 else junk(), 5) for n in range(300)] + [(900, None, None), (901, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int")
    labels = spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(200)], "doc_id bigint, quality int")
    scores = {r.doc_id: r for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    right = sum(scores[n].predicted == int(n % 3 > 0) for n in range(200, 300))
    assert right >= 97 and 0 <= scores[900].score <= 1 and len(scores) == 302
