"""Operators against brute-force versions on small rows built here."""

import datetime as dt
import json
import math
import os
import random
from pyspark.sql import functions as F
from stockroom.operators.aggregates import top_k_per_group
from stockroom.operators import components
from stockroom.operators.ids import with_dense_id
from stockroom.operators.scan import late_entries, price_trail
from stockroom.plans import explicit_fill as ef
from stockroom.plans import sales as sl


def test_dense_ids_do_not_depend_on_partitioning(spark):
    keys = random.Random(3).sample(range(10**9), 500)
    base = spark.createDataFrame([(k, k % 7) for k in keys], "ref long, part int")
    want = {k: i + 1 for i, k in enumerate(sorted(keys))}
    for parts, ranges in [(1, 1), (5, 3), (13, 8)]:
        got = with_dense_id(base.repartition(parts), ["ref"], ranges=ranges).collect()
        assert {r.ref: r.id for r in got} == want


def test_dense_ids_composite_order(spark):
    rows = [(2, 1), (1, 2), (1, 1), (3, 5), (2, 2)]
    df = spark.createDataFrame(rows, "a long, b int")
    got = sorted((r.id, r.a, r.b) for r in with_dense_id(df, ["a", "b"]).collect())
    assert got == [(1, 1, 1), (2, 1, 2), (3, 2, 1), (4, 2, 2), (5, 3, 5)]


def test_top_k_per_group_with_a_hot_group(spark):
    rng = random.Random(5)
    rows = [(i, "hot" if i % 3 else f"g{i % 5}", rng.randint(0, 20)) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, g string, v long")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 3, salt_of=F.xxhash64("id"))
    got = sorted((r.g, r.rank, r.id) for r in got.collect())
    want = []
    for g in sorted({r[1] for r in rows}):
        ranked = sorted((r for r in rows if r[1] == g), key=lambda r: (-r[2], r[0]))[:3]
        want += [(g, i + 1, r[0]) for i, r in enumerate(ranked)]
    assert got == sorted(want)


def test_components_brute_force(spark):
    rows = [(1, "x", "p"), (2, "y", "p"), (3, "y", None), (4, "z", None), (5, "w", "q"), (6, "z", "q"), (7, "v", None)]
    df = spark.createDataFrame(rows, "id long, title string, author string")
    got = {r.id: r.component for r in components.shared_value_components(df, "id", ["title", "author"]).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4, 7: 7}


def test_chain_of_links_needs_few_rounds(spark, monkeypatch):
    rounds = []
    real = components._hang_larger
    monkeypatch.setattr(components, "_hang_larger", lambda e: rounds.append(1) or real(e))
    chain = spark.range(1, 1001).select("id", (F.col("id") + 1).alias("next"))
    got = components.connected_components(chain, "id", "next")
    assert {r.component for r in got.collect()} == {1}
    assert got.count() == 1000
    assert len(rounds) <= 13


def test_components_without_edges(spark):
    none = spark.createDataFrame([(1, 1), (2, None)], "a bigint, b bigint")
    assert components.connected_components(none, "a", "b").count() == 0


def test_late_entries_brute_force(spark):
    rng = random.Random(11)
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows, t = [], t0
    for seq in range(1, 400):
        t += dt.timedelta(minutes=rng.randint(0, 90))
        late = rng.random() < 0.1
        when = t - dt.timedelta(hours=rng.randint(1, 20)) if late else t
        rows.append((seq * 10, "n", "m", None if rng.random() < 0.02 else when))
    df = spark.createDataFrame(rows, "seq long, name string, method string, changed_at timestamp")
    got = {(r.seq, r.lateness) for r in late_entries(df, 6 * 3600, ranges=4).collect()}
    want, best = set(), None
    for seq, _, _, when in rows:
        if when is None:
            continue
        if best is not None and (best - when).total_seconds() > 6 * 3600:
            want.add((seq, int((best - when).total_seconds())))
        best = when if best is None else max(best, when)
    assert got == want


def test_price_trail_brute_force(spark):
    rng = random.Random(2)
    products = [(1, "a", 10.0), (2, "a", None), (3, "b", 5.0)]
    log = []
    for seq in range(1, 300):
        method = rng.choice(["price_abs", "price_percent", "price_percent", "price_percent"])
        param = str(rng.randint(-20, 60)) if method == "price_abs" else str(rng.choice([-120, -30, 5, 10, 25]))
        log.append((seq, rng.choice(["a", "b"]), method, param))
    pdf = spark.createDataFrame(products, "id long, name string, price double")
    ldf = spark.createDataFrame(log, "seq long, name string, method string, param string").repartition(3)
    got = {(r.id, r.seq): r.price_after for r in price_trail(pdf, ldf, ranges=5).collect()}
    want = {}
    for pid, name, price in products:
        for seq, n, method, param in log:
            if n != name:
                continue
            p = float(param)
            if method == "price_abs":
                price = max(p, 0.0)
            elif price is not None:
                v = price * (1 + p / 100.0)
                price = 0.0 if v <= 0 else v
            want[(pid, seq)] = price
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert (got[k] is None and w is None) or math.isclose(got[k], w, rel_tol=1e-9, abs_tol=1e-9)


def test_sample_is_reproducible_and_near_the_fraction(spark):
    rows = [(i, "t", 1.0, "online" if i % 3 else "offline", None) for i in range(1, 20001)]
    sales = spark.createDataFrame(rows, "id long, title string, price double, place string, date string")
    a = {r.id for r in sl.sample_by_place(sales.repartition(7), 0.05, 9).collect()}
    b = {r.id for r in sl.sample_by_place(sales.repartition(2), 0.05, 9).collect()}
    assert a == b
    for place in ("online", "offline"):
        n = sum(1 for r in rows if r[3] == place)
        kept = sum(1 for r in rows if r[3] == place and r[0] in a)
        assert abs(kept - n * 0.05) <= 3 * math.sqrt(n * 0.05 * 0.95) + 1


def test_explicit_model_beats_majority_on_learnable_rows(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(1500):
        tempo = rng.uniform(60, 200)
        genre = rng.choice(["pop", "rock", "hip hop, pop"])
        explicit = (tempo > 150) or (genre == "hip hop, pop" and rng.random() < 0.8)
        rows.append((tempo, rng.uniform(-20, 0), genre, explicit))
    known = spark.createDataFrame(rows, "tempo double, loudness double, genre string, explicit boolean")
    accuracy, majority = ef.held_out_accuracy(known)
    assert accuracy > majority + 0.1


def test_all_rows_of_a_file_tell_whether_it_has_the_flag(spark):
    ddl = "pack_ref long, file string, duration_ms long, year long, tempo double, loudness double, genre string, explicit boolean"
    packs = [
        (1, "a", None, 2000, 1.0, 1.0, "g", True),  # not loadable, but shows that the file has the flag
        (2, "a", 5, 2000, 1.0, 1.0, "g", None),
        (3, "b", 5, 2000, 1.0, 1.0, "g", None),
    ]
    text = spark.createDataFrame([], "tempo double, loudness double, genre string, explicit boolean")
    known, missing = ef.known_and_missing(text, spark.createDataFrame(packs, ddl))
    assert known.count() == 0
    assert [r.pack_ref for r in missing.collect()] == [3]
