"""Stateful jobs: results must not depend on batch sizes, re-deliveries or restarts."""

import datetime as dt
import os
import random

import pytest
from frames import data_dir
from pyspark.sql import functions as F

from stockroom.jobs import streams
from stockroom.operators.merge import merge_batch
from stockroom.plans.products import replayed
from stockroom.schemas import PRODUCT_COLUMNS
from stockroom.streaming.hourly import HourlyCounts
from stockroom.streaming.replay_stream import ReplayState, replay_in_batches, replay_stream
from stockroom.streaming.sales_totals import AuthorTotals
from stockroom.streaming.songs_incremental import SongStore
from stockroom.streaming.state import AppendedTable
from stockroom.tables import RAW_TABLES, table_path

PRODUCTS_DDL = (
    "id bigint, name string, price double, quantity bigint, category string, fromCity string, "
    "isAvailable boolean, views bigint, update_counter bigint"
)
LOG_DDL = "seq bigint, name string, method string, param string, changed_at timestamp"


def _products(spark):
    rows = [(i, f"p{i % 4}", 10.0 * i, i, None, "c", True, 1, 0) for i in range(1, 9)]
    return spark.createDataFrame(rows, PRODUCTS_DDL)


def _log(spark, n=200, seed=1):
    rng = random.Random(seed)
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    methods = ["price_abs", "price_percent", "quantity_add", "quantity_sub", "available", "noop"]
    rows = []
    for seq in range(1, n + 1):
        m = rng.choice(methods + (["remove"] if rng.random() < 0.02 else []))
        param = {"available": rng.choice(["True", "False", "true"])}.get(m, str(rng.randint(-40, 40)))
        rows.append((seq, f"p{rng.randint(0, 4)}", m, param, t0 + dt.timedelta(minutes=7 * seq)))
    return rows


def _rows(df):
    return sorted(tuple(r) for r in df.select(*PRODUCT_COLUMNS).collect())


def _close_rows(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:2] == y[:2] and x[3:] == y[3:]
        assert (x[2] is None and y[2] is None) or abs(x[2] - y[2]) <= 1e-9 * max(1.0, abs(y[2]))


def test_batches_equal_one_replay(spark, scratch_dir):
    products = _products(spark)
    rows = _log(spark)
    whole = _rows(replayed(products, spark.createDataFrame(rows, LOG_DDL)))
    cuts = [0, 13, 14, 90, 200]
    batches = [spark.createDataFrame(rows[a:b], LOG_DDL) for a, b in zip(cuts, cuts[1:])]
    got = _rows(replay_in_batches(spark, products, batches, os.path.join(scratch_dir, "s")))
    _close_rows(got, whole)


def test_state_of_many_buckets_keeps_their_number(spark, scratch_dir):
    names = [(i, f"name {i}", 1.0, i, None, "c", True, 1, 0) for i in range(3000)]
    products = spark.createDataFrame(names, PRODUCTS_DDL)
    ReplayState(spark, scratch_dir, buckets=1000).start(products)
    state = ReplayState(spark, scratch_dir)
    assert state.buckets == 1000
    change = [(1, "name 7", "quantity_add", "5", None)]
    assert state.apply(spark.createDataFrame(change, LOG_DDL), "a")
    after, last_seq = state.current()
    assert (after.count(), last_seq) == (3000, 1)
    assert after.filter("quantity != id").select("id", "quantity").collect() == [(7, 12)]


def test_restart_applies_nothing_twice(spark, scratch_dir):
    products = _products(spark)
    rows = _log(spark, seed=2)
    whole = _rows(replayed(products, spark.createDataFrame(rows, LOG_DDL)))
    root = os.path.join(scratch_dir, "s")
    first = ReplayState(spark, root)
    first.start(products)
    first.apply(spark.createDataFrame(rows[:120], LOG_DDL), "a")
    again = ReplayState(spark, root)
    again.start(products)
    # everything delivered again, with copies of some entries
    again.apply(spark.createDataFrame(rows + rows[100:130], LOG_DDL), "b")
    assert not again.apply(spark.createDataFrame(rows, LOG_DDL), "c")
    _close_rows(_rows(again.current()[0]), whole)


def test_stream_equals_one_replay(spark, scratch_dir):
    products = _products(spark)
    rows = _log(spark, seed=3)
    src = os.path.join(scratch_dir, "log")
    # the log arrives in ascending seq: one file per delivery, written in order
    for i in range(3):
        chunk = spark.createDataFrame(rows[i * 70 : (i + 1) * 70], LOG_DDL).coalesce(1)
        chunk.write.parquet(f"{src}/part{i}")
    stream = spark.readStream.schema(LOG_DDL).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    got = _rows(replay_stream(spark, products, stream, f"{scratch_dir}/state", f"{scratch_dir}/cp"))
    _close_rows(got, _rows(replayed(products, spark.createDataFrame(rows, LOG_DDL))))


def test_merge_is_idempotent(spark, scratch_dir):
    schema = "seq bigint, name string"
    store = AppendedTable(spark, os.path.join(scratch_dir, "m"))
    a = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y")], schema)
    b = spark.createDataFrame([(2, "y"), (3, "z")], schema)
    assert merge_batch(store, a, "seq", schema, "a") == 2
    assert merge_batch(store, a, "seq", schema, "a-again") == 0
    assert merge_batch(store, b, "seq", schema, "b") == 1
    assert sorted(tuple(r) for r in store.read(schema).collect()) == [(1, "x"), (2, "y"), (3, "z")]


def test_hourly_counts_do_not_depend_on_batches(spark, scratch_dir):
    rng = random.Random(8)
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows, t = [], t0
    for seq in range(1, 300):
        t += dt.timedelta(minutes=rng.randint(0, 40))
        when = t - dt.timedelta(hours=rng.randint(1, 12)) if rng.random() < 0.1 else t
        rows.append((seq, "n", rng.choice(["a", "b", ""]), "1", when))
    results = []
    for cuts in ([0, 299], [0, 5, 6, 150, 299]):
        counts = HourlyCounts(spark, os.path.join(scratch_dir, f"h{len(cuts)}"), 6 * 3600)
        for a, b in zip(cuts, cuts[1:]):
            counts.apply(spark.createDataFrame(rows[a:b], LOG_DDL), f"{a}")
        results.append(sorted(tuple(r) for r in counts.result().collect()))
    assert results[0] == results[1]
    assert sum(r[3] for r in results[0]) < len(rows)


def test_author_totals_per_batch_equal_whole(spark, scratch_dir):
    books = spark.createDataFrame([("T1", "A"), ("T1", "B"), ("T2", None)], "title string, author string")
    sales = [(i, f"T{i % 3}", str(i) if i % 10 else "n/a", "online", None) for i in range(1, 60)]
    ddl = "sale_ref bigint, title string, price string, place string, date string"
    totals = AuthorTotals(spark, os.path.join(scratch_dir, "t"), books)
    for a, b in [(0, 20), (15, 40), (40, 59)]:
        totals.apply(spark.createDataFrame(sales[a:b], ddl), f"{a}")
    got = {r.author: r.total_sales for r in totals.current()[0].collect()}
    want = {}
    for _, title, price, _, _ in sales:
        if price == "n/a":
            continue
        for t, author in [("T1", "A"), ("T1", "B"), ("T2", None)]:
            if t == title:
                want[author] = want.get(author, 0.0) + float(price)
    assert got == want


def test_songs_load_each_file_once(spark, scratch_dir):
    blocks_ddl = "block_ref bigint, file string, body string"
    packs_ddl = (
        "pack_ref bigint, file string, artist string, song string, duration_ms bigint, year bigint, "
        "tempo double, genre string, instrumentalness double, explicit boolean, loudness double"
    )
    blocks = spark.createDataFrame(
        [(1, "_a.text", "artist::X\nduration_ms::100\nyear::2001"), (2, "b.text", "artist::Y\nduration_ms::5\nyear::1999")],
        blocks_ddl,
    )
    packs = spark.createDataFrame([(7, "c.msgpack", "Z", "s", 9, 2000, 1.0, "pop", 0.1, None, None)], packs_ddl)
    store = SongStore(spark, os.path.join(scratch_dir, "songs"))
    store.load(blocks.filter(F.col("file") == "_a.text"), packs.limit(0), "r1")
    store.load(blocks, packs, "r2")
    store.load(blocks, packs, "r2-again")
    got = sorted((r.source, r.ref, r.id, r.artist, r.explicit, r.loudness) for r in store.songs().collect())
    assert [g[2] for g in sorted(got, key=lambda g: g[2])] == [1, 2, 3]
    assert ("text", 1, 1, "X", False, None) in got
    assert ("pack", 7, 3, "Z", False, 0.0) in got


@pytest.mark.parametrize("table, job", [
    ("product_changes", "products_replay_stream"),
    ("product_changes", "product_changes_hourly_stream"),
    ("book_sales", "sales_author_totals_stream"),
])
def test_streams_read_a_folder_of_part_files(spark, scratch_dir, table, job):
    source = data_dir("sf0.001")
    for name in RAW_TABLES:
        if name != table:
            os.symlink(table_path(source, name), table_path(scratch_dir, name))
    rows = spark.read.parquet(table_path(source, table))
    rows.repartition(5, F.xxhash64(rows.columns[0])).write.parquet(table_path(scratch_dir, table))

    def result(folder):
        return sorted(map(repr, getattr(streams, job)(spark, folder).collect()))

    assert result(scratch_dir) == result(source) != []
