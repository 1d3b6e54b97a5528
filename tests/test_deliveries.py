"""Whole export files into typed tables, against a record-by-record Python model."""

import json
import math
import os
import pickle
import re

import duckdb
from frames import data_dir, same_rows

from stockroom.jobs import deliveries
from stockroom.schemas import BOOK_COLUMNS, PRODUCT_FIELDS, SONG_FIELDS
from stockroom.sources.files import decode_records, read_json_records, read_kv_blocks
from stockroom.sources.kv_text import parse_kv_records, pick_fields
from stockroom.sources.msgpack import unpack

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def number(v):
    """A native or text number as float; None for anything else."""
    if isinstance(v, bool) or v is None:
        return None
    return float(v) if not isinstance(v, str) or NUMBER.fullmatch(v) else None


def contents(kind):
    path = os.path.join(data_dir("sf0.001"), "export_files.parquet")
    sql = f"SELECT content FROM read_parquet('{path}') WHERE kind = '{kind}' ORDER BY file_ref"
    return [bytes(c) for (c,) in duckdb.sql(sql).fetchall()]


def decoded(kind, decode):
    """The records of every file that decodes, one list per file."""
    out = []
    for data in contents(kind):
        try:
            out.append(decode(data))
        except Exception:
            continue
    return out


def text_records(kind):
    for data in contents(kind):
        for piece in data.decode().split("====="):
            lines = [line.split("::", 1) for line in re.split(r"\r\n|\r|\n", piece) if "::" in line]
            if lines:
                yield {k.strip(): v.strip() for k, v in lines}


def numbers(record, required, optional):
    """The typed numbers of a record, or None if it cannot be typed."""
    out = {f: number(record.get(f)) for f in [*required, *optional]}
    if any(out[f] is None for f in required) or any(out[f] is None and record.get(f) is not None for f in optional):
        return None
    return out | {f: math.trunc(out[f]) for f in required}


def numbered(rows):
    return [(i, *row) for i, row in enumerate(rows, start=1)]


def assert_same(got, want):
    assert want
    ok, message = same_rows([tuple(r) for r in got.collect()], want)
    assert ok, message


def test_books(spark):
    want = []
    for record in [r for file in decoded("books_pickle", pickle.loads) for r in file]:
        typed = numbers(record, ["pages", "published_year", "views"], ["rating"])
        if typed:
            want.append([(record | typed).get(c) for c in BOOK_COLUMNS[1:]])
    assert_same(deliveries.book_files_load(spark, data_dir("sf0.001")), numbered(want))


def test_sales(spark):
    want = []
    for record in [r for file in decoded("sales_json", json.loads) for r in file]:
        price = record.get("price")
        price = number(price.strip() if isinstance(price, str) else price)
        if price is not None:
            want.append([record.get("title"), price, record.get("place"), record.get("date")])
    assert_same(deliveries.sale_files_load(spark, data_dir("sf0.001")), numbered(want))


def test_songs(spark):
    required, optional = ["duration_ms", "year"], ["tempo", "instrumentalness", "loudness"]
    want = []
    for record in text_records("songs_text"):
        typed = numbers(record, required, optional)
        if typed:
            want.append([(record | typed | {"explicit": record.get("explicit") == "True"}).get(f) for f in SONG_FIELDS])
    for file in decoded("songs_msgpack", unpack):
        lacks_loudness = not any("loudness" in r for r in file)
        for record in file:
            typed = numbers(record, required, optional)
            if typed:
                typed["explicit"] = record.get("explicit") == 1
                typed["loudness"] = 0.0 if lacks_loudness else typed["loudness"]
                want.append([(record | typed).get(f) for f in SONG_FIELDS])
    assert_same(deliveries.song_files_load(spark, data_dir("sf0.001")), numbered(want))


def test_products_after_their_changes(spark):
    products = []
    for record in text_records("products_text"):
        typed = numbers(record, ["quantity", "views"], ["price"])
        if typed:
            typed["isAvailable"] = record.get("isAvailable") == "True"
            typed["price"] = None if typed["price"] is None else max(typed["price"], 0.0)
            row = {f: (record | typed).get(f) for f in PRODUCT_FIELDS}
            products.append({"id": len(products) + 1, **row, "update_counter": 0})
    for change in [c for file in decoded("changes_msgpack", unpack) for c in file]:
        method, param = change["method"], change["param"]
        p = number(param.strip() if isinstance(param, str) else param)
        if method == "remove":
            products = [r for r in products if r["name"] != change["name"]]
        known = method == "available" or (
            method in ("price_abs", "price_percent", "quantity_add", "quantity_sub") and p is not None
        )
        for r in [r for r in products if known and r["name"] == change["name"]]:
            r["update_counter"] += 1
            if method == "available":
                r["isAvailable"] = param == "True"
            elif method == "price_abs":
                r["price"] = max(p, 0.0)
            elif method == "price_percent" and r["price"] is not None:
                r["price"] = max(r["price"] * (1 + p / 100), 0.0)
            elif method.startswith("quantity"):
                r["quantity"] += math.trunc(p) * (1 if method == "quantity_add" else -1)
    want = [tuple(r.values()) for r in products]
    assert_same(deliveries.product_files_replay(spark, data_dir("sf0.001")), want)


def test_damaged_and_unsafe_files_are_reported(spark):
    # Files made up for the test: a pickle of a function, one of a tuple, a list that holds itself.
    loop = []
    loop.append(loop)
    files = [
        (1, "function", pickle.dumps([{"title": os.getcwd}])),
        (2, "tuple", pickle.dumps([("title", "a")])),
        (3, "cut short", pickle.dumps([{"title": "abc"}])[:-6]),
        (4, "good", pickle.dumps([{"title": "a"}, {"title": 2}, {"other": 1}])),
        (5, "loop", pickle.dumps(loop)),
        (6, "empty list", pickle.dumps([])),
    ]
    frame = spark.createDataFrame(files, "file_ref long, file string, content binary")
    rows = decode_records(frame, ["title"], "pickle").collect()
    assert sorted(r.file for r in rows if r.problem) == ["cut short", "function", "tuple"]
    good = sorted((r.ref - (4 << 32), r.title) for r in rows if r.file == "good")
    assert good == [(1, "a"), (2, "2"), (3, None)]
    assert [(r.file, r.title) for r in rows if not r.problem and r.file != "good"] == [("loop", None)]


def test_json_oddities(spark):
    # Made up for the test: half a surrogate pair, a constant that is not JSON, a value that is no object.
    files = [(1, "half", rb'[{"title": "\ud83d"}, 5]'), (2, "constant", b'[{"title": NaN}]'), (3, "empty", b"")]
    frame = spark.createDataFrame(files, "file_ref long, file string, content binary")
    rows = decode_records(frame, ["title"], "json").collect()
    assert sorted((r.file, r.position, r.title) for r in rows if not r.problem) == [("half", 1, "?"), ("half", 2, None)]
    assert sorted(r.file for r in rows if r.problem) == ["constant", "empty"]


def test_a_text_file_is_cut_into_blocks_between_records(spark, scratch_dir):
    path = os.path.join(scratch_dir, "_all songs.text")
    separators = ["\n=====\n", "\n==========\n", "=====", "\n======\n"]
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(f"artist::Ж{i}{separators[i % 4]}" for i in range(200)))
    whole = pick_fields(parse_kv_records(read_kv_blocks(spark, path)), ["artist"])
    want = [r.artist for r in whole.orderBy("block_ref", "record_no").collect()]
    assert len(want) == 200
    for size in (7, 64, 1000):
        blocks = read_kv_blocks(spark, path, block_bytes=size)
        assert blocks.filter("body != ''").count() > 1
        cut = pick_fields(parse_kv_records(blocks), ["artist"])
        assert [r.artist for r in cut.orderBy("block_ref", "record_no").collect()] == want


def test_paths_with_spaces(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "a folder")
    os.mkdir(folder)
    with open(os.path.join(folder, "50% off.json"), "w") as f:
        json.dump([{"title": "x"}], f)
    assert [r.title for r in read_json_records(spark, folder, ["title"]).collect()] == ["x"]
