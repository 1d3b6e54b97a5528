import json
import os
import pickle

import pytest

from stockroom.sources import json_text, msgpack
from stockroom.sources.files import (
    decode_records,
    read_json_records,
    read_kv_blocks,
    read_msgpack_records,
    read_pickle_records,
)
from stockroom.sources.kv_text import parse_kv_records, pick_fields
from stockroom.sources.msgpack import unpack

# Bytes written by hand from the public MessagePack format:
# [{"name": "a", "n": 1, "p": 2.5, "ok": true}, {"name": nil, "n": -3, "ok": false}]
PACKED = bytes(
    [0x92, 0x84]
    + [0xA4, *b"name", 0xA1, *b"a"]
    + [0xA1, *b"n", 0x01]
    + [0xA1, *b"p", 0xCB, *bytes.fromhex("4004000000000000")]
    + [0xA2, *b"ok", 0xC3]
    + [0x83]
    + [0xA4, *b"name", 0xC0]
    + [0xA1, *b"n", 0xFD]
    + [0xA2, *b"ok", 0xC2]
)


def test_unpack_literal_bytes():
    assert unpack(PACKED) == [
        {"name": "a", "n": 1, "p": 2.5, "ok": True},
        {"name": None, "n": -3, "ok": False},
    ]


def test_unpack_wide_types():
    assert unpack(bytes([0xCD, 0x01, 0x00])) == 256
    assert unpack(bytes([0xD2, 0xFF, 0xFF, 0xFF, 0xFE])) == -2
    assert unpack(bytes([0xD9, 0x02]) + "Ж".encode()) == "Ж"
    assert unpack(bytes([0xDC, 0x00, 0x02, 0x01, 0x02])) == [1, 2]


def test_msgpack_file_with_underscore_name(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "_part.msgpack"), "wb") as f:
        f.write(PACKED)
    rows = read_msgpack_records(spark, scratch_dir, ["name", "n", "p", "ok"]).orderBy("position").collect()
    assert [(r.file, r.position, r.name, r.n, r.p, r.ok) for r in rows] == [
        ("_part.msgpack", 1, "a", "1", "2.5", "true"),
        ("_part.msgpack", 2, None, "-3", None, "false"),
    ]
    assert rows[1].keys == ["name", "n", "ok"]


def test_pickle_round_trip(spark, scratch_dir):
    records = [{"title": "Ж", "pages": 201, "rating": 4.5}, {"title": "b", "pages": None}]
    with open(os.path.join(scratch_dir, "_item.pkl"), "wb") as f:
        pickle.dump(records, f)
    rows = read_pickle_records(spark, scratch_dir, ["title", "pages", "rating"]).orderBy("position").collect()
    assert [(r.title, r.pages, r.rating) for r in rows] == [("Ж", "201", "4.5"), ("b", None, None)]


class Payload:
    pass


def test_pickle_refuses_classes(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "bad.pkl"), "wb") as f:
        pickle.dump([{"x": Payload()}], f)
    with pytest.raises(Exception, match="refusing"):
        read_pickle_records(spark, scratch_dir, ["x"]).collect()


def test_json_fields_as_text(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "subitem.json"), "w", encoding="utf-8") as f:
        json.dump([{"title": "X", "price": 2.5}, {"title": "Y", "price": "n/a", "extra": 1}], f)
    rows = read_json_records(spark, scratch_dir, ["title", "price"]).orderBy("position").collect()
    assert [(r.title, r.price) for r in rows] == [("X", "2.5"), ("Y", "n/a")]


def test_kv_files_with_crlf_and_underscore(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "_part_1.text"), "w", encoding="utf-8", newline="") as f:
        f.write("artist::A\r\nexplicit::True\r\n=====\r\nartist::B\r\n=====\r\n")
    parsed = pick_fields(parse_kv_records(read_kv_blocks(spark, scratch_dir)), ["artist", "explicit"])
    got = sorted((r.file, r.record_no, r.artist, r.explicit) for r in parsed.collect())
    assert got == [("_part_1.text", 1, "A", "True"), ("_part_1.text", 2, "B", None)]


def test_missing_path_is_an_error(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        read_kv_blocks(spark, os.path.join(scratch_dir, "nothing-here"))


#: Made up to hold quotes, brackets and separators inside texts.
AWKWARD = [{"t": text, "n": [n, {"x": "]"}]} for n, text in enumerate(['a"b', "c\\", '\\"', "[{,", "}],", "", "Ж", '\\\\"],{'])]


def _packed(records):
    """MessagePack bytes of records with a text and a nested list, written by hand."""
    text = lambda t: bytes([0xD9, len(t.encode())]) + t.encode()
    one = lambda r: b"\x82" + text("t") + text(r["t"]) + text("n") + b"\x92" + bytes([r["n"][0]]) + b"\x81" + text("x") + text("]")
    return b"\xdc" + len(records).to_bytes(2, "big") + b"".join(map(one, records))


@pytest.mark.parametrize("most", [1, 3, 8, 100])
def test_arrays_are_cut_between_records(most):
    for indent in (None, 2):
        data = json.dumps(AWKWARD, indent=indent, ensure_ascii=False).encode()
        for block in (1, 7, 1 << 20):
            pieces = json_text.cut_array(data, most, block)
            assert [v for _, p in pieces for v in json.loads(p)] == AWKWARD
            assert [before for before, _ in pieces] == list(range(0, len(AWKWARD), most))
    pieces = msgpack.cut_array(_packed(AWKWARD), most)
    assert [v for _, p in pieces for v in unpack(p)] == AWKWARD
    for cut, data in ((json_text.cut_array, b"[{}, {"), (msgpack.cut_array, _packed(AWKWARD)[:-3])):
        with pytest.raises((ValueError, IndexError)):
            for _, piece in cut(data, most):
                json.loads(piece) if cut is json_text.cut_array else unpack(piece)


def test_pieces_of_a_file_make_its_records(spark):
    files = {"json": json.dumps(AWKWARD * 20).encode(), "msgpack": _packed(AWKWARD * 20)}
    for format, data in files.items():
        rows = [(7, "whole", data), (8, "cut short", data[:-9]), (9, "empty", {"json": b"[]", "msgpack": b"\x90"}[format])]
        table = spark.createDataFrame(rows, "file_ref long, file string, content binary")
        got = decode_records(table, ["t", "u"], format, piece_records=8)
        good = got.filter("problem IS NULL").orderBy("ref").collect()
        assert [(r.position, r.t) for r in good] == [(n + 1, r["t"]) for n, r in enumerate(AWKWARD * 20)]
        assert {tuple(r.file_fields) for r in good} == {("t",)} and {r.file for r in good} == {"whole"}
        assert [(r.file, r.position) for r in got.filter("problem IS NOT NULL").collect()] == [("cut short", None)]
