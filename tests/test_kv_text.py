import pytest

from stockroom.sources.kv_text import explode_pairs, parse_kv_records, pick_fields

CASES = [
    ("a::1\nb::2\n=====\n", [(1, {"a": "1", "b": "2"})]),
    ("a::1\n=====\n\n=====\na::2", [(1, {"a": "1"}), (3, {"a": "2"})]),
    ("a::x::y", [(1, {"a": "x::y"})]),
    ("a::1\na::2", [(1, {"a": "2"})]),
    ("junk\n a :: Ж \nb::", [(1, {"a": "Ж", "b": ""})]),
    ("a::x=====a::y", [(1, {"a": "x"}), (2, {"a": "y"})]),
    ("::\n", [(1, {"": ""})]),
    ("", []),
    ("junk only\n\n", []),
    ("=====\n=====", []),
    ("a::1  \nb::\t2", [(1, {"a": "1", "b": "2"})]),
]


def _records(spark, body):
    df = spark.createDataFrame([(1, "f", body)], "block_ref long, file string, body string")
    out = explode_pairs(parse_kv_records(df)).collect()
    got = {}
    for r in out:
        got.setdefault(r.record_no, {})[r.key] = r.value
    return sorted(got.items())


@pytest.mark.parametrize("body,expected", CASES)
@pytest.mark.parametrize("newline", ["\n", "\r\n", "\r"])
def test_records(spark, body, expected, newline):
    assert _records(spark, body.replace("\n", newline)) == expected


def test_record_numbers_keep_empty_pieces(spark):
    got = _records(spark, "=====a::1=====\n=====b::2")
    assert [n for n, _ in got] == [2, 4]


def test_pick_fields_null_when_absent(spark):
    df = spark.createDataFrame([(1, "_x.text", "a::1\nc::3")], "block_ref long, file string, body string")
    row = pick_fields(parse_kv_records(df), ["a", "b"]).collect()[0]
    assert (row.file, row.a, row.b) == ("_x.text", "1", None)


def test_parse_needs_no_python_or_shuffle(spark):
    df = spark.createDataFrame([(1, "f", "a::1")], "block_ref long, file string, body string")
    plan = parse_kv_records(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
