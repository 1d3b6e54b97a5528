"""Key/value text records.

The export format is a run of records separated by ``=====``; each record is
lines of ``key::value``.  Parsing rules:

* the body is split at every ``=====`` wherever it occurs (also inside a line),
  and the pieces are numbered 1, 2, ... in order, empty pieces included;
* a piece is split into lines at CRLF, LF or CR; lines without ``::`` are
  skipped; a line splits at its first ``::`` (the value may contain more);
* key and value are stripped of Unicode white space; the empty key is a key;
* a later line with the same key replaces an earlier one;
* a piece with no key/value line yields no record.

Everything is done with Spark's array functions inside each row: no Python
UDF, no shuffle, and the work grows with the text, never with the file count.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.scalars import EDGE_WHITESPACE

#: Separators of the key/value export format.
RECORD_SEPARATOR = "====="
KV_SEPARATOR = "::"
LINE_BREAK = r"\r\n|\r|\n"


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _pairs_sql(record: str, kv_sep: str) -> str:
    """SQL for the (key, value) structs of one record text, in line order."""
    sep = _sql_str(kv_sep)
    ws = _sql_str(EDGE_WHITESPACE)
    lines = f"split({record}, {_sql_str(LINE_BREAK)}, -1)"
    return (
        f"transform(filter({lines}, l -> instr(l, {sep}) > 0), "
        f"l -> named_struct("
        f"'key', regexp_replace(substring(l, 1, instr(l, {sep}) - 1), {ws}, ''), "
        f"'value', regexp_replace(substring(l, instr(l, {sep}) + {len(kv_sep)}), {ws}, '')))"
    )


def _last_key_wins_sql(pairs: str) -> str:
    """SQL dropping every entry whose key occurs again later in the array."""
    return (
        f"filter({pairs}, (x, i) -> NOT array_contains("
        f"transform(slice({pairs}, i + 2, greatest(size({pairs}), 1)), y -> y.key), x.key))"
    )


def records_expr(body: str, record_sep: str = RECORD_SEPARATOR, kv_sep: str = KV_SEPARATOR):
    """``array<struct<record_no int, pairs array<struct<key, value>>>>`` of one body.

    Each record's pairs are parsed once and bound to a lambda variable, so
    the key de-duplication compares values instead of re-parsing the text;
    records without pairs are dropped inside the array.
    """
    pieces = f"split({body}, {_sql_str(re.escape(record_sep))}, -1)"
    parsed = f"transform({pieces}, piece -> {_pairs_sql('piece', kv_sep)})"
    numbered = (
        f"transform({parsed}, (ps, i) -> named_struct("
        f"'record_no', i + 1, 'pairs', {_last_key_wins_sql('ps')}))"
    )
    return F.expr(f"filter({numbered}, r -> size(r.pairs) > 0)")


def parse_kv_records(
    blocks: DataFrame,
    body: str = "body",
    record_sep: str = RECORD_SEPARATOR,
    kv_sep: str = KV_SEPARATOR,
) -> DataFrame:
    """One row per record: the block's other columns, ``record_no`` and ``pairs``.

    ``pairs`` is ``array<struct<key string, value string>>`` with unique keys.
    One projection and one generator per block: no shuffle, no Python.
    """
    keep = [c for c in blocks.columns if c != body]
    return blocks.select(*keep, F.inline(records_expr(body, record_sep, kv_sep))).select(
        *keep, F.col("record_no").cast("int").alias("record_no"), "pairs"
    )


def explode_pairs(records: DataFrame) -> DataFrame:
    """One row per record and key, with ``key`` and ``value``."""
    keep = [c for c in records.columns if c != "pairs"]
    return records.select(*keep, F.inline("pairs"))


def pick_fields(records: DataFrame, fields) -> DataFrame:
    """Project the named keys out of ``pairs`` as text columns (null if absent)."""
    keep = [c for c in records.columns if c != "pairs"]
    mapped = records.select(*keep, F.map_from_entries("pairs").alias("_kv"))
    return mapped.select(*keep, *[F.try_element_at("_kv", F.lit(f)).alias(f) for f in fields])

