"""Record files read by Spark tasks, names starting with ``_`` included.

Spark's file sources skip files whose names start with ``_`` or ``.`` (they
count as metadata), even when such a file is named explicitly, and return no
rows without an error.  Export files are often named that way, so these
readers list the files through the Hadoop file system of the path (names and
sizes only, on the driver), spread the names over tasks, and let each task
open its files with Arrow's file system layer.  A path that lists no file is
an error, never an empty table.

Key/value text is cut into blocks at record separators, so one large file is
read and parsed by many tasks.  MessagePack and JSON arrays are cut between their
records by a scan that skips over values; the pieces are then decoded by all
tasks.  Only pickles must be decoded whole, one file at a time per task.

:func:`text_records` and :func:`decode_records` read the same formats from a
table that holds whole files as binary values.  There every record gets a
reference number, ``file_ref * 2**32 + position``, that sorts in load order.
"""

from __future__ import annotations

import io
import json
import math
import pickle
import re
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.session import materialize
from stockroom.sources import json_text, msgpack
from stockroom.sources.kv_text import RECORD_SEPARATOR

#: Bytes of text that one block holds, up to the next record separator.
BLOCK_BYTES = 64 << 20
#: Records handed to Spark at a time.
PIECE_RECORDS = 10_000


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """``(path, bytes)`` of every file at ``path`` (a file, a folder, or a glob), in name order."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    found = []
    for status in fs.globStatus(hpath) or []:
        if status.isDirectory():
            it = fs.listFiles(status.getPath(), True)
            while it.hasNext():
                inner = it.next()
                found.append((inner.getPath().toString(), inner.getLen()))
        else:
            found.append((status.getPath().toString(), status.getLen()))
    if not found:
        raise FileNotFoundError(f"no files at {path}")
    return sorted(found)


def _open(path: str):
    """A file opened for reading; Hadoop's names of the S3 scheme are understood."""
    import pyarrow.fs as pafs

    scheme, rest = path.split(":", 1)
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    fs, inner = pafs.FileSystem.from_uri(f"{scheme}:{quote(rest)}")
    return fs.open_input_file(inner)


def _spread(spark: SparkSession, rows: list[tuple], schema: str, total_bytes: int) -> DataFrame:
    """The rows dealt over as many tasks as their files' bytes ask for."""
    tasks = max(min(len(rows), spark.sparkContext.defaultParallelism), math.ceil(total_bytes / BLOCK_BYTES))
    return spark.createDataFrame(rows, schema).repartition(tasks)


_SEPARATOR_RUN = re.compile(rb"(?<!=)={%d,}" % len(RECORD_SEPARATOR))


def _cut_after(stream, start: int, size: int, step: int = 1 << 20) -> int:
    """Where the first separator at or after ``start`` begins; the file's end if none does."""
    if start <= 0:
        return 0
    at = start - 1  # one byte more tells whether a run of '=' begins here
    seen = b""
    while at + len(seen) < size:
        stream.seek(at + len(seen))
        seen += stream.read(min(step, size - at - len(seen)))
        found = _SEPARATOR_RUN.search(seen, 1)
        if found:
            return at + found.start()
        if len(seen) > step:  # keep the end, where a run may have begun
            tail = len(seen) - len(seen.rstrip(b"=")) + 1
            at, seen = at + len(seen) - tail, seen[-tail:]
    return size


def read_kv_blocks(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Key/value export files as raw blocks ``block_ref, file, body``, in file order.

    A file is cut at the first record separator after every ``block_bytes``
    bytes, so no record is split and ``block_ref`` follows the text.
    """
    rows, total = [], 0
    for name, size in list_files(spark, path):
        total += size
        for start in range(0, max(size, 1), block_bytes):
            rows.append((len(rows) + 1, name, name.rsplit("/", 1)[-1], start, size))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for ref, where, file, start, size in b.itertuples(index=False):
                with _open(where) as stream:
                    begin = _cut_after(stream, start, size)
                    end = _cut_after(stream, start + block_bytes, size) if start + block_bytes < size else size
                    stream.seek(begin)
                    body = stream.read(max(end - begin, 0)).decode("utf-8")
                yield pd.DataFrame({"block_ref": [ref], "file": [file], "body": [body]})

    files = _spread(spark, rows, "block_ref long, path string, file string, start long, size long", total)
    return files.mapInPandas(read, "block_ref long, file string, body string")


class _PlainUnpickler(pickle.Unpickler):
    """Loads plain containers and scalars only; any class reference is refused."""

    def find_class(self, module, name):
        raise pickle.UnpicklingError(f"refusing to load {module}.{name}")


def _load_pickle(data: bytes):
    """The pickled value, if it holds only lists, maps, text, numbers, booleans and nulls."""
    value = _PlainUnpickler(io.BytesIO(data)).load()
    open_values, seen = [value], set()
    while open_values:
        v = open_values.pop()
        if isinstance(v, (list, dict)):
            if id(v) not in seen:
                seen.add(id(v))
                open_values += [*v, *v.values()] if isinstance(v, dict) else v
        elif v is not None and not isinstance(v, (str, int, float)):
            raise pickle.UnpicklingError(f"refusing to load a {type(v).__name__}")
    return value


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _load_json(data: bytes):
    return json.loads(data.decode("utf-8"), parse_constant=_no_constant)


DECODERS = {"pickle": _load_pickle, "msgpack": msgpack.unpack, "json": _load_json}
#: How a file's array of records is cut into shorter ones.
CUTTERS = {"msgpack": msgpack.cut_array, "json": json_text.cut_array}


def _as_records(value) -> list[dict]:
    """The records of a decoded file: a list of maps, or one map of columns.

    Anything else in the list counts as a record without fields.
    """
    if isinstance(value, dict):
        columns = list(value.values())
        if columns and all(isinstance(c, list) for c in columns):
            return [dict(zip(value, row)) for row in zip(*columns, strict=True)]
        return [value]
    if not isinstance(value, list):
        raise ValueError(f"a list of records is expected, not a {type(value).__name__}")
    return [r if isinstance(r, dict) else {} for r in value]


def _text(v) -> str | None:
    """A scalar as text; a list or map only by its kind, which reads as no number."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (list, dict)):
        return f"<{type(v).__name__}>"
    text = v.decode("utf-8", "replace") if isinstance(v, bytes) else str(v)
    return text.encode("utf-8", "replace").decode("utf-8")  # half a surrogate pair has no UTF-8 form


def _record_frames(data: bytes, before: int, decode, fields: list[str]) -> Iterator[pd.DataFrame]:
    records = _as_records(decode(data))
    present = [f for f in fields if any(f in r for r in records)]
    for start in range(0, len(records), PIECE_RECORDS):
        piece = records[start : start + PIECE_RECORDS]
        first = before + start + 1
        yield pd.DataFrame(
            {
                "position": range(first, first + len(piece)),
                "keys": [[_text(k) or "" for k in r] for r in piece],
                "native": [[f for f in fields if not isinstance(r.get(f), (str, type(None)))] for r in piece],
                "present": [present] * len(piece),
                "problem": None,
                **{f: pd.Series([_text(r.get(f)) for r in piece], dtype=object) for f in fields},
            }
        )


def _decoded(files: DataFrame, read, fields: list[str], format: str, piece_records: int) -> DataFrame:
    """The records of ``files`` (``file_ref, file`` and what ``read`` takes for the bytes).

    A file is read and cut by one task; its pieces are decoded by all tasks.  The
    records are stored, as what a file's records have in common is known only then.
    A file that does not decode gives one row with its ``problem``.
    """
    decode, whole = DECODERS[format], lambda data, _: [(0, data)]
    cut = CUTTERS.get(format, whole)
    head = "file_ref long, file string, "

    def failed(ref: int, file: str, problem: Exception) -> dict:
        return {"file_ref": ref, "file": file, "problem": f"{type(problem).__name__}: {problem}"}

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for ref, file, source in b.itertuples(index=False):
                try:
                    for before, body in cut(read(source), piece_records):
                        yield pd.DataFrame({"file_ref": [ref], "file": [file], "before": [before], "body": [body], "problem": None})
                except Exception as problem:  # a damaged file can raise almost anything
                    yield pd.DataFrame([failed(ref, file, problem) | {"before": -1, "body": None}])

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = dict.fromkeys(["position", "keys", "native", "present", *fields])
        for b in batches:
            for ref, file, before, body, problem in b.itertuples(index=False):
                try:
                    if problem is not None:
                        yield pd.DataFrame([{"file_ref": ref, "file": file, "problem": problem} | columns]).astype({"position": "Int64"})
                    else:
                        yield from (f.assign(file_ref=ref, file=file) for f in _record_frames(body, before, decode, fields))
                except Exception as found:
                    yield pd.DataFrame([failed(ref, file, found) | columns]).astype({"position": "Int64"})

    cut_files = files.mapInPandas(pieces, head + "before long, body binary, problem string")
    found = materialize(cut_files.repartition("file_ref", "before").mapInPandas(records, head + _record_schema(fields)))
    about = found.groupBy("file_ref").agg(
        F.array_distinct(F.flatten(F.collect_set("present"))).alias("file_fields"),
        F.min(F.struct(F.col("problem").isNull(), "problem")).alias("first"),
    )
    about = about.select("file_ref", "file_fields", F.col("first.problem").alias("file_problem"))
    good = found.join(about.filter("file_problem IS NULL"), "file_ref")
    bad = found.filter("problem IS NOT NULL").dropDuplicates(["file_ref"]).join(about, "file_ref")
    columns = ["file_ref", "file", "position", "keys", "native", "file_fields", "problem", *fields]
    both = good.select(*columns).unionByName(bad.select(*columns))
    return both.select(record_ref(F.col("position")).alias("ref"), "*")


def _record_schema(fields: list[str]) -> str:
    return (
        "position long, keys array<string>, native array<string>, present array<string>, problem string, "
        + ", ".join(f"`{f}` string" for f in fields)
    )


def _read_records(spark: SparkSession, path: str, fields: list[str], format: str, piece_records: int = PIECE_RECORDS) -> DataFrame:
    found = list_files(spark, path)
    rows = [(i, name.rsplit("/", 1)[-1], name) for i, (name, _) in enumerate(found, start=1)]

    def read(where: str) -> bytes:
        with _open(where) as stream:
            return stream.read()

    files = _spread(spark, rows, "file_ref long, file string, path string", sum(size for _, size in found))
    records = _decoded(files, read, list(fields), format, piece_records)
    problem = records.filter("problem IS NOT NULL").select("file", "problem").first()
    if problem:
        raise ValueError(f"{problem.file} does not decode: {problem.problem}")
    return records.drop("problem")


def read_pickle_records(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """Pickled record lists (or column dicts) as text fields with their file position.

    Values are kept as text (native booleans as ``true``/``false``) and typed
    by the loads; ``keys`` lists each record's own keys, ``native`` the fields
    whose value was not text, and ``file_fields`` the fields that any record of
    the file has.  A file that does not decode fails the read.
    """
    return _read_records(spark, path, fields, "pickle")


def read_msgpack_records(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """MessagePack files holding one array of maps, as text fields in file order."""
    return _read_records(spark, path, fields, "msgpack")


def read_json_records(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """JSON documents holding an array of objects, every field read as text."""
    return _read_records(spark, path, fields, "json")


def record_ref(position: Column) -> Column:
    return (F.shiftleft(F.col("file_ref"), 32) + position).cast("bigint")


def decode_records(files: DataFrame, fields: list[str], format: str, piece_records: int = PIECE_RECORDS) -> DataFrame:
    """The records of whole files held in a table (``file_ref, file, content``).

    Columns as in :func:`read_pickle_records`, ``ref`` first.  A file that does
    not decode gives one row with its ``problem`` and no position.
    """
    dealt = files.select("file_ref", "file", "content").repartition("file_ref")
    return _decoded(dealt, bytes, list(fields), format, piece_records)


def _is_text() -> Column:
    return F.coalesce(F.is_valid_utf8(F.col("content").cast("string")), F.lit(False))


def text_records(files: DataFrame) -> DataFrame:
    """Key/value files held in a table as blocks ``block_ref, file, body`` of one record each.

    The text is cut at every separator and dealt over all tasks, so a file that
    holds most of the records is parsed in parallel.  Files that are not UTF-8
    give nothing; :func:`undecoded_text` lists them.
    """
    pieces = F.posexplode(F.split(F.col("content").cast("string"), re.escape(RECORD_SEPARATOR), -1))
    cut = files.filter(_is_text()).select("file_ref", "file", pieces.alias("position", "body"))
    return cut.select(record_ref(F.col("position") + 1).alias("block_ref"), "file", "body").repartition("block_ref")


def undecoded_text(files: DataFrame) -> DataFrame:
    """``file_ref, file, problem`` of the text files that are not UTF-8."""
    return files.filter(~_is_text()).select("file_ref", "file", F.lit("not UTF-8").alias("problem"))
