"""Loading song files as they arrive, each file once, with ids that never change.

Every run takes the rows of the files that arrived (text chunks and packed
records, whole files), drops the files the store has already loaded, and
types the rest exactly as the full songs load does.  The new songs get ids
continuing after the greatest id given so far.  The songs, the list of
files they came from and the new greatest id are committed as one part, so
a stopped run loads nothing and its restart loads the same files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.plans import songs as sg
from stockroom.schemas import SONG_FIELDS
from stockroom.streaming.state import CommitLog

SONGS_DDL = (
    "source string, ref bigint, record_no int, id bigint, artist string, song string, "
    "duration_ms bigint, year bigint, tempo double, genre string, instrumentalness double, "
    "explicit boolean, loudness double"
)
FILES_DDL = "source string, file string"


class SongStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = CommitLog(spark, root)

    def _records(self) -> list[dict]:
        return [self.log.record(n) for n in self.log.committed()]

    def _read(self, key: str, schema: str) -> DataFrame:
        paths = [r[key] for r in self._records()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def songs(self) -> DataFrame:
        return self._read("songs", SONGS_DDL)

    def files(self) -> DataFrame:
        return self._read("files", FILES_DDL)

    def max_id(self) -> int:
        records = self._records()
        return records[-1]["max_id"] if records else 0

    def load(self, blocks: DataFrame, packs: DataFrame, run_id: str) -> int:
        """Load the arrived files not loaded before; returns the songs added."""
        done = self.files()
        new_blocks = blocks.join(
            done.filter(F.col("source") == sg.TEXT_SOURCE).select("file"), "file", "left_anti"
        )
        new_packs = packs.join(
            done.filter(F.col("source") == sg.PACK_SOURCE).select("file"), "file", "left_anti"
        )
        text = sg.conform_song_text(sg.parse_song_blocks(new_blocks))
        packed = sg.conform_song_packs(new_packs)
        combined = sg.combine_songs(text.table, packed.table)
        offset = self.max_id()
        songs = combined.select(
            "source",
            "ref",
            "record_no",
            (F.col("id") + F.lit(offset)).alias("id"),
            *SONG_FIELDS,
        )
        files = (
            new_blocks.select(F.lit(sg.TEXT_SOURCE).alias("source"), "file")
            .unionByName(new_packs.select(F.lit(sg.PACK_SOURCE).alias("source"), "file"))
            .distinct()
        )
        n = (self.log.latest() or 0) + 1
        songs_path = self.log.new_data_path("songs", n)
        files_path = self.log.new_data_path("files", n)
        songs.write.parquet(songs_path)
        files.write.parquet(files_path)
        stats = (
            self.spark.read.parquet(songs_path)
            .agg(F.count(F.lit(1)).alias("rows"), F.max("id").alias("max_id"))
            .first()
        )
        added = int(stats["rows"])
        top = stats["max_id"]
        self.log.commit(
            n,
            {
                "run": run_id,
                "songs": songs_path,
                "files": files_path,
                "rows": added,
                "max_id": int(top) if top is not None else offset,
            },
        )
        return added

