"""Song jobs: both sources parsed, conformed, combined and reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.jobs import loads
from stockroom.operators.ids import with_rank
from stockroom.plans import explicit_fill as ef
from stockroom.plans import songs as sg
from stockroom.session import new_work_dir
from stockroom.sinks.json import write_json_records

REPORTS = ("songs_longest", "songs_duration_by_genre", "songs_genre_frequency", "songs_fast")


def song_reports(songs: DataFrame) -> dict[str, DataFrame]:
    return {
        "songs_longest": sg.longest(songs),
        "songs_duration_by_genre": sg.duration_by_genre(songs),
        "songs_genre_frequency": sg.genre_frequency(songs),
        "songs_fast": sg.fast(songs),
    }


def run_songs(spark: SparkSession, source_dir: str, out_dir: str) -> dict[str, int]:
    """Write the typed songs table, both quarantines and the four song reports."""
    load = loads.songs(spark, source_dir)
    load.table.write.mode("overwrite").parquet(f"{out_dir}/tables/songs")
    load.text.quarantine.unionByName(load.packs.quarantine).write.mode("overwrite").parquet(
        f"{out_dir}/quarantine/songs"
    )
    songs = spark.read.parquet(f"{out_dir}/tables/songs")
    return {
        name: write_json_records(df, f"{out_dir}/reports/{name}")
        for name, df in song_reports(songs).items()
    }


def songs_catalog_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse and conform both song sources, write the songs table and reports."""
    out_dir = out_dir or new_work_dir(spark, "songs_catalog")
    run_songs(spark, source_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/tables/songs")


def song_blocks_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return sg.parse_song_blocks(loads.raw(spark, source_dir, "song_blocks"))


def songs_text_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    return sg.conform_song_text(song_blocks_parse(spark, source_dir)).table.drop("file")


def song_packs_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    return sg.conform_song_packs(loads.raw(spark, source_dir, "song_packs")).table


def _songs(spark: SparkSession, source_dir: str, numbered: bool = False) -> DataFrame:
    return loads.songs(spark, source_dir, numbered).table


def songs_longest(spark: SparkSession, source_dir: str, k: int = sg.TOP_K) -> DataFrame:
    songs = _songs(spark, source_dir)
    return with_rank(sg.longest(songs, k), songs)


def songs_duration_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    return sg.duration_by_genre(_songs(spark, source_dir))


def songs_genre_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return sg.genre_frequency(_songs(spark, source_dir))


def songs_fast(spark: SparkSession, source_dir: str, tempo_limit: float = sg.TEMPO_LIMIT) -> DataFrame:
    return sg.fast(_songs(spark, source_dir), tempo_limit)


def songs_artist_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return sg.artist_frequency(_songs(spark, source_dir))


def songs_repeated(spark: SparkSession, source_dir: str) -> DataFrame:
    return sg.repeated(_songs(spark, source_dir, numbered=True))


def songs_year_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return sg.year_stats(_songs(spark, source_dir))


def songs_explicit_share_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    return sg.explicit_share_by_genre(_songs(spark, source_dir))


def songs_distinct_artists_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return sg.distinct_artists(_songs(spark, source_dir))


def songs_tempo_median_by_genre_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return sg.tempo_median_by_genre(_songs(spark, source_dir))


def songs_explicit_fill_learned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted explicit flags for packed songs in files that lack the field."""
    text = sg.conform_song_text(song_blocks_parse(spark, source_dir)).table
    known, missing = ef.known_and_missing(text, loads.raw(spark, source_dir, "song_packs"))
    model = ef.fit_explicit_model(known)
    return ef.predict_explicit(model, missing, ["pack_ref", "file", "artist", "song", "tempo", "genre"])


def songs_in_both_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return sg.in_both_sources(loads.songs(spark, source_dir).combined)


def songs_similar(spark: SparkSession, source_dir: str, k: int = sg.SIMILAR_K) -> DataFrame:
    """The songs most like every song, for playlists and suggestions."""
    return sg.similar(_songs(spark, source_dir, numbered=True), k)
