"""Songs: two differently shaped sources conformed into one typed table.

Text records come from key/value export chunks; packed records arrive
already decoded, one row per record, but a whole file may lack a field.
Both are typed by the song schema, text records first, and numbered densely
in load order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.scalars import is_number, text_flag, to_double, to_long
from stockroom.operators.aggregates import frequency, top_k
from stockroom.operators.ids import with_dense_id
from stockroom.operators.neighbours import nearest_neighbours
from stockroom.operators.quarantine import (
    Check,
    Loaded,
    optional_number,
    required_number,
    required_value,
    split_loaded,
)
from stockroom.schemas import SONG_COLUMNS, SONG_FIELDS
from stockroom.session import materialize
from stockroom.sources.kv_text import parse_kv_records, pick_fields

TOP_K = 35
TEMPO_LIMIT = 120.0
#: Relative standard deviation of the distinct-count sketch (error bound 5%).
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000
#: What makes songs alike.
LIKENESS = ["tempo", "duration_ms", "instrumentalness"]
SIMILAR_K = 5

#: Defaults for a field that a whole packed file lacks.
PACK_DEFAULTS = {"explicit": False, "loudness": 0.0}

TEXT_SOURCE = "text"
PACK_SOURCE = "pack"


def parse_song_blocks(blocks: DataFrame) -> DataFrame:
    """One row of raw text fields per song record of the chunks."""
    records = parse_kv_records(blocks.select("block_ref", "file", "body"))
    return pick_fields(records, SONG_FIELDS).select(
        "block_ref", "record_no", "file", *SONG_FIELDS
    )


def _number_checks() -> list[Check]:
    c = F.col
    return [
        required_number("duration_ms", c("duration_ms"), is_number("duration_ms")),
        required_number("year", c("year"), is_number("year")),
        optional_number("tempo", c("tempo"), is_number("tempo")),
        optional_number("instrumentalness", c("instrumentalness"), is_number("instrumentalness")),
        optional_number("loudness", c("loudness"), is_number("loudness")),
    ]


def _typed_fields(explicit: Column, loudness: Column) -> list[Column]:
    return [
        F.col("artist"),
        F.col("song"),
        to_long("duration_ms").alias("duration_ms"),
        to_long("year").alias("year"),
        to_double("tempo").alias("tempo"),
        F.col("genre"),
        to_double("instrumentalness").alias("instrumentalness"),
        explicit.alias("explicit"),
        loudness.alias("loudness"),
    ]


def conform_song_text(parsed: DataFrame) -> Loaded:
    """Type parsed text records; records that cannot be typed go to quarantine."""
    good, bad = split_loaded(
        parsed, _number_checks(), "song_blocks", "block_ref", "record_no", materialize=True
    )
    fields = _typed_fields(text_flag("explicit"), to_double("loudness"))
    return Loaded(good.select("block_ref", "record_no", "file", *fields), bad)


def conform_song_records(records: DataFrame) -> Loaded:
    """Type the records of packed files as decoded, every field still text.

    ``explicit`` is true where the value equals 1 (a number or true, not a
    text).  ``loudness`` is its default throughout a file that lacks the field.
    """
    good, bad = split_loaded(records, _number_checks(), "song_files", "ref")
    is_one = (F.col("explicit") == "true") | F.coalesce(to_double("explicit") == 1, F.lit(False))
    explicit = F.coalesce(F.array_contains("native", "explicit") & is_one, F.lit(False))
    has_loudness = F.array_contains("file_fields", "loudness")
    loudness = F.when(has_loudness, to_double("loudness")).otherwise(F.lit(PACK_DEFAULTS["loudness"]))
    return Loaded(good.select(F.col("ref").alias("pack_ref"), "file", *_typed_fields(explicit, loudness)), bad)


def conform_song_packs(packs: DataFrame) -> Loaded:
    """Type packed records, filling a field that a whole file lacks with its default.

    Whether a file has a field is one ``bool_or`` per file; that small table
    joins back on ``file`` (adaptive execution broadcasts it when it is small
    and splits a hot file's partition when it is not).
    """
    presence = packs.groupBy("file").agg(
        *[F.bool_or(F.col(f).isNotNull()).alias(f"_has_{f}") for f in PACK_DEFAULTS]
    )
    with_presence = packs.join(presence, "file")
    checks = [
        required_value("duration_ms", F.col("duration_ms")),
        required_value("year", F.col("year")),
    ]
    good, bad = split_loaded(with_presence, checks, "song_packs", "pack_ref")
    typed = good.select(
        "pack_ref",
        "file",
        "artist",
        "song",
        F.col("duration_ms").cast("bigint").alias("duration_ms"),
        F.col("year").cast("bigint").alias("year"),
        F.col("tempo").cast("double").alias("tempo"),
        "genre",
        F.col("instrumentalness").cast("double").alias("instrumentalness"),
        F.when(F.col("_has_explicit"), F.coalesce(F.col("explicit"), F.lit(False)))
        .otherwise(F.lit(PACK_DEFAULTS["explicit"]))
        .alias("explicit"),
        F.when(F.col("_has_loudness"), F.col("loudness").cast("double"))
        .otherwise(F.lit(PACK_DEFAULTS["loudness"]))
        .alias("loudness"),
    )
    return Loaded(typed, bad)


def combine_songs(text: DataFrame, packs: DataFrame, numbered: bool = True) -> DataFrame:
    """Union both typed sources with dense ids: text records first, then packs.

    The order is (source, ref, record_no); the range key places every text
    record below every packed one, so a single pass numbers both.  Reports
    that return no id pass ``numbered`` as false: ``id`` is then the struct of
    these three, which has the same order.
    """
    both = text.select(
        F.lit(TEXT_SOURCE).alias("source"),
        F.col("block_ref").alias("ref"),
        "record_no",
        *SONG_FIELDS,
    ).unionByName(
        packs.select(
            F.lit(PACK_SOURCE).alias("source"),
            F.col("pack_ref").alias("ref"),
            F.lit(1).cast("int").alias("record_no"),
            *SONG_FIELDS,
        )
    )
    rank = F.when(F.col("source") == TEXT_SOURCE, F.lit(0)).otherwise(F.lit(1))
    if not numbered:
        return both.withColumn("id", F.struct(rank.alias("source_rank"), "ref", "record_no"))
    ordered = both.withColumn("_source_rank", rank)
    range_key = F.col("_source_rank").cast("double") * F.lit(4.0e19) + F.col("ref").cast("double")
    with_id = with_dense_id(ordered, ["_source_rank", "ref", "record_no"], range_key=range_key)
    return with_id.drop("_source_rank")


def songs_table(combined: DataFrame) -> DataFrame:
    return combined.select(*SONG_COLUMNS)


def longest(songs: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` longest songs, explicit as 0/1."""
    top = top_k(songs, [F.col("duration_ms").desc(), F.col("id").asc()], k)
    return top.select(*[F.col(c).cast("int").alias(c) if c == "explicit" else F.col(c) for c in SONG_COLUMNS])


def duration_by_genre(songs: DataFrame) -> DataFrame:
    return (
        songs.groupBy("genre")
        .agg(
            F.sum("duration_ms").alias("sum_duration"),
            F.min("duration_ms").alias("min_duration"),
            F.max("duration_ms").alias("max_duration"),
            F.avg("duration_ms").alias("avg_duration"),
        )
        .orderBy(F.col("genre").asc_nulls_first())
    )


def genre_frequency(songs: DataFrame) -> DataFrame:
    return frequency(songs, "genre")


def fast(songs: DataFrame, tempo_limit: float = TEMPO_LIMIT) -> DataFrame:
    """Every song faster than the limit, fastest first; no row limit."""
    return (
        songs.filter(F.col("tempo") > F.lit(tempo_limit))
        .orderBy(F.col("tempo").desc(), F.col("id").asc())
        .select("artist", "song", "tempo", "genre")
    )


def artist_frequency(songs: DataFrame) -> DataFrame:
    return frequency(songs, "artist")


def repeated(songs: DataFrame) -> DataFrame:
    """(artist, song) pairs held by two or more songs; null equals null here."""
    return (
        songs.groupBy("artist", "song")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
        .filter(F.col("copies") >= 2)
    )


def year_stats(songs: DataFrame) -> DataFrame:
    return songs.groupBy("year").agg(
        F.count(F.lit(1)).alias("songs"),
        F.avg("tempo").alias("avg_tempo"),
        F.avg("duration_ms").alias("avg_duration"),
        (F.count_if(F.col("explicit")) / F.count(F.lit(1))).alias("explicit_share"),
    )


def explicit_share_by_genre(songs: DataFrame) -> DataFrame:
    return songs.groupBy("genre").agg(
        F.count(F.lit(1)).alias("songs"),
        F.count_if(F.col("explicit")).alias("explicit_songs"),
        (F.count_if(F.col("explicit")) / F.count(F.lit(1))).alias("share"),
    )


def distinct_artists(songs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null artists."""
    return songs.agg(F.approx_count_distinct("artist", rsd).cast("double").alias("distinct_artists"))


def tempo_median_by_genre(songs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    timed = songs.filter(F.col("tempo").isNotNull())
    return timed.groupBy("genre").agg(
        F.count(F.lit(1)).alias("songs"),
        F.percentile_approx("tempo", 0.5, accuracy).alias("median_tempo"),
    )


def in_both_sources(combined: DataFrame) -> DataFrame:
    """(artist, song) pairs present in both sources, with copies and first id per source."""
    return (
        combined.groupBy("artist", "song")
        .agg(
            F.count_if(F.col("source") == TEXT_SOURCE).alias("text_copies"),
            F.count_if(F.col("source") == PACK_SOURCE).alias("pack_copies"),
            F.min(F.when(F.col("source") == TEXT_SOURCE, F.col("id"))).alias("first_text_id"),
            F.min(F.when(F.col("source") == PACK_SOURCE, F.col("id"))).alias("first_pack_id"),
        )
        .filter((F.col("text_copies") > 0) & (F.col("pack_copies") > 0))
    )


def similar(songs: DataFrame, k: int = SIMILAR_K) -> DataFrame:
    """``id, rank, similar_id, distance``: the ``k`` songs most like each song, nearest first.

    Tempo, duration and instrumentalness are measured in standard deviations.
    Songs that lack one of them are left out, and of equal artist and song only
    the first id takes part.
    """
    values = songs.select("id", "artist", "song", *[F.col(c).cast("double").alias(c) for c in LIKENESS])
    for c in LIKENESS:
        values = values.filter(F.abs(c) < F.lit(float("inf")))
    first = values.groupBy("artist", "song").agg(F.min(F.struct("id", *LIKENESS)).alias("first")).select("first.*")
    first = materialize(first)
    stats = first.agg(
        *[f(c).alias(f"{name}_{c}") for c in LIKENESS
          for name, f in (("mean", F.avg), ("spread", F.stddev_pop), ("low", F.min), ("high", F.max))]
    ).first()

    def scaled(c: str) -> Column:
        if stats[f"low_{c}"] == stats[f"high_{c}"]:
            return F.lit(0.0)
        return (F.col(c) - F.lit(stats[f"mean_{c}"])) / F.lit(stats[f"spread_{c}"])

    found = nearest_neighbours(first.select("id", *[scaled(c).alias(c) for c in LIKENESS]), LIKENESS, k)
    return found.withColumnRenamed("neighbour", "similar_id")
