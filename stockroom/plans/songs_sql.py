"""DuckDB SQL stating what the key/value parse, the song loads and the song reports return.

Written independently of the Spark plans, over the raw tables registered as
views under their names.
"""

from stockroom.plans.books_sql import NUMBER_RE

STRIP_RE = r"^\s+|\s+$"


def _num(col: str) -> str:
    return f"coalesce(regexp_full_match({col}, '{NUMBER_RE}'), false)"


def _long(col: str) -> str:
    return f"CAST(trunc(CAST({col} AS DOUBLE)) AS BIGINT)"


KV = f"""
kv_source AS (
  SELECT 'song_blocks' AS source, file, block_ref, body FROM song_blocks
  UNION ALL
  SELECT 'product_blocks', file, block_ref, body FROM product_blocks
),
kv_pieces AS (
  SELECT source, file, block_ref,
         unnest(string_split(body, '=====')) AS piece,
         generate_subscripts(string_split(body, '====='), 1) AS record_no
  FROM kv_source
),
kv_lines AS (
  SELECT source, file, block_ref, record_no,
         unnest(regexp_split_to_array(piece, '\\r\\n|\\r|\\n')) AS line,
         generate_subscripts(regexp_split_to_array(piece, '\\r\\n|\\r|\\n'), 1) AS line_no
  FROM kv_pieces
),
kv_all AS (
  SELECT source, file, block_ref, record_no, line_no,
         regexp_replace(substr(line, 1, strpos(line, '::') - 1), '{STRIP_RE}', '', 'g') AS key,
         regexp_replace(substr(line, strpos(line, '::') + 2), '{STRIP_RE}', '', 'g') AS value
  FROM kv_lines WHERE strpos(line, '::') > 0
),
kv AS (
  SELECT source, file, block_ref, CAST(record_no AS INTEGER) AS record_no, key, value
  FROM kv_all
  QUALIFY row_number() OVER (PARTITION BY source, block_ref, record_no, key ORDER BY line_no DESC) = 1
)"""


def _pivot(source: str, fields: list[str], name: str) -> str:
    cols = ",\n         ".join(
        f"max(value) FILTER (WHERE key = '{f}') AS \"{f}\"" for f in fields
    )
    return f"""
{name} AS (
  SELECT block_ref, record_no, any_value(file) AS file,
         {cols}
  FROM kv WHERE source = '{source}' GROUP BY block_ref, record_no
)"""


SONG_FIELDS = ["artist", "song", "duration_ms", "year", "tempo", "genre", "instrumentalness",
               "explicit", "loudness"]

SONGS = KV + "," + _pivot("song_blocks", SONG_FIELDS, "song_text") + f""",
song_text_typed AS (
  SELECT block_ref, record_no, file, artist, song,
         {_long('duration_ms')} AS duration_ms, {_long('year')} AS year,
         CAST(tempo AS DOUBLE) AS tempo, genre, CAST(instrumentalness AS DOUBLE) AS instrumentalness,
         coalesce(explicit = 'True', false) AS explicit, CAST(loudness AS DOUBLE) AS loudness
  FROM song_text
  WHERE {_num('duration_ms')} AND {_num('year')}
    AND (tempo IS NULL OR {_num('tempo')})
    AND (instrumentalness IS NULL OR {_num('instrumentalness')})
    AND (loudness IS NULL OR {_num('loudness')})
),
pack_presence AS (
  SELECT file, bool_or(explicit IS NOT NULL) AS has_explicit, bool_or(loudness IS NOT NULL) AS has_loudness
  FROM song_packs GROUP BY file
),
packs_typed AS (
  SELECT p.pack_ref, p.file, artist, song, duration_ms, year, tempo, genre, instrumentalness,
         CASE WHEN has_explicit THEN coalesce(explicit, false) ELSE false END AS explicit,
         CASE WHEN has_loudness THEN loudness ELSE 0.0 END AS loudness
  FROM song_packs p JOIN pack_presence USING (file)
  WHERE duration_ms IS NOT NULL AND year IS NOT NULL
),
songs_loaded AS (
  SELECT row_number() OVER (ORDER BY source_rank, ref, record_no) AS id,
         artist, song, duration_ms, year, tempo, genre, instrumentalness, explicit, loudness
  FROM (
    SELECT 0 AS source_rank, block_ref AS ref, record_no, artist, song, duration_ms, year, tempo,
           genre, instrumentalness, explicit, loudness FROM song_text_typed
    UNION ALL
    SELECT 1, pack_ref, 1, artist, song, duration_ms, year, tempo, genre, instrumentalness,
           explicit, loudness FROM packs_typed
  )
)"""

_WITH_KV = "WITH " + KV + "\n"
_WITH_SONGS = "WITH " + SONGS + "\n"

KV_RECORDS_PARSE = _WITH_KV + "SELECT source, file, block_ref, record_no, key, value FROM kv"

SONG_BLOCKS_PARSE = "WITH " + KV + "," + _pivot("song_blocks", SONG_FIELDS, "song_text") + """
SELECT block_ref, record_no, file, artist, song, duration_ms, year, tempo, genre,
       instrumentalness, explicit, loudness FROM song_text"""

SONGS_TEXT_CONFORM = _WITH_SONGS + """
SELECT block_ref, record_no, artist, song, duration_ms, year, tempo, genre, instrumentalness,
       explicit, loudness FROM song_text_typed"""

SONG_PACKS_CONFORM = _WITH_SONGS + "SELECT * FROM packs_typed"

SONGS_CATALOG = _WITH_SONGS + "SELECT * FROM songs_loaded"

SONGS_LONGEST = _WITH_SONGS + """
SELECT id, artist, song, duration_ms, year, tempo, genre, instrumentalness,
       CAST(explicit AS INTEGER) AS explicit, loudness
FROM songs_loaded ORDER BY duration_ms DESC, id LIMIT 35"""

SONGS_DURATION_BY_GENRE = _WITH_SONGS + """
SELECT genre, CAST(sum(duration_ms) AS BIGINT) AS sum_duration, min(duration_ms) AS min_duration,
       max(duration_ms) AS max_duration, avg(duration_ms) AS avg_duration
FROM songs_loaded GROUP BY genre"""

SONGS_GENRE_FREQUENCY = _WITH_SONGS + """
SELECT genre, count(*) AS count FROM songs_loaded GROUP BY genre
ORDER BY count DESC, genre DESC NULLS LAST"""

SONGS_FAST = _WITH_SONGS + """
SELECT artist, song, tempo, genre FROM songs_loaded WHERE tempo > 120 ORDER BY tempo DESC, id"""

SONGS_ARTIST_FREQUENCY = _WITH_SONGS + """
SELECT artist, count(*) AS count FROM songs_loaded GROUP BY artist
ORDER BY count DESC, artist DESC NULLS LAST"""

SONGS_REPEATED = _WITH_SONGS + """
SELECT artist, song, count(*) AS copies, min(id) AS first_id FROM songs_loaded
GROUP BY artist, song HAVING count(*) >= 2"""

SONGS_YEAR_STATS = _WITH_SONGS + """
SELECT year, count(*) AS songs, avg(tempo) AS avg_tempo, avg(duration_ms) AS avg_duration,
       count(*) FILTER (WHERE explicit) / count(*) AS explicit_share
FROM songs_loaded GROUP BY year"""

SONGS_EXPLICIT_SHARE_BY_GENRE = _WITH_SONGS + """
SELECT genre, count(*) AS songs, count(*) FILTER (WHERE explicit) AS explicit_songs,
       count(*) FILTER (WHERE explicit) / count(*) AS share
FROM songs_loaded GROUP BY genre"""

SONG_TEXT_QUARANTINE = "WITH " + KV + "," + _pivot("song_blocks", SONG_FIELDS, "song_text") + f"""
SELECT 'song_blocks' AS source, block_ref AS ref, record_no,
       CASE WHEN NOT {_num('duration_ms')} THEN 'duration_ms'
            WHEN NOT {_num('year')} THEN 'year'
            WHEN tempo IS NOT NULL AND NOT {_num('tempo')} THEN 'tempo'
            WHEN instrumentalness IS NOT NULL AND NOT {_num('instrumentalness')} THEN 'instrumentalness'
            ELSE 'loudness' END AS field,
       CASE WHEN NOT {_num('duration_ms')} AND duration_ms IS NULL THEN 'missing'
            WHEN NOT {_num('duration_ms')} THEN 'unreadable'
            WHEN NOT {_num('year')} AND year IS NULL THEN 'missing'
            ELSE 'unreadable' END AS problem
FROM song_text
WHERE NOT ({_num('duration_ms')} AND {_num('year')}
    AND (tempo IS NULL OR {_num('tempo')})
    AND (instrumentalness IS NULL OR {_num('instrumentalness')})
    AND (loudness IS NULL OR {_num('loudness')}))"""

SONG_PACKS_QUARANTINE = """
SELECT 'song_packs' AS source, pack_ref AS ref, 1 AS record_no,
       CASE WHEN duration_ms IS NULL THEN 'duration_ms' ELSE 'year' END AS field,
       'missing' AS problem
FROM song_packs WHERE duration_ms IS NULL OR year IS NULL"""

SONGS_IN_BOTH_SOURCES = _WITH_SONGS.replace(
    "SELECT row_number() OVER (ORDER BY source_rank, ref, record_no) AS id,\n         artist,",
    "SELECT row_number() OVER (ORDER BY source_rank, ref, record_no) AS id, source_rank,\n         artist,",
) + """
SELECT artist, song,
       count(*) FILTER (WHERE source_rank = 0) AS text_copies,
       count(*) FILTER (WHERE source_rank = 1) AS pack_copies,
       min(id) FILTER (WHERE source_rank = 0) AS first_text_id,
       min(id) FILTER (WHERE source_rank = 1) AS first_pack_id
FROM songs_loaded GROUP BY artist, song
HAVING count(*) FILTER (WHERE source_rank = 0) > 0 AND count(*) FILTER (WHERE source_rank = 1) > 0"""
