"""Approximate queries stay within their stated error bounds (exact values from DuckDB)."""

import math

import pytest
from frames import data_dir, duck_connection

from stockroom.jobs import products, sales, songs
from stockroom.plans import books_sql, songs_sql

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def duck():
    return duck_connection(data_dir(SCALE))


def _rank_ok(sorted_values, value, target, slack):
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - target) <= slack for r in ranks)


def test_price_quantiles_within_rank_error(spark, duck):
    exact = dict(
        duck.execute(
            "WITH " + books_sql.BOOKS_LOADED + "," + books_sql.SALES_LOADED
            + " SELECT place, list(price ORDER BY price) FROM sales_loaded GROUP BY place"
        ).fetchall()
    )
    rows = sales.sales_price_quantiles_approx(spark, data_dir(SCALE)).collect()
    assert len(rows) == len(exact)
    for r in rows:
        values = exact[r.place]
        n = len(values)
        assert r.sales_count == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, got, math.ceil(q * n), 0.01 * n)


def test_tempo_median_within_rank_error(spark, duck):
    exact = dict(
        duck.execute(
            "WITH " + songs_sql.SONGS
            + " SELECT genre, list(tempo ORDER BY tempo) FROM songs_loaded"
            + " WHERE tempo IS NOT NULL GROUP BY genre"
        ).fetchall()
    )
    rows = songs.songs_tempo_median_by_genre_approx(spark, data_dir(SCALE)).collect()
    assert len(rows) == len(exact)
    for r in rows:
        values = exact[r.genre]
        assert r.songs == len(values)
        assert _rank_ok(values, r.median_tempo, math.ceil(len(values) / 2), 0.01 * len(values) + 1)


def test_distinct_artists_within_five_percent(spark, duck):
    exact = duck.execute(
        "WITH " + songs_sql.SONGS + " SELECT count(DISTINCT artist) FROM songs_loaded"
    ).fetchone()[0]
    got = songs.songs_distinct_artists_approx(spark, data_dir(SCALE)).collect()[0].distinct_artists
    assert abs(got - exact) <= 0.05 * exact


def test_heavy_hitters_bounds(spark, duck):
    counts = dict(
        duck.execute(
            "SELECT name, count(*) FROM (SELECT DISTINCT seq, name FROM product_changes) GROUP BY name"
        ).fetchall()
    )
    total = sum(counts.values())
    got = {r.name: r.est_entries for r in products.product_changes_heavy_hitters_approx(spark, data_dir(SCALE)).collect()}
    for name, c in counts.items():
        if c >= 0.01 * total:
            assert name in got
    for name, est in got.items():
        assert counts[name] >= 0.9 * 0.01 * total
        assert abs(est - counts[name]) <= 0.001 * total


def test_sample_by_place_bounds(spark, duck):
    per_place = dict(
        duck.execute(
            "WITH " + books_sql.BOOKS_LOADED + "," + books_sql.SALES_LOADED
            + " SELECT place, count(*) FROM sales_loaded GROUP BY place"
        ).fetchall()
    )
    sample = sales.book_sales_sample_by_place(spark, data_dir(SCALE))
    rows = sample.collect()
    assert len({r.id for r in rows}) == len(rows)
    kept = {}
    for r in rows:
        kept[r.place] = kept.get(r.place, 0) + 1
    f = 0.01
    for place, n in per_place.items():
        assert abs(kept.get(place, 0) - n * f) <= 3 * math.sqrt(n * f * (1 - f)) + 1
    again = {r.id for r in sales.book_sales_sample_by_place(spark, data_dir(SCALE)).collect()}
    assert again == {r.id for r in rows}


def test_missing_explicit_flags_are_filled_by_probability(spark):
    """Every song of a file without flags gets one, and no other song does."""
    source = data_dir("sf0.001")
    packs = songs.loads.raw(spark, source, "song_packs").collect()
    known = {r.file for r in packs if r.explicit is not None}
    got = songs.songs_explicit_fill_learned(spark, source).collect()
    assert sorted(r.pack_ref for r in got) == sorted(r.pack_ref for r in packs if r.file not in known)
    assert all(0 <= r.explicit_probability <= 1 and r.explicit is not None for r in got)
