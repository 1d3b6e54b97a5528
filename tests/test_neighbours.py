"""Nearest neighbours and similar songs against brute force on rows made here."""

import math

import numpy as np
from frames import data_dir
from pyspark.sql import functions as F

from stockroom.jobs import loads
from stockroom.operators.neighbours import nearest_neighbours
from stockroom.plans import songs as sg


def _by_id(rows, neighbour):
    found = {}
    for r in sorted(rows, key=lambda r: (r.id, r["rank"])):
        ranked = found.setdefault(r.id, [])
        assert r["rank"] == len(ranked) + 1
        ranked.append((r[neighbour], r.distance))
    return found


def _assert_nearest(found, ids, x, k):
    assert set(found) == (set(ids) if len(ids) > 1 else set())
    at = {i: n for n, i in enumerate(ids)}
    for i, ranked in found.items():
        gaps = np.sqrt(((x - x[at[i]]) ** 2).sum(axis=1))
        assert len({j for j, _ in ranked} - {i}) == len(ranked) == min(k, len(ids) - 1)
        assert np.allclose([gaps[at[j]] for j, _ in ranked], [d for _, d in ranked])
        assert np.allclose([d for _, d in ranked], np.sort(np.delete(gaps, at[i]))[:k])


def test_neighbours_are_those_of_brute_force(spark):
    rng = np.random.default_rng(4)
    crowd, row = np.zeros((150, 3)), np.c_[np.full(150, 2.0), np.zeros(150), rng.integers(0, 9, 150)]
    far = np.array([[1e6, 0, 0], [0, -1e9, 3]])
    x = np.vstack([rng.standard_normal((500, 3)), 1e-3 * rng.standard_normal((200, 3)), crowd, row, far])
    for some, k in ((x, 5), (x[:3], 5), (x[:1], 5), (crowd[:9], 2)):
        ids = [7 * n for n in range(len(some))]
        df = spark.createDataFrame([(i, *p) for i, p in zip(ids, some.tolist())], "id bigint, a double, b double, c double")
        _assert_nearest(_by_id(nearest_neighbours(df, ["a", "b", "c"], k, leaf=20).collect(), "neighbour"), ids, some, k)
    assert nearest_neighbours(df.limit(0), ["a", "b", "c"], 5).count() == 0


def test_similar_songs(spark):
    songs = loads.songs(spark, data_dir("sf0.001")).table.select("id", "artist", "song", *sg.LIKENESS)
    odd = [(-1, None, None, 90.0, 5, 0.5), (-2, None, None, 90.0, 5, 0.5), (-3, "a", "b", math.nan, 5, 0.5), (-4, "a", "c", None, 5, 0.5)]
    songs = songs.unionByName(spark.createDataFrame(odd, songs.schema)).withColumn("instrumentalness", F.lit(0.25)).checkpoint()
    first = {}
    for r in sorted(songs.collect()):
        if r.tempo is not None and math.isfinite(r.tempo) and r.duration_ms is not None:
            first.setdefault((r.artist, r.song), (r.id, r.tempo, r.duration_ms))
    values = np.array([v[1:] for v in first.values()], dtype=float)
    scaled = (values - values.mean(axis=0)) / values.std(axis=0)
    _assert_nearest(_by_id(sg.similar(songs).collect(), "similar_id"), [v[0] for v in first.values()], scaled, 5)
