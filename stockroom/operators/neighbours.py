"""Exact nearest neighbours of points, found through a tree of boxes.

Boxes of points are cut at quantiles of their widest coordinate until none holds
more than ``leaf`` points.  Every point is first compared with its own box.  The
distance to its last neighbour there bounds how far better ones can be, so it
then descends the tree by joins and is compared only with the boxes that reach
within that distance.  The rounds grow with the logarithm of the table.

Points may coincide in any number.  The tree holds ``k + 1`` of them at one place,
which are neighbours enough for all others there.  Boxes with many visitors are
searched in slices.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import materialize

LEAF = 1000
#: A box is cut into this many parts at a time.
FANOUT = 8
#: Visitors that one task compares with a box.
SLICE = 4096


def _length(gaps: list[Column]) -> Column:
    return F.sqrt(sum((g * g for g in gaps), F.lit(0.0)))


def _to_nearest(coords: list[str]) -> Column:
    """Distance from a point to the box in the same row."""
    return _length([F.greatest(F.col(f"lo_{c}") - F.col(c), F.col(c) - F.col(f"hi_{c}"), F.lit(0.0)) for c in coords])


def _to_farthest(coords: list[str]) -> Column:
    return _length([F.greatest(F.col(c) - F.col(f"lo_{c}"), F.col(f"hi_{c}") - F.col(c)) for c in coords])


def _cuts(c: str) -> Column:
    """Values below the greatest one that cut a box along a coordinate."""
    low, high = F.col(f"lo_{c}"), F.col(f"hi_{c}")
    middle = (low + high) / 2
    quantiles = F.filter(f"quantiles_{c}", lambda q: q < high)
    return F.when(F.size(quantiles) > 0, quantiles).otherwise(F.array(F.when(middle < high, middle).otherwise(low)))


def box_tree(points: DataFrame, coords: list[str], k: int, leaf: int = LEAF) -> tuple[DataFrame, list[DataFrame]]:
    """``points`` with their ``box`` and ``reach``, and the levels of the tree below its root, box 0.

    A level lists ``parent, box`` and the box's least and greatest coordinates; a
    box that is cut no further is its own parent there.  Within ``reach`` a point
    has ``k`` others, or it is null.
    """
    shares = [i / FANOUT for i in range(1, FANOUT)]
    bounds = [f(c).alias(f"{name}_{c}") for c in coords for name, f in (("lo", F.min), ("hi", F.max))]
    quantiles = [F.percentile_approx(c, shares, 1000).alias(f"quantiles_{c}") for c in coords]
    names, levels = points.columns, []
    zero = F.lit(0).cast("bigint")
    points = points.select("*", zero.alias("parent"), zero.alias("box"), F.lit(None).cast("double").alias("reach"))
    while True:
        points = materialize(points)
        boxes = materialize(points.groupBy("parent", "box").agg(F.count(F.lit(1)).alias("size"), *bounds, *quantiles))
        levels.append(boxes.drop("size", *[f"quantiles_{c}" for c in coords]))
        if boxes.filter(F.col("size") > leaf).isEmpty():
            return points.drop("parent"), levels[1:]
        widest = F.greatest(
            *[F.struct((F.col(f"hi_{c}") - F.col(f"lo_{c}")).alias("width"), F.lit(i).alias("axis"), _cuts(c).alias("cuts"))
              for i, c in enumerate(coords)],
            F.struct(F.lit(-1.0).alias("width"), F.lit(0).alias("axis"), F.array(F.lit(0.0)).alias("cuts")),
        )
        part = F.size(F.filter("widest.cuts", lambda cut: cut < F.array(*coords)[F.col("widest.axis")]))
        points = points.drop("parent").join(boxes.drop("parent").withColumn("widest", widest), "box").select(
            *names,
            F.col("box").alias("parent"),
            F.when(F.col("size") > leaf, F.xxhash64("box", part)).otherwise(F.col("box")).alias("box"),
            F.when(F.col("size") > k, _to_farthest(coords)).otherwise(F.col("reach")).alias("reach"),
        )


def _closest(coords: list[str], k: int):
    """The ``k`` points of a box closest to each visitor, itself left out, within its ``reach``."""

    def closest(visits: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"id": [], "neighbour": [], "distance": []})]
        here, ids = points[coords].to_numpy(), points["id"].to_numpy()
        for start in range(0, len(visits) if len(points) else 0, 512):
            some = visits.iloc[start : start + 512]
            gaps = np.sqrt(((some[coords].to_numpy()[:, None] - here) ** 2).sum(axis=2))
            own = some["id"].to_numpy()
            gaps[(own[:, None] == ids) | (gaps > some["reach"].fillna(np.inf).to_numpy()[:, None])] = np.inf
            near = np.argpartition(gaps, min(k, len(ids)) - 1, axis=1)[:, :k]
            distance = np.take_along_axis(gaps, near, axis=1)
            row, at = np.nonzero(np.isfinite(distance))
            found.append(pd.DataFrame({"id": own[row], "neighbour": ids[near[row, at]], "distance": distance[row, at]}))
        return pd.concat(found[1:] or found)

    return closest


def _search(visits: DataFrame, points: DataFrame, coords: list[str], k: int) -> DataFrame:
    """``id, neighbour, distance`` of the points closest to each visitor in the boxes it visits."""
    slices = visits.groupBy("box").agg(F.ceil(F.count(F.lit(1)) / SLICE).alias("slices"))
    visits = visits.join(slices, "box").withColumn("slice", F.expr("pmod(xxhash64(id), slices)"))
    points = points.join(slices, "box").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    keep = ["box", "slice", "id", *coords]
    # toDF names the columns anew: both sides may come from the same rows.
    return (
        visits.select(*keep, "reach")
        .groupBy("box", "slice")
        .cogroup(points.select(*keep).toDF(*keep).groupBy("box", "slice"))
        .applyInPandas(_closest(coords, k), "id bigint, neighbour bigint, distance double")
    )


def nearest_neighbours(points: DataFrame, coords: list[str], k: int, leaf: int = LEAF) -> DataFrame:
    """``id, rank, neighbour, distance``: the ``k`` other points nearest to each, or all if there are fewer.

    ``id`` must be unique, the coordinates finite doubles.  Which of several equally
    distant points is taken is open.
    """
    points = materialize(points.select("id", *coords))
    first = F.row_number().over(Window.partitionBy(*coords).orderBy("id"))
    places = points.withColumn("no", first).filter(F.col("no") <= k + 1).groupBy(*coords).agg(F.collect_list("id").alias("ids"))
    places = materialize(places)
    crowded = F.size("ids") > k
    others = F.slice(F.filter("ids", lambda i: i != F.col("id")), 1, k)
    together = points.join(places.filter(crowded), coords).select(
        "id", F.explode(others).alias("neighbour"), F.lit(0.0).alias("distance")
    )

    placed, levels = box_tree(
        places.select(*coords, crowded.alias("crowded"), F.explode("ids").alias("id")), coords, k, max(leaf, 2 * k + 2)
    )
    searching = placed.filter(~F.col("crowded")).drop("crowded")
    near = materialize(_search(searching, placed, coords, k))
    known = near.groupBy("id").agg(F.count(F.lit(1)).alias("found"), F.max("distance").alias("last"))
    # A little more than the exact distance, so that rounding leaves no box out.
    reach = F.when(F.col("found") >= k, F.col("last")).otherwise(F.col("reach")) * (1 + 1e-9)
    visits = searching.join(known, "id", "left").select(
        "id", *coords, reach.alias("reach"), F.col("box").alias("home"), F.lit(0).cast("bigint").alias("parent")
    )
    for level in levels:
        within = F.coalesce(_to_nearest(coords) <= F.col("reach"), F.lit(True))
        visits = visits.join(level, "parent").filter(within).select(
            "id", *coords, "reach", "home", F.col("box").alias("parent")
        )
    visits = materialize(visits.filter("parent != home").withColumnRenamed("parent", "box"))
    found = near.unionByName(_search(visits, placed, coords, k)).unionByName(together)
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "neighbour"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("id", "rank", "neighbour", "distance")
