"""Comparing rows within buckets of any size, in tasks of bounded size.

Rows that share a bucket are candidates for each other.  A bucket of more than
``block`` rows is cut into blocks, and every pair of blocks becomes a unit of
its own, so a bucket that holds a third of the table is compared by many tasks
and none holds more than two blocks of it.  Units are dealt into cells, which
spares a Python call per bucket.  Comparisons report links as a forest: each
row with the least row it is connected to, never all pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bucket_sizes(rows: DataFrame, bucket: str) -> DataFrame:
    """``of_bucket, size`` of the buckets that hold several rows."""
    sizes = rows.groupBy(F.col(bucket).alias("of_bucket")).agg(F.count(F.lit(1)).alias("size"))
    return sizes.filter("size > 1")


def units(
    rows: DataFrame, sizes: DataFrame, bucket: str, id_col: str, cells: int, block: int = 1024
) -> DataFrame:
    """The ``rows`` of the buckets in ``sizes``, once per unit they belong to.

    Adds ``unit`` (rows to compare with each other), ``side`` (0 or 1; null when
    the unit is a single block, whose rows are all compared) and ``cell`` (of
    0 to ``cells - 1``, whole units each).
    """
    own = F.expr(f"pmod(xxhash64({id_col}), blocks)")
    low, high = F.least("own", "other"), F.greatest("own", "other")
    return (
        rows.join(sizes, F.col(bucket) == F.col("of_bucket"))
        .withColumn("blocks", F.ceil(F.col("size") / block))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("unit", F.xxhash64(bucket, low, high))
        .withColumn("side", F.when(F.col("own") != F.col("other"), (F.col("own") > F.col("other")).cast("int")))
        .withColumn("cell", F.expr(f"pmod(unit, {int(cells)})"))
        .drop("of_bucket", "size", "blocks", "own", "other")
    )


def connect(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Labels after linking rows ``i`` with rows ``j``; a label is the least linked row."""
    own = np.arange(len(label))
    i, j = np.concatenate([i, own]), np.concatenate([j, label])
    while True:
        least = np.minimum(label[i], label[j])
        after = label.copy()
        np.minimum.at(after, i, least)
        np.minimum.at(after, j, least)
        after = after[after]
        if np.array_equal(after, label):
            return label
        label = after
