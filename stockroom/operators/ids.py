"""Dense load ids without a single-partition window.

``row_number()`` over a window without ``partitionBy`` moves every row into
one task.  Instead the rows are cut into key ranges whose bounds come from an
approximate quantile pass over the key column alone; each range is numbered
by a window partitioned on the range, and a running total of the range sizes
(one row per range, so its size is bounded by the number of ranges and it is
safe to broadcast) shifts the numbers into one dense sequence.

The range of a row is a pure function of its key, so a recomputed task gives
the same ids.  The order key must be unique (de-duplicate copies first with
``dropDuplicates``, whose map-side aggregation also absorbs hot copy groups).

Numbering reads its input three times (cut points, range sizes, ids).  The
typed loads pass a scan, or parsed rows that were just checkpointed.

A report that returns a few rows only does not number the others: it picks its
rows by the load key, and :func:`with_rank` counts the smaller keys of all of them
in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import materialize


def _ranges(spark) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def quantile_splits(df: DataFrame, key: str, ranges: int) -> list[float]:
    """Sorted distinct cut points that divide ``key`` into about ``ranges`` ranges."""
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    cuts = df.select(F.col(key).cast("double").alias("_k")).approxQuantile(
        "_k", probs, 1.0 / (4 * ranges)
    )
    return sorted(set(cuts))


def range_of(c: Column, splits: list[float]) -> Column:
    """Index of the range holding ``c``: a balanced tree of comparisons.

    Range ``i`` holds keys in ``[splits[i-1], splits[i])``; null keys get -1,
    so they sort before every range, as nulls sort first in ascending order.
    """

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(c < F.lit(splits[mid - 1]), build(lo, mid - 1)).otherwise(build(mid, hi))

    return F.when(c.isNull(), F.lit(-1)).otherwise(build(0, len(splits)))


def with_dense_id(
    df: DataFrame,
    order_cols: list[str],
    id_col: str = "id",
    range_key: Column | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering rows 1, 2, ... in ``order_cols`` order.

    ``range_key`` is a numeric column that never decreases along that order;
    it decides the ranges and defaults to ``order_cols[0]``.
    """
    key_expr = (range_key if range_key is not None else F.col(order_cols[0])).cast("double")
    keyed = df.withColumn("_range_key", key_expr)
    wanted = ranges or _ranges(df.sparkSession)
    splits = quantile_splits(keyed, "_range_key", wanted)
    ranged = keyed.withColumn("_range", range_of(F.col("_range_key"), splits)).drop("_range_key")
    w = Window.partitionBy("_range").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    numbered = ranged.withColumn("_rn", F.row_number().over(w))
    sizes = numbered.groupBy("_range").agg(F.max("_rn").alias("_size"))
    offsets = sizes.select(
        "_range",
        (
            F.coalesce(
                F.sum("_size").over(
                    Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            )
        ).alias("_offset"),
    )
    out = numbered.join(F.broadcast(offsets), "_range").withColumn(
        id_col, (F.col("_offset") + F.col("_rn")).cast("bigint")
    )
    return out.drop("_range", "_rn", "_offset")


def with_rank(picked: DataFrame, rows: DataFrame, key: str = "id") -> DataFrame:
    """``picked``, a few of ``rows``, with ``key`` replaced by its dense place, from 1, among all keys.

    Keys must be unique; a key of several parts is a struct.
    """
    picked, kind = materialize(picked), dict(rows.dtypes)[key]
    keys = sorted(r[0] for r in picked.select(key).collect())
    if not keys:
        return picked.withColumn(key, F.lit(None).cast("bigint"))
    cuts = [(F.struct(*map(F.lit, k)) if isinstance(k, tuple) else F.lit(k)).cast(kind) for k in keys]
    place = range_of(F.col(key), cuts)
    sizes = {r.place: r["count"] for r in rows.groupBy(place.alias("place")).count().collect()}
    ranks = [1 + sum(n for p, n in sizes.items() if p <= i) for i in range(len(keys))]
    return picked.withColumn(key, F.element_at(F.array(*map(F.lit, ranks)), place).cast("bigint"))
