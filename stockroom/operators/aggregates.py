"""Grouping, ranking and top-k operators shared by the reports.

Every aggregate here is built from Spark's declarative aggregates, so it is
planned as a partial (map-side) and a final hash aggregation: a hot group is
reduced to one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stats(df: DataFrame, value: str, by=None, names=None, with_count: str | None = None) -> DataFrame:
    """Sum, minimum, maximum and mean of ``value``, globally or per ``by``.

    ``names`` maps ``sum/min/max/avg`` to output names.  Nulls are skipped;
    ``with_count`` adds ``count(*)`` under that name.
    """
    names = names or {k: f"{k}_{value}" for k in ("sum", "min", "max", "avg")}
    aggs = [
        F.sum(value).alias(names["sum"]),
        F.min(value).alias(names["min"]),
        F.max(value).alias(names["max"]),
        F.avg(value).alias(names["avg"]),
    ]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias(with_count))
    if by is None:
        return df.agg(*aggs)
    by = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*by).agg(*aggs)


def frequency(df: DataFrame, key: str, count_name: str = "count") -> DataFrame:
    """Rows per value of ``key``, most frequent first, then key descending (nulls last)."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(key).desc_nulls_last())
    )


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a single take-ordered step."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    salt_of: Column,
    rank_col: str = "rank",
    salts: int | None = None,
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, with their rank 1..k.

    Two rounds keep a hot group from landing in one task: rows are first
    ranked within (group, salt) slices and cut to ``k``, then at most
    ``k * salts`` candidates per group are ranked again.  ``order`` must be a
    total order (end it with a unique column) so the cut is exact;
    ``salt_of`` is any well-spread hash of the row, such as of its id.
    """
    spark = df.sparkSession
    salts = salts or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    salted = df.withColumn("_salt", F.pmod(salt_of, F.lit(salts)))
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order))
    ).filter(F.col("_r") <= k)
    second = first.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    ).filter(F.col(rank_col) <= k)
    return second.drop("_salt", "_r")

