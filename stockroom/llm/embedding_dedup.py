"""Embedding near-dedup: Euclidean p-stable hashing with exact cosine checks.

Vectors are scaled to length one, where a cosine is a distance.  Each of
``tables`` hash tables projects a vector on ``hashes`` random directions with
normally distributed (2-stable) components and cuts every projection into
steps of ``width``; the step numbers name the bucket.  Vectors that meet in a
bucket are compared by exact cosine in double precision.

With the defaults a pair at cosine 0.9 meets with probability 0.97 and one at
0.95 with 0.999.  Larger tables need more ``hashes`` to keep buckets small, and
more ``tables`` with them.  Links are then counted anew within each connected
group by exact cosines, so a pair that hashing missed there still counts.

Vectors that are null, empty, zero, or hold a null, NaN or infinite component
link with nothing and form their own group.  Vectors of different lengths
never link.  ``vec_id`` must be unique and not null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.buckets import bucket_sizes, connect, units
from stockroom.operators.components import connected_components
from stockroom.session import checkpoint_root

MIN_COSINE = 0.9
TABLES = 24
HASHES = 10
WIDTH = 2.0
SEED = 20_240_601


def usable(vector: Column) -> Column:
    """True for vectors that have a direction."""
    largest = float(np.finfo(np.float64).max)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= largest))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit_rows(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _buckets(tables: int, hashes: int, width: float):
    def of_vectors(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            out = pd.Series([None] * len(part), dtype=object)
            for size, rows in part.groupby(part.map(len).to_numpy()):
                rng = np.random.default_rng([SEED, size])
                lines = rng.standard_normal((size, tables * hashes))
                shift = rng.uniform(0, width, tables * hashes)
                mix = rng.integers(1, 1 << 62, (tables, hashes)) * 2 + 1
                steps = np.floor((_unit_rows(rows) @ lines + shift) / width).astype(np.int64)
                steps = steps.reshape(len(rows), tables, hashes)
                names = (steps * mix).sum(axis=2) + np.arange(tables) * mix[0, 0] + size
                for at, name in zip(part.index.get_indexer(rows.index), names):
                    out.iat[at] = name
            yield out

    return F.pandas_udf(of_vectors, "array<bigint>")


def _compare(min_cosine: float, count: bool):
    """Links within the units of a cell: counted per vector, or as a forest."""

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, rows in cell.groupby("unit", sort=False):
            rows = rows[rows["embedding"].map(len) == len(rows["embedding"].iat[0])].sort_values("vec_id")
            x, ids = _unit_rows(rows["embedding"]), rows["vec_id"].to_numpy()
            side = rows["side"].fillna(-1).to_numpy()
            near = x @ x.T >= min_cosine
            near &= (side[:, None] == -1) | (side[:, None] != side)
            np.fill_diagonal(near, False)
            if count:
                links = near.sum(axis=1)
                out.append(pd.DataFrame({"a": ids, "b": links})[links > 0])
            elif near.any():
                label = connect(np.arange(len(ids)), *np.nonzero(near))
                moved = label != np.arange(len(ids))
                out.append(pd.DataFrame({"a": ids[moved], "b": ids[label[moved]]}))
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    return compare


def near_duplicates(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    tables: int = TABLES,
    hashes: int = HASHES,
    width: float = WIDTH,
    cell_rows: int = 5_000,
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    ``n_links`` counts the other vectors at ``min_cosine`` or more,
    ``component_id`` is the least ``vec_id`` reachable through links and
    ``kept`` marks that vector.
    """
    checkpoint_root(vectors.sparkSession)
    good = vectors.select("vec_id", "embedding").filter(usable(F.col("embedding")))
    n = vectors.count()
    hashed = good.withColumn("bucket", F.explode(_buckets(tables, hashes, width)("embedding")))
    links = (
        units(hashed, bucket_sizes(hashed, "bucket"), "bucket", "vec_id", max(1, n * tables // cell_rows))
        .groupBy("cell")
        .applyInPandas(_compare(min_cosine, count=False), "a bigint, b bigint")
    )
    groups = connected_components(links, "a", "b").checkpoint()
    members = groups.unionByName(
        groups.select(F.col("component").alias("id"), "component").distinct()
    )
    grouped = good.join(members, F.col("vec_id") == F.col("id"))
    sizes = bucket_sizes(members, "component")
    counts = (
        units(grouped, sizes, "component", "vec_id", max(1, n // cell_rows))
        .groupBy("cell")
        .applyInPandas(_compare(min_cosine, count=True), "a bigint, b bigint")
        .groupBy(F.col("a").alias("l_id"))
        .agg(F.sum("b").alias("links"))
    )
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select("vec_id")
        .join(groups, F.col("vec_id") == F.col("id"), "left")
        .join(counts, F.col("vec_id") == F.col("l_id"), "left")
        .select(
            "vec_id",
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            (F.col("vec_id") == component).alias("kept"),
        )
    )
