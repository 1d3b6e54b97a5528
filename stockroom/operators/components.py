"""Connected components of rows linked by edges or by shared key values.

Each round hangs every node's larger neighbours on its least neighbour, then
every node's smaller neighbours on the least of them.  Both steps keep the
components as they are and shorten every path, so the rounds grow with the
logarithm of the longest chain of links.  The least neighbour is a partial
aggregation, and the join that follows it has one row per node on one side,
so a node with very many links is split by adaptive execution.  Each round's
edges are checkpointed to the shared folder: plans stay short and a lost
executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import checkpoint_root


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (
        both.filter("b > a")
        .join(least, "a")
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(id, component)`` for every node of an edge that is not its component's least node.

    ``component`` is the least id reachable from ``id``.  Edges with a null
    end, and edges from a node to itself, link nothing; nodes that are left
    out are their own component.
    """
    checkpoint_root(edges.sparkSession)
    a, b = F.col(left), F.col(right)
    edges = (
        edges.filter(a != b)
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct()
        .checkpoint()
    )
    before = _signature(edges)
    while before[0]:
        edges = _hang_smaller(_hang_larger(edges)).checkpoint()
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def shared_value_components(rows: DataFrame, id_col: str, link_cols: list[str]) -> DataFrame:
    """``(id_col, component)``: the least id reachable from each row, itself included.

    Rows are linked when they share a value of any link column; null links
    nothing.  Every row is linked to the least id that has its value, so a
    value adds one edge per row, not one per pair.
    """
    edges = None
    for c in link_cols:
        keyed = rows.filter(F.col(c).isNotNull()).select(F.col(id_col).alias("id"), c)
        least = keyed.groupBy(c).agg(F.min("id").alias("least"))
        links = keyed.join(least, c).select("id", "least")
        edges = links if edges is None else edges.unionByName(links)
    found = connected_components(edges, "id", "least").withColumnRenamed("id", id_col)
    return rows.select(id_col).join(found, id_col, "left").select(
        id_col, F.coalesce("component", id_col).alias("component")
    )


def title_author_components(books: DataFrame) -> DataFrame:
    """``id, component, size`` for books linked by equal title or equal non-null author."""
    comp = shared_value_components(books, "id", ["title", "author"])
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("id", "component", "size")
