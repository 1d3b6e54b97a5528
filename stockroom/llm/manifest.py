"""Merkle manifest of a table: one digest for all rows, and a proof for each.

Rows are leaves of one binary hash tree per group (such as a language), in a
stated order; the groups' roots are the leaves of a last tree.  Two neighbours
are hashed to their parent, and an odd last one is hashed alone, until a single
node is left.  The trees are stored as records from a digest to what lies below
it, ``LEVELS`` levels to a record: a row of the store is found by its content
alone, and equal subtrees are stored once.

A proof comes from a descent: requests start at the root and take their place's
binary digits, ``LEVELS`` at a time, collecting the children that they do not
select; reversed, these are the siblings from the leaf up.  Requests with the
same first digits descend as one, so no record is asked for by more than
``2 ** LEVELS`` of them, and a group with most rows is spread like any other.
Only digests are shuffled; texts are hashed where they are read.

Rows with a null key come first, and equal keys are ordered by digest.  Repeated
rows are separate leaves.  An empty table has no root and no proofs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.text import let
from stockroom.session import materialize, new_work_dir

LEVELS = 6
_STEP = "array<struct<sibling:string,left:boolean>>"


def joined_digest(*parts: Column) -> Column:
    """SHA-256 of the joined texts, in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value's size in bytes, a colon and its text; a dash for null."""
    texts = [v.cast("string") for v in values]
    sized = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return joined_digest(*[F.coalesce(s, F.lit("-")) for s in sized])


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, a number that ascends in ``order``, nulls first, and ``part``, its upper bits.

    Rows are dealt out by ranges of the order and numbered where they are sorted.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in order]
    ranged = rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    return materialize(ranged.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)))


def place_leaves(leaves: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """``group, key, leaf`` and the other columns, with ``tree, place, height``.

    ``tree`` counts the groups in order, ``place`` the rows of a group before
    this one, and ``height`` is that of the group's tree.  Facts about a group
    reach its rows once per range of rows, so a group may hold most of them.
    """
    rows = _numbered(leaves, [group, key, leaf])
    runs = rows.groupBy(F.col("part").alias("r_part"), F.col(group).alias("r_group")).agg(
        F.min("at").alias("first"), F.count("*").alias("n")
    )
    whole = Window.partitionBy("r_group")
    earlier = whole.orderBy("r_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    runs = materialize(runs.withColumn("height", _height(F.sum("n").over(whole))))
    groups = _numbered(runs.filter("before = 0").select(F.col("r_group").alias("g_group")), ["g_group"])
    ahead, total = {}, 0
    for r in groups.groupBy("part").agg(F.min("at").alias("first"), F.count("*").alias("n")).orderBy("part").collect():
        ahead[r["part"]], total = total - r["first"], total + r["n"]  # one number per range
    shift = F.create_map(*[F.lit(x) for item in ahead.items() for x in item]) if ahead else F.lit(None)
    groups = groups.select("g_group", (F.col("at") + (shift[F.col("part")] if ahead else 0)).alias("tree"))
    facts = materialize(runs.join(groups, F.col("r_group").eqNullSafe(F.col("g_group"))).drop("g_group", "n"))
    same = (F.col("part") == F.col("r_part")) & F.col(group).eqNullSafe(F.col("r_group"))
    place = (F.col("at") - F.col("first") + F.col("before")).alias("place")
    return materialize(rows.join(facts, same).select(*leaves.columns, "tree", place, "height"))


def _height(leaves: Column) -> Column:
    return F.when(leaves > 1, F.length(F.bin(leaves - 1))).otherwise(0)


def _levels(nodes: Column, height: Column) -> Column:
    """The nodes and the levels above them, up to ``height``."""

    def parents(level: Column) -> Column:
        pairs = F.sequence(F.lit(0), F.size(level) - 1, F.lit(2))
        return F.transform(pairs, lambda i: joined_digest(F.get(level, i), F.coalesce(F.get(level, i + 1), F.lit(""))))

    def grown(levels: Column, _: Column) -> Column:
        return F.concat(levels, F.array(let(F.element_at(levels, -1), parents)))

    return F.aggregate(F.sequence(F.lit(1), height), F.array(nodes), grown)


def store_trees(leaves: DataFrame, path: str) -> tuple[DataFrame, list[DataFrame]]:
    """Build the trees of ``leaves`` (``tree, place, height, digest``) and store their records below ``path``.

    Returns the roots (``tree, height, digest``) and the records (``digest,
    levels``), lowest tier first.
    """
    spark = leaves.sparkSession
    highest = leaves.agg(F.max("height")).first()[0] or 0
    nodes, roots, stored = leaves.select("tree", "place", "height", "digest"), [], []
    for tier in range(-(-highest // LEVELS)):
        done = tier * LEVELS
        roots.append(nodes.filter(F.col("height") <= done))
        pages = (
            nodes.filter(F.col("height") > done)
            .groupBy("tree", "height", F.shiftright("place", LEVELS).alias("page"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"].alias("nodes"))
        )
        levels = _levels(F.col("nodes"), F.least(F.col("height") - done, F.lit(LEVELS)))
        pages.select("tree", F.col("page").alias("place"), "height", levels.alias("levels")).withColumn(
            "digest", F.element_at("levels", -1)[0]
        ).write.parquet(f"{path}/tier-{tier}")
        written = spark.read.parquet(f"{path}/tier-{tier}")
        nodes = written.drop("levels")
        stored.append(written.select("digest", "levels").dropDuplicates(["digest"]))
    roots.append(nodes)
    return materialize(reduce(DataFrame.unionByName, roots).drop("place")), stored


def _unselected(levels: Column, digit: Column) -> Column:
    """The steps from a record's top to its child ``digit``: at each level the child not taken."""

    def step(below: Column) -> Column:
        place = F.call_function("shiftright", digit, below)
        sibling = F.get(F.get(levels, below), place.bitwiseXOR(F.lit(1)))
        return F.struct(sibling.alias("sibling"), (place % 2 == 1).alias("left"))

    return F.transform(F.sequence(F.size(levels) - 2, F.lit(0), F.lit(-1)), step)


def descend(requests: DataFrame, starts: DataFrame, stored: list[DataFrame]) -> DataFrame:
    """``requests`` (``tree, place, height``) with their tree's ``subroot`` and the ``steps`` to their leaf.

    ``starts`` holds each tree's ``tree, height, digest`` and the ``steps`` that
    lead to it.
    """
    starts = starts.withColumn("subroot", F.col("digest"))
    lone = starts.filter("height = 0").select("tree", "subroot", "steps")
    found = [requests.filter("height = 0").join(lone, "tree")]
    reached = None
    for tier in range(len(stored) - 1, -1, -1):
        here = starts.filter(F.ceil(F.col("height") / LEVELS) == tier + 1)
        here = here.select("tree", F.lit(0).cast("bigint").alias("page"), "digest", "subroot", "steps")
        here = here if reached is None else here.unionByName(reached)
        records = here.join(stored[tier], "digest").drop("digest")
        wanted = requests.filter(F.col("height") > tier * LEVELS).withColumn("place", F.shiftright("place", LEVELS * tier))
        wanted = wanted.select("tree", "place").distinct() if tier else requests.filter("height > 0")
        digit = F.col("place").bitwiseAND((1 << LEVELS) - 1).cast("int")
        chosen = wanted.withColumn("page", F.shiftright("place", LEVELS)).join(records, ["tree", "page"])
        chosen = chosen.withColumn("steps", F.concat("steps", _unselected(F.col("levels"), digit)))
        if tier:
            child = F.get(F.get("levels", F.lit(0)), digit)
            reached = materialize(
                chosen.select("tree", F.col("place").alias("page"), child.alias("digest"), "subroot", "steps")
            )
        else:
            found.append(chosen)
    return reduce(DataFrame.unionByName, [f.select(*requests.columns, "subroot", "steps") for f in found])


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its steps lead to, from the leaf up."""

    def parent(node: Column, step: Column) -> Column:
        sibling = F.coalesce(step["sibling"], F.lit(""))
        return F.when(step["left"], joined_digest(sibling, node)).otherwise(joined_digest(node, sibling))

    return F.aggregate(F.reverse(steps), leaf, parent)


def siblings(steps: Column) -> Column:
    """The digests that prove a leaf, from the leaf up."""
    return F.filter(F.transform(F.reverse(steps), lambda s: s["sibling"]), lambda s: s.isNotNull())


def prove_rows(leaves: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``steps``, the proof of every row.

    ``leaf`` names the column of row digests, ``group`` that of the groups, each
    a tree ordered by ``key``.  The groups' roots are ordered by group.  The
    records stay in a fresh folder below the shared one.
    """
    path = new_work_dir(leaves.sparkSession, "manifest")
    placed = place_leaves(leaves, group, key, leaf)
    roots, records = store_trees(placed.withColumn("digest", F.col(leaf)), f"{path}/groups")
    height = max(0, roots.count() - 1).bit_length()
    tops = materialize(
        roots.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.lit(height).alias("height"), "digest")
    )
    top, top_records = store_trees(tops, f"{path}/top")
    led = descend(tops, top.withColumn("steps", F.array().cast(_STEP)), top_records)
    led = led.select(F.col("place").alias("tree"), F.col("subroot").alias("root"), "steps")
    root = led.select("root").first()  # none for an empty table
    proofs = descend(placed, materialize(roots.join(led.drop("root"), "tree")), records)
    return proofs.select(*leaves.columns, "subroot", F.lit(root and root[0]).cast("string").alias("root"), "steps")
