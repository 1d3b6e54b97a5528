"""The manifest against a plain hash tree; all rows are made up for the test."""

import hashlib

from pyspark.sql import functions as F

from stockroom.llm import manifest

#: More than two tiers of records in one group, small groups, a lone leaf, a null group and repeated rows.
ROWS = (
    [(n, "en", f"text {n} é") for n in range(4200)]
    + [(n, "de", None if n % 3 else "") for n in range(5000, 5065)]
    + [(9000, "x" * 70, "lone"), (9001, None, "no group"), (9002, None, "no group")]
    + [(None, "fr", "same")] * 200
)


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(level):
    """The root, and each leaf's siblings from the leaf up."""
    proofs, members = [[] for _ in level], [[n] for n in range(len(level))]
    while len(level) > 1:
        above, joined = [], []
        for at in range(0, len(level), 2):
            run = range(at, min(at + 2, len(level)))
            for node in run:
                for leaf in members[node]:
                    proofs[leaf] += [level[other] for other in run if other != node]
            above.append(digest(*[level[node] for node in run]))
            joined.append([leaf for node in run for leaf in members[node]])
        level, members = above, joined
    return level[0], proofs


def test_every_row_is_proved_and_alterations_are_found(spark):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, lang string, text string").repartition(5)
    columns = [F.col(c) for c in docs.columns]
    leaves = docs.select("doc_id", "lang", manifest.row_digest(*columns).alias("leaf"), F.lit(1).alias("tree"))
    leaves = leaves.withColumnRenamed("tree", "extra")
    steps = F.col("steps")
    proved = manifest.prove_rows(leaves, "lang", "doc_id", "leaf").select(
        "*",
        manifest.siblings(steps).alias("siblings"),
        manifest.fold(F.col("leaf"), steps).alias("folded"),
        manifest.fold(F.sha2("leaf", 256), steps).alias("altered"),
    )
    got = sorted((r.leaf, r.subroot, r.root, *r.siblings) for r in proved.collect())
    assert all(r.folded == r.root != r.altered for r in proved.collect())

    groups = {}
    for row in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(row[1], []).append(leaf_of(row))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree(groups[g]) for g in order]
    root, tops = tree([t[0] for t in trees])
    want = [
        (leaf, subroot, root, *proof, *top)
        for g, (subroot, proofs), top in zip(order, trees, tops)
        for leaf, proof in zip(groups[g], proofs)
    ]
    assert got == sorted(want)


def test_one_row_and_none(spark):
    leaves = spark.createDataFrame([(1, "en", "a" * 64)], "doc_id bigint, lang string, leaf string")
    only = manifest.prove_rows(leaves, "lang", "doc_id", "leaf").first()
    assert (only.subroot, only.root, only.steps) == ("a" * 64, "a" * 64, [])
    assert manifest.prove_rows(leaves.limit(0), "lang", "doc_id", "leaf").count() == 0
