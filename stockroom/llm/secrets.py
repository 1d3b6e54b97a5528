"""Secret scans: find credentials in texts and link their parts.

Strong patterns stand alone: an assigned password or token, an access
identifier, a long hexadecimal string.  Weak candidates, long mixed strings
that may be secret keys and service endpoints, are common in harmless text.
They are reported only when a complementary part lies within ``scope`` code
points: a key near an access identifier, an endpoint near both an access
identifier and a secret.  The parts are linked by an interval join in which a
document is cut into cells of ``scope`` code points, so a document full of
candidates never compares all of them with each other.

Null and empty texts have no spans.  Spans count code points and their end is
exclusive.  ``doc_id`` must be unique and not null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import checkpoint_root

#: kind: pattern, group whose length counts, least length.  In report order.
STRONG = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
WEAK = {
    "key": (r"[A-Za-z0-9/+]+={0,2}", 0, 40),
    "endpoint": (r"https?://[^\x20\x09-\x0D\"'<>]+", 0, 10),
}
#: Texts without a match of these have no span of the kind; cheaper than finding every match.
HINTS = {
    "assign": r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]",
    "access": r"AKIA[A-Z0-9]{12}",
    "hex": r"[0-9a-f]{32}",
}
SCOPE = 400


def _matches(text: Column, kind: str, pattern: str, group: int) -> Column:
    """Every match with the gap before it; the running sum of both gives its place."""
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g))
    whole = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.length(m))
    part = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda m: F.length(m)
    )
    return F.transform(
        F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), part.alias("part")),
        lambda m, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("no"),
            m["gap"].alias("gap"),
            m["whole"].alias("whole"),
            m["part"].alias("part"),
        ),
    )


def _spans(docs: DataFrame, patterns: dict[str, tuple[str, int, int]]) -> DataFrame:
    """``doc_id, kind, start, end`` of every match that is long enough."""
    none = F.array().cast("array<struct<kind:string,no:int,gap:int,whole:int,part:int>>")
    found = [
        F.when(F.col("text").rlike(HINTS[kind]), _matches(F.col("text"), kind, pattern, group)).otherwise(none)
        if kind in HINTS
        else _matches(F.col("text"), kind, pattern, group)
        for kind, (pattern, group, _) in patterns.items()
    ]
    least = F.create_map(*[F.lit(x) for kind, (_, _, n) in patterns.items() for x in (kind, n)])
    before = Window.partitionBy("doc_id", "kind").orderBy("no")
    return (
        docs.select("doc_id", F.explode(F.flatten(F.array(*found))).alias("m"))
        .select("doc_id", "m.*")
        .withColumn("end", F.sum(F.col("gap") + F.coalesce("whole", F.lit(0))).over(before).cast("int"))
        .filter(F.col("part") >= least[F.col("kind")])
        .select("doc_id", "kind", (F.col("end") - F.col("whole")).alias("start"), "end")
    )


def _starting_near(parts: DataFrame, others: DataFrame, scope: int, distance: int) -> DataFrame:
    """The ``parts`` that start within ``distance`` code points of one of ``others``, at 0 inside it."""
    first, last = F.col("start") - distance, F.col("end") + distance
    reach = others.select(
        F.col("doc_id").alias("o_doc"),
        F.explode(F.sequence(F.floor(first / scope), F.floor(last / scope))).alias("o_cell"),
        first.alias("o_first"),
        last.alias("o_last"),
    )
    return parts.join(
        reach,
        (F.col("doc_id") == F.col("o_doc"))
        & (F.floor(F.col("start") / scope) == F.col("o_cell"))
        & (F.col("start") >= F.col("o_first"))
        & (F.col("start") < F.col("o_last")),
        "left_semi",
    )


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``doc_id, kind, start, end`` of every secret, weak candidates only where linked."""
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", "text").filter("text is not null")
    strong = _spans(texts, STRONG).checkpoint()
    access = strong.filter("kind = 'access'")
    # Weak candidates need an access identifier, so only texts that have one are searched.
    weak = _spans(texts.filter(F.col("text").rlike(HINTS["access"])), WEAK)
    weak = _starting_near(weak, access, scope, scope).checkpoint()
    others = strong.filter("kind != 'access'")
    keys = weak.filter("kind = 'key'")
    inside = _starting_near(keys, strong, scope, 0).select("doc_id", "start")
    keys = keys.join(inside, ["doc_id", "start"], "left_anti").select("doc_id", "kind", "start", "end")
    endpoints = _starting_near(weak.filter("kind = 'endpoint'"), others.unionByName(keys), scope, scope)
    return strong.unionByName(keys).unionByName(endpoints)


def secret_report(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Secrets per document: one row for every document, with or without secrets.

    ``spans`` lists all spans as ``kind:start:end`` by start, then kind in the
    order assign, access, hex, key, endpoint; ``base_sha256`` digests those of
    the strong kinds.
    """
    kinds = [*STRONG, *WEAK]
    rank = F.array_position(F.array(*[F.lit(k) for k in kinds]), F.col("kind"))
    listed = F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end")))

    def as_text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    per_doc = (
        find_secrets(docs, scope)
        .groupBy(F.col("doc_id").alias("s_doc"))
        .agg(listed.alias("found"), *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in STRONG])
    )
    spans = F.coalesce("found", F.array().cast("array<struct<start:int,rank:bigint,kind:string,end:int>>"))
    return docs.select("doc_id").join(per_doc, F.col("doc_id") == F.col("s_doc"), "left").select(
        "doc_id",
        *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in STRONG],
        F.sha2(as_text(F.filter(spans, lambda s: s["rank"] <= len(STRONG))), 256).alias("base_sha256"),
        as_text(spans).alias("spans"),
    )


def redact_secrets(docs: DataFrame, mask: str = "[secret]", scope: int = SCOPE) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping spans by one."""
    order = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        find_secrets(docs, scope)
        .withColumn("reached", F.coalesce(F.max("end").over(order), F.lit(0)))
        .filter("end > reached")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end", "reached"))).alias("cuts"))
        .alias("secrets")
    )
    text, cuts = F.col("docs.text"), F.col("secrets.cuts")

    def before(c: Column) -> Column:
        kept = F.substring(text, c["reached"] + 1, F.greatest(c["start"] - c["reached"], F.lit(0)))
        return F.concat(kept, F.when(c["start"] >= c["reached"], F.lit(mask)).otherwise(F.lit("")))

    tail = F.substring(text, F.element_at(cuts, -1)["end"] + 1, F.length(text))
    clean = F.when(cuts.isNull(), text).otherwise(F.concat(F.array_join(F.transform(cuts, before), ""), tail))
    others = [F.col(f"docs.`{c}`") for c in docs.columns if c != "text"]
    return docs.alias("docs").join(pieces, F.col("docs.doc_id") == F.col("secrets.doc_id"), "left").select(
        *others, clean.alias("text")
    )
