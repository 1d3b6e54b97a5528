"""Running values along the log order, without a single-partition window.

A running value over the whole log (the latest timestamp so far, a price
after each step) would need one window over all rows, or one window per
product name, which sends a hot name's entries through one task.  Instead
the log is cut into ``seq`` ranges (quantile cut points, as for load ids):

1. within each range (and name) a window computes the running value;
2. each range's total is one row per range (and name), and the carry into
   a range is a running value over those few rows;
3. every entry combines its range's carry with its in-range value.

Step 2 works on at most one row per range and name, so its windows hold a
bounded number of rows whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.scalars import clamp_min_zero, strip_ws, text_flag, to_long
from stockroom.operators import replay as rp
from stockroom.operators.ids import quantile_splits, range_of
from stockroom.session import materialize

_UNBOUNDED = Window.unboundedPreceding


def _with_seq_ranges(df: DataFrame, ranges: int | None = None) -> tuple[DataFrame, bool]:
    """Add ``_range``; True with it when the whole log is one range.

    The log is cut at quantiles of ``seq``.
    """
    n = ranges or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keyed = df.withColumn("_seq_d", F.col("seq").cast("double"))
    splits = quantile_splits(keyed, "_seq_d", n)
    return keyed.withColumn("_range", range_of(F.col("_seq_d"), splits)).drop("_seq_d"), not splits


def running_max_before(df: DataFrame, value: str, out: str, ranges: int | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows with smaller ``seq`` (null if none).

    ``seq`` must be unique.  Rows whose ``value`` is null count as nothing.
    """
    ranged, single = _with_seq_ranges(df, ranges)
    inside = F.max(value).over(
        Window.partitionBy("_range").orderBy("seq").rowsBetween(_UNBOUNDED, -1)
    )
    if single:
        return ranged.withColumn(out, inside).drop("_range")
    totals = ranged.groupBy("_range").agg(F.max(value).alias("_range_max"))
    carry = totals.select(
        "_range",
        F.max("_range_max")
        .over(Window.orderBy("_range").rowsBetween(_UNBOUNDED, -1))
        .alias("_carry"),
    )
    return (
        ranged.withColumn("_inside", inside)
        .join(F.broadcast(carry), "_range")
        .withColumn(out, F.greatest(F.col("_carry"), F.col("_inside")))
        .drop("_range", "_carry", "_inside")
    )


def late_entries(entries: DataFrame, late_after_seconds: int, ranges: int | None = None) -> DataFrame:
    """Entries logged more than the limit before the latest earlier entry.

    Entries with a null ``changed_at`` are neither listed nor counted.
    ``lateness`` is the gap in whole seconds, truncated.
    """
    timed = entries.filter(F.col("changed_at").isNotNull()).select(
        "seq", "name", "method", "changed_at"
    )
    with_max = running_max_before(timed, "changed_at", "max_before", ranges)
    gap = F.unix_micros(F.col("max_before")) - F.unix_micros(F.col("changed_at"))
    return with_max.filter(gap > F.lit(late_after_seconds * 1_000_000)).select(
        "seq",
        "name",
        "method",
        "changed_at",
        "max_before",
        (gap / F.lit(1_000_000)).cast("bigint").alias("lateness"),
    )


def _compose_prefix(has_abs: Column, base: Column, zero: Column, factor: Column,
                    c_has_abs: Column, c_base: Column, c_zero: Column, c_factor: Column):
    """Carry (``c_*``) followed by a later prefix: the prefix of both."""
    return (
        has_abs | c_has_abs,
        F.when(has_abs, base).otherwise(c_base),
        F.when(has_abs, zero).otherwise(zero | c_zero),
        F.when(has_abs, factor).otherwise(factor * c_factor),
    )


def price_prefixes(applied: DataFrame, ranges: int | None = None) -> DataFrame:
    """For every applied price entry, the net price step of its name up to it.

    Output ``name, seq, method, has_abs, base, zero, factor``: the price after
    the entry is ``final_price(base if has_abs else loaded price, zero, factor)``.
    """
    return _prefixes(applied.filter(F.col("method").isin(*rp.PRICE_METHODS)), ranges).drop("_range", "param")


def _prefixes(entries: DataFrame, ranges: int | None = None) -> DataFrame:
    """The price prefixes after every entry, of whatever method, with its param and ``_range``.

    The running values within ranges are checkpointed: the carries are made
    from them, and both are joined.
    """
    ranged, _ = _with_seq_ranges(entries.select("name", "seq", "method", "param"), ranges)
    is_abs = F.col("method") == rp.PRICE_ABS
    f = F.when(F.col("method") == rp.PRICE_PERCENT, F.lit(1.0) + rp.param_number() / F.lit(100.0))
    w_in = Window.partitionBy("name", "_range").orderBy("seq").rowsBetween(_UNBOUNDED, 0)
    seg = ranged.withColumn("_seg", F.sum(is_abs.cast("int")).over(w_in)).withColumn(
        "_f", f
    ).withColumn("_abs_value", F.when(is_abs, clamp_min_zero(rp.param_number())))
    w_seg = Window.partitionBy("name", "_range", "_seg").orderBy("seq").rowsBetween(_UNBOUNDED, 0)
    in_range = seg.select(
        "name",
        "seq",
        "method",
        "param",
        "_range",
        (F.col("_seg") > 0).alias("in_has_abs"),
        F.first("_abs_value", ignorenulls=True).over(w_seg).alias("in_base"),
        F.coalesce(F.bool_or(F.col("_f") <= F.lit(0.0)).over(w_seg), F.lit(False)).alias("in_zero"),
        F.coalesce(
            F.product(F.when(F.col("_f") > F.lit(0.0), F.col("_f"))).over(w_seg), F.lit(1.0)
        ).alias("in_factor"),
    )
    inside = materialize(in_range)
    # one row per (name, range): the prefix through the range's last entry
    chunk = inside.groupBy("name", "_range").agg(
        F.max_by(F.struct("in_has_abs", "in_base", "in_zero", "in_factor"), F.col("seq")).alias("_t")
    ).select("name", "_range", "_t.*")
    w_name = Window.partitionBy("name").orderBy("_range")
    cseg = chunk.withColumn(
        "_cseg", F.sum(F.col("in_has_abs").cast("int")).over(w_name.rowsBetween(_UNBOUNDED, 0))
    )
    w_cseg = Window.partitionBy("name", "_cseg").orderBy("_range").rowsBetween(_UNBOUNDED, 0)
    thru = cseg.select(
        "name",
        "_range",
        (F.col("_cseg") > 0).alias("t_has_abs"),
        F.first(F.when(F.col("in_has_abs"), F.col("in_base")), ignorenulls=True).over(w_cseg).alias("t_base"),
        F.bool_or(F.col("in_zero")).over(w_cseg).alias("t_zero"),
        F.product(F.col("in_factor")).over(w_cseg).alias("t_factor"),
    )
    carry = thru.select(
        "name",
        "_range",
        F.coalesce(F.lag("t_has_abs").over(w_name), F.lit(False)).alias("c_has_abs"),
        F.lag("t_base").over(w_name).alias("c_base"),
        F.coalesce(F.lag("t_zero").over(w_name), F.lit(False)).alias("c_zero"),
        F.coalesce(F.lag("t_factor").over(w_name), F.lit(1.0)).alias("c_factor"),
    )
    j = inside.join(carry, ["name", "_range"])
    has_abs, base, zero, factor = _compose_prefix(
        F.col("in_has_abs"), F.col("in_base"), F.col("in_zero"), F.col("in_factor"),
        F.col("c_has_abs"), F.col("c_base"), F.col("c_zero"), F.col("c_factor"),
    )
    return j.select(
        "name",
        "seq",
        "method",
        "param",
        "_range",
        has_abs.alias("has_abs"),
        base.alias("base"),
        zero.alias("zero"),
        factor.alias("factor"),
    )


def price_trail(products: DataFrame, applied: DataFrame, ranges: int | None = None) -> DataFrame:
    """``id, seq, method, price_after`` for every product and applied price entry of its name."""
    prefixes = price_prefixes(applied, ranges)
    j = products.select("id", "name", F.col("price").alias("_loaded")).join(prefixes, "name")
    start = F.when(F.col("has_abs"), F.col("base")).otherwise(F.col("_loaded"))
    return j.select(
        "id",
        "seq",
        "method",
        rp.final_price(start, F.col("zero"), F.col("factor")).alias("price_after"),
    )


def product_history(products: DataFrame, applied: DataFrame, ranges: int | None = None) -> DataFrame:
    """Every version of every product, with the log positions between which it held.

    ``id, version, name, price, quantity, isAvailable, valid_from, valid_to``.
    Version 0 is the loaded product.  Running values are computed per name and
    ``seq`` range and carried from range to range, as for prices.  The applied
    entries are checkpointed, since every step reads them.
    """
    applied = materialize(applied.select("name", "seq", "method", "param"))
    m = F.col("method")
    amount = to_long(strip_ws(F.col("param")))
    moved = F.when(m == rp.QUANTITY_ADD, amount).when(m == rp.QUANTITY_SUB, -amount).otherwise(F.lit(0))
    flag = F.when(m == rp.AVAILABLE, text_flag("param"))
    ordered = Window.partitionBy("name", "_range").orderBy("seq")
    so_far = ordered.rowsBetween(_UNBOUNDED, 0)
    inside = _prefixes(applied, ranges).select(
        "*",
        F.count_if(m != rp.REMOVE).over(so_far).alias("_versions"),
        F.sum(moved).over(so_far).alias("_moved"),
        F.last(flag, ignorenulls=True).over(so_far).alias("_flag"),
        F.lead("seq").over(ordered).alias("_next"),
    )
    totals = inside.groupBy("name", "_range").agg(
        F.min("seq").alias("_first"),
        F.max_by(F.struct("_versions", "_moved", "_flag"), F.col("seq")).alias("_t"),
    )
    by_range = Window.partitionBy("name").orderBy("_range")
    earlier = by_range.rowsBetween(_UNBOUNDED, -1)
    carry = totals.select(
        "name",
        "_range",
        F.coalesce(F.sum("_t._versions").over(earlier), F.lit(0)).alias("_c_versions"),
        F.coalesce(F.sum("_t._moved").over(earlier), F.lit(0)).alias("_c_moved"),
        F.last("_t._flag", ignorenulls=True).over(earlier).alias("_c_flag"),
        F.lead("_first").over(by_range).alias("_c_next"),
    )
    changed = inside.filter(m != rp.REMOVE).join(carry, ["name", "_range"]).select(
        "name",
        (F.col("_versions") + F.col("_c_versions")).alias("version"),
        (F.col("_moved") + F.col("_c_moved")).alias("_moved"),
        F.coalesce("_flag", "_c_flag").alias("_flag"),
        "has_abs",
        "base",
        "zero",
        "factor",
        F.col("seq").alias("valid_from"),
        F.coalesce("_next", "_c_next").alias("valid_to"),
    )
    loaded = products.select("id", "name", "price", "quantity", "isAvailable")
    start = F.when(F.col("has_abs"), F.col("base")).otherwise(F.col("price"))
    later = loaded.join(changed, "name").select(
        "id",
        "version",
        "name",
        rp.final_price(start, F.col("zero"), F.col("factor")).alias("price"),
        (F.col("quantity") + F.col("_moved")).cast("bigint").alias("quantity"),
        F.coalesce("_flag", "isAvailable").alias("isAvailable"),
        "valid_from",
        "valid_to",
    )
    first_change = applied.groupBy("name").agg(F.min("seq").alias("valid_to"))
    first = loaded.join(first_change, "name", "left").select(
        "id",
        F.lit(0).cast("bigint").alias("version"),
        "name",
        "price",
        "quantity",
        "isAvailable",
        F.lit(None).cast("bigint").alias("valid_from"),
        "valid_to",
    )
    return first.unionByName(later)


#: Rows of one key are put in order within spans of 2 ** SPAN_BITS places, so no task gets a hot key whole.
SPAN_BITS = 15


def _spans(rows: DataFrame, order: str) -> DataFrame:
    return rows.withColumn("_span", F.shiftright(order, SPAN_BITS))


def with_previous(rows: DataFrame, key: str, order: str, value: str, first: Column, out: str = "previous") -> DataFrame:
    """Add ``out``: ``value`` of the row before, by the whole number ``order``, of the same ``key``.

    The key's first row gets ``first``.  Each span hands its last value to the next.
    """
    held = F.struct(F.col(value).alias("v"))
    rows = _spans(rows, order)
    ends = rows.groupBy(key, "_span").agg(F.max_by(held, F.col(order)).alias("_end"))
    before = F.lag("_end").over(Window.partitionBy(key).orderBy("_span"))
    inside = F.lag(held).over(Window.partitionBy(key, "_span").orderBy(order))
    joined = rows.withColumn("_inside", inside).join(ends.select(key, "_span", before.alias("_before")), [key, "_span"])
    found = F.coalesce("_inside", "_before", F.struct(first.alias("v")))
    return joined.withColumn(out, found["v"]).drop("_span", "_inside", "_before")


def with_latest(rows: DataFrame, key: str, order: str, value: Column, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` so far, by the whole number ``order``, of the same ``key``."""
    rows = _spans(rows.withColumn("_value", value), order)
    tops = rows.groupBy(key, "_span").agg(F.max("_value").alias("_top"))
    before = F.max("_top").over(Window.partitionBy(key).orderBy("_span").rowsBetween(_UNBOUNDED, -1))
    inside = F.max("_value").over(Window.partitionBy(key, "_span").orderBy(order).rowsBetween(_UNBOUNDED, 0))
    joined = rows.withColumn("_inside", inside).join(tops.select(key, "_span", before.alias("_before")), [key, "_span"])
    return joined.withColumn(out, F.greatest("_inside", "_before")).drop("_span", "_value", "_inside", "_before")
