"""Ordered change-log replay as aggregations and joins.

A log entry ``(seq, name, method, param)`` applies, in ascending ``seq``, to
every row whose key equals ``name``.  The methods:

* ``price_abs p``     - price := p, clamped at 0.0
* ``price_percent p`` - price := price * (1 + p/100), clamped at 0.0; null stays null
* ``quantity_add n`` / ``quantity_sub n`` - quantity +/- n truncated toward zero; no floor
* ``available f``     - flag := (f == 'True')
* ``remove``          - delete every row of the name; later entries find none

The first five add one to the row's update counter.  Unknown methods,
unknown names and numeric entries whose param does not read change nothing.

Why no sequential loop is needed: no action changes the key or inserts a
row, and each reads only the column it writes.  So names are independent;
quantity and the counter are order-free sums; availability is the last
write; a removal is final.  Only price depends on order, and it has a closed
form: after the last ``price_abs`` (or from the loaded price) a row is
multiplied by the factors ``f = 1 + p/100`` of the later percent entries.
While the price is positive the clamp never fires unless some ``f <= 0``,
and once the price is 0.0 it stays 0.0.  The final price is therefore
``0.0`` if any such factor is ``<= 0`` and ``start * product(f)`` otherwise.
The net step of a run of price entries combines with that of the next run, so
entries are reduced within spans of the log first and each name's spans after
that: no task gets all entries of a name that carries a third of the log.

The batched and streaming replays apply each slice's summaries to the
state left by the previous slice, with the state's values as the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.scalars import clamp_min_zero, is_number, strip_ws, text_flag, to_double, to_long
from stockroom.session import materialize

PRICE_ABS = "price_abs"
PRICE_PERCENT = "price_percent"
QUANTITY_ADD = "quantity_add"
QUANTITY_SUB = "quantity_sub"
AVAILABLE = "available"
REMOVE = "remove"

#: Methods the replay knows, in the order they are described.
METHODS = (PRICE_ABS, PRICE_PERCENT, QUANTITY_ADD, QUANTITY_SUB, AVAILABLE, REMOVE)
#: Methods whose param must read as a number.
NUMERIC_METHODS = (PRICE_ABS, PRICE_PERCENT, QUANTITY_ADD, QUANTITY_SUB)
PRICE_METHODS = (PRICE_ABS, PRICE_PERCENT)
QUANTITY_METHODS = (QUANTITY_ADD, QUANTITY_SUB)

#: Entry statuses, in the order the rules are tried.
UNKNOWN_METHOD = "unknown_method"
BAD_PARAM = "bad_param"
UNKNOWN_NAME = "unknown_name"
AFTER_REMOVE = "after_remove"
APPLIED = "applied"

SUMMARY_COLUMNS = [
    "name",
    "removed",
    "has_abs",
    "base_price",
    "zero_factor",
    "factor",
    "quantity_delta",
    "has_available",
    "available",
    "applied",
]


def unique_entries(changes: DataFrame) -> DataFrame:
    """One row per ``seq``: repeated deliveries of an entry are copies.

    The map-side part of the de-duplication absorbs a hot group of copies.
    The log is checkpointed once de-duplicated, since the classification reads
    it from several branches.
    """
    return materialize(changes.dropDuplicates(["seq"]))


def param_number(param: str = "param") -> Column:
    return to_double(strip_ws(F.col(param)))


#: Parts that the entries of one name are dealt into, so that no task gets a hot name whole.
NAME_SLICES = 64


def with_name_facts(entries: DataFrame, facts: DataFrame) -> DataFrame:
    """Left join of ``entries`` with ``facts``, one row per name, in slices of each name.

    A name's facts are repeated only for the slices that its entries fall into.
    A later grouping by name starts with partial results of every slice.
    """
    sliced = entries.withColumn("_slice", F.pmod(F.xxhash64("seq"), F.lit(NAME_SLICES)))
    needed = sliced.select("name", "_slice").distinct().join(facts, "name")
    return sliced.join(needed, ["name", "_slice"], "left").drop("_slice")


def classify(entries: DataFrame, known_names: DataFrame) -> DataFrame:
    """Add ``status`` to every unique entry (first rule that holds wins).

    ``known_names`` holds the distinct keys of the loaded rows.  The first
    remove of a known name takes effect; any later entry of that name that
    passes the method and param checks is ``after_remove``.
    """
    names = known_names.select("name").distinct()
    removes = (
        entries.filter(F.col("method") == REMOVE)
        .join(names, "name", "left_semi")
        .groupBy("name")
        .agg(F.min("seq").alias("_first_remove"))
    )
    info = names.withColumn("_known", F.lit(True)).join(removes, "name", "left")
    joined = with_name_facts(entries, info)
    method = F.col("method")
    status = (
        F.when(~method.isin(*METHODS), F.lit(UNKNOWN_METHOD))
        .when(method.isin(*NUMERIC_METHODS) & ~is_number(strip_ws(F.col("param"))), F.lit(BAD_PARAM))
        .when(F.col("_known").isNull(), F.lit(UNKNOWN_NAME))
        .when(F.col("seq") > F.col("_first_remove"), F.lit(AFTER_REMOVE))
        .otherwise(F.lit(APPLIED))
    )
    return joined.withColumn("status", status).drop("_known", "_first_remove")


def price_step() -> Column:
    """An entry's net price step ``absolute, base, zero, factor``; null if it is no price entry.

    The price becomes ``final_price(base, zero, factor)`` if the step is absolute,
    else that of the price before.
    """
    factor = F.lit(1.0) + param_number() / F.lit(100.0)
    return F.when(
        F.col("method") == PRICE_ABS, _step(F.lit(True), clamp_min_zero(param_number()), F.lit(False), F.lit(1.0))
    ).when(
        F.col("method") == PRICE_PERCENT,
        _step(F.lit(False), F.lit(None), factor <= 0, F.when(factor > 0, factor).otherwise(F.lit(1.0))),
    )


def _step(absolute: Column, base: Column, zero: Column, factor: Column) -> Column:
    return F.struct(
        absolute.alias("absolute"), base.cast("double").alias("base"), zero.alias("zero"), factor.alias("factor")
    )


def _net_step(steps: Column) -> Column:
    """The one step that equals the given ones in order; nulls change nothing."""

    def then(before: Column, step: Column) -> Column:
        both = _step(
            before["absolute"], before["base"], before["zero"] | step["zero"], before["factor"] * step["factor"]
        )
        return F.when(step.isNull(), before).when(step["absolute"], step).otherwise(both)

    return F.aggregate(steps, _step(F.lit(False), F.lit(None), F.lit(False), F.lit(1.0)), then)


#: Log entries in one span, on average; a name's entries are reduced span by span.
SPAN_ENTRIES = 1 << 15


def _span(entries: DataFrame) -> Column:
    """The span of an entry: equal stretches of ``seq``, whose values may be far apart."""
    low, high, n = entries.agg(F.min("seq"), F.max("seq"), F.count("*")).first()
    reach = high - low + 1 if n else 1
    width = min(reach, max(1, reach * SPAN_ENTRIES // max(1, n)))
    return F.floor((F.col("seq") - F.lit(low or 0)) / F.lit(width))


def summarize(applied: DataFrame) -> DataFrame:
    """One row per name: the net effect of its applied entries (``SUMMARY_COLUMNS``).

    The log is shuffled once, by name and span of the log; copies of an entry
    count once.  A name then has one row per span, which are combined in order.
    """
    m, qty = F.col("method"), to_long(strip_ws(F.col("param")))
    moved = F.when(m == QUANTITY_ADD, qty).when(m == QUANTITY_SUB, -qty).otherwise(F.lit(0))
    entry = F.struct("seq", price_step().alias("step"), moved.cast("bigint").alias("moved"))
    flag = F.when(m == AVAILABLE, F.struct("seq", text_flag("param").alias("flag")))
    spans = (
        applied.withColumn("span", _span(applied))
        .groupBy("name", "span")
        .agg(
            F.array_sort(F.collect_set(F.when(m != REMOVE, entry))).alias("entries"),
            F.max(flag).alias("last_flag"),
            F.bool_or(m == REMOVE).alias("removed"),
        )
        .select(
            "name",
            "last_flag",
            "removed",
            F.struct("span", _net_step(F.col("entries")["step"]).alias("step")).alias("part"),
            F.aggregate("entries", F.lit(0).cast("bigint"), lambda total, e: total + e["moved"]).alias("moved"),
            F.size("entries").cast("bigint").alias("applied"),
        )
    )
    return (
        spans.groupBy("name")
        .agg(
            F.bool_or("removed").alias("removed"),
            _net_step(F.array_sort(F.collect_list("part"))["step"]).alias("price"),
            F.sum("moved").alias("quantity_delta"),
            F.max("last_flag").alias("last_flag"),
            F.sum("applied").alias("applied"),
        )
        .select(
            "name",
            "removed",
            F.col("price.absolute").alias("has_abs"),
            F.col("price.base").alias("base_price"),
            F.col("price.zero").alias("zero_factor"),
            F.col("price.factor").alias("factor"),
            "quantity_delta",
            F.col("last_flag").isNotNull().alias("has_available"),
            F.col("last_flag.flag").alias("available"),
            "applied",
        )
    )


def final_price(start: Column, zero_factor: Column, factor: Column) -> Column:
    """The closed form of a run of percent steps from ``start``."""
    # A price of zero stays zero, also when the factors multiply to infinity.
    stays_zero = zero_factor | (start <= F.lit(0.0))
    return F.when(start.isNull(), F.lit(None).cast("double")).when(stays_zero, F.lit(0.0)).otherwise(start * factor)


def apply_summary(rows: DataFrame, summary: DataFrame, key: str = "name") -> DataFrame:
    """Apply per-name summaries to rows; removed rows are dropped.

    Keeps the column order of ``rows``, which must hold ``price``,
    ``quantity``, ``isAvailable`` and ``update_counter``.
    """
    cols = rows.columns
    s = summary.select(*[F.col(c).alias(f"_s_{c}") if c != "name" else F.col(c) for c in SUMMARY_COLUMNS])
    if key != "name":
        s = s.withColumnRenamed("name", key)
    joined = rows.join(s, key, "left").filter(~F.coalesce(F.col("_s_removed"), F.lit(False)))
    touched = F.col("_s_applied").isNotNull()
    start = F.when(F.col("_s_has_abs"), F.col("_s_base_price")).otherwise(F.col("price"))
    new = {
        "price": F.when(
            touched, final_price(start, F.col("_s_zero_factor"), F.col("_s_factor"))
        ).otherwise(F.col("price")),
        "quantity": (F.col("quantity") + F.coalesce(F.col("_s_quantity_delta"), F.lit(0))).cast("bigint"),
        "isAvailable": F.when(F.col("_s_has_available"), F.col("_s_available")).otherwise(
            F.col("isAvailable")
        ),
        "update_counter": (
            F.col("update_counter") + F.coalesce(F.col("_s_applied"), F.lit(0))
        ).cast("bigint"),
    }
    return joined.select(*[new[c].alias(c) if c in new else F.col(c) for c in cols])


def readable(entries: DataFrame) -> DataFrame:
    """Entries with a known method and, where it needs one, a numeric param."""
    method = F.col("method")
    return entries.filter(
        method.isin(*METHODS)
        & (~method.isin(*NUMERIC_METHODS) | is_number(strip_ws(F.col("param"))))
    )


def replay(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows after the whole log (copies of an entry count once).

    Only method and param need checking here: an entry of a name no row
    carries matches nothing in the final join, and entries after a name's
    removal belong to a name whose rows are all dropped.  So the result is
    the same as applying only the ``applied`` entries of ``classify``,
    without its two joins.
    """
    return apply_summary(rows, summarize(readable(changes)))
