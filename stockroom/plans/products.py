"""Products: the snapshot load, the change-log replay and the product reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.scalars import (
    clamp_min_zero,
    is_number,
    strip_ws,
    text_flag,
    to_double,
    to_long,
)
from stockroom.operators import replay as rp
from stockroom.operators.aggregates import top_k
from stockroom.operators.ids import with_dense_id
from stockroom.operators.quarantine import Loaded, optional_number, required_number, split_loaded
from stockroom.schemas import PRODUCT_COLUMNS, PRODUCT_FIELDS
from stockroom.sources.kv_text import parse_kv_records, pick_fields

MOST_UPDATED_K = 10
PRICE_LIMIT = 100.0
TOP_NAMES_K = 10
HEAVY_HITTER_SHARE = 0.01


def parse_product_blocks(blocks: DataFrame) -> DataFrame:
    """One row of raw text fields per product record of the chunks."""
    records = parse_kv_records(blocks.select("block_ref", "file", "body"))
    return pick_fields(records, PRODUCT_FIELDS).select(
        "block_ref", "record_no", "file", *PRODUCT_FIELDS
    )


def load_products(parsed: DataFrame, numbered: bool = True) -> Loaded:
    """Type parsed product records into the snapshot, counters at 0.

    ``id`` is the dense position of loaded records by (block_ref, record_no).
    Reports that return no id pass ``numbered`` as false: ``id`` is then the
    struct of both, which has the same order.
    """
    c = F.col
    checks = [
        optional_number("price", c("price"), is_number("price")),
        required_number("quantity", c("quantity"), is_number("quantity")),
        required_number("views", c("views"), is_number("views")),
    ]
    good, bad = split_loaded(
        parsed, checks, "product_blocks", "block_ref", "record_no", materialize=True
    )
    typed = good.select(
        "block_ref",
        "record_no",
        "file",
        "name",
        clamp_min_zero(to_double("price")).alias("price"),
        to_long("quantity").alias("quantity"),
        "category",
        "fromCity",
        text_flag("isAvailable").alias("isAvailable"),
        to_long("views").alias("views"),
        F.lit(0).cast("bigint").alias("update_counter"),
    )
    if not numbered:
        return Loaded(typed.withColumn("id", F.struct("block_ref", "record_no")), bad)
    return Loaded(with_dense_id(typed, ["block_ref", "record_no"]), bad)


def snapshot(loaded: DataFrame) -> DataFrame:
    return loaded.select(*PRODUCT_COLUMNS)


def validated(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Unique log entries with their replay status."""
    entries = rp.unique_entries(changes.select("seq", "name", "method", "param"))
    return rp.classify(entries, products.select("name"))


def applied_entries(products: DataFrame, changes: DataFrame) -> DataFrame:
    return validated(products, changes).filter(F.col("status") == rp.APPLIED)


def replayed(products: DataFrame, changes: DataFrame) -> DataFrame:
    """The products after the whole log."""
    return rp.replay(products, changes)


def most_updated(products: DataFrame, k: int = MOST_UPDATED_K) -> DataFrame:
    top = top_k(products, [F.col("update_counter").desc(), F.col("id").asc()], k)
    return top.select("name", "update_counter")


def price_by_category(products: DataFrame) -> DataFrame:
    return (
        products.groupBy("category")
        .agg(
            F.sum("price").alias("sum_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.avg("price").alias("avg_price"),
            F.count(F.lit(1)).alias("count"),
        )
        .orderBy(F.col("category").asc_nulls_first())
    )


def quantity_by_category(products: DataFrame) -> DataFrame:
    return (
        products.groupBy("category")
        .agg(
            F.sum("quantity").alias("sum_quantity"),
            F.min("quantity").alias("min_quantity"),
            F.max("quantity").alias("max_quantity"),
            F.avg("quantity").alias("avg_quantity"),
        )
        .orderBy(F.col("category").asc_nulls_first())
    )


def cheap(products: DataFrame, price_limit: float = PRICE_LIMIT) -> DataFrame:
    return (
        products.filter(F.col("price") < F.lit(price_limit))
        .orderBy("id")
        .select("name", "price", "quantity", "category")
    )


def negative_stock(products: DataFrame) -> DataFrame:
    return products.filter(F.col("quantity") < 0).select("id", "name", "quantity", "update_counter")


def stock_by_city(products: DataFrame) -> DataFrame:
    return products.groupBy("fromCity").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("quantity").alias("sum_quantity"),
        F.count_if(F.col("quantity") < 0).alias("negative_stock"),
        F.count_if(F.col("isAvailable")).alias("available"),
    )


def shared_names(products: DataFrame) -> DataFrame:
    return (
        products.groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.count_distinct("category").alias("categories"),
            F.min("id").alias("min_id"),
        )
        .filter(F.col("products") >= 2)
    )


def category_before_after(loaded: DataFrame, after: DataFrame) -> DataFrame:
    before = loaded.groupBy("category").agg(
        F.count(F.lit(1)).alias("count_before"), F.avg("price").alias("avg_price_before")
    )
    later = after.groupBy("category").agg(
        F.count(F.lit(1)).alias("count_after"), F.avg("price").alias("avg_price_after")
    )
    joined = before.join(later, before["category"].eqNullSafe(later["category"]), "left")
    return joined.select(
        before["category"],
        "count_before",
        "avg_price_before",
        F.coalesce(F.col("count_after"), F.lit(0)).cast("bigint").alias("count_after"),
        "avg_price_after",
    )


def replay_diff(loaded: DataFrame, after: DataFrame) -> DataFrame:
    a = after.select(
        "id",
        F.col("price").alias("price_after"),
        F.col("quantity").alias("quantity_after"),
        F.col("isAvailable").alias("available_after"),
        "update_counter",
        F.lit(True).alias("_kept"),
    )
    j = loaded.select(
        "id",
        "name",
        F.col("price").alias("price_before"),
        F.col("quantity").alias("quantity_before"),
        F.col("isAvailable").alias("available_before"),
    ).join(a, "id", "left")
    same = (
        F.col("price_before").eqNullSafe(F.col("price_after"))
        & F.col("quantity_before").eqNullSafe(F.col("quantity_after"))
        & F.col("available_before").eqNullSafe(F.col("available_after"))
    )
    status = (
        F.when(F.col("_kept").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select(
        "id",
        "name",
        status.alias("status"),
        "price_before",
        "price_after",
        "quantity_before",
        "quantity_after",
        "available_before",
        "available_after",
        "update_counter",
    )


def removals(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Loaded products whose name has a remove entry, with the first such seq."""
    first = (
        changes.filter(F.col("method") == rp.REMOVE)
        .groupBy("name")
        .agg(F.min("seq").alias("removed_seq"))
    )
    return products.select("id", "name").join(first, "name").select("id", "name", "removed_seq")


def stock_net_change(applied: DataFrame) -> DataFrame:
    m = F.col("method")
    qty = to_long(strip_ws(F.col("param")))
    return (
        applied.filter(m.isin(*rp.QUANTITY_METHODS))
        .groupBy("name")
        .agg(
            F.sum(F.when(m == rp.QUANTITY_ADD, qty).otherwise(-qty)).cast("bigint").alias("quantity_delta"),
            F.count(F.lit(1)).alias("quantity_entries"),
        )
    )


def availability_latest(applied: DataFrame) -> DataFrame:
    return (
        applied.filter(F.col("method") == rp.AVAILABLE)
        .groupBy("name")
        .agg(
            F.max("seq").alias("last_seq"),
            F.max_by(text_flag("param"), F.col("seq")).alias("available"),
            F.count(F.lit(1)).alias("entries"),
        )
    )


def change_activity(classified: DataFrame) -> DataFrame:
    m = F.col("method")
    return classified.groupBy("name").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(m.isin(*rp.PRICE_METHODS)).alias("price_entries"),
        F.count_if(m.isin(*rp.QUANTITY_METHODS)).alias("quantity_entries"),
        F.count_if(m == rp.AVAILABLE).alias("available_entries"),
        F.count_if(m == rp.REMOVE).alias("remove_entries"),
        F.count_if(~m.isin(*rp.METHODS)).alias("other_entries"),
        F.count_if(F.col("status") == rp.APPLIED).alias("applied"),
    )


def entries_per_name(entries: DataFrame) -> DataFrame:
    return entries.groupBy("name").agg(F.count(F.lit(1)).alias("entries"))


def top_names(entries: DataFrame, k: int = TOP_NAMES_K) -> DataFrame:
    total = entries.count()
    counted = entries_per_name(entries).withColumn(
        "share", F.col("entries") / F.lit(float(total) if total else None)
    )
    return top_k(counted, [F.col("entries").desc(), F.col("name").desc()], k)


def heavy_hitters(entries: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Names with at least ``share`` of all entries.

    Counting per name is a partial aggregation, so it is exact at the cost of
    a sketch: the reported count is the true count.
    """
    total = entries.count()
    return (
        entries_per_name(entries)
        .filter(F.col("entries") >= F.lit(share * total))
        .select("name", F.col("entries").alias("est_entries"))
    )


def compact(applied: DataFrame) -> DataFrame:
    """One summary per name that reproduces the replay's effect.

    ``percents`` lists the percent params after the name's last ``price_abs``
    in seq order; it is the one column that gathers a name's entries into a
    single value, as the summary's layout asks.
    """
    summary = rp.summarize(applied)
    m = F.col("method")
    last_abs = applied.filter(m == rp.PRICE_ABS).groupBy("name").agg(F.max("seq").alias("_last_abs"))
    pct = (
        applied.filter(m == rp.PRICE_PERCENT)
        .join(last_abs, "name", "left")
        .filter(F.col("_last_abs").isNull() | (F.col("seq") > F.col("_last_abs")))
        .groupBy("name")
        .agg(F.array_sort(F.collect_list(F.struct("seq", rp.param_number().alias("p")))).alias("_pl"))
        .select("name", F.transform("_pl", lambda x: x["p"]).alias("percents"))
    )
    j = summary.join(pct, "name", "left")
    removed = F.col("removed")

    def keep(c):
        return F.when(~removed, c)

    return j.select(
        "name",
        removed.alias("removed"),
        keep(F.col("base_price")).alias("base_price"),
        keep(F.coalesce(F.col("percents"), F.array().cast("array<double>"))).alias("percents"),
        keep(F.col("quantity_delta")).alias("quantity_delta"),
        keep(F.when(F.col("has_available"), F.col("available"))).alias("available"),
        F.col("applied"),
    )


def price_change_summary(loaded: DataFrame, applied: DataFrame) -> DataFrame:
    """Per loaded product: its applied price entries, and its final price over its loaded one."""
    entries = (
        applied.filter(F.col("method").isin(*rp.PRICE_METHODS))
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("price_entries"))
    )
    after = rp.apply_summary(loaded, rp.summarize(applied)).select("id", F.col("price").alias("final_price"))
    ratio = F.when(F.col("price") > 0, F.col("final_price") / F.col("price"))
    return loaded.join(entries, "name", "left").join(after, "id", "left").select(
        "id", "name", F.coalesce("price_entries", F.lit(0)).alias("price_entries"), ratio.alias("price_ratio")
    )
