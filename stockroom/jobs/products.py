"""Product jobs: the snapshot, the replayed log and the product reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.jobs import loads
from stockroom.operators import replay as rp
from stockroom.operators.scan import late_entries, price_trail, product_history
from stockroom.plans import product_periods as periods
from stockroom.plans import products as pr
from stockroom.session import materialize, new_work_dir
from stockroom.sinks.json import write_json_arrays, write_json_records

REPORTS = (
    "products_most_updated",
    "products_price_by_category",
    "products_quantity_by_category",
    "products_cheap",
)
#: Reports delivered as positional arrays instead of records.
ARRAY_REPORTS = ("products_most_updated", "products_cheap")

LATE_AFTER_HOURS = 6


def product_reports(after: DataFrame) -> dict[str, DataFrame]:
    return {
        "products_most_updated": pr.most_updated(after),
        "products_price_by_category": pr.price_by_category(after),
        "products_quantity_by_category": pr.quantity_by_category(after),
        "products_cheap": pr.cheap(after),
    }


def run_products(spark: SparkSession, source_dir: str, out_dir: str) -> dict[str, int]:
    """Load the snapshot, replay the log, and write the tables and reports.

    Written: the snapshot, its quarantine, the classified log (the entries
    that changed nothing are those not ``applied``), the replayed table and
    the four product reports.  Each later step reads the written table.
    """
    load = loads.products(spark, source_dir)
    load.table.write.mode("overwrite").parquet(f"{out_dir}/tables/products_snapshot")
    load.loaded.quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine/products")
    snapshot = spark.read.parquet(f"{out_dir}/tables/products_snapshot")
    classified = pr.validated(snapshot, loads.changes(spark, source_dir))
    classified.write.mode("overwrite").parquet(f"{out_dir}/tables/product_changes_validated")
    log = spark.read.parquet(f"{out_dir}/tables/product_changes_validated")
    applied = log.filter(F.col("status") == rp.APPLIED)
    rp.apply_summary(snapshot, rp.summarize(applied)).write.mode("overwrite").parquet(
        f"{out_dir}/tables/products"
    )
    after = spark.read.parquet(f"{out_dir}/tables/products")
    counts = {}
    for name, df in product_reports(after).items():
        writer = write_json_arrays if name in ARRAY_REPORTS else write_json_records
        counts[name] = writer(df, f"{out_dir}/reports/{name}")
    return counts


def products_replay_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the change log onto the snapshot; returns the written replayed table."""
    out_dir = out_dir or new_work_dir(spark, "products_replay")
    run_products(spark, source_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/tables/products")


def product_blocks_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.parse_product_blocks(loads.raw(spark, source_dir, "product_blocks"))


def products_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.products(spark, source_dir).table


def _snapshot_and_log(spark: SparkSession, source_dir: str, numbered: bool = True) -> tuple[DataFrame, DataFrame]:
    return loads.products(spark, source_dir, numbered).table, loads.changes(spark, source_dir)


def _after(spark: SparkSession, source_dir: str, numbered: bool = False) -> DataFrame:
    return pr.replayed(*_snapshot_and_log(spark, source_dir, numbered))


def _applied(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.applied_entries(*_snapshot_and_log(spark, source_dir, numbered=False))


def product_changes_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.validated(*_snapshot_and_log(spark, source_dir, numbered=False)).select("seq", "name", "method", "status")


def products_most_updated(spark: SparkSession, source_dir: str, k: int = pr.MOST_UPDATED_K) -> DataFrame:
    return pr.most_updated(_after(spark, source_dir), k)


def products_price_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.price_by_category(_after(spark, source_dir))


def products_quantity_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.quantity_by_category(_after(spark, source_dir))


def products_cheap(spark: SparkSession, source_dir: str, price_limit: float = pr.PRICE_LIMIT) -> DataFrame:
    return pr.cheap(_after(spark, source_dir), price_limit)


def products_negative_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.negative_stock(_after(spark, source_dir, numbered=True))


def products_stock_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.stock_by_city(_after(spark, source_dir))


def products_shared_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.shared_names(loads.products(spark, source_dir).table)


def products_category_before_after(spark: SparkSession, source_dir: str) -> DataFrame:
    snapshot, log = _snapshot_and_log(spark, source_dir, numbered=False)
    return pr.category_before_after(snapshot, pr.replayed(snapshot, log))


def products_replay_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    snapshot, log = _snapshot_and_log(spark, source_dir)
    return pr.replay_diff(snapshot, pr.replayed(snapshot, log))


def product_removals(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.removals(*_snapshot_and_log(spark, source_dir))


def product_stock_net_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.stock_net_change(_applied(spark, source_dir))


def product_availability_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.availability_latest(_applied(spark, source_dir))


def product_change_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.change_activity(pr.validated(*_snapshot_and_log(spark, source_dir, numbered=False)))


def product_changes_compact(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.compact(_applied(spark, source_dir))


def product_changes_top_names(spark: SparkSession, source_dir: str, k: int = pr.TOP_NAMES_K) -> DataFrame:
    return pr.top_names(rp.unique_entries(loads.changes(spark, source_dir)), k)


def product_changes_heavy_hitters_approx(
    spark: SparkSession, source_dir: str, share: float = pr.HEAVY_HITTER_SHARE
) -> DataFrame:
    return pr.heavy_hitters(rp.unique_entries(loads.changes(spark, source_dir)), share)


def products_state_as_of(spark: SparkSession, source_dir: str, seq: int | None = None) -> DataFrame:
    """The products after the entries with ``seq`` at most the given value.

    Without a value the audit point is the middle of the log's ``seq`` range,
    ``(min + max) // 2``: one aggregate, and the same on every run.
    """
    snapshot, log = _snapshot_and_log(spark, source_dir)
    if seq is None:
        lo, hi = log.agg(F.min("seq"), F.max("seq")).first()
        seq = (lo + hi) // 2 if lo is not None else 0
    return pr.replayed(snapshot, log.filter(F.col("seq") <= F.lit(seq)))


def product_price_trail(spark: SparkSession, source_dir: str) -> DataFrame:
    snapshot, log = _snapshot_and_log(spark, source_dir)
    priced = log.filter(F.col("method").isin(*rp.PRICE_METHODS, rp.REMOVE))
    return price_trail(snapshot, pr.applied_entries(snapshot, priced))


def product_changes_late_entries(
    spark: SparkSession, source_dir: str, hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    return late_entries(rp.unique_entries(loads.changes(spark, source_dir)), hours * 3600)


def products_price_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    snapshot, log = _snapshot_and_log(spark, source_dir)
    return pr.price_change_summary(snapshot, pr.applied_entries(snapshot, log))


def products_history_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of every product; returns the written table."""
    out_dir = out_dir or new_work_dir(spark, "products_history")
    snapshot, log = _snapshot_and_log(spark, source_dir)
    history = product_history(snapshot, pr.applied_entries(snapshot, log))
    history.write.mode("overwrite").parquet(f"{out_dir}/tables/products_history")
    return spark.read.parquet(f"{out_dir}/tables/products_history")


def products_markdown_removals(
    spark: SparkSession, source_dir: str, least_cuts: int = periods.LEAST_CUTS
) -> DataFrame:
    """Removed products that had been marked down time and again just before."""
    snapshot, log = _snapshot_and_log(spark, source_dir)
    removed = materialize(pr.removals(snapshot, log).join(snapshot.select("id", "price"), "id"))
    priced = log.filter(F.col("method").isin(*rp.PRICE_METHODS, rp.REMOVE)).join(removed, "name", "left_semi")
    gone = snapshot.join(removed.select("id"), "id", "left_semi")
    trail = materialize(price_trail(gone, pr.applied_entries(gone, priced)))
    return periods.markdown_removals(removed, trail, least_cuts)


def products_stockout_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every period in which a product was out of stock."""
    snapshot, log = _snapshot_and_log(spark, source_dir)
    history = materialize(product_history(snapshot, pr.applied_entries(snapshot, log)))
    return periods.stockout_periods(history, pr.removals(snapshot, log), log)


def products_category_daily_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily closing report per category; returns the written table."""
    out_dir = out_dir or new_work_dir(spark, "category_daily")
    snapshot, log = _snapshot_and_log(spark, source_dir)
    entries = rp.unique_entries(log)
    applied = rp.classify(entries, snapshot.select("name")).filter(F.col("status") == rp.APPLIED)
    history = product_history(snapshot, applied)
    periods.category_daily(snapshot, history, entries).write.mode("overwrite").parquet(f"{out_dir}/tables/category_daily")
    return spark.read.parquet(f"{out_dir}/tables/category_daily")
