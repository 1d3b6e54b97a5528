"""Replaying the change log batch by batch with committed state.

The product table is the state, stored in buckets by a hash of the name.
Each batch of log entries is reduced to per-name summaries and applied to
the buckets its names fall in (the same closed form as the whole-log
replay, starting from the state's values); only those buckets are
rewritten, the others carry over by path, and the bucket map and the last
applied ``seq`` are committed together as one version.  An
entry with ``seq`` at or below the committed position is skipped, so a
batch that is delivered again, a copy of an entry, or a restart after a
stop never applies anything twice, and the final state equals one replay of
the whole log whatever the batch sizes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import replay as rp
from stockroom.schemas import PRODUCT_COLUMNS, PRODUCTS_DDL
from stockroom.streaming.state import CommitLog

#: Buckets of a new state, unless its caller asks for more; a batch rewrites the
#: buckets its names hash to, so a large state wants many.
STATE_BUCKETS = 64


class ReplayState:
    """Product state and log position under ``root``.

    ``buckets`` counts for a new state; an existing one keeps the number it was
    started with.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = STATE_BUCKETS):
        self.spark = spark
        self.log = CommitLog(spark, root)
        self.buckets = self._record()["bucket_count"] if self.log.latest() else buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(F.col("name")), F.lit(self.buckets))

    def _record(self) -> dict:
        n = self.log.latest()
        if n is None:
            raise RuntimeError("replay state has not been started")
        return self.log.record(n)

    def _read(self, paths) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], PRODUCTS_DDL)
        return self.spark.read.schema(PRODUCTS_DDL).parquet(*paths).select(*PRODUCT_COLUMNS)

    def _write(self, rows: DataFrame, n: int) -> dict[str, str]:
        """Write rows split into bucket folders, large ones by several tasks; the map of buckets written."""
        path = self.log.new_data_path("products", n)
        rows.select(*PRODUCT_COLUMNS, self._bucket().alias("bucket")).hint(
            "rebalance", "bucket"
        ).write.partitionBy("bucket").parquet(path)
        written = {}
        for folder in self.log.subfolders(path):
            if folder.startswith("bucket="):
                written[folder.split("=", 1)[1]] = f"{path}/{folder}"
        return written

    def _commit(self, n: int, last_seq: int | None, batch: str, buckets: dict[str, str]) -> None:
        record = {"last_seq": last_seq, "batch": batch, "bucket_count": self.buckets, "buckets": buckets}
        self.log.commit(n, record)

    def start(self, products: DataFrame) -> None:
        """Store the loaded products as the first version, unless a state exists."""
        if self.log.latest() is None:
            buckets = self._write(products, 1)
            self._commit(1, None, "start", buckets)

    def current(self) -> tuple[DataFrame, int | None]:
        record = self._record()
        return self._read(list(record["buckets"].values())), record.get("last_seq")

    def apply(self, batch: DataFrame, batch_id: str) -> bool:
        """Apply the batch's entries beyond the committed position; false if none."""
        record = self._record()
        last_seq = record.get("last_seq")
        entries = rp.unique_entries(batch.select("seq", "name", "method", "param"))
        if last_seq is not None:
            entries = entries.filter(F.col("seq") > F.lit(last_seq))
        entries = entries.checkpoint(eager=True)
        high = entries.agg(F.max("seq")).first()[0]
        if high is None:
            return False
        # at most one row per bucket comes back to the driver
        touched = {str(r[0]) for r in entries.select(self._bucket()).distinct().collect()}
        old = record["buckets"]
        state = self._read([p for b, p in old.items() if b in touched])
        n = self.log.latest() + 1
        written = self._write(rp.replay(state, entries), n)
        buckets = {b: p for b, p in old.items() if b not in touched}
        buckets.update(written)
        self._commit(n, int(high), batch_id, buckets)
        return True


def replay_in_batches(
    spark: SparkSession, products: DataFrame, batches: Iterable[DataFrame], state_root: str
) -> DataFrame:
    """Apply ``batches`` in order onto the state under ``state_root``; the final state."""
    state = ReplayState(spark, state_root)
    state.start(products)
    for i, batch in enumerate(batches):
        state.apply(batch, f"batch-{i}")
    return state.current()[0]


def replay_stream(
    spark: SparkSession,
    products: DataFrame,
    log_stream: DataFrame,
    state_root: str,
    checkpoint_dir: str,
) -> DataFrame:
    """Drain a streaming log into the state under ``state_root``; the final state.

    The stream's progress is checkpointed in ``checkpoint_dir`` and its state
    in ``state_root``, so a restarted run continues where it stopped.
    """
    state = ReplayState(spark, state_root)
    state.start(products)

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        state.apply(batch, f"epoch-{epoch_id}")

    query = (
        log_stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state.current()[0]
