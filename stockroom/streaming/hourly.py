"""Hourly entry counts per method from the change log read as a stream.

An entry is late, and dropped, when its ``changed_at`` is more than the
limit before the greatest ``changed_at`` among entries with smaller ``seq``.
That rule depends on log order only, not on how entries fall into
micro-batches: within a batch the greatest earlier time is a running
maximum in ``seq`` order (computed range by range, see ``operators.scan``),
and across batches it continues from the committed maximum.

State stays bounded by the limit: an hour window that ends more than the
limit before the newest time can receive no more entries, so it is moved
out of the live state into a closed part.  Each batch commits the live
windows, the windows it closed and its log position as one version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import replay as rp
from stockroom.operators.scan import running_max_before
from stockroom.streaming.state import CommitLog

WINDOW = "1 hour"
COUNTS_DDL = "window_start timestamp, window_end timestamp, method string, entries bigint"


def _ts(micros: int | None):
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


class HourlyCounts:
    """Live and closed hour windows under ``root``."""

    def __init__(self, spark: SparkSession, root: str, late_after_seconds: int):
        self.spark = spark
        self.log = CommitLog(spark, root)
        self.late_after = late_after_seconds

    def _state(self):
        n = self.log.latest()
        if n is None:
            return self.spark.createDataFrame([], COUNTS_DDL), None, None
        record = self.log.record(n)
        live = self.spark.read.schema(COUNTS_DDL).parquet(record["live"])
        return live, record.get("last_seq"), record.get("max_micros")

    def apply(self, batch: DataFrame, batch_id: str) -> bool:
        live, last_seq, max_micros = self._state()
        entries = rp.unique_entries(batch.select("seq", "method", "changed_at"))
        if last_seq is not None:
            entries = entries.filter(F.col("seq") > F.lit(last_seq))
        entries = entries.checkpoint(eager=True)
        bounds = entries.agg(
            F.max("seq").alias("seq"), F.max(F.unix_micros("changed_at")).alias("micros")
        ).first()
        if bounds["seq"] is None:
            return False
        timed = entries.filter(F.col("changed_at").isNotNull())
        earlier = running_max_before(timed, "changed_at", "_inside")
        carry = F.lit(_ts(max_micros)).cast("timestamp")
        max_before = F.greatest(F.col("_inside"), carry)
        gap = F.unix_micros(max_before) - F.unix_micros(F.col("changed_at"))
        kept = earlier.filter(max_before.isNull() | (gap <= F.lit(self.late_after * 1_000_000)))
        counts = (
            kept.groupBy(F.window("changed_at", WINDOW).alias("w"), "method")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(
                F.col("w.start").alias("window_start"),
                F.col("w.end").alias("window_end"),
                "method",
                "n",
            )
        )
        merged = (
            live.join(counts, ["window_start", "window_end", "method"], "full")
            .select(
                "window_start",
                "window_end",
                "method",
                (F.coalesce(F.col("entries"), F.lit(0)) + F.coalesce(F.col("n"), F.lit(0)))
                .cast("bigint")
                .alias("entries"),
            )
        )
        candidates = [m for m in (max_micros, bounds["micros"]) if m is not None]
        new_max = max(candidates) if candidates else None
        n = (self.log.latest() or 0) + 1
        live_path = self.log.new_data_path("live", n)
        record = {"last_seq": int(bounds["seq"]), "max_micros": new_max, "batch": batch_id}
        if new_max is None:
            merged.write.parquet(live_path)
        else:
            horizon = F.lit(_ts(new_max - self.late_after * 1_000_000)).cast("timestamp")
            merged = merged.checkpoint(eager=True)
            closed_path = self.log.new_data_path("closed", n)
            merged.filter(F.col("window_end") <= horizon).write.parquet(closed_path)
            merged.filter(F.col("window_end") > horizon).write.parquet(live_path)
            record["closed"] = closed_path
        record["live"] = live_path
        self.log.commit(n, record)
        return True

    def result(self) -> DataFrame:
        """Every window so far: the closed parts of all versions and the live windows."""
        live, _, _ = self._state()
        closed = [self.log.record(n).get("closed") for n in self.log.committed()]
        closed = [p for p in closed if p]
        out = live
        if closed:
            out = self.spark.read.schema(COUNTS_DDL).parquet(*closed).unionByName(live)
        return out


def hourly_counts_stream(
    spark: SparkSession,
    log_stream: DataFrame,
    state_root: str,
    checkpoint_dir: str,
    late_after_seconds: int,
) -> DataFrame:
    """Drain the streaming log into hourly counts; all windows after the last batch."""
    counts = HourlyCounts(spark, state_root, late_after_seconds)

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        counts.apply(batch, f"epoch-{epoch_id}")

    query = (
        log_stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return counts.result()
