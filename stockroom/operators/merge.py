"""Idempotent merges of delivered batches into a stored table.

A batch's rows are reduced to one per key (copies of a key are equal), then
only keys the store does not hold yet are appended as a new committed part.
Re-running a batch, or a batch overlapping stored rows, appends nothing.

Looking up the stored keys costs a scan of the keys only, restricted to the
batch's key range: stored parts are written in key order within each part,
so the range filter reaches the Parquet footers and skips the parts and row
groups outside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.streaming.state import AppendedTable


def merge_batch(store: AppendedTable, batch: DataFrame, key: str, schema: str, batch_id: str) -> int:
    """Append the batch's new keys to ``store``; returns the rows appended."""
    unique = batch.dropDuplicates([key])
    bounds = unique.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if bounds["lo"] is None:
        return 0
    stored_keys = (
        store.read(schema)
        .select(key)
        .filter(F.col(key).between(bounds["lo"], bounds["hi"]))
    )
    fresh = unique.join(stored_keys, key, "left_anti")
    columns = [f.split()[0] for f in schema.split(",")]
    rows = fresh.select(*columns).sortWithinPartitions(key)
    counted = {}

    def keep(n: int) -> bool:
        counted["rows"] = n
        return n > 0

    store.append(rows, {"batch": batch_id, "lo": bounds["lo"], "hi": bounds["hi"]}, rows_of=keep)
    return counted["rows"]
