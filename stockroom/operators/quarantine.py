"""Typed loads that set aside records which cannot be typed.

A load lists its checks in the column order of the target table; the first
check that fails names the field and the problem of a rejected record.
Loading and quarantining are two filters over one projection,
so a record is parsed and checked once and goes to exactly one side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.session import materialize as checkpointed

MISSING = "missing"
UNREADABLE = "unreadable"

QUARANTINE_COLUMNS = ["source", "ref", "record_no", "field", "problem"]


@dataclass(frozen=True)
class Check:
    """``field`` fails as ``missing`` when ``missing`` holds, else ``unreadable`` when that holds."""

    field: str
    missing: Column
    unreadable: Column | None = None


def required_number(field: str, raw: Column, is_number: Column) -> Check:
    return Check(field, raw.isNull(), ~is_number)


def optional_number(field: str, raw: Column, is_number: Column) -> Check:
    return Check(field, F.lit(False), raw.isNotNull() & ~is_number)


def required_value(field: str, value: Column) -> Check:
    return Check(field, value.isNull())


def failure_columns(checks: list[Check]) -> tuple[Column, Column]:
    """``(field, problem)`` of the first failing check; both null when all pass."""
    field, problem = None, None
    for check in reversed(checks):
        conds = [(check.missing, MISSING)]
        if check.unreadable is not None:
            conds.append((check.unreadable, UNREADABLE))
        for cond, label in reversed(conds):
            field = F.when(cond, F.lit(check.field)) if field is None else F.when(cond, F.lit(check.field)).otherwise(field)
            problem = F.when(cond, F.lit(label)) if problem is None else F.when(cond, F.lit(label)).otherwise(problem)
    if field is None:
        return F.lit(None).cast("string"), F.lit(None).cast("string")
    return field, problem


@dataclass
class Loaded:
    """A typed table and the records it set aside."""

    table: DataFrame
    quarantine: DataFrame


def split_loaded(
    typed: DataFrame,
    checks: list[Check],
    source: str,
    ref: str,
    record_no: str | None = None,
    materialize: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (passing rows, quarantine rows in the common layout).

    ``typed`` must carry the columns the checks read.  The passing rows keep
    every column of ``typed``.  Loads that parse text pass ``materialize``: the
    checked rows are then checkpointed to the shared folder, so neither side
    parses again.  Other loads scan their table anew, which costs less than a copy.
    """
    field, problem = failure_columns(checks)
    flagged = typed.withColumn("_field", field).withColumn("_problem", problem)
    if materialize:
        flagged = checkpointed(flagged)
    good = flagged.filter(F.col("_field").isNull()).drop("_field", "_problem")
    bad = flagged.filter(F.col("_field").isNotNull()).select(
        F.lit(source).alias("source"),
        F.col(ref).cast("bigint").alias("ref"),
        (F.col(record_no) if record_no else F.lit(1)).cast("int").alias("record_no"),
        F.col("_field").alias("field"),
        F.col("_problem").alias("problem"),
    )
    return good, bad
