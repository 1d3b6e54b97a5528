"""Column profiles of tables: rows, nulls, blanks and exact distinct counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longer values are compared by their SHA-256 digest, which has this many digits.
DIGEST_LENGTH = 64


def _comparable(name: str, kind: str) -> Column:
    """The value as text, such that two texts are equal exactly if the values are."""
    c = F.col(f"`{name}`")
    if kind in ("double", "float"):
        return F.when(c == 0, F.lit("0.0")).otherwise(c.cast("string"))
    if kind == "timestamp":
        return F.unix_micros(c).cast("string")  # clock times repeat when summer time ends
    text = F.hex(c) if kind == "binary" else c.cast("string")
    return F.when(F.length(text) < DIGEST_LENGTH, text).otherwise(F.sha2(text, 256))


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column; a table without rows has zeros.

    Every row gives one value per column.  Equal values of a column are counted
    in each task before they are dealt out, so a frequent value or a column of
    few values costs little, and all figures come from these counts.
    """
    parts = []
    for table, df in tables.items():
        cells = []
        for name, kind in df.dtypes:
            blank = F.col(f"`{name}`").rlike(r"(?U)^\s*$") if kind == "string" else F.lit(False)
            cells.append(
                F.struct(
                    F.lit(name).alias("column_name"),
                    _comparable(name, kind).alias("value"),
                    F.coalesce(blank, F.lit(False)).alias("blank"),
                )
            )
        values = df.select(F.inline(F.array(*cells))).groupBy("column_name", "value", "blank")
        names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
        none = names.select("column_name", F.lit(None).cast("string").alias("value"), F.lit(False).alias("blank"), F.lit(0).alias("n"))
        counted = values.agg(F.count(F.lit(1)).alias("n")).unionByName(none)
        parts.append(counted.select(F.lit(table).alias("table_name"), "*"))

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("bigint")

    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            rows_where(F.col("value").isNull()).alias("nulls"),
            rows_where(F.col("blank")).alias("blanks"),
            F.count("value").alias("distinct_values"),
        )
    )
