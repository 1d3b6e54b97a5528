"""Running sales totals per author from sale records read as a stream.

Each micro-batch is conformed like the sales load (copies of a ``sale_ref``
count once, unreadable prices are skipped), reduced to an amount per title,
joined to the static books (a sale counts once per book of its title) and
added to the committed totals.  The totals and the greatest ``sale_ref``
applied are committed as one version, so a re-delivered batch or a restart
adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.scalars import strip_ws, to_double
from stockroom.streaming.state import VersionedTable

TOTALS_DDL = "author string, total_sales double"


class AuthorTotals:
    def __init__(self, spark: SparkSession, root: str, books: DataFrame):
        self.spark = spark
        self.table = VersionedTable(spark, root, "totals")
        self.books = books.select("title", "author")

    def current(self) -> tuple[DataFrame, int | None]:
        _, totals, record = self.table.current()
        if totals is None:
            return self.spark.createDataFrame([], TOTALS_DDL), None
        return totals, record.get("last_ref")

    def apply(self, batch: DataFrame, batch_id: str) -> bool:
        totals, last_ref = self.current()
        sales = batch.dropDuplicates(["sale_ref"])
        if last_ref is not None:
            sales = sales.filter(F.col("sale_ref") > F.lit(last_ref))
        sales = sales.withColumn("_price", to_double(strip_ws(F.col("price")))).checkpoint(eager=True)
        high = sales.agg(F.max("sale_ref")).first()[0]
        if high is None:
            return False
        per_title = (
            sales.filter(F.col("_price").isNotNull())
            .groupBy("title")
            .agg(F.sum("_price").alias("amount"))
        )
        per_author = (
            self.books.join(per_title, "title").groupBy("author").agg(F.sum("amount").alias("added"))
        )
        merged = totals.join(per_author, totals["author"].eqNullSafe(per_author["author"]), "full").select(
            F.coalesce(totals["author"], per_author["author"]).alias("author"),
            (F.coalesce(F.col("total_sales"), F.lit(0.0)) + F.coalesce(F.col("added"), F.lit(0.0))).alias(
                "total_sales"
            ),
        )
        self.table.write(merged, {"last_ref": int(high), "batch": batch_id})
        return True


def author_totals_stream(
    spark: SparkSession,
    books: DataFrame,
    sales_stream: DataFrame,
    state_root: str,
    checkpoint_dir: str,
) -> DataFrame:
    """Drain the streaming sales into the totals; the totals after the last batch."""
    totals = AuthorTotals(spark, state_root, books)

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        totals.apply(batch, f"epoch-{epoch_id}")

    query = (
        sales_stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return totals.current()[0]
