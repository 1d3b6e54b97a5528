"""Sales: the typed sales table and the reports over sales joined to books.

``books.title`` is not unique, so the title join is many-to-many: a sale
pairs with every book of its title.  The reports never need the pairs
themselves, only sums and counts of them, so sales are first reduced to one
row per (title, place) with their count and amount.  That partial
aggregation absorbs a best-selling title before any shuffle, and the join
then runs between two tables the size of the book catalog instead of the
sales log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.scalars import is_number, strip_ws, to_double
from stockroom.operators.aggregates import top_k, top_k_per_group
from stockroom.operators.ids import with_dense_id
from stockroom.operators.quarantine import Check, Loaded, split_loaded
from stockroom.operators.similar_text import within_edits
from stockroom.schemas import SALE_COLUMNS
from stockroom.session import materialize

MOST_VIEWED_K = 5
BESTSELLERS_K = 10
SUGGESTION_EDITS = 2
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42
#: Relative accuracy parameter of the quantile sketch: rank error <= n / 10000.
QUANTILE_ACCURACY = 10000


def load_sales(raw: DataFrame, numbered: bool = True) -> Loaded:
    """Type sale records read as text.

    Copies of one ``sale_ref`` are one record.  ``price`` must read as a
    number (surrounding white space allowed); otherwise the record goes to
    quarantine.  ``id`` is the dense rank of ``sale_ref`` among loaded sales.
    Reports that return no id pass ``numbered`` as false: ``id`` is then
    ``sale_ref``, which has the same order.
    """
    return _typed_sales(raw.dropDuplicates(["sale_ref"]), "book_sales", "sale_ref", numbered)


def load_sale_records(records: DataFrame) -> Loaded:
    """Type the records of sale files as decoded; equal records are separate sales."""
    return _typed_sales(records, "sale_files", "ref", numbered=True)


def _typed_sales(records: DataFrame, source: str, ref: str, numbered: bool) -> Loaded:
    price_text = strip_ws(F.col("price"))
    typed = records.withColumn("_price", to_double(price_text))
    checks = [Check("price", F.col("price").isNull(), ~is_number(price_text))]
    good, bad = split_loaded(typed, checks, source=source, ref=ref)
    priced = good.withColumn("price", F.col("_price"))
    table = with_dense_id(priced, [ref]) if numbered else priced.withColumnRenamed(ref, "id")
    return Loaded(table.select(*SALE_COLUMNS), bad)


def sales_by_title_place(sales: DataFrame) -> DataFrame:
    """Count and amount of sales per (title, place)."""
    return sales.groupBy("title", "place").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("price").alias("amount"),
        F.count("price").alias("priced"),
    )


def title_pairs(books: DataFrame, sales: DataFrame) -> DataFrame:
    """Per book and sale place: the count and amount of that book's (book, sale) pairs."""
    per_title = sales_by_title_place(sales)
    return books.select("id", "title", "genre", "author", "views").join(per_title, "title")


def avg_price_by_genre(books: DataFrame, sales: DataFrame) -> DataFrame:
    pairs = title_pairs(books, sales)
    return (
        pairs.groupBy("genre")
        .agg((F.sum("amount") / F.sum("priced")).alias("avg_price"))
        .orderBy(F.col("avg_price").desc_nulls_last(), F.col("genre").desc_nulls_last())
    )


def by_genre_place(books: DataFrame, sales: DataFrame) -> DataFrame:
    pairs = title_pairs(books, sales)
    return (
        pairs.groupBy("genre", "place")
        .agg(F.sum("n").alias("sales_count"))
        .orderBy(
            F.col("genre").asc_nulls_first(),
            F.col("sales_count").desc(),
            F.col("place").desc_nulls_last(),
        )
    )


def total_by_author(books: DataFrame, sales: DataFrame) -> DataFrame:
    pairs = title_pairs(books, sales)
    return (
        pairs.groupBy("author")
        .agg(F.sum("amount").alias("total_sales"))
        .orderBy(F.col("total_sales").desc_nulls_last(), F.col("author").desc_nulls_last())
    )


def sales_of_most_viewed(books: DataFrame, sales: DataFrame, k: int = MOST_VIEWED_K) -> DataFrame:
    """Top ``k`` (title, views) groups by views with their pair counts, zero without sales."""
    per_title = sales.groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    groups = books.groupBy("title", "views").agg(F.count(F.lit(1)).alias("books"))
    counted = groups.join(per_title, "title", "left").select(
        "title", "views", (F.col("books") * F.coalesce(F.col("n"), F.lit(0))).alias("sales_count")
    )
    return top_k(counted, [F.col("views").desc(), F.col("title").desc()], k)


def books_without_sales(books: DataFrame, sales: DataFrame) -> DataFrame:
    sold = sales.select("title").distinct()
    return books.join(sold, "title", "left_anti").select("id", "title", "author", "views")


def orphan_titles(books: DataFrame, sales: DataFrame) -> DataFrame:
    per_title = sales.groupBy("title").agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("price").alias("amount")
    )
    return per_title.join(books.select("title").distinct(), "title", "left_anti")


def title_fanout(books: DataFrame, sales: DataFrame) -> DataFrame:
    shared = (
        books.groupBy("title").agg(F.count(F.lit(1)).alias("books")).filter(F.col("books") >= 2)
    )
    sold = sales.groupBy("title").agg(F.count(F.lit(1)).alias("sales"))
    return shared.join(sold, "title").select(
        "title", "books", "sales", (F.col("books") * F.col("sales")).alias("pairs")
    )


def by_place(sales: DataFrame) -> DataFrame:
    return sales.groupBy("place").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("price").alias("amount"),
        F.avg("price").alias("avg_price"),
    )


def price_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate 50/90/99th price percentiles per place."""
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return sales.groupBy("place").agg(F.count(F.lit(1)).alias("sales_count"), q.alias("_q")).select(
        "place",
        "sales_count",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def uniform_of(seed: int, *cols) -> F.Column:
    """A reproducible uniform number in [0, 1) from a hash of ``seed`` and ``cols``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def sample_by_place(sales: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Keep each sale independently with probability ``fraction``.

    The draw is a hash of the seed and the sale's id, so it does not depend
    on partitioning or row order, and every place is sampled at the same rate.
    """
    return sales.filter(uniform_of(seed, F.col("id")) < F.lit(fraction)).select(*SALE_COLUMNS)


#: Date layouts of the sales records, tried in order.
DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy")


def sale_date(c: str = "date") -> F.Column:
    """The sale date read in any of ``DATE_FORMATS``; null when none fits."""
    return F.coalesce(*[F.try_to_date(F.col(c), fmt) for fmt in DATE_FORMATS])


def monthly_by_place(sales: DataFrame) -> DataFrame:
    """Sales count and amount per calendar month and place; unreadable dates form month null."""
    month = F.trunc(sale_date(), "month")
    return sales.groupBy(month.alias("month"), "place").agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("price").alias("amount")
    )


def bestsellers_weekly(sales: DataFrame, k: int = BESTSELLERS_K) -> DataFrame:
    """The ``k`` titles sold most in each week (Monday to Sunday), with last week's rank.

    Only the listed titles, at most ``k`` a week, are ranked by a window.  A
    listed title's rank of the week before is one more than the number of titles
    ahead of it there, which is a partial aggregation over that week's counts.
    """
    dated = sales.withColumn("week_start", F.trunc(sale_date(), "week")).filter("week_start is not null")
    weekly = materialize(
        dated.groupBy("week_start", "title").agg(F.count(F.lit(1)).alias("sales"), F.sum("price").alias("amount"))
    )
    order = [F.col("sales").desc(), F.col("title").asc_nulls_first()]
    listed = top_k_per_group(weekly, ["week_start"], order, k, salt_of=F.xxhash64("title"))
    before = listed.select("week_start", "title", F.date_sub("week_start", 7).alias("week_before"))
    then = before.join(
        weekly.select(F.col("week_start").alias("week_before"), "title", F.col("sales").alias("sales_before")),
        ["week_before", "title"],
    )
    ahead = (F.col("sales") > F.col("sales_before")) | (
        (F.col("sales") == F.col("sales_before")) & (F.col("other") < F.col("title"))
    )
    previous = (
        weekly.select(F.col("week_start").alias("week_before"), F.col("title").alias("other"), "sales")
        .join(then, "week_before")
        .groupBy("week_start", "title")
        .agg((F.count_if(ahead) + 1).cast("int").alias("previous_rank"))
    )
    so_far = Window.partitionBy("title").orderBy("week_start")
    return listed.join(previous, ["week_start", "title"], "left").select(
        "week_start",
        F.col("rank").cast("int").alias("rank"),
        "title",
        "sales",
        "amount",
        "previous_rank",
        F.count(F.lit(1)).over(so_far).alias("weeks_listed"),
    )


def alike_key(title: str = "title") -> F.Column:
    """Equal for titles that differ only in letter case and white space at the ends."""
    return F.lower(F.upper(strip_ws(title)))


def repair_titles(books: DataFrame, sales: DataFrame) -> DataFrame:
    """Every sale with the title of the book it means, and how that was found.

    Titles are matched once per different sale title, so a best-selling title
    is looked up once and no sale is doubled.
    """
    titles = books.select("title").distinct()
    alike = titles.groupBy(alike_key().alias("key")).agg(
        F.count(F.lit(1)).alias("texts"), F.min("title").alias("only")
    )
    match = (
        F.when(F.col("known"), F.lit("exact"))
        .when(F.col("texts") == 1, F.lit("repaired"))
        .when(F.col("texts") > 1, F.lit("ambiguous"))
        .otherwise(F.lit("none"))
    )
    found = (
        sales.select("title").distinct()
        .join(titles.withColumn("known", F.lit(True)), "title", "left")
        .withColumn("key", alike_key())
        .join(alike, "key", "left")
        .select("title", "known", "only", match.alias("match"))
    )
    book_title = F.when(F.col("known"), F.col("title")).when(F.col("match") == "repaired", F.col("only"))
    return sales.join(found, "title", "left").select(
        "id", "title", "price", book_title.alias("book_title"), F.coalesce("match", F.lit("none")).alias("match")
    )


def title_suggestions(books: DataFrame, sales: DataFrame, limit: int = SUGGESTION_EDITS) -> DataFrame:
    """For every sale title that no book has, the book title that is the fewest edits away.

    Letter case does not count.  Among equally near titles the first one wins.
    """
    lost = orphan_titles(books, sales).select("title", "sales_count", F.lower("title").alias("text"))
    titles = books.select(F.col("title").alias("book_title"), F.lower("title").alias("other")).distinct()
    near = within_edits(lost.select("text").distinct(), titles.select(F.col("other").alias("text")).distinct(), limit)
    best = (
        near.join(titles, "other")
        .groupBy("text")
        .agg(F.count("*").alias("candidates"), F.min(F.struct("edits", "book_title")).alias("best"))
    )
    return lost.join(best, "text", "left").select(
        "title",
        "sales_count",
        F.col("best.book_title").alias("suggestion"),
        F.col("best.edits").alias("edits"),
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
    )
