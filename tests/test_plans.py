"""Plan checks: the physical plans the reports and operators are meant to get."""

import contextlib
import io

from frames import data_dir

from stockroom.jobs import books, loads, products, sales, songs
from stockroom.operators.ids import with_dense_id
from stockroom.operators.replay import summarize
from stockroom.plans import books as book_plans
from stockroom.plans import songs as song_plans


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_reports_take_ordered(spark):
    src = data_dir("sf0.001")
    books, songs = loads.books(spark, src, numbered=False).table, loads.songs(spark, src, numbered=False).table
    for df in (book_plans.most_viewed(books), book_plans.long_top_rated(books), song_plans.longest(songs)):
        assert "TakeOrderedAndProject" in _plan(df) and "Window" not in _plan(df)


def test_reports_without_ids_number_no_rows(spark):
    src = data_dir("sf0.001")
    for df in (
        songs.songs_fast(spark, src),
        products.products_cheap(spark, src),
        products.products_most_updated(spark, src),
        sales.sales_of_most_viewed(spark, src),
        sales.sales_orphan_titles(spark, src),
    ):
        assert "Window" not in _plan(df)


def test_numbering_window_is_partitioned_by_range(spark):
    rows = spark.createDataFrame([(i * 7919 % 10007, i) for i in range(2000)], "ref long, v long")
    plan = _plan(with_dense_id(rows, ["ref"], ranges=4))
    assert "row_number()" in plan
    assert "windowspecdefinition(_range" in plan


def test_reports_need_no_python(spark):
    src = data_dir("sf0.001")
    for df in (
        sales.sales_avg_price_by_genre(spark, src),
        songs.songs_genre_frequency(spark, src),
        products.products_price_by_category(spark, src),
    ):
        plan = _plan(df)
        assert "Python" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_prunes_columns(spark):
    df = sales.sales_by_place(spark, data_dir("sf0.001"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    schemas = [line for line in buf.getvalue().splitlines() if line.startswith("ReadSchema")]
    assert schemas
    # only the key, the price and the place are read; title and date are not
    assert all("title" not in line and "date" not in line for line in schemas)


def test_statistics_scan_books_once_without_ids(spark):
    plan = _plan(books.books_rating_stats(spark, data_dir("sf0.001")))
    assert plan.count("Scan parquet") == 1
    assert "Join" not in plan and "Window" not in plan and "ExistingRDD" not in plan


def test_entries_of_a_hot_name_are_dealt_out_by_span(spark):
    log = spark.createDataFrame([(1, "a", "price_percent", "5")], "seq long, name string, method string, param string")
    plan = _plan(summarize(log))
    assert "Join" not in plan and "Window" not in plan
    # Operators are listed from the result down: the log itself is shuffled by name and span.
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(name" in line]
    assert len(dealt) == 2 and "span" in dealt[-1]
