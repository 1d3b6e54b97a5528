"""The title join on a hand-worked case: two books share a title, one sale has no book."""

from stockroom.plans import sales as sl

BOOKS = [(1, "X", "p", "g1", 9), (2, "X", "q", "g2", 9), (3, "Y", "p", "g1", 5)]
SALES = [(1, "X", 10.0, "online"), (2, "X", 30.0, "offline"), (3, "Z", 99.0, "online")]


def _frames(spark):
    books = spark.createDataFrame(BOOKS, "id long, title string, author string, genre string, views long")
    sales = spark.createDataFrame(SALES, "id long, title string, price double, place string")
    return books, sales


def test_avg_price_by_genre(spark):
    got = [tuple(r) for r in sl.avg_price_by_genre(*_frames(spark)).collect()]
    assert got == [("g2", 20.0), ("g1", 20.0)]


def test_sales_of_most_viewed_merges_equal_books(spark):
    got = [tuple(r) for r in sl.sales_of_most_viewed(*_frames(spark)).collect()]
    assert got == [("X", 9, 4), ("Y", 5, 0)]


def test_total_by_author_counts_a_sale_per_book(spark):
    got = [tuple(r) for r in sl.total_by_author(*_frames(spark)).collect()]
    assert got == [("q", 40.0), ("p", 40.0)]


def test_orphans_and_fanout(spark):
    books, sales = _frames(spark)
    assert [tuple(r) for r in sl.orphan_titles(books, sales).collect()] == [("Z", 1, 99.0)]
    assert [tuple(r) for r in sl.title_fanout(books, sales).collect()] == [("X", 2, 2, 4)]
    assert [r.id for r in sl.books_without_sales(books, sales).collect()] == [3]
