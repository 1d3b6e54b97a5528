"""Every report against its DuckDB statement over the same raw tables."""

import pytest
from frames import data_dir, duck_connection, same_rows

from stockroom.jobs import books, products, sales, songs
from stockroom.plans import books_sql, products_sql, songs_sql

QUERIES = {
    "books_catalog_job": (books.books_catalog_job, books_sql.BOOKS_CATALOG, False),
    "books_most_viewed": (books.books_most_viewed, books_sql.BOOKS_MOST_VIEWED, True),
    "books_rating_stats": (books.books_rating_stats, books_sql.BOOKS_RATING_STATS, False),
    "books_genre_frequency": (books.books_genre_frequency, books_sql.BOOKS_GENRE_FREQUENCY, True),
    "books_long_top_rated": (books.books_long_top_rated, books_sql.BOOKS_LONG_TOP_RATED, True),
    "books_top_per_genre": (books.books_top_per_genre, books_sql.BOOKS_TOP_PER_GENRE, False),
    "books_title_author_components": (
        books.books_title_author_components,
        books_sql.BOOKS_TITLE_AUTHOR_COMPONENTS,
        False,
    ),
    "book_sales_job": (sales.book_sales_job, books_sql.BOOK_SALES_JOB, False),
    "sales_avg_price_by_genre": (sales.sales_avg_price_by_genre, books_sql.SALES_AVG_PRICE_BY_GENRE, True),
    "sales_by_genre_place": (sales.sales_by_genre_place, books_sql.SALES_BY_GENRE_PLACE, True),
    "sales_of_most_viewed": (sales.sales_of_most_viewed, books_sql.SALES_OF_MOST_VIEWED, True),
    "sales_total_by_author": (sales.sales_total_by_author, books_sql.SALES_TOTAL_BY_AUTHOR, True),
    "books_without_sales": (sales.books_without_sales, books_sql.BOOKS_WITHOUT_SALES, False),
    "sales_orphan_titles": (sales.sales_orphan_titles, books_sql.SALES_ORPHAN_TITLES, False),
    "sales_title_fanout": (sales.sales_title_fanout, books_sql.SALES_TITLE_FANOUT, False),
    "sales_by_place": (sales.sales_by_place, books_sql.SALES_BY_PLACE, False),
    "sales_monthly_by_place": (sales.sales_monthly_by_place, books_sql.SALES_MONTHLY_BY_PLACE, False),
    "song_blocks_parse": (songs.song_blocks_parse, songs_sql.SONG_BLOCKS_PARSE, False),
    "songs_text_conform": (songs.songs_text_conform, songs_sql.SONGS_TEXT_CONFORM, False),
    "song_packs_conform": (songs.song_packs_conform, songs_sql.SONG_PACKS_CONFORM, False),
    "songs_catalog_job": (songs.songs_catalog_job, songs_sql.SONGS_CATALOG, False),
    "songs_longest": (songs.songs_longest, songs_sql.SONGS_LONGEST, True),
    "songs_duration_by_genre": (songs.songs_duration_by_genre, songs_sql.SONGS_DURATION_BY_GENRE, False),
    "songs_genre_frequency": (songs.songs_genre_frequency, songs_sql.SONGS_GENRE_FREQUENCY, True),
    "songs_fast": (songs.songs_fast, songs_sql.SONGS_FAST, True),
    "songs_artist_frequency": (songs.songs_artist_frequency, songs_sql.SONGS_ARTIST_FREQUENCY, True),
    "songs_repeated": (songs.songs_repeated, songs_sql.SONGS_REPEATED, False),
    "songs_year_stats": (songs.songs_year_stats, songs_sql.SONGS_YEAR_STATS, False),
    "songs_explicit_share_by_genre": (
        songs.songs_explicit_share_by_genre,
        songs_sql.SONGS_EXPLICIT_SHARE_BY_GENRE,
        False,
    ),
    "songs_in_both_sources": (songs.songs_in_both_sources, songs_sql.SONGS_IN_BOTH_SOURCES, False),
    "product_blocks_parse": (products.product_blocks_parse, products_sql.PRODUCT_BLOCKS_PARSE, False),
    "products_load": (products.products_load, products_sql.PRODUCTS_LOAD, False),
    "product_changes_validate": (
        products.product_changes_validate,
        products_sql.PRODUCT_CHANGES_VALIDATE,
        False,
    ),
    "products_replay_job": (products.products_replay_job, products_sql.PRODUCTS_REPLAY, False),
    "products_most_updated": (products.products_most_updated, products_sql.PRODUCTS_MOST_UPDATED, True),
    "products_price_by_category": (
        products.products_price_by_category,
        products_sql.PRODUCTS_PRICE_BY_CATEGORY,
        False,
    ),
    "products_quantity_by_category": (
        products.products_quantity_by_category,
        products_sql.PRODUCTS_QUANTITY_BY_CATEGORY,
        False,
    ),
    "products_cheap": (products.products_cheap, products_sql.PRODUCTS_CHEAP, True),
    "products_negative_stock": (products.products_negative_stock, products_sql.PRODUCTS_NEGATIVE_STOCK, False),
    "products_stock_by_city": (products.products_stock_by_city, products_sql.PRODUCTS_STOCK_BY_CITY, False),
    "products_shared_names": (products.products_shared_names, products_sql.PRODUCTS_SHARED_NAMES, False),
    "products_category_before_after": (
        products.products_category_before_after,
        products_sql.PRODUCTS_CATEGORY_BEFORE_AFTER,
        False,
    ),
    "products_replay_diff": (products.products_replay_diff, products_sql.PRODUCTS_REPLAY_DIFF, False),
    "product_removals": (products.product_removals, products_sql.PRODUCT_REMOVALS, False),
    "product_stock_net_change": (
        products.product_stock_net_change,
        products_sql.PRODUCT_STOCK_NET_CHANGE,
        False,
    ),
    "product_availability_latest": (
        products.product_availability_latest,
        products_sql.PRODUCT_AVAILABILITY_LATEST,
        False,
    ),
    "product_change_activity": (products.product_change_activity, products_sql.PRODUCT_CHANGE_ACTIVITY, False),
    "product_changes_top_names": (
        products.product_changes_top_names,
        products_sql.PRODUCT_CHANGES_TOP_NAMES,
        True,
    ),
    "product_changes_late_entries": (
        products.product_changes_late_entries,
        products_sql.PRODUCT_CHANGES_LATE_ENTRIES,
        False,
    ),
    "product_price_trail": (products.product_price_trail, products_sql.PRODUCT_PRICE_TRAIL, False),
    "products_state_as_of": (products.products_state_as_of, products_sql.PRODUCTS_STATE_AS_OF_MIDDLE, False),
    "product_changes_compact": (products.product_changes_compact, products_sql.PRODUCT_CHANGES_COMPACT, False),
    "book_bestsellers_weekly": (
        sales.book_bestsellers_weekly,
        books_sql.BOOK_BESTSELLERS_WEEKLY,
        False,
    ),
    "book_sales_title_repair": (
        sales.book_sales_title_repair,
        books_sql.BOOK_SALES_TITLE_REPAIR,
        False,
    ),
    "products_history_job": (
        products.products_history_job,
        products_sql.PRODUCTS_HISTORY,
        False,
    ),
    "products_price_change_summary": (
        products.products_price_change_summary,
        products_sql.PRODUCTS_PRICE_CHANGE_SUMMARY,
        False,
    ),
    "products_stockout_periods": (products.products_stockout_periods, products_sql.PRODUCTS_STOCKOUT_PERIODS, False),
    "products_markdown_removals": (products.products_markdown_removals, products_sql.PRODUCTS_MARKDOWN_REMOVALS, False),
    "products_category_daily_job": (products.products_category_daily_job, products_sql.PRODUCTS_CATEGORY_DAILY, False),
    "book_sales_forecast_job": (sales.book_sales_forecast_job, books_sql.BOOK_SALES_FORECAST, False),
}

#: Queries also checked on the small tables with nulls, copies and repeated keys.
ODD_CHECKED = [
    "books_catalog_job",
    "book_sales_job",
    "songs_catalog_job",
    "products_load",
    "product_changes_validate",
    "products_replay_job",
    "sales_total_by_author",
    "products_cheap",
    "book_bestsellers_weekly",
    "book_sales_title_repair",
    "products_history_job",
    "products_price_change_summary",
    "products_stockout_periods",
    "products_markdown_removals",
    "products_category_daily_job",
    "book_sales_forecast_job",
    "books_most_viewed",
    "songs_longest",
]

CASES = [("sf0.001", name) for name in sorted(QUERIES)] + [("odd", name) for name in ODD_CHECKED]

_connections = {}


def _duck(scale):
    if scale not in _connections:
        _connections[scale] = duck_connection(data_dir(scale))
    return _connections[scale]


@pytest.mark.parametrize("scale,name", CASES)
def test_matches_reference_sql(spark, scale, name):
    job, sql, ordered = QUERIES[name]
    want = _duck(scale).execute(sql).fetchall()
    got = [tuple(r) for r in job(spark, data_dir(scale)).collect()]
    ok, message = same_rows(got, want, ordered=ordered)
    assert ok, f"{name} at {scale}: {message}"
