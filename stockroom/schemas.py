"""Column layouts of the typed catalog tables."""

from __future__ import annotations

BOOK_COLUMNS = [
    "id",
    "title",
    "author",
    "genre",
    "pages",
    "published_year",
    "isbn",
    "rating",
    "views",
]

SALE_COLUMNS = ["id", "title", "price", "place", "date"]

SONG_FIELDS = [
    "artist",
    "song",
    "duration_ms",
    "year",
    "tempo",
    "genre",
    "instrumentalness",
    "explicit",
    "loudness",
]
SONG_COLUMNS = ["id", *SONG_FIELDS]

PRODUCT_FIELDS = ["name", "price", "quantity", "category", "fromCity", "isAvailable", "views"]
PRODUCT_COLUMNS = ["id", *PRODUCT_FIELDS, "update_counter"]

CHANGE_COLUMNS = ["seq", "name", "method", "param", "changed_at"]

BOOKS_DDL = (
    "id bigint, title string, author string, genre string, pages bigint, "
    "published_year bigint, isbn string, rating double, views bigint"
)
SALES_DDL = "id bigint, title string, price double, place string, date string"
SONGS_DDL = (
    "id bigint, artist string, song string, duration_ms bigint, year bigint, tempo double, "
    "genre string, instrumentalness double, explicit boolean, loudness double"
)
PRODUCTS_DDL = (
    "id bigint, name string, price double, quantity bigint, category string, "
    "fromCity string, isAvailable boolean, views bigint, update_counter bigint"
)
