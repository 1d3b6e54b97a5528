"""DuckDB SQL stating what the book and sales reports return.

Each constant is a complete query over the raw tables (registered as views
under their table names), written independently of the Spark plans so that
tests can compare the two.  Null order is spelled out because DuckDB sorts
nulls last in both directions.
"""

NUMBER_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

BOOKS_LOADED = """
books_loaded AS (
  SELECT row_number() OVER (ORDER BY book_ref) AS id, title, author, genre, pages,
         published_year, isbn, rating, views
  FROM books
  WHERE pages IS NOT NULL AND published_year IS NOT NULL AND views IS NOT NULL
)"""

SALES_LOADED = f"""
sales_unique AS (SELECT DISTINCT sale_ref, title, price, place, date FROM book_sales),
sales_loaded AS (
  SELECT row_number() OVER (ORDER BY sale_ref) AS id, title,
         CAST(trim(price) AS DOUBLE) AS price, place, date
  FROM sales_unique
  WHERE price IS NOT NULL AND regexp_full_match(trim(price), '{NUMBER_RE}')
),
pairs AS (
  SELECT b.id AS book_id, b.title, b.author, b.genre, b.views, s.id AS sale_id, s.price, s.place
  FROM books_loaded b JOIN sales_loaded s ON b.title = s.title
)"""

_WITH_BOOKS = "WITH " + BOOKS_LOADED + "\n"
_WITH_SALES = "WITH " + BOOKS_LOADED + "," + SALES_LOADED + "\n"

BOOKS_CATALOG = _WITH_BOOKS + "SELECT * FROM books_loaded"

BOOKS_MOST_VIEWED = _WITH_BOOKS + "SELECT * FROM books_loaded ORDER BY views DESC, id LIMIT 35"

BOOKS_RATING_STATS = _WITH_BOOKS + """
SELECT sum(rating) AS sum_rating, min(rating) AS min_rating, max(rating) AS max_rating,
       avg(rating) AS avg_rating
FROM books_loaded"""

BOOKS_GENRE_FREQUENCY = _WITH_BOOKS + """
SELECT genre, count(*) AS count FROM books_loaded GROUP BY genre
ORDER BY count DESC, genre DESC NULLS LAST"""

BOOKS_LONG_TOP_RATED = _WITH_BOOKS + """
SELECT * FROM books_loaded WHERE pages > 200
ORDER BY rating DESC NULLS LAST, id LIMIT 35"""

BOOKS_TOP_PER_GENRE = _WITH_BOOKS + """
SELECT genre, CAST(rank AS INTEGER) AS rank, id, title, views FROM (
  SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY views DESC, id) AS rank,
         id, title, views
  FROM books_loaded
) WHERE rank <= 3"""

BOOKS_TITLE_AUTHOR_COMPONENTS = "WITH RECURSIVE " + BOOKS_LOADED + """,
links AS (
  SELECT a.id AS src, b.id AS dst FROM books_loaded a JOIN books_loaded b ON a.title = b.title
  UNION
  SELECT a.id, b.id FROM books_loaded a JOIN books_loaded b ON a.author = b.author
),
reach(src, dst) AS (
  SELECT id, id FROM books_loaded
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
),
comp AS (SELECT src AS id, min(dst) AS component FROM reach GROUP BY src)
SELECT id, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""

BOOK_SALES_JOB = _WITH_SALES + "SELECT id, title, price, place, date FROM sales_loaded"

SALES_AVG_PRICE_BY_GENRE = _WITH_SALES + """
SELECT genre, avg(price) AS avg_price FROM pairs GROUP BY genre
ORDER BY avg_price DESC NULLS LAST, genre DESC NULLS LAST"""

SALES_BY_GENRE_PLACE = _WITH_SALES + """
SELECT genre, place, count(*) AS sales_count FROM pairs GROUP BY genre, place
ORDER BY genre ASC NULLS FIRST, sales_count DESC, place DESC NULLS LAST"""

SALES_OF_MOST_VIEWED = _WITH_SALES + """
SELECT b.title, b.views, count(s.id) AS sales_count
FROM books_loaded b LEFT JOIN sales_loaded s ON b.title = s.title
GROUP BY b.title, b.views
ORDER BY views DESC, title DESC LIMIT 5"""

SALES_TOTAL_BY_AUTHOR = _WITH_SALES + """
SELECT author, sum(price) AS total_sales FROM pairs GROUP BY author
ORDER BY total_sales DESC NULLS LAST, author DESC NULLS LAST"""

BOOKS_WITHOUT_SALES = _WITH_SALES + """
SELECT id, title, author, views FROM books_loaded b
WHERE NOT EXISTS (SELECT 1 FROM sales_loaded s WHERE s.title = b.title)"""

SALES_ORPHAN_TITLES = _WITH_SALES + """
SELECT title, count(*) AS sales_count, sum(price) AS amount FROM sales_loaded s
WHERE NOT EXISTS (SELECT 1 FROM books_loaded b WHERE b.title = s.title)
GROUP BY title"""

SALES_TITLE_FANOUT = _WITH_SALES + """
SELECT b.title, b.books, s.sales, b.books * s.sales AS pairs
FROM (SELECT title, count(*) AS books FROM books_loaded GROUP BY title HAVING count(*) >= 2) b
JOIN (SELECT title, count(*) AS sales FROM sales_loaded GROUP BY title) s ON b.title = s.title"""

SALES_BY_PLACE = _WITH_SALES + """
SELECT place, count(*) AS sales_count, sum(price) AS amount, avg(price) AS avg_price
FROM sales_loaded GROUP BY place"""

BOOKS_QUARANTINE = """
SELECT 'books' AS source, book_ref AS ref, 1 AS record_no,
       CASE WHEN pages IS NULL THEN 'pages' WHEN published_year IS NULL THEN 'published_year'
            ELSE 'views' END AS field,
       'missing' AS problem
FROM books WHERE pages IS NULL OR published_year IS NULL OR views IS NULL"""

SALES_QUARANTINE = f"""
SELECT 'book_sales' AS source, sale_ref AS ref, 1 AS record_no, 'price' AS field,
       CASE WHEN price IS NULL THEN 'missing' ELSE 'unreadable' END AS problem
FROM (SELECT DISTINCT sale_ref, price FROM book_sales)
WHERE price IS NULL OR NOT regexp_full_match(trim(price), '{NUMBER_RE}')"""

BOOK_SALES_DEDUP = "SELECT DISTINCT sale_ref, title, price, place, date FROM book_sales"

SALES_MONTHLY_BY_PLACE = _WITH_SALES + """
SELECT date_trunc('month', coalesce(try_strptime(date, '%Y-%m-%d'), try_strptime(date, '%d.%m.%Y')))::DATE
         AS month,
       place, count(*) AS sales_count, sum(price) AS amount
FROM sales_loaded GROUP BY ALL"""


BOOK_BESTSELLERS_WEEKLY = _WITH_SALES + """,
dated AS (
  SELECT title, price,
         coalesce(try_strptime(date, '%Y-%m-%d'), try_strptime(date, '%d.%m.%Y'))::DATE AS day
  FROM sales_loaded
),
weekly AS (
  SELECT date_trunc('week', day)::DATE AS week_start, title, count(*) AS sales, sum(price) AS amount
  FROM dated WHERE day IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY sales DESC, title) AS INTEGER) AS rank
  FROM weekly
)
SELECT r.week_start, r.rank, r.title, r.sales, r.amount, p.rank AS previous_rank,
       (SELECT count(*) FROM ranked q
        WHERE q.title = r.title AND q.week_start <= r.week_start AND q.rank <= 10) AS weeks_listed
FROM ranked r LEFT JOIN ranked p ON p.title = r.title AND p.week_start = r.week_start - 7
WHERE r.rank <= 10"""

BOOK_SALES_TITLE_REPAIR = _WITH_SALES + """,
keyed AS (
  SELECT lower(regexp_replace(title, '^\\s+|\\s+$', '', 'g')) AS key, title FROM books_loaded
)
SELECT id, title, price,
       CASE match WHEN 'exact' THEN title
                  WHEN 'repaired' THEN (SELECT min(k.title) FROM keyed k WHERE k.key = m.key) END AS book_title,
       match
FROM (
  SELECT s.*, CASE WHEN s.title IN (SELECT title FROM books_loaded) THEN 'exact'
                   WHEN n = 1 THEN 'repaired' WHEN n > 1 THEN 'ambiguous' ELSE 'none' END AS match
  FROM (SELECT *, lower(regexp_replace(title, '^\\s+|\\s+$', '', 'g')) AS key FROM sales_loaded) s
  LEFT JOIN (SELECT key, count(DISTINCT title) AS n FROM keyed GROUP BY key) USING (key)
) m"""


BOOK_SALES_FORECAST = _WITH_SALES + """,
dated AS (
  SELECT title, coalesce(try_strptime(date, '%Y-%m-%d'), try_strptime(date, '%d.%m.%Y'))::DATE AS day FROM sales_loaded
),
bounds AS (SELECT min(day) AS first, max(day) AS last FROM dated)
SELECT title,
       count(*) FILTER (day <= last - 28) * 28.0::DOUBLE / greatest(1, last - first + 1 - 28) AS predicted,
       count(*) FILTER (day > last - 28) AS actual,
       count(*) * 28.0::DOUBLE / (last - first + 1) AS forecast
FROM dated, bounds WHERE day IS NOT NULL GROUP BY title, first, last"""
