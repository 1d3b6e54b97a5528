"""DuckDB SQL stating what the product load, the replay and the product reports return.

The replay here is a step-by-step recursive query: each recursion applies a
name's next log entry to every product of that name, exactly as the log
reads, with no closed form.  The loaded products and the numbered steps are
materialized once, so the recursion does not re-derive them at every step.  It is the independent statement the
aggregate-based Spark replay is tested against.
"""

from stockroom.plans.books_sql import BOOKS_QUARANTINE, NUMBER_RE, SALES_QUARANTINE
from stockroom.plans.songs_sql import KV, SONG_PACKS_QUARANTINE, SONG_TEXT_QUARANTINE, SONGS, _long, _num, _pivot

PRODUCT_FIELDS = ["name", "price", "quantity", "category", "fromCity", "isAvailable", "views"]

KNOWN_METHODS = "('price_abs', 'price_percent', 'quantity_add', 'quantity_sub', 'available', 'remove')"
NUMERIC_METHODS = "('price_abs', 'price_percent', 'quantity_add', 'quantity_sub')"

PRODUCTS = KV + "," + _pivot("product_blocks", PRODUCT_FIELDS, "product_text") + f""",
products_loaded AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY block_ref, record_no) AS id, name,
         CASE WHEN CAST(price AS DOUBLE) <= 0 THEN 0.0 ELSE CAST(price AS DOUBLE) END AS price,
         {_long('quantity')} AS quantity, category, "fromCity",
         coalesce("isAvailable" = 'True', false) AS "isAvailable",
         {_long('views')} AS views, CAST(0 AS BIGINT) AS update_counter,
         file, block_ref, record_no
  FROM product_text
  WHERE (price IS NULL OR {_num('price')}) AND {_num('quantity')} AND {_num('views')}
),
entries AS (SELECT DISTINCT seq, name, method, param, changed_at FROM product_changes),
classified AS MATERIALIZED (
  SELECT e.seq, e.name, e.method, e.param, e.changed_at,
         CASE WHEN e.method NOT IN {KNOWN_METHODS} THEN 'unknown_method'
              WHEN e.method IN {NUMERIC_METHODS}
                   AND NOT coalesce(regexp_full_match(trim(e.param), '{NUMBER_RE}'), false)
                THEN 'bad_param'
              WHEN NOT EXISTS (SELECT 1 FROM products_loaded p WHERE p.name = e.name) THEN 'unknown_name'
              WHEN e.seq > (SELECT min(r.seq) FROM entries r
                            WHERE r.name = e.name AND r.method = 'remove') THEN 'after_remove'
              ELSE 'applied' END AS status
  FROM entries e
),
steps AS MATERIALIZED (
  SELECT name, method, param,
         row_number() OVER (PARTITION BY name ORDER BY seq) AS step
  FROM classified WHERE status IN ('applied', 'after_remove')
),
replay(id, name, price, quantity, available, counter, gone, step) AS (
  SELECT id, name, price, quantity, "isAvailable", update_counter, false, CAST(0 AS BIGINT)
  FROM products_loaded
  UNION ALL
  SELECT r.id, r.name,
         CASE s.method
           WHEN 'price_abs' THEN CASE WHEN CAST(trim(s.param) AS DOUBLE) <= 0 THEN 0.0
                                      ELSE CAST(trim(s.param) AS DOUBLE) END
           WHEN 'price_percent' THEN
             CASE WHEN r.price * (1 + CAST(trim(s.param) AS DOUBLE) / 100.0) <= 0 THEN 0.0
                  ELSE r.price * (1 + CAST(trim(s.param) AS DOUBLE) / 100.0) END
           ELSE r.price END,
         CASE s.method
           WHEN 'quantity_add' THEN r.quantity + {_long('trim(s.param)')}
           WHEN 'quantity_sub' THEN r.quantity - {_long('trim(s.param)')}
           ELSE r.quantity END,
         CASE WHEN s.method = 'available' THEN coalesce(s.param = 'True', false) ELSE r.available END,
         r.counter + CASE WHEN s.method = 'remove' THEN 0 ELSE 1 END,
         s.method = 'remove',
         r.step + 1
  FROM replay r JOIN steps s ON s.name = r.name AND s.step = r.step + 1
  WHERE NOT r.gone
),
products_after AS (
  SELECT p.id, p.name, f.price, f.quantity, p.category, p."fromCity",
         f.available AS "isAvailable", p.views, f.counter AS update_counter
  FROM (SELECT * FROM replay QUALIFY row_number() OVER (PARTITION BY id ORDER BY step DESC) = 1) f
  JOIN products_loaded p ON p.id = f.id
  WHERE NOT f.gone
)"""

_WITH = "WITH RECURSIVE " + PRODUCTS + "\n"

PRODUCT_BLOCKS_PARSE = "WITH " + KV + "," + _pivot("product_blocks", PRODUCT_FIELDS, "product_text") + """
SELECT block_ref, record_no, file, name, price, quantity, category, "fromCity", "isAvailable", views
FROM product_text"""

PRODUCTS_LOAD = _WITH + """
SELECT id, name, price, quantity, category, "fromCity", "isAvailable", views, update_counter
FROM products_loaded"""

PRODUCT_CHANGES_VALIDATE = _WITH + "SELECT seq, name, method, status FROM classified"

PRODUCTS_REPLAY = _WITH + "SELECT * FROM products_after"

PRODUCTS_MOST_UPDATED = _WITH + """
SELECT name, update_counter FROM products_after ORDER BY update_counter DESC, id LIMIT 10"""

PRODUCTS_PRICE_BY_CATEGORY = _WITH + """
SELECT category, sum(price) AS sum_price, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS avg_price, count(*) AS count
FROM products_after GROUP BY category"""

PRODUCTS_QUANTITY_BY_CATEGORY = _WITH + """
SELECT category, CAST(sum(quantity) AS BIGINT) AS sum_quantity, min(quantity) AS min_quantity,
       max(quantity) AS max_quantity, avg(quantity) AS avg_quantity
FROM products_after GROUP BY category"""

PRODUCTS_CHEAP = _WITH + """
SELECT name, price, quantity, category FROM products_after WHERE price < 100 ORDER BY id"""

PRODUCTS_NEGATIVE_STOCK = _WITH + """
SELECT id, name, quantity, update_counter FROM products_after WHERE quantity < 0"""

PRODUCTS_STOCK_BY_CITY = _WITH + """
SELECT "fromCity", count(*) AS products, CAST(sum(quantity) AS BIGINT) AS sum_quantity,
       count(*) FILTER (WHERE quantity < 0) AS negative_stock,
       count(*) FILTER (WHERE "isAvailable") AS available
FROM products_after GROUP BY "fromCity\""""

PRODUCTS_SHARED_NAMES = _WITH + """
SELECT name, count(*) AS products, count(DISTINCT category) AS categories, min(id) AS min_id
FROM products_loaded GROUP BY name HAVING count(*) >= 2"""

PRODUCTS_CATEGORY_BEFORE_AFTER = _WITH + """
SELECT b.category, b.count_before, b.avg_price_before,
       coalesce(a.count_after, 0) AS count_after, a.avg_price_after
FROM (SELECT category, count(*) AS count_before, avg(price) AS avg_price_before
      FROM products_loaded GROUP BY category) b
LEFT JOIN (SELECT category, count(*) AS count_after, avg(price) AS avg_price_after
           FROM products_after GROUP BY category) a
  ON b.category IS NOT DISTINCT FROM a.category"""

PRODUCTS_REPLAY_DIFF = _WITH + """
SELECT l.id, l.name,
       CASE WHEN a.id IS NULL THEN 'removed'
            WHEN l.price IS DISTINCT FROM a.price OR l.quantity IS DISTINCT FROM a.quantity
                 OR l."isAvailable" IS DISTINCT FROM a."isAvailable" THEN 'changed'
            ELSE 'unchanged' END AS status,
       l.price AS price_before, a.price AS price_after,
       l.quantity AS quantity_before, a.quantity AS quantity_after,
       l."isAvailable" AS available_before, a."isAvailable" AS available_after,
       a.update_counter
FROM products_loaded l LEFT JOIN products_after a ON l.id = a.id"""

PRODUCT_REMOVALS = _WITH + """
SELECT p.id, p.name, r.removed_seq
FROM products_loaded p
JOIN (SELECT name, min(seq) AS removed_seq FROM entries WHERE method = 'remove' GROUP BY name) r
  ON p.name = r.name"""

PRODUCT_STOCK_NET_CHANGE = _WITH + f"""
SELECT name,
       CAST(sum(CASE WHEN method = 'quantity_add' THEN {_long('trim(param)')}
                     ELSE -{_long('trim(param)')} END) AS BIGINT) AS quantity_delta,
       count(*) AS quantity_entries
FROM classified WHERE status = 'applied' AND method IN ('quantity_add', 'quantity_sub')
GROUP BY name"""

PRODUCT_AVAILABILITY_LATEST = _WITH + """
SELECT name, max(seq) AS last_seq, arg_max(coalesce(param = 'True', false), seq) AS available,
       count(*) AS entries
FROM classified WHERE status = 'applied' AND method = 'available' GROUP BY name"""

PRODUCT_CHANGE_ACTIVITY = _WITH + f"""
SELECT name, count(*) AS entries,
       count(*) FILTER (WHERE method IN ('price_abs', 'price_percent')) AS price_entries,
       count(*) FILTER (WHERE method IN ('quantity_add', 'quantity_sub')) AS quantity_entries,
       count(*) FILTER (WHERE method = 'available') AS available_entries,
       count(*) FILTER (WHERE method = 'remove') AS remove_entries,
       count(*) FILTER (WHERE method NOT IN {KNOWN_METHODS}) AS other_entries,
       count(*) FILTER (WHERE status = 'applied') AS applied
FROM classified GROUP BY name"""

PRODUCT_CHANGES_TOP_NAMES = """
WITH entries AS (SELECT DISTINCT seq, name FROM product_changes)
SELECT name, count(*) AS entries, count(*) / (SELECT count(*) FROM entries) AS share
FROM entries GROUP BY name ORDER BY entries DESC, name DESC LIMIT 10"""

PRODUCT_CHANGES_LATE_ENTRIES = """
WITH entries AS (
  SELECT DISTINCT seq, name, method, changed_at FROM product_changes WHERE changed_at IS NOT NULL
),
running AS (
  SELECT *, max(changed_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS max_before
  FROM entries
)
SELECT seq, name, method, changed_at, max_before,
       CAST((epoch_us(max_before) - epoch_us(changed_at)) // 1000000 AS BIGINT) AS lateness
FROM running WHERE epoch_us(max_before) - epoch_us(changed_at) > CAST(6 * 3600 AS BIGINT) * 1000000"""

PRODUCT_PRICE_TRAIL = "WITH RECURSIVE " + PRODUCTS.replace(
    "steps AS MATERIALIZED (\n  SELECT name, method, param,",
    "steps AS MATERIALIZED (\n  SELECT name, method, param, seq,",
).replace(
    "replay(id, name, price, quantity, available, counter, gone, step) AS (\n"
    "  SELECT id, name, price, quantity, \"isAvailable\", update_counter, false, CAST(0 AS BIGINT)\n",
    "replay(id, name, price, quantity, available, counter, gone, step, seq, method) AS (\n"
    "  SELECT id, name, price, quantity, \"isAvailable\", update_counter, false, CAST(0 AS BIGINT),\n"
    "         CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR)\n",
).replace(
    "         s.method = 'remove',\n         r.step + 1\n",
    "         s.method = 'remove',\n         r.step + 1, s.seq, s.method\n",
) + """
SELECT id, seq, method, price AS price_after FROM replay
WHERE method IN ('price_abs', 'price_percent')"""

PRODUCTS_QUARANTINE = "WITH " + KV + "," + _pivot("product_blocks", PRODUCT_FIELDS, "product_text") + f"""
SELECT 'product_blocks' AS source, block_ref AS ref, record_no,
       CASE WHEN price IS NOT NULL AND NOT {_num('price')} THEN 'price'
            WHEN NOT {_num('quantity')} THEN 'quantity' ELSE 'views' END AS field,
       CASE WHEN price IS NOT NULL AND NOT {_num('price')} THEN 'unreadable'
            WHEN NOT {_num('quantity')} AND quantity IS NULL THEN 'missing'
            WHEN NOT {_num('quantity')} THEN 'unreadable'
            WHEN views IS NULL THEN 'missing' ELSE 'unreadable' END AS problem
FROM product_text
WHERE NOT ((price IS NULL OR {_num('price')}) AND {_num('quantity')} AND {_num('views')})"""

PRODUCT_CHANGES_DEDUP = "SELECT DISTINCT seq, name, method, param, changed_at FROM product_changes"

PRODUCT_CHANGES_HOURLY = """
WITH entries AS (
  SELECT DISTINCT seq, method, changed_at FROM product_changes WHERE changed_at IS NOT NULL
),
running AS (
  SELECT *, max(changed_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS max_before
  FROM entries
)
SELECT date_trunc('hour', changed_at) AS window_start,
       date_trunc('hour', changed_at) + INTERVAL 1 HOUR AS window_end,
       method, count(*) AS entries
FROM running
WHERE max_before IS NULL
   OR epoch_us(max_before) - epoch_us(changed_at) <= CAST(6 * 3600 AS BIGINT) * 1000000
GROUP BY ALL"""

_SONGS_AFTER_KV = SONGS[len(KV) + 1 :]

INGEST_FILE_SUMMARY = "WITH RECURSIVE " + PRODUCTS + "," + _SONGS_AFTER_KV + """
SELECT 'song_blocks' AS source, t.file, count(*) AS records, count(y.block_ref) AS loaded,
       count(*) - count(y.block_ref) AS quarantined
FROM song_text t LEFT JOIN song_text_typed y ON t.block_ref = y.block_ref AND t.record_no = y.record_no
GROUP BY t.file
UNION ALL
SELECT 'song_packs', p.file, count(*), count(t.pack_ref), count(*) - count(t.pack_ref)
FROM song_packs p LEFT JOIN packs_typed t ON p.pack_ref = t.pack_ref
GROUP BY p.file
UNION ALL
SELECT 'product_blocks', t.file, count(*), count(l.block_ref), count(*) - count(l.block_ref)
FROM product_text t LEFT JOIN products_loaded l ON t.block_ref = l.block_ref AND t.record_no = l.record_no
GROUP BY t.file"""

PRODUCTS_STATE_AS_OF_MIDDLE = "WITH RECURSIVE " + PRODUCTS.replace(
    "entries AS (SELECT DISTINCT seq, name, method, param, changed_at FROM product_changes)",
    "entries AS (SELECT DISTINCT seq, name, method, param, changed_at FROM product_changes\n"
    "  WHERE seq <= (SELECT (min(seq) + max(seq)) // 2 FROM product_changes))",
) + "\nSELECT * FROM products_after"

PRODUCT_CHANGES_COMPACT = "WITH RECURSIVE " + PRODUCTS + f""",
applied AS (SELECT * FROM classified WHERE status = 'applied'),
last_abs AS (SELECT name, max(seq) AS abs_seq FROM applied WHERE method = 'price_abs' GROUP BY name),
summary AS (
  SELECT a.name,
         bool_or(a.method = 'remove') AS removed,
         arg_max(CASE WHEN TRY_CAST(trim(a.param) AS DOUBLE) <= 0 THEN 0.0 ELSE TRY_CAST(trim(a.param) AS DOUBLE) END,
                 a.seq) FILTER (WHERE a.method = 'price_abs') AS base_price,
         list(TRY_CAST(trim(a.param) AS DOUBLE) ORDER BY a.seq)
           FILTER (WHERE a.method = 'price_percent' AND (l.abs_seq IS NULL OR a.seq > l.abs_seq)) AS percents,
         CAST(sum(CASE a.method
                    WHEN 'quantity_add' THEN CAST(trunc(TRY_CAST(trim(a.param) AS DOUBLE)) AS BIGINT)
                    WHEN 'quantity_sub' THEN -CAST(trunc(TRY_CAST(trim(a.param) AS DOUBLE)) AS BIGINT)
                    ELSE 0 END) AS BIGINT)
           AS quantity_delta,
         arg_max(coalesce(a.param = 'True', false), a.seq) FILTER (WHERE a.method = 'available') AS available,
         count(*) FILTER (WHERE a.method <> 'remove') AS applied
  FROM applied a LEFT JOIN last_abs l ON a.name = l.name
  GROUP BY a.name
)
SELECT name, removed,
       CASE WHEN removed THEN NULL ELSE base_price END AS base_price,
       CASE WHEN removed THEN NULL ELSE coalesce(percents, CAST([] AS DOUBLE[])) END AS percents,
       CASE WHEN removed THEN NULL ELSE quantity_delta END AS quantity_delta,
       CASE WHEN removed THEN NULL ELSE available END AS available,
       applied
FROM summary"""


PRODUCTS_HISTORY = _WITH + """,
step_seqs AS (
  SELECT name, seq, row_number() OVER (PARTITION BY name ORDER BY seq) AS step
  FROM classified WHERE status IN ('applied', 'after_remove')
)
SELECT r.id, r.counter AS version, r.name, r.price, r.quantity, r.available AS "isAvailable",
       s.seq AS valid_from, n.seq AS valid_to
FROM replay r
LEFT JOIN step_seqs s ON s.name = r.name AND s.step = r.step
LEFT JOIN step_seqs n ON n.name = r.name AND n.step = r.step + 1
WHERE NOT r.gone"""

PRODUCTS_PRICE_CHANGE_SUMMARY = _WITH + """
SELECT p.id, p.name,
       (SELECT count(*) FROM classified c
        WHERE c.name = p.name AND c.status = 'applied' AND c.method IN ('price_abs', 'price_percent'))
         AS price_entries,
       CASE WHEN p.price > 0 THEN a.price / p.price END AS price_ratio
FROM products_loaded p LEFT JOIN products_after a ON a.id = p.id"""


_HISTORY = PRODUCTS_HISTORY.replace(")\nSELECT r.id", "),\nhistory AS (SELECT r.id") + ")"

PRODUCTS_STOCKOUT_PERIODS = _HISTORY + """,
flagged AS (
  SELECT *, coalesce(lag(quantity) OVER w, 1) > 0 AND quantity <= 0 AS begins
  FROM history WINDOW w AS (PARTITION BY id ORDER BY version)
),
numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY id ORDER BY version) AS period FROM flagged
),
periods AS (
  SELECT id, name, arg_min_null(valid_from, version) AS from_seq, arg_max_null(valid_to, version) AS to_seq,
         min(quantity) AS lowest_quantity
  FROM numbered WHERE quantity <= 0 GROUP BY id, name, period
)
SELECT p.id, p.name, from_seq, to_seq, f.changed_at AS from_at, t.changed_at AS to_at,
       CASE WHEN to_seq IS NULL THEN 'open' WHEN t.method = 'remove' THEN 'removed' ELSE 'restocked' END AS outcome,
       lowest_quantity
FROM periods p LEFT JOIN entries f ON f.seq = from_seq LEFT JOIN entries t ON t.seq = to_seq"""

PRODUCTS_MARKDOWN_REMOVALS = _HISTORY + """,
priced AS (
  SELECT h.id, h.name, h.valid_from AS seq, h.price AS price_after,
         lag(h.price) OVER (PARTITION BY h.id ORDER BY h.version) AS price_before,
         coalesce(e.method LIKE 'price_%', false) AS price_entry
  FROM history h LEFT JOIN entries e ON e.seq = h.valid_from
),
trail AS (SELECT *, coalesce(price_after < price_before, false) AS cut FROM priced WHERE price_entry),
runs AS (
  SELECT * FROM trail t
  WHERE cut AND seq > coalesce((SELECT max(seq) FROM trail o WHERE o.id = t.id AND NOT o.cut), -1)
),
removed AS (SELECT name, min(seq) AS removed_seq FROM entries WHERE method = 'remove' GROUP BY name)
SELECT id, r.name, count(*) AS cuts, min(seq) AS first_cut_seq, removed_seq,
       arg_min(price_before, seq) AS price_before, arg_max(price_after, seq) AS price_last
FROM runs r JOIN removed USING (name) GROUP BY id, r.name, removed_seq HAVING count(*) >= 2"""

PRODUCTS_CATEGORY_DAILY = _HISTORY + """,
timed AS (SELECT seq, CAST(max(changed_at) OVER (ORDER BY seq) AS DATE) AS day FROM entries),
days AS (
  SELECT coalesce(day, (SELECT min(day) FROM timed)) AS day, max(seq) AS last_seq FROM timed GROUP BY 1
),
categories AS (SELECT DISTINCT category FROM products_loaded),
closing AS (
  SELECT d.day, p.category, h.price, h.quantity
  FROM days d JOIN history h
    ON (valid_from IS NULL OR valid_from <= last_seq) AND (valid_to IS NULL OR valid_to > last_seq)
  JOIN products_loaded p ON p.id = h.id
)
SELECT d.day, c.category, count(x.quantity) AS products, CAST(coalesce(sum(x.quantity), 0) AS BIGINT) AS sum_quantity,
       min(x.price) AS min_price, max(x.price) AS max_price, avg(x.price) AS avg_price
FROM days d CROSS JOIN categories c
LEFT JOIN closing x ON x.day = d.day AND x.category IS NOT DISTINCT FROM c.category
GROUP BY ALL"""

INGEST_QUARANTINE = "\nUNION ALL\n".join(
    f"SELECT * FROM ({part})"
    for part in (
        BOOKS_QUARANTINE,
        SALES_QUARANTINE,
        SONG_TEXT_QUARANTINE,
        SONG_PACKS_QUARANTINE,
        PRODUCTS_QUARANTINE,
    )
)
