"""Rolling summaries within their bounds, and title suggestions against all pairs."""

import math
from collections import defaultdict

from frames import data_dir

from stockroom.jobs import sales as jobs
from stockroom.plans import sale_trends
from stockroom.plans.sales import title_suggestions


def test_windows_are_answered_from_daily_summaries(spark):
    source = data_dir("sf0.01")
    dated = sale_trends.dated_sales(jobs.loads.sales(spark, source, numbered=False).table).collect()
    by_day = defaultdict(list)
    for r in dated:
        by_day[r.day].append(r)
    got = jobs.book_sales_rolling_summary(spark, source).collect()
    assert {r.day for r in got} == set(by_day)
    for r in got:
        inside = [s for day, rows in by_day.items() if 0 <= (r.day - day).days < 28 for s in rows]
        prices, n = sorted(s.price for s in inside), len(inside)
        assert r.sales == n and math.isclose(r.amount, sum(prices))
        assert abs(r.titles / len({s.title for s in inside}) - 1) <= 0.05
        for q, price in ((0.5, r.p50), (0.9, r.p90)):
            first, last = prices.index(price) + 1, n - prices[::-1].index(price)
            rank, room = math.ceil(q * n), 0.01 * n + 1
            assert first - room <= rank <= last + room


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_match_all_pairs(spark):
    """Titles are made up, short and long, with case, white space and characters outside the basic plane."""
    titles = ["", "a", "Ab", "The River", "the river", "The Rivers", "Война и мир", "мир", "x😀y", "The quiet hill " * 9]
    sold = ["b", "abc", "THE RIVER", "The Rver ", "teh river", "Воина и мир", "x😁y", "zzzzzzzz", "he quiet hill " * 9, "The River", "  "]
    books = spark.createDataFrame([(t,) for t in titles + ["мир"]], "title string")
    sales = spark.createDataFrame([(t, 1.0) for t in sold + ["b"]], "title string, price double")
    for limit in (0, 1, 2, 3):
        want = []
        for title in sorted(set(sold) - set(titles)):
            near = sorted((_edits(title.lower(), t.lower()), t) for t in set(titles))
            near = [x for x in near if x[0] <= limit]
            best = (near[0][1], near[0][0]) if near else (None, None)
            want.append((title, 1 + (title == "b"), *best, len(near)))
        assert sorted(tuple(r) for r in title_suggestions(books, sales, limit).collect()) == want


def test_the_forecast_beats_repeating_the_last_period(spark):
    table = jobs.loads.sales(spark, data_dir("sf0.01"), numbered=False).table
    error = sale_trends.forecast_error(sale_trends.forecast_titles(table)).first()
    assert error.forecast_error <= error.repeat_error
