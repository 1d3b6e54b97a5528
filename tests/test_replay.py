"""The replay against hand-worked cases and a sequential model of the log."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockroom.functions.scalars import to_long
from stockroom.operators import replay as rp
from stockroom.plans.products import replayed

PRODUCTS_DDL = (
    "id bigint, name string, price double, quantity bigint, isAvailable boolean, update_counter bigint"
)
LOG_DDL = "seq bigint, name string, method string, param string"

PRODUCTS = [
    (1, "a", 100.0, 10, True, 0),
    (2, "b", 50.0, 5, False, 0),
    (3, "b", 20.0, 1, True, 0),
    (4, "c", 10.0, 1, True, 0),
    (5, "d", 0.0, 2, True, 0),
    (6, "e", None, 7, True, 0),
    (7, "f", 0.0, 4, True, 0),
]
LOG = [
    (1, "a", "price_percent", "50"),
    (2, "a", "price_abs", "40"),
    (3, "b", "quantity_sub", "3"),
    (4, "a", "price_percent", "-25"),
    (5, "c", "remove", None),
    (6, "c", "price_abs", "5"),
    (7, "b", "available", "True"),
    (8, "d", "price_abs", "8"),
    (9, "d", "price_percent", "-150"),
    (10, "d", "price_percent", "-200"),
    (11, "e", "price_percent", "10"),
    (12, "a", "available", "true"),
    (13, "a", "unknown", "1"),
    (14, "z", "quantity_add", "1"),
    (15, "e", "quantity_add", "2.9"),
]
EXPECTED = [
    (1, "a", 30.0, 10, False, 4),
    (2, "b", 50.0, 2, True, 2),
    (3, "b", 20.0, -2, True, 2),
    (5, "d", 0.0, 2, True, 3),
    (6, "e", None, 9, True, 2),
    (7, "f", 0.0, 4, True, 0),
]


def test_hand_worked_log(spark):
    products = spark.createDataFrame(PRODUCTS, PRODUCTS_DDL)
    log = spark.createDataFrame(LOG + LOG[:3], LOG_DDL)  # the first three delivered twice
    got = sorted(tuple(r) for r in replayed(products, log).collect())
    assert got == EXPECTED


def test_statuses(spark):
    products = spark.createDataFrame(PRODUCTS, PRODUCTS_DDL)
    log = spark.createDataFrame(
        LOG + [(16, "a", "price_abs", "abc"), (17, "c", "remove", None)], LOG_DDL
    )
    got = {r.seq: r.status for r in rp.classify(rp.unique_entries(log), products).collect()}
    assert got[5] == "applied"
    assert got[6] == "after_remove"
    assert got[17] == "after_remove"
    assert got[13] == "unknown_method"
    assert got[14] == "unknown_name"
    assert got[16] == "bad_param"


def sequential(products, log):
    """The log applied one entry at a time, as a plain loop would."""
    rows = {p[0]: list(p) for p in products}
    for seq, name, method, param in sorted(set(log)):
        targets = [r for r in rows.values() if r[1] == name]
        if method == "remove":
            for r in targets:
                del rows[r[0]]
            continue
        if method not in rp.METHODS:
            continue
        if method in rp.NUMERIC_METHODS:
            try:
                p = float(param)
            except (TypeError, ValueError):
                continue
        for r in targets:
            if method == "price_abs":
                r[2] = max(p, 0.0)
            elif method == "price_percent":
                if r[2] is not None:
                    v = r[2] * (1 + p / 100.0)
                    r[2] = 0.0 if v <= 0 else v
            elif method == "quantity_add":
                r[3] += math.trunc(p)
            elif method == "quantity_sub":
                r[3] -= math.trunc(p)
            elif method == "available":
                r[4] = param == "True"
            r[5] += 1
    return sorted(tuple(r) for r in rows.values())


def test_steps_combine_over_spans_of_the_log(spark, monkeypatch):
    """Entries of one name, many spans apart, with a price set in the middle."""
    monkeypatch.setattr(rp, "SPAN_ENTRIES", 2)
    far = 1 << 40
    steps = [("price_percent", "50"), ("price_abs", "40"), ("price_percent", "-25"), ("quantity_add", "3"), ("available", "True")]
    log = [(n * far - far, "a", *step) for n, step in enumerate(steps * 2)] + [(7, "b", "price_percent", "-100")]
    products = [(1, "a", 100.0, 10, False, 0), (2, "b", 50.0, 5, False, 0)]
    got = replayed(spark.createDataFrame(products, PRODUCTS_DDL), spark.createDataFrame(log + log, LOG_DDL))
    assert sorted(tuple(r) for r in got.collect()) == sequential(products, log)


names = st.sampled_from(["a", "b", "c", "zz"])
methods = st.sampled_from(list(rp.METHODS) + ["discount", "Price_abs"])
params = st.one_of(
    st.integers(-250, 250).map(str),
    st.floats(-150, 150, allow_nan=False).map(lambda x: f"{x:.2f}"),
    st.sampled_from(["True", "False", "true", "abc", "", None]),
)
entries = st.lists(st.tuples(names, methods, params), min_size=0, max_size=40)
start_prices = st.lists(st.one_of(st.none(), st.floats(0, 500, allow_nan=False)), min_size=4, max_size=4)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=entries, prices=start_prices, parts=st.integers(1, 5))
def test_matches_sequential_model(spark, log, prices, parts):
    products = [
        (i + 1, name, prices[i], 10 * i, bool(i % 2), 0)
        for i, name in enumerate(["a", "a", "b", "c"])
    ]
    numbered = [(seq + 1, *e) for seq, e in enumerate(log)]
    df_p = spark.createDataFrame(products, PRODUCTS_DDL)
    # shuffled and split over several partitions: order must come from seq alone
    df_l = spark.createDataFrame(list(reversed(numbered)), LOG_DDL).repartition(parts)
    got = sorted(tuple(r) for r in replayed(df_p, df_l).collect())
    want = sequential(products, numbered)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0] and g[1] == w[1] and g[3:] == w[3:]
        if w[2] is None:
            assert g[2] is None
        else:
            assert math.isclose(g[2], w[2], rel_tol=1e-9, abs_tol=1e-9)


def test_replay_has_no_python(spark):
    products = spark.createDataFrame(PRODUCTS, PRODUCTS_DDL)
    log = spark.createDataFrame(LOG, LOG_DDL)
    plan = replayed(products, log)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_zero_price_stays_zero_under_any_rise(spark):
    products = spark.createDataFrame([(1, "a", 0.0)], "id bigint, name string, price double")
    df = products.select(
        rp.final_price(products.price, F.lit(False), F.lit(math.inf)).alias("huge"),
        rp.final_price(products.price, F.lit(False), F.lit(1.1**7000)).alias("long"),
        rp.final_price(products.price + 2, F.lit(False), F.lit(1.5)).alias("plain"),
    )
    assert tuple(df.first()) == (0.0, 0.0, 3.0)


def test_numbers_are_cut_toward_zero(spark):
    texts = {"2.99999999999": 2, "-0.99999999999": 0, "-7.9": -7, ".5": 0, "-.5": 0, "3.": 3, "+4": 4, "1.25e1": 12,
             "9223372036854775807": 2**63 - 1, "9223372036854775808": None, "abc": None, "1e": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", to_long("t").alias("n"))
    assert {r.t: r.n for r in df.collect()} == texts
