"""Small hand-checked inputs with expected results worked out by hand."""

import datetime as dt

import pytest

from feed_rows import feed_frame
from ordertide.operators import clean as C
from ordertide.operators import kpis as K
from ordertide.operators import rfm as R

GOLDEN = [
    (1, 1, "2025-03-01T09:00:00", "100.00", "Books", 0, "CARD"),
    (2, 2, "2025-03-01T12:00:00", "40.50", "Home", 1, "UPI"),
    (3, 1, "2025-03-01T18:00:00", "60.00", "Home", 0, "CARD"),
    (4, 3, "2025-03-01T23:59:59", "20.00", "Books", 0, "COD"),
    (5, 4, "2025-03-02T00:00:00", "300.00", "Sports", 1, "WALLET"),
    (6, 3, "2025-03-02T06:00:00", "30.00", None, 0, "CARD"),
    (7, 5, "2025-03-02T15:00:00", "25.00", "Books", 0, "UPI"),
    (8, 1, "2025-03-02T20:00:00", "45.02", "Sports", 0, "CARD"),
    (9, 5, "2025-03-04T00:00:00", "25.00", "Home", 1, "UPI"),
    (10, 6, "2025-03-04T08:00:00", "70.00", "Books", 0, "CARD"),
    (10, 6, "2025-03-04T08:00:00", "70.00", "Books", 0, "CARD"),
    (11, 6, "2025-03-04T11:52:48.900", "11.50", "Home", 0, "CARD"),
    (12, 7, "2025-03-04T06:00:00", "15.00", "Sports", 0, "COD"),
    (13, 1, "2025-03-04T12:00:00", "200.00", "Sports", 1, "CARD"),
]

D = dt.date


@pytest.fixture(scope="module")
def orders(spark):
    return C.clean_orders(feed_frame(spark, GOLDEN)).cache()


def test_all_rows_survive(orders):
    assert orders.count() == 14


def test_daily_kpis_in_date_order(orders):
    got = [tuple(r) for r in K.daily_kpis(orders).collect()]
    assert got == [
        (D(2025, 3, 1), 220.5, 4, 3, 55.13),
        (D(2025, 3, 2), 400.02, 4, 4, 100.01),
        (D(2025, 3, 4), 391.5, 6, 4, 65.25),
    ]


def test_category_daily_null_first(orders):
    got = [tuple(r) for r in K.category_daily(orders).collect()]
    assert got == [
        (D(2025, 3, 1), "Books", 120.0, 2),
        (D(2025, 3, 1), "Home", 100.5, 2),
        (D(2025, 3, 2), None, 30.0, 1),
        (D(2025, 3, 2), "Books", 25.0, 1),
        (D(2025, 3, 2), "Sports", 345.02, 2),
        (D(2025, 3, 4), "Books", 140.0, 2),
        (D(2025, 3, 4), "Home", 36.5, 2),
        (D(2025, 3, 4), "Sports", 215.0, 2),
    ]


def filters_frame(spark, rows):
    return spark.createDataFrame(rows, "filter_id bigint, name string, start_date date, end_date date, categories array<string>")


def test_exact_cutoffs(orders):
    m = R.customer_metrics(orders)
    got = {(r.metric, r.probability): r.cutoff for r in R.cutoffs(m).collect()}
    assert [got[("frequency", p)] for p in (0.2, 0.4, 0.6, 0.8)] == [1, 1, 2, 3]
    assert [got[("monetary", p)] for p in (0.2, 0.4, 0.6, 0.8)] == [40.5, 50.0, 151.5, 300.0]
    assert [got[("recency_days", p)] for p in (0.2, 0.4, 0.6, 0.8)] == [0.01, 0.25, 2.25, 2.5]


def test_rfm_scores(orders):
    got = {r.user_id: (r.frequency, r.monetary, r.recency_days, r.RFM) for r in R.rfm_scores(orders).collect()}
    assert got == {
        1: (4, 405.02, 0.0, "555"),
        2: (1, 40.5, 3.0, "111"),
        3: (2, 50.0, 2.25, "332"),
        4: (1, 300.0, 2.5, "214"),
        5: (2, 50.0, 0.5, "332"),
        6: (3, 151.5, 0.01, "543"),
        7: (1, 15.0, 0.25, "411"),
    }


def test_heatmap_half_even_and_top_customers(orders):
    scores = R.rfm_scores(orders)
    grid = [tuple(r) for r in R.rfm_heatmap(scores).collect()]
    assert grid == [
        (5, None, None, None, 152.0, 405.0),
        (4, 15.0, None, None, None, None),
        (3, None, None, 50.0, None, None),
        (2, 300.0, None, None, None, None),
        (1, 40.0, None, None, None, None),
    ]
    assert [r.user_id for r in R.top_customers(scores, n=4).collect()] == [1, 4, 6, 3]


def test_single_customer_scores_511(spark):
    one = C.clean_orders(feed_frame(spark, [(1, 9, "2025-01-01T00:00:00", "5.00", "A", 0, "X")]))
    assert [r.RFM for r in R.rfm_scores(one).collect()] == ["511"]


# A made-up delivery with one fault per line.
DIRTY = [
    ("1", "1", "2025-03-01T10:00:00", "10.00", "Books", "0", "CARD"),
    ("2", "1", "2025-03-01T10:00:00", "0", "Books", "0", "CARD"),
    ("3", "1", "2025-03-01T10:00:00", "-5.00", "Books", "0", "CARD"),
    ("4", "1", "not-a-time", "10.00", "Books", "0", "CARD"),
    ("5", "1", "2025-02-30T10:00:00", "10.00", "Books", "0", "CARD"),
    (None, "1", "2025-03-01T10:00:00", "10.00", "Books", "0", "CARD"),
    ("7", None, "2025-03-01T10:00:00", "10.00", "Books", "0", "CARD"),
    ("8", "1", "2025-03-01T10:00:00", "ten", "Books", "0", "CARD"),
    ("9", "1", "2025-03-01T10:00:00", "NaN", "Books", "0", "CARD"),
    ("10", "1", "2025-03-01T10:00:00", "Inf", "Books", "0", "CARD"),
    ("11", "1", "2025-03-01T10:00:00", "10.00", None, "0", "CARD"),
    ("12", "1", "2025-03-01T10:00:00", "10.00", "Books", None, None),
    ("14", "1", "2025-03-01T10:00:00", "10.00", "Books", "yes", "CARD"),
    ("15", "1", "2025-03-01T23:30:00-02:00", "10.00", "Books", "0", "CARD"),
    ("16", "3000000000", "2025-03-01T10:00:00", "10.00", "Books", "0", "CARD"),
    ("17", "1", "10:00:00", "10.00", "Books", "0", "CARD"),
    ("ORD-18", "1", "2025-03-01T10:00:00", "10.00", "Books", "0", "CARD"),
    ("19", "guest", "2025-03-01T10:00:00", "10.00", "Books", "0", "CARD"),
]


def test_dirty_lines_split_into_clean_and_rejected(spark):
    feed = feed_frame(spark, DIRTY)
    kept = sorted(r.order_id for r in C.clean_orders(feed).collect())
    assert kept == [1, 11, 12, 14, 15, 16]
    reasons = {r.order_id: r.reason for r in C.rejected_orders(feed).collect()}
    assert reasons == {
        "2": "non_positive_amount",
        "3": "non_positive_amount",
        "4": "bad_ts",
        "5": "bad_ts",
        None: "missing_order_id",
        "7": "missing_user_id",
        "8": "bad_amount",
        "9": "bad_amount",
        "10": "bad_amount",
        "17": "bad_ts",
        "ORD-18": "missing_order_id",
        "19": "missing_user_id",
    }
    assert C.clean_orders(feed).count() + C.rejected_orders(feed).count() == feed.count()
    day = {r.order_id: r.date for r in K.with_order_day(C.clean_orders(feed)).collect()}
    assert day[15] == D(2025, 3, 2)


def test_empty_input_gives_empty_tables(spark):
    feed = feed_frame(spark, [("x", "1", "bad", "1", "A", "0", "X")])
    o = C.clean_orders(feed)
    assert K.daily_kpis(o).count() == 0
    assert R.rfm_scores(o).count() == 0
    assert C.order_count(o).first().orders == 0
    assert tuple(K.date_bounds(o).first()) == (None, None)
