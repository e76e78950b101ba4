"""Cohorts, segment changes and double-counted orders, with results worked out by hand."""

import datetime

from feed_rows import feed_frame
from pyspark.sql import functions as F

from ordertide.operators import clean as C
from ordertide.operators import cohorts as H
from ordertide.operators import feed_quality as Q


def orders(spark, *rows):
    """Made-up orders: (user_id, ts, amount)."""
    lines = [(i, u, ts, a, "A", "0", "X") for i, (u, ts, a) in enumerate(rows)]
    return C.clean_orders(feed_frame(spark, lines))


def test_cohorts_keep_their_customers(spark):
    o = orders(
        spark,
        (1, "2024-01-31T23:59:59", "1.00"),
        (1, "2024-01-31T23:59:59", "1.00"),  # a repeated line adds revenue, no customer
        (2, "2024-01-01", "2.00"),
        (2, "2024-03-01T00:30:00+01:00", "4.00"),  # February in UTC
        (1, "2025-01-15", "8.00"),
        (3, "2024-02-10", "16.00"),
        (4, "1970-01-01T00:00:00", "32.00"),  # an unknown time
        (3, "1970-01-01T00:00:00", "64.00"),
    )
    jan, feb = datetime.date(2024, 1, 1), datetime.date(2024, 2, 1)
    assert sorted(tuple(r) for r in H.cohort_retention(H.customer_months(o)).collect()) == [
        (jan, 0, 2, 2, 1.0, 4.0),
        (jan, 1, 2, 1, 0.5, 4.0),
        (jan, 12, 2, 1, 0.5, 8.0),
        (feb, 0, 1, 1, 1.0, 16.0),
    ]


def changes(o):
    newest = o.agg(F.max("ts")).scalar()
    return {r.user_id: tuple(r)[1:] for r in H.segment_changes(H.two_snapshots(o, H.days_before(newest, 90))).collect()}


def test_segments_before_and_after(spark):
    old = [(u, f"2024-01-0{u}", "5.00") for u in range(1, 6) for _ in range(u)]  # user 5: newest, most orders
    o = orders(spark, *old, (6, "2024-06-30", "7.00"), (4, "2024-06-30", "1.00"), (4, "2024-06-30", "1.00"))
    got = changes(o)
    assert got[6] == (None, "new", 7.0)
    assert got[4] == ("other", "best", 22.0)
    assert got[5][0] == "best"
    assert 3 not in got  # "other" both times
    everyone_new = changes(orders(spark, (1, "2024-01-01", "1.00"), (2, "2024-02-01", "2.00")))
    assert {u: r[0] for u, r in everyone_new.items()} == {1: None, 2: None}


def test_orders_count_once_on_their_current_day(spark):
    # Made-up deliveries: order 1 is corrected to another day, order 2 is repeated, order 3 is redelivered broken.
    first = [(1, 1, "2025-03-01", "5.00", "A", "0", "X"), (2, 1, "2025-03-01", "3.00", "A", "0", "X"), (3, 1, "2025-03-02", "9.00", "A", "0", "X")]
    second = [(1, 1, "2025-03-02", "6.00", "A", "0", "X"), (2, 1, "2025-03-01", "3.00", "A", "0", "X"), (3, 1, "bad", "9.00", "A", "0", "X")]
    feed = feed_frame(spark, first, 1).unionByName(feed_frame(spark, second, 2)).unionByName(feed_frame(spark, [(4, 1, "2025-03-03", "1.00", "A", "0", "X")], 9))
    files = spark.createDataFrame([(1, 10), (2, 20)], "file_id long, t long").select("file_id", F.timestamp_seconds("t").alias("landed_at"))
    got = sorted(tuple(r) for r in Q.double_counted_revenue_by_day(C.clean_lines(feed), files).collect())
    assert got == [
        (datetime.date(2025, 3, 1), 11.0, 3, 3.0, 1),
        (datetime.date(2025, 3, 2), 15.0, 2, 15.0, 2),
        (datetime.date(2025, 3, 3), 1.0, 1, 1.0, 1),
    ]
