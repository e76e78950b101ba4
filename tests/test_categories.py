"""Category names, cross-selling and odd prices, with results worked out by hand."""

from feed_rows import feed_frame

from ordertide.operators import categories as G
from ordertide.operators import clean as C
from ordertide.operators import kpis as K


def orders(spark, *rows):
    """Made-up orders: (user_id, category, amount)."""
    return C.clean_orders(feed_frame(spark, [(i, u, "2025-03-01", a, c, "0", "X") for i, (u, c, a) in enumerate(rows)]))


def test_spellings_share_the_most_frequent_one(spark):
    o = orders(
        spark,
        (1, "Home Décor", "1"), (1, "Home Décor", "1"), (1, "home décor ", "2"), (2, "Home Decor", "4"),
        (1, "toys", "8"), (1, " Toys", "16"), (1, "a  b", "1"), (1, "a b", "1"), (1, None, "32"), (1, " ", "64"),
    )
    daily = K.category_daily(o, sort=False)
    got = G.merged_spellings(daily)
    assert {r.spelling: tuple(r)[1:] for r in got.collect()} == {
        "Home Décor": ("Home Décor", 2, 2.0),
        "home décor ": ("Home Décor", 1, 2.0),
        "Home Decor": ("Home Decor", 1, 4.0),
        "toys": (" Toys", 1, 8.0),
        " Toys": (" Toys", 1, 16.0),
        "a  b": ("a  b", 1, 1.0),
        "a b": ("a b", 1, 1.0),
        " ": (" ", 1, 64.0),
    }
    merged = {r.category: (r.revenue, r.orders) for r in G.category_daily_merged(daily, got).collect()}
    assert merged["Home Décor"] == (4.0, 3) and merged[" Toys"] == (24.0, 2) and merged[None] == (32.0, 1)
    assert len(merged) == 7


def test_cross_sell_counts_customers_once(spark):
    o = orders(spark, (1, "A", "1"), (1, "a", "1"), (1, "B", "1"), (2, "A", "1"), (2, "B", "1"), (3, "A", "1"), (4, "C", "1"), (5, None, "1"))
    got = G.category_cross_sell(G.customer_categories(o), G.merged_spellings(K.category_daily(o, sort=False)))
    assert sorted(tuple(r) for r in got.collect()) == [("A", "B", 3, 2, 2 / 3, (2 / 3) / (2 / 4)), ("B", "A", 2, 2, 1.0, 1.0 / (3 / 4))]


def test_odd_prices_of_each_category(spark):
    usual = [(1, c, str(p)) for c in ("A", None) for p in (10, 10, 20, 20)]
    o = orders(spark, *usual, (2, "A", "160"), (3, "A", "161"), (4, None, "1.25"), (5, None, "1.24"), (6, "B", "5"), (7, "B", "5"), (8, "B", "5"), (9, "B", "5"), (9, "B", "900"))
    got = {r.user_id: (r.category, r.amount, r.low, r.high) for r in G.suspicious_amounts(o).collect()}
    # A: 10 10 20 20 160 161 -> quartiles 10 and 160; null: 1.24 1.25 10 10 20 20 -> 1.25 and 20; B: no spread.
    assert got == {}
    more = orders(spark, *usual * 5, (2, "A", "160"), (3, "A", "161"), (4, None, "1.25"), (5, None, "1.24"))
    assert {r.user_id: (r.category, r.amount, r.low, r.high) for r in G.suspicious_amounts(more).collect()} == {
        3: ("A", 161.0, 1.25, 160.0),
        5: (None, 1.24, 1.25, 160.0),
    }
