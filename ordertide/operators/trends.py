"""Trend and seasonality analyses over the daily tables.

Inputs are ``kpis_by_day`` (one row per trading day) and ``category_daily``
(one row per day and category).  Their size grows with the calendar span
and the category dimension, not with order volume, so per-category groups
and the one ordered pass over all days below stay small however many orders
a day holds.  Days without orders are absent, never zeros.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.money import to_double, total_sum
from ordertide.operators.kpis import CATEGORY_DAILY_SQL, DAILY_KPIS_SQL

# Origin of the day axis for per-category slopes.
SLOPE_ORIGIN = dt.date(2024, 1, 1)


def _named(by_category: DataFrame) -> DataFrame:
    return by_category.where(F.col("category").isNotNull())


def _category_stats(by_category: DataFrame) -> DataFrame:
    """Per non-null category: days, mean and sample standard deviation of revenue."""
    return _named(by_category).groupBy("category").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("revenue").alias("mean_revenue"),
        F.stddev_samp("revenue").alias("stddev_revenue"),
        total_sum("revenue").alias("total"),
    )


def category_volatility(by_category: DataFrame) -> DataFrame:
    """days, mean, sample standard deviation and coefficient of variation per category."""
    s = _category_stats(by_category)
    return s.select(
        "category",
        "days",
        "mean_revenue",
        "stddev_revenue",
        F.try_divide("stddev_revenue", "mean_revenue").alias("cv"),
    )


def category_revenue_slope(by_category: DataFrame, origin: dt.date = SLOPE_ORIGIN) -> DataFrame:
    """Least-squares slope of daily revenue over days since ``origin``, per category."""
    x = F.datediff(F.col("date"), F.lit(origin)).cast("double")
    return (
        _named(by_category)
        .select("category", x.alias("x"), F.col("revenue").alias("y"))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("days"), F.regr_slope("y", "x").alias("slope"))
    )


def category_daily_zscore(by_category: DataFrame) -> DataFrame:
    """Standard score of each category-day's revenue within its category.

    Category statistics are one small aggregate joined back on category,
    rather than a window that would sort each category's days.
    """
    s = _category_stats(by_category).select("category", "days", "mean_revenue", "stddev_revenue")
    z = F.when(
        (F.col("days") >= 2) & (F.col("stddev_revenue") != 0),
        (F.col("revenue") - F.col("mean_revenue")) / F.col("stddev_revenue"),
    )
    return _named(by_category).join(s, "category").select("date", "category", "revenue", z.alias("zscore"))


def category_share_volatility(by_category: DataFrame) -> DataFrame:
    """All-time revenue share of each category beside its coefficient of variation."""
    s = _category_stats(by_category)
    grand = s.agg(F.sum("total")).scalar()
    return s.select(
        "category",
        F.try_divide(to_double("total"), to_double(grand)).alias("share"),
        F.try_divide("stddev_revenue", "mean_revenue").alias("cv"),
    )


def iso_weekday(date_col) -> F.Column:
    """1 = Monday .. 7 = Sunday."""
    return (F.weekday(date_col) + 1).cast("int")


def weekday_pattern(daily: DataFrame) -> DataFrame:
    """Mean daily revenue and orders, and order value, per ISO weekday."""
    return (
        daily.groupBy(iso_weekday(F.col("date")).alias("weekday"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            total_sum("revenue").alias("rev"),
            F.sum("orders").alias("n"),
        )
        .select(
            "weekday",
            "days",
            (to_double("rev") / F.col("days")).alias("avg_revenue"),
            (F.col("n") / F.col("days")).alias("avg_orders"),
            (to_double("rev") / F.col("n")).alias("aov"),
        )
    )


def weekend_weekday_split(daily: DataFrame) -> DataFrame:
    """Days, revenue, orders and mean daily revenue for weekend vs weekday."""
    day_type = F.when(iso_weekday(F.col("date")) >= 6, F.lit("weekend")).otherwise(F.lit("weekday"))
    return (
        daily.groupBy(day_type.alias("day_type"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            total_sum("revenue").alias("rev"),
            F.sum("orders").alias("orders"),
        )
        .select(
            "day_type",
            "days",
            to_double("rev").alias("revenue"),
            F.col("orders").cast("bigint").alias("orders"),
            (to_double("rev") / F.col("days")).alias("avg_daily_revenue"),
        )
    )


def revenue_trend_slope(daily: DataFrame) -> DataFrame:
    """One row: days, and the least-squares line of revenue over days since the first day."""
    first = daily.agg(F.min("date")).scalar()
    x = F.datediff(F.col("date"), first).cast("double")
    return daily.select(x.alias("x"), F.col("revenue").alias("y")).agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )


def daily_revenue_zscore(daily: DataFrame) -> DataFrame:
    """Standard score of each day's revenue against all days."""
    stats = daily.agg(
        F.count(F.lit(1)).alias("n"), F.avg("revenue").alias("m"), F.stddev_samp("revenue").alias("s")
    )
    st = stats.select(F.struct("n", "m", "s")).scalar()
    z = F.when(
        (st["n"] >= 2) & (st["s"] != 0), (F.col("revenue") - st["m"]) / st["s"]
    )
    return daily.select("date", "revenue", z.alias("zscore"))


def previous_trading_day(daily: DataFrame) -> DataFrame:
    """(date, prev_date) pairing each trading day with the one before it.

    One ordered pass over the trading days: the table has one row per
    calendar day with orders, bounded by the span of the data.
    """
    w = Window.orderBy("date")
    return daily.select("date", F.lag("date").over(w).alias("prev_date")).where(
        F.col("prev_date").isNotNull()
    )


def revenue_change_decomposition(daily: DataFrame) -> DataFrame:
    """Day-over-day revenue change split into an order-count and an order-value part."""
    w = Window.orderBy("date")
    v = F.col("revenue") / F.col("orders")
    lagged = daily.select(
        "date",
        "revenue",
        "orders",
        v.alias("v"),
        F.lag("date").over(w).alias("prev_date"),
        F.lag("revenue").over(w).alias("prev_revenue"),
        F.lag("orders").over(w).alias("prev_orders"),
        F.lag(v).over(w).alias("prev_v"),
    ).where(F.col("prev_date").isNotNull())
    return lagged.select(
        "date",
        "prev_date",
        (F.col("revenue") - F.col("prev_revenue")).alias("revenue_change"),
        ((F.col("orders") - F.col("prev_orders")) * F.col("prev_v")).alias("orders_effect"),
        (F.col("orders") * (F.col("v") - F.col("prev_v"))).alias("aov_effect"),
    )


def category_crossovers(daily: DataFrame, by_category: DataFrame) -> DataFrame:
    """Days on which one category's revenue overtakes another's.

    Each category-day is paired with the same category on the previous
    trading day (an equi-join), then categories trading on both days are
    compared within their day.  The comparison is keyed by day and bounded
    by the number of categories trading that day; only strict overtakes are
    emitted.
    """
    prev = previous_trading_day(daily)
    cur = _named(by_category).select("date", "category", F.col("revenue").alias("rev_now"))
    before = _named(by_category).select(
        F.col("date").alias("prev_date"), "category", F.col("revenue").alias("rev_before")
    )
    both = cur.join(prev, "date").join(before, ["prev_date", "category"])
    a = both.select("date", F.col("category").alias("overtaker"), F.col("rev_now").alias("a_now"), F.col("rev_before").alias("a_before"))
    b = both.select("date", F.col("category").alias("overtaken"), F.col("rev_now").alias("b_now"), F.col("rev_before").alias("b_before"))
    return (
        a.join(b, "date")
        .where((F.col("a_before") < F.col("b_before")) & (F.col("a_now") > F.col("b_now")))
        .select("date", "overtaker", "overtaken")
    )


# DuckDB statement for :func:`category_volatility`.
CATEGORY_VOLATILITY_SQL = f"""
WITH c AS ({CATEGORY_DAILY_SQL})
SELECT category, count(*)::BIGINT AS days, avg(revenue) AS mean_revenue,
       stddev_samp(revenue) AS stddev_revenue, stddev_samp(revenue) / avg(revenue) AS cv
FROM c WHERE category IS NOT NULL GROUP BY category
"""

# DuckDB statement for :func:`category_revenue_slope`.
CATEGORY_REVENUE_SLOPE_SQL = f"""
WITH c AS ({CATEGORY_DAILY_SQL})
SELECT category, count(*)::BIGINT AS days,
       regr_slope(revenue, (date - DATE '{SLOPE_ORIGIN.isoformat()}')::DOUBLE) AS slope
FROM c WHERE category IS NOT NULL GROUP BY category
"""

# DuckDB statement for :func:`category_daily_zscore`.
CATEGORY_DAILY_ZSCORE_SQL = f"""
WITH c AS (SELECT * FROM ({CATEGORY_DAILY_SQL}) WHERE category IS NOT NULL),
s AS (SELECT category, count(*) AS n, avg(revenue) AS m, stddev_samp(revenue) AS sd FROM c GROUP BY 1)
SELECT c.date, c.category, c.revenue,
       CASE WHEN s.n >= 2 AND s.sd <> 0 THEN (c.revenue - s.m) / s.sd END AS zscore
FROM c JOIN s USING (category)
"""

# DuckDB statement for :func:`category_share_volatility`.
CATEGORY_SHARE_VOLATILITY_SQL = f"""
WITH c AS (SELECT * FROM ({CATEGORY_DAILY_SQL}) WHERE category IS NOT NULL),
s AS (SELECT category, sum(revenue::DECIMAL(38, 6)) AS total,
             stddev_samp(revenue) / avg(revenue) AS cv FROM c GROUP BY 1)
SELECT category, total::DOUBLE / (sum(total) OVER ())::DOUBLE AS share, cv FROM s
"""

# DuckDB statement for :func:`weekday_pattern`.
WEEKDAY_PATTERN_SQL = f"""
WITH d AS ({DAILY_KPIS_SQL})
SELECT isodow(date)::INT AS weekday, count(*)::BIGINT AS days,
       sum(revenue::DECIMAL(38, 6))::DOUBLE / count(*) AS avg_revenue,
       sum(orders)::DOUBLE / count(*) AS avg_orders,
       sum(revenue::DECIMAL(38, 6))::DOUBLE / sum(orders) AS aov
FROM d GROUP BY 1
"""

# DuckDB statement for :func:`weekend_weekday_split`.
WEEKEND_WEEKDAY_SPLIT_SQL = f"""
WITH d AS ({DAILY_KPIS_SQL})
SELECT CASE WHEN isodow(date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
       count(*)::BIGINT AS days, sum(revenue::DECIMAL(38, 6))::DOUBLE AS revenue,
       sum(orders)::BIGINT AS orders,
       sum(revenue::DECIMAL(38, 6))::DOUBLE / count(*) AS avg_daily_revenue
FROM d GROUP BY 1
"""

# DuckDB statement for :func:`revenue_trend_slope`.
REVENUE_TREND_SLOPE_SQL = f"""
WITH d AS ({DAILY_KPIS_SQL}), f AS (SELECT min(date) AS d0 FROM d)
SELECT count(*)::BIGINT AS days,
       regr_slope(revenue, (date - d0)::DOUBLE) AS slope,
       regr_intercept(revenue, (date - d0)::DOUBLE) AS intercept
FROM d, f
"""

# DuckDB statement for :func:`daily_revenue_zscore`.
DAILY_REVENUE_ZSCORE_SQL = f"""
WITH d AS ({DAILY_KPIS_SQL}),
s AS (SELECT count(*) AS n, avg(revenue) AS m, stddev_samp(revenue) AS sd FROM d)
SELECT date, revenue, CASE WHEN n >= 2 AND sd <> 0 THEN (revenue - m) / sd END AS zscore
FROM d, s
"""

# DuckDB statement for :func:`revenue_change_decomposition`.
REVENUE_CHANGE_DECOMPOSITION_SQL = f"""
WITH d AS (SELECT date, revenue, orders, revenue / orders AS v FROM ({DAILY_KPIS_SQL})),
l AS (SELECT *, lag(date) OVER w AS prev_date, lag(revenue) OVER w AS pr, lag(orders) OVER w AS po,
             lag(v) OVER w AS pv FROM d WINDOW w AS (ORDER BY date))
SELECT date, prev_date, revenue - pr AS revenue_change, (orders - po) * pv AS orders_effect,
       orders * (v - pv) AS aov_effect
FROM l WHERE prev_date IS NOT NULL
"""

# DuckDB statement for :func:`category_crossovers`.
CATEGORY_CROSSOVERS_SQL = f"""
WITH d AS ({DAILY_KPIS_SQL}),
p AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev_date FROM d),
c AS (SELECT * FROM ({CATEGORY_DAILY_SQL}) WHERE category IS NOT NULL),
b AS (
  SELECT p.date, now.category, now.revenue AS rn, bef.revenue AS rb
  FROM p JOIN c now ON now.date = p.date JOIN c bef ON bef.date = p.prev_date AND bef.category = now.category
)
SELECT x.date, x.category AS overtaker, y.category AS overtaken
FROM b x JOIN b y ON x.date = y.date AND x.rb < y.rb AND x.rn > y.rn
"""
