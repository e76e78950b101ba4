"""Daily KPIs and daily category totals over clean orders.

Both are single hash aggregations keyed by UTC day (and category).  Sums,
counts and the per-day distinct user count are decomposable, so every map
task pre-aggregates before the shuffle; a hot account (the shared guest
checkout) collapses to one row per day and task instead of skewing a
reducer.  Money is summed exactly (see :mod:`ordertide.functions.money`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordertide.functions.money import money_sum, rounded_ratio, to_double
from ordertide.functions.parse import utc_day
from ordertide.operators.clean import CLEAN_ORDERS_SQL

# Register size of the distinct-count sketches (2^14 registers, about 0.8%
# standard error).
SKETCH_LG_K = 14


def with_order_day(orders: DataFrame) -> DataFrame:
    return orders.withColumn("date", utc_day("ts"))


def daily_kpis(orders: DataFrame, sort: bool = True) -> DataFrame:
    """The ``kpis_by_day`` table: one row per UTC day with clean orders.

    revenue is the exact sum of amounts, orders counts rows (repeats
    included), active_users counts distinct accounts that day and aov is
    revenue / orders rounded to cents, halves away from zero.
    """
    accounts = F.count_distinct("user_id").alias("active_users")
    daily = _kpi_columns(orders.groupBy(utc_day("ts").alias("date")).agg(*_day_totals(), accounts))
    return daily.orderBy("date") if sort else daily


def daily_kpis_of_stored(orders: DataFrame) -> DataFrame:
    """:func:`daily_kpis`, unsorted, for orders that are cheap to read twice.

    Accounts are counted in a pass of their own.  In a common pass each
    account's day would carry its sums through the shuffle, which more than
    doubles what is moved.
    """
    by_day = with_order_day(orders)
    accounts = by_day.select("date", "user_id").distinct().groupBy("date").agg(F.count("user_id").alias("active_users"))
    return _kpi_columns(by_day.groupBy("date").agg(*_day_totals()).join(accounts, "date"))


def _day_totals() -> list[Column]:
    return [money_sum("amount").alias("revenue_exact"), F.count(F.lit(1)).alias("orders")]


def _kpi_columns(days: DataFrame) -> DataFrame:
    aov = rounded_ratio("revenue_exact", "orders", 2).alias("aov")
    return days.select("date", to_double("revenue_exact").alias("revenue"), "orders", "active_users", aov)


def category_daily(orders: DataFrame, sort: bool = True) -> DataFrame:
    """The ``category_daily`` table: revenue and orders per (UTC day, category).

    A null category is a group of its own and names compare as exact text.
    Sorted by date, then category by code point with null first.
    """
    cat = (
        orders.select(utc_day("ts").alias("date"), "category", "amount")
        .groupBy("date", "category")
        .agg(money_sum("amount").alias("revenue_exact"), F.count(F.lit(1)).alias("orders"))
        .select("date", "category", to_double("revenue_exact").alias("revenue"), "orders")
    )
    return cat.orderBy(F.col("date").asc(), F.col("category").asc_nulls_first()) if sort else cat


def payment_mix_by_day(orders: DataFrame, sort: bool = True) -> DataFrame:
    """Orders, revenue and order share per (UTC day, payment code).

    Payment codes are grouped as delivered (exact text, so a lower-case copy
    is a code of its own) and a null code is a group of its own.  The share
    is the code's orders over all clean orders that day.  The aggregation
    pre-combines on the map side; the share window then runs over the
    aggregated rows, partitioned by day, so it holds one row per code.
    """
    mix = (
        orders.select(utc_day("ts").alias("date"), "payment_type", "amount")
        .groupBy("date", "payment_type")
        .agg(F.count(F.lit(1)).alias("orders"), money_sum("amount").alias("revenue_exact"))
        .select(
            "date",
            "payment_type",
            "orders",
            to_double("revenue_exact").alias("revenue"),
            (F.col("orders") / F.sum("orders").over(Window.partitionBy("date"))).alias("order_share"),
        )
    )
    return mix.orderBy(F.col("date").asc(), F.col("payment_type").asc_nulls_first()) if sort else mix


def date_bounds(orders: DataFrame) -> DataFrame:
    """One row: first and last UTC day with a clean order (nulls when none).

    Computed from the order times directly, a global min/max with no shuffle
    of rows, which equals the first and last date of ``kpis_by_day``.
    """
    return orders.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).select(
        utc_day("lo").alias("min_date"), utc_day("hi").alias("max_date")
    )


def category_list(categories_daily: DataFrame) -> DataFrame:
    """Distinct non-null category names, sorted by code point."""
    return (
        categories_daily.select("category")
        .where(F.col("category").isNotNull())
        .distinct()
        .orderBy("category")
    )


def daily_active_users_approx(orders: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct accounts per UTC day from mergeable HLL sketches.

    Each map task builds a small sketch per day; only sketches cross the
    shuffle, never the accounts, so cost stays flat however many orders a
    day holds.  Repeated lines never add accounts.
    """
    return (
        orders.select(utc_day("ts").alias("date"), "user_id")
        .groupBy("date")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("active_users_est"))
    )


def daily_user_sketches(orders: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One HLL sketch of the accounts active on each UTC day (date, sketch)."""
    return (
        orders.select(utc_day("ts").alias("date"), "user_id")
        .groupBy("date")
        .agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
    )


# DuckDB statement for :func:`daily_kpis` over the ``order_feed`` view.  The
# cent rounding is done in integers: s is the exact sum, n the count.
DAILY_KPIS_SQL = f"""
WITH clean_orders AS ({CLEAN_ORDERS_SQL}),
days AS (
  SELECT CAST(ts AS DATE) AS date, sum(amount::DECIMAL(20, 6)) AS s, count(*) AS n,
         count(DISTINCT user_id) AS active_users
  FROM clean_orders GROUP BY 1
)
SELECT date, s::DOUBLE AS revenue, n::BIGINT AS orders, active_users::BIGINT AS active_users,
       ((CAST(s * 1000000 AS HUGEINT) * 100 + n * 500000) // (n * 1000000))::DOUBLE / 100 AS aov
FROM days ORDER BY date
"""

# DuckDB statement for :func:`category_daily`.
CATEGORY_DAILY_SQL = f"""
WITH clean_orders AS ({CLEAN_ORDERS_SQL})
SELECT CAST(ts AS DATE) AS date, category, sum(amount::DECIMAL(20, 6))::DOUBLE AS revenue,
       count(*)::BIGINT AS orders
FROM clean_orders GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
"""

# DuckDB statement for :func:`date_bounds`.
DATE_BOUNDS_SQL = f"""
WITH clean_orders AS ({CLEAN_ORDERS_SQL})
SELECT CAST(min(ts) AS DATE) AS min_date, CAST(max(ts) AS DATE) AS max_date FROM clean_orders
"""

# DuckDB statement for :func:`category_list`.
CATEGORY_LIST_SQL = f"""
WITH clean_orders AS ({CLEAN_ORDERS_SQL})
SELECT DISTINCT category FROM clean_orders WHERE category IS NOT NULL ORDER BY category
"""

# DuckDB statement for :func:`payment_mix_by_day`.
PAYMENT_MIX_BY_DAY_SQL = f"""
WITH clean_orders AS ({CLEAN_ORDERS_SQL}),
mix AS (
  SELECT CAST(ts AS DATE) AS date, payment_type, count(*) AS n, sum(amount::DECIMAL(20, 6)) AS s
  FROM clean_orders GROUP BY 1, 2
)
SELECT date, payment_type, n::BIGINT AS orders, s::DOUBLE AS revenue,
       n::DOUBLE / sum(n) OVER (PARTITION BY date) AS order_share
FROM mix ORDER BY 1, 2 NULLS FIRST
"""
