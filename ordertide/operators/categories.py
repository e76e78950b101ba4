"""Category names and what customers pay and buy together in each category."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ordertide.functions.money import to_double, total_sum
from ordertide.operators.clean import CLEAN_ORDERS_SQL
from ordertide.operators.quantiles import exact_group_quantiles, join_groups


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Category names without differences of case, outer white space or accent encoding."""
    return names.map(lambda n: unicodedata.normalize("NFC", n).lower().strip())


def merged_spellings(by_category: DataFrame) -> DataFrame:
    """The common name of every category spelling: spelling, category, orders, revenue.

    ``by_category`` is the daily category table.  Spellings that differ only in
    case, outer white space or accent encoding share the one with the most
    orders (ties: the smallest).  Names are normalised once per spelling.
    """
    spellings = (
        by_category.where(F.col("category").isNotNull())
        .groupBy(F.col("category").alias("spelling"))
        .agg(F.sum("orders").alias("orders"), to_double(total_sum("revenue")).alias("revenue"))
        .withColumn("plain", plain_name("spelling"))
    )
    best = spellings.groupBy("plain").agg(F.min(F.struct(-F.col("orders"), F.col("spelling"))).alias("best"))
    return spellings.join(best, "plain").select("spelling", F.col("best.spelling").alias("category"), "orders", "revenue")


def category_daily_merged(by_category: DataFrame, spellings: DataFrame) -> DataFrame:
    """The daily category table with each spelling under its common name; null stays a group of its own."""
    names = spellings.select(F.col("spelling").alias("category"), F.col("category").alias("name"))
    return (
        by_category.join(names, "category", "left")
        .groupBy("date", F.col("name").alias("category"))
        .agg(to_double(total_sum("revenue")).alias("revenue"), F.sum("orders").alias("orders"))
    )


def customer_categories(orders: DataFrame) -> DataFrame:
    """Distinct (user_id, category): who bought what, by the spelling delivered."""
    return orders.where(F.col("category").isNotNull()).select("user_id", "category").distinct()


def category_cross_sell(bought: DataFrame, spellings: DataFrame) -> DataFrame:
    """For ordered pairs of categories with common buyers: how many, their share, and its lift.

    ``bought`` comes from :func:`customer_categories`.  Customers are first
    counted by the set of categories they bought, which few sets share among
    all of them; pairs are then listed once for each set, not each customer.
    """
    names = spellings.select(F.col("spelling").alias("of"), F.col("category").alias("name"))
    sets = (
        bought.join(names, F.col("category") == F.col("of"))
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set("name")).alias("names"))
        .groupBy("names")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # A category paired with itself counts its buyers, and one paired with null all customers.
    one = sets.select("names", "n", F.explode("names").alias("category"))
    pairs = one.select("category", "n", F.explode("names").alias("other_category")).groupBy("category", "other_category").agg(F.sum("n").alias("both"))
    buyers = pairs.where("category = other_category").select("category", F.col("both").alias("customers"))
    others = buyers.toDF("other_category", "other_customers")
    everyone = sets.agg(F.sum("n")).scalar()
    share = F.col("both") / F.col("customers")
    return (
        pairs.where("category != other_category")
        .join(buyers, "category")
        .join(others, "other_category")
        .select("category", "other_category", "customers", "both", share.alias("share"), (share / (F.col("other_customers") / everyone)).alias("lift"))
    )


def suspicious_amounts(orders: DataFrame) -> DataFrame:
    """Orders whose amount lies far outside the prices of their category, with the limits.

    The limits lie three interquartile ranges beyond the quartiles on a
    logarithmic scale, since prices are skewed.  A null category is a group of
    its own; groups whose quartiles are equal have no limits.  ``orders`` is
    read several times, so store it first.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col("category")), F.lit(""))  # so that null joins too
    grouped = orders.withColumn("metric", group)
    quartiles = exact_group_quantiles(grouped.select("metric", F.col("amount").alias("v")), (0.25, 0.75))
    limits = (
        quartiles.groupBy("metric")
        .agg(F.min("value").alias("q1"), F.max("value").alias("q3"))
        .where("q1 < q3")
        .select("metric", (F.col("q1") / (F.col("q3") / F.col("q1")) ** 3).alias("low"), (F.col("q3") * (F.col("q3") / F.col("q1")) ** 3).alias("high"))
    )
    return (
        join_groups(grouped, limits, "metric", "order_id")
        .where((F.col("amount") < F.col("low")) | (F.col("amount") > F.col("high")))
        .select("order_id", "user_id", "ts", "amount", "category", "low", "high")
    )


# DuckDB statement for :func:`merged_spellings`.
MERGED_SPELLINGS_SQL = f"""
WITH s AS (
  SELECT category AS spelling, lower(nfc_normalize(category)) AS plain, count(*)::BIGINT AS orders,
         sum(amount::DECIMAL(20, 6))::DOUBLE AS revenue
  FROM ({CLEAN_ORDERS_SQL}) AS clean_orders WHERE category IS NOT NULL GROUP BY category
),
t AS (SELECT *, regexp_replace(plain, '^\\s+|\\s+$', '', 'g') AS name FROM s)
SELECT spelling, first_value(spelling) OVER (PARTITION BY name ORDER BY orders DESC, spelling) AS category, orders, revenue
FROM t
"""

# DuckDB statement for :func:`category_cross_sell`.
CATEGORY_CROSS_SELL_SQL = f"""
WITH names AS ({MERGED_SPELLINGS_SQL}),
b AS (
  SELECT DISTINCT o.user_id, n.category FROM ({CLEAN_ORDERS_SQL}) AS o JOIN names n ON o.category = n.spelling
),
c AS (SELECT category, count(*) AS customers FROM b GROUP BY category),
p AS (
  SELECT x.category, y.category AS other_category, count(*) AS n
  FROM b x JOIN b y ON x.user_id = y.user_id AND x.category <> y.category GROUP BY 1, 2
)
SELECT p.category, p.other_category, c.customers::BIGINT AS customers, p.n::BIGINT AS both, p.n / c.customers AS share,
       (p.n / c.customers) / (d.customers / (SELECT count(DISTINCT user_id) FROM b)) AS lift
FROM p JOIN c ON p.category = c.category JOIN c d ON p.other_category = d.category
"""

# DuckDB statement for :func:`suspicious_amounts`.
SUSPICIOUS_AMOUNTS_SQL = f"""
WITH o AS ({CLEAN_ORDERS_SQL}),
r AS (
  SELECT category, amount, row_number() OVER (PARTITION BY category ORDER BY amount) AS pos,
         count(*) OVER (PARTITION BY category) AS n
  FROM o
),
q AS (
  SELECT category, max(amount) FILTER (WHERE pos = (n + 3) // 4) AS q1, max(amount) FILTER (WHERE pos = (3 * n + 3) // 4) AS q3
  FROM r GROUP BY category
),
l AS (SELECT category, q1 / pow(q3 / q1, 3) AS low, q3 * pow(q3 / q1, 3) AS high FROM q WHERE q1 < q3)
SELECT order_id, user_id, ts, amount, o.category, low, high
FROM o JOIN l ON o.category IS NOT DISTINCT FROM l.category
WHERE amount < low OR amount > high
"""
