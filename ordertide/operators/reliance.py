"""How much each category's revenue depends on a few customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.money import money_sum, to_double, total_sum
from ordertide.operators.clean import CLEAN_ORDERS_SQL
from ordertide.operators.rfm import TOP_CUSTOMERS


def customer_category_spend(orders: DataFrame) -> DataFrame:
    """Exact spend per category (null too) and customer."""
    return orders.groupBy("category", "user_id").agg(money_sum("amount").alias("spend"))


def category_reliance_on_top_customers(spend: DataFrame, n: int = TOP_CUSTOMERS) -> DataFrame:
    """Per non-null category the revenue share of the largest spenders.

    ``spend`` comes from :func:`customer_category_spend` and is read several
    times, so store it first.  top_revenue and top_share count the ``n``
    customers who spend most over all categories, null included (ties to the
    smaller user_id); own_top_share those who spend most within the category.
    """
    top = spend.groupBy("user_id").agg(total_sum("spend").alias("total"))
    top = top.orderBy(F.col("total").desc(), "user_id").limit(n).select("user_id", F.lit(True).alias("top"))
    place = F.row_number().over(Window.partitionBy("category").orderBy(F.col("spend").desc(), "user_id"))
    largest = (
        spend.where(F.col("category").isNotNull())
        .withColumn("place", place)
        .where(F.col("place") <= n)
        .groupBy("category")
        .agg(total_sum("spend").alias("own_top"))
    )
    per = (
        spend.where(F.col("category").isNotNull())
        .join(F.broadcast(top), "user_id", "left")
        .groupBy("category")
        .agg(total_sum("spend").alias("revenue"), total_sum(F.when(F.col("top"), F.col("spend"))).alias("of_top"))
        .join(largest, "category")
    )
    revenue, of_top = to_double("revenue"), F.coalesce(to_double("of_top"), F.lit(0.0))
    return per.select(
        "category",
        revenue.alias("revenue"),
        of_top.alias("top_revenue"),
        F.try_divide(of_top, revenue).alias("top_share"),
        F.try_divide(to_double("own_top"), revenue).alias("own_top_share"),
    )


# DuckDB statement for :func:`category_reliance_on_top_customers`.
CATEGORY_RELIANCE_ON_TOP_CUSTOMERS_SQL = f"""
WITH c AS ({CLEAN_ORDERS_SQL}),
s AS (SELECT category, user_id, sum(amount::DECIMAL(20,6)) AS spend FROM c GROUP BY 1, 2),
top AS (SELECT user_id FROM s GROUP BY 1 ORDER BY sum(spend) DESC, user_id LIMIT {TOP_CUSTOMERS}),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY spend DESC, user_id) AS place
      FROM s WHERE category IS NOT NULL)
SELECT category, sum(spend)::DOUBLE AS revenue,
       coalesce(sum(spend) FILTER (WHERE user_id IN (FROM top)), 0)::DOUBLE AS top_revenue,
       coalesce(sum(spend) FILTER (WHERE user_id IN (FROM top)), 0)::DOUBLE / sum(spend)::DOUBLE AS top_share,
       (sum(spend) FILTER (WHERE place <= {TOP_CUSTOMERS}))::DOUBLE / sum(spend)::DOUBLE AS own_top_share
FROM r GROUP BY 1
"""
