"""How much each category's orders rely on promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.operators.clean import CLEAN_ORDERS_SQL


def promo_reliance_by_category(orders: DataFrame) -> DataFrame:
    """Per non-null category: orders, promotional orders, unknown flags, promo share.

    promo_share = promo_orders / (orders - unknown), null when no order has a
    known flag.  Flags other than 1 (such as 2) count as known and not
    promotional.
    """
    per = (
        orders.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("used_promo") == 1).alias("promo_orders"),
            F.count_if(F.col("used_promo").isNull()).alias("unknown"),
        )
    )
    known = F.col("orders") - F.col("unknown")
    return per.select(
        "category",
        "orders",
        "promo_orders",
        "unknown",
        F.when(known > 0, F.col("promo_orders") / known).alias("promo_share"),
    )


# DuckDB statement for :func:`promo_reliance_by_category`.
PROMO_RELIANCE_BY_CATEGORY_SQL = f"""
WITH c AS ({CLEAN_ORDERS_SQL})
SELECT category, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE used_promo = 1)::BIGINT AS promo_orders,
       count(*) FILTER (WHERE used_promo IS NULL)::BIGINT AS unknown,
       CASE WHEN count(*) - count(*) FILTER (WHERE used_promo IS NULL) > 0
            THEN (count(*) FILTER (WHERE used_promo = 1))::DOUBLE
                 / (count(*) - count(*) FILTER (WHERE used_promo IS NULL)) END AS promo_share
FROM c WHERE category IS NOT NULL GROUP BY 1
"""
