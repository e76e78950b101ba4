"""Customers over time: how cohorts keep ordering, and who changes segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.money import money_sum, to_double
from ordertide.functions.parse import utc_day
from ordertide.operators import rfm as R
from ordertide.operators.clean import CLEAN_ORDERS_SQL

#: Days between the two snapshots of :func:`segment_changes`.
CHANGE_DAYS = 90


def customer_months(orders: DataFrame) -> DataFrame:
    """(user_id, month, spend) for every UTC month in which a customer ordered.

    Orders at 1970-01-01 00:00:00 are left out: that time stands for an unknown
    one, and would make its customers' cohort.
    """
    known = orders.where(F.unix_micros("ts") != 0)
    return known.groupBy("user_id", F.trunc(utc_day("ts"), "month").alias("month")).agg(money_sum("amount").alias("spend"))


def cohort_retention(months: DataFrame) -> DataFrame:
    """Per cohort and month with orders: active customers, their share of the cohort, and revenue.

    ``months`` comes from :func:`customer_months`.  A customer's cohort is the
    month of their first order.  The windows hold a row for each month of one
    customer, then of one cohort.
    """
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    per = (
        months.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("spend").alias("spend"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return per.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
        to_double("spend").alias("revenue"),
    )


def two_snapshots(orders: DataFrame, cut: Column) -> DataFrame:
    """Each customer's last order, order count and spend over all orders, and (``old_``) over those up to ``cut``."""
    old = F.col("ts") <= cut
    return orders.groupBy("user_id").agg(
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("frequency"),
        to_double(money_sum("amount")).alias("monetary"),
        F.max(F.when(old, F.col("ts"))).alias("old_last_ts"),
        F.count_if(old).alias("old_frequency"),
        to_double(money_sum(F.when(old, F.col("amount")))).alias("old_monetary"),
    )


def days_before(newest: Column, days: int) -> Column:
    """The instant ``days`` times 24 hours earlier."""
    return F.timestamp_micros(F.unix_micros(newest) - F.lit(days * 86_400_000_000))


def segment_changes(snapshots: DataFrame) -> DataFrame:
    """Customers whose segment differs between two snapshots, or who are new in the later one.

    ``snapshots`` comes from :func:`two_snapshots` and is read several times, so
    store it first.  Each snapshot has its own newest order and cutoffs.
    """

    def segments(users: DataFrame) -> DataFrame:
        metrics = R.with_recency(users)
        return R.rfm_segments(R.score(metrics, R.cutoffs(metrics)))

    later = segments(snapshots.select("user_id", "last_ts", "frequency", "monetary"))
    names = {f"old_{c}": c for c in ("last_ts", "frequency", "monetary")}
    earlier = segments(snapshots.where("old_frequency > 0").select("user_id", *names).withColumnsRenamed(names))
    both = later.join(earlier.select("user_id", F.col("segment").alias("segment_before")), "user_id", "left")
    return both.where(~F.col("segment").eqNullSafe(F.col("segment_before"))).select(
        "user_id", "segment_before", F.col("segment").alias("segment_after"), "monetary"
    )


# DuckDB statement for :func:`cohort_retention`.
COHORT_RETENTION_SQL = f"""
WITH o AS (
  SELECT user_id, date_trunc('month', ts)::DATE AS month, amount FROM ({CLEAN_ORDERS_SQL}) AS clean_orders
  WHERE ts <> TIMESTAMP '1970-01-01 00:00:00'
),
c AS (SELECT user_id, min(month) AS cohort_month FROM o GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_since, cohort_size::BIGINT AS cohort_size,
       count(DISTINCT user_id)::BIGINT AS customers, count(DISTINCT user_id)::DOUBLE / cohort_size AS retention,
       sum(amount::DECIMAL(20, 6))::DOUBLE AS revenue
FROM o JOIN c USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
"""

_OLD_ORDERS_SQL = f"""
SELECT * FROM ({CLEAN_ORDERS_SQL}) AS later
WHERE ts <= (SELECT max(ts) - INTERVAL {CHANGE_DAYS * 24} HOUR FROM ({CLEAN_ORDERS_SQL}) AS newest)
"""

# DuckDB statement for :func:`segment_changes`.
SEGMENT_CHANGES_SQL = f"""
WITH later AS ({R.RFM_SEGMENTS_SQL}),
earlier AS ({R.RFM_SEGMENTS_SQL.replace(CLEAN_ORDERS_SQL, _OLD_ORDERS_SQL)})
SELECT l.user_id, e.segment AS segment_before, l.segment AS segment_after, l.monetary
FROM later l LEFT JOIN earlier e USING (user_id)
WHERE e.segment IS DISTINCT FROM l.segment
"""
