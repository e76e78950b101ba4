"""Batch jobs that keep the curated tables current.

The tables and their layout are described in :mod:`ordertide.plans.curated`.  A
full refresh replaces all of them.  An incremental refresh reads only files
landed since the last run and rewrites only the order days and the customers
that their lines touch, and a withdrawal takes files out again in the same way.
Every job commits its tables together, along with how far it has read, so a job
stopped half-way changes nothing and is simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.money import money_sum, to_double
from ordertide.functions.parse import utc_day
from ordertide.operators import rfm as R
from ordertide.operators import selections as S
from ordertide.operators.clean import CLEAN_ORDERS_SQL, clean_lines, rejected_orders
from ordertide.plans.curated import (
    customer_slice,
    customer_totals,
    distinct_values,
    merge_customer_totals,
    stored_order_rows,
    stored_report,
    write_customers,
    write_orders,
)
from ordertide.plans.landing import files_landed_between, landing_midpoint, last_landing, lines_of
from ordertide.plans.materialize import checkpointed
from ordertide.session import scratch_path
from ordertide.sources.feed import (
    ORDER_FIELDS,
    csv_field_count,
    csv_files,
    parse_csv_lines,
    read_csv_lines,
    read_feed_files,
    read_order_feed,
    read_report_filters,
)
from ordertide.sources.store import TableStore


def quarantine(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Store the dropped lines, with the rule each breaks, as ``orders_rejected``; read back."""
    store = TableStore(spark, root)
    stored = store.write("orders_rejected", rejected_orders(feed))
    store.commit()
    return stored


def quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    return quarantine(spark, read_order_feed(spark, root), scratch_path(spark, "quarantine"))


def curated_orders_by_day(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Store the clean orders by day, replacing any previous copy; read back."""
    store = TableStore(spark, root)
    stored = store.write("orders_clean", stored_order_rows(clean_lines(feed)), by="order_date")
    store.commit()
    return stored.select(*ORDER_FIELDS, "order_date")


def curated_orders_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    return curated_orders_by_day(spark, read_order_feed(spark, root), scratch_path(spark, "curated"))


def _micros(instant: Column, spark: SparkSession) -> int | None:
    return spark.range(1).select(F.unix_micros(instant)).first()[0]


def full_refresh(
    spark: SparkSession,
    feed: DataFrame,
    root: str,
    relative_error: float = 0.01,
    files: DataFrame | None = None,
    upto: Column | None = None,
) -> DataFrame:
    """Clean the feed, store the curated tables whole and report them.

    The feed is parsed once: the other tables are derived from the stored
    orders.  With ``files`` (the file manifest) and an optional ``upto``
    landing time, only files landed up to then are read, and incremental runs
    go on from there.
    """
    landed = None
    if files is not None:
        upto = upto if upto is not None else last_landing(files)
        feed, landed = lines_of(feed, files_landed_between(files, None, upto)), _micros(upto, spark)
    store = TableStore(spark, root)
    write_orders(store, stored_order_rows(clean_lines(feed)))
    write_customers(store, customer_totals(store.read("orders_clean")), relative_error=relative_error)
    store.commit(landed_micros=landed)
    return stored_report(store)


def full_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return full_refresh(spark, read_order_feed(spark, root), scratch_path(spark, "curated"))


def incremental_refresh(
    spark: SparkSession,
    feed: DataFrame,
    files: DataFrame,
    root: str,
    upto: Column | None = None,
) -> DataFrame:
    """Bring stored tables up to date with files landed since the last run.

    Reads only lines of files landed after the last run's landing time (up to
    ``upto``, default all) and rewrites only the order days they touch, however
    old these are, and the slices of customers they name; all customers are
    scored again with exact cutoffs.  Without new files nothing changes.
    """
    store = TableStore(spark, root)
    last = store.notes.get("landed_micros")
    after = None if last is None else F.timestamp_micros(F.lit(last))
    upto = upto if upto is not None else last_landing(files)
    batch = files_landed_between(files, after, upto)
    if batch.isEmpty():
        return stored_report(store)
    new = checkpointed(stored_order_rows(clean_lines(lines_of(feed, batch))))
    days = distinct_values(new, F.col("order_date"))
    write_orders(store, store.read("orders_clean", days).unionByName(new), days)
    slices = distinct_values(new, customer_slice())
    write_customers(store, merge_customer_totals(store.read("customer_state", slices), customer_totals(new)), slices)
    store.commit(landed_micros=_micros(upto, spark))
    return stored_report(store)


def incremental_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the tables as of the landing midpoint, then refresh incrementally to the end."""
    feed = read_order_feed(spark, root)
    files = read_feed_files(spark, root)
    out = scratch_path(spark, "curated")
    full_refresh(spark, feed, out, relative_error=0.0, files=files, upto=landing_midpoint(files))
    return incremental_refresh(spark, feed, files, out)


def superseded_files(files: DataFrame) -> DataFrame:
    """file_id of every delivery whose ``file_name`` was delivered again later (ties: under a larger id)."""
    last = files.groupBy("file_name").agg(F.max(F.struct("landed_at", "file_id")).alias("last"))
    return files.join(last, "file_name").where("file_id != last.file_id").select("file_id")


def withdraw_files(spark: SparkSession, withdrawn: DataFrame, root: str) -> DataFrame:
    """Take the orders of some files (file_id) out of the stored tables and report what is left.

    Rewrites only the days that hold such orders and the slices of their
    customers.  A customer's last order may be among them, so these customers'
    totals are made anew from the remaining orders.  Days, categories and
    customers without orders disappear.  Files that were never read, or are
    withdrawn already, change nothing.
    """
    store = TableStore(spark, root)
    withdrawn = F.broadcast(checkpointed(withdrawn.select("file_id").distinct()))  # a number for each file; orders stay where they are
    gone = store.read("orders_clean").join(withdrawn, "file_id", "left_semi")
    touched = checkpointed(gone.select(F.col("order_date").alias("day"), customer_slice().alias("slice")).distinct())
    days, slices = distinct_values(touched, F.col("day")), distinct_values(touched, F.col("slice"))
    if days:
        kept = store.read("orders_clean", days).join(withdrawn, "file_id", "left_anti")
        write_orders(store, kept, days, in_place=True)
        left = store.read("orders_clean").where(customer_slice().isin([int(s) for s in slices]))
        write_customers(store, customer_totals(left), slices)
        store.commit()
    return stored_report(store)


def refresh_from_csv(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Full refresh from delivered CSV files, and what each file yielded.

    ``folder`` has the layout that :func:`~ordertide.sources.feed.read_order_csv` expects.  Returns a row
    for each file, also for those without lines: file_id, lines, short_lines and
    long_lines (fewer or more fields than an order has), orders and revenue.
    """
    delivered = read_csv_lines(spark, folder)
    full_refresh(spark, parse_csv_lines(delivered), root)
    lines = delivered.select("file_id", csv_field_count().alias("n_fields")).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("n_fields") < len(ORDER_FIELDS)).alias("short_lines"),
        F.count_if(F.col("n_fields") > len(ORDER_FIELDS)).alias("long_lines"),
    )
    orders = TableStore(spark, root).read("orders_clean").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("orders"), to_double(money_sum("amount")).alias("revenue")
    )
    counts = ["lines", "short_lines", "long_lines", "orders"]
    every = csv_files(delivered).join(lines, "file_id", "left").join(orders, "file_id", "left")
    return every.select("file_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def withdraw_superseded_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the tables from all files, then take out those that were delivered again."""
    out = scratch_path(spark, "curated")
    full_refresh(spark, read_order_feed(spark, root), out, relative_error=0.0)
    return withdraw_files(spark, superseded_files(read_feed_files(spark, root)), out)


# Restated days


def restated_days(feed: DataFrame, files: DataFrame, cut: Column, upto: Column) -> DataFrame:
    """Daily KPI rows that change when files landed in (cut, upto] are added.

    Any clean line adds an order, so these are the days the added lines touch.
    One pass adds up each customer's day twice, without and with the added
    lines, so a hot account is one row for each day and task.
    """
    landed = files_landed_between(files, None, upto)
    added = landed.select("file_id", (F.col("landed_at") > cut).alias("added"))
    lines = clean_lines(lines_of(feed, landed)).join(added, "file_id")
    old = ~F.col("added")
    customers = lines.groupBy(utc_day("ts").alias("date"), "user_id").agg(
        money_sum(F.when(old, F.col("amount"))).alias("old_spend"),
        F.count_if(old).alias("old_orders"),
        money_sum("amount").alias("spend"),
        F.count(F.lit(1)).alias("orders"),
    )
    days = customers.groupBy("date").agg(
        F.coalesce(to_double(F.sum("old_spend")), F.lit(0.0)).alias("revenue_before"),
        F.sum("old_orders").alias("orders_before"),
        F.count_if(F.col("old_orders") > 0).alias("active_users_before"),
        to_double(F.sum("spend")).alias("revenue_after"),
        F.sum("orders").alias("orders_after"),
        F.count(F.lit(1)).alias("active_users_after"),
    )
    return days.where("orders_after > orders_before")


def restated_days_job(spark: SparkSession, root: str) -> DataFrame:
    files = read_feed_files(spark, root)
    return restated_days(read_order_feed(spark, root), files, landing_midpoint(files), last_landing(files))


# The dashboard


def dashboard_panels(spark: SparkSession, root: str, filters: DataFrame) -> DataFrame:
    """Every dashboard panel for every saved selection, from the stored tables.

    Long format (filter_id, panel, label, value): header figures, revenue
    series, category share and trend per selection, and the selection-free
    RFM heatmap and top customers (filter_id null).  A top customer has a row
    for each figure and score, labelled with the user and its name.
    """
    store = TableStore(spark, root)
    daily, by_category, scores = (store.read(name) for name in ("kpis_by_day", "category_daily", "rfm_scores"))
    bounds = S.day_bounds(daily)
    summary = S.kpi_summary(filters, daily, bounds)
    header = summary.select(
        "filter_id",
        F.lit("header").alias("panel"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("value"))
                    for c in ("revenue", "orders", "aov", "active_users")
                ]
            )
        ).alias("kv"),
    ).select("filter_id", "panel", "kv.label", "kv.value")
    series = S.revenue_by_day(filters, daily, bounds).select(
        "filter_id", F.lit("revenue_by_day").alias("panel"), F.col("date").cast("string").alias("label"), F.col("revenue").alias("value")
    )
    share = S.category_share(filters, by_category, bounds).select(
        "filter_id", F.lit("category_share").alias("panel"), F.col("category").alias("label"), F.col("share").alias("value")
    )
    trend = S.category_trend(filters, by_category, bounds).select(
        "filter_id",
        F.lit("category_trend").alias("panel"),
        F.concat_ws("|", F.col("date").cast("string"), F.col("category")).alias("label"),
        F.col("revenue").alias("value"),
    )
    grid = R.rfm_heatmap(scores)
    heat = grid.select(
        F.lit(None).cast("bigint").alias("filter_id"),
        F.lit("rfm_heatmap").alias("panel"),
        F.explode(
            F.array(
                *[
                    F.struct(F.concat(F.lit("R"), F.col("R").cast("string"), F.lit(f"F{k}")).alias("label"), F.col(f"F{k}").alias("value"))
                    for k in range(1, 6)
                ]
            )
        ).alias("kv"),
    ).select("filter_id", "panel", "kv.label", "kv.value").where(F.col("value").isNotNull())
    top = R.top_customers(scores).select(
        F.lit(None).cast("bigint").alias("filter_id"),
        F.lit("top_customers").alias("panel"),
        F.explode(
            F.array(
                *[
                    F.struct(F.concat_ws("|", F.col("user_id").cast("string"), F.lit(c)).alias("label"), F.col(c).cast("double").alias("value"))
                    for c in ("recency_days", "frequency", "monetary", "R", "F", "M")
                ]
            )
        ).alias("kv"),
    ).select("filter_id", "panel", "kv.label", "kv.value")
    out = header
    for p in (series, share, trend, heat, top):
        out = out.unionByName(p)
    return out


def dashboard_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the curated tables, then build every panel for every saved selection."""
    out = scratch_path(spark, "dashboard")
    full_refresh(spark, read_order_feed(spark, root), out)
    return dashboard_panels(spark, out, read_report_filters(spark, root))


# DuckDB statement for :func:`curated_orders_by_day`.
CURATED_ORDERS_BY_DAY_SQL = f"""
SELECT *, CAST(ts AS DATE) AS order_date FROM ({CLEAN_ORDERS_SQL}) AS clean_orders
"""
