"""Runnable jobs: each takes a session and the folder holding the raw tables.

The folder holds ``order_feed``, ``feed_files`` and ``report_filters`` as
Parquet (see :mod:`ordertide.sources.feed`).  Every job reads them whole and
returns a lazy DataFrame of its result, except the refresh jobs, which write
tables and return a report of what they stored.

Jobs that need an aggregate of the orders more than once (customers with their
recency anchor, daily tables with their date bounds) checkpoint it when they
are called and read it back, so each job reads and parses the feed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators import categories as G
from ordertide.operators import clean as C
from ordertide.operators import cohorts as H
from ordertide.operators import feed_quality as Q
from ordertide.operators import kpis as K
from ordertide.operators import rfm as R
from ordertide.operators import selections as S
from ordertide.operators import trends as T
from ordertide.operators.reliance import category_reliance_on_top_customers, customer_category_spend
from ordertide.plans.materialize import checkpointed
from ordertide.session import scratch_path
from ordertide.sources.feed import read_feed_files, read_order_feed, read_report_filters, scan_order_feed
from ordertide.sources.store import TableStore


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_orders(read_order_feed(spark, root))


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_lines(read_order_feed(spark, root))


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    return R.with_recency(checkpointed(R.per_customer(_clean(spark, root))))


def _scores(spark: SparkSession, root: str, relative_error: float = 0.0) -> DataFrame:
    m = _metrics(spark, root)
    return R.score(m, R.cutoffs(m, relative_error))


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return checkpointed(K.daily_kpis(_clean(spark, root), sort=False))


def _by_category(spark: SparkSession, root: str) -> DataFrame:
    return checkpointed(K.category_daily(_clean(spark, root), sort=False))


def _selected(spark: SparkSession, root: str, rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What a selection report takes: the saved selections, stored rows with a date, and the rows' date bounds."""
    return read_report_filters(spark, root), rows, S.day_bounds(rows)


# Cleaning and the feed


def scan_order_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return scan_order_feed(read_order_feed(spark, root))


def clean_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root)


def reject_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return C.reject_counts(C.rejected_orders(read_order_feed(spark, root)))


def order_count_job(spark: SparkSession, root: str) -> DataFrame:
    return C.order_count(_clean(spark, root))


def header_mismatch_files_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.header_mismatch_files(read_feed_files(spark, root), read_order_feed(spark, root))


def feed_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.feed_reconciliation(read_feed_files(spark, root), read_order_feed(spark, root))


def field_count_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.field_count_anomalies(read_order_feed(spark, root))


def duplicate_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_orders(_lines(spark, root))


def late_arrivals_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.late_arrivals_by_day(_lines(spark, root), read_feed_files(spark, root))


def file_latency_by_source_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.file_latency_by_source(_lines(spark, root), read_feed_files(spark, root))


def double_counted_revenue_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.double_counted_revenue_by_day(_lines(spark, root), read_feed_files(spark, root))


# Curated daily tables


def daily_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return K.daily_kpis(_clean(spark, root))


def category_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return K.category_daily(_clean(spark, root))


def payment_mix_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    return K.payment_mix_by_day(_clean(spark, root))


def date_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    return K.date_bounds(_clean(spark, root))


def category_list_job(spark: SparkSession, root: str) -> DataFrame:
    return K.category_list(_by_category(spark, root))


def daily_active_users_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return K.daily_active_users_approx(_clean(spark, root))


# Customers


def customer_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return _metrics(spark, root)


def recency_anchor_job(spark: SparkSession, root: str) -> DataFrame:
    return R.recency_anchor(_clean(spark, root))


def rfm_cutoffs_exact_job(spark: SparkSession, root: str) -> DataFrame:
    return R.cutoffs(_metrics(spark, root), 0.0)


def rfm_cutoffs_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return R.cutoffs(_metrics(spark, root), 0.01)


def rfm_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return _scores(spark, root)


def rfm_scores_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return _scores(spark, root, 0.01)


def rfm_cells_job(spark: SparkSession, root: str) -> DataFrame:
    return R.rfm_cells(_scores(spark, root))


def rfm_heatmap_job(spark: SparkSession, root: str) -> DataFrame:
    return R.rfm_heatmap(_scores(spark, root))


def top_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return R.top_customers(_scores(spark, root))


def rfm_code_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return R.rfm_code_counts(_scores(spark, root))


def rfm_segments_job(spark: SparkSession, root: str) -> DataFrame:
    return R.rfm_segments(_scores(spark, root))


def segment_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return R.segment_summary(R.rfm_segments(_scores(spark, root)))


def cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return H.cohort_retention(H.customer_months(_clean(spark, root)))


def segment_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose segment changed over the last ninety days of orders."""
    orders = checkpointed(_clean(spark, root).select("user_id", "ts", "amount"))
    newest = orders.agg(F.max("ts")).scalar()
    return H.segment_changes(checkpointed(H.two_snapshots(orders, H.days_before(newest, H.CHANGE_DAYS))))


# Categories


def merge_category_spellings_job(spark: SparkSession, root: str) -> DataFrame:
    """Store daily totals under common category names (``category_daily_merged``) and return the names."""
    by_category = _by_category(spark, root)
    spellings = checkpointed(G.merged_spellings(by_category))
    store = TableStore(spark, scratch_path(spark, "categories"))
    store.write("category_daily_merged", G.category_daily_merged(by_category, spellings))
    store.commit()
    return spellings


def category_cross_sell_job(spark: SparkSession, root: str) -> DataFrame:
    orders = checkpointed(_clean(spark, root).select("user_id", "ts", "amount", "category"))
    spellings = checkpointed(G.merged_spellings(K.category_daily(orders, sort=False)))
    return G.category_cross_sell(G.customer_categories(orders), spellings)


def suspicious_amounts_job(spark: SparkSession, root: str) -> DataFrame:
    columns = ["order_id", "user_id", "ts", "amount", "category"]
    return G.suspicious_amounts(checkpointed(_clean(spark, root).select(*columns)))


# Saved selections


def kpi_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return S.kpi_summary(*_selected(spark, root, _daily(spark, root)))


def kpi_display_job(spark: SparkSession, root: str) -> DataFrame:
    return S.kpi_display(*_selected(spark, root, _daily(spark, root)))


def revenue_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    return S.revenue_by_day(*_selected(spark, root, _daily(spark, root)))


def category_trend_job(spark: SparkSession, root: str) -> DataFrame:
    t = S.category_trend(*_selected(spark, root, _by_category(spark, root)))
    return t.select("filter_id", "date", "category", "revenue")


def category_share_job(spark: SparkSession, root: str) -> DataFrame:
    return S.category_share(*_selected(spark, root, _by_category(spark, root)))


def kpi_summary_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    cells = checkpointed(S.customer_category_days(_clean(spark, root)))
    bitmaps = S.customer_bitmaps(cells, checkpointed(S.numbered_customers(cells)), ["date", "category"])
    return S.kpi_summary_by_category(read_report_filters(spark, root), cells, checkpointed(bitmaps), S.day_bounds(cells))


def unique_users_in_range_job(spark: SparkSession, root: str) -> DataFrame:
    days = checkpointed(S.user_days(_clean(spark, root)))
    bitmaps = S.customer_bitmaps(days, checkpointed(S.numbered_customers(days)), ["date"])
    return S.unique_users_in_range(*_selected(spark, root, checkpointed(bitmaps)))


def unique_users_in_range_approx_job(spark: SparkSession, root: str) -> DataFrame:
    sketches = checkpointed(K.daily_user_sketches(_clean(spark, root)))
    return S.unique_users_in_range_approx(*_selected(spark, root, sketches))


def category_mix_shift_job(spark: SparkSession, root: str) -> DataFrame:
    return S.category_mix_shift(*_selected(spark, root, _by_category(spark, root)))


def aov_mix_effect_job(spark: SparkSession, root: str) -> DataFrame:
    return S.aov_mix_effect(*_selected(spark, root, _by_category(spark, root)))


# Trends


def category_volatility_job(spark: SparkSession, root: str) -> DataFrame:
    return T.category_volatility(_by_category(spark, root))


def category_revenue_slope_job(spark: SparkSession, root: str) -> DataFrame:
    return T.category_revenue_slope(_by_category(spark, root))


def category_daily_zscore_job(spark: SparkSession, root: str) -> DataFrame:
    return T.category_daily_zscore(_by_category(spark, root))


def category_share_volatility_job(spark: SparkSession, root: str) -> DataFrame:
    return T.category_share_volatility(_by_category(spark, root))


def weekday_pattern_job(spark: SparkSession, root: str) -> DataFrame:
    return T.weekday_pattern(_daily(spark, root))


def weekend_weekday_split_job(spark: SparkSession, root: str) -> DataFrame:
    return T.weekend_weekday_split(_daily(spark, root))


def revenue_trend_slope_job(spark: SparkSession, root: str) -> DataFrame:
    return T.revenue_trend_slope(_daily(spark, root))


def daily_revenue_zscore_job(spark: SparkSession, root: str) -> DataFrame:
    return T.daily_revenue_zscore(_daily(spark, root))


def revenue_change_decomposition_job(spark: SparkSession, root: str) -> DataFrame:
    return T.revenue_change_decomposition(_daily(spark, root))


def category_crossovers_job(spark: SparkSession, root: str) -> DataFrame:
    by_category = _by_category(spark, root)
    return T.category_crossovers(by_category.select("date").distinct(), by_category)


def category_reliance_on_top_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return category_reliance_on_top_customers(checkpointed(customer_category_spend(_clean(spark, root))))


def promo_reliance_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    from ordertide.operators.promo import promo_reliance_by_category

    return promo_reliance_by_category(_clean(spark, root))


def order_merge_latest_job(spark: SparkSession, root: str) -> DataFrame:
    from ordertide.plans.merge import merge_in_landing_batches

    return merge_in_landing_batches(spark, root)
