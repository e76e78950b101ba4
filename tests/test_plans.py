"""The physical plans have the shape the library relies on."""

import datetime

import pytest

from ordertide.operators import clean as C
from ordertide.operators import kpis as K
from ordertide.operators import rfm as R
from ordertide.plans import jobs
from ordertide.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_and_pushed_null_checks(spark, data_dir):
    feed = read_table(spark, str(data_dir / "sf0.001"), "order_feed")
    for df in (K.daily_kpis(C.clean_orders(feed)), R.rfm_scores(C.clean_orders(feed))):
        p = plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
            assert node not in p
        assert "PushedFilters: [IsNotNull(order_id), IsNotNull(user_id), IsNotNull(ts), IsNotNull(amount)]" in p


def test_top_customers_is_a_top_k(spark, data_dir):
    feed = read_table(spark, str(data_dir / "sf0.001"), "order_feed")
    df = R.top_customers(R.rfm_scores(C.clean_orders(feed)))
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()


def test_building_transforms_starts_no_job(spark, data_dir):
    feed = read_table(spark, str(data_dir / "sf0.001"), "order_feed")
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    R.rfm_heatmap(R.rfm_scores(C.clean_orders(feed)))
    K.category_daily(C.clean_orders(feed))
    assert len(tracker.getJobIdsForGroup(None)) == before


def test_field_parsers_run_once_per_line(spark, data_dir):
    feed = read_table(spark, str(data_dir / "sf0.001"), "order_feed")
    for df in (C.clean_orders(feed), C.rejected_orders(feed)):
        p = plan(df)
        assert p.count("RLIKE(order_id") == 1
        assert p.count("RLIKE(amount") == 1


@pytest.mark.parametrize(
    "job",
    [
        jobs.customer_metrics_job,
        jobs.kpi_summary_job,
        jobs.category_share_job,
        jobs.kpi_summary_by_category_job,
        jobs.unique_users_in_range_job,
        jobs.revenue_trend_slope_job,
        jobs.category_crossovers_job,
    ],
)
def test_jobs_do_not_parse_the_feed_again(spark, data_dir, job):
    assert "RLIKE" not in plan(job(spark, str(data_dir / "sf0.001")))
