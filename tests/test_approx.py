"""Sketch-based queries stay within their stated error of the exact answers."""

import math

import pytest

from ordertide.operators import clean as C
from ordertide.operators import kpis as K
from ordertide.operators import rfm as R
from ordertide.sources.feed import read_order_feed, read_report_filters


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = str(data_dir / "sf0.001")
    orders = C.clean_orders(read_order_feed(spark, root)).cache()
    return orders, read_report_filters(spark, root)


def test_daily_active_users_within_five_percent(tables):
    orders, _ = tables
    exact = {r.date: r.active_users for r in K.daily_kpis(orders).collect()}
    est = {r.date: r.active_users_est for r in K.daily_active_users_approx(orders).collect()}
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert abs(est[d] - n) <= math.ceil(0.05 * n)


def test_approx_cutoffs_and_scores_use_one_allowed_set(tables):
    orders, _ = tables
    metrics = R.customer_metrics(orders).cache()
    cuts = R.cutoffs(metrics, 0.01).collect()
    values = {m: [r[m] for r in metrics.select(m).collect()] for m in R.RFM_METRICS}
    n = metrics.count()
    for r in cuts:
        xs = [float(v) for v in values[r.metric]]
        c, p = r.cutoff, r.probability
        assert c in xs
        assert sum(x < c for x in xs) <= math.ceil((p + 0.01) * n)
        assert sum(x <= c for x in xs) >= math.floor((p - 0.01) * n)
    fixed = metrics.sparkSession.createDataFrame([tuple(r) for r in cuts], "metric string, probability double, cutoff double")
    assert R.score(metrics, fixed).exceptAll(R.score(metrics, fixed)).count() == 0
    got = {r.user_id: r.RFM for r in R.score(metrics, fixed).collect()}
    by = {(r.metric, r.probability): r.cutoff for r in cuts}

    def k(name, v):
        return sum(v > by[(name, p)] for p in (0.2, 0.4, 0.6, 0.8))

    for m in metrics.collect():
        want = f"{5 - k('recency_days', m.recency_days)}{1 + k('frequency', m.frequency)}{1 + k('monetary', m.monetary)}"
        assert got[m.user_id] == want
