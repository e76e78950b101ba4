import tempfile

import pytest
from feed_rows import feed_frame
from pyspark.sql import functions as F

from ordertide.operators import clean as C
from ordertide.operators import kpis as K
from ordertide.operators import rfm as R
from ordertide.plans import refresh as RF
from ordertide.plans.merge import merge_files
from ordertide.sources.feed import read_order_feed, read_report_filters
from ordertide.sources.store import TableStore


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.001")


def report(df):
    return {r.table_name: (r.row_count, round(r.revenue, 4)) for r in df.collect()}


def test_full_refresh_stores_four_tables_and_replaces(spark, root):
    out = tempfile.mkdtemp(prefix="ordertide-test-")
    feed = read_order_feed(spark, root)
    first = report(RF.full_refresh(spark, feed, out))
    assert set(first) == {"orders_clean", "kpis_by_day", "category_daily", "rfm_scores"}
    assert len({v[1] for v in first.values()}) == 1
    assert first["orders_clean"][0] == C.clean_orders(feed).count()
    assert report(RF.full_refresh(spark, feed, out)) == first
    assert TableStore(spark, out).read("kpis_by_day").count() == first["kpis_by_day"][0]


def test_missing_input_names_the_path(spark):
    with pytest.raises(FileNotFoundError, match="order_feed"):
        read_order_feed(spark, "/nonexistent/ordertide-input")


def test_curated_orders_by_day_round_trip(spark, root):
    out = tempfile.mkdtemp(prefix="ordertide-test-")
    feed = read_order_feed(spark, root)
    back = RF.curated_orders_by_day(spark, feed, out)
    clean = C.clean_orders(feed)
    assert back.drop("order_date").exceptAll(clean).count() == 0
    assert clean.exceptAll(back.drop("order_date")).count() == 0
    day = back.select("order_date").first()[0]
    one = TableStore(spark, out).read("orders_clean", [str(day)])
    assert one.count() == K.with_order_day(clean).where(F.col("date") == day).count()
    rows = back.count()
    assert RF.curated_orders_by_day(spark, feed, out).count() == rows


def test_dashboard_lists_every_figure_of_top_customers(spark, root):
    out = tempfile.mkdtemp(prefix="ordertide-test-")
    RF.full_refresh(spark, read_order_feed(spark, root), out)
    panels = RF.dashboard_panels(spark, out, read_report_filters(spark, root))
    got = {r.label: r.value for r in panels.where("panel = 'top_customers'").collect()}
    top = [r.asDict() for r in R.top_customers(TableStore(spark, out).read("rfm_scores")).collect()]
    assert got == {f"{r['user_id']}|{c}": float(r[c]) for r in top for c in r if c != "user_id"}


def test_incremental_refresh_writes_only_touched_days(spark):
    # Made-up deliveries: the second one holds a late line for the first day.
    days = [[(1, 1, "2025-03-01", "5.00", "A", "0", "X"), (2, 2, "2025-03-02", "6.00", "A", "0", "X")], [(3, 3, "2025-03-01", "7.00", "B", "0", "X")]]
    feed = feed_frame(spark, days[0], 1).unionByName(feed_frame(spark, days[1], 2))
    files = spark.createDataFrame([(1, 10), (2, 20)], "file_id long, t long").select("file_id", F.timestamp_seconds("t").alias("landed_at"))
    out = tempfile.mkdtemp(prefix="ordertide-test-")
    RF.full_refresh(spark, feed, out, 0.0, files, F.timestamp_seconds(F.lit(10)))
    old = {day: set(TableStore(spark, out).read("orders_clean", [day]).inputFiles()) for day in ("2025-03-01", "2025-03-02")}
    RF.incremental_refresh(spark, feed, files, out)
    new = {day: set(TableStore(spark, out).read("orders_clean", [day]).inputFiles()) for day in old}
    assert not old["2025-03-01"] & new["2025-03-01"] and old["2025-03-02"] == new["2025-03-02"]
    assert [tuple(r)[1:4] for r in TableStore(spark, out).read("kpis_by_day").orderBy("date").collect()] == [(12.0, 2, 2), (6.0, 1, 1)]


def test_withdrawal_moves_no_stored_orders(spark, monkeypatch, tmp_path):
    # Made-up deliveries: the second file repeats an order of the first.
    lines = [(1, 1, "2025-03-01", "5.00", "A", "0", "X"), (2, 2, "2025-03-02", "6.00", "A", "0", "X")]
    feed = feed_frame(spark, lines, 1).unionByName(feed_frame(spark, lines[:1], 2))
    RF.full_refresh(spark, feed, str(tmp_path), 0.0)
    plans, write = [], TableStore.write

    def watched(store, name, rows, *args, **kwargs):
        if name == "orders_clean":
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
            assert kwargs.get("in_place")
        return write(store, name, rows, *args, **kwargs)

    monkeypatch.setattr(TableStore, "write", watched)
    gone = spark.createDataFrame([(2,), (2,), (9,)], "file_id long")
    assert report(RF.withdraw_files(spark, gone, str(tmp_path)))["orders_clean"] == (2, 11.0)
    assert len(plans) == 1 and "hashpartitioning" not in plans[0] and "BroadcastHashJoin" in plans[0]
