"""Reliance on top customers, against worked-out values and the SQL statement."""

import duckdb
import pytest

from ordertide.operators.reliance import (
    CATEGORY_RELIANCE_ON_TOP_CUSTOMERS_SQL,
    category_reliance_on_top_customers,
    customer_category_spend,
)
from ordertide.plans.jobs import category_reliance_on_top_customers_job


def test_small_case(spark):
    rows = [("a", 1, 10.0), ("a", 2, 30.0), ("a", 3, 60.0), ("b", 3, 5.0), ("b", 2, 15.0), (None, 1, 100.0), ("c", 2, 7.0)]
    orders = spark.createDataFrame(rows, "category string, user_id long, amount double")
    got = category_reliance_on_top_customers(customer_category_spend(orders), 1).collect()
    # Customer 1 spends most over all orders, thanks to orders without a category.
    assert {tuple(r) for r in got} == {("a", 100.0, 10.0, 0.1, 0.6), ("b", 20.0, 0.0, 0.0, 0.75), ("c", 7.0, 0.0, 0.0, 1.0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_sql(spark, data_dir, folder):
    root = data_dir / folder
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW order_feed AS FROM '{root}/order_feed.parquet'")
    expected = {r[0]: r[1:] for r in con.execute(CATEGORY_RELIANCE_ON_TOP_CUSTOMERS_SQL).fetchall()}
    got = {r[0]: tuple(r)[1:] for r in category_reliance_on_top_customers_job(spark, str(root)).collect()}
    assert got.keys() == expected.keys()
    for category, values in got.items():
        assert values == pytest.approx(expected[category], rel=1e-12)
