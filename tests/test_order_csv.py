"""Orders from delivered CSV files."""

import pytest

from ordertide.operators import clean as C
from ordertide.plans import refresh as RF
from ordertide.sources.feed import list_order_csv, read_order_csv
from ordertide.sources.store import TableStore

HEADER = "order_id,user_id,ts,amount,category,used_promo,payment_type"

# Made-up deliveries.
FILES = {
    1: HEADER + '\n1,7,2025-03-01T09:00:00,10.50,"Home, ""Décor""",0,CARD\n2,7,2025-03-02 10:00:00,2.25, Toys ,1,CASH\n\n',
    2: "﻿ORDER_ID,user_id\r\n3,8,2025-03-01,1.00\r\n4,8,2025-03-01,2.00,Toys,0,CARD,web\r\n",
    3: HEADER.replace("used_promo,payment_type", "payment_type,used_promo") + "\n5,9,2025-03-01,4.00,a\\b,CARD,0\n",
    4: HEADER + "\n",
    5: "",
    6: HEADER + '\nx,9,2025-03-01,4.00,"","a,b",\n6,9,2025-03-01,-1,Toys,0,CARD\n7,,,,\n',
    7: "8,9,2025-03-01,4.00,Toys,0,CARD",  # the first line is a header whatever it says
}


@pytest.fixture
def folder(tmp_path):
    for file_id, text in FILES.items():
        (tmp_path / "in" / f"file_id={file_id}").mkdir(parents=True)
        (tmp_path / "in" / f"file_id={file_id}" / "orders.csv").write_bytes(text.encode())
    return str(tmp_path / "in")


def test_lines_bind_by_position(spark, folder):
    got = {(r.file_id, r.order_id): tuple(r)[2:] for r in read_order_csv(spark, folder).collect()}
    assert got == {
        (1, "1"): ("7", "2025-03-01T09:00:00", "10.50", 'Home, "Décor"', "0", "CARD", 7),
        (1, "2"): ("7", "2025-03-02 10:00:00", "2.25", " Toys ", "1", "CASH", 7),
        (2, "3"): ("8", "2025-03-01", "1.00", None, None, None, 4),
        (2, "4"): ("8", "2025-03-01", "2.00", "Toys", "0", "CARD", 8),
        (3, "5"): ("9", "2025-03-01", "4.00", "a\\b", "CARD", "0", 7),
        (6, "x"): ("9", "2025-03-01", "4.00", "", "a,b", None, 7),
        (6, "6"): ("9", "2025-03-01", "-1", "Toys", "0", "CARD", 7),
        (6, "7"): (None, None, None, None, None, None, 5),
    }
    assert sorted(r.file_id for r in list_order_csv(spark, folder).collect()) == list(FILES)


def test_refresh_reports_every_file(spark, folder, tmp_path):
    root = str(tmp_path / "out")
    got = sorted(tuple(r) for r in RF.refresh_from_csv(spark, folder, root).collect())
    assert got == [
        (1, 2, 0, 0, 2, 12.75),
        (2, 2, 1, 1, 2, 3.0),
        (3, 1, 0, 0, 1, 4.0),
        (4, 0, 0, 0, 0, 0.0),
        (5, 0, 0, 0, 0, 0.0),
        (6, 3, 1, 0, 0, 0.0),
        (7, 0, 0, 0, 0, 0.0),
    ]
    stored = TableStore(spark, root)
    assert stored.read("orders_clean").count() == C.clean_orders(read_order_csv(spark, folder)).count() == 5
    assert [tuple(r)[1:4] for r in stored.read("kpis_by_day").orderBy("date").collect()] == [(17.5, 4, 3), (2.25, 1, 1)]
    assert "category_daily" in stored and "rfm_scores" in stored


def test_lines_are_counted_without_parsing_them_again(spark, folder, tmp_path):
    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    assert "from_csv" in plan(read_order_csv(spark, folder))
    assert "from_csv" not in plan(RF.refresh_from_csv(spark, folder, str(tmp_path / "out")))


def test_missing_files_are_named(spark):
    with pytest.raises(FileNotFoundError, match="/nonexistent/orders"):
        read_order_csv(spark, "/nonexistent/orders")
