"""Stored tables: slices, commits, and what a stopped job leaves."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from ordertide.sources.store import TableStore


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_tables_change_at_commit_only(spark, tmp_path):
    root = str(tmp_path)
    first = TableStore(spark, root)
    assert first.version == 0 and "a" not in first
    with pytest.raises(FileNotFoundError, match="missing table 'a'"):
        first.read("a")
    first.write("a", spark.range(3))
    assert "a" not in TableStore(spark, root)
    first.commit(upto=3)
    second = TableStore(spark, root)
    second.write("a", spark.range(5))
    second.write("b", spark.range(1))
    seen = TableStore(spark, root)  # a job that stops here changes nothing
    assert rows(seen.read("a")) == [(0,), (1,), (2,)] and "b" not in seen and seen.notes == {"upto": 3}
    assert rows(second.read("a")) == [(i,) for i in range(5)]
    second.commit()
    last = TableStore(spark, root)
    assert last.version == 2 and "b" in last and last.notes == {"upto": 3}
    assert rows(seen.read("a")) == [(0,), (1,), (2,)]  # a reader keeps its version
    assert len(last.unused_folders()) == 1


def test_only_given_slices_are_replaced(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    numbers = spark.range(20).select("id", (F.col("id") % 4).alias("s"))
    store.write("t", numbers, by="s")
    got = store.write("t", numbers.where("s = 1").selectExpr("id + 100 as id", "s"), by="s", slices=["1", "2"])
    assert rows(got) == sorted([(i, i % 4) for i in range(20) if i % 4 in (0, 3)] + [(i + 100, 1) for i in range(1, 20, 4)])
    assert rows(store.read("t", ["1", "2", "9"])) == [(i + 100, 1) for i in range(1, 20, 4)]
    with pytest.raises(ValueError, match="not to be replaced"):
        store.write("t", numbers, by="s", slices=["1"])
    assert store.write("t", numbers.limit(0), by="s", slices=["0", "1", "2", "3"]).columns == ["id", "s"]
    assert rows(store.read("t")) == []


def test_second_commit_of_a_version_fails(spark, tmp_path):
    a, b = TableStore(spark, str(tmp_path)), TableStore(spark, str(tmp_path))
    a.write("t", spark.range(1))
    a.commit()
    b.write("t", spark.range(2))
    with pytest.raises(Py4JJavaError, match="AlreadyExists"):
        b.commit()
    assert rows(TableStore(spark, str(tmp_path)).read("t")) == [(0,)]
