import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordertide.operators.quantiles import approx_quantiles, exact_quantiles, join_groups

PROBS = (0.2, 0.4, 0.6, 0.8)


def brute(values, p):
    s = sorted(values)
    k = math.ceil(round(p * len(s), 9))
    return s[k - 1]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=30), min_size=1, max_size=60))
def test_exact_matches_sorted_position(spark, values):
    df = spark.createDataFrame([(float(v), float(v % 7)) for v in values], "a double, b double")
    got = {(r.metric, r.probability): r.value for r in exact_quantiles(df, ["a", "b"], PROBS).collect()}
    for p in PROBS:
        assert got[("a", p)] == brute([float(v) for v in values], p)
        assert got[("b", p)] == brute([float(v % 7) for v in values], p)


def test_exact_with_narrow_brackets_on_many_values(spark):
    # Enough values that the sketch brackets are used, with a heavy tie.
    n = 30000
    rows = [(float(i % 997) if i % 3 else 1.0,) for i in range(n)]
    df = spark.createDataFrame(rows, "x double").repartition(7)
    got = {r.probability: r.value for r in exact_quantiles(df, ["x"], PROBS, accuracy=1000).collect()}
    values = [r[0] for r in rows]
    for p in PROBS:
        assert got[p] == brute(values, p)


def test_nulls_are_ignored(spark):
    df = spark.createDataFrame([(1.0,), (None,), (3.0,), (2.0,)], "x double")
    got = {r.probability: r.value for r in exact_quantiles(df, ["x"], (0.5,)).collect()}
    assert got == {0.5: 2.0}


def test_approx_within_rank_error(spark):
    n = 20000
    rows = [(float((i * 7919) % 10007),) for i in range(n)]
    df = spark.createDataFrame(rows, "x double").repartition(5)
    values = [r[0] for r in rows]
    for r in approx_quantiles(df, ["x"], PROBS, 0.01).collect():
        c, p = r.value, r.probability
        assert c in set(values)
        assert sum(v < c for v in values) <= math.ceil((p + 0.01) * n)
        assert sum(v <= c for v in values) >= math.floor((p - 0.01) * n)


def test_large_group_is_joined_by_several_tasks(spark):
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    try:
        rows = spark.range(1000).select(F.lit("all").alias("metric"), "id")
        limits = spark.createDataFrame([("all", 7), ("none", 8)], "metric string, low int")
        joined = join_groups(rows, limits, "metric", "id").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(r.id for r in joined) == list(range(1000)) and {r.low for r in joined} == {7}
    assert len({r.task for r in joined}) > 1
