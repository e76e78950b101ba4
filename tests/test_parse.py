import datetime as dt

from ordertide.functions.parse import parse_amount, parse_bigint, parse_int, parse_timestamp, utc_day


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr("v").alias("x")).first()[0]


def test_integers(spark):
    assert one(spark, parse_bigint, " 42 ") == 42
    assert one(spark, parse_bigint, "+7") == 7
    assert one(spark, parse_bigint, "-7") == -7
    assert one(spark, parse_bigint, "3000000000") == 3000000000
    assert one(spark, parse_bigint, "99999999999999999999") is None
    assert one(spark, parse_bigint, "12.0") is None
    assert one(spark, parse_bigint, "ORD-1") is None
    assert one(spark, parse_bigint, "guest") is None
    assert one(spark, parse_bigint, "") is None
    assert one(spark, parse_int, "3000000000") is None
    assert one(spark, parse_int, "yes") is None
    assert one(spark, parse_int, "2") == 2


def test_amounts(spark):
    assert one(spark, parse_amount, "100.25") == 100.25
    assert one(spark, parse_amount, " 5 ") == 5.0
    assert one(spark, parse_amount, "-0.00") == 0.0
    for bad in ["NaN", "Inf", "Infinity", "n/a", "1e3", "1,299.00", "100000000000000", "", "1.", ".5"]:
        assert one(spark, parse_amount, bad) is None, bad
    assert one(spark, parse_amount, "99999999999999.99") == 99999999999999.99


def test_timestamps(spark):
    utc = dt.timezone.utc
    ok = {
        "2025-03-01T10:00:00": dt.datetime(2025, 3, 1, 10, 0, 0, tzinfo=utc),
        "2025-03-01 10:00:00": dt.datetime(2025, 3, 1, 10, 0, 0, tzinfo=utc),
        "2025-03-01T10:00:00.5": dt.datetime(2025, 3, 1, 10, 0, 0, 500000, tzinfo=utc),
        "2025-03-01T10:00:00.123456Z": dt.datetime(2025, 3, 1, 10, 0, 0, 123456, tzinfo=utc),
        "2025-03-01T23:30:00+05:30": dt.datetime(2025, 3, 1, 18, 0, 0, tzinfo=utc),
        "2025-03-01T23:30:00-02:00": dt.datetime(2025, 3, 2, 1, 30, 0, tzinfo=utc),
        "2025-03-01": dt.datetime(2025, 3, 1, tzinfo=utc),
        "1970-01-01T00:00:00": dt.datetime(1970, 1, 1, tzinfo=utc),
        " 2024-02-29T12:00:00 ": dt.datetime(2024, 2, 29, 12, tzinfo=utc),
    }
    for text, want in ok.items():
        got = one(spark, parse_timestamp, text)
        assert got is not None and got.astimezone(utc) == want, text
    bad = ["2025-02-30T10:00:00", "2025-13-01T10:00:00", "31/12/2024 18:40", "10:00:00", "1718000000",
           "NULL", "", "not-a-time", "2025-03-01T24:00:00", "2025-03-01T23:59:60", "2025-03-01T10:00",
           "2025-03-01T10:00:00.1234567", "2025-03-01TT10:00:00"]
    for text in bad:
        assert one(spark, parse_timestamp, text) is None, text


def test_utc_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2025-03-01T23:30:00-02:00",)], "v string")
        assert df.select(utc_day(parse_timestamp("v"))).first()[0] == dt.date(2025, 3, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
