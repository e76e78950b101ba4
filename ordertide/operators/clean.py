"""Cleaning: split delivered lines into valid orders and a quarantine.

A line is a valid order when, after parsing, it has an order id, an account,
a time and a positive amount.  Nothing is deduplicated: a line written twice,
a redelivered file and a corrected re-send all stay separate rows.  Every
delivered line ends up in exactly one of :func:`clean_orders` and
:func:`rejected_orders`.

All of it is a per-row projection and filter with no shuffle; null checks on
the raw text columns are added so the Parquet scan can skip rows early.
Each field parser runs once per line (see :func:`parse_once`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.sources.feed import ORDER_FIELDS, typed_fields

# Reasons a line is dropped, in the order the rules are checked.
REJECT_REASONS = [
    "missing_order_id",
    "missing_user_id",
    "bad_ts",
    "bad_amount",
    "non_positive_amount",
]

REQUIRED_TEXT = ["order_id", "user_id", "ts", "amount"]


def is_valid_order(order_id: Column, user_id: Column, ts: Column, amount: Column) -> Column:
    return (
        order_id.isNotNull()
        & user_id.isNotNull()
        & ts.isNotNull()
        & amount.isNotNull()
        & (amount > 0)
    )


def valid_order() -> Column:
    """The validity rule over the parsed order columns of a frame."""
    return is_valid_order(F.col("order_id"), F.col("user_id"), F.col("ts"), F.col("amount"))


def parse_once(feed: DataFrame, columns: list[Column]) -> DataFrame:
    """Select ``columns`` from ``feed`` so that later filters reuse them.

    Spark moves a filter below the projection that computes its columns by
    substituting the expressions, so every field parser would run twice per
    line: once in the filter, again in the projection.  Packing the parsed
    values into one struct per line and unpacking it with ``inline`` makes
    them the output of a generator, which filters are never moved below.
    """
    return feed.select(F.inline(F.array(F.struct(*columns))))


def clean_lines(feed: DataFrame) -> DataFrame:
    """Valid order lines with their ``file_id``: file_id + the seven order columns."""
    raw_present = F.lit(True)
    for c in REQUIRED_TEXT:
        raw_present = raw_present & F.col(c).isNotNull()
    typed = [F.col("file_id").cast("bigint").alias("file_id"), *typed_fields()]
    return parse_once(feed.where(raw_present), typed).where(valid_order())


def clean_orders(feed: DataFrame) -> DataFrame:
    """The stored ``orders_clean`` table: the seven order columns of valid lines."""
    return clean_lines(feed).select(*ORDER_FIELDS)


def reject_reason(scanned: DataFrame) -> Column:
    """First rule a parsed line breaks, or null for a valid order."""
    return (
        F.when(scanned["order_id"].isNull(), F.lit("missing_order_id"))
        .when(scanned["user_id"].isNull(), F.lit("missing_user_id"))
        .when(scanned["ts"].isNull(), F.lit("bad_ts"))
        .when(scanned["amount"].isNull(), F.lit("bad_amount"))
        .when(scanned["amount"] <= 0, F.lit("non_positive_amount"))
    )


def judged_lines(feed: DataFrame) -> DataFrame:
    """Every delivered line, parsed once: file_id, the order columns, the delivered text (``raw_*``) and ``reason``.

    ``reason`` is the first rule that the line breaks, and null for a valid order.
    """
    lines = parse_once(
        feed,
        [
            F.col("file_id").cast("bigint").alias("file_id"),
            *[F.col(c).alias(f"raw_{c}") for c in REQUIRED_TEXT],
            *typed_fields(),
        ],
    )
    return lines.select("*", reject_reason(lines).alias("reason"))


def valid_orders(judged: DataFrame) -> DataFrame:
    """The seven order columns of the valid lines among :func:`judged_lines`."""
    return judged.where(F.col("reason").isNull()).select(*ORDER_FIELDS)


def dropped_lines(judged: DataFrame) -> DataFrame:
    """The other lines among :func:`judged_lines`, as :func:`rejected_orders` gives them."""
    text = [F.col(f"raw_{c}").alias(c) for c in REQUIRED_TEXT]
    return judged.where(F.col("reason").isNotNull()).select("file_id", *text, "reason")


def rejected_orders(feed: DataFrame) -> DataFrame:
    """Dropped lines with the delivered text and the first rule each breaks.

    Columns: file_id, order_id, user_id, ts, amount (as delivered), reason.
    """
    return dropped_lines(judged_lines(feed))


def reject_counts(rejected: DataFrame) -> DataFrame:
    """Dropped lines per (file_id, reason); files without drops have no row."""
    return rejected.groupBy("file_id", "reason").agg(F.count(F.lit(1)).alias("lines"))


def order_count(orders: DataFrame) -> DataFrame:
    """One row: ``orders`` = number of clean orders (0 when none survive)."""
    return orders.agg(F.count(F.lit(1)).alias("orders"))


# DuckDB statement over the ``order_feed`` view giving every delivered line
# typed as by :func:`ordertide.sources.feed.scan_order_feed`.
SCANNED_ORDER_FEED_SQL = r"""
WITH stripped AS (
  SELECT file_id, category, payment_type, n_fields,
         order_id AS raw_order_id, user_id AS raw_user_id, ts AS raw_ts, amount AS raw_amount,
         trim(order_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS o,
         trim(user_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS u,
         trim(ts, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t,
         trim(amount, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS a,
         trim(used_promo, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS p
  FROM order_feed
), zoned AS (
  SELECT *,
         CASE WHEN t LIKE '%Z' THEN 1
              WHEN length(t) >= 16 AND substr(t, length(t) - 5, 1) IN ('+', '-') THEN 6
              ELSE 0 END AS zl
  FROM stripped
), parts AS (
  SELECT *,
         length(t) - zl AS bl,
         CASE WHEN length(t) - zl >= 19 THEN TRY_CAST(substr(t, 12, 2) AS INT) ELSE 0 END AS hh,
         CASE WHEN length(t) - zl >= 19 THEN TRY_CAST(substr(t, 15, 2) AS INT) ELSE 0 END AS mi,
         CASE WHEN length(t) - zl >= 19
              THEN TRY_CAST(substr(t, 18, length(t) - zl - 17) AS DECIMAL(8, 6)) ELSE 0 END AS ss,
         CASE WHEN zl = 6 THEN TRY_CAST(substr(t, length(t) - 4, 2) AS INT) END AS oh,
         CASE WHEN zl = 6 THEN TRY_CAST(substr(t, length(t) - 1, 2) AS INT) END AS om,
         CASE WHEN zl = 6 AND substr(t, length(t) - 5, 1) = '-' THEN -1 ELSE 1 END AS osign,
         try_strptime(substr(t, 1, 10), '%Y-%m-%d') AS d
  FROM zoned
)
SELECT file_id,
       CASE WHEN regexp_full_match(o, '[+-]?[0-9]+') THEN TRY_CAST(o AS BIGINT) END AS order_id,
       CASE WHEN regexp_full_match(u, '[+-]?[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS user_id,
       CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
                 AND d IS NOT NULL AND hh <= 23 AND mi <= 59 AND ss < 60
                 AND (zl <> 6 OR (oh <= 23 AND om <= 59))
            THEN d + to_microseconds(
                   CAST(hh AS BIGINT) * 3600000000 + CAST(mi AS BIGINT) * 60000000
                   + CAST(ss * 1000000 AS BIGINT)
                   - CASE WHEN zl = 6 THEN osign * (CAST(oh AS BIGINT) * 3600000000 + CAST(om AS BIGINT) * 60000000) ELSE 0 END)
       END AS ts,
       CASE WHEN regexp_full_match(a, '[+-]?[0-9]+(\.[0-9]+)?') AND abs(TRY_CAST(a AS DOUBLE)) < 1e14
            THEN TRY_CAST(a AS DOUBLE) END AS amount,
       category,
       CASE WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS INT) END AS used_promo,
       payment_type,
       raw_order_id, raw_user_id, raw_ts, raw_amount, n_fields
FROM parts
"""

# DuckDB statement for :func:`ordertide.sources.feed.scan_order_feed`.
SCANNED_ORDER_FEED_COLUMNS_SQL = f"""
SELECT file_id, order_id, user_id, ts, amount, category, used_promo, payment_type
FROM ({SCANNED_ORDER_FEED_SQL}) AS scanned
"""

# DuckDB statement for :func:`clean_lines` (file_id plus the seven order columns).
CLEAN_LINES_SQL = f"""
SELECT file_id, order_id, user_id, ts, amount, category, used_promo, payment_type
FROM ({SCANNED_ORDER_FEED_SQL}) AS scanned
WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
  AND amount IS NOT NULL AND amount > 0
"""

# DuckDB statement for :func:`clean_orders`.
CLEAN_ORDERS_SQL = f"""
SELECT order_id, user_id, ts, amount, category, used_promo, payment_type
FROM ({CLEAN_LINES_SQL}) AS clean_lines
"""

# DuckDB statement for :func:`rejected_orders`.
REJECTED_ORDERS_SQL = f"""
SELECT file_id, raw_order_id AS order_id, raw_user_id AS user_id, raw_ts AS ts,
       raw_amount AS amount,
       CASE WHEN order_id IS NULL THEN 'missing_order_id'
            WHEN user_id IS NULL THEN 'missing_user_id'
            WHEN ts IS NULL THEN 'bad_ts'
            WHEN amount IS NULL THEN 'bad_amount'
            ELSE 'non_positive_amount' END AS reason
FROM ({SCANNED_ORDER_FEED_SQL}) AS scanned
WHERE NOT (order_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
           AND amount IS NOT NULL AND amount > 0)
"""

# DuckDB statement for :func:`reject_counts`.
REJECT_COUNTS_SQL = f"""
SELECT file_id, reason, count(*)::BIGINT AS lines
FROM ({REJECTED_ORDERS_SQL}) AS rejected
GROUP BY file_id, reason
"""

# DuckDB statement for :func:`order_count`.
ORDER_COUNT_SQL = f"SELECT count(*)::BIGINT AS orders FROM ({CLEAN_ORDERS_SQL}) AS clean_orders"
