"""Data-quality views of the delivered feed, and the keyed order merge.

Per-file views are one aggregation of the feed keyed by ``file_id`` (partial
aggregation keeps a large file from skewing a reducer), joined to the file
manifest.  Per-order views are keyed by ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordertide.functions.money import as_money, money_sum, to_double
from ordertide.functions.parse import utc_day
from ordertide.operators.clean import CLEAN_LINES_SQL, SCANNED_ORDER_FEED_SQL, is_valid_order
from ordertide.sources.feed import EXPECTED_HEADER, ORDER_FIELDS, scan_order_feed

BYTE_ORDER_MARK = "\ufeff"


def normalized_header(header) -> F.Column:
    """The header without one leading byte-order mark, in lower case."""
    h = F.col(header) if isinstance(header, str) else header
    no_bom = F.when(h.startswith(BYTE_ORDER_MARK), h.substr(F.lit(2), F.length(h))).otherwise(h)
    return F.lower(no_bom)


def lines_per_file(feed: DataFrame) -> DataFrame:
    return feed.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))


def header_mismatch_files(files: DataFrame, feed: DataFrame) -> DataFrame:
    """Files whose header is not the expected one (ignoring case and one BOM)."""
    odd = files.where(
        ~F.coalesce(normalized_header("header") == F.lit(EXPECTED_HEADER.lower()), F.lit(False))
    ).select("file_id", "file_name", "header")
    return odd.join(lines_per_file(feed), "file_id", "left").select(
        "file_id", "file_name", "header", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")
    )


def feed_reconciliation(files: DataFrame, feed: DataFrame) -> DataFrame:
    """Declared line count against lines received and clean orders, per file."""
    s = scan_order_feed(feed)
    valid = is_valid_order(s["order_id"], s["user_id"], s["ts"], s["amount"])
    per = s.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("received"), F.count_if(valid).alias("clean")
    )
    j = files.select("file_id", "file_name", "landed_at", "declared_rows").join(per, "file_id", "left")
    received = F.coalesce("received", F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(received == F.col("declared_rows"), F.lit("match"))
        .when(received < F.col("declared_rows"), F.lit("short"))
        .otherwise(F.lit("over"))
    )
    return j.select(
        "file_id",
        "file_name",
        "landed_at",
        "declared_rows",
        received.alias("received"),
        F.coalesce("clean", F.lit(0)).cast("bigint").alias("clean"),
        status.alias("status"),
    )


def field_count_anomalies(feed: DataFrame) -> DataFrame:
    """Per file with a line not of seven fields: all lines, short and long ones."""
    per = feed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("n_fields") < 7).alias("short_lines"),
        F.count_if(F.col("n_fields") > 7).alias("long_lines"),
    )
    return per.where((F.col("short_lines") + F.col("long_lines")) > 0)


def duplicate_orders(lines: DataFrame) -> DataFrame:
    """Order ids seen on two or more clean lines: copies, distinct versions, files.

    ``lines`` are clean lines with file_id.  Versions compare the six order
    fields with nulls equal to each other.  Most orders come once, and distinct
    counts keep several rows in memory for each line, so these orders are
    dropped before versions are counted.
    """
    version = F.struct(*[F.col(c) for c in ORDER_FIELDS if c != "order_id"])
    copies = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    repeated = lines.withColumn("copies", copies).where(F.col("copies") >= 2)
    return repeated.groupBy("order_id", "copies").agg(
        F.count_distinct(version).alias("versions"), F.count_distinct("file_id").alias("files")
    )


def late_arrivals_by_day(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Clean orders and revenue per order day by whole days until their file landed."""
    landed = files.select("file_id", "landed_at")
    lag = F.datediff(utc_day("landed_at"), utc_day("ts"))
    return (
        lines.join(landed, "file_id")
        .select(utc_day("ts").alias("date"), lag.cast("int").alias("lag_days"), "amount")
        .where(F.col("lag_days") >= 1)
        .groupBy("date", "lag_days")
        .agg(F.count(F.lit(1)).alias("orders"), to_double(money_sum("amount")).alias("revenue"))
    )


def file_latency_by_source(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Whole days from order day to landing day, summarised per sending system.

    One row per ``source``: lines with a known lag, min, nearest-rank
    percentiles (50th, 90th, 99th: the smallest lag whose cumulative line
    count reaches the percent of all lines), max, mean, and the share of
    lines that landed on a later day.  The lines first collapse to a
    histogram of (source, lag) counts with map-side combining, so a source
    holding most of the feed never gathers its lines in one task; the
    percentile window then runs over the histogram, which holds one row per
    distinct lag.
    """
    lag = F.datediff(utc_day("landed_at"), utc_day("ts"))
    hist = (
        lines.join(files.select("file_id", "source", "landed_at"), "file_id")
        .select("source", lag.alias("lag_days"))
        .where(F.col("lag_days").isNotNull())
        .groupBy("source", "lag_days")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_source = Window.partitionBy("source")
    running = per_source.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select(
        "source",
        "lag_days",
        "n",
        F.sum("n").over(running).alias("cum"),
        F.sum("n").over(per_source).alias("total"),
    )

    def percentile(pct: int) -> F.Column:
        # cum >= ceil(total * pct / 100), in integers
        return F.min(F.when(F.col("cum") * 100 >= F.col("total") * pct, F.col("lag_days")))

    out = cum.groupBy("source").agg(
        F.sum("n").alias("lines"),
        F.min("lag_days").alias("min_lag_days"),
        percentile(50).alias("p50_lag_days"),
        percentile(90).alias("p90_lag_days"),
        percentile(99).alias("p99_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
        (F.sum(F.col("n") * F.col("lag_days")) / F.sum("n")).alias("mean_lag_days"),
        (F.sum(F.when(F.col("lag_days") >= 1, F.col("n")).otherwise(0)) / F.sum("n")).alias("late_share"),
    )
    return out.orderBy(F.col("source").asc_nulls_first())


MERGED_COLUMNS = ORDER_FIELDS + ["file_id", "landed_at"]


def latest_versions(lines: DataFrame) -> DataFrame:
    """One row per order_id: the version from the latest landed file.

    Ties go to the larger file_id, then the later ts, then the larger amount.
    ``lines`` carry the seven order columns, file_id and landed_at.  The
    winner is a max over an ordered struct, which Spark pre-aggregates per
    task, so an order re-sent many times never gathers its copies in one
    place.
    """
    rank_key = F.struct(
        F.col("landed_at").alias("k1"),
        F.col("file_id").alias("k2"),
        F.col("ts").alias("k3"),
        F.col("amount").alias("k4"),
        *[F.col(c) for c in MERGED_COLUMNS if c not in ("order_id", "landed_at", "file_id", "ts", "amount")],
    )
    best = lines.groupBy("order_id").agg(F.max(rank_key).alias("w"))
    return best.select(
        "order_id",
        F.col("w.user_id").alias("user_id"),
        F.col("w.k3").alias("ts"),
        F.col("w.k4").alias("amount"),
        F.col("w.category").alias("category"),
        F.col("w.used_promo").alias("used_promo"),
        F.col("w.payment_type").alias("payment_type"),
        F.col("w.k2").alias("file_id"),
        F.col("w.k1").alias("landed_at"),
    )


def merge_orders(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the keyed ``current`` orders table.

    Orders not in ``current`` are inserted, and an order whose update comes
    from a later landed file replaces the stored row.  Merging the same
    updates again changes nothing, because the winner is a deterministic
    maximum.
    """
    rows = updates.select(*MERGED_COLUMNS)
    if current is not None:
        rows = current.select(*MERGED_COLUMNS).unionByName(rows)
    return latest_versions(rows)


def with_landing(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Clean lines with their file's landing time."""
    return lines.join(files.select("file_id", "landed_at"), "file_id")


def double_counted_revenue_by_day(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per day: revenue and orders as stored, and those of the current version of each order alone.

    ``lines`` are clean lines.  The current version is the one that
    :func:`latest_versions` keeps; lines of unknown files count as landed first.
    Copies of an order are added up per day before they meet, so one that was
    sent again many times is a few rows.
    """
    landed = lines.join(files.select("file_id", "landed_at"), "file_id", "left")
    copies = landed.groupBy("order_id", utc_day("ts").alias("date")).agg(
        money_sum("amount").alias("rev"),
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct("landed_at", "file_id", "ts", "amount")).alias("best"),
    )
    newest = F.max("best").over(Window.partitionBy("order_id"))
    current = copies.withColumn("current", F.col("best") == newest)
    nothing = F.lit(0).cast("decimal(20,6)")
    return current.groupBy("date").agg(
        to_double(F.sum("rev")).alias("revenue"),
        F.sum("n").alias("orders"),
        to_double(F.sum(F.when(F.col("current"), as_money("best.amount")).otherwise(nothing))).alias("current_revenue"),
        F.count_if("current").alias("current_orders"),
    )


# DuckDB statement for :func:`header_mismatch_files`.
HEADER_MISMATCH_FILES_SQL = f"""
WITH l AS (SELECT file_id, count(*) AS n FROM order_feed GROUP BY 1)
SELECT f.file_id, f.file_name, f.header, coalesce(l.n, 0)::BIGINT AS lines
FROM feed_files f LEFT JOIN l USING (file_id)
WHERE NOT coalesce(lower(CASE WHEN starts_with(f.header, chr(65279)) THEN substr(f.header, 2) ELSE f.header END)
                   = '{EXPECTED_HEADER}', false)
"""

# DuckDB statement for :func:`feed_reconciliation`.
FEED_RECONCILIATION_SQL = f"""
WITH s AS ({SCANNED_ORDER_FEED_SQL}),
per AS (
  SELECT file_id, count(*) AS received,
         count(*) FILTER (WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
                          AND amount IS NOT NULL AND amount > 0) AS clean
  FROM s GROUP BY 1
)
SELECT f.file_id, f.file_name, f.landed_at, f.declared_rows,
       coalesce(p.received, 0)::BIGINT AS received, coalesce(p.clean, 0)::BIGINT AS clean,
       CASE WHEN f.declared_rows IS NULL THEN 'undeclared'
            WHEN coalesce(p.received, 0) = f.declared_rows THEN 'match'
            WHEN coalesce(p.received, 0) < f.declared_rows THEN 'short' ELSE 'over' END AS status
FROM feed_files f LEFT JOIN per p USING (file_id)
"""

# DuckDB statement for :func:`field_count_anomalies`.
FIELD_COUNT_ANOMALIES_SQL = """
SELECT file_id, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE n_fields < 7)::BIGINT AS short_lines,
       count(*) FILTER (WHERE n_fields > 7)::BIGINT AS long_lines
FROM order_feed GROUP BY 1
HAVING count(*) FILTER (WHERE n_fields <> 7) > 0
"""

# DuckDB statement for :func:`duplicate_orders`.
DUPLICATE_ORDERS_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL})
SELECT order_id, count(*)::BIGINT AS copies,
       count(DISTINCT (user_id, ts, amount, category, used_promo, payment_type))::BIGINT AS versions,
       count(DISTINCT file_id)::BIGINT AS files
FROM c GROUP BY 1 HAVING count(*) >= 2
"""

# DuckDB statement for :func:`late_arrivals_by_day`.
LATE_ARRIVALS_BY_DAY_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL})
SELECT CAST(c.ts AS DATE) AS date, (CAST(f.landed_at AS DATE) - CAST(c.ts AS DATE))::INT AS lag_days,
       count(*)::BIGINT AS orders, sum(c.amount::DECIMAL(20, 6))::DOUBLE AS revenue
FROM c JOIN feed_files f USING (file_id)
WHERE CAST(f.landed_at AS DATE) - CAST(c.ts AS DATE) >= 1
GROUP BY 1, 2
"""

# DuckDB statement for :func:`file_latency_by_source`.
FILE_LATENCY_BY_SOURCE_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL}),
h AS (
  SELECT f.source, (CAST(f.landed_at AS DATE) - CAST(c.ts AS DATE))::INT AS lag_days, count(*) AS n
  FROM c JOIN feed_files f USING (file_id)
  WHERE f.landed_at IS NOT NULL
  GROUP BY 1, 2
),
w AS (
  SELECT *, sum(n) OVER (PARTITION BY source ORDER BY lag_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(n) OVER (PARTITION BY source) AS total
  FROM h
)
SELECT source, sum(n)::BIGINT AS lines, min(lag_days) AS min_lag_days,
       min(lag_days) FILTER (WHERE cum * 100 >= total * 50) AS p50_lag_days,
       min(lag_days) FILTER (WHERE cum * 100 >= total * 90) AS p90_lag_days,
       min(lag_days) FILTER (WHERE cum * 100 >= total * 99) AS p99_lag_days,
       max(lag_days) AS max_lag_days,
       sum(n * lag_days)::DOUBLE / sum(n) AS mean_lag_days,
       coalesce(sum(n) FILTER (WHERE lag_days >= 1), 0)::DOUBLE / sum(n) AS late_share
FROM w GROUP BY source ORDER BY source NULLS FIRST
"""

# DuckDB statement for the merged orders table (one current row per order).
ORDER_MERGE_LATEST_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL}),
r AS (
  SELECT c.*, f.landed_at,
         row_number() OVER (PARTITION BY c.order_id
                            ORDER BY f.landed_at DESC, c.file_id DESC, c.ts DESC, c.amount DESC,
                                     c.user_id DESC, c.category DESC, c.used_promo DESC, c.payment_type DESC) AS rn
  FROM c JOIN feed_files f USING (file_id)
)
SELECT order_id, user_id, ts, amount, category, used_promo, payment_type, file_id, landed_at
FROM r WHERE rn = 1
"""

# DuckDB statement for :func:`double_counted_revenue_by_day`.
DOUBLE_COUNTED_REVENUE_BY_DAY_SQL = f"""
WITH stored AS (
  SELECT CAST(ts AS DATE) AS date, sum(amount::DECIMAL(20, 6)) AS revenue, count(*) AS orders
  FROM ({CLEAN_LINES_SQL}) AS lines GROUP BY 1
),
current AS (
  SELECT CAST(ts AS DATE) AS date, sum(amount::DECIMAL(20, 6)) AS revenue, count(*) AS orders
  FROM ({ORDER_MERGE_LATEST_SQL}) AS merged GROUP BY 1
)
SELECT s.date, s.revenue::DOUBLE AS revenue, s.orders::BIGINT AS orders,
       coalesce(c.revenue, 0)::DOUBLE AS current_revenue, coalesce(c.orders, 0)::BIGINT AS current_orders
FROM stored s LEFT JOIN current c USING (date)
"""
