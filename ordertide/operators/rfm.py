"""Customer RFM (recency, frequency, monetary) metrics, cutoffs and scores.

Per customer: time of the last order, number of orders, total spend, and
days from the newest order overall (the recency anchor, not the clock) to
that customer's last order.  Each metric is scored 1 to 5 against its 20th,
40th, 60th and 80th percentile cutoffs: the score counts the cutoffs strictly
below the value, so a value equal to a cutoff falls in the lower band and
equal cutoffs skip scores.  Fewer days since the last order score higher.

The plan is one aggregation by customer (pre-aggregated map-side, so a hot
guest account does not skew it) plus two global results attached as scalar
subqueries: the anchor and the twelve cutoffs.  Scoring is a projection with
built-in expressions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.money import (
    money_sum,
    ratio,
    round_half_up,
    rounded_ratio,
    to_double,
    total_sum,
)
from ordertide.functions.parse import epoch_seconds
from ordertide.operators.clean import CLEAN_ORDERS_SQL
from ordertide.operators.quantiles import (
    QUINTILE_PROBABILITIES,
    approx_quantiles,
    exact_quantiles,
)

# The scored metrics, in the order cutoffs are reported.
RFM_METRICS = ("recency_days", "frequency", "monetary")

TOP_CUSTOMERS = 20

METRIC_COLUMNS = ["user_id", "last_ts", "frequency", "monetary", "recency_days"]
SCORE_COLUMNS = METRIC_COLUMNS + ["R", "F", "M", "RFM"]


def per_customer(orders: DataFrame) -> DataFrame:
    """(user_id, last_ts, frequency, monetary) with no recency yet."""
    return orders.groupBy("user_id").agg(
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("frequency"),
        to_double(money_sum("amount")).alias("monetary"),
    )


def recency_anchor(orders: DataFrame) -> DataFrame:
    """One row: ``anchor`` = the newest order time (null without orders)."""
    return orders.agg(F.max("ts").alias("anchor"))


def recency_days(anchor: Column, last_ts: Column) -> Column:
    """Whole-second difference in days, to 2 decimals half-up, never below 0."""
    diff = (epoch_seconds(anchor) - epoch_seconds(last_ts)).cast("decimal(20,0)")
    days = round_half_up(diff / F.lit(86400).cast("decimal(10,0)"), 2)
    return F.greatest(to_double(days), F.lit(0.0))


def customer_metrics(orders: DataFrame) -> DataFrame:
    """One row per customer: user_id, last_ts, frequency, monetary, recency_days."""
    return with_recency(per_customer(orders))


def with_recency(users: DataFrame) -> DataFrame:
    """:func:`per_customer` rows with recency_days.

    The anchor is the largest last order time, a scalar subquery over the same
    rows; store them first where computing them again would read the orders
    again.
    """
    anchor = users.agg(F.max("last_ts")).scalar()
    return users.select(
        "user_id",
        "last_ts",
        "frequency",
        "monetary",
        recency_days(anchor, F.col("last_ts")).alias("recency_days"),
    )


def cutoffs(
    metrics: DataFrame,
    relative_error: float = 0.0,
    probabilities=QUINTILE_PROBABILITIES,
) -> DataFrame:
    """Quintile cutoffs of the three metrics: (metric, probability, cutoff).

    ``relative_error=0`` gives exact cutoffs (observed values at position
    ceil(p * n)); a positive value gives sketch cutoffs within that rank error.
    """
    if relative_error and relative_error > 0:
        q = approx_quantiles(metrics, RFM_METRICS, probabilities, relative_error)
    else:
        q = exact_quantiles(metrics, RFM_METRICS, probabilities)
    return q.select("metric", "probability", F.col("value").alias("cutoff"))


def cutoff_row(cuts: DataFrame, probabilities=QUINTILE_PROBABILITIES) -> DataFrame:
    """One row with a column per (metric, probability) cutoff, e.g. ``frequency_0``.

    ``cuts`` has one row per (metric, probability), so folding it into one row
    is bounded by the number of cutoffs, not by the data.
    """
    return cuts.agg(
        *[
            F.max(
                F.when((F.col("metric") == m) & (F.col("probability") == F.lit(p)), F.col("cutoff"))
            ).alias(f"{m}_{i}")
            for m in RFM_METRICS
            for i, p in enumerate(probabilities)
        ]
    )


def band(value: Column, cuts: list[Column]) -> Column:
    """Number of cutoffs strictly below the value."""
    total = F.lit(0)
    for c in cuts:
        total = total + (value > c).cast("int")
    return total


def score(metrics: DataFrame, cuts: DataFrame, probabilities=QUINTILE_PROBABILITIES) -> DataFrame:
    """Score customers against one set of cutoffs; adds R, F, M and RFM.

    The cutoffs are attached as one scalar subquery, so every customer is
    scored against the same twelve values.
    """
    row = cutoff_row(cuts, probabilities)
    c = row.select(F.struct(*row.columns).alias("c")).scalar()

    def of(metric: str) -> list[Column]:
        return [c[f"{metric}_{i}"] for i in range(len(probabilities))]

    r = (F.lit(5) - band(F.col("recency_days"), of("recency_days"))).cast("int")
    f = (F.lit(1) + band(F.col("frequency").cast("double"), of("frequency"))).cast("int")
    m = (F.lit(1) + band(F.col("monetary"), of("monetary"))).cast("int")
    scored = metrics.select(*METRIC_COLUMNS, r.alias("R"), f.alias("F"), m.alias("M"))
    return scored.withColumn("RFM", F.concat_ws("", "R", "F", "M"))


def rfm_scores(orders: DataFrame, relative_error: float = 0.0) -> DataFrame:
    """The ``rfm_scores`` table from clean orders (exact cutoffs by default)."""
    metrics = customer_metrics(orders)
    return score(metrics, cutoffs(metrics, relative_error))


def rfm_cells(scores: DataFrame) -> DataFrame:
    """Per (R, F) cell with customers: avg_M (mean raw spend) and users."""
    cells = scores.groupBy("R", "F").agg(
        total_sum("monetary").alias("spend"), F.count(F.lit(1)).alias("users")
    )
    return cells.select("R", "F", ratio("spend", "users").alias("avg_M"), "users")


def rfm_heatmap(scores: DataFrame) -> DataFrame:
    """R-by-F grid of mean spend, whole units with halves to even.

    One row per observed R, descending; columns F1..F5 are always present
    and null (never zero) for empty cells.  Built as a conditional aggregate
    rather than a pivot, so no job is needed to discover pivot values.
    """
    cells = scores.groupBy("R", "F").agg(
        total_sum("monetary").alias("spend"), F.count(F.lit(1)).alias("users")
    )
    rounded = rounded_ratio("spend", "users", 0, half_even=True)
    grid = cells.groupBy("R").agg(
        *[
            F.max(F.when(F.col("F") == k, rounded)).alias(f"F{k}")
            for k in range(1, 6)
        ]
    )
    return grid.orderBy(F.col("R").desc())


def top_customers(scores: DataFrame, n: int = TOP_CUSTOMERS, labels: dict | None = None) -> DataFrame:
    """The ``n`` largest spenders, ties to the smaller user_id.

    Planned as a per-task top-n followed by a merge of n rows per task
    (TakeOrderedAndProject), never a full sort.
    """
    top = (
        scores.orderBy(F.col("monetary").desc(), F.col("user_id").asc())
        .limit(n)
        .select("user_id", "recency_days", "frequency", "monetary", "R", "F", "M")
    )
    return top.withColumnsRenamed(labels) if labels else top


def rfm_code_counts(scores: DataFrame) -> DataFrame:
    """Customers and their spend per three-digit RFM code present."""
    return scores.groupBy("RFM").agg(
        F.count(F.lit(1)).alias("users"), to_double(total_sum("monetary")).alias("monetary")
    )


def segment_of(r: Column, f: Column) -> Column:
    """Named segment from recency and frequency scores."""
    return (
        F.when((r == 5) & (f == 5), F.lit("best"))
        .when((f >= 4) & (r <= 2), F.lit("at_risk"))
        .when((r >= 4) & (f <= 2), F.lit("new"))
        .otherwise(F.lit("other"))
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    """user_id, R, F, monetary and the named segment of each customer."""
    return scores.select(
        "user_id", "R", "F", "monetary", segment_of(F.col("R"), F.col("F")).alias("segment")
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Customers, total spend and mean spend per segment present."""
    agg = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("users"), total_sum("monetary").alias("spend")
    )
    return agg.select(
        "segment",
        "users",
        to_double("spend").alias("monetary"),
        ratio("spend", "users").alias("avg_monetary"),
    )


# DuckDB statement for :func:`customer_metrics`; recency is rounded in
# integers: d whole seconds give ((d + 432) // 864) hundredths of a day.
CUSTOMER_METRICS_SQL = f"""
WITH clean_orders AS ({CLEAN_ORDERS_SQL}),
users AS (
  SELECT user_id, max(ts) AS last_ts, count(*)::BIGINT AS frequency,
         sum(amount::DECIMAL(20, 6))::DOUBLE AS monetary
  FROM clean_orders GROUP BY user_id
),
anchor AS (SELECT max(last_ts) AS a FROM users)
SELECT user_id, last_ts, frequency, monetary,
       greatest((((epoch_us(a) // 1000000) - (epoch_us(last_ts) // 1000000) + 432) // 864)::DOUBLE / 100, 0.0)
         AS recency_days
FROM users, anchor
"""

# DuckDB statement for :func:`recency_anchor`.
RECENCY_ANCHOR_SQL = f"""
WITH clean_orders AS ({CLEAN_ORDERS_SQL})
SELECT max(ts) AS anchor FROM clean_orders
"""

# DuckDB statement for exact :func:`cutoffs`.
RFM_CUTOFFS_EXACT_SQL = f"""
WITH metrics AS ({CUSTOMER_METRICS_SQL}),
long AS (
  SELECT 'recency_days' AS metric, recency_days AS v FROM metrics
  UNION ALL SELECT 'frequency', frequency::DOUBLE FROM metrics
  UNION ALL SELECT 'monetary', monetary FROM metrics
),
probs AS (SELECT unnest([0.2, 0.4, 0.6, 0.8]) AS probability),
ranked AS (
  SELECT metric, v, row_number() OVER (PARTITION BY metric ORDER BY v) AS pos,
         count(*) OVER (PARTITION BY metric) AS n
  FROM long
)
SELECT r.metric, p.probability::DOUBLE AS probability, r.v AS cutoff
FROM ranked r JOIN probs p
  ON r.pos = CAST(ceil(p.probability::DECIMAL(4, 2) * r.n) AS BIGINT)
"""

# DuckDB statement for :func:`rfm_scores` with exact cutoffs.
RFM_SCORES_SQL = f"""
WITH metrics AS ({CUSTOMER_METRICS_SQL}),
cuts AS ({RFM_CUTOFFS_EXACT_SQL}),
banded AS (
  SELECT m.user_id,
         (SELECT count(*) FROM cuts c WHERE c.metric = 'recency_days' AND c.cutoff < m.recency_days) AS kr,
         (SELECT count(*) FROM cuts c WHERE c.metric = 'frequency' AND c.cutoff < m.frequency) AS kf,
         (SELECT count(*) FROM cuts c WHERE c.metric = 'monetary' AND c.cutoff < m.monetary) AS km
  FROM metrics m
)
SELECT m.user_id, m.last_ts, m.frequency, m.monetary, m.recency_days,
       (5 - b.kr)::INT AS R, (1 + b.kf)::INT AS F, (1 + b.km)::INT AS M,
       CAST(5 - b.kr AS VARCHAR) || CAST(1 + b.kf AS VARCHAR) || CAST(1 + b.km AS VARCHAR) AS RFM
FROM metrics m JOIN banded b USING (user_id)
"""

# DuckDB statement for :func:`rfm_cells`.
RFM_CELLS_SQL = f"""
WITH s AS ({RFM_SCORES_SQL})
SELECT R, F, (sum(monetary::DECIMAL(38, 6)) / count(*))::DOUBLE AS avg_M, count(*)::BIGINT AS users
FROM s GROUP BY R, F
"""

# DuckDB statement for :func:`rfm_heatmap`.
RFM_HEATMAP_SQL = f"""
WITH cells AS (
  SELECT R, F, round_even(sum(monetary::DECIMAL(38, 6)) / count(*), 0)::DOUBLE AS v
  FROM ({RFM_SCORES_SQL}) s GROUP BY R, F
)
SELECT R,
       max(v) FILTER (WHERE F = 1) AS F1, max(v) FILTER (WHERE F = 2) AS F2,
       max(v) FILTER (WHERE F = 3) AS F3, max(v) FILTER (WHERE F = 4) AS F4,
       max(v) FILTER (WHERE F = 5) AS F5
FROM cells GROUP BY R ORDER BY R DESC
"""

# DuckDB statement for :func:`top_customers`.
TOP_CUSTOMERS_SQL = f"""
SELECT user_id, recency_days, frequency, monetary, R, F, M
FROM ({RFM_SCORES_SQL}) s ORDER BY monetary DESC, user_id LIMIT {TOP_CUSTOMERS}
"""

# DuckDB statement for :func:`rfm_code_counts`.
RFM_CODE_COUNTS_SQL = f"""
SELECT RFM, count(*)::BIGINT AS users, sum(monetary::DECIMAL(38, 6))::DOUBLE AS monetary
FROM ({RFM_SCORES_SQL}) s GROUP BY RFM
"""

# DuckDB statement for :func:`rfm_segments`.
RFM_SEGMENTS_SQL = f"""
SELECT user_id, R, F, monetary,
       CASE WHEN R = 5 AND F = 5 THEN 'best'
            WHEN F >= 4 AND R <= 2 THEN 'at_risk'
            WHEN R >= 4 AND F <= 2 THEN 'new'
            ELSE 'other' END AS segment
FROM ({RFM_SCORES_SQL}) s
"""

# DuckDB statement for :func:`segment_summary`.
SEGMENT_SUMMARY_SQL = f"""
SELECT segment, count(*)::BIGINT AS users, sum(monetary::DECIMAL(38, 6))::DOUBLE AS monetary,
       (sum(monetary::DECIMAL(38, 6)) / count(*))::DOUBLE AS avg_monetary
FROM ({RFM_SEGMENTS_SQL}) s GROUP BY segment
"""
