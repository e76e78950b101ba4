"""Distributed quantiles: exact order statistics and approximate cutoffs.

Exact quantiles are the value at 1-based position ``ceil(p * n)`` of the n
non-null values sorted ascending: always an observed value, never
interpolated.  Computing them with a single global sort (or Spark's
``percentile_disc``) holds every distinct value in one task, which does not
survive a billion customers.  :func:`exact_quantiles` instead

1. runs one mergeable approximate sketch (``percentile_approx``) to find, for
   each target, a narrow value bracket that is certain to contain position
   ``ceil(p * n)``;
2. counts, in one partially-aggregated pass, the values below each bracket
   and the multiplicity of each distinct value inside it;
3. ranks only the bracketed values with a window per (column, probability).

Step 3 sees about ``2 * (margin + 1) / accuracy * n`` distinct values per
target instead of n, and repeated values (a third of all customers with the
same frequency, say) collapse to one counted row.  The bracket only decides
cost, never the answer: the selected value is exact whatever the sketch
returns, as long as the sketch honours its rank-error bound; with fewer than
``2 / ((margin - 1) / accuracy)`` values no bracket is used at all.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Tasks over which :func:`join_groups` deals a group.
PIECES = 64

# The scoring quintile cutoffs.
QUINTILE_PROBABILITIES = (0.2, 0.4, 0.6, 0.8)


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(metric, v) rows: every non-null value of each column as a double."""
    cast = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot([], list(columns), "metric", "v").where(F.col("v").isNotNull())


def _target_rank(p: float, n) -> F.Column:
    """ceil(p * n), computed exactly (p as a decimal, not a double)."""
    return F.ceil(F.lit(Decimal(str(p))) * n.cast("decimal(20,0)")).cast("bigint")


def join_groups(rows: DataFrame, groups: DataFrame, key: str, deal_by: str) -> DataFrame:
    """Join rows to what is known of their group, without gathering a large group in one task.

    ``groups`` has a few rows for each key; they are repeated for every piece
    into which ``deal_by`` splits the rows of a group.
    """
    pieces = groups.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))))
    return rows.withColumn("piece", F.pmod(F.hash(deal_by), F.lit(PIECES))).join(pieces, [key, "piece"]).drop("piece")


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = QUINTILE_PROBABILITIES,
    accuracy: int = 10_000,
    margin: int = 4,
) -> DataFrame:
    """Exact lower quantiles of several columns: (metric, probability, value).

    One row per column with at least one non-null value and per probability.
    """
    return exact_group_quantiles(_long_values(df, columns), probabilities, accuracy, margin, few_groups=True)


def exact_group_quantiles(
    values: DataFrame,
    probabilities: Sequence[float],
    accuracy: int = 10_000,
    margin: int = 4,
    few_groups: bool = False,
) -> DataFrame:
    """Exact lower quantiles of ``v`` for each ``metric``: (metric, probability, value).

    ``values`` has columns metric and v, neither ever null.  ``accuracy`` is the
    sketch accuracy used to bracket the answer and ``margin`` how many sketch
    errors the bracket extends on each side.  ``few_groups`` says that metrics
    are so few that a row for each fits every task.
    """
    eps = 1.0 / accuracy
    delta = margin * eps
    probes: list[float] = []
    for p in probabilities:
        probes += [min(max(p - delta, 0.0), 1.0), min(max(p + delta, 0.0), 1.0)]

    sketch = values.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", probes, accuracy).alias("probe_values"),
    )
    # Below this many values a bracket is not certain to hold the target.
    small = F.col("n") * F.lit((margin - 1) * eps) < F.lit(2.0)
    targets = sketch.select(
        "metric",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(p).alias("probability"),
                        _target_rank(p, F.col("n")).alias("k"),
                        F.when(small | F.lit(p - delta <= 0.0), F.lit(-math.inf))
                        .otherwise(F.col("probe_values")[2 * i])
                        .alias("lo"),
                        F.when(small | F.lit(p + delta >= 1.0), F.lit(math.inf))
                        .otherwise(F.col("probe_values")[2 * i + 1])
                        .alias("hi"),
                    )
                    for i, p in enumerate(probabilities)
                ]
            )
        ).alias("t"),
    ).select("metric", "t.*")

    if few_groups:
        aimed = values.withColumn("times", F.lit(1)).join(F.broadcast(targets), "metric")
    else:  # a value that many rows share is one row, so that groups can be dealt by value
        aimed = join_groups(values.groupBy("metric", "v").agg(F.count(F.lit(1)).alias("times")), targets, "metric", "v")
    counted = (
        aimed
        .where(F.col("v") <= F.col("hi"))
        .select(
            "metric",
            "probability",
            "k",
            "times",
            F.when(F.col("v") >= F.col("lo"), F.col("v")).alias("value"),
        )
        .groupBy("metric", "probability", "k", "value")
        .agg(F.sum("times").alias("cnt"))
    )
    w = (
        Window.partitionBy("metric", "probability")
        .orderBy(F.col("value").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = counted.withColumn("upto", F.sum("cnt").over(w))
    return ranked.where(
        F.col("value").isNotNull()
        & (F.col("upto") >= F.col("k"))
        & (F.col("upto") - F.col("cnt") < F.col("k"))
    ).select("metric", "probability", "value")


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = QUINTILE_PROBABILITIES,
    relative_error: float = 0.01,
) -> DataFrame:
    """Approximate quantiles within ``relative_error`` rank error: (metric, probability, value).

    Values are observed values.  One mergeable sketch per column; only the
    sketches cross the shuffle.  Results may differ between data layouts.
    """
    accuracy = max(1, math.ceil(1.0 / relative_error))
    values = _long_values(df, columns)
    sketch = values.groupBy("metric").agg(
        F.percentile_approx("v", list(probabilities), accuracy).alias("q")
    )
    return sketch.select(
        "metric",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(p).alias("probability"), F.col("q")[i].alias("value"))
                    for i, p in enumerate(probabilities)
                ]
            )
        ).alias("t"),
    ).select("metric", "t.probability", "t.value")
