"""Numbering the rows of groups of any size without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.session import Scratch


def place_rows(rows: DataFrame, group: str, order: list[Column], scratch: Scratch, name: str) -> DataFrame:
    """``rows``, stored sorted by column ``group`` and then ``order``, with their partition and place in it.

    Range partitioning by group and order spreads a large group over many
    tasks.  ``rows`` must not have columns named ``part`` or ``place``.
    """
    keys = [F.col(group).asc_nulls_first(), *order]
    return scratch.keep(
        rows.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("part", F.spark_partition_id())
        .withColumn("place", F.monotonically_increasing_id()),
        name,
    )


def rank_placed(placed: DataFrame, group: str, facts: DataFrame | None = None) -> DataFrame:
    """Placed rows with ``rank``: 0, 1, ... within each value of ``group``, in the order they were placed.

    A row's rank is its place within its partition plus the group's rows in
    earlier partitions, which one small row per partition and group tells.
    ``facts`` (one row per group) adds its other columns; they travel with
    those small rows, so no join brings a whole group together.  A null group
    is a group; rows that tie are numbered in any order.
    """
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        placed.groupBy("part", group)
        .agg(F.min("place").alias("first"), F.count("*").alias("n"))
        .withColumn("shift", F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first"))
        .withColumnsRenamed({"part": "of_part", group: "of_group"})
        .drop("first", "n")
    )
    if facts is not None:
        facts = facts.withColumnRenamed(group, "fact_group")
        shifts = shifts.join(facts, F.col("of_group").eqNullSafe(F.col("fact_group"))).drop("fact_group")
    same = (F.col("part") == F.col("of_part")) & F.col(group).eqNullSafe(F.col("of_group"))
    ranked = placed.join(shifts, same).withColumn("rank", F.col("place") + F.col("shift"))
    return ranked.drop("part", "place", "of_part", "of_group", "shift")
