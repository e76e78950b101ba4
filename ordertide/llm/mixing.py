"""Mixing document sources to target weights by systematic sampling.

Each source gets a share of the corpus by its weight.  Within a source every
document expects the same number of copies; the expected copies are summed up
in order of document size, one random offset is added, and a document is taken
once for each whole number that its part of the sum crosses.  Ordering by size
spreads the picks evenly over short and long documents, so the words taken come
near the target even where a few documents are very long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.ranking import place_rows, rank_placed
from ordertide.session import Scratch

#: Random offsets are multiples of one in this many, which keeps sums of whole rates exact.
_OFFSET_STEPS = 1 << 16


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """One row per source of ``sizes`` (source, size): source_size and target, in words.

    Sources in code point order, null last, take the weights in turn.  Together
    the targets equal the size of all sources; no target is above
    ``most_repeats`` times its source's size, and what a source cannot take
    goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    limited = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    limited = limited.withColumn("most", most_repeats * F.col("source_size").cast("double"))
    # Words per unit of weight, if just the sources that fill up sooner are full: highest where that holds.
    sooner = Window.orderBy(F.col("most") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(sooner), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(sooner), F.lit(0.0))
    )
    return limited.withColumn("level", level).select(
        "source", "source_size", F.least("most", F.max("level").over(every) * F.col("weight")).alias("target")
    )


def mix_plan(
    documents: DataFrame,
    size: Column | None = None,
    weights: tuple[float, ...] = (5, 2, 1),
    most_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``document`` (the input columns as a
    struct), size (by default the words of ``text``), source_size, target (of
    its source) and copies, at most ``most_repeats``.  Reruns over the same
    rows take the same documents.

    Null and empty texts have size 0; a null source is a source of its own.
    Repeated rows are documents of their own.  A source without words has
    target 0 and none of its documents is taken.  An empty table gives an
    empty plan.  Other input columns may have any names.
    """
    sized = documents.select(
        F.struct("*").alias("document"),
        F.col("source").alias("source"),
        (count_words(F.col("text")) if size is None else size).alias("size"),
    )
    order = [F.col("size"), F.xxhash64("document.doc_id", F.lit(seed)), F.col("document.doc_id")]
    placed = place_rows(sized, "source", order, Scratch(documents.sparkSession, "mixing"), "sized")
    ranked = rank_placed(placed, "source", source_targets(placed, weights, most_repeats))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    crossed = F.floor((F.col("rank") + 1) * rate + offset) - F.floor(F.col("rank") * rate + offset)
    return ranked.select("document", "size", "source_size", "target", crossed.cast("int").alias("copies"))


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3, seed: int = 0
) -> DataFrame:
    """The mixed documents: the input's columns, each document repeated as often as it is taken."""
    taken = mix_plan(documents, None, weights, most_repeats, seed).filter("copies > 0")
    return taken.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("document.*")


def mixed_words(documents: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes from it."""
    sized = documents.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    return mix_plan(sized, F.col("size")).select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
