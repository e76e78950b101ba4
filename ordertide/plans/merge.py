"""Keeping one current row per order as delivery files land.

The keyed orders table is updated in landing order: each run merges the clean
lines of newly landed files into it (update changed orders, insert new ones).
The table is split by a hash of the order, and only the slices that hold such
orders are rewritten.  The winner of an order is a deterministic maximum, so
merging the same files again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators.clean import clean_lines
from ordertide.operators.feed_quality import MERGED_COLUMNS, merge_orders, with_landing
from ordertide.plans.curated import distinct_values
from ordertide.plans.landing import files_landed_between, landing_midpoint, last_landing, lines_of
from ordertide.plans.materialize import checkpointed
from ordertide.session import scratch_path
from ordertide.sources.feed import read_feed_files, read_order_feed
from ordertide.sources.store import TableStore, hash_slice

#: Slices of the keyed orders table.
ORDER_SLICES = 64


def merge_files(spark: SparkSession, feed: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Merge the clean lines of ``files`` into the stored table ``orders_current`` and return it."""
    store = TableStore(spark, root)
    updates = with_landing(clean_lines(lines_of(feed, files)), files)
    by = hash_slice("order_id", ORDER_SLICES)
    current = slices = None
    if "orders_current" in store:
        updates = checkpointed(updates)
        slices = distinct_values(updates, by)
        current = store.read("orders_current", slices)
    merged = store.write("orders_current", merge_orders(current, updates), by=by, slices=slices)
    store.commit()
    return merged


def merge_in_landing_batches(spark: SparkSession, root: str) -> DataFrame:
    """Build the keyed orders table from the feed in two landing batches.

    The first batch holds the files landed up to the landing midpoint and the
    second the rest; the result equals merging every file at once.
    """
    feed = read_order_feed(spark, root)
    files = read_feed_files(spark, root)
    middle = landing_midpoint(files)
    out = scratch_path(spark, "orders_current")
    merge_files(spark, feed, files_landed_between(files, None, middle), out)
    merged = merge_files(spark, feed, files_landed_between(files, middle, last_landing(files)), out)
    return merged.select(*MERGED_COLUMNS)
