"""Order analytics on Spark.

Cleans delivered e-commerce order lines, derives the curated daily, category
and customer (RFM) tables, and answers dashboard and data-quality questions
over them.  Every transform is a lazy function from DataFrames to a DataFrame
built from native Spark expressions, so the same code runs on a laptop session
or a large cluster; only the jobs in :mod:`ordertide.plans` and
:mod:`ordertide.streaming` write tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
