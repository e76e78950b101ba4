"""Parquet tables by name under a root folder.

A table ``name`` lives at ``<root>/<name>.parquet``.  Paths are handed to
Spark unchanged, so any file system Spark can read works (local, HDFS,
object stores).  A missing table raises an error naming its path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; fail with the missing path in the message."""
    path = table_path(root, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"missing table {name!r}: {path}") from exc
