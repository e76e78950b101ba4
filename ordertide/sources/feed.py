"""The delivered order feed and its side tables.

``order_feed`` holds one row per delivered order line with every field kept
as text, bound by position whatever the file's header said; ``feed_files``
has one row per delivered file; ``report_filters`` holds saved dashboard
selections.  :func:`scan_order_feed` gives the lines the seven-field order
schema: values that do not parse become null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ordertide.functions.parse import (
    ntz_as_utc,
    parse_amount,
    parse_bigint,
    parse_int,
    parse_timestamp,
)
from ordertide.sources.tables import read_table

# The seven order fields in delivery order, as the feed binds them.
ORDER_FIELDS = ["order_id", "user_id", "ts", "amount", "category", "used_promo", "payment_type"]

# The header a well-formed delivery file starts with.
EXPECTED_HEADER = "order_id,user_id,ts,amount,category,used_promo,payment_type"

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("used_promo", T.IntegerType()),
        T.StructField("payment_type", T.StringType()),
    ]
)

RAW_FEED_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ORDER_FIELDS]
    + [T.StructField("n_fields", T.IntegerType())]
)


def read_order_feed(spark: SparkSession, root: str) -> DataFrame:
    """The delivered lines."""
    return read_table(spark, root, "order_feed")


def read_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Delivered files, with ``landed_at`` as a UTC instant."""
    files = read_table(spark, root, "feed_files")
    if isinstance(files.schema["landed_at"].dataType, T.TimestampNTZType):
        files = files.withColumn("landed_at", ntz_as_utc("landed_at"))
    return files


def read_report_filters(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_filters")


def typed_fields() -> list:
    """Parsed order columns, in order, from the raw text columns."""
    return [
        parse_bigint("order_id").alias("order_id"),
        parse_bigint("user_id").alias("user_id"),
        parse_timestamp("ts").alias("ts"),
        parse_amount("amount").alias("amount"),
        F.col("category").alias("category"),
        parse_int("used_promo").alias("used_promo"),
        F.col("payment_type").alias("payment_type"),
    ]


def scan_order_feed(feed: DataFrame) -> DataFrame:
    """Delivered lines with typed fields: one row per line, repeats kept.

    Columns: file_id, then the seven order fields typed as in
    :data:`ORDER_SCHEMA`.  Parsing is per row, with no shuffle.
    """
    return feed.select(F.col("file_id").cast("bigint").alias("file_id"), *typed_fields())


#: Cannot occur in text, so it splits no line into columns.
_NOWHERE = "\uffff"


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """file_id and line of all data lines, unparsed; lists the files once, for all that is made from it."""
    whole = {"header": True, "sep": _NOWHERE, "quote": "", "escape": _NOWHERE}
    try:
        lines = spark.read.csv(folder, schema="line string", **whole)
    except AnalysisException as exc:
        raise FileNotFoundError(f"missing order files: {folder}") from exc
    if "file_id" not in lines.columns:
        raise FileNotFoundError(f"missing order files: {folder}/file_id=<id>/")
    return lines.withColumn("file_id", F.col("file_id").cast("bigint"))


def csv_files(lines: DataFrame) -> DataFrame:
    """file_id of every file behind :func:`read_csv_lines`, empty ones included."""
    found = (re.search(r"/file_id=(\d+)/", path) for path in lines.inputFiles())
    return lines.sparkSession.createDataFrame(sorted({(int(m[1]),) for m in found if m}), "file_id bigint")


def list_order_csv(spark: SparkSession, folder: str) -> DataFrame:
    """file_id of every delivered CSV file, empty ones included."""
    return csv_files(read_csv_lines(spark, folder))


def csv_field_count() -> Column:
    """The number of fields of a ``line``, counted without parsing it."""
    line = F.col("line")
    unquoted = F.when(line.contains('"'), F.regexp_replace(line, '"[^"]*+"', "")).otherwise(line)
    return F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1


def read_order_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of delivered CSV files in the feed layout: file_id, the seven fields as text, n_fields.

    Each delivery lies in a folder of its own, ``<folder>/file_id=<id>/``.  The
    first line of a file is its header and is skipped whatever it says: fields
    bind by position, missing ones are null and surplus ones are dropped.
    Empty fields are null unless quoted; quoted fields may hold commas and doubled quotes, but
    no line breaks.  Blank lines are no order lines.  ``n_fields`` counts the
    fields as delivered.  Large files are read by several tasks.
    """
    return parse_csv_lines(read_csv_lines(spark, folder))


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """The lines of :func:`read_csv_lines` in the feed layout."""
    fields = F.from_csv("line", ", ".join(f"{c} string" for c in ORDER_FIELDS), {"escape": '"', "nullValue": _NOWHERE})
    return lines.select(
        "file_id",
        F.inline(F.array(fields)),  # parses a line once, not once for each field
        csv_field_count().alias("n_fields"),
    )
