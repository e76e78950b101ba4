"""Made-up feed lines for tests."""

from ordertide.sources.feed import ORDER_FIELDS


def feed_frame(spark, lines, file_id=1):
    """A feed DataFrame from text tuples of the seven order fields."""
    rows = [(file_id, *[None if v is None else str(v) for v in r], 7) for r in lines]
    schema = "file_id bigint, " + ", ".join(f"{c} string" for c in ORDER_FIELDS) + ", n_fields int"
    return spark.createDataFrame(rows, schema)
