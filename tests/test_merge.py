"""The keyed orders table is written once for each merge."""

from feed_rows import feed_frame
from ordertide.plans import merge


def test_first_merge_stores_no_second_copy(spark, monkeypatch, tmp_path):
    copies = []
    monkeypatch.setattr(merge, "checkpointed", lambda df: copies.append(df) or df)
    # Made-up lines: the second delivery changes order 1.
    feed = feed_frame(spark, [(1, 1, "2025-03-01T09:00:00", "10.00", "A", "0", "X")], file_id=1).unionByName(
        feed_frame(spark, [(1, 1, "2025-03-01T09:00:00", "12.00", "A", "0", "X")], file_id=2)
    )
    files = spark.sql("SELECT id AS file_id, timestamp_seconds(id) AS landed_at FROM range(1, 3)")
    merge.merge_files(spark, feed, files.where("file_id = 1"), str(tmp_path))
    assert not copies
    merged = merge.merge_files(spark, feed, files.where("file_id = 2"), str(tmp_path))
    assert [(r.order_id, r.amount, r.file_id) for r in merged.collect()] == [(1, 12.0, 2)]
