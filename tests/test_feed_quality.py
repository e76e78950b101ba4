"""Repeated orders are found without holding all orders several times."""

from feed_rows import feed_frame
from ordertide.operators.clean import clean_lines
from ordertide.operators.feed_quality import duplicate_orders


def test_single_orders_are_dropped_before_versions_are_counted(spark, capsys):
    # Made-up lines: order 1 comes twice alike and once changed, order 2 once.
    line = (1, 1, "2025-03-01T09:00:00", "10.00", None, "0", "X")
    lines = [line, line, (1, 1, "2025-03-01T09:00:00", "12.00", None, "0", "X"), (2, *line[1:])]
    found = duplicate_orders(clean_lines(feed_frame(spark, lines, file_id=1)))
    assert [tuple(r) for r in found.select("order_id", "copies", "versions", "files").collect()] == [(1, 3, 2, 1)]
    found.explain()
    plan = capsys.readouterr().out
    assert "copies" in plan[plan.index("Expand") : plan.index("Window")]
