from pathlib import Path

from ordertide.session import Scratch, checkpoint_root


def test_checkpoint_root_stays_the_same(spark):
    first = checkpoint_root(spark)
    assert {checkpoint_root(spark) for _ in range(300)} == {first}


def test_scratch_removes_only_its_own_tables(spark):
    one, other = Scratch(spark, "t"), Scratch(spark, "t")
    kept = other.keep(spark.range(3), "ids")
    file = Path(one.keep(spark.range(2), "ids").inputFiles()[0].removeprefix("file://"))
    assert file.exists()
    one.drop("ids", "never_made")
    assert not file.exists()
    assert kept.count() == 3
