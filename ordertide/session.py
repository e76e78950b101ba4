"""Session helpers: a sensible local session, and where jobs may write.

Library transforms never create a session; callers own it.  These helpers are
for command-line use, tests and the jobs that must persist intermediate
results.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app_name: str = "ordertide") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, UTC."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables; the same on every call.

    It comes from the context's checkpoint directory or from
    ``spark.checkpoint.dir``.  Only a local-mode session without either gets a
    fresh scratch folder; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; jobs that persist intermediate "
                    "tables need a shared folder on the cluster"
                )
            root = tempfile.mkdtemp(prefix="ordertide-ckpt-")
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ordertide/{name}/{uuid.uuid4().hex}"


class Scratch:
    """Intermediate tables of one job run, written to the shared checkpoint folder.

    A table written here cuts the lineage: later steps reread it instead of
    recomputing it, also after executors are lost.  Tables that a returned lazy
    result still reads stay until the Python process ends.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._root = scratch_path(spark, name)
        self._made: set[str] = set()
        atexit.register(self.drop)

    def keep(self, df: DataFrame, table: str) -> DataFrame:
        """Write ``df`` as a Parquet table of this run and return the table."""
        self._made.add(table)
        df.write.parquet(f"{self._root}/{table}")
        return self._spark.read.schema(df.schema).parquet(f"{self._root}/{table}")

    def drop(self, *tables: str) -> None:
        """Remove the named tables of this run, or all of them; nothing else is touched."""
        sc = self._spark.sparkContext
        if sc._jsc is None:  # the session has ended, and its file systems with it
            return
        for table in tables or tuple(self._made):
            if table in self._made:
                path = sc._jvm.org.apache.hadoop.fs.Path(f"{self._root}/{table}")
                path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
                self._made.discard(table)
