"""Stored tables that change together, in one step.

Every write under a store's root makes new files; none is ever overwritten.  A
small version file lists the folders that make up each table, and a commit adds
the next one.  Readers therefore see all tables as of one commit, whatever a
running or stopped job has written since, and a stopped job is simply run again.

A large table can be split into slices, one folder each (a day of orders, a hash
range of keys), so that a job rewrites only the slices it changes.

    <root>/_versions/<number>          which folders are current, and a job's notes
    <root>/<table>/<write>/slice=<s>/  files of one slice
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@contextmanager
def _all_partitions(spark: SparkSession) -> Iterator[None]:
    """Keep small shuffle partitions apart: many small slices take time by their number, not by their bytes.

    Large ones are still split, so that a hot slice is written by several tasks.
    """
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _text(by: Column | str) -> Column:
    return (F.col(by) if isinstance(by, str) else by).cast("string")


class TableStore:
    """The tables under ``root`` as of the last commit, plus what this object has written since."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        versions = [int(n) for n in self._names(f"{self._root}/_versions") if n.isdigit()]
        #: Number of the last commit; 0 without any.
        self.version = max(versions, default=0)
        content = json.loads(self._text(self.version)) if versions else {"tables": {}, "notes": {}}
        self._tables: dict[str, dict] = content["tables"]
        self._listed: dict[tuple, DataFrame] = {}  # tables already read, since listing many slices takes time
        #: What jobs noted at their last commits, such as how far they have read.
        self.notes: dict[str, object] = content["notes"]

    def _path(self, path: str):
        return self._hadoop.Path(path)

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        files = path.getFileSystem(self._conf)
        return [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []

    def _text(self, version: int) -> str:
        path = self._path(f"{self._root}/_versions/{version}")
        stream = path.getFileSystem(self._conf).open(path)
        try:
            return self._spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, slices: Iterable[str] | None = None) -> DataFrame:
        """A table, or only some of its slices; slices that do not exist have no rows."""
        if name not in self._tables:
            raise FileNotFoundError(f"missing table {name!r}: {self._root}/{name}")
        key = (name, None if slices is None else frozenset(slices))
        if key not in self._listed:
            self._listed[key] = self._load(name, *key[1:])
        return self._listed[key]

    def _load(self, name: str, slices: frozenset[str] | None) -> DataFrame:
        table = self._tables[name]
        schema = T.StructType.fromJson(table["schema"])
        current: dict[str, list[str]] = {}
        for s in table["slices"] if slices is None else slices & table["slices"].keys():
            current.setdefault(table["slices"][s], []).append(s)
        paths = []
        for write, own in current.items():
            folder = f"{self._root}/{name}/{write}"
            whole = len(own) == table["writes"][write]
            paths += [folder] if whole else [f"{folder}/slice={s}" for s in own]
        if not paths:
            return self._spark.createDataFrame([], schema)
        return self._spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)

    def write(
        self,
        name: str,
        rows: DataFrame,
        by: Column | str | None = None,
        slices: Iterable[str] | None = None,
        order: Sequence[Column | str] = (),
        small: bool = False,
        in_place: bool = False,
    ) -> DataFrame:
        """Store ``rows`` as the whole table and return it as read back.

        ``by`` gives each row's slice: plain text such as a day or a number, so
        few that their list fits a version file.  With ``slices``, only these
        are replaced (and end up empty without rows); all others stay.
        ``order`` sorts the rows of each file.  ``small`` says that the rows are few,
        so that one task writes all their slices sooner than many tasks start.
        ``in_place`` says that the rows were read from slices of the same kind and not
        moved since: each task holds few slices and writes them where it is.
        """
        write = uuid.uuid4().hex
        folder = f"{self._root}/{name}/{write}"
        if by is None:
            (rows.sortWithinPartitions(*order) if order else rows).write.parquet(folder)
            made = [""]
        else:
            if in_place:
                dealt = rows.withColumn("slice", _text(by))
            elif isinstance(by, str):  # the text is made once the rows have moved
                dealt = rows.hint("rebalance", by).withColumn("slice", _text(by))
            else:
                dealt = rows.withColumn("slice", _text(by)).hint("rebalance", "slice")
            with nullcontext() if small else _all_partitions(self._spark):
                dealt.sortWithinPartitions("slice", *order).write.partitionBy("slice").parquet(folder)
            made = [n.removeprefix("slice=") for n in self._names(folder) if n.startswith("slice=")]
        old = self._tables.get(name) if slices is not None else None
        replaced = set(slices or ())
        if old and not replaced.issuperset(made):
            raise ValueError(f"rows of {name!r} belong to slices that are not to be replaced: {sorted(set(made) - replaced)[:5]}")
        kept = {s: w for s, w in old["slices"].items() if s not in replaced} if old else {}
        current = kept | dict.fromkeys(made, write)
        writes = {w: n for w, n in ((old["writes"] if old else {}) | {write: len(made)}).items() if w in current.values()}
        self._listed = {key: df for key, df in self._listed.items() if key[0] != name}
        self._tables[name] = {"schema": rows.schema.jsonValue(), "slices": current, "writes": writes}
        return self.read(name)

    def commit(self, **notes: object) -> None:
        """Make all writes since the last commit visible to others, at once.

        Fails if another job has committed in the meantime, since its changes
        would be lost; run the job again then.
        """
        self.notes |= notes
        content = json.dumps({"tables": self._tables, "notes": self.notes})
        draft = self._path(f"{self._root}/_versions/_{uuid.uuid4().hex}")
        stream = draft.getFileSystem(self._conf).create(draft)
        stream.write(bytearray(content.encode()))
        stream.close()
        target = self._path(f"{self._root}/_versions/{self.version + 1}")
        options = self._spark.sparkContext._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        self._hadoop.FileContext.getFileContext(target.toUri(), self._conf).rename(draft, target, options)  # never over a file
        self.version += 1

    def unused_folders(self) -> list[str]:
        """Folders that no table needs any more, for a cleaning job to delete once no reader or writer is at work."""
        tables = [n for n in self._names(self._root) if not n.startswith("_")]
        used = {(name, w) for name, table in self._tables.items() for w in table["writes"]}
        return [f"{self._root}/{name}/{w}" for name in tables for w in self._names(f"{self._root}/{name}") if (name, w) not in used]


def hash_slice(key: str, slices: int) -> Column:
    """The slice of a keyed table that holds a key, from 0 to ``slices`` - 1."""
    return F.pmod(F.xxhash64(key), F.lit(slices)).cast("int")
