"""Removing long repeated passages by distributed prefix doubling.

A string of ``LENGTH`` bytes that starts in two places is removed in both.
Sorting all suffixes would take one row per byte, so only anchors are sorted:
the anchor of a string is the place in its first half where a hash of the next
bytes is smallest.  Equal strings have equal anchors, and neighbouring strings
mostly share one, so a run of strings becomes one row.

Anchors get ranks for their next bytes.  In each round Spark sorts the pairs of
an anchor's rank and the rank of the bytes that follow, gives each pair that
occurs more than once a new rank for twice the length, and drops anchors whose
pair is unique: no string with that anchor repeats.  Past the last round, runs
that occur whole in several places are repeats; the few runs that agree only in
part are told apart string by string.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.batches import map_texts, with_coarse_key
from ordertide.llm.hashing import RangeHasher
from ordertide.session import Scratch

#: Bytes in a string that counts as repeated.
LENGTH = 400
#: An anchor lies at most so far into its strings; the rest of them follows it.
_REACH = LENGTH // 2
#: Bytes hashed to choose anchors, and bytes ranked before the first round.
_GRAM, _FIRST = 16, 50

_DOC = ["doc_id", "text_hash"]


def _runs(texts: list[bytes], batch: pa.RecordBatch) -> dict[str, object]:
    """All runs of strings that share an anchor: first and last start, and hashes of what follows the anchor."""
    lengths = np.array([len(t) for t in texts])
    buffer = np.frombuffer(b"".join(texts), dtype=np.uint8)
    hashed = RangeHasher(buffer)
    at = np.arange(max(0, len(buffer) - _GRAM + 1))
    # Smallest hash in the upper bits, place in the lower ones: ties go to the first place.
    smallest = (hashed(at, at + _GRAM) & ~np.uint64(0xFFFFFFFF)) | at.astype(np.uint64)
    width = 1
    while width <= _REACH:
        step = min(width, _REACH + 1 - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    text_of = np.repeat(np.arange(len(texts)), lengths)[: len(smallest)]
    ends = np.cumsum(lengths)
    starts = np.flatnonzero(np.arange(len(text_of)) + LENGTH <= ends[text_of])
    anchors = (smallest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    first, last = starts[new], starts[np.roll(new, -1)]
    anchor, text = anchors[new], text_of[starts[new]]
    begin = (ends - lengths)[text]

    def signed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return hashed(a, b).view(np.int64)

    return {
        **{c: batch.column(c).take(pa.array(text)) for c in _DOC},
        "first": (first - begin).astype(np.int32),
        "last": (last - begin).astype(np.int32),
        "rank": signed(anchor, anchor + _FIRST),
        "next_1": signed(anchor + _FIRST, anchor + 2 * _FIRST),
        "next_2": signed(anchor + 2 * _FIRST, anchor + 4 * _FIRST),
        "whole": signed(first, last + LENGTH) ^ (anchor - first),
    }


def _repeated_runs(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """The runs whose anchors are followed by the same ``_REACH`` bytes elsewhere, with a common rank."""
    schema = "doc_id long, text_hash int, first int, last int, rank long, next_1 long, next_2 long, whole long"
    runs = map_texts(texts.filter(F.octet_length("text") >= LENGTH), _runs, schema)
    for following in ("next_1", "next_2"):
        pairs = runs.groupBy("rank", following).count().filter("count > 1").drop("count").sort("rank", following)
        pairs = scratch.keep(pairs.withColumn("new_rank", F.monotonically_increasing_id()), f"ranks_{following}")
        runs = runs.join(pairs, ["rank", following]).drop("rank", following).withColumnRenamed("new_rank", "rank")
        runs = scratch.keep(runs, f"runs_{following}")
    return runs


def _partly_repeated(texts: DataFrame, contents: DataFrame) -> DataFrame:
    """Of runs that occur once: the first and last start of strings that also occur in another run of the same rank."""
    several = contents.groupBy("rank").count().filter("count > 1").select("rank")
    runs = contents.join(several, "rank").select("rank", F.col("count") == 1, "run.*").toDF("rank", "single", *_DOC, "first", "last")
    by_text = runs.groupBy(*_DOC).agg(F.collect_list(F.struct("rank", "single", "first", "last")).alias("runs"))

    def strings(texts: list[bytes], batch: pa.RecordBatch) -> dict[str, object]:
        runs = batch.column("runs")
        text = np.repeat(np.arange(len(texts)), runs.value_lengths().to_numpy())
        rank, single, first, last = (runs.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(4))
        begin = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        counts = last - first + 1
        run = np.repeat(np.arange(len(counts)), counts)
        start = first[run] + np.arange(len(run)) - (np.cumsum(counts) - counts)[run]
        at = begin[text[run]] + start
        hashed = RangeHasher(np.frombuffer(b"".join(texts), dtype=np.uint8))
        return {
            **{c: batch.column(c).take(pa.array(text[run])) for c in _DOC},
            "string": hashed(at, at + LENGTH).view(np.int64) + rank[run],
            "first": np.where(single, first, -1).astype(np.int32)[run],
            "start": start.astype(np.int32),
        }

    schema = "doc_id long, text_hash int, string long, first int, start int"
    found = map_texts(with_coarse_key(texts, runs).join(by_text, _DOC), strings, schema)
    found = found.withColumn("times", F.count("*").over(Window.partitionBy("string"))).filter("times > 1 and first >= 0")
    return found.groupBy(*_DOC, "first").agg(F.min("start").alias("start"), F.max("start").alias("last")).select(*_DOC, "start", "last")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Per distinct document with repeats: doc_id, text_hash and ``spans``, unmerged (start, end) in bytes."""
    scratch = Scratch(documents.sparkSession, "repeats")
    texts = documents.select(F.col("doc_id").cast("long"), F.hash("text").alias("text_hash"), "text")
    runs = _repeated_runs(texts, scratch)
    contents = scratch.keep(
        runs.groupBy("rank", "whole").agg(F.count("*").alias("count"), F.min(F.struct(*_DOC, "first", "last")).alias("run")),
        "contents",
    )
    whole = runs.join(contents.filter("count > 1").select("rank", "whole"), ["rank", "whole"])
    found = whole.select(*_DOC, F.col("first").alias("start"), "last").unionByName(_partly_repeated(texts, contents))
    span = F.struct("start", (F.col("last") + LENGTH).alias("end"))
    return found.groupBy(*_DOC).agg(F.collect_list(span).alias("spans"))


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Rows of (start, end), overlapping and touching ones joined."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    return np.stack([spans[new, 0], reach[np.roll(new, -1)]], axis=1)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, ``removed`` (start and end of each removed stretch, in bytes) and ``kept``, the bytes left.

    Removes every byte covered by a string of 400 bytes that also starts
    anywhere else, in the same document too; strings are judged on the input.
    Null texts count as empty.  Repeated rows are documents of their own, so
    their texts repeat.  Other columns are ignored.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    scratch = Scratch(documents.sparkSession, "removal")
    found = scratch.keep(repeated_spans(documents), "spans")
    spans = found.select(F.struct(*_DOC).alias("of"), "spans")
    same = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_hash")).eqNullSafe(F.col("of"))

    def cut(texts: list[bytes], batch: pa.RecordBatch) -> dict[str, object]:
        removed, kept = [], []
        for text, spans in zip(texts, batch.column("spans")):
            merged = np.zeros((0, 2), dtype=np.int64)
            if spans.is_valid:
                merged = merge_spans(np.stack([f.to_numpy() for f in spans.values.flatten()], axis=1))
            edges = [0, *merged.ravel().tolist(), len(text)]
            removed.append([{"start": a, "end": b} for a, b in merged.tolist()])
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return {
            "doc_id": batch.column("doc_id"),
            "n_bytes": np.array([len(t) for t in texts]),
            "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            "kept": kept,
        }

    schema = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    likely = with_coarse_key(documents, found).join(spans, same, "left").select("doc_id", "text", "spans")
    whole = with_coarse_key(documents, found, among=False)
    untouched = whole.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.expr("cast(array() as array<struct<start:long,end:long>>)").alias("removed"),
        F.col("text").cast("binary").alias("kept"),
    )
    return map_texts(likely, cut, schema).union(untouched)


def repeat_digests(documents: DataFrame) -> DataFrame:
    """Per document: its bytes, bytes and stretches removed, and a hash of the rest."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(documents).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
