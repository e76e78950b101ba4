"""Handing whole texts to vectorised Python code, in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text handled at once; a longer text is handled on its own.
RUN_BYTES = 1 << 18
#: At most so many coarse keys are broadcast.
_COARSE = 1 << 20

#: Computes columns (name to array or list) from the texts of a slice and the slice itself.
Compute = Callable[[list[bytes], pa.RecordBatch], dict[str, object]]


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; nulls as empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def text_runs(batch: pa.RecordBatch, size: int = RUN_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Runs of rows whose texts together hold about ``size`` bytes, at least one row each, with their texts."""
    first, held = 0, 0
    lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
    for i, length in enumerate([*lengths, size]):
        if i > first and (held + length > size or i == len(lengths)):
            rows = batch.slice(first, i - first)
            yield rows, text_bytes(rows.column("text"))
            first, held = i, 0
        held += length


def map_texts(documents: DataFrame, compute: Compute, schema: str, size: int = RUN_BYTES) -> DataFrame:
    """All rows that ``compute`` makes from runs of documents of about ``size`` bytes of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_runs(batch, size):
                made = compute(texts, rows)
                yield pa.RecordBatch.from_pydict(
                    {k: pa.array(v) if isinstance(v, (list, np.ndarray)) else v for k, v in made.items()}
                )

    return documents.mapInArrow(run, schema)


def with_coarse_key(documents: DataFrame, wanted: DataFrame, among: bool = True) -> DataFrame:
    """The documents whose coarse key is that of a ``doc_id`` in ``wanted``, or all others.

    Sorts out most texts before a join by doc_id moves them.  Keys are few
    enough to broadcast, so documents may share one: where ``among`` is true
    some come along that are not wanted, but never are wanted ones left out.
    """
    key = F.pmod(F.xxhash64("doc_id"), F.lit(_COARSE))
    keys = F.broadcast(wanted.select(key.alias("coarse_key")).distinct())
    return documents.join(keys, key == F.col("coarse_key"), "left_semi" if among else "left_anti")
