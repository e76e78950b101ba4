"""Document fingerprints by content-defined chunking.

A rolling gear hash over the last 16 bytes decides where a text is cut, so an
insertion moves only the chunks around it.  Cuts are normalised (Xia et al.,
FastCDC, 2016): rare before the wanted size, frequent after it.  A fingerprint
lists the digests of a text's chunks with the bytes that each covers; how much
of one text another contains follows from the fingerprints alone.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.batches import text_bytes, text_runs
from ordertide.llm.hashing import BYTE_VALUES, RangeHasher

#: Bytes in a chunk: at least, wanted, at most.  The gear hash covers as many bytes as the smallest chunk.
SMALLEST, WANTED, LARGEST = 16, 32, 128
#: Bits of the gear hash that are 0 at a cut, before and after the wanted size.  High bits depend on all 16 bytes.
_RARE, _FREQUENT = np.uint16(0b1111110000000000), np.uint16(0b1111000000000000)

_GEAR = (BYTE_VALUES >> np.uint64(40)).astype(np.uint16)
_ENTRY = np.dtype([("digest", "S6"), ("bytes", ">u4")])


def _gear_hash(buffer: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the gear values of it and the 15 before, each shifted by its distance."""
    h = _GEAR[buffer]
    for step in (1, 2, 4, 8):
        h[step:] += h[:-step] << np.uint16(step)
    return h


def _cuts(lengths: list[int], buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """End of every chunk in the buffer, and the number of chunks of each text."""
    h = _gear_hash(buffer)
    frequent = np.flatnonzero((h & _FREQUENT) == 0) + 1
    rare = frequent[(h[frequent - 1] & _RARE) == 0].tolist()
    frequent = frequent.tolist()
    rare.append(len(buffer) + LARGEST)
    frequent.append(len(buffer) + LARGEST)
    ends, counts, at = [], [], 0
    for length in lengths:
        stop, before = at + length, len(ends)
        while stop - at > SMALLEST:
            cut = rare[bisect_left(rare, at + SMALLEST)]
            if cut > at + WANTED:
                cut = min(frequent[bisect_left(frequent, at + WANTED)], at + LARGEST)
            at = min(cut, stop)
            ends.append(at)
        if at < stop:
            ends.append(stop)
        at = stop
        counts.append(len(ends) - before)
    return np.array(ends, dtype=np.int64), np.array(counts, dtype=np.int64)


def fingerprints(texts: list[bytes]) -> list[str]:
    """The fingerprint of each text: hexadecimal, for each distinct chunk 6 bytes of digest and 4 of bytes covered."""
    buffer = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if not len(buffer):
        return [""] * len(texts)
    ends, counts = _cuts([len(t) for t in texts], buffer)
    starts = np.concatenate([[0], ends[:-1]])
    digest = RangeHasher(buffer)(starts, ends) >> np.uint64(16)
    text_of = np.repeat(np.arange(len(texts)), counts)
    order = np.lexsort((digest, text_of))
    digest, text_of, size = digest[order], text_of[order], (ends - starts)[order]
    new = np.flatnonzero(np.concatenate([[True], (digest[1:] != digest[:-1]) | (text_of[1:] != text_of[:-1])]))
    entries = np.zeros((len(new), 10), dtype=np.uint8)
    entries[:, :6] = digest[new].astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:]
    entries[:, 6:] = np.add.reduceat(size, new).astype(">u4").view(np.uint8).reshape(-1, 4)
    told, first = entries.tobytes().hex(), np.searchsorted(text_of[new], np.arange(len(texts) + 1)) * 20
    return [told[a:b] for a, b in zip(first, first[1:])]


def contained(of: str, other: str) -> float:
    """The share of the bytes of one fingerprint's text that the other's also has, 0 to 1; two empty texts: 1."""
    if of == other:
        return 1.0
    if not of or not other:
        return 0.0
    a, b = (np.frombuffer(bytes.fromhex(x), dtype=_ENTRY) for x in (of, other))
    place = np.minimum(np.searchsorted(b["digest"], a["digest"]), len(b) - 1)
    shared = np.where(b["digest"][place] == a["digest"], np.minimum(a["bytes"], b["bytes"][place]), 0)
    return float(shared.sum() / a["bytes"].sum())


def compare_versions(documents: DataFrame, versions: dict[str, str]) -> DataFrame:
    """``documents`` with fingerprints, and how much of each text other versions of it contain.

    ``versions`` maps a column with another text to the name of the new column
    for the share of ``text`` that it contains.  Adds ``fingerprint`` and
    ``<column>_fingerprint`` too; input columns of the new names are replaced.
    Null and empty texts have an empty fingerprint.  Equal texts have equal
    fingerprints, in every run.
    """
    added = {"fingerprint", *(f"{v}_fingerprint" for v in versions), *versions.values()}
    kept = [c for c in documents.columns if c not in added]
    documents = documents.select(*kept)
    new = {"fingerprint": F.lit("")}
    for column, share in versions.items():
        new |= {f"{column}_fingerprint": F.lit(""), share: F.lit(0.0)}
    schema = documents.withColumns(new).schema

    def run(batches):
        for batch in batches:
            for part, texts in text_runs(batch):
                own = fingerprints(texts)
                made = {c: part.column(c) for c in kept} | {"fingerprint": pa.array(own)}
                for column, share in versions.items():
                    other = fingerprints(text_bytes(part.column(column)))
                    made[f"{column}_fingerprint"] = pa.array(other)
                    made[share] = pa.array([contained(x, y) for x, y in zip(own, other)])
                yield pa.RecordBatch.from_pydict(made)

    return documents.mapInArrow(run, schema)
