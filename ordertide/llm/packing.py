"""Packing tokenised documents into sequences of fixed length.

Documents are cut into whole windows and a rest.  How the rests share windows
is planned on the histogram of their lengths: combinations of two or three
lengths that fill a window are listed, non-negative least squares says how
often to use each, the counts are rounded down, and what remains is packed
greedily.  The histogram has at most one entry per length, however many
documents there are; the pieces themselves never leave their tasks.
"""

from __future__ import annotations

import base64
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.batches import map_texts
from ordertide.llm.ranking import place_rows, rank_placed
from ordertide.session import Scratch

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = "<|endoftext|>"
_SWEEPS = 60


@cache
def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level BPE from the contents of a rank file (a base64 token and its id per line)."""
    ids = {base64.b64decode(token): int(i) for token, i in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={END_OF_TEXT: len(ids)})


def cut_documents(documents: DataFrame, rank_file: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of all documents: doc_id, start, length, ids and doc_tokens.

    Each text is tokenised whole and ends with ``end_id``; a null text counts
    as empty.  ``ids`` holds the piece's token ids as little-endian unsigned
    32-bit numbers.  All pieces but the last of a document fill a window.
    ``rank_file`` is read once, by the driver.
    """
    with open(rank_file, "rb") as f:
        ranks = documents.sparkSession.sparkContext.broadcast(f.read())

    def cut(texts: list[bytes], batch: pa.RecordBatch) -> dict[str, object]:
        encode = tokenizer(ranks.value).encode_to_numpy
        made = {"row": [], "start": [], "length": [], "ids": [], "doc_tokens": []}
        for row, text in enumerate(texts):
            ids = np.append(encode(text.decode(), allowed_special="all"), end_id).astype("<u4")
            for start in range(0, len(ids), window):
                piece = ids[start : start + window]
                for column, value in zip(made, (row, start, len(piece), piece.tobytes(), len(ids))):
                    made[column].append(value)
        return {"doc_id": batch.column("doc_id").take(pa.array(made.pop("row"), pa.int64())), **made}

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), cut, schema)


def _solve(combinations: list[tuple[int, ...]], counts: np.ndarray) -> list[float]:
    """How often to use each combination, none less than 0, to come nearest to the counts (coordinate descent)."""
    left, times = counts.astype(float).tolist(), [0.0] * len(combinations)
    norms = [sum(c.count(length) for length in c) for c in combinations]
    for _ in range(_SWEEPS):
        for j, lengths in enumerate(combinations):
            change = max(-times[j], sum(left[length] for length in lengths) / norms[j])
            if change:
                times[j] += change
                for length in lengths:
                    left[length] -= change
    return times


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths, and how many sequences get each, that use up ``counts`` (pieces of each length)."""
    window, left, plan = len(counts) - 1, counts.copy(), []

    def use(lengths: tuple[int, ...], times: int) -> None:
        times = min(times, *(int(left[length]) // lengths.count(length) for length in lengths))
        if times > 0:
            plan.append((lengths, times))
            for length in lengths:
                left[length] -= times

    shallow = [(window - a, a) for a in range(1, window // 2 + 1)]
    shallow += [(window - 2 * a, a, a) for a in range(1, (window - 1) // 2 + 1)]
    shallow += [(window - 3 * a, 2 * a, a) for a in range(1, (window - 1) // 3 + 1)]
    shallow = [c for c in shallow if all(left[length] for length in c)]
    for lengths, times in zip(shallow, _solve(shallow, left)):
        use(lengths, int(times))
    while left.any():
        lengths, room, free = [], window, left.copy()
        while len(fitting := np.flatnonzero(free[: room + 1])):
            length = int(fitting[-1])
            lengths.append(length)
            free[length] -= 1
            room -= length
        use(tuple(lengths), int(left.max()))
    return plan


def assign_sequences(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """``pieces`` with sequence_id and offset: where each lies; a sequence has no gaps.

    ``pieces`` has doc_id, start and length (1 to ``window``); further columns
    stay, but those named sequence_id, offset, part, place or rank are replaced
    or dropped.  Repeated rows are pieces of their own.
    """
    scratch = Scratch(pieces.sparkSession, "packing")
    # Range partitioning reads its input twice, so the pieces are stored before it: texts are tokenised once.
    pieces = scratch.keep(pieces.drop("sequence_id", "offset", "part", "place", "rank"), "cut")
    order = [F.xxhash64("doc_id", "start"), F.col("doc_id"), F.col("start")]
    placed = place_rows(pieces, "length", order, scratch, "pieces")
    scratch.drop("cut")
    counts = np.zeros(window + 1, dtype=np.int64)
    for row in placed.groupBy("length").count().collect():  # at most one row per length
        counts[row["length"]] = row["count"]

    # Runs: from which rank on the pieces of a length go to which sequences, one each.
    runs, used, sequence = [], np.zeros_like(counts), 0
    for lengths, times in plan_sequences(counts):
        offset = 0
        for length in lengths:
            runs.append((length, int(used[length]), sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)
    bases = np.concatenate([[0], np.cumsum(counts)])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        run = np.searchsorted(bases[table[:, 0]] + table[:, 1], bases[length] + rank, side="right") - 1
        return pd.DataFrame({"sequence_id": table[run, 2] + rank - table[run, 1], "offset": table[run, 3]})

    ranked = rank_placed(placed, "length").withColumn("at", place("length", "rank"))
    return ranked.select(*pieces.columns, "at.sequence_id", "at.offset")


def packed_pieces(documents: DataFrame, rank_file: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids instead of the ids."""
    pieces = cut_documents(documents, rank_file).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return assign_sequences(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
