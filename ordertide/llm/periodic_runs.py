"""Finding words that repeat with a period: the runs of a text.

A run is a stretch of words in which each word equals the one a period earlier,
at least twice as long as the period, and not extended by its neighbours.  Every
run holds a longest Lyndon word, under the order of the words or the reverse of
it, that is as long as the period (Bannai et al., "The runs theorem", 2017).  The
first phase of Baier's suffix sorter ("Linear-time suffix sorting", 2016) yields
these words' lengths directly: it only groups suffixes by them.  Each is then
extended in both directions by the longest common extension of a word sequence
with itself, shifted by the period.

Words of a run of ``LEAST`` words lie in sequences of half that length that occur
twice in the text; stretches without such sequences are left out before.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.batches import map_texts
from ordertide.llm.hashing import RangeHasher, mix

#: Words in a run: at least so many, and two periods.
LEAST = 12
_HALF = LEAST // 2

#: Word numbers of a run's start, its length and its period.
RUNS_TYPE = "array<struct<start:long,length:long,period:long>>"


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    Zeros separate sequences; the first and the last rank must be zero.  Groups
    of places hold equal words and are visited from the highest to the lowest.
    Each member extends the nearest place before it that is not visited yet.
    """
    members: list[list[int]] = [[] for _ in range(max(ranks) + 1)]
    for place, rank in enumerate(ranks):
        members[rank].append(place)
    group = list(ranks)
    above = list(range(1, len(members) + 1))
    below = list(range(-1, len(members)))  # one more: the group above all
    members.append([])
    above.append(-1)
    lengths = [1] * len(ranks)
    before, after = list(range(-1, len(ranks) - 1)), list(range(1, len(ranks) + 1))
    current = below[len(members) - 1]
    while current:
        extended: dict[tuple[int, int], list[int]] = {}
        nearest = times = unit = 0
        for place in members[current]:
            if group[place] != current:
                continue
            unit = lengths[place]
            left, right = before[place], after[place]
            after[left], before[right] = right, left
            if left == nearest:
                times += 1
                continue
            if group[nearest]:
                extended.setdefault((times, group[nearest]), []).append(nearest)
            nearest, times = left, 1
        if group[nearest]:
            extended.setdefault((times, group[nearest]), []).append(nearest)
        # The more copies follow, the higher the new group, right above the old one.
        for times, old in sorted(extended, reverse=True) if len(extended) > 1 else extended:
            places, new = extended[times, old], len(members)
            higher = above[old]
            above[old], below[higher] = new, new
            above.append(higher)
            below.append(old)
            members.append(places)
            for place in places:
                group[place] = new
                lengths[place] += times * unit
        current = below[current]
    return lengths


def _common(hashed: RangeHasher, a: np.ndarray, b: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from ``a`` and ``b`` on (or before them) are equal, at most ``most``."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        ends = (a, a + middle, b, b + middle) if forward else (a - middle, a, b - middle, b)
        equal = hashed(*ends[:2]) == hashed(*ends[2:])
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    return low


def find_runs(words: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Rows (first word, length, period) of all runs, sorted; ``words`` are hashes, ``begins`` tells where texts begin (one more: the end)."""
    none = np.zeros((0, 3), dtype=np.int64)
    count = len(words) - _HALF + 1
    if count < 2:
        return none
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    sequence = mix(text[:count].astype(np.uint64) + np.uint64(1))
    for i in range(_HALF):
        sequence = mix(sequence + words[i : count + i])
    sequence[text[:count] != text[_HALF - 1 :]] = 0  # across texts
    order = np.argsort(sequence)
    equal = (np.diff(sequence[order]) == 0) & (sequence[order][1:] != 0)
    twice = order[np.concatenate([[False], equal]) | np.concatenate([equal, [False]])]
    if not len(twice):
        return none
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, twice, 1)
    np.add.at(change, twice + _HALF, -1)
    taken = np.flatnonzero(np.cumsum(change[:-1]))
    gaps = np.flatnonzero((np.diff(taken) > 1) | np.diff(text[taken]).astype(bool)) + 1
    ranks = np.unique(words[taken], return_inverse=True)[1] + 1
    ranks = np.concatenate([[0], np.insert(ranks, gaps, 0), [0]])
    origin = np.concatenate([[-1], np.insert(taken, gaps, -1), [-1]])
    highest = int(ranks.max()) + 1
    apart = ranks.copy()  # separators are equal to nothing
    apart[ranks == 0] = highest + np.arange((ranks == 0).sum())
    hashed = RangeHasher(apart, mix(np.arange(1, int(apart.max()) + 2, dtype=np.uint64)))
    found = [none]
    for ordered in (ranks, np.where(ranks > 0, highest - ranks, 0)):
        period = np.array(lyndon_lengths(ordered.tolist()))
        at = np.flatnonzero((ranks > 0) & (np.arange(len(ranks)) + period < len(ranks)))
        at = at[apart[at] == apart[at + period[at]]]
        shift = period[at]
        right = _common(hashed, at, at + shift, len(ranks) - at - shift, True)
        left = _common(hashed, at, at + shift, at, False)
        length = left + shift + right
        long = length >= np.maximum(LEAST, 2 * shift)
        found.append(np.stack([origin[(at - left)[long]], length[long], shift[long]], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin (one more: the end)."""
    buffer = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
    space = (buffer == 32) | ((buffer >= 9) & (buffer <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    limits = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return RangeHasher(buffer)(edges[::2], edges[1::2]), np.searchsorted(edges[::2], limits)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, ``runs`` (by start, then period) and ``collapsed``, its text with one period of each run.

    Words are what white space separates.  ``collapsed`` joins by single spaces
    the words that no run holds after its first period.  Null and empty texts
    have no words.  Repeated documents each keep their row; other columns are
    ignored.
    """

    def collapse(texts: list[bytes], batch: pa.RecordBatch) -> dict[str, object]:
        words, begins = _words(texts)
        found = find_runs(words, begins)
        of_text = np.searchsorted(begins, found[:, 0], "right") - 1
        found[:, 0] -= begins[of_text]
        collapsed = [b" ".join(t.split()) for t in texts]
        for i in np.unique(of_text).tolist():
            own, change = found[of_text == i], np.zeros(begins[i + 1] - begins[i] + 1, dtype=np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            split = texts[i].split()
            collapsed[i] = b" ".join(split[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist())
        offsets = np.searchsorted(of_text, np.arange(len(texts) + 1)).astype(np.int32)
        runs = pa.StructArray.from_arrays([pa.array(c) for c in found.T], ["start", "length", "period"])
        return {
            "doc_id": batch.column("doc_id"),
            "n_words": np.diff(begins),
            "runs": pa.ListArray.from_arrays(pa.array(offsets), runs),
            "collapsed": pa.array(collapsed, pa.binary()),
        }

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return map_texts(rows, collapse, f"doc_id long, n_words long, runs {RUNS_TYPE}, collapsed binary")


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one (the first of these, then that of the smallest period), and hashes of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("length"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        collapse_runs(documents)
        .withColumn("longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            F.col("longest.start").alias("start"),
            (-F.col("longest.length")).alias("length"),
            F.col("longest.period").alias("period"),
            F.floor(-1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
