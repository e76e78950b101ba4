"""Finding collocations: phrases of two or three words that occur together far more often than their parts suggest.

Nearly all word sequences of a corpus are rare, and counting them all exactly
would fill the memory of any task.  So there are two passes.  The first one only
tells which sequences may be frequent: their occurrences are dealt to parts by
hash, and each part keeps a summary (Misra and Gries, "Finding repeated
elements", 1982).  Summaries merge: equal counters add up, and while there are
too many, all are lowered alike and empty ones go.  A summary of more counters
than a part's occurrences divided by the threshold never loses a frequent
sequence.  The second pass counts what was kept, exactly and as text.

A sequence of no words stands for every place at which a word occurs, so its
count is the number of words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.batches import text_runs
from ordertide.llm.hashing import RangeHasher, mix
from ordertide.session import Scratch

#: Most words in a phrase.
WORDS = 3
#: Phrases that occur less often are no candidates.
LEAST = 10
#: Phrases reported for each language.
TOP = 2000
#: A phrase is left out if a longer one around it makes up so many percent of its occurrences.
COVERED = 50
#: Bytes of text whose sequences share one summary.
PART_BYTES = 1 << 24
#: Counters of a summary, as a multiple of what the guarantee needs: the more, the fewer rare sequences are kept.
_SPARE = 4
#: Bytes of text handled at once, and hashes of sequences that a task gathers before it passes them on.
_RUN_BYTES, _GATHERED = 1 << 20, 1 << 21
#: Counters in one row.
_ROW = 1024
#: Bits (their number as a power of two) that tell tasks what may be frequent: 64 MB at most.
_MOST_BITS = 29

#: Lower-cases A-Z and turns tabs into spaces.
_PLAIN = bytes(range(256)).lower().replace(b"\t", b" ")
#: What ends a piece of text; no phrase goes across it.
_END = re.compile(rb"[.,;:!?\n-\r]")
_IS_END = np.array([bool(_END.match(bytes([b]))) for b in range(256)])
_IS_WORD = ~_IS_END & (np.arange(256) != 32)


class Sequences:
    """All sequences of one to ``WORDS`` words within pieces of some texts: start and end in ``buffer``, language and hash."""

    def __init__(self, langs: list[str], texts: list[bytes]):
        joined = b"\n".join([b"", *texts, b""]).translate(_PLAIN)
        limits = np.cumsum([1, *(len(t) + 1 for t in texts)])
        buffer = np.frombuffer(joined, dtype=np.uint8)
        if b"  " in joined:  # single spaces make equal sequences equal bytes
            surplus = (buffer == 32) & (np.roll(buffer, 1) == 32)
            limits -= np.cumsum(surplus)[limits - 1]
            buffer = buffer[~surplus]
        edges = np.flatnonzero(np.diff(_IS_WORD[buffer])) + 1
        starts, ends = edges[::2], edges[1::2]
        piece = np.cumsum(_IS_END[buffer])[starts]
        word = RangeHasher(buffer)(starts, ends)
        self.names, of_text = np.unique(np.array(langs, dtype=object), return_inverse=True)
        lang = np.repeat(of_text, np.diff(np.searchsorted(starts, limits)))
        names = [n.encode() + b"\n" for n in self.names]
        ends_of_names = np.cumsum([len(n) for n in names])
        hashes = RangeHasher(np.frombuffer(b"".join(names), dtype=np.uint8))(np.append(0, ends_of_names[:-1]), ends_of_names)[lang]
        found = []
        for size in range(1, WORDS + 1):
            count = max(0, len(starts) - size + 1)
            hashes = mix(hashes[:count] * np.uint64(3) + word[size - 1 :])
            whole = piece[:count] == piece[size - 1 :]
            found.append((starts[:count][whole], ends[size - 1 :][whole], lang[:count][whole], hashes[whole]))
        self.buffer = buffer
        self.words = np.bincount(lang, minlength=len(self.names))
        self.starts, self.ends, self.lang, self.hashes = (np.concatenate(c) for c in zip(*found))


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequences]:
    """The sequences of all texts, a stretch of text at a time; long texts are cut where pieces end."""
    for batch in batches:
        for rows, texts in text_runs(batch, _RUN_BYTES):
            langs, cut, held = [], [], 0
            for lang, text in zip(rows.column("lang").to_pylist(), texts):
                at = 0
                while at < len(text):
                    end = _END.search(text, at + _RUN_BYTES)
                    stretch = text[at : end.end() if end else len(text)]
                    langs.append(lang)
                    cut.append(stretch)
                    at, held = at + len(stretch), held + len(stretch)
                    if held > _RUN_BYTES:
                        yield Sequences(langs, cut)
                        langs, cut, held = [], [], 0
            if cut:
                yield Sequences(langs, cut)


class Summary:
    """Counters of the keys that may be frequent, at most ``capacity`` of them after ``merge``.

    No counter is above its key's true count, nor below it by more than
    ``lowered``, which is less than all counts together divided by ``capacity``.
    A key without a counter counts as zero.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.lowered = 0
        self.keys, self.counts = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._waiting.append((keys, counts))
        if sum(len(k) for k, _ in self._waiting) > self.capacity:
            self.merge()

    def merge(self) -> None:
        """Add up equal counters; if too many are left, lower all by the largest one in excess."""
        keys, counts = (np.concatenate(c) for c in zip((self.keys, self.counts), *self._waiting))
        self._waiting = []
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint32(1)))
        keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(keys) > self.capacity:
            excess = int(np.partition(counts, -self.capacity - 1)[-self.capacity - 1])
            self.lowered += excess
            counts = counts - excess
            keys, counts = keys[counts > 0], counts[counts > 0]
        self.keys, self.counts = keys, counts


def _split_hash(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of each hash, in the order of the hashes, and the key that it has there.

    A few sequences of a part share a key; they are counted together, so none is lost.
    """
    return (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), hashes.astype(np.uint32)


def _spots(part: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """A random-looking 64-bit value for each key of a part."""
    return mix((part.astype(np.uint64) << np.uint64(32)) + keys + np.uint64(1))


def possible_phrases(texts: DataFrame, least: int, parts: int) -> DataFrame:
    """First pass: ``spot`` of all sequences that may occur at least ``least`` times, and of few others."""

    def packed(hashes: list[np.ndarray], mass: np.ndarray) -> pa.RecordBatch:
        """Counters of all hashes, at most ``_ROW`` of them in a row; ``mass`` adds up each part's."""
        found, counts = np.unique(np.concatenate(hashes), return_counts=True)
        part, keys = _split_hash(found, parts)
        mass += np.bincount(part.astype(np.int64), weights=counts, minlength=parts).astype(np.int64)
        starts = np.union1d(np.flatnonzero(np.diff(part, prepend=part[:1] + np.uint64(1))), np.arange(0, len(part), _ROW))
        offsets = pa.py_buffer((np.append(starts, len(part)) * 4).astype(np.int32))
        blobs = [pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(c)]) for c in (keys, counts.astype(np.uint32))]
        return pa.RecordBatch.from_arrays([part[starts].astype(np.int32), pa.nulls(len(starts), pa.int64()), *blobs], names)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, mass = [], np.zeros(parts, dtype=np.int64)
        for found in _sequences(batches):
            hashes.append(found.hashes)
            if sum(map(len, hashes)) > _GATHERED:
                yield packed(hashes, mass)
                hashes = []
        if any(map(len, hashes)):
            yield packed(hashes, mass)
        own = np.flatnonzero(mass)
        none = pa.nulls(len(own), pa.binary())
        yield pa.RecordBatch.from_arrays([own.astype(np.int32), mass[own], none, none], names)

    def kept(part: int, summary: Summary) -> pa.RecordBatch:
        summary.merge()
        keys = summary.keys[summary.counts + summary.lowered >= least]
        return pa.RecordBatch.from_pydict({"spot": _spots(np.full(len(keys), part), keys).view(np.int64)})

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, mass, summary = -1, 0, None
        for batch in batches:
            part = batch.column("part").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            for first, last in zip(edges, edges[1:]):
                if first < last and part[first] != current:
                    if summary:
                        yield kept(current, summary)
                    current, mass, summary = int(part[first]), 0, None
                rows = batch.slice(first, last - first)
                mass += pc.sum(rows.column("mass")).as_py() or 0
                keys, counts = (np.frombuffer(b"".join(rows.column(c).drop_null().to_pylist()), dtype=np.uint32) for c in names[2:])
                if len(keys):  # by now the part's whole mass is known, as its rows come first
                    summary = summary or Summary(_SPARE * (mass // least + 1))
                    summary.add(keys, counts.astype(np.int64))
        if summary:
            yield kept(current, summary)

    names = ["part", "mass", "keys", "counts"]
    packs = texts.mapInArrow(gather, "part int, mass long, keys binary, counts binary")
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = packs.repartition(tasks, "part").sortWithinPartitions("part", F.desc_nulls_last("mass"))
    return dealt.mapInArrow(summarise, "spot long")


def _marked_bits(possible: DataFrame) -> tuple[np.ndarray, int]:
    """A bit for each ``spot``, and by how much to shift a spot to get its place.

    About sixteen bits for each, so few others meet one, but never more than 64 MB.
    """
    power = min(_MOST_BITS, max(15, (16 * possible.count()).bit_length()))
    place = F.shiftrightunsigned("spot", 64 - power) + 1
    rows = possible.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((1 << power - 15, 4096), dtype=np.uint8)
    for bucket, block in zip(*(c.to_pylist() for c in rows.toArrow().columns)):
        bits[bucket - 1] = np.frombuffer(block, dtype=np.uint8)
    return bits.reshape(-1), 64 - power


def count_phrases(documents: DataFrame, least: int = LEAST, part_bytes: int = PART_BYTES) -> DataFrame:
    """lang, phrase and its count ``n`` for all phrases of one to three words that occur at least ``least`` times in a language.

    ``documents`` has columns text and lang; others are ignored, repeated rows
    count each time, null texts have no words, and a null lang counts as
    ``und``.  A-Z count as a-z.  Words are what spaces and tabs separate, within
    pieces that end at ``.,;:!?`` or a line break; a phrase's words are joined
    by single spaces.  The empty phrase counts all words of a language.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("text is not null")
    scratch = Scratch(documents.sparkSession, "phrases")
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = tasks * (size // (tasks * part_bytes) + 1)
    marked = _marked_bits(scratch.keep(possible_phrases(texts, least, parts), "possible"))
    told = documents.sparkSession.sparkContext.broadcast(marked)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, shift = told.value
        for found in _sequences(batches):
            place = _spots(*_split_hash(found.hashes, parts)) >> np.uint64(shift)
            near = np.flatnonzero(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
            _, first, counts = np.unique(found.hashes[near], return_index=True, return_counts=True)
            starts, ends = found.starts[near[first]], found.ends[near[first]]
            offsets = np.cumsum(np.append(0, ends - starts))
            phrases = found.buffer[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
            buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(phrases)]
            names = pa.array(found.names, pa.string())
            for lang, phrase, n in (
                (names.take(pa.array(found.lang[near[first]])), pa.Array.from_buffers(pa.string(), len(first), buffers), counts),
                (names, pa.array([""] * len(names), pa.string()), found.words),
            ):
                yield pa.RecordBatch.from_arrays([lang, phrase, pa.array(n, pa.int64())], ["lang", "phrase", "n"])

    counted = texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return scratch.keep(counted.filter((F.col("n") >= least) | (F.col("phrase") == "") & (F.col("n") > 0)), "counts")


def _score(a: Column, left: Column, right: Column) -> Column:
    """Millionths of a * a / (left * right), rounded down, exactly."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, left * right)


def collocations(documents: DataFrame, top: int = TOP, least: int = LEAST, part_bytes: int = PART_BYTES) -> DataFrame:
    """The ``top`` phrases of two or three words of each language by how much their words belong together.

    Returns lang, rank (from 1), phrase, its count a, the counts l and r of the
    two parts it falls into most easily, the language's number of words n, and
    score: millionths of a * a / (l * r).  Ties go to the more frequent phrase,
    then by code point.  Phrases mostly found inside one longer phrase are left
    out.  ``count_phrases`` says what words and phrases are.
    """
    counts = count_phrases(documents, least, part_bytes)
    blank, last_blank = F.locate(" ", "phrase"), F.length("phrase") - F.length(F.substring_index("phrase", " ", -1))
    phrases = counts.filter(blank > 0).select("lang", "phrase", F.col("n").alias("a"), (blank < last_blank).alias("long"))
    # The parts that the first cut makes of a phrase, then those of the second one.
    first = [F.substring_index("phrase", " ", 1), F.expr("substring(phrase, locate(' ', phrase) + 1)")]
    second = [F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -1)]
    parts = F.when(F.col("long"), F.array(*first, *second)).otherwise(F.array(*first))
    cut = phrases.select("*", F.posexplode(parts).alias("place", "part"))
    known = (
        cut.drop("long")
        .join(counts.select("lang", F.col("phrase").alias("part"), "n"), ["lang", "part"])
        .select("lang", "phrase", "a", "place", "n", F.lit(None).cast("long").alias("around"))
    )
    nothing = F.lit(None).cast("long")
    inside = cut.filter("long and place in (1, 2)").select(
        "lang", F.col("part").alias("phrase"), nothing.alias("a"), nothing.cast("int").alias("place"), nothing.alias("n"), F.col("a").alias("around")
    )
    found = [F.max(F.when(F.col("place") == i, F.col("n"))).alias(f"n{i}") for i in range(4)]
    whole = known.union(inside).groupBy("lang", "phrase").agg(F.max("a").alias("a"), F.max("around").alias("around"), *found)
    ways = [
        F.struct(_score(F.col("a"), F.col(left), F.col(right)).alias("score"), F.lit(i).alias("cut"), F.col(left).alias("l"), F.col(right).alias("r"))
        for i, (left, right) in enumerate([("n0", "n1"), ("n2", "n3")])
    ]
    scored = (
        whole.filter(F.col("around").isNull() | (100 * F.col("around") < COVERED * F.col("a")))
        .withColumn("way", F.when(F.col("n2").isNull(), ways[0]).otherwise(F.least(*ways)))
        .select("lang", "phrase", "a", "way.l", "way.r", "way.score")
    )
    # The best of each share of a language first, so that no task sorts a whole language.
    shares = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    best = scored.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(shares)))
    for group in (["lang", "share"], ["lang"]):
        ranked = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(ranked).cast("long")).filter(F.col("rank") <= top)
    words = counts.filter("phrase = ''").select("lang", "n")
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
