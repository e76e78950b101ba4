"""Finding passages of benchmark items in documents by Wu-Manber search.

An item's windows are its runs of ten words; an item of fewer words is one
window.  All windows are searched at once (Wu and Manber, "A fast algorithm for
multi-pattern searching", 1994): the last bytes of a stretch of text tell how
far the search may move on without missing a window.  Where they allow no move,
a table by these bytes and the first ones selects the windows that may start
there, and a direct comparison decides.

Windows are grouped by length, since the shortest one limits every move.  Many
windows are dealt to blocks of bounded size, each searched in all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.batches import map_texts, text_bytes
from ordertide.llm.hashing import mix
from ordertide.session import Scratch

#: Words in a window.
WORDS = 10
#: Bytes of windows searched at once: what one task holds of the benchmark.
BLOCK_BYTES = 1 << 24

#: Bytes as they are compared: A-Z as a-z, all but letters, digits and non-ASCII bytes as spaces.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Starts of stretches that are searched side by side lie so many bytes apart.
_STRIDE = 512
#: At most so many bytes at the end of a stretch decide how far to move.
_BLOCK = 16


def _read(buffer: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on as one number; zeros follow the end."""
    padded = np.concatenate([buffer, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(len(buffer), "<u8", padded.data, strides=(1,))


class WindowSearch:
    """All places of byte strings whose lengths are within a factor of two."""

    def __init__(self, windows: list[bytes]):
        self._windows = windows
        self._lengths = np.array([len(w) for w in windows])
        self.shortest = int(self._lengths.min())
        self._block = min(_BLOCK, max(2, self.shortest // 2))
        starts = np.cumsum(self._lengths) - self._lengths
        read = _read(np.frombuffer(b"".join(windows), dtype=np.uint8))
        moves = self.shortest - self._block
        self._bits = np.uint64(64 - min(24, max(12, (8 * len(windows) * (moves + 1)).bit_length())))
        self._moves = np.full(1 << (64 - int(self._bits)), min(moves + 1, 255), dtype=np.uint8)
        for left in range(min(moves, 254), -1, -1):  # the smallest move of a block is written last
            self._moves[self._ending(read, starts + moves - left) >> self._bits] = left
        keys = self._key(read, starts)
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]
        self._last = read[starts + np.maximum(self._lengths - 8, 0)]

    def _ending(self, read: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Hash of the block that starts at each place."""
        if self._block < 8:
            return mix(read[at] << np.uint64(64 - 8 * self._block))
        return mix(read[at] + mix(read[at + self._block - 8]))

    def _key(self, read: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Hash of the first bytes and the block that every window starting there has in its first ``shortest`` bytes."""
        first = read[at] << np.uint64(8 * max(0, 8 - self.shortest))
        return mix(first ^ self._ending(read, at + self.shortest - self._block))

    def __call__(self, text: bytes, read: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and window number of every occurrence in ``text``, whose bytes ``read`` gives by eights."""
        stop = len(text) - self.shortest + 1
        at = np.arange(0, max(stop, 0), _STRIDE)
        ends = np.minimum(at + _STRIDE, stop)
        possible = []
        while len(at):
            move = self._moves[self._ending(read, at + self.shortest - self._block) >> self._bits]
            found = move == 0
            if found.any():
                possible.append(at[found])
            at = at + np.maximum(move, 1)
            left = at < ends
            at, ends = at[left], ends[left]
        at = np.concatenate([np.zeros(0, dtype=np.int64), *possible])
        keys = self._key(read, at)
        low, high = np.searchsorted(self._keys, keys), np.searchsorted(self._keys, keys, "right")
        at, low, counts = at[high > low], low[high > low], (high - low)[high > low]
        starts, windows = [], []
        for first in range(0, len(at), 4096):  # few places at a time, as each may have many windows
            n = counts[first : first + 4096]
            place = np.repeat(at[first : first + 4096], n)
            window = self._order[np.arange(n.sum()) + np.repeat(low[first : first + 4096] - np.cumsum(n) + n, n)]
            size = self._lengths[window]
            fits = place + size <= len(text)
            place, window, size = place[fits], window[fits], size[fits]
            alike = (size < 8) | (read[place + np.maximum(size - 8, 0)] == self._last[window])
            for p, w in zip(place[alike].tolist(), window[alike].tolist()):
                if text.startswith(self._windows[w], p):
                    starts.append(p)
                    windows.append(w)
        return np.array(starts, dtype=np.int64), np.array(windows, dtype=np.int64)


def _joined(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The texts' words, each between single spaces, with a line break around each text; word starts; first word of each text (one more: the end)."""
    plain = np.frombuffer(b" \n ".join([b"", *(t.translate(_PLAIN) for t in texts), b""]), dtype=np.uint8)
    space = plain == 32
    plain = plain[~(space & np.roll(space, 1))]
    starts = np.flatnonzero(plain[:-1] == 32) + 1
    starts = starts[plain[starts] > 32]
    return plain.tobytes(), starts, np.searchsorted(starts, np.flatnonzero(plain == 10))


def item_windows(benchmark: DataFrame) -> DataFrame:
    """The distinct windows of each item: item_id (as text) and window, its words between single spaces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item_id").to_pylist(), text_bytes(batch.column("text"))):
                words = text.translate(_PLAIN).split()
                for first in range(0, max(0, len(words) - WORDS) + 1 if words else 0, 10_000):
                    last = min(first + 10_000, max(0, len(words) - WORDS) + 1)
                    made = [b" %b " % b" ".join(words[i : i + WORDS]) for i in range(first, last)]
                    yield pa.RecordBatch.from_pydict({"item_id": pa.array([item] * len(made), pa.string()), "window": made})

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    return items.mapInArrow(cut, "item_id string, window binary").distinct()


def _search_block(documents: DataFrame, rows: pa.Table, last: bool) -> DataFrame:
    """``documents`` with the places of the windows in ``rows`` added to ``passages`` and ``items``, after the last block without text."""
    kept = [c for c in documents.columns if c == "doc_id" or c == "text" and not last]
    items = rows.column("item_id").to_pylist()
    owners: dict[bytes, list[int]] = {}
    names = list(dict.fromkeys(items))
    number = {name: i for i, name in enumerate(names)}
    for item, window in zip(items, rows.column("window").to_pylist()):
        owners.setdefault(window, []).append(number[item])
    groups: dict[int, list[bytes]] = {}
    for window in owners:
        groups.setdefault(len(window).bit_length(), []).append(window)
    searches = [(WindowSearch(g), g) for g in groups.values()]

    def search(texts: list[bytes], batch: pa.RecordBatch) -> dict[str, object]:
        text, starts, begins = _joined(texts)
        read = _read(np.frombuffer(text, dtype=np.uint8))
        change = np.zeros(len(starts) + 1, dtype=np.int64)
        found: list[set] = [set(i.as_py()) for i in batch.column("items")]
        for i, passages in enumerate(batch.column("passages")):
            for passage in passages.as_py():
                change[begins[i] + passage["start"]] += 1
                change[begins[i] + passage["end"]] -= 1
        for windows, group in searches:
            at, which = windows(text, read)
            first = np.searchsorted(starts, at)
            sizes = np.array([w.count(b" ") - 1 for w in group])
            np.add.at(change, first, 1)
            np.add.at(change, first + sizes[which], -1)
            seen = np.unique(np.stack([np.searchsorted(begins, first, "right") - 1, which]), axis=1)
            for document, window in seen.T.tolist():
                found[document].update(names[o] for o in owners[group[window]])
        hit = (np.cumsum(change[:-1]) > 0).astype(np.int8)
        passages: list[list] = [[] for _ in texts]
        for i in np.unique(np.searchsorted(begins, np.flatnonzero(hit), "right") - 1).tolist():
            edges = np.flatnonzero(np.diff(hit[begins[i] : begins[i + 1]], prepend=0, append=0))
            passages[i] = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
        return {
            **{c: batch.column(c) for c in kept},
            "n_words": np.diff(begins),
            "passages": pa.array(passages, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            "items": pa.array([sorted(f, key=lambda i: (i is None, i)) for f in found], pa.list_(pa.string())),
        }

    return map_texts(documents, search, documents.select(*kept, "n_words", "passages", "items").schema)


def find_passages(documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: doc_id, n_words, ``passages`` and ``items``.

    ``passages`` lists the start and end (in words) of each longest stretch
    that windows of ``benchmark`` (item_id, text) cover, ``items`` the ids, as
    text, of the items they come from.  Words are runs of letters, digits and
    non-ASCII characters; A-Z count as a-z.  Null and empty texts have no
    words, and items without words no windows.  Repeated documents each keep
    their row; items that share an id count as one, and so do those without.
    Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "passages")
    windows = scratch.keep(item_windows(benchmark), "windows")
    size = windows.agg(F.sum(F.octet_length("window"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start:long,end:long>>)").alias("passages"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    for block in range(blocks):
        rows = windows.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        found = _search_block(found, rows.toArrow(), last=block == blocks - 1)
        if block < blocks - 1:  # one block at a time in memory
            found = scratch.keep(found, f"searched_{block}")
    return found


def passage_digests(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a hash of the items they come from."""
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return find_passages(documents, benchmark).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )
