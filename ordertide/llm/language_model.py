"""Scoring texts with a class-based bigram model (Brown et al., 1992).

Words are assigned to classes by exchange clustering: each word moves to the
class that makes the training text likeliest, until few moves help (Martin,
Liermann and Ney, 1998).  A word's probability is that of its class after the
class before, times that of the word within its class; both are smoothed.

The first classes come from the most frequent words, clustered one by one, and
all others by their last letters.  Then every word is moved on its own: a table
has for each word how often words of each class stand beside it, and tasks
choose the class in which such neighbours are likeliest.  Counts and classes
cover every word of the training texts: the most frequent are looked up in each
task, the rest are joined.  Counts of neighbours, by far the largest table on
the way, travel as blocks of packed numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.batches import map_texts, text_runs
from ordertide.llm.counters import PACKED, merge_counts, pack_counts
from ordertide.llm.hashing import find_words
from ordertide.session import Scratch

CLASSES = 48
#: For the first classes: words clustered one by one, and groups of others by their last two bytes.
FREQUENT, ENDINGS = 1024, 256
#: Items to cluster: frequent words, endings and, in a class of its own, the end of a text.
_ITEMS = FREQUENT + ENDINGS + 1
_END_ITEM = _ITEMS - 1
#: At most how often words move.
_MOVES = 10
#: Words whose counts and classes every task holds: 20 bytes each.  Those of all others are joined.
LOOKED_UP = 1 << 18
#: Word hashes leave their last 7 bits free, so that a word and a class beside it fit one number.
_FREE = np.uint64(127)
#: Stands for the end of a text among word hashes.
_END_WORD = -128
#: Tokens whose words meet in one task, and numbers gathered before they are passed on.
PART_TOKENS, _GATHERED = 1 << 21, 1 << 21
#: Weight of a class's overall share against what follows the class before.
_PRIOR = 20.0


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, each text's words followed by an end; endings (item numbers); the text of each token."""
    hashed, starts, ends, begins = find_words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(begins))
    words = np.full(len(starts) + len(texts), _END_WORD, dtype=np.int64)
    endings = np.full(len(words), _END_ITEM)
    place = np.arange(len(starts)) + text
    words[place] = (hashed(starts, ends) & ~_FREE).view(np.int64)
    endings[place] = FREQUENT + (hashed(np.maximum(starts, ends - 2), ends) % np.uint64(ENDINGS)).astype(np.int64)
    return words, endings, np.repeat(np.arange(len(texts)), np.diff(begins) + 1)


def look_up(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """The place of each key among the sorted ones, -1 if it is not there."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, at, -1)


def _items(words: np.ndarray, endings: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Item number of each token: that of a frequent word, else of the ending."""
    found = look_up(words, frequent)
    return np.where(found >= 0, found, endings)


def _log_weight(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, rounds: int = 12) -> np.ndarray:
    """A class for each item from the counts of neighbouring items; the last item keeps the last class to itself."""
    n, own = len(pairs), classes - 1
    pairs = pairs.astype(np.float64)
    frequency = pairs.sum(axis=0) + pairs.sum(axis=1)
    order = np.argsort(-frequency[:-1], kind="stable")
    of = np.empty(n, dtype=np.int64)
    of[order], of[-1] = np.arange(n - 1) % own, own
    member = np.zeros((n, classes))
    member[np.arange(n), of] = 1
    between = member.T @ pairs @ member
    for _ in range(rounds):
        moves = 0
        for item in order[frequency[order] > 0]:
            after, before, twice = pairs[item] @ member, pairs[:, item] @ member, pairs[item, item]
            old = of[item]
            # Take the item out of its class; `after` and `before` count its neighbours by class, itself apart.
            after[old] -= twice
            before[old] -= twice
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= twice
            left, right = between.sum(axis=1), between.sum(axis=0)
            gain = (_log_weight(between + after) - _log_weight(between)).sum(axis=1)
            gain += (_log_weight(between + before[:, None]) - _log_weight(between)).sum(axis=0)
            corner = np.diagonal(between)
            gain += _log_weight(corner + after + before + twice) + _log_weight(corner)
            gain -= _log_weight(corner + after) + _log_weight(corner + before)
            gain -= _log_weight(left + after.sum() + twice) - _log_weight(left)
            gain -= _log_weight(right + before.sum() + twice) - _log_weight(right)
            new = int(np.argmax(gain[:own]))
            new = new if gain[new] > gain[old] + 1e-6 else old
            between[new] += after
            between[:, new] += before
            between[new, new] += twice
            member[item, old], member[item, new], of[item] = 0, 1, new
            moves += new != old
        if moves <= n // 200:
            break
    return of


@dataclass
class ClassModel:
    """What every task needs to score texts; all parts have a fixed largest size."""

    class_of: np.ndarray  # of each item; words that training lacks have the class of their ending
    follows: np.ndarray  # log10 probability of a class (column) after another (row)
    room: np.ndarray  # log10 of what a word's count + 1 is divided by, for each class
    known: np.ndarray  # sorted word hashes, the most frequent ones
    known_counts: np.ndarray
    known_classes: np.ndarray
    train_tokens: int
    distinct: int


def _merged(batches: Iterator[pa.RecordBatch], count) -> Iterator[tuple[np.ndarray, ...]]:
    """Sums of what ``count`` finds in the texts of each batch: keys, and one column that goes with the key."""
    for batch in batches:
        found = [count(texts) for _, texts in text_runs(batch)]
        if found:
            keys, extra, n = (np.concatenate(x) for x in zip(*found))
            unique, first, place = np.unique(keys, return_index=True, return_inverse=True)
            yield unique, extra[first], np.bincount(place, weights=n).astype(np.int64)


def _deal(keys: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """Packed counts of all keys, dealt to parts by the word in their upper bits."""
    found, counts = np.unique(np.concatenate(keys), return_counts=True)
    return pack_counts((found >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), found, counts)


def _count_keys(texts: DataFrame, keys_of, parts: int, rows_of, schema: str) -> DataFrame:
    """What ``rows_of`` makes of the sorted keys, and their counts, that ``keys_of`` finds in all texts."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[np.ndarray] = []
        for batch in batches:
            for _, texts in text_runs(batch):
                keys += keys_of(texts)
                if sum(map(len, keys)) > _GATHERED:
                    yield _deal(keys, parts)
                    keys = []
        if keys:
            yield _deal(keys, parts)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in merge_counts(batches):
            yield from rows_of(keys, counts)

    packs = texts.mapInArrow(gather, PACKED).repartition(_tasks(texts), "part").sortWithinPartitions("part")
    return packs.mapInArrow(merge, schema)


def _tasks(texts: DataFrame) -> int:
    return int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _word_counts(texts: DataFrame) -> DataFrame:
    """word (hash) and n for all words and ends."""

    def rows(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"word": keys.view(np.int64), "n": counts})

    return _count_keys(texts, lambda t: [tokens(t)[0].view(np.uint64)], 8 * _tasks(texts), rows, "word long, n long")


def _neighbours(texts: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often each item follows each other one; a text's first word follows an end."""

    def count(texts: list[bytes]):
        words, endings, _ = tokens(texts)
        items = _items(words, endings, frequent)
        pairs, n = np.unique(np.concatenate([[_END_ITEM], items[:-1]]) * _ITEMS + items, return_counts=True)
        return pairs, pairs, n

    def run(batches):
        for pair, _, n in _merged(batches, count):
            yield pa.RecordBatch.from_pydict({"cell": pair, "n": n})

    return _summed(texts.mapInArrow(run, "cell long, n long"), _ITEMS * _ITEMS).reshape(_ITEMS, _ITEMS)


def _most_frequent(words: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """At most ``LOOKED_UP`` of the most frequent words, sorted, their counts and classes."""
    size = F.floor(8 * F.log2("n"))
    left, least = LOOKED_UP, None
    for row in words.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():  # a few hundred sizes
        left -= row["count"]
        if left < 0:
            break
        least = row["size"]
    found = words.filter(F.lit(False) if least is None else size >= least).select("word", "n", "class").toArrow()
    word, n, classes = (found[c].to_numpy() for c in ("word", "n", "class"))
    order = np.argsort(word)
    return word[order], n[order], classes[order]


def _sides(texts: DataFrame, frequent: np.ndarray, class_of: np.ndarray, parts: int) -> DataFrame:
    """word, n, and how often each class stands beside it: ``sides`` (class before, or CLASSES + class after) and ``times``.

    Classes are those of the neighbours' items.  Words are dealt to ``parts``.
    """

    def keys(texts: list[bytes]) -> list[np.ndarray]:
        words, endings, _ = tokens(texts)
        classes = class_of[_items(words, endings, frequent)].astype(np.uint64)
        words = words.view(np.uint64)
        # A text's first word follows the end of the text before; the first text follows an end, too.
        return [words | np.roll(classes, 1), np.roll(words, 1) | (classes + np.uint64(CLASSES))]

    def by_word(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        side = (keys & _FREE).astype(np.int64)
        first = np.flatnonzero(np.diff(keys & ~_FREE, prepend=~keys[:1]))
        n = np.add.reduceat(np.where(side < CLASSES, counts, 0), first)
        ends = np.append(first, len(keys))
        for i in range(0, len(first), 10_000):
            offsets = ends[i : i + 10_001]
            at = slice(offsets[0], offsets[-1])
            offsets = (offsets - offsets[0]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (side[at].astype(np.int8), counts[at])]
            word = (keys[first[i : i + 10_000]] & ~_FREE).view(np.int64)
            yield pa.RecordBatch.from_pydict({"word": word, "n": n[i : i + 10_000], "sides": lists[0], "times": lists[1]})

    return _count_keys(texts, keys, parts, by_word, "word long, n long, sides array<byte>, times array<long>")


def _choose(batch: pa.RecordBatch, likely: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of each word in which its neighbours are likeliest, and its neighbours."""
    sides = np.zeros((len(batch), 2 * CLASSES))
    row = np.repeat(np.arange(len(batch)), pc.list_value_length(batch.column("sides")).to_numpy())
    sides[row, batch.column("sides").flatten().to_numpy()] = batch.column("times").flatten().to_numpy()
    best = (sides @ likely[:-1].T).argmax(axis=1)  # the last class is that of ends
    return np.where(batch.column("word").to_numpy() == _END_WORD, CLASSES - 1, best), sides


def _class_table(beside: DataFrame, likely: np.ndarray) -> np.ndarray:
    """How often each class stands before (left half) and after (right half) the words of each class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((CLASSES, 2 * CLASSES))
        for batch in batches:
            classes, sides = _choose(batch, likely)
            table += np.eye(CLASSES)[classes].T @ sides
        cells = np.flatnonzero(table)
        yield pa.RecordBatch.from_pydict({"cell": cells, "n": table.ravel()[cells].astype(np.int64)})

    return _summed(beside.mapInArrow(run, "cell long, n long"), 2 * CLASSES * CLASSES).reshape(CLASSES, 2 * CLASSES)


def _summed(cells: DataFrame, size: int) -> np.ndarray:
    """A small table from its counts by cell."""
    found = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size)
    table[found["cell"].to_numpy()] = found["n"].to_numpy()
    return table


def _shares(between: np.ndarray) -> np.ndarray:
    """Smoothed share of each column in its row."""
    share = (between.sum(axis=0) + 1) / (between.sum() + CLASSES)
    return (between + _PRIOR * share) / (between.sum(axis=1, keepdims=True) + _PRIOR)


def _move_words(beside: DataFrame, between: np.ndarray) -> DataFrame:
    """word, n and class of every word, after all have moved until few neighbours change.

    ``between`` has how often each class follows each other one at first.
    """
    table = np.hstack([between.T, between])
    for _ in range(_MOVES):
        likely = np.log(np.hstack([_shares(half) for half in np.hsplit(table, 2)]))
        old, table = table, _class_table(beside, likely)
        if np.abs(table - old).sum() <= table.sum() / 100:
            break

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes = _choose(batch, likely)[0].astype(np.int32)
            yield pa.RecordBatch.from_pydict({"word": batch.column("word"), "n": batch.column("n"), "class": classes})

    return beside.mapInArrow(run, "word long, n long, class int")


def _transitions(texts: DataFrame, words: DataFrame, scratch: Scratch) -> np.ndarray:
    """How often each class follows each other one, by the classes in ``words``.

    Tasks add up neighbours that they can look up.  Of others they pass on the
    word that is sought and the class beside it, or both words.
    """
    known, _, classes = _most_frequent(words)
    told = texts.sparkSession.sparkContext.broadcast((known, classes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, classes = told.value
        cells = np.zeros(CLASSES * CLASSES, dtype=np.int64)
        for batch in batches:
            for _, texts in text_runs(batch):
                word = tokens(texts)[0]
                unique, place = np.unique(word, return_inverse=True)
                found = look_up(unique, known)
                near, of = (found >= 0)[place], np.append(classes, 0)[found][place].astype(np.int64)
                before, near_before, of_before = np.roll(word, 1), np.roll(near, 1), np.roll(of, 1)
                cells += np.bincount((of_before * CLASSES + of)[near & near_before], minlength=len(cells))
                first, second, far = ~near & near_before, near & ~near_before, ~near & ~near_before
                sought = np.concatenate([word[first], before[second], word[far]])
                alone = np.arange(len(sought)) < len(sought) - far.sum()
                other = np.concatenate([np.zeros(alone.sum(), dtype=np.int64), before[far]])
                side = np.concatenate([of_before[first], CLASSES + of[second], np.zeros(far.sum(), dtype=np.int64)])
                yield to_batch(pa.array(sought), pa.array(other, mask=alone), side, np.ones(len(sought), dtype=np.int64))
        cell = np.flatnonzero(cells)
        none = pa.nulls(len(cell), pa.int64())
        yield to_batch(none, none, cell, cells[cell])

    def to_batch(word: pa.Array, other: pa.Array, side: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": word, "other": other, "side": side.astype(np.int32), "n": n})

    rows = scratch.keep(texts.mapInArrow(run, "word long, other long, side int, n long"), "transitions")
    of_word = words.select("word", "class")
    sought = rows.filter("other is not null").join(of_word.toDF("other", "before"), "other").select("word", F.col("before").alias("side"), "n")
    sought = sought.union(rows.filter("word is not null and other is null").select("word", "side", "n")).join(of_word, "word")
    of, side = F.col("class"), F.col("side")
    cell = F.when(side < CLASSES, side * CLASSES + of).otherwise(of * CLASSES + side - CLASSES)
    found = sought.select(cell.alias("cell"), "n").union(rows.filter("word is null").select("side", "n"))
    table = _summed(found, CLASSES * CLASSES).reshape(CLASSES, CLASSES)
    scratch.drop("transitions")
    return table


def train_classes(texts: DataFrame, counts: DataFrame, scratch: Scratch) -> tuple[ClassModel, DataFrame]:
    """Fit the model on all training texts, and store word, n and class of every word.

    ``counts`` is the stored table of the texts' word counts.
    """
    top = counts.filter(F.col("word") != _END_WORD).orderBy(F.desc("n"), "word").limit(FREQUENT).orderBy("word").collect()
    frequent = np.array([r["word"] for r in top], dtype=np.int64)
    pairs = _neighbours(texts, frequent)
    class_of = exchange_classes(pairs)
    member = np.eye(CLASSES)[class_of]
    tasks = _tasks(texts)
    parts = tasks * ((counts.agg(F.sum("n")).first()[0] or 0) // (tasks * PART_TOKENS) + 1)
    beside = scratch.keep(_sides(texts, frequent, class_of, parts), "beside")
    words = scratch.keep(_move_words(beside, member.T @ pairs @ member), "words")
    scratch.drop("beside")
    follows = _shares(_transitions(texts, words, scratch))

    sizes = np.zeros((CLASSES, 2), dtype=np.int64)
    for row in words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect():
        sizes[row["class"]] = row["n"], row["distinct"]
    total, distinct = sizes.sum(axis=0).tolist()
    room = np.log10(sizes.sum(axis=1) + 1)
    return ClassModel(class_of, np.log10(follows), room, *_most_frequent(words), total, distinct), words


def _score_known(texts: DataFrame, model: ClassModel) -> DataFrame:
    """Per text the sums over looked-up words, and what waits for others.

    ``sought`` has the other words.  ``before`` and ``word`` have each pair of
    neighbours with such a word (0 for one looked up), with their classes, which
    are those of the endings for words not looked up.
    """
    told = texts.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[bytes], batch: pa.RecordBatch) -> dict[str, object]:
        m = told.value
        words, endings, text = tokens(texts)
        unique, place = np.unique(words, return_inverse=True)
        found = look_up(unique, m.known)[place]
        known = found >= 0
        classes, log_count = m.class_of[endings], np.zeros(len(words))
        classes[known], log_count[known] = m.known_classes[found[known]], np.log10(m.known_counts[found[known]] + 1.0)
        words[known] = 0
        # A text's first word follows the end of the text before; the first text follows an end, too.
        before = np.concatenate([[len(words) - 1], np.arange(len(words) - 1)])
        waits = ~(known & known[before])
        by_class = np.where(waits, 0, m.follows[classes[before], classes] - m.room[classes])
        sums = (np.bincount(text, weights=x, minlength=len(texts)) for x in (by_class, log_count, known, np.ones(len(words))))
        by_class, logs, n_known, n = sums
        sought = np.unique(np.stack([text[~known], words[~known]]), axis=1)

        def lists(of: np.ndarray, values: np.ndarray) -> pa.ListArray:
            return pa.ListArray.from_arrays(np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32), pa.array(values))

        return {
            "doc_id": batch.column("doc_id"),
            "held_out": batch.column("held_out"),
            "n_tokens": n.astype(np.int64),
            "n_known": n_known.astype(np.int64),
            "logs": logs,
            "by_class": by_class,
            "sought": lists(*sought),
            "before": lists(text[waits], words[before][waits]),
            "word": lists(text[waits], words[waits]),
            "before_class": lists(text[waits], classes[before][waits].astype(np.int8)),
            "word_class": lists(text[waits], classes[waits].astype(np.int8)),
        }

    kind = "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, by_class double, sought array<long>"
    return map_texts(texts, score, f"{kind}, before array<long>, word array<long>, before_class array<byte>, word_class array<byte>")


def _score_joined(scored: DataFrame, model: ClassModel) -> DataFrame:
    """The sums over all words; ``found`` has word, n and class of the sought words that occur in training."""
    told = scored.sparkSession.sparkContext.broadcast((model.follows, model.room))
    sums = ["doc_id", "held_out", "n_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        follows, room = told.value
        for batch in batches:
            found = batch.column("found").flatten()
            joined, first = np.unique(found.field("word").to_numpy(zero_copy_only=False), return_index=True)
            counts, of = (found.field(c).to_numpy(zero_copy_only=False)[first] for c in ("n", "class"))
            text = np.repeat(np.arange(len(batch)), pc.list_value_length(batch.column("word")).to_numpy())

            def known(side: str) -> tuple[np.ndarray, np.ndarray]:
                at = look_up(batch.column(side).flatten().to_numpy(), joined)
                classes = batch.column(f"{side}_class").flatten().to_numpy().astype(np.int64)
                classes[at >= 0] = of[at[at >= 0]]
                return at, classes

            (_, before), (at, classes) = known("before"), known("word")
            log_count = np.zeros(len(at))
            log_count[at >= 0] = np.log10(counts[at[at >= 0]] + 1.0)
            each = (follows[before, classes] - room[classes], log_count, at >= 0)
            by_class, logs, n_known = (np.bincount(text, weights=x, minlength=len(batch)) for x in each)
            yield pa.RecordBatch.from_pydict(
                {c: batch.column(c) for c in sums}
                | {
                    "n_known": batch.column("n_known").to_numpy() + n_known.astype(np.int64),
                    "logs": batch.column("logs").to_numpy() + logs,
                    "by_class": batch.column("by_class").to_numpy() + by_class,
                }
            )

    return scored.mapInArrow(run, "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, by_class double")


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score all texts with a model trained on those that are not held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (those
    that occur in training), train_tokens, base_score (log10 probability under
    smoothed word counts) and score (the same under the class model).  Null
    and empty texts are just an end.  Repeated rows are texts of their own.
    Without training texts every word is unknown.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "language_model")
    texts = documents.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text")
    training = texts.filter("not held_out").select("text")
    model, words = train_classes(training, scratch.keep(_word_counts(training), "counts"), scratch)

    scored = scratch.keep(_score_known(texts, model).withColumn("row", F.monotonically_increasing_id()), "scored")
    found = scored.select("row", F.explode("sought").alias("word")).join(words, "word")
    found = found.groupBy("row").agg(F.collect_list(F.struct("word", "n", "class")).alias("found"))
    joined = _score_joined(scored.drop("sought").join(found, "row", "left"), model)
    base_room = float(np.log10(model.train_tokens + model.distinct + 1))
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * base_room).alias("base_score"),
        (F.col("by_class") + F.col("logs")).alias("score"),
    )


def scored_documents(documents: DataFrame) -> DataFrame:
    """Score all documents; a seventh, by a checksum of their id, is held out from training."""
    return score_texts(documents, F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2)
