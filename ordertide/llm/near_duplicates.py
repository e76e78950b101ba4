"""Near duplicates: the exact Jaccard join of shingle sets, with signature trees.

Two texts link when their sets of 5-word shingles overlap by at least 80 % of
their union.  Texts with equal sets count as one.  Such sets differ in few
shingles, so with all shingles in one order (common ones last) they share one
among the first fifth.  Sets that meet there and whose parity sketches do not
rule out a link form candidate groups, cut into blocks of bounded size.  Where
very many sets meet, all of them are candidates, and no task holds them all.

In a block, each set is a bitmap over the shingles that several of its sets
have.  A tree holds in every node the union of its bitmaps and the range of set
sizes.  Two trees are walked together, and a pair of nodes is left out when the
most shingles that two of their sets could share are too few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.batches import RUN_BYTES, map_texts, text_bytes, with_coarse_key
from ordertide.llm.components import connected_components
from ordertide.llm.hashing import mix, word_hashes
from ordertide.session import Scratch

#: Words in a shingle, and the least overlap in hundredths of the union.
WORDS, PERCENT = 5, 80
#: Sets in a block, on average, and in a leaf and as branches of a tree node.
BLOCK, BRANCHES = 128, 8
#: Sets whose sketches are compared where they meet; where more meet, all join one candidate group.
MEETING = 4096
#: Bits of the smallest parity sketch; others have twice as many until they have three for four shingles.
_SKETCH = 128
#: Common shingles told to all tasks are at most so many, each held by more than one in as many of all places.
_COMMON = 1_000_000

_FACTORS = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles; one for all words if it has fewer than a shingle."""
    words, begins = word_hashes(texts)
    n = max(0, len(words) - WORDS + 1)
    shingles = mix(sum(words[i : i + n] * f for i, f in enumerate(_FACTORS)))
    for a, b in zip(begins, begins[1:]):
        if b - a >= WORDS:
            yield np.unique(shingles[a : b - WORDS + 1])
        elif b > a:
            yield mix((words[a:b] * _FACTORS[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield words[:0]


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(shingles.sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _fewest_shared(a, b):
    """The least overlap with which sets of these sizes link."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit per group of shingles: whether it has an odd number of them.

    Sketches of two sets differ in at most as many bits as the sets differ in
    shingles.  The halves of a sketch, combined by exclusive or, are the sketch
    of half the size.
    """
    bits = _SKETCH << max(0, (3 * len(shingles) // 4 // _SKETCH)).bit_length()
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _describe(texts: list[bytes], batch: pa.RecordBatch) -> dict[str, object]:
    """Size, hash and parity sketch of each set; shingles that several texts of the run share, with their number."""
    sets = list(shingle_sets(texts))
    sizes = np.array([len(s) for s in sets])
    shared, times = np.unique(np.concatenate(sets), return_counts=True)
    often = times > 1
    common = [{"shingle": int(s), "times": int(n)} for s, n in zip(shared[often].view(np.int64), times[often])]
    kind = pa.list_(pa.struct([("shingle", pa.int64()), ("times", pa.int64())]))
    return {
        "doc_id": batch.column("doc_id"),
        "n_shingles": sizes,
        "set_id": pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
        "sketch": pa.array([parity_sketch(s) for s in sets]),
        "common": pa.array([common] + [[]] * (len(sets) - 1), kind),
    }


def _meeting_places(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """For every set its first shingles, uncommon ones first, as many as make sure that linked sets share one."""
    told = texts.sparkSession.sparkContext.broadcast(common)

    def places(texts: list[bytes], batch: pa.RecordBatch) -> dict[str, object]:
        ids, chosen = [], []
        for s in shingle_sets(texts):
            if len(s):
                least = -(-PERCENT * len(s) // 100)  # a partner shares so many, whatever its own size
                signed = s.view(np.int64)
                at = np.minimum(np.searchsorted(told.value, signed), max(0, len(told.value) - 1))
                is_common = told.value[at] == signed if len(told.value) else np.zeros(len(s), dtype=bool)
                first = np.concatenate([signed[~is_common], signed[is_common]])[: len(s) - least + 1]
                chosen.append(first)
                ids.append(np.full(len(first), _set_id(s)))
        none = np.zeros(0, dtype=np.int64)
        return {"shingle": np.concatenate([none, *chosen]), "set_id": np.concatenate([none, *ids])}

    return map_texts(texts, places, "shingle long, set_id long")


def _shared_places(meeting: DataFrame) -> DataFrame:
    """place and set_id wherever several sets meet; shingles where the same sets meet are one place.

    Places with more than ``MEETING`` sets are dealt to several, whose sets all
    have the smallest set_id of the whole in ``least``; elsewhere it is null.
    """
    met = Window.partitionBy("shingle")
    place, parts = F.bit_xor(F.xxhash64("set_id")).over(met), F.ceil(F.col("sets") / MEETING)
    found = meeting.withColumns({"sets": F.count("*").over(met), "place": place, "least": F.min("set_id").over(met)})
    large = F.col("sets") > MEETING
    return found.filter("sets > 1").select(
        F.when(large, F.xxhash64("place", F.pmod(F.xxhash64("set_id"), parts))).otherwise(F.col("place")).alias("place"),
        "set_id",
        F.when(large, F.col("least")).alias("least"),
    ).distinct()


def _may_link(at: int, others: np.ndarray, sizes: np.ndarray, sketches: list[np.ndarray], width: np.ndarray) -> np.ndarray:
    """Whether a set may link with others: the bits in which sketches differ are never more than the shingles."""
    size, own = sizes[at], sketches[at]
    shared = _fewest_shared(size, sizes[others])
    may = np.minimum(size, sizes[others]) >= shared  # so their sketches are equally long, or one twice the other
    for w in np.unique(width[others[may]]):
        same = np.flatnonzero(may & (width[others] == w))
        theirs, mine = np.stack([sketches[i] for i in others[same]]), own
        if w > len(own):
            theirs = theirs[:, : w // 2] ^ theirs[:, w // 2 :]
        elif w < len(own):
            mine = own[:w] ^ own[w:]
        differ = np.bitwise_count(theirs ^ mine).sum(axis=1)
        may[same] = differ <= size + sizes[others[same]] - 2 * shared[same]
    return may


def _candidate_links(meeting: DataFrame) -> DataFrame:
    """Links that join all sets which meet at a place and may link, directly or through others."""

    def join(table: pa.Table) -> Iterator[tuple[int, int]]:
        ids, sizes = table["set_id"].to_numpy(), table["n_shingles"].to_numpy()
        least = table["least"][0].as_py()
        if least is not None:  # part of a large place
            yield from ((least, i) for i in ids)
            return
        sketches = [np.frombuffer(s, dtype=np.uint64) for s in table["sketch"].to_pylist()]
        left = np.argsort(ids)
        width = np.array([len(s) for s in sketches])
        while len(left) > 1:
            reached, left = [left[0]], left[1:]
            root = ids[reached[0]]
            while reached and len(left):
                at = reached.pop()
                near = _may_link(at, left, sizes, sketches, width)
                yield from ((root, ids[i]) for i in left[near])
                reached.extend(left[near])
                left = left[~near]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen = None, set()
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            place = table["place"].to_numpy()
            edges = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            last = edges[-1]  # the last place may go on in the next batch
            seen.update(link for a, b in zip(edges, edges[1:]) for link in join(table.slice(a, b - a)))
            held = table.slice(last).to_batches()[0]
            if len(seen) > 100_000:
                yield links(seen)
                seen = set()
        if held is not None:
            seen.update(join(pa.Table.from_batches([held])))
        yield links(seen)

    def links(seen: set[tuple[int, int]]) -> pa.RecordBatch:
        pairs = np.array(sorted(seen), dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_pydict({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    return meeting.repartition("place").sortWithinPartitions("place").mapInArrow(run, "a long, b long")


class SignatureTree:
    """Sets as bitmaps; every node above them holds the union of its bitmaps and its range of set sizes."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.levels = [(bits, sizes, sizes)]
        while len(self.levels[-1][0]) > 1:
            bits, least, most = self.levels[-1]
            first = np.arange(0, len(bits), BRANCHES)
            self.levels.append(
                (np.bitwise_or.reduceat(bits, first), np.minimum.reduceat(least, first), np.maximum.reduceat(most, first))
            )

    def children(self, level: int, node: np.ndarray) -> np.ndarray:
        below = (node[:, None] * BRANCHES + np.arange(BRANCHES)).ravel()
        return below[below < len(self.levels[level - 1][0])]


def linked_pairs(left: SignatureTree, right: SignatureTree) -> Iterator[tuple[int, np.ndarray]]:
    """Each set of the left tree that links with sets of the right one, and those sets."""
    pairs = [(len(left.levels) - 1, 0, len(right.levels) - 1, np.array([0]))]
    while pairs:
        level, node, other_level, others = pairs.pop()
        bits, least, most = (x[node] for x in left.levels[level])
        other_bits, other_least, other_most = (x[others] for x in right.levels[other_level])
        shared = np.bitwise_count(other_bits & bits).sum(axis=1)
        possible = np.minimum(shared, np.minimum(most, other_most))
        others = others[possible >= _fewest_shared(least, other_least)]
        if not len(others):
            continue
        if level == other_level == 0:
            yield node, others
        elif level >= other_level:
            pairs.extend((level - 1, child, other_level, others) for child in left.children(level, np.array([node])))
        else:
            pairs.append((level, node, other_level - 1, right.children(other_level, others)))


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Each set as a bitmap over the shingles that occur in several of the sets."""
    all_shingles = np.concatenate(sets)
    _, place, times = np.unique(all_shingles, return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = times[place] > 1
    width = max(1, -(-int(number[-1] + 1) // 64))
    bits = np.zeros((len(sets), width), dtype=np.uint64)
    column = number[place[shared]]
    np.bitwise_or.at(bits, (row[shared], column // 64), np.uint64(1) << (column % 64).astype(np.uint64))
    return bits


def _link_blocks(table: pa.Table) -> pa.Table:
    """Links of a block's guests (all sets, if none is marked as guest) with its sets, as few as connect the same."""
    sets = list(shingle_sets(text_bytes(table["text"])))
    # A repeated doc_id may bring texts that have another set.
    meant = [i for i, (s, known) in enumerate(zip(sets, table["set_id"].to_pylist())) if len(s) and _set_id(s) == known]
    sets, table = [sets[i] for i in meant], table.take(meant)
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort(([int(s[0]) for s in sets], sizes))
    ids, known, guest = (table[c].to_numpy()[order] for c in ("set_id", "known", "guest"))
    sizes, bits = sizes[order], _bitmaps([sets[i] for i in order])
    _, group = np.unique(known, return_inverse=True)
    places = np.flatnonzero(guest) if guest.any() else np.arange(len(ids))
    a, b = [], []
    for node, others in linked_pairs(SignatureTree(bits[places], sizes[places]), SignatureTree(bits, sizes)):
        own = places[node]
        for other in others[group[others] != group[own]]:
            if group[other] != group[own]:
                a.append(ids[own])
                b.append(ids[other])
                group[group == group[other]] = group[own]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _link(texts: DataFrame, rows: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Links within blocks; ``rows`` has set_id, first_doc, known and guest, and further columns that name the block."""
    rows = scratch.keep(rows, f"{name}_rows")
    block = [c for c in rows.columns if c not in ("set_id", "first_doc", "known", "guest")]

    likely = with_coarse_key(texts, rows.select(F.col("first_doc").alias("doc_id"))).withColumnRenamed("doc_id", "first_doc")
    read = likely.join(rows, "first_doc").groupBy(*block).applyInArrow(_link_blocks, "a long, b long")
    return scratch.keep(read, name)


def _exact_links(texts: DataFrame, members: DataFrame, scratch: Scratch) -> DataFrame:
    """True links that connect all linked sets of each candidate group.

    ``members`` has set_id, first_doc (whose text has the set) and component
    (of the candidate group).  Small groups share a block; large ones are
    dealt to several.
    """
    blocks = -(-members.count() // BLOCK) or 1
    small = F.col("count") <= BLOCK
    placed = members.join(members.groupBy("component").count(), "component").select(
        "set_id",
        "first_doc",
        F.when(~small, F.col("component")).alias("large"),
        F.when(small, F.pmod(F.xxhash64("component"), F.lit(blocks)))
        .otherwise(F.pmod(F.xxhash64("set_id"), F.ceil(F.col("count") / BLOCK)))
        .alias("block"),
    )
    placed = scratch.keep(placed, "placed")
    links = _link(texts, placed.withColumns({"known": F.col("set_id"), "guest": F.lit(False)}), scratch, "within")
    large = placed.filter("large is not null")
    return links if large.isEmpty() else links.union(_links_across(texts, large, links, scratch))


def _links_across(texts: DataFrame, large: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """Links between the blocks of large groups, given those within."""

    def label(links: DataFrame, name: str) -> DataFrame:
        known = connected_components(links, scratch, name).toDF("set_id", "known")
        return scratch.keep(large.join(known, "set_id", "left").withColumn("known", F.coalesce("known", "set_id")), f"{name}_known")

    def largest(members: DataFrame) -> DataFrame:
        parts = members.groupBy("large", "known").agg(F.count("*").alias("n"))
        return parts.groupBy("large").agg(F.max(F.struct("n", "known")).getField("known").alias("main"))

    # A few sets of each part meet a few of the largest one: mostly enough to join the parts of a group of copies.
    members = label(links, "within_parts")
    few = F.row_number().over(Window.partitionBy("large", "known").orderBy(F.xxhash64("set_id"))) <= BRANCHES
    samples = members.withColumn("few", few).filter("few").join(largest(members), "large")
    ways = F.pmod(F.xxhash64("known"), F.ceil(F.count("*").over(Window.partitionBy("large")) / BLOCK))
    guest = F.col("known") == F.col("main")
    samples = samples.withColumns({"guest": guest, "ways": F.ceil(F.count("*").over(Window.partitionBy("large")) / BLOCK), "way": ways})
    hosts = samples.filter("not guest").drop("ways")
    guests = samples.filter("guest").withColumn("way", F.explode(F.sequence(F.lit(0).cast("long"), F.col("ways") - 1))).drop("ways")
    met = hosts.unionByName(guests).select("set_id", "first_doc", "known", "guest", "large", "way")
    links = links.union(_link(texts, met, scratch, "samples"))

    # Sets outside the largest part visit every block of their group, so no pair is left out.
    members = label(links, "sampled_parts")
    apart = members.join(largest(members), "large").filter("known != main")
    ways = apart.groupBy("large").agg(F.ceil(F.count("*") / BLOCK).alias("ways"))
    visits = apart.join(ways, "large").withColumn("way", F.pmod(F.xxhash64("set_id"), "ways")).select("set_id", "first_doc", "known", "large", "way")
    visits = visits.join(members.select("large", "block").distinct(), "large").withColumn("guest", F.lit(True))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("ways") - 1))
    hosts = members.join(ways, "large").withColumn("way", every).drop("ways").withColumn("guest", F.lit(False))
    return links.union(_link(texts, hosts.unionByName(visits), scratch, "apart"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id that it reaches over links.

    Words are split at ASCII white space and A-Z count as a-z.  Texts with
    fewer than five words are one shingle; null texts and texts without words
    have none and link with nothing.  Repeated rows give repeated results.
    Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "near_duplicates")
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    kind = "doc_id long, n_shingles long, set_id long, sketch binary, common array<struct<shingle:long,times:long>>"
    described = scratch.keep(map_texts(texts, _describe, kind, 4 * RUN_BYTES), "described")
    classes = described.filter("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")
    )
    classes = scratch.keep(classes, "classes")

    places = described.agg(F.sum("n_shingles")).first()[0] or 0
    common = described.select(F.inline("common")).groupBy("shingle").agg(F.sum("times").alias("times"))
    common = common.filter(F.col("times") > places / _COMMON).select("shingle").toArrow()["shingle"].to_numpy()
    meeting = _meeting_places(texts, np.sort(common)).repartition("shingle").dropDuplicates(["shingle", "set_id"])
    meeting = _shared_places(meeting)
    candidates = _candidate_links(meeting.join(classes.select("set_id", "n_shingles", "sketch"), "set_id"))
    groups = connected_components(candidates, scratch, "candidates").toDF("set_id", "component")
    links = _exact_links(texts, groups.join(classes.select("set_id", "first_doc"), "set_id"), scratch)
    linked = connected_components(links, scratch, "links").toDF("set_id", "component")
    reached = linked.join(classes.select("set_id", "first_doc"), "set_id")
    smallest = reached.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = classes.select("set_id", "first_doc").join(linked, "set_id", "left").join(smallest, "component", "left")
    named = named.select("set_id", F.coalesce("component_id", "first_doc").alias("component_id"))
    return described.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest doc_id, all columns as they were.

    Of rows that repeat a kept doc_id with the same text one stays.  Documents
    without words are no duplicates of each other.
    """
    found = near_duplicates(documents.select("doc_id", "text"))
    first = found.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept")).distinct()
    rows = documents.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_hash"))
    rows = rows.join(first, F.col("doc_id").eqNullSafe(F.col("kept")), "left_semi")
    return rows.dropDuplicates(["doc_id", "text_hash"]).select("document.*")
