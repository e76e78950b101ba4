"""Benchmark passages in documents, against a search word by word."""

import hashlib
import random
import re

import pytest

from ordertide.llm.decontamination import find_passages, passage_digests


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_search(text, items):
    """Hit word numbers and items found, by looking up every run of words of the text."""
    windows = {}
    for item, passage in items:
        theirs = words(passage)
        size = min(10, len(theirs))
        for i in range(len(theirs) - size + 1 if size else 0):
            windows.setdefault(tuple(theirs[i : i + size]), set()).add(item)
    own, hit, found = words(text), set(), set()
    for size in range(1, 11):
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found |= windows[tuple(own[i : i + size])]
    return own, hit, found


@pytest.mark.parametrize("block_bytes", [1 << 24, 10_000])
def test_equals_plain_search(spark, block_bytes):
    rng = random.Random(5)
    some = ["a", "bb", "Ça", "été", "x9", "long" * 9, "THE", "of", "日本"]

    def text(n):
        return "".join(rng.choice(some) + rng.choice([" ", " ", ", ", "\n", "-"]) for _ in range(n))

    items = [(i, text(rng.choice([1, 2, 5, 9, 10, 11, 30]))) for i in range(60)] + [(3, text(12)), (None, text(12)), (98, ""), (99, None)]
    docs = [(i, text(rng.randrange(60)) + (rng.choice(items)[1] or "") + text(rng.randrange(400))) for i in range(150)]
    docs += [(150, None), (151, ""), (152, " .,"), (153, items[0][1]), (153, items[0][1]), (154, text(30_000))]
    benchmark = spark.createDataFrame([(*r, "x") for r in items], "item_id long, text string, doc_id string")
    documents = spark.createDataFrame([(*r, 7) for r in docs], "doc_id long, text string, items int")
    got = sorted(find_passages(documents, benchmark, block_bytes).collect(), key=lambda r: r.doc_id)
    assert len(got) == len(docs)
    for row, (doc_id, passage) in zip(got, docs):
        own, hit, found = plain_search(passage, items)
        assert (row.doc_id, row.n_words) == (doc_id, len(own))
        assert {w for p in row.passages for w in range(p.start, p.end)} == hit
        assert all(a.end < b.start for a, b in zip(row.passages, row.passages[1:]))
        assert set(row["items"]) == {None if i is None else str(i) for i in found}


def test_passages_end_with_their_text(spark):
    item = " ".join(f"word{i}" for i in range(20))
    benchmark = spark.createDataFrame([(10, item), (9, item + " more")], "item_id long, text string")
    halves = [" ".join(item.split()[a:b]) for a, b in ((0, 5), (5, 20), (0, 15), (15, 20))]
    documents = spark.createDataFrame(list(enumerate(halves)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r for r in passage_digests(documents, benchmark).collect()}
    assert [got[i].n_hit for i in range(4)] == [0, 15, 15, 0]
    assert got[1].n_items == 2 and got[1].items_sha256 == hashlib.sha256(b"10,9").hexdigest()
    assert got[0].items_sha256 == hashlib.sha256(b"").hexdigest() and not got[0].contaminated


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    documents = spark.createDataFrame([(1, "some words here")], "doc_id long, text string")
    assert find_passages(documents.limit(0), benchmark).collect() == []
    assert [r.passages for r in find_passages(documents, benchmark.limit(0)).collect()] == [[]]
