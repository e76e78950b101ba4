"""Collocations against plain counting, and what summaries guarantee."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from ordertide.llm.collocations import Summary, collocations, count_phrases


def plain_counts(docs):
    """Counts of (lang, words) for up to three words; no words: all places of words."""
    counts = Counter()
    for lang, text in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(4):
                counts.update(("und" if lang is None else lang, tuple(words[i : i + size])) for i in range(len(words) - max(size, 1) + 1))
    return counts


def plain_collocations(docs, least, top):
    counts = plain_counts(docs)
    likely = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    rows = {}
    for (lang, words), a in likely.items():
        around = [b for (other, more), b in likely.items() if other == lang and len(more) > len(words) and words in (more[:2], more[1:])]
        if any(100 * b >= 50 * a for b in around):
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        rows.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return [
        (lang, i + 1, phrase.decode(), -a, l, r, counts[lang, ()], -score)
        for lang, found in sorted(rows.items())
        for i, (score, a, phrase, l, r) in enumerate(sorted(found)[:top])
    ]


def made_up_documents(rng, n):
    """Made-up texts of few words, with phrases that stay together, in three languages and none."""
    some = ["a", "The", "cat", "é", "É", "日本", "new york", "new york city", "x\ty", "\x00", "of  the", "end"]
    ends = [" ", " ", " ", " ", "  ", "\t", ".", ", ", "\n", "\r\n", "!?"]
    docs = [(rng.choice(["en", "de", None, ""]), "".join(rng.choice(some) + rng.choice(ends) for _ in range(rng.randrange(60)))) for _ in range(n)]
    return docs + [("en", None), (None, ""), ("fr", " ., "), ("en", "the cat " * 3000), *docs[:20]]


@pytest.mark.parametrize("part_bytes, top", [(1 << 24, 2000), (500, 7)])
def test_equals_plain_counting(spark, part_bytes, top):
    docs = made_up_documents(random.Random(3), 150)
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, text string, n int, phrase string")
    got = [tuple(r) for r in collocations(frame, top, 10, part_bytes).orderBy("lang", "rank").collect()]
    assert got == plain_collocations(docs, 10, top)
    counted = {(r.lang, tuple(r.phrase.split(" ")) if r.phrase else ()): r.n for r in count_phrases(frame, 10, part_bytes).collect()}
    assert counted == {k: n for k, n in plain_counts(docs).items() if n >= 10 or not k[1]}


def test_texts_without_phrases(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert collocations(empty).collect() == []
    assert collocations(spark.createDataFrame([(None, "en"), ("one two", None)], "text string, lang string")).collect() == []


def test_long_text_is_cut_between_pieces(spark):
    text = "one two three. four five " * 200_000
    rows = collocations(spark.createDataFrame([("en", text)], "lang string, text string")).collect()
    n = 200_000
    assert [(r.phrase, r.a, r.l, r.r) for r in rows] == [("one two three", n, n, n), ("five one two", n - 1, n, n), ("four five one", n - 1, n, n)]


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(1)
    keys = np.concatenate([np.repeat(np.arange(40, dtype=np.uint32), 50), rng.integers(100, 60_000, 30_000).astype(np.uint32)])
    rng.shuffle(keys)
    summary = Summary(len(keys) // 50 + 1)
    for block in np.array_split(keys, 100):
        summary.add(*np.unique(block, return_counts=True))
    summary.merge()
    true = Counter(keys.tolist())
    assert len(summary.keys) <= summary.capacity and summary.lowered < 50
    assert set(range(40)) <= set(summary.keys.tolist())
    assert all(true[k] - summary.lowered <= c <= true[k] for k, c in zip(summary.keys.tolist(), summary.counts.tolist()))
