"""Runs of words, against a search of every period."""

import hashlib
import random

import numpy as np

from ordertide.llm.periodic_runs import LEAST, collapse_runs, lyndon_lengths, run_digests


def plain_runs(words):
    """All (start, length, period), by following every period through the text."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(LEAST, 2 * period):
                    found.setdefault((start, i - start), period)  # the smallest one comes first
                start = i - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_lyndon_lengths_under_both_orders():
    rng = random.Random(2)
    for _ in range(300):
        parts = [[rng.randint(1, rng.choice([1, 2, 4])) for _ in range(rng.randrange(1, 25))] for _ in range(3)]
        ranks = [0, *parts[0], 0, *parts[1], 0, *parts[2], 0]
        top = max(ranks) + 1
        for order in (ranks, [r and top - r for r in ranks]):
            want = []
            for i, r in enumerate(order):
                end = order.index(0, i)
                is_lyndon = [all(order[i:e] < order[k:e] for k in range(i + 1, e)) for e in range(i + 1, end + 1)]
                want.append(r and 1 + max(k for k, ok in enumerate(is_lyndon) if ok))
            got = lyndon_lengths(order)
            assert [r and g for r, g in zip(order, got)] == want


def texts(rng):
    """Made-up texts of few words with planted loops, and odd ones."""
    for _ in range(250):
        words = [rng.choice(["a", "b", "c", "A", "é"][: rng.randint(1, 5)]) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            loop = [str(rng.randrange(9)) for _ in range(rng.randint(1, 30))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = (loop * 5)[: rng.randint(len(loop), 5 * len(loop))]
        yield "".join(w + rng.choice([" ", "\n", " \t "]) for w in words)
    yield from [None, "", " \n", "x " * 11, "x " * 12, "same text " * 50, "same text " * 50, "no run here", "loop of words " * 40_000]


def test_equals_search_of_every_period(spark):
    rows = list(enumerate(texts(random.Random(4))))
    documents = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, runs int").coalesce(2)
    got = {r.doc_id: r for r in collapse_runs(documents).collect()}
    digests = {r.doc_id: r for r in run_digests(documents).collect()}
    assert len(got) == len(digests) == len(rows)
    for i, text in rows:
        words = (text or "").split()
        runs = [(0, 120_000, 3)] if len(words) == 120_000 else plain_runs(words)
        assert [tuple(r) for r in got[i].runs] == runs and got[i].n_words == len(words)
        dropped = np.zeros(len(words), dtype=bool)
        for start, length, period in runs:
            dropped[start + period : start + length] = True
        kept = " ".join(w for w, d in zip(words, dropped) if not d)
        assert got[i].collapsed.decode() == kept
        row = digests[i]
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), start, length, period)
        assert row.exponent_milli == (length and 1000 * length // period)
        assert row.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_empty_table(spark):
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []
