"""Fingerprints: shares of known edits, shifts, and odd texts."""

import random

import pytest

from ordertide.llm.fingerprints import LARGEST, compare_versions, contained, fingerprints


#: One largest chunk may straddle the edit.
ONE_CHUNK = LARGEST / 1000


def text(rng, n):
    return bytes(rng.choices(b"abcdefghij klmnop\n", k=n))


def test_shares_of_edited_texts():
    rng = random.Random(3)
    texts = [text(rng, 6000) for _ in range(40)]
    edits = [t[: 60 * i] + text(rng, 6000 - 60 * i) for i, t in enumerate(texts)]
    shifted = [b"new first words " + t for t in texts]
    own = fingerprints(texts)
    assert own == [fingerprints([t])[0] for t in texts]
    for i, (a, b, c) in enumerate(zip(own, fingerprints(edits), fingerprints(shifted))):
        assert contained(a, b) == pytest.approx(i / 100, abs=0.03)
        assert contained(a, c) > 0.97
        assert contained(a, a + "") == 1
    assert max(contained(a, b) for a, b in zip(own, own[1:])) < 0.02
    assert contained(*fingerprints([b"a" * 1000, b"a" * 500 + b"xyz" * 200])) == pytest.approx(0.5, abs=ONE_CHUNK)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", None), (3, "short", "short"), (4, "é" * 300_000, "é" * 300_000), (None, "a", None)]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, other string, fingerprint string")
    got = {r.doc_id: r for r in compare_versions(docs, {"other": "share"}).collect()}
    assert [got[i].share for i in (1, 2, 3, 4, None)] == [0, 1, 1, 1, 0]
    assert got[1].fingerprint == "" and got[3].fingerprint == got[3].other_fingerprint != "old"
    assert compare_versions(docs.limit(0), {"other": "share"}).collect() == []
