"""Removal of repeated passages against a direct search over all strings."""

import hashlib
import random

from ordertide.llm.repeats import LENGTH, repeat_digests


def brute_force(texts):
    seen = {}
    for i, t in enumerate(texts):
        for s in range(len(t) - LENGTH + 1):
            seen.setdefault(t[s : s + LENGTH], []).append((i, s))
    covered = [bytearray(len(t)) for t in texts]
    for places in seen.values():
        if len(places) > 1:
            for i, s in places:
                covered[i][s : s + LENGTH] = b"\x01" * LENGTH
    out = []
    for t, c in zip(texts, covered):
        spans = sum(c[j] and not (j and c[j - 1]) for j in range(len(c)))
        kept = bytes(b for b, x in zip(t, c) if not x)
        out.append((len(t), sum(c), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(11)

    def text(n, letters="abcdefg hé"):
        return "".join(rng.choices(letters, k=n))

    passages = [text(n) for n in (399, 400, 401, 460, 900, 3000)]
    texts = [None, "", "short", "short", "a" * 1500, "ab" * 450, text(399), text(5000)]
    for i in range(60):
        parts = [text(rng.randrange(0, 600)), rng.choice(passages), text(rng.randrange(0, 80)), rng.choice(passages)]
        texts.append("".join(parts))
    base = text(4000)
    for i in range(25):  # near copies, each with a few changed characters
        copy = list(base)
        for at in rng.sample(range(4000), 6):
            copy[at] = "#"
        texts.append("".join(copy))
    texts += [texts[20], texts[20][:700], texts[21][100:]]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    rows.append(rows[-3])
    expected = brute_force([(r[1] or "").encode() for r in rows])
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(5)
    got = sorted(tuple(r) for r in repeat_digests(docs).collect())
    assert got == sorted((r[0], *e) for r, e in zip(rows, expected))
    assert repeat_digests(docs.limit(0)).collect() == []
