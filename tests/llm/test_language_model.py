"""The class model: counts against plain Python, probabilities that add up, and better held-out scores."""

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordertide.llm import language_model as lm
from ordertide.session import Scratch


def made_up(rng, n):
    """Sentences in which kinds of words take turns, which word counts alone do not show."""
    kinds = [[f"{k}{i}" for i in range(40)] for k in ("the", "red", "dog", "ran")]
    return " ".join(rng.choice(kinds[i % 4]) for i in range(n))


@pytest.mark.parametrize(("looked_up", "share"), [(1 << 18, 0.8), (30, 0.8)])
def test_scores(spark, monkeypatch, looked_up, share):
    monkeypatch.setattr(lm, "LOOKED_UP", looked_up)
    rng = random.Random(4)
    rows = [(i, made_up(rng, rng.randrange(1, 200))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "NEW Words\x0b\tthe1 é"), (403, "The1 the1 " * 5000), rows[5], (None, "red1")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row string").repartition(3)
    split = lambda t: [*(t or "").encode().lower().split(), None]
    held = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 7 == 2
    count = Counter(w for i, t in rows if not held(i) for w in split(t))
    total = sum(count.values())
    room = total + len(count) + 1
    got = lm.scored_documents(docs).collect()
    assert len(got) == len(rows)
    texts = {i: t for i, t in rows}
    for r in got:
        words = split(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held(r.doc_id), len(words), total)
        assert r.n_known == sum(w in count for w in words)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / room) for w in words))
    apart = [r for r in got if r.held_out]
    assert sum(r.score for r in apart) > share * sum(r.base_score for r in apart)


def test_next_word_probabilities_add_up(spark):
    texts = [["a b c a b"], ["b c a c c d"], ["d a b"]]
    docs = spark.createDataFrame([(0, t[0]) for t in texts], "doc_id long, text string")
    train = F.lit(False)
    # Probability of each text "a <w>": the second word ranges over all words, an end and one unknown word per class.
    words = ["a", "b", "c", "d"]
    known = docs.select("text")
    counts = lm._word_counts(known).cache()
    model, _ = lm.train_classes(known, counts, Scratch(spark, "test"))
    by_class = 10.0 ** model.follows
    assert by_class.sum(axis=1) == pytest.approx(1)
    hashes, _, _ = lm.tokens([" ".join(words).encode()])
    classes = model.known_classes[lm.look_up(hashes, model.known)]
    inside = dict.fromkeys(range(lm.CLASSES), 0.0)
    for k, h in zip(classes, hashes):
        n = model.known_counts[lm.look_up(h[None], model.known)[0]]
        inside[k] += (n + 1) / 10 ** model.room[k]
    for k in set(classes):
        assert inside[k] + 1 / 10 ** model.room[k] == pytest.approx(1)
    assert lm.score_texts(docs.limit(0), train).collect() == []
    assert all(r.n_known == 0 for r in lm.score_texts(docs, F.lit(True)).collect())


@pytest.mark.parametrize("looked_up", [1 << 18, 60])
def test_words_with_equal_endings_get_classes_of_their_own(spark, monkeypatch, looked_up):
    """Infrequent words of two kinds end alike, so only their neighbours tell them apart."""
    monkeypatch.setattr(lm, "LOOKED_UP", looked_up)
    rng = random.Random(2)
    nouns, verbs = ([f"{kind}{i}xx" for i in range(lm.FREQUENT)] for kind in "nv")
    pairs = [(n, v) for _ in range(6) for n, v in zip(rng.sample(nouns, len(nouns)), rng.sample(verbs, len(verbs)))]
    texts = [" ".join(f"the {n} will {v}" for n, v in pairs[i : i + 64]) for i in range(0, len(pairs), 64)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    scratch = Scratch(spark, "test")
    _, words = lm.train_classes(docs, scratch.keep(lm._word_counts(docs), "counts"), scratch)
    class_of = {r["word"]: r["class"] for r in words.collect()}
    of = lambda kind: {class_of[h] for h in lm.tokens([" ".join(kind).encode()])[0][:-1].tolist()}
    assert len(class_of) == 2 * lm.FREQUENT + 3
    assert not of(nouns) & of(verbs)
