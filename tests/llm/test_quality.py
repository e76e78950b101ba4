"""The quality classifier: held-out accuracy and odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from ordertide.llm import quality


def prose(rng, n):
    return " ".join(rng.choice(["the", "river", "runs", "past", "old", "mills", "and", "quiet", "fields"]) for _ in range(n))


def made_up(rng, good):
    """Prose, or the same with a junk passage somewhere in it."""
    parts = [prose(rng, 60) for _ in range(3)]
    if not good:
        parts[rng.randrange(3)] = " ".join(w + "***" for w in prose(rng, 80).split())
    return "\n".join(parts)


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    rows = [(i, made_up(rng, i % 4 > 0), i % 4 > 0) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, quality_score string")
    labels = spark.createDataFrame([(i, int(g)) for i, _, g in rows], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.held_out_scores(docs, labels).collect()}
    held = [(r.predicted, int(rows[i][2])) for i, r in got.items() if r.held_out]
    assert len(got) == 600 and 150 < len(held) < 250
    assert sum(a == b for a, b in held) / len(held) > 0.97
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and 430 < kept.count() < 470


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None), (1, None), (2, ""), (None, "a b"), (3, "x " * 200_000), (4, "\x00 é" * 700)], "doc_id long, text string"
    )
    labels = spark.createDataFrame([(1, 1), (1, 0), (3, 0), (4, None), (9, 1)], "doc_id long, quality int")
    out = quality.score_quality(docs, quality.train_quality(docs, labels)).collect()
    assert len(out) == 6 and all(0 <= r.quality_score <= 1 for r in out)
    unlabelled = quality.score_quality(docs, quality.train_quality(docs, labels.limit(0)))
    assert {r.quality_score for r in unlabelled.collect()} == {0.5}
    assert quality.held_out_scores(docs.limit(0), labels).count() == 0
    assert quality.held_out_scores(docs, labels).filter(F.col("score").isNull()).count() == 0


def test_long_texts_are_pooled_whole():
    x = np.arange(14, dtype=np.float32).reshape(7, 2)
    pooled, first = quality.pool(x, np.array([0, 5, 7]), 2)
    assert first.tolist() == [0, 2, 4]
    assert pooled.tolist() == [x[:2].mean(0).tolist(), x[2:5].mean(0).tolist(), *x[5:].tolist()]
