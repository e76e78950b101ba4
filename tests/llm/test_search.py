"""Top-k search against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from ordertide.llm import search


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "CANDIDATE_BLOCK", 150)
    monkeypatch.setattr(search, "QUERY_BLOCK", 10)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(700, 12)) * rng.choice([0.05, 1], size=(700, 1))
    x[100:400] = x[100]  # many equal vectors: ties go to smaller ids
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(7, x[7].tolist()), (800, None), (850, [None] * 12), (900, [float("nan")] * 12)]
    rows += [(950, [float("inf")] * 12), (None, x[0].tolist()), (1000, [1.0]), (1050, [])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, block string")
    got = {}
    for r in search.nearest_embeddings(frame).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(x.astype(np.float32).astype(float) * 256).astype(np.int64)
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        assert got.pop(q) == [(i, scores[i]) for i in order]
    assert got == {}
    assert search.top_k(frame.limit(0).select("vec_id", F.array(F.lit(1).cast("long")).alias("vector")), F.lit(True)).collect() == []
