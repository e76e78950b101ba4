"""The whole pipeline over the small tables."""

import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def test_pipeline(spark, data_dir):
    root = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == columns, name
        left = {r.doc_id for r in docs.collect()}
        assert left <= ids and len(left) > 0.4 * len(ids), name
        ids = left
    packed = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id for r in packed} == ids
