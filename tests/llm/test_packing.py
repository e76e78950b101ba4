"""Packing: the ids of every document come back from its sequences, with little padding."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordertide.llm import packing

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_vocabulary = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(2)
    counts = np.bincount(np.minimum(2048, rng.lognormal(5.5, 1, 200_000).astype(int) + 1), minlength=2049)
    used, sequences = np.zeros_like(counts), 0
    for lengths, times in packing.plan_sequences(counts):
        assert sum(lengths) <= 2048 and times > 0
        np.add.at(used, list(lengths), times)
        sequences += times
    assert (used == counts).all()
    tokens = int((counts * np.arange(2049)).sum())
    assert sequences <= 1.001 * tokens / 2048 + 1


@needs_vocabulary
def test_round_trip(spark):
    texts = [None, "", "a b", "Hello  \n\n world's 123 é😀\t x", "<|endoftext|> in text", "lorem ipsum " * 9000, "same", "same"]
    texts += [f"{i} " * (i * 37 % 900) for i in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(6, "same", "x")], "doc_id long, text string, rank string")
    pieces = packing.assign_sequences(packing.cut_documents(docs, f"{FOLDER}/byte_bpe_50k.tiktoken")).collect()
    public = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    expected = {i: [*public.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    expected[6] = expected[6]
    read, sequences = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, dtype="<u4").tolist()
        assert len(ids) == p.length and p.doc_tokens == len(expected[p.doc_id])
        read.setdefault(p.doc_id, []).append((p.start, ids))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert [i for _, ids in sorted(read.pop(6)) for i in ids] == 2 * expected.pop(6)
    assert {d: [i for _, ids in sorted(parts) for i in ids] for d, parts in read.items()} == expected
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.packed_pieces(docs.limit(0), f"{FOLDER}/byte_bpe_50k.tiktoken").collect() == []
