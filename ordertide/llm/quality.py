"""Quality classifier: attention-based multiple-instance learning over the passages of a text.

A text is a bag of passages and only the bag has a label.  Every passage is
encoded by a small layer, gated attention weights (Ilse, Tomczak and Welling,
2018) say how much each passage tells about the whole, and the weighted sum of
the encoded passages is scored.  The model is fitted with numpy on a bounded
sample of labelled documents; all documents are then scored in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.batches import map_texts
from ordertide.llm.hashing import word_hashes

#: Bytes in a passage.
PASSAGE = 512
_WORD_FEATURES = 4
FEATURES = 256 + _WORD_FEATURES
_ENCODED, _ATTENTION = 24, 12


def passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage (one row each), and where each text's passages begin (one more entry: the end).

    The first 256 are square roots of the share of each byte; then follow
    the shares of words that repeat the word before, that repeat one before in
    the passage, and the inverse length of words and passage.  An empty text
    has one passage of zeros.
    """
    lengths = np.array([len(t) for t in texts])
    counts = np.maximum(1, -(-lengths // PASSAGE))
    first = np.concatenate([[0], np.cumsum(counts)])
    buffer = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.cumsum(lengths)
    text_of = np.repeat(np.arange(len(texts)), lengths)
    within = np.arange(len(buffer)) - (ends - lengths)[text_of]
    passage = first[text_of] + within // PASSAGE
    shares = np.bincount(passage * 256 + buffer, minlength=first[-1] * 256).reshape(-1, 256).astype(np.float32)
    size = np.maximum(shares.sum(axis=1), 1)
    out = np.zeros((first[-1], FEATURES), dtype=np.float32)
    out[:, :256] = np.sqrt(shares / size[:, None])

    words, begins = word_hashes(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(begins))
    # A word's passage follows from its place among the text's words: near enough, and quick.
    place = np.arange(len(words)) - begins[text_of]
    passage = first[text_of] + place * counts[text_of] // np.maximum(np.diff(begins)[text_of], 1)
    n = np.maximum(np.bincount(passage, minlength=first[-1]), 1)
    again = np.concatenate([[False], (words[1:] == words[:-1]) & (passage[1:] == passage[:-1])]) if len(words) else []
    out[:, 256] = np.bincount(passage, weights=again, minlength=first[-1]) / n
    order = np.lexsort((words, passage))
    same = (words[order][1:] == words[order][:-1]) & (passage[order][1:] == passage[order][:-1])
    out[:, 257] = np.bincount(passage[order][1:], weights=same, minlength=first[-1]) / n
    out[:, 258] = n / size
    out[:, 259] = 1 / np.sqrt(size)
    return out, first


def pool(x: np.ndarray, first: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The features of at most ``most`` stretches of each text: passages, or in longer texts means of neighbouring ones."""
    counts = np.diff(first)
    starts = np.concatenate([a + np.arange(min(n, most)) * n // min(n, most) for a, n in zip(first, counts)])
    sizes = np.diff(np.append(starts, len(x)))
    return np.add.reduceat(x, starts) / sizes[:, None], np.concatenate([[0], np.cumsum(np.minimum(counts, most))])


@dataclass
class QualityModel:
    """Weights of the encoder, the gated attention and the score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        encoded = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(encoded @ w["content"]), 1 / (1 + np.exp(-(encoded @ w["gate"])))
        told = (content * gate) @ w["attend"]
        bag = np.repeat(np.arange(len(first) - 1), np.diff(first))
        share = np.exp(told - np.maximum.reduceat(told, first[:-1])[bag])
        share /= np.add.reduceat(share, first[:-1])[bag]
        whole = np.add.reduceat(encoded * share[:, None], first[:-1])
        score = 1 / (1 + np.exp(-np.clip(whole @ w["score"] + w["score_bias"], -30, 30)))
        return {"encoded": encoded, "content": content, "gate": gate, "share": share, "whole": whole, "score": score, "bag": bag}

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each text."""
        x, first = passage_features(texts)
        return self._forward((x - self.mean) * self.scale, first)["score"]


def fit_quality(x: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 200, seed: int = 0) -> QualityModel:
    """Fit a model on the passages ``x`` of bags that begin at ``first``; one label (0 or 1) per bag."""
    rng = np.random.default_rng(seed)
    mean, scale = x.mean(axis=0), 1 / (x.std(axis=0) + 0.02)
    shapes = {
        "encode": (FEATURES, _ENCODED),
        "encode_bias": (_ENCODED,),
        "content": (_ENCODED, _ATTENTION),
        "gate": (_ENCODED, _ATTENTION),
        "attend": (_ATTENTION,),
        "score": (_ENCODED,),
        "score_bias": (1,),
    }
    w = {k: (rng.normal(0, s[0] ** -0.5, s) * (not k.endswith("bias"))).astype(np.float32) for k, s in shapes.items()}
    model = QualityModel(mean, scale, w)
    x = (x - mean) * scale
    moment = {k: (np.zeros(s), np.zeros(s)) for k, s in shapes.items()}
    for step in range(1, steps + 1):
        f = model._forward(x, first)
        error = ((f["score"] - labels) / len(labels)).astype(np.float32)
        grown = {"score": f["whole"].T @ error, "score_bias": np.array([error.sum()])}
        d_whole = (error[:, None] * w["score"])[f["bag"]]
        d_share = (d_whole * f["encoded"]).sum(axis=1)
        d_told = f["share"] * (d_share - np.add.reduceat(f["share"] * d_share, first[:-1])[f["bag"]])
        grown["attend"] = (f["content"] * f["gate"]).T @ d_told
        d_both = d_told[:, None] * w["attend"]
        d_content = d_both * f["gate"] * (1 - f["content"] ** 2)
        d_gate = d_both * f["content"] * f["gate"] * (1 - f["gate"])
        grown["content"], grown["gate"] = f["encoded"].T @ d_content, f["encoded"].T @ d_gate
        d_encoded = d_whole * f["share"][:, None] + d_content @ w["content"].T + d_gate @ w["gate"].T
        d_encoded *= 1 - f["encoded"] ** 2
        grown["encode"], grown["encode_bias"] = x.T @ d_encoded, d_encoded.sum(axis=0)
        for k, g in grown.items():  # Adam, with a little weight decay
            g = g + 1e-4 * w[k]
            a, b = (0.9 * moment[k][0] + 0.1 * g, 0.99 * moment[k][1] + 0.01 * g * g)
            moment[k] = a, b
            w[k] -= (0.02 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def train_quality(documents: DataFrame, labels: DataFrame, sample: int = 2000, passages: int = 128) -> QualityModel | None:
    """Fit a model on labelled documents; None if no document has a label.

    ``labels`` has doc_id and quality (0 or 1; null is no label, and of repeated
    labels the larger counts).  The fit takes ``sample`` labelled documents,
    those whose hashed ids are smallest, with their whole texts: those of more
    than ``passages`` passages come as so many stretches.  Both keep its cost
    fixed.
    """
    known = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = known.join(documents.select("doc_id").filter("doc_id is not null").distinct(), "doc_id")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def features(texts: list[bytes], batch: pa.RecordBatch) -> dict[str, object]:
        x, first = pool(*passage_features(texts), passages)
        x = x.astype(np.float16)
        return {
            "doc_id": batch.column("doc_id"),
            "quality": batch.column("quality").cast(pa.int32()),
            "features": [x[a:b].tobytes() for a, b in zip(first, first[1:])],
        }

    rows = map_texts(texts, features, "doc_id long, quality int, features binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.doc_id, bytes(r.features)))
    bags = [np.frombuffer(r.features, dtype=np.float16).reshape(-1, FEATURES) for r in rows]
    first = np.concatenate([[0], np.cumsum([len(b) for b in bags])])
    return fit_quality(np.concatenate(bags).astype(np.float32), first, np.array([r.quality for r in rows]))


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """``documents`` with ``quality_score``: the probability that a text has label 1.

    Every row gets a score from its text alone, also null and empty texts, and
    0.5 without a model.  An input column named ``quality_score`` is replaced.
    """
    columns = [c for c in documents.columns if c != "quality_score"]
    schema = documents.select(*columns).withColumn("quality_score", F.lit(0.0)).schema

    def score(texts: list[bytes], batch: pa.RecordBatch) -> dict[str, object]:
        scores = np.full(len(texts), 0.5) if model is None else model.score(texts).astype(np.float64)
        return {**{c: batch.column(c) for c in columns}, "quality_score": scores}

    return map_texts(documents.select(*columns), score, schema)


def _held_out() -> Column:
    """Documents kept apart from training: a third, by a checksum of their id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1


def held_out_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that has not seen the labels of the held-out third."""
    texts = documents.select("doc_id", "text")
    model = train_quality(texts.filter(~_held_out()), labels.select("doc_id", "quality"))
    return score_quality(texts, model).select(
        "doc_id",
        _held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def keep_good(documents: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents whose score is at least ``least``, with the columns they came with."""
    model = train_quality(documents.select("doc_id", "text"), labels.select("doc_id", "quality"))
    scored = score_quality(documents.select(F.struct("*").alias("document"), "text"), model)
    return scored.filter(F.col("quality_score") >= least).select("document.*")
