"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into segments, and each segment is summed up by its mean and
standard deviation.  From these alone follows the least distance that two
vectors can have, and so the highest inner product.  Candidates are ruled out
with one segment first, then with finer ones; only the rest get exact scores.
Queries and candidates are dealt to blocks, and every pair of blocks is one
bounded piece of work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Segments at each resolution, coarse to fine.
RESOLUTIONS = (1, 4, 16)
#: Queries and candidates in a block, on average.
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192
_QUERIES_AT_ONCE = 64


def quantised(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) for each component as whole numbers; null if the vector or a component is null or not finite."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~broken, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, times the root of its length.

    The distance between two rows of this table is never above that between
    their vectors, and the lengths of rows and vectors agree; so neither is
    the inner product of two rows below that of their vectors.
    """
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    lengths = np.diff(edges)
    means = np.add.reduceat(vectors, edges[:-1], axis=1) / lengths
    squares = np.add.reduceat((vectors - np.repeat(means, lengths, axis=1)) ** 2, edges[:-1], axis=1)
    return np.concatenate([means * np.sqrt(lengths), np.sqrt(squares)], axis=1)


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its k highest scores among the vectors, ties to the smaller id: rows of queries, of vectors, scores."""
    by_id = np.argsort(ids, kind="stable")
    ids, vectors = ids[by_id], vectors[by_id]
    exact, floats = vectors.astype(np.float64), queries.astype(np.float64)
    fine = [(segment_statistics(floats, s), segment_statistics(exact, s)) for s in RESOLUTIONS]
    slack = 1e-9 * (1 + np.linalg.norm(floats, axis=1) * np.linalg.norm(exact, axis=1).max(initial=0))
    rows, found, scores = [], [], []
    for a in range(0, len(queries), _QUERIES_AT_ONCE):
        part = slice(a, a + _QUERIES_AT_ONCE)
        own = ids[None, :] == query_ids[part, None]
        bound = np.where(own, -np.inf, fine[-1][0][part] @ fine[-1][1].T)
        likely = np.argpartition(-bound, min(4 * k, len(ids) - 1), axis=1)[:, : 4 * k]
        alive = ~own
        least = np.full(len(own), -np.inf)
        for i, places in enumerate(likely):
            seen = np.sort((exact[places[alive[i, places]]] @ floats[a + i]))[::-1]
            if len(seen) >= k:
                least[i] = seen[k - 1] - slack[a + i]
        for of_queries, of_vectors in fine:
            alive &= of_queries[part] @ of_vectors.T >= least[:, None] - slack[part, None]
        for i in range(len(own)):
            left = np.flatnonzero(alive[i])
            score = vectors[left] @ queries[a + i]
            best = np.argsort(-score, kind="stable")[:k]
            rows.append(np.full(len(best), a + i))
            found.append(by_id[left[best]])
            scores.append(score[best])
    return np.concatenate(rows), np.concatenate(found), np.concatenate(scores)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k highest inner products of each query among all other vectors: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and vector (whole numbers); ``is_query`` selects the
    queries among its rows.  Ties go to the smaller vec_id.  Null vectors and
    ids take no part, and a repeated vec_id counts once, with its smallest
    vector.  Vectors of different length are not compared.  Other columns are
    ignored; an empty table has an empty result.
    """
    usable = vectors.filter("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    usable = usable.withColumn("length", F.size("vector"))
    queries = usable.filter(is_query)
    n_queries, n = queries.count(), usable.count()
    query_blocks, blocks = -(-n_queries // QUERY_BLOCK) or 1, -(-n // CANDIDATE_BLOCK) or 1

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    keys = ["query_block", "block", "length"]
    asked = queries.withColumn("query_block", block(query_blocks)).withColumn("block", every(blocks))
    held = usable.withColumn("block", block(blocks)).withColumn("query_block", every(query_blocks))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        made = {"query_id": [], "vec_id": [], "score": []}
        if len(asked) and len(held) and asked["length"][0].as_py():
            query_ids, ids = (t["vec_id"].to_numpy() for t in (asked, held))
            q, c = (t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1) for t in (asked, held))
            row, place, score = best_in_block(query_ids, q, ids, c, k)
            made = {"query_id": query_ids[row], "vec_id": ids[place], "score": score}
        return pa.table({name: pa.array(column, pa.int64()) for name, column in made.items()})

    best = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(embeddings: DataFrame) -> DataFrame:
    """The 5 nearest others of every fiftieth embedding."""
    vectors = embeddings.select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
