"""Exact top-k search by inner product, pruned with segment statistics from coarse to fine.

A vector is cut into segments, each summed up by its mean and its deviation.  Two vectors' segment statistics
bound their distance from below, which for given lengths is the same as bounding their inner product from
above.  Few long segments rule out most vectors cheaply, more and shorter ones rule out most of the rest, and
only survivors are multiplied out in whole numbers, so the result is exact.

Queries and vectors meet in blocks of bounded size; every query keeps its best k of each block, and the best of those count.

Defined results for unusual rows: vectors that are null or hold null or non-finite values, and rows without an
id, take no part; exact repeats of a row count once; shorter vectors are padded with zeros; ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fleetops.llm.common import corpus_table, stored

SCALE = 64
SEGMENTS = (16, 4)  # segment lengths, coarse to fine
QUERY_BLOCK = 8_192
VECTOR_BLOCK = 16_384
QUERIES_AT_ONCE = 64


def segment_statistics(x: np.ndarray, length: int) -> np.ndarray:
    """Per segment its mean and deviation, scaled so that a dot product of two rows bounds the inner product."""
    parts = np.pad(x, ((0, 0), (0, -x.shape[1] % length))).reshape(len(x), -1, length)
    mean = parts.mean(axis=2)
    return np.hstack([mean * np.sqrt(length), np.sqrt(((parts - mean[:, :, None]) ** 2).sum(axis=2))])


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score) of the k best vectors of a block for each query; whole-number input."""
    out = []
    # Whole numbers below 2^53 are exact as doubles, which multiply much faster.
    largest = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1]
    kind, lowest = (np.float64, -np.inf) if largest < 2**53 else (np.int64, -np.iinfo(np.int64).max)
    levels = [(segment_statistics(queries.astype(float), n), segment_statistics(vectors.astype(float), n))
              for n in SEGMENTS]
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    for low in range(0, len(queries), QUERIES_AT_ONCE):
        part = slice(low, low + QUERIES_AT_ONCE)
        q, own = queries[part], query_ids[part]
        slack = 1e-9 * np.sqrt((q.astype(float) ** 2).sum(axis=1))[:, None] * lengths[None, :] + 1e-6
        left, floor = np.arange(len(ids)), np.full(len(q), -np.inf)
        for of_queries, of_vectors in levels:
            bound = of_queries[part] @ of_vectors[left].T + slack[:, left]
            bound[own[:, None] == ids[left][None, :]] = -np.inf
            # The k highest bounds give k real scores; nothing below the least of them can matter.
            if len(left) > k:
                first = np.argpartition(-bound, k - 1, axis=1)[:, :k]
                least = np.einsum("ikd,id->ik", vectors[left[first]], q).astype(float)
                least[np.take_along_axis(bound, first, axis=1) == -np.inf] = -np.inf
                floor = np.maximum(floor, least.min(axis=1))
            left = left[(bound >= floor[:, None]).any(axis=0)]
        # Vectors that survive for any of these queries are multiplied out with all of them.
        score = q @ vectors[left].T
        other = own[:, None] != ids[left][None, :]
        score[~other] = lowest
        if len(left) > k:
            other &= score >= -np.partition(-score, k - 1, axis=1)[:, k - 1:k]
        i, j = np.nonzero(other)
        order = np.lexsort((ids[left[j]], -score[i, j], i))
        i, j = i[order], j[order]
        best = np.arange(len(i)) - np.searchsorted(i, i) < k
        i, j = i[best], j[best]
        out.append((own[i], ids[left[j]], score[i, j].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*out))


def nearest(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k highest inner products; both inputs have (vec_id, vector)."""
    n_queries, n_vectors = queries.count(), vectors.count()
    q_blocks, v_blocks = -(-n_queries // QUERY_BLOCK) or 1, -(-n_vectors // VECTOR_BLOCK) or 1
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = queries.withColumn("q", own(q_blocks)).withColumn("v", every(v_blocks))
    right = vectors.withColumn("v", own(v_blocks)).withColumn("q", every(q_blocks))

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if not len(a) or not len(b):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        width = max(1, max(map(len, a["vector"])), max(map(len, b["vector"])))

        def whole(column: pd.Series) -> np.ndarray:
            rows = np.zeros((len(column), width), np.int64)
            for row, x in zip(rows, column):
                row[:len(x)] = x
            return rows

        found = best_in_block(a["vec_id"].to_numpy(), whole(a["vector"]), b["vec_id"].to_numpy(), whole(b["vector"]), k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    pairs = left.groupBy("q", "v").cogroup(right.groupBy("q", "v")).applyInPandas(
        compare, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(table: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector): each component scaled and rounded down, for rows whose vector is complete and finite."""
    good = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return table.where(F.col("vec_id").isNotNull() & good).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("vector")).distinct()


def top_k_report(spark: SparkSession, base: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    vectors = stored(whole_vectors(corpus_table(spark, base, "embeddings")), "segment-vectors")
    return nearest(vectors.where(F.col("vec_id") % 20 == 0), vectors, 20)
