"""Exact nearest neighbours by cosine, as a block matrix join.

Queries and vectors are dealt into blocks of bounded size, and each pair of
blocks meets in one task.  There unit vectors in int8 are multiplied tile by
tile; the known quantisation errors bound how far each product can be from the
true cosine.  Only pairs that may still reach a query's best `k` are computed
again in double precision and kept in a heap; the heaps of all blocks are
merged per query.

Null, empty and zero vectors and those with null or non-finite components take
no part, on either side.  Vectors of different length do not compare.  A row
with the query's own id is never its neighbour.  Ties go to the smaller id.
"""

from __future__ import annotations

import heapq
import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a query block and of a vector block, and columns of one product tile.
QUERY_BLOCK, VECTOR_BLOCK, TILE = 2048, 16384, 2048


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 rows, their scales, and the length of what rounding took from each row."""
    scales = np.abs(units).max(axis=1) / 127
    whole = np.rint(units / scales[:, None]).astype(np.int8)
    return whole, scales, np.sqrt(((units - whole * scales[:, None]) ** 2).sum(axis=1))


def _first_twins(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Rows left when of equal vectors only the `most` smallest ids stay; later twins lose every tie."""
    order = np.argsort(ids, kind="stable")
    seen: dict[bytes, int] = {}
    kept = []
    for row in order.tolist():
        key = vectors[row].tobytes()
        seen[key] = count = seen.get(key, 0) + 1
        if count <= most:
            kept.append(row)
    return np.array(kept)


def _best_of_blocks(k: int, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
    """The `k` nearest of one block of vectors for each query of another block."""
    columns = ["query_id", "vec_id", "score"]
    if queries.empty or vectors.empty:
        return pd.DataFrame({c: [] for c in columns})
    own_ids, ids = queries["query_id"].to_numpy(), vectors["vec_id"].to_numpy()
    asked, stored = (np.stack(f["vector"].to_numpy()).astype(np.float64) for f in (queries, vectors))
    rows = _first_twins(ids, stored, k + 1)
    ids, stored = ids[rows], stored[rows]
    # A common factor first, so that squares neither overflow nor vanish.
    asked, stored = (v / np.abs(v).max(axis=1, keepdims=True) for v in (asked, stored))
    asked_norms, norms = (np.sqrt(np.einsum("ij,ij->i", v, v)) for v in (asked, stored))
    q, q_scales, q_errors = _quantised(asked / asked_norms[:, None])
    v, v_scales, v_errors = _quantised(stored / norms[:, None])
    # Products of int8 sum exactly in single precision up to 1,040 components.
    exact = np.float32 if q.shape[1] <= 1040 else np.float64
    q = q.astype(exact)
    heaps: list[list[tuple[float, int]]] = [[] for _ in own_ids]
    floor = np.full(len(own_ids), -np.inf)
    for at in range(0, len(ids), TILE):
        tile = slice(at, at + TILE)
        near = (q @ v[tile].astype(exact).T) * q_scales[:, None] * v_scales[tile]
        slack = q_errors[:, None] * (1 + v_errors[tile]) + v_errors[tile] + 1e-6
        near[own_ids[:, None] == ids[tile]] = -np.inf
        bar = floor
        if near.shape[1] > k:
            bar = np.maximum(floor, np.partition(near - slack, -k, axis=1)[:, -k])
        hits, places = np.nonzero((near + slack >= bar[:, None]) & np.isfinite(near))
        for part in range(0, len(hits), 100_000):
            h, p = hits[part : part + 100_000], places[part : part + 100_000] + at
            scores = np.einsum("ij,ij->i", asked[h], stored[p]) / (asked_norms[h] * norms[p])
            for query, score, vec_id in zip(h.tolist(), scores.tolist(), ids[p].tolist(), strict=True):
                heap = heaps[query]
                if len(heap) < k:
                    heapq.heappush(heap, (score, -vec_id))
                else:
                    heapq.heappushpop(heap, (score, -vec_id))
        floor = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps])
    return pd.DataFrame([(i, -v, s) for i, heap in zip(own_ids.tolist(), heaps, strict=True) for s, v in heap], columns=columns)


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The `k` nearest of `vectors` (vec_id, vector) for each of `queries` (query_id, vector): query_id, rank, vec_id, score.

    Queries with fewer candidates get all of them.
    """
    queries = queries.select(F.col("query_id").cast("long"), "vector").where(usable(F.col("vector")))
    vectors = vectors.select(F.col("vec_id").cast("long"), "vector").where(usable(F.col("vector")))
    n_query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    n_vector_blocks = max(1, math.ceil(vectors.count() / VECTOR_BLOCK))

    def dealt(df: DataFrame, key: str, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        own_block = F.pmod(F.xxhash64(key), F.lit(n_own)).cast("int").alias(own)
        return df.select("*", F.size("vector").alias("width"), own_block, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    keys = ["width", "query_block", "vector_block"]
    left = dealt(queries, "query_id", "query_block", n_query_blocks, "vector_block", n_vector_blocks).groupBy(*keys)
    right = dealt(vectors, "vec_id", "vector_block", n_vector_blocks, "query_block", n_query_blocks).groupBy(*keys)
    best = left.cogroup(right).applyInPandas(partial(_best_of_blocks, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
