"""Exact top-k search by inner product, pruned by segment statistics (Hwang, Han and Ahn, 2012).

Split two vectors into segments of ``n`` components. Their squared distance is at least the sum over
the segments of ``n * ((mean - mean')**2 + (std - std')**2)``, and shorter segments give a tighter
bound. Since ``2 * q.x = |q|**2 + |x|**2 - distance**2``, this gives an upper bound on the inner
product. Candidates are checked from coarse to fine segments and pruned as soon as their upper bound
cannot exceed the query's k-th best score.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import arrays
from tallyloom.llm.vectors import BLOCK_ROWS, in_tiles, is_finite
from tallyloom.operators.ranking import top_per_group
from tallyloom.sources.scratch import store

_QUERIES_AT_ONCE, _ROWS_AT_ONCE = 128, 512
_ROUNDING_TOLERANCE = 1e-9


def quantise(vectors: DataFrame, scale: float = 256) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` components quantised to ``floor(scale * x)``.

    Rows are dropped if the id is null, the vector is null or non-finite, or the scaled norm is at
    least 2**31, where a score could overflow 64 bits. Duplicate ids are resolved by keeping the
    lexicographically greatest vector.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    norm_in_range = (
        F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x) < 2.0**62
    )
    valid = vectors.filter(
        F.col("vec_id").isNotNull() & is_finite(F.col("embedding")) & norm_in_range
    )
    quantised = F.transform(scaled, lambda x: F.floor(x))
    return store(valid.groupBy("vec_id").agg(F.max(quantised).alias("embedding")))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    segment_lengths: Sequence[int] = (16, 4, 2),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``rank``, ``vec_id`` and ``score`` of the top k inner products per ``query_id``.

    Both inputs must come from ``quantise``. A query never matches its own id, and returns fewer
    than k rows if there are too few candidates. Ties are broken by ascending id, and shorter
    vectors are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_tile(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        combined = pa.concat_tables([query_block, vector_block.sort_by("id")])
        ids = combined["id"].to_numpy()
        embeddings = arrays.as_matrix(combined["embedding"])
        levels = [segment_statistics(embeddings, length) for length in segment_lengths]
        candidates = np.arange(len(query_block), len(combined))
        batches = np.array_split(
            np.arange(len(query_block)), -(-len(query_block) // _QUERIES_AT_ONCE)
        )
        matches = [
            _find_top_candidates(batch, candidates, ids, embeddings, levels, k)
            for batch in batches
        ]
        query_idx, vector_idx, scores = np.hstack(matches)
        return pa.table(
            {"query_id": ids[query_idx], "vec_id": ids[vector_idx], "score": scores}
        )

    inputs = (
        df.selectExpr("0 AS group", "bigint(vec_id) AS id", "embedding")
        for df in (queries, vectors)
    )
    matches = in_tiles(
        *inputs, search_tile, "query_id long, vec_id long, score long", block_rows
    )
    top_matches = top_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_matches.select("query_id", "rank", "vec_id", "score")


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled to preserve each vector's norm.

    The distance between two output rows is a lower bound on the true distance, so their inner
    product is an upper bound on the true inner product.
    """
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % length)])
    segments = padded.reshape(len(vectors), -1, length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(length)


def _find_top_candidates(
    queries: np.ndarray,
    candidates: np.ndarray,
    ids: np.ndarray,
    embeddings: np.ndarray,
    levels: list[np.ndarray],
    k: int,
) -> np.ndarray:
    """Return each query's top k as three rows: query indices, candidate indices and scores.

    ``candidates`` must be sorted by id.
    """
    best = np.empty((3, 0), np.int64)
    kth_scores = np.full(len(ids), -np.inf)
    norms = np.linalg.norm(levels[0], axis=1)
    offset = 0
    while offset < len(candidates):
        # Start with small batches, since nothing can be pruned until a query has a k-th score.
        batch = candidates[offset : offset + min(max(offset, 2 * k), _ROWS_AT_ONCE)]
        offset += len(batch)
        min_scores = (
            kth_scores[queries]
            + 1
            - _ROUNDING_TOLERANCE * (1 + norms[queries] * norms[batch].max())
        )
        i, j = np.nonzero(ids[queries, None] != ids[batch])
        for level in levels:
            meets_threshold = (
                _pair_inner_products(level[queries], level[batch], i, j)
                >= min_scores[i]
            )
            i, j = i[meets_threshold], j[meets_threshold]
        query_idx, vector_idx = queries[i], batch[j]
        scores = np.einsum("ij,ij->i", embeddings[query_idx], embeddings[vector_idx])

        best = np.hstack(
            [
                best,
                np.stack([query_idx, vector_idx, scores])[:, scores >= min_scores[i]],
            ]
        )
        best = best[:, np.lexsort([best[1], -best[2], best[0]])]
        counts = np.diff(arrays.find_run_offsets(best[0]))
        rank = arrays.concat_ranges(np.ones_like(counts), counts)
        kth_scores[best[0, rank == k]] = best[2, rank == k]
        best = best[:, rank <= k]
    return best


def _pair_inner_products(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Return inner products for pairs ``(i, j)``. For many pairs, one matrix product is faster."""
    if 16 * len(i) > len(left) * len(right):
        return (left @ right.T)[i, j]
    return np.einsum("ij,ij->i", left[i], right[j])
