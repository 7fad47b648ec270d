"""Exact inner-product search using branch and bound over vectors stored in a columnar layout."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelbook.functions.columns import to_column
from channelbook.llm.ragged import list_lengths, concat_ranges

_DIMENSIONS_PER_STEP = 16
# Vectors with a squared norm below this cannot overflow a 64-bit score or any of its partial sums.
_MAX_SQUARED_NORM = float(2**63 - 2**32)
# The fraction of a vector's norm added to its remaining norm, so that rounding never tightens a bound.
_ROUNDING_MARGIN = 1e-6


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any component is null, infinite or NaN."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector: str = "vector",
    query_block: int = 4096,
    candidate_block: int = 16384,
) -> DataFrame:
    """Return each query's top ``k`` candidates by integer inner product: ``query_id, rank, vec_id, score``.

    Both tables are partitioned into blocks of roughly the given row counts, and a task searches one candidate block
    for one query block. Neither table is broadcast, so either may be of any size.

    - Ties are broken by the smaller id. Candidates with the same id as the query are excluded.
    - A row is dropped if its id, its vector or a component is null, or if its squared norm overflows 64 bits.
    - Vectors with fewer dimensions are zero-padded.
    - Duplicate candidate rows are ranked separately. Query rows are deduplicated.
    - Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    queries = (
        _filter_valid_vectors(queries, id_column, vector)
        .distinct()
        .withColumn("tag", F.xxhash64("id", "vector"))
    )
    candidates = _filter_valid_vectors(candidates, id_column, vector)
    n_query_blocks = max(1, math.ceil(queries.count() / query_block))
    n_candidate_blocks = max(1, math.ceil(candidates.count() / candidate_block))

    def explode_block_ids(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1)))

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_candidates, k)

    tile_key = ["query_block", "candidate_block"]
    candidate_block_id = F.pmod(
        F.xxhash64("id", "vector", F.spark_partition_id()), F.lit(n_candidate_blocks)
    )
    left = queries.withColumn(
        tile_key[0], F.pmod("tag", F.lit(n_query_blocks))
    ).withColumn(tile_key[1], explode_block_ids(n_candidate_blocks))
    right = candidates.withColumn(tile_key[1], candidate_block_id).withColumn(
        tile_key[0], explode_block_ids(n_query_blocks)
    )
    tiles = left.groupBy(*tile_key).cogroup(right.groupBy(*tile_key))
    tile_results = tiles.applyInArrow(
        search_tile, "query_id long, tag long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "tag").orderBy(F.desc("score"), "vec_id")
    )
    return tile_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    vectors = df.select(
        to_column(id_column).cast("long").alias("id"),
        to_column(vector).cast("array<long>").alias("vector"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors.filter(F.col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    vectors = [table["vector"].combine_chunks() for table in (queries, candidates)]
    dimensions = max(int(list_lengths(side).max(initial=1)) for side in vectors)
    query_vectors, candidate_vectors = (
        _to_columnar(side, math.ceil(dimensions / _DIMENSIONS_PER_STEP))
        for side in vectors
    )
    query_norms = _remaining_norms(query_vectors)
    candidate_norms = _remaining_norms(candidate_vectors)
    ids = candidates["id"].to_numpy()

    results = [np.empty((4, 0), np.int64)]
    for row, (query_id, query_hash) in enumerate(
        zip(queries["id"].to_numpy(), queries["tag"].to_numpy(), strict=True)
    ):
        active = np.flatnonzero(ids != query_id)
        active, scores = branch_and_bound(
            query_vectors[..., row],
            query_norms[:, row],
            candidate_vectors,
            candidate_norms,
            active,
            k,
        )
        top_indices = np.lexsort((ids[active], -scores))[:k]
        results.append(
            np.stack(
                np.broadcast_arrays(
                    query_id, query_hash, ids[active[top_indices]], scores[top_indices]
                )
            )
        )
    return pa.table(list(np.hstack(results)), ["query_id", "tag", "vec_id", "score"])


def branch_and_bound(
    query: np.ndarray,
    query_norms: np.ndarray,
    candidates: np.ndarray,
    candidate_norms: np.ndarray,
    active: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate indices in ``active`` that may be in the top ``k``, including ties, and their exact scores.

    After each block of dimensions, the current top ``k`` are fully scored to set a pruning threshold. By the
    Cauchy-Schwarz inequality, a candidate's score can increase by at most its remaining norm times the query's.
    Candidates whose upper bound is below the threshold are pruned before the next block is read.
    """
    scores = np.zeros(len(active), np.int64)
    threshold = np.iinfo(np.int64).min
    for step, block in enumerate(candidates):
        scores += np.einsum("d,dn->n", query[step], block.take(active, axis=1))
        if len(active) > k:
            top_indices = np.argpartition(scores, -k)[-k:]
            remaining_scores = np.einsum(
                "sd,sdn->n",
                query[step + 1 :],
                candidates[step + 1 :, :, active[top_indices]],
            )
            threshold = max(threshold, (scores[top_indices] + remaining_scores).min())
            keep_indices = np.flatnonzero(
                scores + query_norms[step] * candidate_norms[step, active] >= threshold
            )
            active = active[keep_indices]
            scores = scores[keep_indices]
    return active, scores


def _to_columnar(vectors: pa.Array, n_steps: int) -> np.ndarray:
    """Convert vectors to a (step, dimension, row) array, so that each dimension's values are contiguous."""
    lengths = list_lengths(vectors)
    columns = np.zeros((n_steps * _DIMENSIONS_PER_STEP, len(vectors)), np.int64)
    columns[concat_ranges(0, lengths), np.repeat(np.arange(len(vectors)), lengths)] = (
        vectors.flatten().to_numpy()
    )
    return columns.reshape(n_steps, _DIMENSIONS_PER_STEP, len(vectors))


def _remaining_norms(columns: np.ndarray) -> np.ndarray:
    """Return each vector's L2 norm over the dimensions after each step, as a (step, row) array."""
    squared_norms = np.stack(
        [np.square(block, dtype=np.float64).sum(axis=0) for block in columns]
    )
    suffix_norms = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])
    return (
        np.vstack([suffix_norms[1:], np.zeros_like(suffix_norms[:1])])
        + _ROUNDING_MARGIN * suffix_norms[0]
    )
